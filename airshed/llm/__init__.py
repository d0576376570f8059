"""Text corpus preparation for language models: extraction, filtering, mixing and encoding.

Nothing else in the library imports this subpackage. Operators read only the columns listed in
their docstrings, so other columns may have any name. Results that must be computed only once are
materialised in the session's shared folder, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
