"""Strict parsers for the timestamps and numbers that both feeds deliver as strings.

Spark's casts accept formats that are invalid in these feeds (``2024``, ``NaN``, ``1d``, time zone
suffixes), so values are validated before casting. Unparseable input returns null; it never raises
an error or returns NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName, as_column, quoted
from airshed.functions.numeric import null_if_not_finite

TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)

# Besides decimal numbers, the cast accepts only strings that start with a control character, end in
# one or in a letter, or are hexadecimal. Rejecting those costs a third as much as a regex match.
# Decimal commas are also rejected, since each would trigger an expensive exception inside the cast.
_PARSE_DECIMAL_SQL = """
    CASE WHEN {text} >= '+' AND substr({text}, -1) >= '.' AND substr({text}, -1) <= '9'
          AND NOT (contains({text}, 'x') OR contains({text}, 'X') OR contains({text}, ','))
         THEN try_cast({text} AS DOUBLE) END
"""


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, allowing a ``T`` and fractional seconds."""
    text = as_column(text).cast("string")
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(name: str, unless: str | None = None) -> Column:
    """Parse a string column as a finite decimal number, with optional sign, exponent and spaces.

    Also returns null for rows that match the SQL predicate ``unless``.
    """
    number_sql = _PARSE_DECIMAL_SQL.format(text=f"trim({quoted(name)})")
    return null_if_not_finite(
        f"if({unless}, NULL, {number_sql})" if unless else number_sql
    )


def strip_unit(text: ColumnOrName, unit: str) -> Column:
    """Remove all occurrences of ``unit`` (case-sensitive) to prepare a string for ``parse_number``."""
    return F.replace(as_column(text).cast("string"), F.lit(unit))


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that later filters are not pushed through it.

    Catalyst pushes a filter through a projection by inlining the expression, which would reparse
    every value for each predicate. It does not push a filter through a generator.
    """
    return F.explode(F.array(expression))
