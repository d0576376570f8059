"""Type casting, validation, deduplication and feature derivation for raw time series."""
