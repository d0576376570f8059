"""Air quality analytics on Apache Spark, from raw sensor and station data to rider advice."""

__version__ = "0.1.0"
