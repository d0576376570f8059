"""Structured Streaming jobs over the raw feeds.

Data can arrive days late and must not be dropped, so no job uses a watermark. Historical state is
stored in Parquet tables partitioned by day or week, and each batch reads only the partitions it
affects. Spark's state store never holds more than one row per sensor.
"""
