"""Partition tuning that keeps task sizes stable as a feed grows.

The feeds compress 20-30x in Parquet. Spark sizes scans by bytes on disk, so by default a single
task would sort gigabytes of rows, and the shuffle partition count is fixed regardless of input size.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from airshed.session import get_shuffle_partitions
from airshed.storage.lake import HadoopPath

ENABLED_KEY = "spark.airshed.sizeTasks"

# Below this size on disk, tasks are small regardless of configuration.
SMALL_FEED_BYTES = 16 << 20

# Adaptive query execution coalesces any undersized partitions.
BYTES_PER_PARTITION = 4 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def tune_task_sizes(spark: SparkSession, path: str) -> None:
    """Tune scan and shuffle partitions for the feed at ``path``, unless ``ENABLED_KEY`` is false.

    Task sizes are only ever reduced. The settings are not restored, because DataFrames are planned
    lazily.
    """
    if spark.conf.get(ENABLED_KEY, "true").lower() == "false":
        return
    n_bytes = HadoopPath(spark, path).matched_size()
    if n_bytes < SMALL_FEED_BYTES:
        return
    for setting, max_bytes in _MAX_SIZE_SETTINGS.items():
        if _parse_byte_size(spark.conf.get(setting)) > max_bytes:
            spark.conf.set(setting, max_bytes)
    n_partitions = n_bytes // BYTES_PER_PARTITION
    if n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
