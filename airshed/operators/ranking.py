"""Ranking operators: keep-first deduplication, top-k, deterministic sampling and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName
from airshed.operators.frames import create_local_df
from airshed.storage.tables import materialise

SEED = 42

_SAMPLE_BUCKETS = 256


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_no``.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition
    sends at most ``limit`` rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by keeping the first row per key; null keys compare equal.

    List the most selective key first. ``dropDuplicates`` is avoided because it keeps an arbitrary
    row, which would make the result non-deterministic.
    """
    return top_per_key(df, keys, order_by, 1).drop("rank_no")


def sample_fixed_size(
    df: DataFrame, size: int, id_col: str, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly, overall or per stratum; keep all rows if there are fewer.

    Selects the rows with the lowest seeded hash of their ID, so the sample is independent of row
    order and partitioning. A partial top-k first runs over a fixed number of buckets of input
    partitions, which bounds the input to the final top-k regardless of the partition count.
    """
    hash_order = [F.xxhash64(F.lit(seed), id_col), F.col(id_col)]
    bucketed_df = df.withColumn("_heat", F.spark_partition_id() % _SAMPLE_BUCKETS)
    candidates_df = top_per_key(
        bucketed_df, ["_heat", *strata], hash_order, size
    ).select(df.columns)
    if strata:
        return top_per_key(candidates_df, strata, hash_order, size).select(df.columns)
    return candidates_df.orderBy(*hash_order).limit(size)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``value`` over all preceding rows, sorted by ``order_by``.

    Range partitions are summed in parallel. Only their totals, one per shuffle partition, are
    collected to the driver.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialise(partitioned_df, "ranges")
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    prefix_sums = accumulate((total or 0 for _, total in totals), initial=0)
    offsets = [
        {"_range": partition, "_base": offset}
        for (partition, _), offset in zip(totals, prefix_sums)
    ]
    offsets = create_local_df(df.sparkSession, "_range int, _base bigint", offsets)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_base") + F.zeroifnull(F.sum(value).over(window))
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, prefix_sum.alias(output_col)
    )
