"""Joins that tolerate key skew on the many side. None of them forces a broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.series import SeriesSpec
from airshed.session import get_shuffle_partitions

# Salt counts for replicating each key to all salts, and to only the salts it uses (sparse).
_SALTS = 16
_SPARSE_SALTS = 64


def _salt(spread_by: str, n_salts: int) -> Column:
    # Keep the salt non-nullable. For a nullable join key Catalyst infers a not-null filter, which
    # would hash every raw row at the scan.
    return F.coalesce(
        F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int"), F.lit(0)
    )


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join (``inner`` or ``left``) a large DataFrame to a summary with few rows per join key.

    Rows are salted by a hash of ``spread_by`` and the summary is replicated for every salt. Both
    sides are then plain shuffles, so adaptive query execution can still split a skewed partition,
    or broadcast the summary if runtime statistics show that it is small.
    """
    n_salts = min(_SALTS, get_shuffle_partitions(df.sparkSession))
    replicated_df = summary_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_df = df.withColumn("_salt", _salt(spread_by, n_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_first_occurrence_id(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the key's lowest ``id_col`` on duplicates; null on first occurrences.

    Rows with a null key are never duplicates. Each key is replicated only to the salts its rows
    use, so a typical single duplicate costs two rows while a hot key is still distributed.
    """
    salted_df = df.withColumn("_salt", _salt(id_col, _SPARSE_SALTS))
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_salt"))
    first_ids_df = (
        salted_df.groupBy(*keys)
        .agg(
            F.min(id_col).alias(output_col),
            F.count("*").alias("_copies"),
            F.bit_or(salt_bit).alias("_salts"),
        )
        .filter(F.col("_copies") > 1)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SPARSE_SALTS - 1))))
        .filter(F.getbit("_salts", "_salt") == 1)
        .select(*keys, "_salt", output_col)
    )
    duplicate_of = F.when(F.col(output_col) < F.col(id_col), F.col(output_col)).alias(
        output_col
    )
    return salted_df.join(first_ids_df, [*keys, "_salt"], "left").select(
        *df.columns, duplicate_of
    )


def with_series_mean(
    df: DataFrame, series: SeriesSpec, value_col: str, output_col: str
) -> DataFrame:
    """Add the mean of ``value_col`` over each row's whole series, joining on block and keys."""
    blocks_df = series.with_blocks(df)
    series_window = Window.partitionBy(*series.keys)
    means_df = (
        blocks_df.groupBy("_block", *series.keys)
        .agg(F.sum(value_col).alias("_sum"), F.count(value_col).alias("_n"))
        .withColumn(
            output_col,
            F.try_divide(
                F.sum("_sum").over(series_window), F.sum("_n").over(series_window)
            ),
        )
    )
    return blocks_df.join(means_df, ["_block", *series.keys], "left").select(
        *df.columns, output_col
    )
