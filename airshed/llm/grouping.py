"""Group aggregates and lookups that tolerate skew, such as one key with a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airshed.operators.joins import salted_join
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import write_table

BROADCAST_BYTES = 16 << 20

# Each salt takes one bit of a 64-bit mask.
_NUM_SALTS = 64


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are salted on the ``salt_by`` column, and a group's aggregates are replicated only to the
    salts that its rows use: once for a single row, 64 times for a hot key. Both sides of the join
    are plain shuffles, which adaptive query execution can split further. Rows with a null key get
    null aggregates. ``df`` is read twice.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    salted = df.withColumn("_salt", salt)
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_salt"))
    aggregated = (
        salted.groupBy(*keys)
        .agg(
            F.bit_or(salt_bit).alias("_salts"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
        .filter(F.getbit("_salts", "_salt") == 1)
    )
    return salted.join(aggregated, [*keys, "_salt"], "left").select(
        *df.columns, *aggregates
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per ``key``, whose size is measured on write."""

    rows: DataFrame
    key: str
    is_small: bool

    @classmethod
    def store(
        cls, df: DataFrame, key: str, path: HadoopPath, max_bytes: int = BROADCAST_BYTES
    ) -> LookupTable:
        """Write the table, marking it small if its uncompressed JSON is at most ``max_bytes``."""
        observation = Observation()
        n_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias(
            "n_bytes"
        )
        stored = write_table(df.observe(observation, n_bytes), path)
        return cls(
            stored.rows,
            key,
            not stored.n_rows or observation.get["n_bytes"] <= max_bytes,
        )

    def onto(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Left-join the table to ``df``, with a broadcast join if it is small, else a salted join."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.key, "left")
        return salted_join(df, self.rows, [self.key], salt_by, "left")
