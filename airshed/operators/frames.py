"""Helpers for creating, validating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise an error listing any missing columns, before data is read. Names are case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"mandatory columns are absent: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``; missing columns and failed casts become null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    present = set(df.columns)
    sources = {
        name: F.col(name) if name in present else F.lit(None) for name in schema.names
    }
    return df.select(
        [sources[f.name].try_cast(f.dataType).alias(f.name) for f in schema]
    )


def as_schema(schema: StructType | str) -> StructType:
    """Return a ``StructType``, also accepting a DDL string as Spark's readers do."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession,
    schema: StructType | str,
    records: Sequence[Mapping[str, object]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame with size statistics, without starting a Python worker."""
    schema = as_schema(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def round_float_columns(df: DataFrame, digits: int) -> DataFrame:
    """Round every double column using half-even rounding."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: F.bround(name, digits) for name in double_cols})


def densify_axis(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    points: range,
    fill_values: Mapping[str, float],
) -> DataFrame:
    """Return one row per group for each point of a fixed axis, such as the 24 hours of a day.

    ``df`` must have at most one row per group and point. Columns in ``fill_values`` keep their
    existing values, including nulls; the fill value is used only for missing rows.
    """
    entries = F.collect_list(F.struct(axis, F.struct(*fill_values)))
    cell = F.try_element_at("_cells", F.col(axis))
    return (
        df.groupBy(*keys)
        .agg(F.map_from_entries(entries).alias("_cells"))
        .withColumn(axis, F.explode(F.sequence(F.lit(points[0]), F.lit(points[-1]))))
        .select(
            *keys,
            axis,
            *[
                F.when(cell.isNull(), fill_value).otherwise(cell[name]).alias(name)
                for name, fill_value in fill_values.items()
            ],
        )
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of few, expensive rows by ``key`` if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )
