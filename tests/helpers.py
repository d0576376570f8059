"""Helpers for building small raw tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airshed.operators.frames import as_schema, create_local_df
from airshed.sources.tables import (
    ALL_TABLES,
    LANDED_FILES,
    SENSOR_READINGS,
    STATION_SHEETS,
    Table,
)

START = datetime(2024, 1, 1)

# Ties may round either way, so rounded columns can differ by one in the last decimal place.
_ROLLING_TOLERANCES = {
    f"{metric}_{feature}": 1e-3
    for metric in ("aqi", "pm25")
    for feature in ("roll3h", "roll6h", "roll24h", "delta1h")
}
_TWO_DECIMAL_COLUMNS = {
    "sensor_stats": "aqi_mean aqi_max aqi_std pm25_mean temp_mean rh_mean",
    "pollutant_describe": "mean std minimum p25 p50 p75 maximum",
    "cross_source_validation": "station_pm25_mean sensor_aqi_mean",
}


def get_tolerances(query_name: str) -> dict[str, float]:
    return _ROLLING_TOLERANCES | dict.fromkeys(
        _TWO_DECIMAL_COLUMNS.get(query_name, "").split(), 1e-2
    )


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_sensor_row(
    reading_id: int, created_at: object = START, sensor: str | None = "s", **columns
) -> dict:
    """Build a raw sensor row that passes cleaning by default; ``columns`` overrides its values."""
    return {
        "reading_id": reading_id,
        "landed_at": at(hours=1),
        "site": "town",
        "created_at": None if created_at is None else str(created_at),
        "sensor_location": sensor,
        "aqi": 10.0,
        "pm25": 2.5,
        "aqi_category": "Bom",
        "temperature": "21°C",
        "humidity": "60%",
        "wind_speed": "5 km/h",
    } | columns


def make_sheet_row(
    sheet_row_id: int, sheet_time: object = START, site: str = "town", **cells
) -> dict:
    """Build a raw sheet row with a valid main-station reading, casting cell values to strings."""
    row = {"sheet_time": sheet_time, "a_pm25": 10, "a_pm25_status": "Ok"} | cells
    landed_at = row.pop("landed_at", at(days=1))
    string_cells = {
        name: None if cell is None else str(cell) for name, cell in row.items()
    }
    return {
        "sheet_row_id": sheet_row_id,
        "landed_at": landed_at,
        "site": site,
    } | string_cells


def make_file_row(file_id: int, text: str, feed: str = "sensor", **columns) -> dict:
    """Build a row for the ``landed_files`` table."""
    return {
        "file_id": file_id,
        "landed_at": at(hours=1),
        "feed": feed,
        "site": "town",
        "file_name": f"file{file_id}.csv",
        "modified_at": START,
        "file_text": text,
    } | columns


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = as_schema(schema).names
    return create_local_df(
        spark, schema, [dict(zip(column_names, row, strict=True)) for row in rows]
    )


def make_sensor_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, SENSOR_READINGS.schema, list(rows))


def make_sheet_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, STATION_SHEETS.schema, list(rows))


def make_file_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, LANDED_FILES.schema, list(rows))


def write_rows(path: Path | str, table: Table, rows: Iterable[Mapping]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )
    return str(path)


def write_data_dir(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every raw table to ``data_dir``; tables not in ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        write_rows(table.path(str(data_dir)), table, rows_by_table.get(table.name, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return pa.table(connection.sql(sql))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns with nulls last."""
    records = df.toArrow().to_pylist()
    return sorted(
        records, key=lambda row: [(row[name] is None, row[name]) for name in order_by]
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in collect_records(df, *order_by)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=tolerance + 1e-9
        )
    if isinstance(left, list) and isinstance(right, list) and len(left) == len(right):
        return all(_values_match(a, b, tolerance) for a, b in zip(left, right))
    return left == right


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        tolerance = (tolerances or {}).get(name, 0.0)
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for index, (left, right) in enumerate(pairs):
            assert _values_match(
                left, right, tolerance
            ), f"{name} is {left!r}, not {right!r}, in {actual.slice(index, 1).to_pylist()[0]}"
