"""Parse landed station sheets: two preamble lines, a header line, then ``;``-delimited rows.

The two stations appear side by side with the same headers, and each value's status is in the cell
to its right. The column layout is resolved once per file and applied to its lines without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.feeds import STATION_MEASURES, STATUS_OK, invalid_status_sql
from airshed.functions.numeric import holds
from airshed.functions.parsing import (
    prevent_filter_pushdown,
    parse_number,
    parse_timestamp,
)
from airshed.sources.lines import (
    cell_at,
    explode_data_lines,
    split_file_lines,
    index_of,
)
from airshed.sources.tables import SHEET_CELLS

HEADER_LINE = 3

TIME_HEADER = "Data/Hora"
MAIN_STATUS_HEADER = "Status PM25"

# Header prefix for each measure. Station b uses the same prefixes, except for radiation.
HEADER_PREFIXES = {
    "pm25": "PM25",
    "pm10": "PM10",
    "pts": "PTS",
    "wind_dir": "DirVento",
    "wind_speed": "VelVento",
    "temp": "TempAr",
    "rh": "RH",
    "press": "Press_Ar",
    "rad": "RadSol",
    "rain": "Rain",
    "so2": "SO2_",
    "no": "NO_",
    "no2": "NO2_",
    "nox": "NOx_",
    "o3": "O3_",
    "co": "CO_",
}
SECOND_RADIATION_HEADER = "Radiação"


def _extract_headers() -> Column:
    return F.split(F.get(split_file_lines(HEADER_LINE + 1), HEADER_LINE - 1), ";")


def has_time_column() -> Column:
    """Check whether a file's header contains the required timestamp column."""
    return holds(F.array_contains(_extract_headers(), TIME_HEADER))


def _suffix_duplicate_names(names: Column) -> Column:
    """Disambiguate duplicate names: the second gets the suffix ``.1``, the third ``.2``."""

    def add_suffix(name: Column, index: Column) -> Column:
        n_prior = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.when(n_prior == 0, name).otherwise(
            F.concat_ws(".", name, n_prior.cast("string"))
        )

    return F.transform(names, add_suffix)


def _is_status(header: Column) -> Column:
    return holds(header.rlike("(?i)status"))


def _status_position(value_index: Column) -> Column:
    """Return the status column index for the value at ``value_index``, or null if it has none."""
    status_index = value_index + 1
    return F.when(
        (value_index >= 0) & _is_status(F.get("titles", status_index)), status_index
    )


def _with_headers(files: DataFrame) -> DataFrame:
    files_with_headers = files.filter(has_time_column()).withColumn(
        "titles", _extract_headers()
    )
    return files_with_headers.withColumn("time_at", index_of("titles", TIME_HEADER))


def _split_lines(files: DataFrame) -> DataFrame:
    lines = explode_data_lines(files, HEADER_LINE).withColumn(
        "cells", F.split("line", ";")
    )
    return lines.withColumn("sheet_time", cell_at("cells", "time_at"))


def read_cells(files: DataFrame) -> DataFrame:
    """Unpivot sheets to one row per value column and timestamped line, with the cell's status.

    Columns with unknown headers are included. A value is null if it is non-numeric or its status
    marks it invalid. Values are not clipped.
    """
    columns = F.transform(
        _suffix_duplicate_names(F.col("titles")),
        lambda header, index: F.struct(
            header.alias("title"),
            index.alias("value_at"),
            _status_position(index).alias("status_at"),
        ),
    )
    value_columns = F.filter(
        columns,
        lambda column: (column["title"] != TIME_HEADER) & ~_is_status(column["title"]),
    )
    # Use inline_outer: with inline, Catalyst infers a filter that recomputes the layout per header.
    return (
        _split_lines(_with_headers(files).withColumn("layout", value_columns))
        .withColumn(
            "measured_at", prevent_filter_pushdown(parse_timestamp("sheet_time"))
        )
        .filter(F.col("measured_at").isNotNull())
        .select(
            "file_id",
            "line_no",
            "site",
            "measured_at",
            "cells",
            F.inline_outer("layout"),
        )
        .filter(F.col("title").isNotNull())
        .withColumns(
            {
                "status": cell_at("cells", "status_at"),
                "text": F.get("cells", "value_at"),
            }
        )
        .withColumn("value", parse_number("text", unless=invalid_status_sql("status")))
        .select("file_id", "line_no", "title", "site", "measured_at", "status", "value")
    )


def _layout_key(station: str, measure: str) -> str:
    """Return the lookup key for a station's measure: its header prefix and any duplicate suffix."""
    if station == "a":
        return HEADER_PREFIXES[measure]
    return (
        SECOND_RADIATION_HEADER if measure == "rad" else f"{HEADER_PREFIXES[measure]}.1"
    )


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a raw sheet row of string cells, with its ``line_no``.

    File metadata columns are preserved. Missing measures are null. If a sheet has no PM2.5 status
    column, the status defaults to OK, so all its hours count as valid.
    """
    prefix_pattern = (
        "^(" + "|".join([*HEADER_PREFIXES.values(), SECOND_RADIATION_HEADER]) + ")"
    )
    prefixes = F.transform(
        "titles",
        lambda header: F.when(_is_status(header), "").otherwise(
            F.regexp_extract(header, prefix_pattern, 1)
        ),
    )

    def get_cell_indices(key: Column) -> Column:
        value_index = index_of("starts", key)
        return F.array(value_index, _status_position(value_index))

    keys = [
        _layout_key(station, measure)
        for station, measures in STATION_MEASURES.items()
        for measure in measures
    ]
    files_with_layout = (
        _with_headers(files)
        .withColumn("starts", prefixes)
        .withColumn("starts", _suffix_duplicate_names(F.col("starts")))
        .withColumn("layout", F.flatten(F.transform(F.lit(keys), get_cell_indices)))
        .withColumn("main_status_at", index_of("titles", MAIN_STATUS_HEADER))
    )

    ordered_cells = F.transform("layout", lambda index: cell_at("cells", index))
    cells = {name: F.get("in_order", index) for index, name in enumerate(SHEET_CELLS)}
    cells["a_pm25_status"] = F.when(F.col("main_status_at") < 0, STATUS_OK).otherwise(
        cell_at("cells", "main_status_at")
    )
    lines = _split_lines(files_with_layout).withColumn("in_order", ordered_cells)
    return lines.select(
        *files.drop("file_text").columns,
        "line_no",
        "sheet_time",
        *[cell.alias(name) for name, cell in cells.items()],
    )
