"""Parse landed sensor CSV files using each file's own header.

``files`` has one row per file, with ``file_id``, ``site`` and the full ``file_text``. Spark's CSV
reader applies one column order to all files and loses line numbers, so lines are parsed here with
built-in functions and no shuffle. Malformed lines and files never fail the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.feeds import SENSOR_NUMBERS, SENSOR_OPTIONAL, SENSOR_REQUIRED
from airshed.functions.parsing import parse_number
from airshed.sources.lines import cell_at, explode_data_lines, index_of
from airshed.sources.tables import SENSOR_READINGS

HEADER_LINE = 1

FILE_COLUMNS = [
    name
    for name in SENSOR_READINGS.schema.names
    if name in SENSOR_REQUIRED + SENSOR_OPTIONAL
]

_FIRST_LINE_PATTERN = r"\A\uFEFF?([^\n]*?)(?:\r?\n|\z)"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def _extract_header() -> Column:
    return F.regexp_extract("file_text", _FIRST_LINE_PATTERN, 1)


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(_QUOTED_FIELD_PATTERN), inner).otherwise(field)


def _split_csv_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate headers, adding ``missing_required``, ``missing_optional`` and ``accepted``."""
    column_names = F.transform(F.split(_extract_header(), ","), _unquote)
    return files.withColumns(
        {
            "missing_required": F.array_except(F.lit(SENSOR_REQUIRED), column_names),
            "missing_optional": F.array_except(F.lit(SENSOR_OPTIONAL), column_names),
        }
    ).withColumn("accepted", F.size("missing_required") == 0)


def read_polls(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the accepted files into a raw reading with ``line_no``.

    File metadata columns are preserved. Missing columns and empty or missing fields are null.
    """
    files_with_layout = (
        check_headers(files)
        .filter("accepted")
        .withColumn("header", _extract_header())
        .withColumn("names", _split_csv_fields(F.col("header")))
        .withColumns({name: index_of("names", name) for name in FILE_COLUMNS})
    )
    return (
        explode_data_lines(files_with_layout, HEADER_LINE)
        .withColumn("fields", _split_csv_fields(F.col("line")))
        .withColumns({name: cell_at("fields", name) for name in FILE_COLUMNS})
        .withColumns({name: parse_number(name) for name in SENSOR_NUMBERS})
        .select(*files.drop("file_text").columns, "line_no", *FILE_COLUMNS)
    )
