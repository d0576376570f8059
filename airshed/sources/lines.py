"""Helpers for extracting lines and cells from landed text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName


def split_file_lines(limit: int = -1) -> Column:
    """Split ``file_text`` on LF or CRLF, into at most ``limit`` elements if given."""
    return F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n", limit)


def explode_data_lines(files: DataFrame, header_line: int) -> DataFrame:
    """Explode ``file_text`` into a row per non-empty ``line`` after the header, with ``line_no``."""
    return (
        files.select("*", F.posexplode(split_file_lines()).alias("line_no", "line"))
        .drop("file_text")
        .withColumn("line_no", F.col("line_no") + 1)
        .filter((F.col("line_no") > header_line) & (F.col("line") != ""))
    )


def count_data_lines(header_line: int) -> Column:
    """Count the rows that ``explode_data_lines`` would produce for a file."""
    lines = split_file_lines()
    data_lines = F.slice(lines, header_line + 1, F.size(lines))
    return F.size(F.array_remove(data_lines, "")).cast("bigint")


def index_of(names: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name``, or -1 if not found."""
    return (F.array_position(names, name) - 1).cast("int")


def cell_at(cells: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the cell at ``index``, or null if it is empty or out of bounds."""
    return F.nullif(F.get(cells, index), F.lit(""))
