"""Read raw rows from landed text files of any number and size, using each file's own header.

Files are divided into line-aligned *splits*, each prefixed with the file's header, so the parsers
for small files can also process large ones in parallel. Splits are numbered in file order
(``piece_no``). A row ID holds the split number in its high bits and the line number in its low bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.feeds import SENSOR
from airshed.operators.ranking import with_exclusive_prefix_sum
from airshed.sources import sensor_files, sheet_files
from airshed.sources.lines import count_data_lines
from airshed.sources.tables import FEED_TABLES
from airshed.storage.raw_files import fetch_splits

PIECE_BYTES = 16 * 1024 * 1024

_SPLITS_PER_TASK = 8
_LINE_BITS = 32

# Start above the raw tables' ID range so IDs of rows read from files never collide with theirs.
_FIRST_ROW_ID = 1 << 62


def file_modified_at() -> Column:
    """Return the modification time of a row's source file, in UTC."""
    local_time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), local_time)


def list_files(
    spark: SparkSession, feed: str, path: str, site: str, first_id: int = 0
) -> DataFrame:
    """List a site's landed files at ``path``, with ``uri`` and ``size_bytes`` but no content.

    File IDs are assigned in order of modification time.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.select(
        F.lit(feed).alias("feed"),
        F.lit(site).alias("site"),
        F.substring_index("path", "/", -1).alias("file_name"),
        file_modified_at().alias("modified_at"),
        file_modified_at().alias("landed_at"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("length").alias("size_bytes"),
    )
    indexed = with_exclusive_prefix_sum(
        files, [F.col("modified_at"), F.col("uri")], F.lit(1), "file_id"
    )
    return indexed.withColumn("file_id", F.col("file_id") + first_id)


def plan_file_splits(files: DataFrame) -> DataFrame:
    """Return one row per file split, numbered by ``piece_no``, as input for ``fetch_splits``.

    The listing itself is tiny, so the task count is based on the total size of the listed files.
    """
    size = F.col("size_bytes")
    n_splits = F.greatest(F.ceil(size / PIECE_BYTES), F.lit(1))
    indexed = with_exclusive_prefix_sum(
        files, [F.col("file_id"), F.col("uri")], n_splits, "piece_no"
    )
    n_bytes = indexed.agg(F.sum(size)).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    header_lines = F.when(F.col("feed") == SENSOR, sensor_files.HEADER_LINE)
    split_index = F.col("piece")
    exploded = indexed.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_splits - 1))
    )
    splits = exploded.withColumns(
        {
            "piece_no": F.col("piece_no") + split_index,
            "header_lines": header_lines.otherwise(sheet_files.HEADER_LINE),
            "start": split_index * PIECE_BYTES,
            "end": F.least((split_index + 1) * PIECE_BYTES, size),
        }
    )
    n_tasks = max(n_bytes // (PIECE_BYTES * _SPLITS_PER_TASK), parallelism)
    return splits.drop("piece").repartitionById(n_tasks, F.col("piece_no").cast("int"))


def read_splits(feed: str, splits: DataFrame) -> DataFrame:
    """Fetch one feed's splits and parse them with ``parse_raw_rows``."""
    return parse_raw_rows(feed, fetch_splits(splits.filter(F.col("feed") == feed)))


def validate_headers(splits: DataFrame) -> DataFrame:
    """Flag splits with a valid header as ``accepted`` and add their data line count as ``n_raw``."""
    is_sensor = F.col("feed") == SENSOR
    accepted = F.when(is_sensor, F.col("accepted")).otherwise(
        sheet_files.has_time_column()
    )
    n_lines = F.when(is_sensor, count_data_lines(sensor_files.HEADER_LINE)).otherwise(
        count_data_lines(sheet_files.HEADER_LINE)
    )
    return (
        sensor_files.check_headers(splits)
        .select(*splits.columns, accepted.alias("accepted"))
        .withColumn("n_raw", F.when(F.col("accepted"), n_lines))
    )


def parse_raw_rows(feed: str, splits: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse accepted splits into the feed's raw table schema, preceded by ``extra_columns``."""
    reader = sensor_files.read_polls if feed == SENSOR else sheet_files.read_sheet_rows
    parsed = reader(
        splits.select("file_id", "piece_no", "site", "landed_at", "file_text")
    )
    id_column, *data_columns = FEED_TABLES[feed].schema.names
    row_id = _FIRST_ROW_ID + F.shiftleft("piece_no", _LINE_BITS) + F.col("line_no")
    return parsed.select(*extra_columns, row_id.alias(id_column), *data_columns)


def get_split_number(feed: str) -> Column:
    """Extract ``piece_no`` from the feed's row ID; negative for rows from a raw table."""
    id_column = FEED_TABLES[feed].schema.names[0]
    return F.shiftright(id_column, _LINE_BITS) - (_FIRST_ROW_ID >> _LINE_BITS)
