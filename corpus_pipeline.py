"""Five-stage pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` columns and ignore any others. Every stage accepts empty
input. This module belongs to ``airshed.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.mixing import apply_mix
from airshed.llm.quality import drop_low_quality
from airshed.llm.queries import encode_and_verify, read_table
from airshed.llm.secret_scan import mask_secrets
from airshed.llm.simhash import drop_near_duplicates
from airshed.storage.lake import HadoopPath, whole_job
from airshed.storage.tables import Workspace, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. All rows are kept, and null text stays null."""
    masked_df = mask_secrets(docs.select(*DOCUMENT_COLUMNS))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each row zero, one or two times with the same ID."""
    return apply_mix(docs.select(*DOCUMENT_COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token IDs (none for null text) and verify by decoding."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", hide_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage, writing Parquet to the shared directory. Only the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    result_path = HadoopPath.scratch(spark, "corpus")
    with Workspace(spark, "stages") as workspace:
        output_paths = [*(workspace.place() for _ in STAGES[1:]), result_path]
        for (_, stage), output_path in zip(STAGES, output_paths):
            with whole_job(spark):
                docs = write_table(stage(spark, docs, sf_dir), output_path).rows
    return docs
