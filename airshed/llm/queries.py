"""Queries that run each operator on its full input table, all taking ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages`` and ``embeddings`` as ``<table>.parquet``. Output goes
to new scratch paths in the session's shared folder. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import boilerplate, mixing, quality, range_join, simhash, url_filter
from airshed.llm.files import get_tokenizer_path
from airshed.llm.piece_coding import encode_pieces
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.url_filter import ALLOW, BLOCK, UrlRule
from airshed.llm.warc import read_archives, write_archives
from airshed.storage.lake import HadoopPath

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL that defines a query's expected output."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text without host boilerplate, and its length in code points."""
    texts = boilerplate.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    output_dir = HadoopPath.scratch(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_archives(output_dir).drop("url", "payload")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98), group and keep flag."""
    return range_join.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``round_trip`` and ``n_pieces``; null text counts as empty."""
    encoded = encode_pieces(documents, get_tokenizer_path(PIECE_MODEL))
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to a tree model trained on abusive hostnames."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_terms(pages))
    return url_filter.classify_urls(pages, URL_RULES, model)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, Mahalanobis distance from its peer group and keep flag."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = HadoopPath.scratch(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
        word_by_word=True,
    )
    stored_tokens = read_token_files(output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
