"""Corpus processing jobs. Each reads one input path and writes its full output to a new path."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airshed.llm import quality, range_join, secret_scan, simhash, url_filter, warc
from airshed.llm.boilerplate import extract_main_text
from airshed.llm.mixing import MixConfig, apply_mix
from airshed.llm.piece_coding import encode_pieces
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.url_filter import ALLOW, BLOCK, UrlRule
from airshed.session import build_session
from airshed.storage.lake import HadoopPath, whole_job

log = logging.getLogger(__name__)


def _rows(table: HadoopPath) -> DataFrame:
    return table.spark.read.parquet(table.path)


def _extract(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Extract the main text from each page."""
    extract_main_text(_rows(source)).write.parquet(out.path)


def _archive(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Store pages as dictionary-compressed WARC files."""
    warc.write_archives(_rows(source), out)


def _restore(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Restore a table of pages from a folder of WARC files."""
    warc.restore_pages(warc.read_archives(source)).write.parquet(out.path)


def _urls(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Allow or block each page's URL using the given rules, falling back to a tree-based model."""
    pages = _rows(source)
    if args.labelled:
        labelled = source.spark.read.parquet(args.labelled)
    else:
        labelled = url_filter.label_by_terms(pages)
    patterns_by_verdict = {ALLOW: args.allow, BLOCK: args.block}
    rules = [
        UrlRule.parse(verdict, pattern)
        for verdict, patterns in patterns_by_verdict.items()
        for pattern in patterns
    ]
    model = url_filter.train_url_model(labelled)
    url_filter.classify_urls(pages, rules, model).write.parquet(out.path)


def _vectors(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Group the embeddings within each label by cosine similarity."""
    range_join.group_similar_embeddings(_rows(source), args.min_cosine).write.parquet(
        out.path
    )


def _quality(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Drop documents that are outliers for their language and source."""
    quality.drop_low_quality(_rows(source), args.false_alarm_rate).write.parquet(
        out.path
    )


def _dedup(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Keep one document from each group of exact or near duplicates."""
    deduplicated = simhash.drop_near_duplicates(
        _rows(source), args.shingle_words, args.max_distance
    )
    deduplicated.write.parquet(out.path)


def _mask(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Mask the credentials in each document."""
    secret_scan.mask_secrets(_rows(source), mask=args.mask).write.parquet(out.path)


def _mix(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Upsample or downsample documents to match the given source weights."""
    config = MixConfig(args.weights, args.budget, args.max_epochs, args.seed)
    apply_mix(_rows(source), config).write.parquet(out.path)


def _pieces(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Encode each document with a SentencePiece model."""
    encode_pieces(_rows(source), args.model).write.parquet(out.path)


def _tokens(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Store the documents' token ids as seekable Zstandard files."""
    write_token_files(_rows(source), out, args.tokenizer, args.end_id)


def _fetch(source: HadoopPath, out: HadoopPath, args: Namespace) -> None:
    """Read all documents, or only those with the given ids, from a folder of token files."""
    read_token_files(source, args.doc_ids).write.parquet(out.path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="python -m airshed.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "source", help="the Parquet table or folder of files to read"
        )
        subparser.add_argument("out", help="where to write; it must not exist yet")
        return subparser.add_argument

    add_command("extract", _extract)
    add_command("archive", _archive)
    add_command("restore", _restore)
    add_option = add_command("urls", _urls)
    add_option(
        "--labelled",
        help="table of url and blocked; else abusive host names give the labels",
    )
    add_option("--allow", nargs="+", default=[], help="rules such as example.org/docs/")
    add_option("--block", nargs="+", default=[], help="rules such as example.org/ads/")
    add_option = add_command("vectors", _vectors)
    add_option(
        "--min-cosine",
        type=float,
        default=range_join.MIN_COSINE,
        help="least that links",
    )
    add_option = add_command("quality", _quality)
    add_option(
        "--false-alarm-rate",
        type=float,
        default=quality.FALSE_POSITIVE_RATE,
        help="per document",
    )
    add_option = add_command("dedup", _dedup)
    add_option(
        "--shingle-words",
        type=int,
        default=simhash.SHINGLE_WORDS,
        help="words hashed together",
    )
    add_option(
        "--max-distance",
        type=int,
        default=simhash.MAX_HAMMING_DISTANCE,
        help="bits that may differ",
    )
    add_option = add_command("mask", _mask)
    add_option(
        "--mask", default=secret_scan.MASK, help="what to put in a secret's place"
    )
    add_option = add_command("mix", _mix)
    add_option(
        "--weights",
        type=float,
        nargs="+",
        default=MixConfig.weights,
        help="by source name, in turn",
    )
    add_option(
        "--budget",
        type=float,
        default=MixConfig.budget,
        help="the mix's size over the corpus's",
    )
    add_option(
        "--max-epochs",
        type=float,
        default=MixConfig.max_epochs,
        help="most passes over a source",
    )
    add_option(
        "--seed",
        type=int,
        default=MixConfig.seed,
        help="decides which documents are taken",
    )
    add_option = add_command("pieces", _pieces)
    add_option("--model", required=True, help="SentencePiece model file")
    add_option = add_command("tokens", _tokens)
    add_option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    add_option = add_command("fetch", _fetch)
    add_option("--doc-ids", type=int, nargs="+", help="the documents to decompress")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if the output path already exists."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    out = HadoopPath(spark, args.out)
    if out.exists():
        log.error("%s exists already", out.path)
        return 1
    with whole_job(spark):
        args.run(HadoopPath(spark, args.source), out, args)
    return 0
