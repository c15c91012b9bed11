"""CLI for running the corpus operators as Parquet-to-Parquet jobs: ``python -m launchlens.llm <command>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from launchlens.llm import (
    near_duplicates,
    packing,
    page_differencing,
    quality_classifier,
    resharding,
    secret_scan,
    toxicity,
    warc_bundles,
    weak_supervision,
    winnowing,
)
from launchlens.runtime import build_session, log
from launchlens.sources.parquet import UnreadableInput, read_parquet

_OPTIONS = {
    "source": {"help": "the input"},
    "out": {"help": "a folder that doesn't exist yet"},
    "labels": {"help": "Parquet table of doc_id and label (0 or 1)"},
    "benchmark": {"help": "Parquet table of item_id and text"},
    "shards": {"type": int, "help": "the new number of shards"},
    "tokenizer": {"help": "a tokenizer's JSON file"},
}


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, ["doc_id", "text"])


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, ["page_id", "url", "html"])


def archive(spark: SparkSession, source: str, out: str) -> None:
    """Write pages as WARC records in seekable bundles."""
    warc_bundles.write_archive(_read_pages(spark, source), out)


def unarchive(spark: SparkSession, source: str, out: str) -> None:
    """Convert a WARC archive to a Parquet table."""
    warc_bundles.read_archive(spark, source).write.parquet(out)


def extract(spark: SparkSession, source: str, out: str) -> None:
    """Extract the main text of each page as a document."""
    articles_df = page_differencing.extract_articles(_read_pages(spark, source))
    articles_df.selectExpr("page_id AS doc_id", "text", "url").write.parquet(out)


def filter_quality(spark: SparkSession, source: str, out: str) -> None:
    """Drop documents that fail the quality rules."""
    weak_supervision.drop_low_quality(_read_documents(spark, source)).write.parquet(out)


def score_quality(spark: SparkSession, source: str, labels: str, out: str) -> None:
    """Train a quality classifier on the labels and score each document."""
    docs_df = _read_documents(spark, source)
    network = quality_classifier.fit_quality_network(
        docs_df, read_parquet(spark, labels, ["doc_id", "label"])
    )
    quality_classifier.score_quality(docs_df, network).write.parquet(out)


def score_toxicity(spark: SparkSession, source: str, labels: str, out: str) -> None:
    """Learn a toxicity lexicon from the labels and score each document."""
    docs_df = _read_documents(spark, source)
    model = toxicity.fit_toxicity_model(
        docs_df, read_parquet(spark, labels, ["doc_id", "label"])
    )
    toxicity.score_toxicity(docs_df, model).write.parquet(out)


def deduplicate(spark: SparkSession, source: str, out: str) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    near_duplicates.drop_near_duplicates(_read_documents(spark, source)).write.parquet(
        out
    )


def decontaminate(spark: SparkSession, source: str, benchmark: str, out: str) -> None:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_parquet(spark, benchmark, ["item_id", "text"])
    winnowing.drop_contaminated(
        _read_documents(spark, source), benchmark_df
    ).write.parquet(out)


def redact(spark: SparkSession, source: str, out: str) -> None:
    """Redact secrets from every document."""
    docs_df = _read_documents(spark, source)
    secret_scan.redact_secrets(
        docs_df, secret_scan.fit_secret_tagger(docs_df)
    ).write.parquet(out)


def pack(spark: SparkSession, source: str, tokenizer: str, out: str) -> None:
    """Tokenize documents and pack them into padded training sequences."""
    packing.assemble_sequences(
        packing.pack_documents(_read_documents(spark, source), tokenizer)
    ).write.parquet(out)


def reshard(spark: SparkSession, source: str, shards: int, out: str) -> None:
    """Rebalance documents into equal-sized shards with minimal data movement."""
    resharding.reshard(spark, source, out, shards)


_JOBS = (
    archive,
    unarchive,
    extract,
    filter_quality,
    score_quality,
    score_toxicity,
    deduplicate,
    decontaminate,
    redact,
    pack,
    reshard,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 for unreadable input."""
    parser = argparse.ArgumentParser(
        prog="launchlens.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(f"--{name}", required=True, **_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    try:
        options.pop("job")(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except UnreadableInput as error:
        log.error("%s", error)
        return 1
    return 0
