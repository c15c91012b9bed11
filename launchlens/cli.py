"""Command-line interface. Run ``python -m launchlens <command>``, or pass ``__main__.py`` to spark-submit."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.config import PRODUCT_COL, LaunchRules
from launchlens.functions.epoch import TICKS_PER_SECOND
from launchlens.jobs import (
    categories,
    curate,
    datasets,
    feed_merge,
    ingest,
    launch_ranking,
    product_health,
    studies,
)
from launchlens.operators import curation
from launchlens.operators.sentiment import SentimentScorer
from launchlens.plans.directory import all_queries, listing
from launchlens.reports import activity
from launchlens.runtime import build_session, log, log_summary
from launchlens.sources import schemas
from launchlens.sources.parquet import UnreadableInput, read_parquet, read_review_files
from launchlens.streaming import (
    launch_index,
    live_sentiment,
    rolling_features,
    success_scoring,
)
from launchlens.streaming.batches import read_file_stream

_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "a name that 'queries' lists",
    },
    "study": {
        "choices": list(studies.STUDIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "folder holding the input tables as <table>.parquet",
    },
    "--save": {
        "help": "write the result to this new folder as Parquet instead of showing its first rows"
    },
    "--raw": {"required": True, "help": "folder of downloaded JSON Lines files"},
    "--reviews": {"required": True, "help": "Parquet file or folder of raw reviews"},
    "--meta": {"required": True, "help": "Parquet file or folder of product pages"},
    "--lexicon": {"required": True, "help": "Parquet file of the sentiment word list"},
    "--feed": {"required": True, "help": "Parquet file or folder of delivered reviews"},
    "--source": {"required": True, "help": "folder in which Parquet files arrive"},
    "--model": {"required": True, "help": "output folder of 'train' or 'run'"},
    "--out": {"required": True, "help": "output folder"},
    "--timestamp-unit": {
        "choices": list(TICKS_PER_SECOND),
        "default": "ms",
        "help": "epoch unit of --reviews",
    },
    "--min-early-reviews": {
        "type": int,
        "default": LaunchRules.min_early_reviews,
        "help": "bar for eligibility",
    },
    "--full-rules": {
        "action": "store_true",
        "help": "score text with the complete sentiment rules",
    },
    "--extras": {
        "help": "Parquet file of emoticons, emoji and idioms; implies --full-rules"
    },
    "--user": {"required": True, "help": "a user_id"},
    "--compact": {
        "action": "store_true",
        "help": "finish by writing the merged table as one snapshot",
    },
    "--interval": {
        "help": "keep running, with a batch every e.g. '5 minutes'; by default stop when caught up"
    },
    "--files-per-batch": {"type": int, "help": "most files to read in one batch"},
}
_REVIEWS = ("--reviews", "--timestamp-unit")
_LEXICON = ("--lexicon", "--full-rules", "--extras")
_STREAM = ("--source", "--out", "--interval", "--files-per-batch")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _read_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_review_files(spark, {args.reviews: args.timestamp_unit})


def _build_scorer(spark: SparkSession, args: Namespace) -> SentimentScorer:
    extras = (
        read_parquet(spark, args.extras, schemas.EXTRAS.names) if args.extras else None
    )
    lexicon = read_parquet(spark, args.lexicon, schemas.LEXICON.names)
    return SentimentScorer(lexicon, args.full_rules or extras is not None, extras)


def _rules(args: Namespace) -> LaunchRules:
    return LaunchRules(min_early_reviews=args.min_early_reviews)


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.feed, ["delivery_id", *schemas.REVIEWS.names])


def _read_source_stream(
    spark: SparkSession, args: Namespace, schema: StructType = schemas.FEED
) -> DataFrame:
    return read_file_stream(spark, args.source, schema, args.files_per_batch)


@_register_command("ingest", "--raw", "--out")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest JSON Lines downloads into the raw review and page tables."""
    for kind in ingest.DUMP_KINDS:
        ingest.ingest_dumps(spark, args.raw, args.out, kind)
        valid_count, rejected_count = (
            read(spark, args.out, kind).count()
            for read in (ingest.raw_table, ingest.rejected_lines)
        )
        log.info(
            "%s: %d rows, %d lines set aside",
            ingest.raw_table_path(args.out, kind),
            valid_count,
            rejected_count,
        )


@_register_command("export-csv", "--raw", "--out")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export each category that has both review and metadata files to CSV."""
    log_summary("Exported", ingest.export_categories(spark, args.raw, args.out))


@_register_command("prepare", "--raw", *_LEXICON, "--out", "--min-early-reviews")
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Ingest, curate and label a separate dataset for each category that has both review and metadata files."""
    products = categories.prepare_categories(
        spark, args.raw, args.out, _build_scorer(spark, args), _rules(args)
    )
    log_summary("Products", products.groupBy("category", "keep_product").count())


@_register_command("curate", *_REVIEWS, "--meta", "--out", "--min-early-reviews")
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Write the product index and the reviews and pages of eligible products."""
    tables = curate.run_curation(
        spark, args.reviews, args.meta, args.out, _rules(args), args.timestamp_unit
    )
    log_summary(
        "Sanity checks",
        curation.sanity_checks(tables.index, tables.reviews, tables.pages),
    )


@_register_command("features", *_REVIEWS, *_LEXICON, "--out")
def _features(spark: SparkSession, args: Namespace) -> None:
    """From the curated tables in the output folder, write the model table and the recent launches' features."""
    tables = curate.read_curated(spark, args.out)
    scorer = _build_scorer(spark, args)
    datasets.write_model_table(tables.window_reviews, tables.index, scorer, args.out)
    launch_ranking.write_recent_features(
        _read_reviews(spark, args), tables.index, scorer, args.out
    )


@_register_command("train", "--out")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the recommended model on the model table in the output folder and save it there."""
    launch_ranking.write_success_model(spark, args.out)


@_register_command("rank", "--out")
def _rank(spark: SparkSession, args: Namespace) -> None:
    """Rank the recent launches in the output folder with the saved model."""
    launch_ranking.write_ranking(spark, args.out).orderBy("launch_rank").show(
        truncate=False
    )


@_register_command(
    "run", *_REVIEWS, "--meta", *_LEXICON, "--out", "--min-early-reviews"
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run curate, features, train and rank end to end."""
    ranking = launch_ranking.run_launch_ranking(
        spark,
        args.reviews,
        args.meta,
        _build_scorer(spark, args),
        args.out,
        _rules(args),
        args.timestamp_unit,
    )
    ranking.orderBy("launch_rank").show(truncate=False)


@_register_command(
    "health", *_REVIEWS, "--meta", *_LEXICON, "--out", "--min-early-reviews"
)
def _health(spark: SparkSession, args: Namespace) -> None:
    """Write the table behind the product health dashboard."""
    tables = _read_reviews(spark, args), read_parquet(spark, args.meta, [PRODUCT_COL])
    health = product_health.write_product_health(
        *tables, _build_scorer(spark, args), args.out, _rules(args)
    )
    log_summary("Products", health.groupBy("stage").count())


@_register_command("reviewer", *_REVIEWS, "--user")
def _show_reviewer(spark: SparkSession, args: Namespace) -> None:
    """Show a user's rating profile and repeat-review activity."""
    activity.user_profile(_read_reviews(spark, args), args.user).show(vertical=True)


@_register_command("study", "study", "--out")
def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Evaluate, compare or explain models on the model table in the output folder."""
    studies.run_study(spark, args.out, args.study).show(60, truncate=60)


@_register_command("variants", *_REVIEWS, "--meta", *_LEXICON, "--out")
def _write_variants(spark: SparkSession, args: Namespace) -> None:
    """Write the two CSV datasets of the 90-day variant study."""
    pages = read_parquet(spark, args.meta, [PRODUCT_COL])
    dataset = datasets.write_variant_dataset(
        _read_reviews(spark, args), _build_scorer(spark, args), args.out
    )
    datasets.write_merged_variant_dataset(dataset, pages, args.out)


@_register_command("merge-feed", *_REVIEWS, "--feed", "--out", "--compact")
def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert deliveries into the merged review table."""
    store = feed_merge.review_store(_read_reviews(spark, args), args.out)
    feed_merge.apply_deliveries(store, _read_deliveries(spark, args))
    if args.compact:
        store.compact()


@_register_command("refresh-index", *_REVIEWS, "--feed", "--out", "--min-early-reviews")
def _refresh_index(spark: SparkSession, args: Namespace) -> None:
    """Upsert changes from new deliveries into the stored product index."""
    index = feed_merge.refresh_stored_index(
        _read_reviews(spark, args),
        _read_deliveries(spark, args),
        args.out,
        _rules(args),
    )
    log_summary("Products", index.groupBy("change").count())


@_register_command("stream-launch-index", *_STREAM, "--min-early-reviews")
def _stream_launch_index(spark: SparkSession, args: Namespace) -> None:
    """Update launches and window counts as review files arrive."""
    reviews = _read_source_stream(spark, args, schemas.REVIEWS)
    launch_index.start_launch_index(
        reviews, args.out, _rules(args), args.interval
    ).awaitTermination()


@_register_command("stream-rolling-features", *_STREAM)
def _stream_rolling_features(spark: SparkSession, args: Namespace) -> None:
    """Update rolling 28-day features as deliveries arrive."""
    rolling_features.start_rolling_features(
        _read_source_stream(spark, args), args.out, args.interval
    ).awaitTermination()


@_register_command("stream-sentiment", *_STREAM, "--meta", *_LEXICON)
def _stream_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Score the sentiment of each delivery and enrich it with the product's store."""
    deliveries = _read_source_stream(spark, args)
    pages = read_parquet(spark, args.meta, [PRODUCT_COL, "store"])
    query = live_sentiment.start_live_sentiment(
        deliveries, pages, _build_scorer(spark, args), args.out, args.interval
    )
    query.awaitTermination()


@_register_command(
    "stream-scores", *_STREAM, *_REVIEWS, *_LEXICON, "--model", "--min-early-reviews"
)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Update success scores for products absent from the raw reviews as deliveries arrive."""
    inputs = (
        _read_source_stream(spark, args),
        _read_reviews(spark, args),
        _build_scorer(spark, args),
    )
    success_scoring.start_success_scoring(
        *inputs, args.model, args.out, _rules(args), args.interval
    ).awaitTermination()


@_register_command("query", "name", "--data", "--save")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined queries."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save, mode="errorifexists")
    else:
        result.show(60, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="launchlens", description="Early product success analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for unreadable input or failed validation."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(listing())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (UnreadableInput, FileNotFoundError, datasets.TableValidationError) as error:
        log.error("%s", error)
        return 1
    return 0
