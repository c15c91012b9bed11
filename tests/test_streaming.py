"""Test that each streaming query matches the batch result after a worst-case crash and restart."""

import datetime as dt
import math
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from launchlens.operators import timeline
from launchlens.plans import inputs
from launchlens.sources import schemas
from launchlens.sources.tables import load_feed, load_pages, load_reviews
from launchlens.sources.upsert_table import UpsertTable
from launchlens.streaming import batches, launch_index, live_sentiment, rolling_features
from launchlens.streaming.batches import read_file_stream
from tests.support import MS_PER_DAY, make_arrow_table, assert_same_rows, review


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run_with_a_crash(spark, odd_folder, inbox, monkeypatch):
    """Return a function that streams a table as four files, with one crash and restart.

    The crash occurs after the second micro-batch is written and compacted, but before Spark marks it as committed.
    """

    def run(table_name: str, schema, start_query) -> None:
        table = pq.read_table(f"{odd_folder}/{table_name}.parquet")
        for part in range(4):
            pq.write_table(
                table.take(list(range(part, len(table), 4))), inbox / f"{part}.parquet"
            )
        original_commit = UpsertTable.commit
        original_log_info = batches.log.info

        def crash_at_batch_end(message, batch_id=None, *args):
            if message.startswith("Batch") and batch_id == 1:
                raise InterruptedError("made-up crash")
            original_log_info(message, batch_id, *args)

        def commit_then_crash(self, version, changes):
            original_commit(self, version, changes)
            if version == 1:
                self.compact()
                raise InterruptedError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(UpsertTable, "commit", commit_then_crash)
            patch.setattr(batches.log, "info", crash_at_batch_end)
            start_query(
                read_file_stream(spark, str(inbox), schema, 1)
            ).awaitTermination()
        start_query(read_file_stream(spark, str(inbox), schema, 1)).awaitTermination()

    return run


def test_launch_index_matches_batch_after_restart(
    spark, odd_folder, out, run_with_a_crash
):
    run_with_a_crash(
        "reviews",
        schemas.REVIEWS,
        lambda stream_df: launch_index.start_launch_index(stream_df, out),
    )
    launches_df = timeline.product_launches(load_reviews(spark, odd_folder))
    expected = launches_df.selectExpr("*", "reviews_28d >= 3 AS eligible")
    assert_same_rows(
        launch_index.read_launch_index(spark, out),
        expected.select(*launch_index.OUTPUT_COLUMNS),
    )


def test_rolling_features_match_batch_after_restart(
    spark, odd_folder, out, run_with_a_crash
):
    run_with_a_crash(
        "review_feed",
        schemas.FEED,
        lambda feed_df: rolling_features.start_rolling_features(feed_df, out),
    )

    distinct_reviews = {
        (
            row.parent_asin,
            row.asin,
            row.user_id,
            row.timestamp,
            row.verified_purchase,
            rating,
        )
        for row in load_feed(spark, odd_folder).collect()
        for rating in [
            None if row.rating is None or math.isnan(row.rating) else row.rating
        ]
    }
    windows = defaultdict(list)
    for product, _, _, timestamp, _, rating in distinct_reviews:
        for day_offset in range(28):
            windows[
                product,
                dt.date(1970, 1, 1)
                + dt.timedelta(timestamp // MS_PER_DAY - day_offset),
            ].append(rating)
    rows = rolling_features.read_rolling_features(spark, out).collect()
    assert len(rows) == len(windows)
    for row in rows:
        ratings = windows[row.parent_asin, row.window_start]
        non_null_ratings = [rating for rating in ratings if rating is not None]
        mean = (
            sum(non_null_ratings) / len(non_null_ratings) if non_null_ratings else None
        )
        assert (row.review_count, row.avg_rating) == pytest.approx((len(ratings), mean))


def test_duplicate_reviews_are_aggregated_before_state_store(spark, inbox, out, capsys):
    for part in range(2):
        duplicates = [
            review("copied") | {"delivery_id": 1_000 * part + i} for i in range(1_000)
        ]
        pq.write_table(
            make_arrow_table(duplicates, schemas.FEED), inbox / f"{part}.parquet"
        )
    query = rolling_features.start_rolling_features(
        read_file_stream(spark, str(inbox), schemas.FEED, 1), out
    )
    query.awaitTermination()
    assert [
        row.review_count
        for row in rolling_features.read_rolling_features(spark, out).collect()
    ] == [1] * 28
    query.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "text" not in pre_shuffle_plan


def test_live_sentiment_matches_batch_after_restart(
    spark, odd_folder, out, run_with_a_crash, either_route
):
    pages_df = load_pages(spark, odd_folder)
    scorer = inputs.load_scorer(spark, odd_folder)
    start_query = partial(
        live_sentiment.start_live_sentiment, pages=pages_df, scorer=scorer, out_dir=out
    )
    run_with_a_crash("review_feed", schemas.FEED, start_query)
    actual = live_sentiment.read_live_sentiment(spark, out).drop("contradicts_rating")
    expected = scorer.score_reviews(load_feed(spark, odd_folder)).join(
        pages_df, "parent_asin", "left"
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_sentiment_parquet_output_has_each_delivery_exactly_once_after_many_batches(
    spark, odd_folder, inbox, out
):
    for i in range(30):
        pq.write_table(
            make_arrow_table([review("p") | {"delivery_id": i}], schemas.FEED),
            inbox / f"{i}.parquet",
        )
    pages_df = load_pages(spark, odd_folder)
    scorer = inputs.load_scorer(spark, odd_folder)
    deliveries_df = read_file_stream(spark, str(inbox), schemas.FEED, 1)
    live_sentiment.start_live_sentiment(
        deliveries_df, pages_df, scorer, out
    ).awaitTermination()
    output = pq.read_table(live_sentiment.output_folder(out))
    assert (
        sorted(output["delivery_id"].to_pylist())
        == sorted(output["batch"].to_pylist())
        == list(range(30))
    )
