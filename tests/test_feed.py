"""Merging deliveries and refreshing the index must not depend on how the deliveries are batched."""

import pytest

from launchlens.jobs import feed_merge
from launchlens.operators import curation, feed
from launchlens.sources import schemas
from launchlens.sources.tables import load_feed, load_reviews
from tests.support import assert_same_rows, make_df, review


def test_merge_is_invariant_to_batch_order_replays_and_compaction(
    spark, odd_folder, tmp_path
):
    reviews = load_reviews(spark, odd_folder)
    deliveries = load_feed(spark, odd_folder)
    oldest, middle, newest = feed_merge.split_delivery_batches(deliveries, 3)
    for batches in ([newest], [oldest, newest], [middle, oldest]):
        store = feed_merge.review_store(reviews, str(tmp_path))
        store.compact()
        for batch in batches:
            feed_merge.apply_deliveries(store, batch)
    assert_same_rows(
        store.read(),
        feed.merge_deliveries(
            feed.reviews_to_merged_rows(reviews),
            feed.deliveries_to_merged_rows(deliveries),
        ),
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    reviews = load_reviews(spark, odd_folder)
    deliveries = load_feed(spark, odd_folder)
    folder = str(tmp_path)
    rebuilt_index = curation.product_index(
        feed.merge_deliveries(
            feed.reviews_to_merged_rows(reviews),
            feed.deliveries_to_merged_rows(deliveries),
        )
    )

    feed_merge.refresh_stored_index(
        reviews, deliveries.filter("delivery_id < 2000"), folder
    )
    assert_same_rows(
        feed_merge.refresh_stored_index(reviews, deliveries, folder).drop("change"),
        rebuilt_index,
    )
    rerun_index = feed_merge.refresh_stored_index(reviews, deliveries, folder)
    assert {row.change for row in rerun_index.collect()} == {"same"}
    assert_same_rows(feed_merge.read_stored_index(spark, folder), rebuilt_index)


def test_sequential_disjoint_feeds_match_full_rebuild(
    spark, odd_folder, tmp_path, either_route
):
    reviews = load_reviews(spark, odd_folder)
    deliveries = load_feed(spark, odd_folder)
    for predicate in ("delivery_id >= 2000", "delivery_id < 2000"):
        feed_merge.refresh_stored_index(
            reviews, deliveries.filter(predicate), str(tmp_path)
        )
    rebuilt_index = curation.product_index(
        feed.merge_deliveries(
            feed.reviews_to_merged_rows(reviews),
            feed.deliveries_to_merged_rows(deliveries),
        )
    )
    assert_same_rows(feed_merge.read_stored_index(spark, str(tmp_path)), rebuilt_index)


def test_refresh_upserts_only_affected_rows_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    reviews = make_df(spark, [review("untouched"), review("first", asin="moving")])

    def refresh(delivery_id: int, row: dict) -> dict[str, str]:
        deliveries = make_df(spark, [row | {"delivery_id": delivery_id}], schemas.FEED)
        index = feed_merge.refresh_stored_index(reviews, deliveries, str(tmp_path))
        return dict(index.select("parent_asin", "change").collect())

    def raise_interrupted(*_):
        raise InterruptedError

    assert refresh(1, review("second", asin="moving")) == {
        "untouched": "same",
        "second": "new",
    }
    upserted = spark.read.parquet(f"{tmp_path}/product_index/00000001-changes")
    assert {row.parent_asin for row in upserted.collect()} == {"first", "second"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed, "refresh_index", raise_interrupted)
        refresh(2, review("third", asin="moving"))
    assert refresh(3, review("other")) == {
        "untouched": "same",
        "third": "new",
        "other": "new",
    }
