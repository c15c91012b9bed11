"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from launchlens.jobs import curate
from launchlens.operators import feed, ordering
from launchlens.operators.joins import Lookup
from launchlens.plans import (
    inputs,
    launch_features,
    review_profile,
    sentiment,
    variants,
)
from launchlens.runtime import session_settings
from launchlens.sources.tables import load_feed, load_reviews
from launchlens.sources.upsert_table import UpsertTable, replace_by_key
from tests.support import LARGE_DATA_CONFIG, data_folder, to_epoch_millis


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def nodes(capsys):
    """Return a function that lists the descriptions of a DataFrame's plan nodes of a given type."""

    def find_nodes(df: DataFrame, node_type: str) -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) {node_type}.*(?:\n.+)*", capsys.readouterr().out, re.MULTILINE
        )

    return find_nodes


def carries_text(node: str) -> bool:
    return bool(re.search(r"\b(text|title)#", node))


def test_product_index_reads_two_columns_without_joins(spark, folder, nodes):
    index_df = inputs.product_index(spark, folder)
    schemas = {
        scan.rpartition("ReadSchema: ")[2] for scan in nodes(index_df, "Scan parquet")
    }
    assert schemas == {
        "struct<parent_asin:string,timestamp:bigint>",
        "struct<timestamp:bigint>",
    }
    assert not nodes(index_df, r"\w*Join")


def test_product_filter_is_pushed_down(spark, folder, nodes):
    scans = nodes(
        review_profile.product_review_lookup(spark, folder, "some product"),
        "Scan parquet",
    )
    assert scans and all("EqualTo(parent_asin,some product)" in scan for scan in scans)


def test_reviewer_filter_is_pushed_down_to_every_scan_that_reads_columns(
    spark, folder, nodes
):
    scans = nodes(
        review_profile.chosen_reviewer_profile(spark, folder, "someone"), "Scan parquet"
    )
    assert scans and all(
        "EqualTo(user_id,someone)" in scan or "struct<>" in scan for scan in scans
    )


def test_variant_features_push_timestamp_filter_down_to_text_scan(spark, folder, nodes):
    [scan] = filter(
        carries_text,
        nodes(variants.variant_text_features_90d(spark, folder), "Scan parquet"),
    )
    assert f"GreaterThanOrEqual(timestamp,{to_epoch_millis('2013-01-01')})" in scan


def test_window_reviews_prune_partitions_after_outcome_window(
    spark, folder, nodes, tmp_path
):
    curate.write_curated(load_reviews(spark, folder), None, str(tmp_path))
    [scan] = nodes(
        curate.read_curated(spark, str(tmp_path)).window_reviews, "Scan parquet"
    )
    assert re.search(r"PartitionFilters: .*NOT \(launch_window#\d+ = later\)", scan)


def test_read_by_key_pushes_bucket_filter_down_to_every_scan(spark, nodes, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id long, n int", replace_by_key("id"), bucket_by=["id"]
    )
    table.replace(0, lambda: spark.range(10_000).selectExpr("id", "0 AS n"))
    table.commit(1, lambda: spark.range(8).selectExpr("id", "1 AS n"))
    filtered_df = table.read(only=Lookup(spark.range(7, 9), "id"))
    scans = nodes(filtered_df, "Scan parquet")
    assert scans and all(
        re.search(r"PushedFilters: .*In\(_bucket, \[\d+,\d+\]\)", scan)
        for scan in scans
    )
    assert dict(filtered_df.collect()) == {7: 1, 8: 0}
    for file in tmp_path.glob("*/*.parquet"):
        buckets = pq.read_table(file)["_bucket"].to_pylist()
        assert buckets == sorted(buckets)


def test_running_totals_do_not_reshuffle_range_partitions(spark, nodes):
    with session_settings(spark, LARGE_DATA_CONFIG):
        totals_df = ordering.running_totals(
            spark.range(1_000).selectExpr("id", "id % 5 AS n"), ["id"], ["n"]
        )
        assert nodes(totals_df, "BroadcastHashJoin") and not nodes(
            totals_df, "(?:Exchange|Sort)"
        )


def test_scoring_is_single_pass_without_shuffle(spark, folder, nodes):
    scored_df = sentiment.review_sentiment_full_rules(spark, folder)
    assert len(nodes(scored_df, "ArrowEvalPython")) == 1 and not nodes(
        scored_df, "Exchange"
    )


@pytest.mark.parametrize(
    "query",
    [
        launch_features.early_sentiment_features,
        variants.variant_text_features_90d,
        sentiment.sentiment_by_rating,
    ],
)
def test_without_broadcast_text_is_shuffled_once_and_scored_after_window_filter(
    spark, folder, nodes, query
):
    def get_id(node: str) -> int:
        return int(re.match(r"\((\d+)\)", node)[1])

    with session_settings(spark, LARGE_DATA_CONFIG):
        result_df = query(spark, folder)
        [shuffle], [scoring] = filter(
            carries_text, nodes(result_df, "Exchange")
        ), nodes(result_df, "ArrowEvalPython")
        [join] = nodes(result_df, "SortMergeJoin")
    assert re.search("Join condition: .*timestamp", join) and get_id(shuffle) < get_id(
        join
    ) < get_id(scoring)


def test_rating_features_prune_text_columns(spark, folder, nodes):
    scans = nodes(inputs.rated_products(spark, folder), "Scan parquet")
    assert scans and not any(map(carries_text, scans))


def test_merging_feed_above_broadcast_threshold_does_not_shuffle_stored_text(
    spark, folder, nodes
):
    stored_df = feed.reviews_to_merged_rows(load_reviews(spark, folder))
    updates_df = feed.deliveries_to_merged_rows(load_feed(spark, folder))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        merged_df = feed.merge_deliveries(stored_df, updates_df)
        assert any("LeftAnti" in join for join in nodes(merged_df, "BroadcastHashJoin"))
        assert not any(map(carries_text, nodes(merged_df, "Exchange")))
