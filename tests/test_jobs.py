"""End-to-end tests for the CLI jobs and their output files."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from launchlens.cli import main
from launchlens.jobs import categories, curate, datasets, ingest
from launchlens.plans import curation_sql, inputs, launch_features_sql, modelling
from launchlens.plans.directory import all_queries
from launchlens.sources.dumps import PAGE_DUMPS, REVIEW_DUMPS
from launchlens.sources.tables import load_pages, load_reviews
from tests.support import assert_same_rows, review, run_sql


@pytest.fixture
def given(spark, odd_folder, tmp_path):
    """Return a function that builds CLI options by name, using the edge-case tables and a fresh output folder."""
    paths = {
        "reviews": f"{odd_folder}/reviews.parquet",
        "meta": f"{odd_folder}/product_meta.parquet",
        "lexicon": f"{odd_folder}/sentiment_lexicon.parquet",
        "feed": f"{odd_folder}/review_feed.parquet",
        "out": str(tmp_path / "out"),
    }
    return lambda *names: [f"--{name}={paths[name]}" for name in names]


def test_individual_stages_match_full_pipeline_rerun(
    spark, odd_folder, tmp_path, given
):
    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}.parquet").toArrow()

    assert main(["curate", *given("reviews", "meta", "out")]) == 0
    assert main(["features", *given("reviews", "lexicon", "out")]) == 0
    assert main(["train", *given("out")]) == main(["rank", *given("out")]) == 0
    ranking = read_output("launch_ranking")
    assert sorted(ranking["parent_asin"].to_pylist()) == ["after cut-off", "newest"]

    assert main(["run", *given("reviews", "meta", "lexicon", "out")]) == 0
    assert_same_rows(read_output("launch_ranking"), ranking)
    curated_reviews = read_output("reviews_filtered").drop_columns(
        curate.REVIEW_PARTITIONS
    )
    assert_same_rows(curated_reviews, run_sql(curation_sql.CURATED_REVIEWS, odd_folder))
    assert_same_rows(
        read_output("model_data"),
        run_sql(launch_features_sql.BUILD_MODEL_TABLE, odd_folder),
    )

    assert main(["study", "backtest_scores", *given("out")]) == 0
    assert_same_rows(
        read_output("backtest_scores"), modelling.cohort_backtest(spark, odd_folder)
    )


def test_stage_fails_and_logs_name_of_missing_input(tmp_path, given, caplog):
    assert (
        main(["query", "label_balance", f"--data={tmp_path}"]) == 1
        and "reviews.parquet" in caplog.text
    )
    assert (
        main(["study", "clusters", *given("out")]) == 1 and "model_data" in caplog.text
    )


def test_ingested_dumps_can_be_curated(spark, odd_folder, tmp_path, given):
    raw_dir = tmp_path / "raw"
    tables_dir = str(tmp_path / "tables")
    load_reviews(spark, odd_folder).write.json(
        str(raw_dir / "All.jsonl.gz"), compression="gzip"
    )
    load_pages(spark, odd_folder).write.json(str(raw_dir / "meta_All.jsonl"))
    for command in ("ingest", "export-csv"):
        assert main([command, f"--raw={raw_dir}", f"--out={tables_dir}"]) == 0
    assert sorted(path.name for path in (tmp_path / "tables" / "csv").iterdir()) == [
        "All_meta",
        "All_reviews",
    ]

    reviews_path = ingest.raw_table_path(tables_dir, REVIEW_DUMPS)
    pages_path = ingest.raw_table_path(tables_dir, PAGE_DUMPS)
    assert (
        main(
            [
                "curate",
                f"--reviews={reviews_path}",
                f"--meta={pages_path}",
                *given("out"),
            ]
        )
        == 0
    )
    index = curate.read_curated(spark, str(tmp_path / "out")).index
    assert_same_rows(index, run_sql(curation_sql.CURATE_LAUNCH_DATASET, odd_folder))


def test_prepare_builds_one_dataset_per_category_and_is_idempotent(
    spark, odd_folder, tmp_path, given
):
    votes_by_day = {0: None, 1: 4, 2: 2, 30: 0, 99: 0}
    rows_by_file = {
        "Old": [
            review("shared", day, helpful_vote=count)
            for day, count in votes_by_day.items()
        ],
        "meta_Old": [{"parent_asin": "shared"}] * 2,
        "New": [review("shared", day) for day in (0, 1, 2)],
        "meta_New": [{"parent_asin": "shared"}],
        "Lonely": [review("shared")],
    }
    (tmp_path / "raw").mkdir()
    for name, rows in rows_by_file.items():
        (tmp_path / "raw" / f"{name}.jsonl").write_text(
            "\n".join(map(json.dumps, rows))
        )
    assert main(["prepare", f"--raw={tmp_path}/raw", *given("lexicon", "out")]) == 0
    rerun = categories.prepare_categories(
        spark,
        f"{tmp_path}/raw",
        f"{tmp_path}/out",
        inputs.load_scorer(spark, odd_folder),
    )
    columns = [
        "category",
        "keep_product",
        "helpful_mean_28d",
        "success_label",
        "review_rows",
        "meta_rows",
    ]
    assert sorted(rerun.select(*columns).collect()) == [
        ("New", False, None, None, 0, 0),
        ("Old", True, 3.0, 1, 5, 2),
    ]
    assert (
        curate.read_curated(
            spark, categories.category_folder(f"{tmp_path}/out", "New")
        ).window_reviews.count()
        == 0
    )
    assert (
        main(["train", f"--out={categories.category_folder(f'{tmp_path}/out', 'Old')}"])
        == 0
    )


def test_health_and_reviewer_commands(spark, tmp_path, given, capsys):
    assert main(["health", *given("reviews", "meta", "lexicon", "out")]) == 0
    stages = pq.read_table(tmp_path / "out" / "product_health.parquet")["stage"]
    assert set(stages.to_pylist()) == {"sparse", "pending", "labelled"}
    assert (
        main(["reviewer", *given("reviews"), "--user=user 2"]) == 0
        and "user 2" in capsys.readouterr().out
    )


def test_unreadable_input_fails_before_writing_output(tmp_path, given, caplog):
    assert main(["curate", *given("reviews", "out"), f"--meta={tmp_path}/absent"]) == 1
    assert "absent" in caplog.text and not (tmp_path / "out").exists()


def test_curation_accepts_nanosecond_timestamps_and_missing_columns(
    spark, odd_folder, tmp_path
):
    reviews = load_reviews(spark, odd_folder).selectExpr(
        "parent_asin", "timestamp * 1000000 AS timestamp", "title"
    )
    reviews.write.parquet(str(tmp_path / "raw"))
    tables = curate.run_curation(
        spark, str(tmp_path / "raw"), None, str(tmp_path / "out"), timestamp_unit="ns"
    )
    columns = [
        "parent_asin",
        "title",
        "timestamp",
        "review_date",
        "launch_date",
        "day_from_launch",
    ]
    assert_same_rows(
        tables.reviews,
        run_sql(curation_sql.CURATED_REVIEWS, odd_folder).select(columns),
    )
    part_file = next((tmp_path / "out" / "product_index.parquet").glob("*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_invalid_model_table_fails_validation(spark, odd_folder):
    table, index = (
        spark.createDataFrame(run_sql(sql, odd_folder))
        for sql in (
            launch_features_sql.BUILD_MODEL_TABLE,
            curation_sql.CURATE_LAUNCH_DATASET,
        )
    )
    datasets.check_model_table(table, index)
    for invalid_df in (
        table.drop("rating_delta"),
        table.union(table.limit(1)),
        table.where("parent_asin != 'unrated'"),
    ):
        with pytest.raises(datasets.TableValidationError):
            datasets.check_model_table(invalid_df, index)


def test_merged_variant_csv_has_one_indicator_per_category_and_store_group(
    tmp_path, given, caplog
):
    assert main(["variants", *given("reviews", "meta", "lexicon", "out")]) == 0
    variants_df, merged_df = (
        pd.concat(map(pd.read_csv, (tmp_path / "out" / name).glob("*.csv")))
        for name in (datasets.VARIANT_CSV, datasets.MERGED_VARIANT_CSV)
    )
    assert len(merged_df) == len(variants_df) and set(variants_df.columns) - set(
        merged_df.columns
    ) == {"parent_asin"}
    assert merged_df.filter(regex="^category_").shape[1] == 4
    assert set(merged_df.filter(regex="^store_").sum(axis=1)) == {0, 1}
    assert (
        "Products matching a page" in caplog.text and "Remaining nulls" in caplog.text
    )


def test_feed_and_query_commands(spark, odd_folder, tmp_path, given):
    assert main(["merge-feed", *given("reviews", "feed", "out"), "--compact"]) == 0
    merged_df = spark.read.parquet(f"{tmp_path}/out/00000000-snapshot")
    assert merged_df.count() == len(run_sql(curation_sql.MERGE_REVIEW_FEED, odd_folder))
    assert (
        main(["refresh-index", *given("reviews", "feed"), f"--out={tmp_path}/index"])
        == 0
    )
    assert (
        main(
            [
                "query",
                "label_balance",
                f"--data={odd_folder}",
                f"--save={tmp_path}/balance",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/balance"),
        run_sql(launch_features_sql.LABEL_BALANCE, odd_folder),
    )


def test_saving_query_does_not_overwrite_existing_folder(spark, odd_folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        main(
            ["query", "helpful_by_rating", f"--data={odd_folder}", f"--save={tmp_path}"]
        )
    assert (tmp_path / "notes.txt").exists()


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and descriptions[
        "label_balance"
    ].startswith("The class balance")
