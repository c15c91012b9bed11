"""Test the modelling queries on held-out metrics and against NumPy references on the DuckDB-built model table."""

import logging
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from launchlens.operators.launch_features import FEATURES
from launchlens.plans import curation_sql, launch_features_sql, modelling
from launchlens.plans.directory import all_queries
from tests import plain_models
from tests.support import data_folder, review, run_queries, run_sql, write_tables

# Maximum absolute difference between a score and the reference optimum's score.
TOLERANCE = 0.003
_MODELLING_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == modelling.__name__
]


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.1")


def query_by_product(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(sql, folder).to_pandas().set_index("parent_asin").sort_index()


@pytest.fixture(scope="module")
def table(folder) -> pd.DataFrame:
    launch_years = query_by_product(curation_sql.CURATE_LAUNCH_DATASET, folder)[
        "launch_year"
    ]
    return query_by_product(launch_features_sql.BUILD_MODEL_TABLE, folder).join(
        launch_years
    )


@pytest.fixture(scope="module")
def result(spark, folder) -> Callable[[str], pd.DataFrame]:
    """Return a lookup function for query results. The baseline model runs in its own test, which checks its log."""
    slowest_first = sorted(
        _MODELLING_QUERIES,
        key=lambda name: name not in ("boosted_learning_curves", "seed_robustness"),
    )
    futures = run_queries(
        spark, [name for name in slowest_first if name != "train_success_model"], folder
    )
    return lambda name: futures[name].result().to_pandas()


def align_to_model_table(
    result_df: pd.DataFrame, model_table: pd.DataFrame
) -> pd.DataFrame:
    """Return the result in model table order, asserting that both have the same products and labels."""
    aligned_df = result_df.set_index("parent_asin").sort_index()
    assert aligned_df["success_label"].equals(model_table["success_label"])
    return aligned_df


def assert_stratified(df: pd.DataFrame, fractions: dict[str, float]) -> None:
    for _, group in df.groupby("success_label"):
        sizes = group["split"].value_counts().to_dict()
        assert sizes == pytest.approx(
            {split: fraction * len(group) for split, fraction in fractions.items()},
            abs=1,
        )


def assert_competitive_with_rating_baseline(
    scored_df: pd.DataFrame, model_table: pd.DataFrame
) -> None:
    test_mask = scored_df["split"] == "test"
    labels = scored_df["success_label"][test_mask]
    assert scored_df["score"].between(0, 1).all()
    baseline_auc = plain_models.roc_auc(
        labels, model_table["avg_rating_28d"][test_mask]
    )
    assert plain_models.roc_auc(labels, scored_df["score"][test_mask]) > baseline_auc


def test_baseline_model_matches_reference_optimum(spark, folder, table, caplog):
    with caplog.at_level(logging.INFO, "launchlens"):
        scored_df = align_to_model_table(
            modelling.train_success_model(spark, folder).toPandas(), table
        )
    assert_stratified(scored_df, {"train": 0.75, "test": 0.25})
    expected_scores = plain_models.optimal_scores(
        table, table[scored_df["split"] == "train"], FEATURES
    )
    assert scored_df["score"].to_numpy() == pytest.approx(
        expected_scores, abs=TOLERANCE
    )
    assert (scored_df["prediction"] == (scored_df["score"] > 0.5)).all()
    assert all(
        fragment in caplog.text
        for fragment in ("success_rate=", "roc_auc=", "f1=", "k=500")
    )


def test_boosted_model_beats_rating_baseline_on_test_split(table, result):
    scored_df = align_to_model_table(result("boosted_success_scores"), table)
    assert_stratified(scored_df, {"train": 0.6, "validation": 0.2, "test": 0.2})
    assert_competitive_with_rating_baseline(scored_df, table)


def test_stacked_model_beats_rating_baseline_and_contributions_reconstruct_scores(
    table, result
):
    scored_df = align_to_model_table(result("stacked_success_model"), table)
    assert_competitive_with_rating_baseline(scored_df, table)

    explanations = result("explain_stacked_model")
    log_odds = (
        explanations.groupby("parent_asin")["contribution"].sum()
        + explanations["base_value"][0]
    )
    assert plain_models.sigmoid(log_odds).to_numpy() == pytest.approx(
        scored_df.query("split == 'test'")["score"]
    )
    importances = (
        explanations["contribution"]
        .abs()
        .groupby(explanations["importance_rank"])
        .mean()
    )
    assert (
        list(importances.index) == list(range(1, 27))
        and importances.is_monotonic_decreasing
    )


def test_dependence_bins_are_ordered_and_show_positive_text_score_effect(result):
    bins = result("stacked_model_dependence").sort_values(["feature", "bin"])
    assert not (
        bins["value_low"] <= bins.groupby("feature")["value_high"].shift()
    ).any()
    text_contributions = bins.query("feature == 'p_text'")["mean_contribution"]
    assert (
        len(text_contributions) == 10
        and text_contributions.iloc[0] < 0 < text_contributions.iloc[-1]
    )


def test_importance_ranks_all_features(result):
    importances = result("feature_importance_ranking")
    ranked = importances.sort_values(["importance", "feature"], ascending=[False, True])
    assert set(importances["feature"]) == set(FEATURES) and ranked[
        "importance_rank"
    ].tolist() == list(range(1, 38))
    assert ranked["importance"].iloc[0] > 0.01
    assert (
        importances.set_index("feature").loc[
            "rating_trend_enough_reviews", "importance"
        ]
        == 0
    )


def test_ablation_grid_multimodal_beats_time_and_rating_baselines(table, result):
    grid = result("feature_ablation_grid").set_index(["model", "feature_set"])
    assert len(grid) == 15 and grid.notna().all().all()
    assert grid["test_products"].nunique() == grid["base_rate"].nunique() == 1
    assert grid["lift_at_50"].to_numpy() == pytest.approx(
        grid["precision_at_50"] / grid["base_rate"]
    )
    logistic_auc = grid.loc["logistic", "roc_auc"]
    baseline_auc = plain_models.roc_auc(table["success_label"], table["avg_rating_28d"])
    assert logistic_auc["multimodal"] > max(logistic_auc["time"], baseline_auc)


def test_auc_varies_by_seed_and_mean_beats_rating_baseline(table, result):
    metrics = result("seed_robustness")
    seed_values = np.stack(metrics["seed_values"])
    assert seed_values.shape == (39, 5)
    assert metrics["mean_value"].to_numpy() == pytest.approx(seed_values.mean(axis=1))
    assert metrics["std_value"].to_numpy() == pytest.approx(
        seed_values.std(axis=1, ddof=1)
    )
    auc_metrics = metrics.query("metric == 'roc_auc'")
    assert (auc_metrics["std_value"] > 0).all()
    assert (
        auc_metrics["mean_value"]
        > plain_models.roc_auc(table["success_label"], table["avg_rating_28d"])
    ).all()


def test_clustering_converges_and_is_deterministic(spark, folder, table, result):
    clusters = align_to_model_table(result("product_clusters"), table)
    points = plain_models.standardised(table, table, FEATURES)
    centroids = np.stack(
        [points[clusters["cluster"] == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == clusters["cluster"]).mean() >= 0.995
    labels = clusters.groupby("cluster")["success_label"]
    assert (clusters["cluster_size"] == labels.transform("size")).all()
    assert clusters["cluster_success_rate"].to_numpy() == pytest.approx(
        labels.transform("mean")
    )
    assert align_to_model_table(
        modelling.product_clusters(spark, folder).toPandas(), table
    )["cluster"].equals(clusters["cluster"])


_EMPTY_INPUT_ROW_COUNTS = {
    "feature_importance_ranking": 37,
    "feature_ablation_grid": 15,
    "trust_signal_ablation": 4,
    "seed_robustness": 39,
    "metadata_lift_ablation": 2,
}


@pytest.fixture(scope="module")
def without_products(spark, empty_folder):
    return run_queries(spark, _MODELLING_QUERIES, empty_folder)


@pytest.mark.parametrize("name", _MODELLING_QUERIES)
def test_queries_return_expected_row_counts_on_empty_input(without_products, name):
    assert len(without_products[name].result()) == _EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", ["train_success_model", "boosted_success_scores", "stacked_success_model"]
)
@pytest.mark.parametrize("products", [1, 3])
def test_models_score_all_products_in_tiny_datasets(spark, tmp_path, name, products):
    reviews = [
        review(f"p{n}", day, rating=[5.0, None, 1.0][n])
        for n in range(products)
        for day in (0, 1, 2, 30, 99)
    ]
    rows = getattr(modelling, name)(
        spark, write_tables(tmp_path, reviews=reviews)
    ).collect()
    assert len(rows) == products and all(0 <= row.score <= 1 for row in rows)
