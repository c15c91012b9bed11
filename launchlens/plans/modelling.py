"""Queries that train, compare and explain success models."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.jobs import launch_ranking, product_health, training
from launchlens.models import clustering, experiments, learning_curves
from launchlens.models.preparation import with_cohort_split
from launchlens.plans.inputs import labelled_products, load_scorer, training_table
from launchlens.runtime import checkpoint, new_work_dir
from launchlens.sources import files
from launchlens.sources.tables import load_pages, load_reviews, table_path


def rank_recent_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw reviews and rank launches whose outcome is not yet known."""
    reviews_path = table_path(data_dir, "reviews")
    pages_path = table_path(data_dir, "product_meta")
    # Product metadata is optional: it is curated with the reviews when present, but the ranking doesn't use it.
    pages_path = pages_path if files.exists(spark, pages_path) else None
    output_dir = new_work_dir(spark, "launch-ranking")
    return launch_ranking.run_launch_ranking(
        spark, reviews_path, pages_path, load_scorer(spark, data_dir), output_dir
    )


def build_product_health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's launch stage, predicted and actual success, latest reviews and metadata."""
    tables = load_reviews(spark, data_dir), load_pages(spark, data_dir)
    return product_health.write_product_health(
        *tables, load_scorer(spark, data_dir), new_work_dir(spark, "dashboard")
    )


def train_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline logistic regression, score each kept product and log the test metrics."""
    return training.baseline_scores(training_table(spark, data_dir))


def cohort_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each kept product with a model trained only on the earlier launch years."""
    return training.backtest_scores(training_table(spark, data_dir))


def boosted_success_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each kept product with boosted trees trained on all early features."""
    return training.boosted_scores(training_table(spark, data_dir))


def out_of_fold_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one out-of-fold text score per product from the sentiment features."""
    return training.text_scores(training_table(spark, data_dir))


def stacked_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each kept product with boosted trees that use the text score as a feature."""
    return training.stacked_scores(training_table(spark, data_dir))


def explain_stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's value and Shapley contribution per test product, with the feature's overall rank."""
    return training.stacked_contributions(training_table(spark, data_dir))


def stacked_model_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stacked model's Shapley contributions by feature decile."""
    return training.stacked_dependence(training_table(spark, data_dir))


def linear_score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each kept product's log-odds under the recommended model."""
    return training.linear_contributions(training_table(spark, data_dir))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in the boosted model's test precision."""
    return training.boosted_importance(training_table(spark, data_dir))


def feature_ablation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five feature groups across three models to identify which early signals predict success."""
    return experiments.ablation_grid(training_table(spark, data_dir))


def trust_signal_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether helpful vote and verified purchase features improve the logistic model."""
    return experiments.trust_ablation(training_table(spark, data_dir))


def seed_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three models on five random splits to check that results are stable across seeds."""
    return experiments.seed_robustness(training_table(spark, data_dir))


def boosted_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted models with the logistic model on held-out products across all boosting iterations."""
    return learning_curves.learning_curves(training_table(spark, data_dir))


def metadata_lift_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether product metadata features improve the recommended model on later launch years."""
    products = checkpoint(with_cohort_split(labelled_products(spark, data_dir)))
    return experiments.page_signal_lift(products, load_pages(spark, data_dir))


def product_clusters(
    spark: SparkSession, data_dir: str, k: int = clustering.CLUSTERS
) -> DataFrame:
    """Cluster kept products by early behaviour and report each cluster's size and success rate."""
    return clustering.cluster_products(training_table(spark, data_dir), k=k)
