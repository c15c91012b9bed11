"""Train a success model on labelled products, then score them or explain the scores. Held-out metrics are logged.

``products`` is read many times, so pass the stored model table or a checkpoint of it.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, LAST_TRAINING_YEAR, PRODUCT_COL, SEED
from launchlens.functions.numeric import flag
from launchlens.models import attribution, feature_sets, stacking
from launchlens.models.boosting import BoostedModel, fit_validated
from launchlens.models.experiments import DEEP_TREES
from launchlens.models.logistic import train_logistic
from launchlens.models.preparation import (
    boosting_partitions,
    fit_scales,
    with_deterministic_layout,
    in_split,
    pick,
    with_cohort_split,
)
from launchlens.operators import evaluation
from launchlens.operators.launch_features import FEATURES
from launchlens.operators.sampling import TRAIN_TEST, TRAIN_VALIDATION_TEST, with_split
from launchlens.operators.summaries import label_rows
from launchlens.runtime import checkpoint, run_concurrently, log_summary

DECISION_THRESHOLD = 0.5


def _predict_labels(scored_df: DataFrame) -> DataFrame:
    prediction = flag(F.col("score") > DECISION_THRESHOLD).alias("prediction")
    return checkpoint(
        scored_df.select(PRODUCT_COL, LABEL_COL, "split", "score", prediction)
    )


def _log_metrics(
    scored_df: DataFrame,
    splits: Sequence[str],
    ks: Sequence[int] = (),
    **extra_summaries: Callable[[], DataFrame]
) -> None:
    """Log the AUC metrics, the top-k metrics for each k within a split's size, and any ``extra_summaries``."""
    held_out_df = scored_df.filter(F.col("split").isin(*splits))
    split_keys = label_rows(scored_df.sparkSession, split=splits)
    summaries = {
        "areas_under_curves": lambda: evaluation.areas_under_curves(
            held_out_df, split_keys
        ),
        **extra_summaries,
    }
    if ks:
        summaries["top_k"] = lambda: evaluation.metrics_at_k(
            held_out_df, split_keys, ks
        ).filter("k = k_used")
    run_concurrently(
        scored_df.sparkSession,
        [
            lambda title=title: log_summary(title, summaries[title]())
            for title in summaries
        ],
    )


def baseline_scores(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Score products with a logistic regression on all 37 features, trained on a stratified random 75% split."""
    products = with_split(products, TRAIN_TEST, seed)
    scored_df = _predict_labels(
        train_logistic(products.filter(in_split("train")), FEATURES).score(products)
    )
    _log_metrics(
        scored_df,
        ["test"],
        ks=(20, 50, 100, 150, 250, 500),
        success_rates=lambda: evaluation.success_rates(scored_df, "split"),
        classification=lambda: evaluation.classification_report(
            scored_df.filter(in_split("test")), F.col("prediction")
        ),
    )
    return scored_df


def backtest_scores(
    products: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Backtest the recommended model, training only on earlier launches as in production. Requires launch_date."""
    products = with_cohort_split(products, last_training_year)
    model = train_logistic(products.filter(in_split("train")), feature_sets.NO_HELPFUL)
    scored_df = checkpoint(
        model.score(products).select(
            PRODUCT_COL, "launch_year", "split", LABEL_COL, "score"
        )
    )
    _log_metrics(scored_df, ["test"], ks=[100])
    return scored_df


def linear_contributions(products: DataFrame) -> DataFrame:
    """Return each feature's contribution to each product's log-odds under the recommended model.

    The result is empty unless the training data contains both classes.
    """
    model = train_logistic(products, feature_sets.NO_HELPFUL)
    return model.explain(products).filter(F.lit(model.saw_both_classes))


def train_boosted(
    products: DataFrame, seed: int = SEED
) -> tuple[DataFrame, BoostedModel]:
    """Train deep boosted trees on all 37 features. Return the products with their 60/20/20 split, and the model."""
    products = with_deterministic_layout(
        with_split(products, TRAIN_VALIDATION_TEST, seed), boosting_partitions
    )
    [scales] = fit_scales(products, FEATURES, [in_split("train")])
    train_df = products.filter(in_split("train"))
    validation_df = products.filter(in_split("validation"))
    return products, fit_validated(
        train_df, validation_df, pick(scales, FEATURES), replace(DEEP_TREES, seed=seed)
    )


def boosted_scores(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Score every product with the ``train_boosted`` model."""
    products, model = train_boosted(products, seed)
    scored_df = _predict_labels(model.score(products))
    _log_metrics(scored_df, ["validation", "test"])
    return scored_df


def boosted_importance(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Rank the ``train_boosted`` model's features by permutation importance (the drop in test precision)."""
    products, model = train_boosted(products, seed)
    return attribution.permutation_importance(
        model, products.filter(in_split("test")), seed
    )


def text_scores(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Return an out-of-sample score for each product, based on its sentiment features."""
    return stacking.with_text_scores(products, seed).select(
        PRODUCT_COL, LABEL_COL, "split", "fold", "p_text"
    )


def stacked_scores(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each product's text score and stacked model score."""
    products, model = stacking.fit_stacked(products, seed)
    scored_df = checkpoint(
        model.score(products).select(PRODUCT_COL, LABEL_COL, "split", "p_text", "score")
    )
    _log_metrics(scored_df, ["test"], ks=(20, 50, 100, 500))
    return scored_df


def _explain_test_split(products: DataFrame, seed: int) -> DataFrame:
    products, model = stacking.fit_stacked(products, seed)
    return attribution.shapley_contributions(model, products.filter(in_split("test")))


def stacked_contributions(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the stacked model's Shapley values per test product and feature, with each feature's overall rank."""
    contributions = checkpoint(_explain_test_split(products, seed))
    # Broadcast the ranking, which has only one row per feature.
    ranked_df = contributions.join(
        F.broadcast(attribution.contribution_ranking(contributions)), "feature"
    )
    return ranked_df.select(
        *contributions.columns, "mean_abs_contribution", "importance_rank"
    )


def stacked_dependence(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Summarise the stacked model's Shapley values by feature decile."""
    return attribution.contribution_dependence(_explain_test_split(products, seed))
