"""Stacking: a logistic model reduces the text features to one score, which boosted trees use as a feature."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import SEED
from launchlens.models import feature_sets
from launchlens.models.boosting import BoostedModel, Boosting, fit_with_holdout
from launchlens.models.logistic import fit_logistic
from launchlens.models.preparation import (
    boosting_partitions,
    fit_scales,
    with_deterministic_layout,
    in_split,
    pick,
)
from launchlens.operators.sampling import TRAIN_TEST, stratified_splits
from launchlens.runtime import checkpoint, run_concurrently

FOLDS = 5
STACKED_TREES = Boosting(depth=5, min_leaf_rows=10, feature_share=0.9)
STACKED_FEATURES = (*feature_sets.NON_TEXT, "p_text")


def with_text_scores(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a 75/25 ``split``, the training rows' ``fold``, and ``p_text``, the text model's probability.

    To avoid label leakage, training rows get out-of-fold predictions, and test rows are scored by a model
    fitted on all training rows.
    """
    weights = {str(fold): TRAIN_TEST["train"] for fold in range(FOLDS)} | {
        "test": TRAIN_TEST["test"] * FOLDS
    }
    [assignment] = stratified_splits(products, weights, [seed])
    split = F.when(assignment == "test", "test").otherwise("train")
    products = checkpoint(
        products.withColumns({"split": split, "fold": assignment.try_cast("int")})
    )

    holdout_filters = [
        *(F.col("fold") == fold for fold in range(FOLDS)),
        in_split("test"),
    ]
    train_filters = [in_split("train") & ~is_holdout for is_holdout in holdout_filters]
    fit_tasks = [
        partial(
            fit_logistic, products.filter(is_train), pick(scales, feature_sets.TEXT)
        )
        for is_train, scales in zip(
            train_filters, fit_scales(products, feature_sets.TEXT, train_filters)
        )
    ]
    models = run_concurrently(products.sparkSession, fit_tasks)
    scores = [
        F.when(is_holdout, model.probability())
        for is_holdout, model in zip(holdout_filters, models)
    ]
    # Fall back to 0.5 when the other folds are empty and there is no training data.
    return products.withColumn("p_text", F.coalesce(*scores, F.lit(0.5)))


def fit_stacked(
    products: DataFrame, seed: int = SEED
) -> tuple[DataFrame, BoostedModel]:
    """Return the products with their split and text score, and a boosted model fitted on all training rows.

    The number of trees is tuned by validating on the last fold and training on the rest, so test labels are unused.
    """
    scored = with_deterministic_layout(
        with_text_scores(products, seed), boosting_partitions
    )
    [scales] = fit_scales(scored, STACKED_FEATURES, [in_split("train")])
    input_scales = pick(scales, STACKED_FEATURES)
    is_last_fold = F.col("fold") == FOLDS - 1
    params = replace(STACKED_TREES, seed=seed)
    return scored, fit_with_holdout(
        scored.filter(in_split("train")), is_last_fold, input_scales, params
    )
