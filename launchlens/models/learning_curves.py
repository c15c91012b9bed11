"""Train boosted models without early stopping and evaluate each iteration against the logistic baseline."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, SEED
from launchlens.functions import tree_walks
from launchlens.functions.numeric import aliased_columns
from launchlens.models import feature_sets
from launchlens.models.boosting import BoostedModel, Boosting, fit_boosted
from launchlens.models.experiments import ROBUSTNESS_MODELS, TOP_K_METRICS, TOP_KS
from launchlens.models.logistic import fit_logistic
from launchlens.models.preparation import (
    FeatureScale,
    boosting_partitions,
    fit_scales,
    with_deterministic_layout,
    in_split,
    pick,
)
from launchlens.models.tree_nodes import broadcast_trees
from launchlens.operators.evaluation import ranking_summary
from launchlens.operators.sampling import TRAIN_VALIDATION_TEST, with_split
from launchlens.operators.score_lists import auc_by_score_index
from launchlens.operators.summaries import label_rows
from launchlens.runtime import checkpoint, run_concurrently, log_summary

_CURVE_SCHEMA = (
    "model string, trees int, train_products bigint, val_products bigint, train_log_loss double,"
    " val_log_loss double, val_pr_auc double, val_roc_auc double"
)


def with_staged_log_odds(model: BoostedModel, products: DataFrame) -> DataFrame:
    """Add ``stages``, the cumulative log-odds after each boosting iteration. Each tree is traversed once."""
    trees_bc = broadcast_trees(products.sparkSession, model.trees)
    num_features = len(model.scales)

    @F.arrow_udf("array<double>")
    def compute_staged_log_odds(inputs: pa.Array) -> pa.Array:
        values = tree_walks.leaf_values(
            inputs.flatten().to_numpy().reshape(-1, num_features), trees_bc.value
        )
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(trees_bc.value)
        return pa.ListArray.from_arrays(
            offsets, np.array(list(accumulate(values))).T.ravel()
        )

    return products.withColumn("stages", compute_staged_log_odds(model.inputs()))


def _fit_staged_predictions(
    products: DataFrame,
    scales: Sequence[FeatureScale],
    seed: int,
    name: str,
    boosting: Boosting | None,
) -> DataFrame:
    train_df = products.filter(in_split("train"))
    if boosting:
        staged = with_staged_log_odds(
            fit_boosted(train_df, scales, replace(boosting, seed=seed)), products
        )
    else:
        staged = products.withColumn(
            "stages", F.array(fit_logistic(train_df, scales).log_odds())
        )
    model_cols = aliased_columns(
        model=F.lit(name), fewest_trees=F.lit(1 if boosting else 0)
    )
    return staged.select(*model_cols, PRODUCT_COL, LABEL_COL, "split", "stages")


def learning_curves(
    products: DataFrame,
    models: Mapping[str, Boosting | None] = ROBUSTNESS_MODELS,
    seed: int = SEED,
) -> DataFrame:
    """Return log losses and validation AUCs per model and number of trees, and log the test metrics.

    The logistic model has one row, with 0 trees. The result is empty unless the training and validation splits
    each contain both classes.
    """
    spark = products.sparkSession
    features = feature_sets.NO_HELPFUL
    products = with_split(
        products.select(PRODUCT_COL, LABEL_COL, *features), TRAIN_VALIDATION_TEST, seed
    )
    products = with_deterministic_layout(products, boosting_partitions)
    if (
        products.filter(~in_split("test")).select("split", LABEL_COL).distinct().count()
        < 4
    ):
        return spark.createDataFrame([], _CURVE_SCHEMA)
    [scales] = fit_scales(products, features, [in_split("train")])
    fit_tasks = [
        partial(_fit_staged_predictions, products, pick(scales, features), seed, *model)
        for model in models.items()
    ]
    staged_by_model = dict(zip(models, run_concurrently(spark, fit_tasks)))
    staged = reduce(DataFrame.union, staged_by_model.values())

    final_test_scores = staged.filter(in_split("test")).withColumn(
        "score", F.element_at("stages", -1)
    )
    summary = ranking_summary(
        final_test_scores, label_rows(spark, model=models), TOP_KS
    )
    log_summary(
        "Full-length models on test",
        summary.select("model", "pr_auc", "roc_auc", *TOP_K_METRICS),
    )

    def explode_stages(split: str) -> DataFrame:
        stages = staged.filter(in_split(split)).select(
            "*", F.posexplode_outer("stages").alias("stage", "score")
        )
        return stages.selectExpr(
            "model", "fewest_trees + stage AS trees", LABEL_COL, "score"
        )

    def compute_log_loss(split: str, prefix: str) -> DataFrame:
        # This numerically stable form of log loss stays finite for extreme log-odds.
        loss_sql = f"avg(greatest(if({LABEL_COL} = 1, -score, score), 0) + log1p(exp(-abs(score))))"
        metrics = aliased_columns(
            **{f"{prefix}_products": "count(*)", f"{prefix}_log_loss": loss_sql}
        )
        return explode_stages(split).groupBy("model", "trees").agg(*metrics)

    def compute_validation_auc(name: str) -> DataFrame:
        auc_df = auc_by_score_index(
            staged_by_model[name].filter(in_split("validation")), "stages"
        )
        model_cols = aliased_columns(
            model=F.lit(name), trees=F.col("place") + (1 if models[name] else 0)
        )
        return checkpoint(auc_df.select(*model_cols, "pr_auc", "roc_auc"))

    curves = checkpoint(
        compute_log_loss("train", "train").join(
            compute_log_loss("validation", "val"), ["model", "trees"]
        )
    )
    auc_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(compute_validation_auc, name) for name in models]
        ),
    )
    count_and_loss_cols = [
        "train_products",
        "val_products",
        "train_log_loss",
        "val_log_loss",
    ]
    return curves.join(auc_df, ["model", "trees"]).select(
        "model",
        "trees",
        *count_and_loss_cols,
        *aliased_columns(val_pr_auc="pr_auc", val_roc_auc="roc_auc"),
    )
