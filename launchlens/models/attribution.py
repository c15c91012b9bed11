"""Feature attribution for boosted models: per-product Shapley contributions and permutation importance."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, SEED
from launchlens.functions import tree_shapley, tree_walks
from launchlens.functions.numeric import aliased_columns
from launchlens.functions.tree_shapley import Leaf
from launchlens.models.boosting import BoostedModel
from launchlens.models.tree_nodes import broadcast_trees, read_nodes
from launchlens.operators.evaluation import areas_under_curves
from launchlens.operators.ordering import running_totals, with_position
from launchlens.operators.sampling import with_shuffled_values
from launchlens.operators.summaries import label_rows
from launchlens.runtime import checkpoint

# Pickle by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(tree_shapley)

DEPENDENCE_BINS = 10


def leaves_by_tree(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[list[Leaf]]:
    """Return each tree's leaves from left to right, with values in log-odds."""
    nodes = read_nodes(spark, gbt_model)
    weights = gbt_model.treeWeights

    def iter_leaves(
        tree_id: int, node_id: int, path: dict[int, tuple[float, float, float]]
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            conditions = np.array(list(path.values())).reshape(-1, 3).T
            # Spark's weighted tree predictions sum to half the log-odds, hence the factor of 2.
            yield Leaf(
                2 * weights[tree_id] * node.prediction,
                np.array(list(path), int),
                *conditions,
            )
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        low, high, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
        child_intervals = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, interval in child_intervals.items():
            child_fraction = (
                fraction
                * nodes[tree_id, child_id].impurityStats[0]
                / node.impurityStats[0]
            )
            yield from iter_leaves(
                tree_id, child_id, path | {feature: (*interval, child_fraction)}
            )

    return [list(iter_leaves(tree_id, 0, {})) for tree_id in range(len(weights))]


def read_leaves(spark: SparkSession, gbt_model: GBTClassificationModel) -> list[Leaf]:
    """Return the leaves of all trees as a flat list."""
    return [
        leaf for tree_leaves in leaves_by_tree(spark, gbt_model) for leaf in tree_leaves
    ]


def shapley_contributions(model: BoostedModel, products: DataFrame) -> DataFrame:
    """Compute Shapley contributions, with one row per product and feature.

    A product's contributions plus base_value sum to the log-odds of its score.
    A model without trees has no log-odds: its contributions are 0 and its base_value is null.
    """
    spark = products.sparkSession
    num_features = len(model.scales)
    leaves = read_leaves(spark, model.trees) if model.trees else []
    tables_bc = spark.sparkContext.broadcast(
        tree_shapley.build_contribution_tables(leaves)
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        values = tree_shapley.contributions(
            inputs.flatten().to_numpy().reshape(-1, num_features), tables_bc.value
        )
        return pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1, dtype=np.int32) * num_features, values.ravel()
        )

    structs_sql = ", ".join(
        f"struct('{scale.feature}' AS feature, double(`{scale.feature}`) AS feature_value,"
        f" contributions[{feature_index}] AS contribution)"
        for feature_index, scale in enumerate(model.scales)
    )
    base_value = F.lit(tree_shapley.expected_value(leaves) if leaves else None).cast(
        "double"
    )
    shap_df = model.score(products).withColumn(
        "contributions", compute_contributions(model.inputs())
    )
    return shap_df.select(
        PRODUCT_COL,
        F.expr(f"inline(array({structs_sql}))"),
        base_value.alias("base_value"),
        "score",
    )


def contribution_ranking(contributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution."""
    means = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    ranked = with_position(
        means, [F.desc("mean_abs_contribution"), "feature"], "importance_rank"
    )
    return ranked.withColumn("importance_rank", F.col("importance_rank").cast("int"))


def contribution_dependence(
    contributions: DataFrame, num_bins: int = DEPENDENCE_BINS
) -> DataFrame:
    """Aggregate contributions over equal-frequency bins of each feature's value; equal values share a bin."""
    value_stats = (
        contributions.filter("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(
            *aliased_columns(
                products="count(*)",
                total="sum(contribution)",
                low="min(contribution)",
                high="max(contribution)",
            )
        )
    )
    cumulative = running_totals(
        value_stats, ["feature_value"], ["products"], ["feature"]
    )
    return cumulative.groupBy(
        "feature",
        F.expr(f"int(products_before * {num_bins} DIV products_total) AS bin"),
    ).agg(
        *aliased_columns(
            products="sum(products)",
            value_low="min(feature_value)",
            value_high="max(feature_value)",
            mean_contribution="sum(total) / sum(products)",
            min_contribution="min(low)",
            max_contribution="max(high)",
        )
    )


def _score_permutations(model: BoostedModel, pairs: DataFrame) -> DataFrame:
    """Score each product per trial: trial -1 uses its ``own`` inputs, and trial i takes feature i from ``other``."""
    num_features = len(model.scales)
    if model.trees is None:
        return model.score(
            pairs.select(
                LABEL_COL,
                F.explode(F.sequence(F.lit(-1), F.lit(num_features - 1))).alias(
                    "trial"
                ),
            )
        )
    trees_bc = broadcast_trees(pairs.sparkSession, model.trees)

    @F.arrow_udf("array<double>")
    def compute_log_odds(original: pa.Array, permuted: pa.Array) -> pa.Array:
        matrices = (
            inputs.flatten().to_numpy().reshape(-1, num_features)
            for inputs in (original, permuted)
        )
        sums = tree_walks.swapped_sums(*matrices, trees_bc.value)
        return pa.ListArray.from_arrays(
            np.arange(len(original) + 1, dtype=np.int32) * (num_features + 1),
            sums.ravel(),
        )

    trials = pairs.select(
        LABEL_COL,
        F.posexplode(compute_log_odds("own", "other")).alias("place", "log_odds"),
    )
    return trials.select(
        LABEL_COL, *aliased_columns(trial="place - 1", score="1 / (1 + exp(-log_odds))")
    )


def permutation_importance(
    model: BoostedModel, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Rank features by the drop in average precision when each is individually permuted across products.

    Every product is scored once as a baseline and once per permuted feature, all in a single pass.
    """
    features = [scale.feature for scale in model.scales]
    inputs = products.select(PRODUCT_COL, LABEL_COL, model.inputs().alias("own"))
    scored = _score_permutations(
        model, with_shuffled_values(inputs, "own", "other", seed)
    )
    rankings = label_rows(products.sparkSession, trial=range(-1, len(features)))
    auc_df = checkpoint(areas_under_curves(scored, rankings))

    baseline = auc_df.filter("trial = -1").select("pr_auc").scalar()
    importances = auc_df.filter("trial >= 0").select(
        *aliased_columns(
            feature=F.lit(features)[F.col("trial")],
            baseline_pr_auc=baseline,
            shuffled_pr_auc="pr_auc",
            importance=baseline - F.col("pr_auc"),
        )
    )
    ranked = with_position(
        importances, [F.desc("importance"), "feature"], "importance_rank"
    )
    return ranked.withColumn("importance_rank", F.col("importance_rank").cast("int"))
