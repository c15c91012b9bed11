"""Unsupervised clustering of products by their early behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, SEED
from launchlens.models import preparation
from launchlens.operators.evaluation import success_rates
from launchlens.operators.launch_features import FEATURES
from launchlens.runtime import checkpoint

CLUSTERS = 5
_MAX_ATTEMPTS = 5


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign points to k-means clusters, retrying with the next seed if a cluster is left empty."""
    for attempt in range(_MAX_ATTEMPTS):
        # The block solver, which Spark prefers for many features, fails with fewer than k distinct points.
        estimator = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=300,
            tol=1e-3,
            solver="row",
        )
        model = estimator.setPredictionCol("cluster").fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == k
            or num_nonempty == points.select("features").distinct().count()
        ):
            break
    return model.transform(points)


def cluster_products(
    products: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on standardised features and return each product's cluster, with its size and success rate."""
    [scales] = preparation.fit_scales(products, features, [F.lit(True)])
    vector = preparation.feature_vector(
        [scales[name].standardised for name in features]
    )
    points = preparation.with_deterministic_layout(
        products.select(PRODUCT_COL, LABEL_COL, vector)
    )
    clustered = (
        points.withColumn("cluster", F.lit(0))
        if points.isEmpty()
        else _assign_clusters(points, k, seed)
    )
    assignments = checkpoint(clustered.drop("features"))
    # cluster_stats has one row per cluster, so it is small enough to broadcast.
    cluster_stats = success_rates(assignments, "cluster").toDF(
        "cluster", "cluster_size", "cluster_success_rate"
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        PRODUCT_COL, LABEL_COL, *cluster_stats.columns
    )
