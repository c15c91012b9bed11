"""Test model components on small synthetic tables against brute-force results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from launchlens.models.clustering import cluster_products
from launchlens.models.preparation import fit_scales, with_deterministic_layout
from launchlens.operators.launch_features import FEATURES, OUTCOMES

FEATURE_COLUMNS = ["signal", "echo", "gappy", "skewed", "constant", "empty"]


def make_synthetic_products(count: int, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=count)
    return pd.DataFrame(
        {
            "parent_asin": [f"{i:05}" for i in range(count)],
            "success_label": np.r_[
                0, 1, (signal + rng.normal(size=count) > 0.8)[2:]
            ].astype(int),
            "signal": signal,
            "echo": 2 * signal + 1,
            "gappy": np.where(
                rng.random(count) < 0.3, np.nan, signal + rng.normal(size=count)
            ),
            "skewed": rng.pareto(0.5, count),
            "constant": 7.0,
            "empty": np.nan,
        }
    )


def to_spark(spark, pdf: pd.DataFrame):
    df = spark.createDataFrame(pdf)
    return df.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in FEATURE_COLUMNS if name in pdf}
    )


def test_fit_scales_computes_stats_per_subset_after_imputation(spark, either_route):
    pdf = make_synthetic_products(101)
    subset_filters = [F.lit(True), F.col("success_label") == 1]
    fitted_scales = fit_scales(to_spark(spark, pdf), FEATURE_COLUMNS, subset_filters)
    for subset_pdf, scales in zip(
        [pdf, pdf.query("success_label == 1")], fitted_scales
    ):
        imputed = subset_pdf["gappy"].fillna(subset_pdf["gappy"].median())
        scale = scales["gappy"]
        assert (scale.median, scale.mean, scale.deviation) == pytest.approx(
            (subset_pdf["gappy"].median(), imputed.mean(), imputed.std(ddof=0))
        )
        assert scales["constant"].deviation == scales["empty"].deviation == 0


def test_fit_scales_computes_median_when_training_data_has_no_nulls(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (9.0, 9.0), (None, 20.0)]
    products_df = spark.createDataFrame(rows, "other double, avg_rating_28d double")
    [scales] = fit_scales(
        products_df, products_df.columns, [F.col("avg_rating_28d") < 10]
    )
    assert [(scale.median, scale.mean) for scale in scales.values()] == [(2, 4), (2, 4)]


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_no_empty_clusters_when_most_points_are_duplicates(spark, distinct, clusters):
    values = [0.0] * 200 + [10.0**power for power in range(distinct - 1)]
    pdf = pd.DataFrame(
        {
            "parent_asin": list(map(str, range(len(values)))),
            "success_label": 0,
            "signal": values,
        }
    )
    clustered_pdf = (
        cluster_products(spark.createDataFrame(pdf), ["signal"])
        .toPandas()
        .merge(pdf, on="parent_asin")
    )
    assert clustered_pdf["cluster"].nunique() == clusters
    assert (clustered_pdf.groupby("signal")["cluster"].nunique() == 1).all()


def test_one_cluster_per_product_when_fewer_products_than_clusters(spark):
    pdf = pd.DataFrame(
        {
            "parent_asin": ["a", "b"],
            "success_label": [0, 1],
            **dict.fromkeys(FEATURES, [1.0, 2.0]),
        }
    )
    rows = cluster_products(spark.createDataFrame(pdf)).collect()
    assert {row.cluster for row in rows} == {0, 1}
    assert all(
        (row.cluster_size, row.cluster_success_rate) == (1, row.success_label)
        for row in rows
    )
