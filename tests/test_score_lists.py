"""Test that blockwise AUC over score arrays matches AUC over exploded rows, using synthetic products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlens.operators import score_lists
from launchlens.operators.evaluation import areas_under_curves
from launchlens.operators.summaries import label_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("per_range", "success_rate"), [(1000, 0.3), (40, 0.3), (40, 0), (40, 1)]
)
def test_auc_is_exact_across_batches_ranges_and_ties(
    spark, monkeypatch, per_range, success_rate
):
    monkeypatch.setattr(score_lists, "PRODUCTS_PER_RANGE", per_range)
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < success_rate).astype(int)
    signal = labels + rng.normal(size=300)
    score_matrix = np.column_stack(
        [signal, -signal, signal.round(), np.zeros(300), np.maximum(signal, 1)]
    )
    # Sort by signal so that most score ranges are empty in each partition.
    rows = [
        (str(i), int(labels[i]), score_matrix[i].tolist()) for i in signal.argsort()
    ]
    scored_df = spark.createDataFrame(
        rows, "parent_asin string, success_label int, stages array<double>"
    )
    exploded_df = scored_df.select(
        "success_label", F.posexplode("stages").alias("place", "score")
    )
    expected = areas_under_curves(
        exploded_df, label_rows(spark, place=range(5))
    ).select("place", "pr_auc", "roc_auc")
    assert_same_rows(score_lists.auc_by_score_index(scored_df, "stages"), expected)
