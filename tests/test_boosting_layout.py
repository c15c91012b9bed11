"""Test partition sizing for boosting on synthetic data. Each tree level should run in a single wave of tasks."""

import pytest
from launchlens.models import learning_curves, preparation
from launchlens.operators.launch_features import FEATURES


class FitIntercepted(Exception):
    """Raised to abort a study at its first fit, carrying the partition count of the fit's input."""


def test_boosting_partition_count_respects_size_bounds(spark):
    df = spark.range(1)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    row_counts = [
        0,
        preparation.MIN_PRODUCTS_PER_PARTITION,
        num_partitions * preparation.MAX_PRODUCTS_PER_PARTITION,
    ]
    assert [
        preparation.boosting_partitions(df, row_count) for row_count in row_counts
    ] == [1, 1, num_partitions]
