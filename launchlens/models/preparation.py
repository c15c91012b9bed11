"""Impute and standardise features using statistics computed from the training rows only."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, LAST_TRAINING_YEAR, PRODUCT_COL
from launchlens.functions.epoch import utc_year
from launchlens.functions.numeric import aliased_columns
from launchlens.operators.launch_features import NULLABLE_FEATURES
from launchlens.operators.ordering import describe, unpivot_columns
from launchlens.operators.summaries import explode_segments
from launchlens.runtime import checkpoint

# Training makes many short passes, so a partition must be large enough to justify the task overhead.
MIN_PRODUCTS_PER_PARTITION = 25_000
MAX_PRODUCTS_PER_PARTITION = 500_000
_PARTITIONS_PER_CORE = 4


@dataclass(frozen=True)
class FeatureScale:
    """A feature's training median, and its mean and population standard deviation after imputation.

    A feature that is never null needs no imputation, so ``median`` holds its mean instead.
    """

    feature: str
    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def filled(self) -> str:
        """SQL expression for the feature with nulls replaced by the median."""
        return f"coalesce(double(`{self.feature}`), {self.median!r}D)"

    @property
    def standardised(self) -> str:
        """SQL expression for the imputed feature's z-score; 0 if it was constant or had no training values."""
        return (
            f"(({self.filled} - ({self.mean!r}D)) / {self.deviation!r}D)"
            if self.deviation
            else "0D"
        )


def feature_statistics(
    products: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> DataFrame:
    """Compute the exact ``FeatureScale`` statistics per feature and subset index in one pass.

    A feature with no non-null values in a subset has no row for that subset.
    """
    values = unpivot_columns(
        explode_segments(products, "subset", dict(enumerate(subsets))),
        features,
        "feature",
        ["subset"],
    )
    summary = describe(values, "value", {"median": 0.5}, ["subset", "feature"]).filter(
        "filled > 0"
    )
    # Imputed rows form a second group with zero variance, which is combined with the non-null rows.
    null_count = "(rows - filled)"
    variance = f"((filled - 1) * std * std + pow(mean - median, 2) * filled * {null_count} / rows) / rows"
    return summary.select(
        "subset",
        "feature",
        "median",
        *aliased_columns(
            mean=f"mean + (median - mean) * {null_count} / rows",
            deviation=f"if(distinct_values > 1, sqrt({variance}), 0)",
        ),
    )


def fit_scales(
    products: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> list[dict[str, FeatureScale]]:
    """Fit a ``FeatureScale`` for every feature on each subset of the products.

    Means and standard deviations take one aggregation. A median requires a sort, so it is only computed for
    features that contain nulls in this data or are declared nullable.
    """
    # Products outside every subset are scored too, so add an all-rows segment to detect their nulls.
    segments = dict(enumerate([*subsets, F.lit(True)]))
    values = unpivot_columns(
        explode_segments(products, "subset", segments), features, "feature", ["subset"]
    )
    moments = aliased_columns(
        has_gaps="bool_or(value IS NULL)",
        mean="coalesce(avg(value), 0)",
        deviation="if(min(value) < max(value), stddev_pop(value), 0)",
    )
    rows = values.groupBy("subset", "feature").agg(*moments).collect()
    scales = [
        {feature: FeatureScale(feature) for feature in features} for _ in segments
    ]
    for row in rows:
        scales[row.subset][row.feature] = FeatureScale(
            row.feature, row.mean, row.mean, row.deviation
        )
    if features_to_impute := sorted(
        {
            row.feature
            for row in rows
            if row.has_gaps or row.feature in NULLABLE_FEATURES
        }
    ):
        for subset, feature, *statistics in feature_statistics(
            products, features_to_impute, subsets
        ).collect():
            scales[subset][feature] = FeatureScale(feature, *statistics)
    return scales[: len(subsets)]


def pick(
    scales: Mapping[str, FeatureScale], features: Sequence[str]
) -> tuple[FeatureScale, ...]:
    """Return the scales for the given features, in the same order."""
    return tuple(scales[feature] for feature in features)


def value_array(expressions: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def feature_vector(expressions: Sequence[str]) -> Column:
    """Assemble SQL expressions into the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(value_array(expressions)).alias("features")


def class_counts(products: DataFrame) -> tuple[int, int]:
    """Return the negative and positive class counts, in that order."""
    return tuple(
        products.selectExpr(
            f"count_if({LABEL_COL} = 0)", f"count_if({LABEL_COL} = 1)"
        ).collect()[0]
    )


def training_partitions(frame: DataFrame, rows: int) -> int:
    """Return a partition count that targets a few partitions per core, within the partition size limits."""
    target_size = rows / (
        frame.sparkSession.sparkContext.defaultParallelism * _PARTITIONS_PER_CORE
    )
    partition_size = min(
        max(target_size, MIN_PRODUCTS_PER_PARTITION), MAX_PRODUCTS_PER_PARTITION
    )
    return max(1, math.ceil(rows / partition_size))


def boosting_partitions(frame: DataFrame, rows: int) -> int:
    """Return ``training_partitions`` capped at one per core, unless that would make the partitions too large.

    At each level of each tree, every partition costs two tasks and a set of histograms, regardless of its size.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return min(
        training_partitions(frame, rows),
        max(num_cores, math.ceil(rows / MAX_PRODUCTS_PER_PARTITION)),
    )


def with_deterministic_layout(
    products: DataFrame,
    get_num_partitions: Callable[[DataFrame, int], int] = training_partitions,
) -> DataFrame:
    """Repartition and sort by product id, then checkpoint, so that seeded estimators are reproducible."""
    num_partitions = get_num_partitions(products, products.count())
    return checkpoint(
        products.repartition(num_partitions, PRODUCT_COL).sortWithinPartitions(
            PRODUCT_COL
        )
    )


def with_cohort_split(
    products: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Add launch_year and a ``split`` that trains on earlier launches and tests on later ones."""
    year = utc_year(F.unix_millis("launch_date"))
    split = F.when(year <= last_training_year, "train").otherwise("test")
    return products.withColumns({"launch_year": year, "split": split})


def in_split(name: str) -> Column:
    """Return whether a product belongs to the named split."""
    return F.col("split") == name


def standardised_values(products: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per product and feature, imputed and scaled using statistics from the 'train' split."""
    statistics = feature_statistics(products, features, [in_split("train")])
    imputed_sql = "coalesce(value, median)"
    value_cols = aliased_columns(
        was_missing="value IS NULL",
        filled_value=imputed_sql,
        scaled_value=f"if(deviation = 0, 0, ({imputed_sql} - mean) / deviation)",
    )
    # statistics has one row per feature, so it is small enough to broadcast.
    joined = unpivot_columns(
        products, features, "feature", [PRODUCT_COL, "split"]
    ).join(F.broadcast(statistics), "feature", "left")
    return joined.select(PRODUCT_COL, "feature", "split", *value_cols)
