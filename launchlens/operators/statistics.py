"""Correlations and the rank-sum test. Ranks are computed from counts per distinct value to avoid sorting rows."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns, nan_to_null
from launchlens.operators.evaluation import class_counts_by_value, concordant_pairs
from launchlens.operators.joins import Lookup
from launchlens.operators.ordering import distribution, quantile, unpivot_columns
from launchlens.operators.summaries import label_rows
from launchlens.runtime import checkpoint

# Smaller p-values are reported as 0.
SMALLEST_P_VALUE = 1e-300


def _null_if_constant(x: str, y: str, correlation: Column) -> Column:
    return F.when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), nan_to_null(correlation)
    )


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null unless both vary."""
    # ``corr`` uses the same formula, but raises an error for a constant column even when guarded.
    return _null_if_constant(
        x, y, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def weighted_pearson(df: DataFrame, x: str, y: str, weight_col: str) -> Column:
    """Return an aggregate for the Pearson correlation over all of ``df``, with frequency weights in ``weight_col``.

    The columns are mean-centred first, which costs an extra pass but preserves precision for near-constant columns.
    """
    weight = F.col(weight_col).cast("double")
    means = df.agg(
        F.array(
            *(
                F.try_divide(F.sum(weight * F.col(name)), F.sum(weight))
                for name in (x, y)
            )
        )
    ).scalar()
    dx, dy = F.col(x) - means[0], F.col(y) - means[1]
    denominator = F.sqrt(F.sum(weight * dx * dx) * F.sum(weight * dy * dy))
    return _null_if_constant(x, y, F.try_divide(F.sum(weight * dx * dy), denominator))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each ordered column pair as first, second, rows and correlation.

    Nulls are dropped pairwise: each pair uses all rows in which both of its columns are non-null.
    """
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    pair_structs = ", ".join(
        f"struct({pair_id} AS pair, double(`{x}`) AS x, double(`{y}`) AS y)"
        for pair_id, (x, y) in enumerate(pairs)
    )
    pair_stats = (
        df.selectExpr(f"inline(array({pair_structs}))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(*aliased_columns(rows="count(*)", correlation=pearson("x", "y")))
    )
    cells = list(product(columns, repeat=2))
    matrix = label_rows(
        df.sparkSession,
        first=[first for first, _ in cells],
        second=[second for _, second in cells],
        pair=[pairs.index(tuple(sorted(cell))) for cell in cells],
    )
    return matrix.join(pair_stats, "pair", "left").selectExpr(
        "first", "second", "nvl(rows, 0) AS rows", "correlation"
    )


def with_average_ranks(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Drop rows missing any of ``columns`` and add a 1-based ``<column>_rank`` for each, averaging tied ranks.

    The Pearson correlation of these ranks is the Spearman correlation of the columns.
    """
    df = checkpoint(df).dropna(subset=list(columns))
    unpivoted = unpivot_columns(
        df, columns, "_column", keep=[weight_col] if weight_col else []
    )
    value_counts = distribution(unpivoted, "value", ["_column"], weight_col)
    rank_lookup = Lookup(
        value_counts.select(
            "_column",
            *aliased_columns(_value="value", _rank="filled_before + (filled + 1) / 2"),
        ),
        ["_column", "_value"],
    )
    for column in columns:
        keyed = df.withColumns(
            {"_column": F.lit(column), "_value": F.col(column).cast("double")}
        )
        df = rank_lookup.join(keyed, "left").select(
            *df.columns, F.col("_rank").alias(f"{column}_rank")
        )
        # The shuffle join reads its input twice, so checkpoint to avoid recomputing all the preceding joins.
        df = df if rank_lookup.fits_broadcast else checkpoint(df)
    return df


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``correlation_matrix`` of the columns' ranks, excluding rows missing any of the columns."""
    ranked = with_average_ranks(df.select(*columns), columns)
    return correlation_matrix(
        ranked.select(*(F.col(f"{name}_rank").alias(name) for name in columns)), columns
    )


def rank_sum_test(df: DataFrame, value: Column | str) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on ``value`` between successful and other products.

    Returns one row. Uses the normal approximation with tie and continuity corrections.
    """
    stats = class_counts_by_value(df, value).agg(
        *aliased_columns(
            n_success="coalesce(sum(successes), 0)",
            n_other="coalesce(sum(others), 0)",
            median_success=quantile(0.5, "successes"),
            median_other=quantile(0.5, "others"),
            won=concordant_pairs(),
            levels="count(*)",
            ties="sum(pow(successes + others, 3) - (successes + others))",
        )
    )
    n_pairs = F.expr("double(n_success) * n_other")
    n_total = F.expr("double(n_success) + n_other")
    u = F.when(n_pairs > 0, F.col("won"))
    variance = (
        n_pairs / 12 * (n_total + 1 - F.try_divide("ties", n_total * (n_total - 1)))
    )
    z = F.when(
        F.col("levels") > 1,
        F.try_divide(F.abs(u - n_pairs / 2) - 0.5, F.sqrt(variance)),
    )
    result = checkpoint(
        stats.select(
            "n_success",
            "n_other",
            "median_success",
            "median_other",
            *aliased_columns(u=u, z=z),
        )
    )
    # Spark SQL has no normal CDF, so compute the p-value for this single z-score on the driver.
    return result.withColumn(
        "p_value", F.lit(_two_sided_p(result.first().z)).cast("double")
    )


def _two_sided_p(z: float | None) -> float | None:
    if z is None:
        return None
    p_value = min(1.0, math.erfc(z / math.sqrt(2)))
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0
