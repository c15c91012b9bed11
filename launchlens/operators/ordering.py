"""Running totals, ranks and exact quantiles over groups of any size.

A plain window or ``percentile`` would move a whole group, or all its distinct values, into one task.
Instead, rows are range-partitioned and summed per partition, and only the partition totals are combined.
"""

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.functions.numeric import as_column, aliased_columns
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint

# Maximum measured size for broadcasting the offsets, which have about one row per partition plus one per group.
MAX_OFFSET_BYTES = 32 * 1024**2


def _window_totals(
    partition_by: Sequence[str], order_by: Sequence, weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"{weight}_before": F.coalesce(
                F.sum(weight).over(preceding_window), F.lit(0)
            )
            for weight in weights
        },
        **{f"{weight}_total": F.sum(weight).over(full_window) for weight in weights},
    }


def _accumulate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last_group, running_total = None, 0
    for groups, weights in batches:
        lagged_weights = weights.shift(fill_value=0).where(
            groups == groups.shift(fill_value=0), 0
        )
        lagged_weights.iloc[0] = running_total if groups.iloc[0] == last_group else 0
        prefix_sums = lagged_weights.groupby(groups, sort=False).cumsum()
        last_group = groups.iloc[-1]
        running_total = prefix_sums.iloc[-1] + weights.iloc[-1]
        yield prefix_sums


def _partition_prefix_sum(
    partitioned: DataFrame, weight: str, group_by: Sequence[str]
) -> Column:
    """Return the exclusive prefix sum of ``weight`` per group within each sorted partition.

    A window would shuffle and sort again. This UDF streams the rows and sends only two numbers per row to Python.
    """
    [sum_field] = partitioned.agg(F.sum(weight)).schema
    # xxhash64 skips nulls, so also hash which columns are null.
    group_hash = F.xxhash64("_group", *map(F.isnull, group_by))
    # Mark the UDF nondeterministic so the optimizer never reorders it with a filter.
    prefix_sum_udf = F.pandas_udf(_accumulate, sum_field.dataType).asNondeterministic()
    return prefix_sum_udf(
        group_hash, F.coalesce(weight, F.lit(0)).cast(sum_field.dataType)
    )


def running_totals(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    ``order_by`` must be unique within each group. The rows are shuffled once, by range partitioning.
    """
    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same partitions.
    sorted_rows = frame.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    partitioned = checkpoint(
        sorted_rows.withColumns(
            {"_group": F.struct(F.lit(0), *group_by), "_range": F.spark_partition_id()}
        )
    )
    if partitioned.rdd.getNumPartitions() == 1:
        # Adaptive query execution coalesced the rows into one partition, so no offsets are needed.
        totals = _window_totals(["_group"], order_by, weights)
        return partitioned.coalesce(1).withColumns(totals).drop("_group", "_range")

    keys = ["_group", "_range"]
    offset_cols = _window_totals(["_group"], ["_range"], weights)
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(*keys, F.struct(*aliased_columns(**offset_cols)).alias("_offsets"))
    )
    prefix_sums = {
        f"{weight}_before": _partition_prefix_sum(partitioned, weight, group_by)
        for weight in weights
    }
    totals = {name: F.col("_offsets")[name] for name in offset_cols}
    for name in prefix_sums:
        totals[name] += F.col(name)
    joined = Lookup(offsets, keys, MAX_OFFSET_BYTES).join(
        partitioned.withColumns(prefix_sums)
    )
    return joined.select(*frame.columns, *aliased_columns(**totals))


def with_position(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    counted = running_totals(
        frame.withColumn("_row", F.lit(1)), order_by, ["_row"], group_by
    )
    return counted.select(*frame.columns, (F.col("_row_before") + 1).alias(output_col))


def largest(
    frame: DataFrame, value_col: str, key_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by value, with a 1-based rank in ``rank_col``. Ties go to the smaller key.

    Each partition emits only its local top rows, so no task holds more than ``n`` rows. Nulls sort last.
    """
    sort_keys = aliased_columns(
        missing=F.col(value_col).isNull(), negated=-F.col(value_col), key=F.col(key_col)
    )
    entries = frame.select(
        F.struct(*sort_keys, F.struct(*frame.columns).alias("row")).alias("entry")
    )
    top_entries = (
        entries.orderBy("entry")
        .limit(n)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    ranked = top_entries.select(F.posexplode("entries").alias("place", "entry"))
    return ranked.select("entry.row.*", (F.col("place") + 1).alias(rank_col))


def distribution(
    frame: DataFrame,
    value: Column | str,
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Build a per-group frequency table of ``value``, including null, for ``quantile`` and related aggregates.

    ``rows`` is the value's row count; ``filled`` is the same, but 0 for null. ``filled_before`` counts the
    group's smaller non-null values, ``filled_total`` counts all its non-null values, and ``amount_total`` is
    their sum. ``weight`` optionally names a column of frequency weights.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    counts = frame.groupBy(*group_by, as_column(value).alias("value")).agg(
        row_count.alias("rows")
    )
    weighted = counts.select(
        "*",
        *aliased_columns(
            filled="if(value IS NULL, 0, rows)", amount="double(value) * rows"
        ),
    )
    return running_totals(weighted, ["value"], ["filled", "amount"], group_by)


def quantile(fraction: float, weight: str = "filled") -> Column:
    """Aggregate a ``distribution`` to an exact, linearly interpolated quantile; null if there are no values."""
    position = f"{fraction!r}D * ({weight}_total - 1)"
    lower, upper = (
        f"min(if({weight} > 0 AND {weight}_before + {weight} > {round_fn}({position}), double(value), NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * (max({position}) % 1))"
    )


def mean() -> Column:
    """Aggregate a ``distribution`` to its mean; null if there are no values."""
    return F.expr("try_divide(sum(amount), sum(filled))")


def count_where(condition: str = "true") -> Column:
    """Aggregate a ``distribution`` to the number of rows whose ``value`` satisfies a SQL condition."""
    return F.expr(f"coalesce(sum(rows) FILTER (WHERE {condition}), 0)")


def describe(
    frame: DataFrame,
    value: Column | str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute exact statistics per group, including the named quantiles and ``extra_aggs`` over the distribution.

    The other columns are rows, filled (non-null count), distinct_values, mean, std (sample), min and max.
    """
    sum_of_squares = (
        "sum(rows * pow(value - try_divide(amount_total, filled_total), 2))"
    )
    summary = aliased_columns(
        rows=count_where(),
        filled="coalesce(sum(filled), 0)",
        distinct_values="count(value)",
        mean=mean(),
        std=f"sqrt(try_divide(if(count(value) = 1, 0, {sum_of_squares}), sum(filled) - 1))",
        min="min(value)",
        max="max(value)",
        **{name: quantile(fraction) for name, fraction in quantiles.items()},
        **extra_aggs,
    )
    return distribution(frame, value, group_by).groupBy(*group_by).agg(*summary)


def unpivot_columns(
    frame: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns: ``variable_col`` holds the column name and ``value`` its value as a double."""
    entries = ", ".join(
        f"struct('{column}', double(`{column}`) AS value)" for column in columns
    )
    return frame.selectExpr(
        *keep, f"inline(array({entries})) AS ({variable_col}, value)"
    )


def medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column in one pass."""
    summary = describe(
        unpivot_columns(frame, columns, "column"), "value", {"median": 0.5}, ["column"]
    )
    return dict.fromkeys(columns) | dict(summary.select("column", "median").collect())
