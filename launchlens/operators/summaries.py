"""Building blocks of the profiling reports: segments, value counts, null counts and histograms."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
)

from launchlens.functions.numeric import floor_div, aliased_columns, percent
from launchlens.operators.ordering import distribution
from launchlens.runtime import checkpoint


def label_rows(spark: SparkSession, **labels: Sequence) -> DataFrame:
    """Build a DataFrame of fixed report rows by zipping the lists, with one column per keyword argument."""
    arrays = [F.lit(list(values)).alias(name) for name, values in labels.items()]
    return spark.range(0, 1, 1, 1).select(F.inline(F.arrays_zip(*arrays)))


def with_all_labels(
    summary: DataFrame, label_col: str, labels: Sequence, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Ensure every label has a row. Labels missing from the summary get 0 in ``count_cols`` and null elsewhere."""
    joined = label_rows(summary.sparkSession, **{label_col: labels}).join(
        summary, label_col, "left"
    )
    return joined.withColumns(
        {column: F.coalesce(column, F.lit(0)) for column in count_cols}
    )


def segment_report(
    df: DataFrame,
    label_col: str,
    segments: Mapping[object, Column],
    build_aggregates: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return one row per segment using a single aggregation. Segments may overlap or be empty.

    ``segments`` maps each label to a filter condition, and ``build_aggregates`` returns the aggregates for a condition.
    """
    structs = [
        F.struct(F.lit(label).alias(label_col), *build_aggregates(condition))
        for label, condition in segments.items()
    ]
    return df.agg(F.array(*structs).alias("segments")).select(F.inline("segments"))


def explode_segments(
    df: DataFrame, label_col: str, segments: Mapping[object, Column]
) -> DataFrame:
    """Explode each row into one row per matching segment, with the segment's label in ``label_col``."""
    labels = F.array(
        *(F.when(condition, F.lit(label)) for label, condition in segments.items())
    )
    return df.withColumn(label_col, F.explode(labels)).filter(
        F.col(label_col).isNotNull()
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``rows``, ``pct`` and ``cumulative_pct`` for each non-null value of a numeric column."""
    return distribution(df.filter(F.col(column).isNotNull()), column).select(
        F.col("value").alias(column),
        "rows",
        percent("rows", "filled_total").alias("pct"),
        percent(F.col("filled_before") + F.col("rows"), "filled_total").alias(
            "cumulative_pct"
        ),
    )


def _missing_value_counts(field: StructField) -> Column:
    quoted_name = f"`{field.name}`"
    is_missing = f"{quoted_name} IS NULL"
    is_empty = "false"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        is_missing += f" OR isnan({quoted_name})"
    elif isinstance(field.dataType, StringType):
        is_empty = f"{quoted_name} = ''"
    elif isinstance(field.dataType, (ArrayType, MapType)):
        is_empty = f"size({quoted_name}) = 0"
    counts = aliased_columns(
        missing_count=f"count_if({is_missing})", empty_count=f"count_if({is_empty})"
    )
    return F.struct(F.lit(field.name).alias("column_name"), *counts)


def null_profile(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) and empty (length 0) values of every column in a single scan."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(_missing_value_counts, df.schema)).alias("gaps"),
    )
    return counts.select("row_count", F.inline("gaps")).select(
        "column_name",
        "row_count",
        "missing_count",
        percent("missing_count", "row_count").alias("pct_missing"),
        "empty_count",
    )


def null_profiles(**tables: DataFrame) -> DataFrame:
    """Union the ``null_profile`` of each table, using its keyword as table_name."""
    profiles = (
        null_profile(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def histograms(
    df: DataFrame, column: str, segments: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Return equal-width histograms of an integer column as segment, bin, bin_low, bin_high and rows.

    ``segments`` maps each label to a condition on the column and a number of bins. The bins span the segment's
    range, or the value +/- 0.5 if it is constant. The last bin includes its upper edge, and empty bins are kept.
    """
    conditions = {label: condition for label, (condition, _) in segments.items()}
    counts = checkpoint(
        explode_segments(df.groupBy(column).count().dropna(), "segment", conditions)
    )
    bins_by_segment = F.create_map(
        *(
            F.lit(item)
            for label, (_, num_bins) in segments.items()
            for item in (label, num_bins)
        )
    )
    bounds = counts.groupBy("segment").agg(
        *aliased_columns(
            low=F.min(column),
            high=F.max(column),
            bins=bins_by_segment[F.col("segment")],
        )
    )

    low = F.col("low").cast("decimal(20,0)")
    high = F.col("high")
    num_bins = F.col("bins")
    raw_index = F.when(
        low < high, floor_div((F.col(column) - low) * num_bins, high - low)
    )
    bin_index = F.least(
        F.coalesce(raw_index, F.floor(num_bins / 2)), num_bins - 1
    ).cast("int")
    # bounds has one row per segment, so it is safe to broadcast.
    binned = counts.join(F.broadcast(bounds), "segment").select(
        *bounds.columns, bin_index.alias("bin"), "count"
    )
    empty_bins = bounds.select(
        "*", F.explode(F.sequence(F.lit(0), num_bins - 1)), F.lit(0)
    )

    def build_edge_sql(index_sql: str) -> str:
        return f"if(low < high, low + (double(high) - low) * {index_sql} / bins, low - 0.5D + {index_sql} / bins)"

    return (
        binned.union(empty_bins)
        .groupBy(*bounds.columns, "bin")
        .agg(F.sum("count").alias("rows"))
        .select(
            "segment",
            "bin",
            *aliased_columns(
                bin_low=build_edge_sql("bin"), bin_high=build_edge_sql("(bin + 1)")
            ),
            "rows",
        )
    )
