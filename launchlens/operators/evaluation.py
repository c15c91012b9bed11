"""Evaluate rankings and classification rules against the success label.

``scored`` DataFrames have parent_asin, success_label, score and the columns of ``rankings``, a fixed list of the
rankings to report on. Null scores rank last, and ties at a top-k cutoff are broken by ascending product id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL
from launchlens.functions.numeric import aliased_columns, ratio_or_zero
from launchlens.operators.ordering import running_totals, with_position
from launchlens.operators.summaries import segment_report
from launchlens.runtime import checkpoint


def class_counts_by_value(
    df: DataFrame, value_col: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``successes`` and ``others`` per distinct value, with running totals in ascending order."""
    counts = (
        df.withColumn(
            "value", F.col(value_col) if isinstance(value_col, str) else value_col
        )
        .groupBy(*group_cols, "value")
        .agg(
            *aliased_columns(
                successes=f"count_if({LABEL_COL} = 1)",
                others=f"count_if({LABEL_COL} = 0)",
            )
        )
    )
    return running_totals(counts, ["value"], ["successes", "others"], group_cols)


def concordant_pairs() -> Column:
    """Count positive-negative pairs in ``class_counts_by_value`` where the positive is higher; ties count as 0.5."""
    return F.expr("sum(successes * (others_before + others / 2))")


def areas_under_curves(scored: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute exact step-wise average precision and ROC-AUC per ranking; null where a required class is missing.

    Spark ML's evaluator bins the scores and interpolates precision, so its results differ.
    """
    group_cols = rankings.columns
    precision = "(successes_total - successes_before) / (successes_total - successes_before + others_from)"
    sums = (
        class_counts_by_value(scored, "score", group_cols)
        .withColumn("others_from", F.col("others_total") - F.col("others_before"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                successes="sum(successes)",
                others="sum(others)",
                # Decimal sums are order-independent, so identical rankings get identical metrics.
                precision_sum=f"double(sum(CAST(successes * ({precision}) AS DECIMAL(34, 18))))",
                won=concordant_pairs(),
            )
        )
    )
    return rankings.join(sums, group_cols, "left").select(
        *group_cols,
        *aliased_columns(
            products="coalesce(successes + others, 0)",
            successes="coalesce(successes, 0)",
            base_rate="try_divide(successes, successes + others)",
            pr_auc="try_divide(precision_sum, successes)",
            roc_auc="try_divide(won, double(successes) * others)",
        ),
    )


def _top_ranked_rows(scored: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows of each ranking, with their ``position``."""
    sort_cols = [F.desc_nulls_last("score"), F.asc(PRODUCT_COL)]
    # Up to this threshold, Spark keeps only each partition's top k rows per group before the window shuffle.
    if k <= int(
        scored.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = scored.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols)),
        )
    else:
        ranked = with_position(scored, sort_cols, "position", group_cols)
    return ranked.filter(F.col("position") <= k)


def metrics_at_k(
    scored: DataFrame, rankings: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute hits, precision, recall and lift at k, per ranking and k. Undefined ratios are 0."""
    group_cols = rankings.columns
    totals = scored.groupBy(*group_cols).agg(
        *aliased_columns(products="count(*)", successes=f"count_if({LABEL_COL} = 1)")
    )
    hits = F.array(
        *(F.expr(f"count_if({LABEL_COL} = 1 AND position <= {k})") for k in ks)
    )
    top_k_hits = (
        _top_ranked_rows(scored, group_cols, max(ks))
        .groupBy(*group_cols)
        .agg(hits.alias("hits_by_k"))
    )
    counts_at_k = (
        rankings.join(totals, group_cols, "left")
        .join(top_k_hits, group_cols, "left")
        .select("*", F.posexplode(F.lit(list(ks))).alias("k_number", "k"))
        .select(
            "*",
            *aliased_columns(
                k_used="int(least(k, coalesce(products, 0)))",
                hits="nvl(hits_by_k[k_number], 0)",
            ),
        )
    )
    precision = ratio_or_zero("hits", "k_used")
    base_rate = ratio_or_zero("successes", "products")
    metrics = aliased_columns(
        precision=precision,
        recall=ratio_or_zero("hits", "successes"),
        base_rate=base_rate,
        lift=ratio_or_zero(precision, base_rate),
    )
    return counts_at_k.select(*group_cols, "k", "k_used", "hits", *metrics)


def ranking_summary(
    scored: DataFrame, rankings: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return ``areas_under_curves`` with additional precision_at_K, recall_at_K and lift_at_K columns."""
    group_cols = rankings.columns
    scored = checkpoint(scored.select(*group_cols, PRODUCT_COL, LABEL_COL, "score"))
    pivot_exprs = {
        f"{metric}_at_{k}": f"max({metric}) FILTER (WHERE k = {k})"
        for metric in ("precision", "recall", "lift")
        for k in ks
    }
    top_k_metrics = (
        metrics_at_k(scored, rankings, ks)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**pivot_exprs))
    )
    return areas_under_curves(scored, rankings).join(top_k_metrics, group_cols)


def threshold_sweep(
    df: DataFrame, score: Column, thresholds: Sequence[float]
) -> DataFrame:
    """Compute classification metrics per threshold, predicting success for scores strictly above it."""
    is_positive = F.col(LABEL_COL) == 1

    def build_metrics(is_flagged: Column) -> list[Column]:
        tp = F.count_if(is_flagged & is_positive)
        num_flagged = F.count_if(is_flagged)
        num_positive = F.count_if(is_positive)
        return aliased_columns(
            tp=tp,
            fp=num_flagged - tp,
            fn=num_positive - tp,
            precision=ratio_or_zero(tp, num_flagged),
            recall=ratio_or_zero(tp, num_positive),
            flagged_share=F.try_divide(num_flagged, F.count("*")),
        )

    return segment_report(
        df,
        "threshold",
        {threshold: score > threshold for threshold in thresholds},
        build_metrics,
    )


def classification_report(df: DataFrame, prediction: Column) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes, with macro and weighted averages."""
    label = F.col(LABEL_COL)
    num_products = F.count("*")
    support = [F.count_if(label == value) for value in (0, 1)]
    class_metrics = []
    for value in (0, 1):
        predicted = F.count_if(prediction == value)
        correct = F.count_if((prediction == value) & (label == value))
        class_metrics.append(
            {
                "precision": ratio_or_zero(correct, predicted),
                "recall": ratio_or_zero(correct, support[value]),
                "f1": ratio_or_zero(2 * correct, predicted + support[value]),
            }
        )

    def average_metrics(weights: Sequence[Column]) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                class_metrics[0][name] * weights[0]
                + class_metrics[1][name] * weights[1],
                sum(weights),
            )
            for name in class_metrics[0]
        }

    entries = {
        "class_0": aliased_columns(**class_metrics[0], support=support[0]),
        "class_1": aliased_columns(**class_metrics[1], support=support[1]),
        "macro_avg": aliased_columns(
            **average_metrics([F.lit(1), F.lit(1)]), support=num_products
        ),
        "weighted_avg": aliased_columns(
            **average_metrics(support), support=num_products
        ),
    }
    rows = F.array(
        *(
            F.struct(F.lit(entry).alias("entry"), *metrics)
            for entry, metrics in entries.items()
        )
    )
    accuracy = ratio_or_zero(F.count_if(prediction == label), num_products)
    return df.agg(*aliased_columns(rows=rows, accuracy=accuracy)).select(
        F.inline("rows"), "accuracy"
    )


def success_rates(df: DataFrame, group_col: str) -> DataFrame:
    """Return the product count and success rate for each value of ``group_col``."""
    return df.groupBy(group_col).agg(
        *aliased_columns(products="count(*)", success_rate=F.avg(LABEL_COL))
    )
