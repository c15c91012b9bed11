"""Evaluate hundreds of rankings of the same products at once, from an array of scores per product.

Exploding to one row per product and ranking would add significant per-row sort overhead. Instead, each ranking
is range-partitioned by score, and each batch of products emits one block of scores per range.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, SEED
from launchlens.functions.numeric import aliased_columns
from launchlens.operators.sampling import lot

# Pickle by value so executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCTS_PER_RANGE = 100_000
_SAMPLED_PER_RANGE = 200
_BLOCKS = (
    "place int, range int, scores array<double>, successes array<int>, others array<int>,"
    " successes_above bigint, others_above bigint"
)
_SUMS = "place int, successes bigint, others bigint, precision_sum double, won double"


def _sample_range_boundaries(
    predictions: DataFrame, scores: str
) -> dict[int, list[float]]:
    """Estimate range boundaries per score index. They only affect load balancing, so a sample is sufficient."""
    num_ranges = math.ceil(predictions.count() / PRODUCTS_PER_RANGE)
    if num_ranges < 2:
        return {}
    sample = predictions.filter(
        F.pmod(lot(SEED, F.lit("edges"), PRODUCT_COL), PRODUCTS_PER_RANGE)
        < _SAMPLED_PER_RANGE
    )
    boundaries = F.percentile_approx(
        "score", [i / num_ranges for i in range(1, num_ranges)], 10 * num_ranges
    )
    return dict(
        sample.select(F.posexplode(scores).alias("place", "score"))
        .groupBy("place")
        .agg(boundaries)
        .collect()
    )


def _sum_counts_by_score(
    scores: np.ndarray, *counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, and each count array summed by score."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    return distinct_scores, *(
        np.bincount(inverse_indices, count).astype(np.int64) for count in counts
    )


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the inclusive suffix sums of ``counts``, with a trailing 0."""
    return np.append(counts[::-1].cumsum()[::-1], 0)


def _split_into_range_blocks(
    batch: pa.RecordBatch, boundaries: dict[int, list[float]]
) -> Iterator[pa.RecordBatch]:
    """Yield a block per score index and range. Empty blocks are kept, as they count the batch's higher scores."""
    labels = batch[LABEL_COL].to_numpy(zero_copy_only=False)
    for score_index, column in enumerate(
        batch["scores"].flatten().to_numpy().reshape(len(batch), -1).T
    ):
        scores, positives, negatives = _sum_counts_by_score(
            column, labels == 1, labels == 0
        )
        offsets = np.array(
            [0, *np.searchsorted(scores, boundaries.get(score_index, [])), len(scores)],
            np.int32,
        )
        yield pa.record_batch(
            {
                "place": np.full(len(offsets) - 1, score_index, np.int32),
                "range": np.arange(len(offsets) - 1, dtype=np.int32),
                "scores": pa.ListArray.from_arrays(offsets, scores),
                "successes": pa.ListArray.from_arrays(
                    offsets, positives.astype(np.int32)
                ),
                "others": pa.ListArray.from_arrays(offsets, negatives.astype(np.int32)),
                "successes_above": _suffix_sums(positives)[offsets[1:]],
                "others_above": _suffix_sums(negatives)[offsets[1:]],
            }
        )


def _range_sums(blocks: pa.Table) -> pa.Table:
    """Compute one range's contribution to its ranking's precision sum and concordant pair count."""
    arrays = (
        blocks[name].combine_chunks().flatten().to_numpy()
        for name in ("scores", "successes", "others")
    )
    _, positives, negatives = _sum_counts_by_score(*arrays)
    true_positives = (
        blocks["successes_above"].to_numpy().sum() + _suffix_sums(positives)[:-1]
    )
    false_positives = (
        blocks["others_above"].to_numpy().sum() + _suffix_sums(negatives)[:-1]
    )
    return pa.table(
        {
            "place": blocks["place"][:1],
            "successes": [positives.sum()],
            "others": [negatives.sum()],
            "precision_sum": [
                (
                    positives
                    * (true_positives / np.maximum(true_positives + false_positives, 1))
                ).sum()
            ],
            "won": [(negatives * (true_positives - positives / 2)).sum()],
        }
    )


def auc_by_score_index(predictions: DataFrame, scores: str) -> DataFrame:
    """Compute exact pr_auc and roc_auc per 0-based score index (``place``), as in ``evaluation.areas_under_curves``.

    The score arrays must have equal length and contain no nulls.
    """
    boundaries = _sample_range_boundaries(predictions, scores)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _split_into_range_blocks(batch, boundaries)

    blocks = predictions.select(LABEL_COL, F.col(scores).alias("scores")).mapInArrow(
        split_batches, _BLOCKS
    )
    partial_sums = blocks.groupBy("place", "range").applyInArrow(_range_sums, _SUMS)
    return partial_sums.groupBy("place").agg(
        *aliased_columns(
            pr_auc="try_divide(sum(precision_sum), sum(successes))",
            roc_auc="try_divide(sum(won), double(sum(successes)) * sum(others))",
        )
    )
