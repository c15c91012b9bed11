"""Convert between Arrow batches and Python rows or texts in small chunks within a task."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.runtime import session_settings

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]

# Small enough that the arrays derived from a slice fit in one core's CPU cache.
SLICE_BYTES = 512 * 1024
# A batch sent to Python is held in both the JVM and the Python worker, outside the Spark-managed heap.
BATCH_BYTES = 2 * 1024**2
_ROWS_PER_BATCH = 256


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which jobs flush each Arrow batch once it reaches ``BATCH_BYTES``."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _batches_to_rows(batches: Batches) -> Rows:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def rows_to_batches(rows: Rows, schema: pa.Schema) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, using Arrow batches for input and output."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(transform(_batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )
