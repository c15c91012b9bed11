"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

A document is split only when it exceeds the sequence capacity. Pieces of equal length are interchangeable, so packing
is planned on a histogram of piece lengths, whose size is bounded by the capacity regardless of corpus size.
"""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.functions.numeric import aliased_columns
from launchlens.llm.batches import (
    Batches,
    Rows,
    rows_to_batches,
    limit_arrow_batch_bytes,
)
from launchlens.llm.corpus import sanitized_text
from launchlens.llm.token_ids import ID_BYTES, TextEncoder, pack_ids, token_sizes
from launchlens.runtime import checkpoint_to_parquet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Counter
    sequences: int


def best_fit_subset(available: Mapping[int, int], free_space: int) -> Counter:
    """Return the piece counts by length that come closest to filling ``free_space``, trying longer pieces first.

    This is a bitset subset-sum: bit n of ``reachable`` is set if some subset of the pieces tried so far sums to n.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    steps = []
    for length in range(free_space, 0, -1):
        # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
        remaining = min(available.get(length, 0), free_space // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = group_size * 2
        if reachable >> free_space:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build patterns greedily, starting each with the longest remaining piece and reusing it as often as possible."""
    remaining, patterns = Counter(counts), []
    for longest in sorted(counts, reverse=True):
        while remaining[longest]:
            remaining[longest] -= 1
            pieces = Counter([longest]) + best_fit_subset(remaining, capacity - longest)
            remaining[longest] += 1
            num_sequences = min(
                remaining[length] // count for length, count in pieces.items()
            )
            remaining.subtract(
                {length: count * num_sequences for length, count in pieces.items()}
            )
            patterns.append(PackingPattern(pieces, num_sequences))
    return patterns


def _placement_ranges(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield rows that map each rank range of equal-length pieces to its sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into full-length pieces and a remainder."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, token_sizes(tokenizer_json))
    )

    def generate_pieces(batches: Batches) -> Rows:
        # Each task has one core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(*tokenizer_bc.value)
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = text_ids + pack_ids([end_id])
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, capacity):
                    end = min(start + capacity, num_tokens)
                    yield doc_id, start, end - start, num_tokens, ids[
                        start * ID_BYTES : end * ID_BYTES
                    ]

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        lambda batches: rows_to_batches(generate_pieces(batches), _PIECE_SCHEMA),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence."""
    spark = pieces.sparkSession
    hashed = checkpoint_to_parquet(
        pieces.withColumn("draw", F.xxhash64("doc_id", "start", "ids")), "pieces"
    )
    counts = dict(hashed.groupBy("length").count().collect())
    # Both tables are safe to broadcast because their size depends only on the capacity.
    placements = spark.createDataFrame(
        list(_placement_ranges(plan_sequences(counts, capacity))), _PLACEMENT_SCHEMA
    )
    salt_counts = spark.createDataFrame(
        [(length, math.isqrt(n)) for length, n in counts.items()],
        "length long, lanes long",
    )

    # Salt the n pieces of each length into sqrt(n) buckets to keep window partitions at about sqrt(n) rows.
    salted = hashed.join(F.broadcast(salt_counts), "length").withColumn(
        "lane", F.pmod("draw", "lanes")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "draw", "doc_id", "start", "doc_tokens"
        )
    )
    ranked = salted.withColumn("in_lane", local_rank).join(offsets, ["length", "lane"])
    ranked = ranked.withColumn("rank", F.expr("earlier + in_lane - 1"))

    assigned = ranked.join(F.broadcast(placements), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    placement_cols = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) div per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    return assigned.select(*pieces.columns, *placement_cols)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.
    ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` library file and
    defaults to ``DEFAULT_TOKENIZER`` in the directory set by the TOKENIZER_DIR environment variable.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as it needs. Duplicate rows
    and rows with null ids are all packed. Pieces of equal length are ordered by content hash, so the result does not
    depend on input order or partitioning. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with limit_arrow_batch_bytes(docs.sparkSession):
        return assign_sequences(
            tokenize_and_split(docs, tokenizer_file, capacity, end_id), capacity
        )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded length in ``tokens`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, capacity * ID_BYTES, F.lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )
