"""Cluster near-duplicate documents with Order MinHash, and verify every edge by banded alignment.

Identical texts are collapsed into one node. Nodes with a matching sketch share an LSH bucket. Edges are found in two
passes:

1. Compare each node with the pivots it shares the most buckets with. This connects a large cluster of near
   duplicates in time linear in its size.
2. In buckets that still span several components, compare every node outside the largest component with the whole
   bucket. Bucket sizes are never capped, and no edge is missed because of an unrepresentative pivot.

Both passes split their groups into slices and send a pair of slices to each task, which returns only the edges that
merge components. Candidate pairs are never materialized. Before the second pass, large buckets are pruned of texts
with too many unique k-mers to match any other, such as those that only share boilerplate. That pass is still quadratic
in the number of texts that consist almost entirely of shared passages but fall below the similarity threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns
from launchlens.llm.batches import slice_by_bytes
from launchlens.llm.components import connected_components
from launchlens.llm.corpus import keyed_rows, row_key, sanitized_text
from launchlens.llm.order_sketches import (
    SketchSettings,
    kmers,
    label_occurrences,
    lsh_buckets,
    spanning_edges,
    word_hashes,
)
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint, checkpoint_to_parquet

# Target number of texts per slice. Each text is weighted as ceil(word count / WORDS_PER_TEXT) texts.
SLICE_TEXTS, WORDS_PER_TEXT = 500, 1000
# Only the pivot is replicated to each slice of its followers, so those slices can be small.
_PIVOTS_PER_NODE, _FOLLOWERS_PER_SLICE = 2, 32
# Each distinct word is hashed once per chunk of text, so large chunks are more efficient.
_HASHED_BYTES = 4 * 1024**2


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("content")


def _distinct_texts(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    """Return one row per distinct text: ``node`` id, ``content`` hash, ``first`` row, ``weight`` and ``buckets``.

    A text is a candidate for comparison if it shares at least ``needed`` of its buckets with other texts.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashed = (
            words
            for chunk in slice_by_bytes(texts, _HASHED_BYTES)
            for words in word_hashes(chunk)
        )
        sketches = [
            (-(-len(words) // WORDS_PER_TEXT), *lsh_buckets(words, settings))
            for words in hashed
        ]
        fields = {
            "weight": pa.int32(),
            "buckets": pa.list_(pa.int64()),
            "needed": pa.int32(),
        }
        return pa.array(sketches, pa.struct(fields))

    sketch_col = F.arrow_udf(
        sketch_batch, "struct<weight: int, buckets: array<long>, needed: int>"
    )(sanitized_text())
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key())
    rows = docs.select(
        _content_hash(), sort_key.alias("first"), sketch_col.alias("sketch")
    )
    texts = rows.groupBy("content").agg(
        F.min("first").alias("first"), F.any_value("sketch").alias("sketch")
    )
    return checkpoint(
        texts.select(
            F.monotonically_increasing_id().alias("node"),
            "content",
            "first",
            "sketch.*",
        )
    )


def _bucket_members(texts: DataFrame, settings: SketchSettings) -> DataFrame:
    """Return ``node``, ``weight`` and each shared ``bucket`` for nodes that share enough buckets to be candidates."""
    entries = texts.select(
        "node", "weight", "needed", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = Lookup(shared_buckets, "bucket").join(entries, "semi")
    with_counts = members.withColumn(
        "agreeing", F.count("*").over(Window.partitionBy("node"))
    )
    return checkpoint(
        with_counts.filter("agreeing >= needed").drop("agreeing", "needed")
    )


def _hashed_words(text: Column) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashed = (
            words
            for chunk in slice_by_bytes(texts, _HASHED_BYTES)
            for words in word_hashes(chunk)
        )
        return pa.array([words.tobytes() for words in hashed], pa.binary())

    return F.arrow_udf(hash_batch, "binary")(text).alias("words")


def _member_words(docs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each candidate ``node``."""
    candidates = texts.select("node", "first.row_key").join(
        members.select("node").distinct(), "node"
    )
    rows = Lookup(candidates, "row_key").join(
        docs.select(row_key(), sanitized_text().alias("text"))
    )
    return checkpoint(
        rows.select("node", _hashed_words(F.col("text"))).dropDuplicates(["node"])
    )


def _first_rows(docs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the first ``row`` of each ``node``, partitioned by ``contested``, which flags bucket members."""
    candidates = members.select("node", F.lit(True).alias("contested")).distinct()
    first_keys = (
        texts.select("node", "first.row_key")
        .join(candidates, "node", "left")
        .fillna({"contested": False})
    )
    # Spark drops duplicate rows before the shuffle, and the join then reuses that shuffle.
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    rows = (
        keyed_rows(docs)
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .join(first_keys, "row_key")
    )
    return checkpoint_to_parquet(
        rows.select("node", "row", "contested"),
        "distinct-texts",
        partition_by="contested",
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build the first-pass groups by assigning each node to the pivots it shares the most buckets with."""
    pivot_col = F.min(F.struct("node", "weight")).alias("pivot")
    pivots = (
        members.groupBy("bucket")
        .agg(pivot_col, F.count("*").alias("size"))
        .filter("size > 2")
    )
    with_pivots = Lookup(pivots, "bucket").join(members).filter("node != pivot.node")
    pairs = with_pivots.groupBy("node", "weight", "pivot").count()
    pivot_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "pivot")
    )
    top_pivots = checkpoint(
        pairs.withColumn("choice", pivot_rank).filter(
            F.col("choice") <= _PIVOTS_PER_NODE
        )
    )
    totals = Lookup(
        top_pivots.groupBy("pivot").agg(F.sum("weight").alias("passive_weight")),
        "pivot",
    )
    group_cols = aliased_columns(
        group_id="pivot.node",
        active_weight="pivot.weight",
        passive_weight="passive_weight",
    )
    follower_rows = totals.join(top_pivots).select(
        *group_cols, "node", F.lit(False).alias("active")
    )
    pivot_rows = totals.table.select(*group_cols, "pivot.node", F.lit(True))
    return follower_rows.union(pivot_rows).withColumn("component", F.col("node"))


def _prune_large_buckets(
    members: DataFrame, words: DataFrame, settings: SketchSettings, slice_texts: int
) -> DataFrame:
    """Remove nodes from large buckets if they provably have no near duplicate in any of them.

    At least a ``threshold`` fraction of a text's k-mers must align with a near duplicate, so at most
    ``1 - threshold`` of them can be unique to that text.
    """

    def compute_labelled_kmers(batch: pa.Array) -> pa.Array:
        sequences = (
            kmers(np.frombuffer(packed, np.uint32), settings.shingle_words)
            for packed in batch.to_pylist()
        )
        return pa.array(
            [label_occurrences(sequence).view(np.int64) for sequence in sequences],
            pa.list_(pa.int64()),
        )

    bucket_aggs = aliased_columns(
        total="sum(weight)", mixed="min(component) < max(component)"
    )
    buckets = (
        members.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter(F.col("mixed") & (F.col("total") > slice_texts))
    )
    large_buckets = Lookup(
        buckets.select("bucket", F.lit(True).alias("crowded")), "bucket"
    )
    if large_buckets.table.isEmpty():
        return members
    flagged = checkpoint(large_buckets.join(members, "left"))
    texts = words.join(flagged.filter("crowded").select("node").distinct(), "node")
    texts = texts.select(
        "node",
        F.arrow_udf(compute_labelled_kmers, "array<long>")("words").alias("kmers"),
    )
    node_kmers = texts.select(
        "node", F.size("kmers").alias("size"), F.explode_outer("kmers").alias("kmer")
    )
    unique_kmers = (
        node_kmers.groupBy("kmer")
        .agg(*aliased_columns(node="min(node)", size="min(size)", holders="count(*)"))
        .filter("holders = 1")
    )
    isolated = (
        unique_kmers.groupBy("node", "size")
        .count()
        .filter(f"count > ceil({1 - settings.threshold}D * size)")
    )
    joined = flagged.join(
        isolated.select("node", F.lit(True).alias("loner")), "node", "left"
    )
    return checkpoint(
        joined.filter("crowded IS NULL OR loner IS NULL").select(*members.columns)
    )


def _unsettled_buckets(members: DataFrame) -> DataFrame:
    """Build the second-pass groups from buckets that span several components, deduplicated by member set."""
    component_stats = members.groupBy("bucket", "component").agg(
        *aliased_columns(weight="sum(weight)", roster="bit_xor(xxhash64(node))")
    )
    bucket_aggs = aliased_columns(
        total="sum(weight)",
        largest="max(struct(weight, component))",
        roster="bit_xor(roster)",
    )
    mixed_buckets = (
        component_stats.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("total > largest.weight")
        .dropDuplicates(["roster", "largest"])
    )
    group_cols = aliased_columns(
        group_id="bucket",
        active_weight="total - largest.weight",
        passive_weight="largest.weight",
    )
    joined = Lookup(mixed_buckets.drop("roster"), "bucket").join(members)
    return joined.select(
        *group_cols,
        "node",
        F.expr("component != largest.component AS active"),
        "component",
    )


def _compare_tile(tile: pa.Table, settings: SketchSettings) -> pa.Table:
    tile = tile.sort_by([("active", "descending"), ("node", "ascending")])
    texts = [np.frombuffer(words, np.uint32) for words in tile["words"].to_pylist()]
    components = tile["component"].to_numpy()
    pairs = list(
        spanning_edges(texts, sum(tile["active"].to_pylist()), components, settings)
    )
    src, dst = components[np.array(pairs, np.int64).reshape(-1, 2).T]
    return pa.table({"one": src, "other": dst})


def _verify_candidate_edges(
    groups: DataFrame, words: DataFrame, settings: SketchSettings, slice_texts: int
) -> DataFrame:
    """Compare each group's ``active`` nodes with all of its nodes and return the edges between components."""
    active_slices, passive_slices = (
        f"int(ceil({side}_weight / {slice_texts}))" for side in ("active", "passive")
    )
    slice_id = f"if(active, pmod(hash(node), {active_slices}), {active_slices} + pmod(hash(node), {passive_slices}))"
    sliced = groups.join(words, "node").withColumn("home", F.expr(slice_id))
    # Pair each active slice with every other slice, and each passive slice with every active slice.
    paired_slice = F.expr(
        f"explode(array_remove(sequence(0, {active_slices} + if(active, {passive_slices}, 0) - 1), home))"
    )
    tile_keys = aliased_columns(low="least(home, met)", high="greatest(home, met)")
    tiles = sliced.withColumn("met", paired_slice).select(
        "group_id", *tile_keys, "node", "active", "component", "words"
    )
    by_tile = tiles.groupBy("group_id", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(tile, settings), "one long, other long"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(
    members: DataFrame, words: DataFrame, settings: SketchSettings, slice_texts: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    pivot_edges = _verify_candidate_edges(
        _group_by_pivot(members),
        words,
        settings,
        min(slice_texts, _FOLLOWERS_PER_SLICE),
    )
    components = connected_components(pivot_edges)
    members = checkpoint(_with_component(members, components))
    unresolved = _unsettled_buckets(
        _prune_large_buckets(members, words, settings, slice_texts)
    )
    return connected_components(
        components.union(
            _verify_candidate_edges(unresolved, words, settings, slice_texts)
        )
    )


def near_duplicate_clusters(
    docs: DataFrame,
    settings: SketchSettings = SketchSettings(),
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of similar texts.

    Texts are never truncated. A text shorter than one shingle matches only texts with the same words, and null, empty
    and blank texts form one cluster. The similarity threshold is inclusive. Duplicate rows each produce an output row.
    Null ids sort last, so ``class_id`` is null only if every id in the cluster is null. Empty input returns no rows,
    and other columns are ignored. ``slice_texts`` bounds per-task memory and does not affect the result.
    """
    texts = _distinct_texts(docs, settings)
    members = _bucket_members(texts, settings)
    components = _find_components(
        members, _member_words(docs, texts, members), settings, slice_texts
    )
    texts = checkpoint(
        _with_component(texts.select("node", "content", "first"), components)
    )
    clusters = texts.groupBy("component").agg(F.min("first.doc_id").alias("class_id"))
    by_content = (
        Lookup(clusters, "component")
        .join(texts.select("content", "component"))
        .drop("component")
    )
    doc_hashes = checkpoint(docs.select("doc_id", _content_hash()))
    return Lookup(by_content, "content").join(doc_hashes).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SketchSettings = SketchSettings(),
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_clusters``, with all its columns.

    Rows are shuffled once to remove exact duplicates. Only near-duplicate candidates are shuffled again.
    """
    texts = _distinct_texts(docs, settings)
    members = _bucket_members(texts, settings)
    rows = _first_rows(docs, texts, members)
    candidates = rows.filter("contested")
    words = checkpoint(
        candidates.select("node", _hashed_words(sanitized_text("row.text")))
    )
    clustered = _with_component(
        texts.select("node", "first"),
        _find_components(members, words, settings, slice_texts),
    )
    representatives = clustered.groupBy("component").agg(
        F.min_by("node", "first").alias("node")
    )
    return (
        rows.filter("NOT contested")
        .unionByName(candidates.join(representatives, "node", "semi"))
        .select("row.*")
    )
