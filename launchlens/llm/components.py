"""Distributed connected components for graphs of any size. Each task holds only one partition of the edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.llm.batches import Batches
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint


def _contract_edges(batches: Batches) -> Batches:
    """Replace a partition's edges with an edge from each node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, (src, dst) = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root_mask = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "component": nodes[roots][non_root_mask]}
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component`` root (smallest id). Roots have no output row.

    Edges point from the larger node to the smaller and are partitioned by the larger, which avoids skew from the
    many edges into a root. Each iteration contracts every partition, then applies one step of pointer jumping.
    """
    edges_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("component"),
    )
    while True:
        contracted_df = checkpoint(
            edges_df.repartition("node").mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
        aggs = F.min("component").alias("onward"), F.max("component").alias("last")
        parents = Lookup(
            contracted_df.groupBy("node")
            .agg(*aggs)
            .withColumnRenamed("node", "component"),
            "component",
        )
        joined_df = checkpoint(parents.join(contracted_df, "left"))
        multi_parent_df = parents.table.filter("onward < last").select("onward")
        if joined_df.select("onward").dropna().union(multi_parent_df).count() == 0:
            return parents.table.selectExpr("component AS node", "onward AS component")
        edges_df = joined_df.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
