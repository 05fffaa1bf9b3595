"""Distributed union-find over edges between 64-bit hashes, given as rows of `src` and `dst`."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, row_number

from instalake.operators.graphs import task_edges
from instalake.operators.joins import lookup_join
from instalake.workspace import materialize


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in the connected component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `root`, the minimum node in its connected component.

    Each task runs union-find on a bounded number of edges at a time. If a node is assigned multiple roots, those
    roots are connected by edges in the next iteration. This repeats until every node has a single root.
    """
    limit = task_edges(edges.sparkSession)
    node_window = Window.partitionBy("node").orderBy("root")
    root_mappings = []
    edges = edges.repartition("src")
    while True:
        # Sort so that a retried task splits its edges at the same boundaries and produces the same roots.
        forests = edges.sortWithinPartitions("src", "dst").mapInArrow(
            partial(_build_spanning_forests, limit), "node long, root long"
        )
        ranked_roots = materialize(
            forests.withColumns(
                {
                    "dst": first("root").over(node_window),
                    "place": row_number().over(node_window),
                }
            )
        )
        root_mappings.append(
            ranked_roots.where(col("place") == 1).select("node", "root")
        )
        edges = ranked_roots.where(col("root") != col("dst")).select(
            col("root").alias("src"), "dst"
        )
        num_remaining = edges.count()
        if not num_remaining:
            return reduce(_compose_roots, reversed(root_mappings))
        edges = edges.repartition(math.ceil(num_remaining / limit), "src")


def min_by_component(edges: DataFrame, nodes: DataFrame, value_col: str) -> DataFrame:
    """Return each `node` in `edges` with `lowest`, the minimum of `nodes[value_col]` over its connected component."""
    members = materialize(
        find_roots(edges).join(nodes.select("node", value_col), "node")
    )
    component_mins = materialize(
        members.groupBy("root").agg(F.min(value_col).alias("lowest"))
    )
    return lookup_join(members, component_mins, ["root"], "inner").select(
        "node", "lowest"
    )


def _compose_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(earlier, later.toDF("root", "final"), ["root"])
    return materialize(joined.select("node", coalesce("final", "root").alias("root")))


def _build_spanning_forests(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_forest(edges: np.ndarray) -> pa.RecordBatch:
        nodes, node_idx = np.unique(edges.ravel(), return_inverse=True)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[find_local_roots(len(nodes), *node_idx.reshape(2, -1))],
            }
        )

    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["src"].to_numpy(), batch["dst"].to_numpy()]]
        )
        while edge_buffer.shape[1] > limit:
            yield build_forest(edge_buffer[:, :limit])
            edge_buffer = edge_buffer[:, limit:]
    if edge_buffer.size:
        yield build_forest(edge_buffer)
