"""Candidate verification for similarity search, without materializing candidate pairs.

Two nodes are candidates if they share a key. Each key selects one of its nodes as its hub, and a hub's *candidate
group* contains all nodes of the keys that selected it. Every candidate pair therefore falls in some group, and
near-duplicates, which share most of their keys, are compared in a few groups rather than once per key.

Groups too large for one task are split into blocks, and block pairs (tiles) are compared as matrices.
`features` DataFrames have one row per node, with its `size` in tokens or vector components and the data to compare.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from instalake.llm.arrays import Ragged, run_offsets, search
from instalake.llm.tasks import group_offsets, map_groups
from instalake.llm.union_find import find_roots, find_local_roots
from instalake.operators.joins import lookup_join
from instalake.workspace import materialize

BLOCK_NODES_SETTING = "spark.instalake.llm.blockNodes"
DEFAULT_BLOCK_NODES = 512

# Nodes larger than this count as multiple nodes in a block, which bounds its size in bytes as well as its pair count.
_NODE_SIZE = 1024
_MATRIX_COLUMNS = 4096
_TILE_KEYS = ("hub", "first_block", "second_block")

# Node roles in a tile: the pivot that all nodes are compared with first, already connected to the pivot, or unresolved.
_PIVOT, _REACHED, _OPEN = range(3)


class JaccardVerifier:
    """Exact Jaccard similarity check for the sets in a batch. Tokens unique to one node may be omitted from `sets`."""

    def __init__(self, sets: Ragged, sizes: np.ndarray, threshold: Fraction):
        self._sets = sets
        self._sizes = sizes
        self._threshold = threshold

    def with_partners(self, pivots: np.ndarray) -> np.ndarray:
        """Check whether each row is similar to its pivot, the first row in its run of equal `pivots` values."""
        values = self._sets.values
        offsets = self._sets.offsets.tolist()
        is_shared = np.ones(len(values), bool)
        for start, end in pairwise(run_offsets(pivots).tolist()):
            candidate_slice = slice(offsets[start + 1], offsets[end])
            is_shared[candidate_slice] = (
                search(
                    np.sort(values[offsets[start] : candidate_slice.start]),
                    values[candidate_slice],
                )
                >= 0
            )
        return self._similar(
            self._sets.sums(is_shared), self._sizes + self._sizes[pivots]
        )

    def matrix(self, start: int, end: int, rows: np.ndarray) -> np.ndarray:
        """Return a boolean similarity matrix of `rows` (relative to `start`) against all rows in `[start, end)`."""
        sizes = self._sizes[start:end]
        return self._similar(
            count_overlaps(self._sets.rows(start, end), rows), sizes[rows, None] + sizes
        )

    def _similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlaps * self._threshold.denominator
            >= (size_sums - overlaps) * self._threshold.numerator
        )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so pairs exactly at the threshold are not lost to rounding."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def count_overlaps(sets: Ragged, rows: np.ndarray) -> np.ndarray:
    """Compute the intersection size between each of `rows` and every other row of `sets`."""
    _, columns, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts[columns] > 1
    num_columns = np.count_nonzero(counts > 1)
    value_rows = sets.owners()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    overlaps = np.zeros((len(rows), len(sets.sizes)), np.int64)
    for chunk_start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets.sizes), min(_MATRIX_COLUMNS, num_columns - chunk_start)),
            np.float32,
        )
        incidence[value_rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (incidence[rows] @ incidence.T).astype(np.int64)
    return overlaps


def build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Build (`hub`, `node`) rows from materialized (`key`, `node`, `rank`) postings.

    Each key's hub is its node with the lowest `rank`.
    """
    hubs = postings.groupBy("key").agg(
        min_by("node", "rank").alias("hub"), count("*").alias("nodes")
    )
    hubs = materialize(hubs.where(col("nodes") > 1).drop("nodes"))
    return materialize(
        lookup_join(postings.select("key", "node"), hubs, ["key"], "inner")
        .drop("key")
        .distinct()
    )


def find_spanning_edges(
    groups: DataFrame,
    features: DataFrame,
    test_of: Callable[[pa.RecordBatch], JaccardVerifier],
) -> DataFrame:
    """Return (`src`, `dst`) edges with the same connected components as the similar pairs within candidate groups.

    Each block is first compared with its hub, which resolves a near-duplicate cluster in linear time. Only nodes left
    outside their group's largest component are then compared with the entire group.
    """

    def compute_edges(tiles: DataFrame) -> DataFrame:
        tile_features = tiles.join(features, "node")
        return materialize(
            map_groups(
                tile_features,
                _TILE_KEYS,
                ["role", "node"],
                partial(_link_similar_nodes, test_of),
                "src long, dst long",
            )
        )

    multi_block_groups = _find_multi_block_groups(groups, features)
    members = lookup_join(groups, multi_block_groups, ["hub"]).fillna(1, "blocks")
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    edges = compute_edges(
        _assign_tiles(
            members, explode(block_ids), lit(0), when(is_hub, _PIVOT).otherwise(_OPEN)
        )
    )
    if multi_block_groups.isEmpty():
        return edges
    residual_tiles = _build_residual_tiles(
        members.where(col("blocks") > 1), features, find_roots(edges)
    )
    return (
        edges if residual_tiles is None else edges.union(compute_edges(residual_tiles))
    )


def find_edges_and_degrees(
    groups: DataFrame, features: DataFrame, test_of: Callable
) -> tuple[DataFrame, DataFrame]:
    """Return spanning edges and each connected `node` with its weighted degree `n_links` (its neighbors' total `copies`).

    Counting compares every pair in a group, so runtime is quadratic in the size of a near-duplicate cluster, although
    memory is not. A pair in several groups is counted only in the one with the lowest hub. `test_of` takes a batch
    and returns a verifier with the same `matrix` method as `JaccardVerifier`.
    """
    members = lookup_join(
        groups, _find_multi_block_groups(groups, features), ["hub"]
    ).fillna(1, "blocks")
    members = members.withColumn("own", _assign_block("blocks")).withColumn(
        "other", explode(_all_block_ids("blocks"))
    )
    tile_side = (col("own") > col("other")).cast("int")
    tiles = _assign_tiles(
        members, least("own", "other"), greatest("own", "other"), tile_side
    )
    # The collected list is bounded: a node has at most one hub per key.
    hubs = groups.groupBy("node").agg(collect_list("hub").alias("hubs"))
    tile_features = tiles.join(hubs.join(features, "node"), "node")
    tile_results = materialize(
        map_groups(
            tile_features,
            _TILE_KEYS,
            ["role", "node"],
            partial(_count, test_of),
            "src long, dst long, n_links long",
        )
    )
    degrees = tile_results.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return tile_results.where(col("src") != col("dst")).select("src", "dst"), degrees


def _count_blocks(
    members: DataFrame, features: DataFrame, output_col: str, *extra_group_cols: str
) -> DataFrame:
    nodes_per_block = int(
        members.sparkSession.conf.get(BLOCK_NODES_SETTING, str(DEFAULT_BLOCK_NODES))
    )
    num_blocks = ceil(
        F.sum(greatest("size", lit(_NODE_SIZE))) / (nodes_per_block * _NODE_SIZE)
    ).cast("int")
    return (
        members.join(features.select("node", "size"), "node")
        .groupBy("hub", *extra_group_cols)
        .agg(num_blocks.alias(output_col))
    )


def _find_multi_block_groups(groups: DataFrame, features: DataFrame) -> DataFrame:
    return materialize(
        _count_blocks(groups, features, "blocks").where(col("blocks") > 1)
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col)).cast("int")


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _assign_tiles(
    members: DataFrame, first_block: Column, second_block: Column, role: Column
) -> DataFrame:
    return members.select(
        "hub",
        first_block.alias("first_block"),
        second_block.alias("second_block"),
        role.alias("role"),
        "node",
    )


def _build_residual_tiles(
    members: DataFrame, features: DataFrame, roots: DataFrame
) -> DataFrame | None:
    """Build tiles pairing nodes outside a group's largest component with all its blocks; None if there are no such nodes."""
    members = materialize(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_sizes = members.groupBy("hub", "root").count()
    largest_components = materialize(
        component_sizes.groupBy("hub").agg(
            F.max(struct("count", "root"))["root"].alias("pivot")
        )
    )
    is_residual = col("root") != col("pivot")
    residual_nodes = lookup_join(members, largest_components, ["hub"], "inner").where(
        is_residual
    )
    unresolved_groups = materialize(
        _count_blocks(residual_nodes, features, "stray_blocks", "pivot", "blocks")
    )
    if unresolved_groups.isEmpty():
        return None
    members = lookup_join(members, unresolved_groups.drop("blocks"), ["hub"], "inner")
    all_blocks = explode(_all_block_ids("blocks"))
    all_residual_blocks = explode(_all_block_ids("stray_blocks"))
    pivots = unresolved_groups.withColumnRenamed("pivot", "node").withColumn(
        "block", all_blocks
    )
    return (
        _assign_tiles(pivots, col("block"), all_residual_blocks, lit(_PIVOT))
        .union(
            _assign_tiles(
                members,
                _assign_block("blocks"),
                all_residual_blocks,
                when(is_residual, _OPEN).otherwise(_REACHED),
            )
        )
        .union(
            _assign_tiles(
                members.where(is_residual),
                all_blocks,
                _assign_block("stray_blocks"),
                lit(_OPEN),
            )
        )
    )


def _link_similar_nodes(
    test_of: Callable[[pa.RecordBatch], JaccardVerifier], batch: pa.RecordBatch
) -> pa.RecordBatch:
    verifier = test_of(batch)
    indices = np.arange(len(batch))
    tiles = Ragged(batch["node"].to_numpy(), group_offsets(batch, _TILE_KEYS))
    pivots = np.repeat(tiles.offsets[:-1], tiles.sizes)
    is_unmatched = (batch["role"].to_numpy() == _OPEN) & ~verifier.with_partners(pivots)
    roots = np.where(is_unmatched, indices, pivots)
    for tile in np.flatnonzero((tiles.sums(is_unmatched) > 0) & (tiles.sizes > 2)):
        start, end = tiles.offsets[tile : tile + 2]
        unmatched_rows = np.flatnonzero(is_unmatched[start:end])
        local_roots = roots[start:end] - start
        left, right = np.nonzero(verifier.matrix(start, end, unmatched_rows))
        roots[start:end] = (
            start
            + find_local_roots(end - start, unmatched_rows[left], local_roots[right])[
                local_roots
            ]
        )
    nodes, roots = tiles.values, tiles.values[roots]
    return pa.record_batch({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})


def _count(test_of: Callable, batch: pa.RecordBatch) -> pa.RecordBatch:
    verifier = test_of(batch)
    hubs = Ragged.from_arrow(batch["hubs"])
    nodes, copies, tile_side, hub, first_block, second_block = (
        batch[name].to_numpy() for name in ("node", "copies", "role", *_TILE_KEYS)
    )
    lower_hubs = hubs.where(hubs.values < hub[hubs.owners()])
    roots = np.arange(len(batch))
    degrees = np.zeros(len(batch), np.int64)
    for start, end in pairwise(group_offsets(batch, _TILE_KEYS).tolist()):
        rows = np.flatnonzero(tile_side[start:end] == 0)
        adjacency = np.triu(verifier.matrix(start, end, rows), 1)
        if first_block[start] != second_block[start]:
            adjacency[:, rows] = False
        if adjacency.any():
            adjacency &= count_overlaps(lower_hubs.rows(start, end), rows) == 0
            degrees[start:end] = copies[start + rows] @ adjacency
            degrees[start + rows] += adjacency @ copies[start:end]
            roots[start:end] = start + find_local_roots(
                end - start, *np.nonzero(adjacency)
            )
    return pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "n_links": degrees}
    ).filter(degrees > 0)
