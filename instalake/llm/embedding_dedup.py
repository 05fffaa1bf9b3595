"""Detect near-duplicate embeddings with spherical-cap filters.

A filter is a direction, and a vector passes it if their inner product exceeds a bound. Similar vectors tend to pass
the same filters. The directions form a random product code, so all the filters a vector passes can be enumerated
without testing each one (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving", 2016). Vectors are joined on label and filter, and candidate pairs are verified in
double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from instalake.llm.arrays import Ragged, hash_sequences
from instalake.llm.circles import find_edges_and_degrees, build_candidate_groups
from instalake.llm.union_find import min_by_component
from instalake.operators.joins import lookup_join
from instalake.operators.skew import repartition_if_small
from instalake.workspace import materialize_and_clean_up, materialize

BLOCK_DIMENSIONS = 64
MAX_CODEWORDS = 512
# Expected number of filters a vector passes per code, and of unrelated vectors in each of those filters.
EXPECTED_FILTERS_PASSED = 4
FALSE_POSITIVES_PER_FILTER = 1 / 64

_TRIAL_PAIRS = 2000
_DECODE_BATCH_ROWS = 512


@dataclass(frozen=True)
class ProductCode:
    """A code of `codewords ** blocks` directions: all combinations of one random codeword per block of a rotated space."""

    blocks: int
    codewords: int
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int) -> "ProductCode":
        """Return a code with enough filters to make collisions among `n_vectors` unrelated vectors rare."""
        n_filters = (
            max(n_vectors, 64) * EXPECTED_FILTERS_PASSED / FALSE_POSITIVES_PER_FILTER
        )
        n_blocks = max(2, math.ceil(math.log(n_filters, MAX_CODEWORDS)))
        return cls(n_blocks, math.ceil(n_filters ** (1 / n_blocks)))

    @property
    def bound(self) -> float:
        """The minimum inner product for a unit vector to pass a filter."""
        z_score = -NormalDist().inv_cdf(
            EXPECTED_FILTERS_PASSED / self.codewords**self.blocks
        )
        return z_score / math.sqrt(self.blocks * BLOCK_DIMENSIONS)

    def codebooks(self, dimensions: int) -> np.ndarray:
        """Return one projection matrix per block, mapping vectors to their inner products with its codewords."""
        rng = np.random.default_rng(self.seed)
        code_dims = self.blocks * BLOCK_DIMENSIONS
        codewords = _l2_normalise(
            rng.standard_normal((self.blocks, self.codewords, BLOCK_DIMENSIONS))
        ) / math.sqrt(self.blocks)
        rotation = np.linalg.qr(
            rng.standard_normal(
                (max(code_dims, dimensions), min(code_dims, dimensions))
            )
        )[0]
        if dimensions > code_dims:
            rotation = rotation.T * math.sqrt(dimensions / code_dims)
        return (
            (codewords @ rotation.reshape(self.blocks, BLOCK_DIMENSIONS, dimensions))
            .transpose(0, 2, 1)
            .astype("f4")
        )

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all passing (row, filter) pairs, given inner products indexed by block, row and codeword.

        A partial combination of codewords is pruned unless the best scores in the remaining blocks would reach the
        bound, so the cost scales with the number of filters returned.
        """
        max_scores = scores.max(axis=2)
        rows = np.arange(scores.shape[1])
        filter_ids = np.zeros(len(rows), np.int64)
        residual = np.full(len(rows), self.bound, scores.dtype)
        for block, block_scores in enumerate(scores):
            required_score = residual - max_scores[block + 1 :, rows].sum(axis=0)
            candidate, codeword = np.nonzero(
                block_scores[rows] >= required_score[:, None]
            )
            rows = rows[candidate]
            filter_ids = filter_ids[candidate] * self.codewords + codeword
            residual = residual[candidate] - block_scores[rows, codeword]
        return rows, filter_ids

    def repeated(self, cosine: float, miss_rate: float) -> list["ProductCode"]:
        """Return enough independent codes that a pair with similarity `cosine` is missed with probability `miss_rate`.

        A pair is missed if it shares no filter in any code. The rotation is random, so only the angle matters, and
        the collision probability of one code is estimated by sampling random pairs at that angle.
        """
        rng = np.random.default_rng([self.seed, 1])
        code_dims = self.blocks * BLOCK_DIMENSIONS
        left, orthogonal = _l2_normalise(
            rng.standard_normal((2, _TRIAL_PAIRS, code_dims))
        )
        orthogonal = _l2_normalise(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        codebooks = self.codebooks(code_dims)
        left_filters, right_filters = (
            set(zip(*self.decode(vectors.astype("f4") @ codebooks)))
            for vectors in (left, right)
        )
        collision_prob = (len({row for row, _ in left_filters & right_filters}) + 1) / (
            _TRIAL_PAIRS + 2
        )
        return [
            replace(self, seed=seed)
            for seed in range(
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            )
        ]


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, miss_rate: float = 1e-4
) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id` (its connected component's minimum id) and `kept`.

    Two rows are linked if they have the same `label` and their `embedding`s have a cosine similarity of at least
    `threshold`. There are no false positives. A pair exactly at the threshold is missed with probability `miss_rate`,
    a more similar pair far less often, and identical vectors never. `n_links` counts the other directly linked rows,
    including duplicate rows.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths are never linked. Null ids are ignored when taking a component's minimum. Other
    columns are ignored, and an empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the miss rate between 0 and 1"
        )
    return materialize_and_clean_up(
        embeddings.sparkSession,
        lambda: _cluster_vectors(embeddings, threshold, miss_rate),
    )


def _cluster_vectors(
    embeddings: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Cluster vectors into connected components, collapsing identical vectors with the same label into one node."""
    group = xxhash64("label", size("embedding"))
    node = when(
        isnotnull("label") & _is_finite_nonzero(col("embedding")),
        xxhash64(group, "embedding"),
    )
    rows = embeddings.select(
        "vec_id", node.alias("node"), group.alias("group"), "embedding"
    )
    by_node = rows.where(isnotnull("node")).groupBy("node", "group", "embedding")
    nodes = by_node.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("size", size("embedding")))

    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    build_index = partial(
        _build_postings,
        ProductCode.sized_for(max_group_size).repeated(threshold, miss_rate),
    )
    postings = materialize(
        repartition_if_small(nodes.select("node", "group", "embedding")).mapInArrow(
            build_index, "key long, node long"
        )
    )
    candidate_groups = build_candidate_groups(postings.withColumn("rank", col("node")))
    edges, degrees = find_edges_and_degrees(
        candidate_groups,
        nodes.drop("group", "first_id"),
        partial(_CosineVerifier, threshold),
    )

    components = degrees.join(min_by_component(edges, nodes, "first_id"), "node")
    clustered = nodes.select("node", "first_id", "copies").join(
        components, "node", "left"
    )
    clustered = clustered.withColumn(
        "n_links", zeroifnull("n_links") + col("copies") - 1
    ).where(col("n_links") > 0)
    component_id = coalesce("lowest", "first_id", "vec_id").cast("long")
    return lookup_join(
        rows.select("vec_id", "node"), materialize(clustered), ["node"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _vectors(batch: pa.RecordBatch) -> Ragged:
    """Return the embeddings as float64, each scaled by a power of two to avoid overflow or underflow when squared."""
    values, offsets = vectors = Ragged.from_arrow(batch["embedding"])
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return Ragged(
        np.ldexp(values.astype(np.float64), -np.repeat(exponents, vectors.sizes)),
        offsets,
    )


def _build_postings(
    codes: list[ProductCode], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _vectors(batch)
        nodes = batch["node"].to_numpy()
        groups = batch["group"].to_numpy()
        for dimensions in np.unique(vectors.sizes).tolist():
            rows = np.flatnonzero(vectors.sizes == dimensions)
            unit_vectors = _l2_normalise(
                vectors.take(rows).values.reshape(-1, dimensions)
            ).astype("f4")
            for code in codes:
                codebooks = code.codebooks(dimensions)
                for start in range(0, len(rows), _DECODE_BATCH_ROWS):
                    matched_rows, filter_ids = code.decode(
                        unit_vectors[start : start + _DECODE_BATCH_ROWS] @ codebooks
                    )
                    matched_rows = rows[start + matched_rows]
                    keys = hash_sequences(
                        [
                            groups[matched_rows],
                            np.full(len(filter_ids), code.seed),
                            filter_ids,
                        ]
                    )
                    yield pa.record_batch(
                        {"key": keys.view(np.int64), "node": nodes[matched_rows]}
                    )


class _CosineVerifier:
    def __init__(self, threshold: float, batch: pa.RecordBatch):
        self._threshold = threshold
        self._vectors = _vectors(batch)
        self._norms = np.sqrt(self._vectors.sums(self._vectors.values**2))

    def matrix(self, start: int, end: int, rows: np.ndarray) -> np.ndarray:
        vectors = self._vectors.rows(start, end).values.reshape(end - start, -1)
        norms = self._norms[start:end]
        return (
            vectors[rows] @ vectors.T / (norms[rows, None] * norms) >= self._threshold
        )
