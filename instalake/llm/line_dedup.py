"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band are candidates,
their exact Jaccard similarity is computed, and a distributed union-find clusters the similar ones. Only the first
line of each connected component is kept.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from instalake.llm.arrays import Ragged, mix
from instalake.llm.circles import (
    JaccardVerifier,
    threshold_to_fraction,
    build_candidate_groups,
    find_spanning_edges,
)
from instalake.llm.shared_keys import find_shared_keys
from instalake.llm.texts import Texts
from instalake.llm.union_find import min_by_component
from instalake.operators.bloom import build_bloom_filter, with_membership
from instalake.operators.joins import lookup_join, null_safe_join
from instalake.workspace import materialize_and_clean_up, materialize

# The text hash distinguishes documents that have different text but the same id or a null id.
_DOCUMENT_KEYS = ("doc_id", "version")
_TRIM_CHARS = " \t\r"
_DENSIFICATION_ROUNDS = 24
_ROUND_BITS = 5
_EMPTY_CELL = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineMatchingConfig:
    """Similarity threshold and MinHash LSH parameters for detecting duplicate lines.

    A pair with similarity s is detected with probability 1 - (1 - s ** band_rows) ** bands. With the defaults that is
    99.86% at the threshold and 99.998% at 0.85. Exact duplicates are always detected, and pairs below the threshold
    are never linked directly.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 28
    band_rows: int = 7

    def shingles(self, lines: Texts) -> Ragged:
        return lines.code_points().shingles(self.shingle_chars)

    def band_keys(self, lines: Texts) -> Ragged:
        n_cells = self.bands * self.band_rows
        weighted = compute_minhash_signatures(self.shingles(lines), n_cells) * (
            mix(np.arange(n_cells)) | 1
        )
        keys = mix(weighted.reshape(-1, self.band_rows, self.bands).sum(axis=1).ravel())
        return Ragged(keys, np.arange(0, len(keys) + 1, self.bands))

    def test_of(self, batch: pa.RecordBatch) -> JaccardVerifier:
        shingle_sets = self.shingles(Texts.from_arrow(batch["text"])).distinct()
        return JaccardVerifier(
            shingle_sets, shingle_sets.sizes, threshold_to_fraction(self.threshold)
        )


DEFAULT_MATCHING_CONFIG = LineMatchingConfig()


def dedup_lines(
    documents: DataFrame, config: LineMatchingConfig = DEFAULT_MATCHING_CONFIG
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `removed_lines` (zero-based line numbers) and deduplicated `text` for each document.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. A line
    shorter than the shingle size is a single shingle. Blank lines are always kept. Each connected component keeps its
    first line in the document with the lowest id (nulls first). A null text has no lines and stays null. Duplicate
    rows are treated as one document and get the same result. Other columns are ignored.
    """
    return _remove_duplicate_lines(documents, config).select(
        "doc_id", "n_lines", "removed_lines", "text"
    )


def drop_duplicate_lines(
    documents: DataFrame, config: LineMatchingConfig = DEFAULT_MATCHING_CONFIG
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, dropping documents that lose all of their non-blank lines."""
    deduped = _remove_duplicate_lines(documents, config)
    filtered = deduped.where(
        (size("removed_lines") == 0) | col("text").rlike(f"[^\n{_TRIM_CHARS}]")
    )
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def compute_minhash_signatures(sets: Ragged, n_cells: int) -> np.ndarray:
    """Compute a MinHash signature for each non-empty set of hashes.

    Two signatures match in a given cell with probability equal to the Jaccard similarity of their sets.

    Instead of hashing every value once per cell, each round hashes every value to one cell. Earlier rounds take
    precedence, and a set is finished once all its cells are filled. Any cell still empty after the last round gets
    its own min-hash (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). Duplicate values have no
    effect.
    """
    multipliers = mix(np.arange(_DENSIFICATION_ROUNDS + n_cells)).astype(np.uint32) | 1
    signatures = np.full((len(sets.sizes), n_cells), _EMPTY_CELL, np.uint32)
    rows = np.arange(len(signatures))
    sizes = sets.sizes
    values = sets.values.astype(np.uint32)
    for round_no in range(_DENSIFICATION_ROUNDS):
        hashes = values * multipliers[round_no]
        cell_idx = np.repeat(rows * n_cells, sizes)
        cell_idx += (hashes >> 16) * n_cells >> 16
        hashes >>= _ROUND_BITS
        hashes |= round_no << (32 - _ROUND_BITS)
        np.minimum.at(signatures.ravel(), cell_idx, hashes)
        unfinished = signatures[rows].max(axis=1) == _EMPTY_CELL
        if not unfinished.any():
            return signatures
        rows, sizes, values = (
            rows[unfinished],
            sizes[unfinished],
            values[np.repeat(unfinished, sizes)],
        )
    row_idx, cell_idx = np.nonzero(signatures[rows] == _EMPTY_CELL)
    remaining_sets = sets.take(rows[row_idx])
    hashes = remaining_sets.values * np.repeat(
        multipliers[_DENSIFICATION_ROUNDS + cell_idx], remaining_sets.sizes
    )
    signatures[rows[row_idx], cell_idx] = np.minimum.reduceat(
        hashes, remaining_sets.offsets[:-1]
    )
    return signatures


def _remove_duplicate_lines(
    documents: DataFrame, config: LineMatchingConfig
) -> DataFrame:
    rows = documents.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    removals = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_lines_to_remove(rows.select(*_DOCUMENT_KEYS, "row.text"), config),
    )
    joined = null_safe_join(rows, removals, _DOCUMENT_KEYS).withColumns(
        {
            "lines": split("row.text", "\n"),
            "removed_lines": coalesce("line_nos", array().cast("array<int>")),
        }
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return joined.withColumns(
        {
            "n_lines": zeroifnull(array_size("lines")).cast("long"),
            "text": when(isnotnull("line_nos"), deduped_text).otherwise(
                col("row.text")
            ),
        }
    )


def _find_lines_to_remove(texts: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Return the `line_nos` to remove from each document. All identical lines share a single graph node."""
    lines = texts.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("text", _trim_line(col("line"))).where(col("text") != "")
    lines = lines.select(
        xxhash64("text").alias("node"),
        struct(*_DOCUMENT_KEYS, "line_no").alias("place"),
        "text",
    )
    positions = materialize(lines.drop("text"))

    buckets = materialize(
        find_shared_keys(
            lines.drop("place"), config.band_keys, positions.count() * config.bands
        )
    )
    groups = build_candidate_groups(
        buckets.select("key", explode("nodes").alias("node")).withColumn(
            "rank", col("node")
        )
    )
    nodes = positions.groupBy("node").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    nodes = nodes.join(
        groups.select("node", lit(True).alias("is_candidate")).distinct(),
        "node",
        "left",
    )
    nodes = materialize(nodes.where((col("copies") > 1) | col("is_candidate")))
    candidates = nodes.where("is_candidate")

    candidate_texts = materialize(_fetch_node_texts(lines, candidates))
    component_mins = min_by_component(
        find_spanning_edges(groups, candidate_texts, config.test_of),
        candidates,
        "first",
    )
    canonical = nodes.join(component_mins, "node", "left").select(
        "node", coalesce("lowest", "first").alias("keeper")
    )
    duplicates = lookup_join(
        positions, materialize(canonical), ["node"], "inner"
    ).where(col("place") != col("keeper"))
    return _group_lines_by_document(duplicates.select("place.*"))


def _trim_line(line: Column) -> Column:
    """Trim a line, calling `btrim` only on padded lines because it decodes the entire string."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _group_lines_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )


def _fetch_node_texts(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the text of each node. A Bloom filter drops nearly all other lines before the shuffle."""
    join_keys = nodes.select(xxhash64("first").alias("mark"))
    keyed_lines = lines.select(xxhash64("place").alias("mark"), "node", "text")
    prefiltered = with_membership(
        keyed_lines,
        "mark",
        materialize(build_bloom_filter(join_keys, "mark")),
        "is_likely",
    ).where("is_likely")
    return (
        prefiltered.join(join_keys, "mark")
        .distinct()
        .select("node", octet_length("text").alias("size"), "text")
    )
