"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering. Shingles are the tokens, sorted by ascending document frequency, and similar sets must
share a token in a prefix of that order. A single frequent token would generate too many candidates, so high-frequency
classes are indexed by combinations of two or three tokens, and the prefix is extended to compensate (Wang, Xiao,
Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016). Candidates are then verified.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from instalake.llm.arrays import Ragged, mix, sizes_to_offsets, ranges, run_offsets
from instalake.llm.circles import (
    JaccardVerifier,
    find_edges_and_degrees,
    threshold_to_fraction,
    build_candidate_groups,
    find_spanning_edges,
)
from instalake.llm.shared_keys import find_shared_keys
from instalake.llm.tasks import split_batches
from instalake.llm.texts import NOT_WHITE_SPACE, Texts, make_text_udf
from instalake.llm.union_find import min_by_component
from instalake.operators.joins import lookup_join, null_safe_join
from instalake.workspace import materialize_and_clean_up, materialize

# Tokens that occur in up to 32 texts are indexed individually, those in up to 1,024 in pairs, and the rest in triples.
FREQUENCY_CLASS_LIMITS = (32, 1024)


def find_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` and `component_id` (its connected component's minimum id).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct runs of
    `shingle_words` words; a shorter document is a single shingle. Two documents are linked if their similarity is at
    least `threshold`. Null or blank text has no shingles and no links, not even to other null or blank texts. Null ids
    are ignored when taking a component's minimum. Duplicate rows get the same result, and other columns are ignored.

    `count_links` adds `n_links`, the number of other directly linked rows. This requires an all-pairs comparison of
    the near-duplicates in each group, which finding the components alone does not.
    """

    def run_join() -> DataFrame:
        return _similarity_join(
            documents,
            threshold_to_fraction(threshold),
            shingle_words,
            class_limits,
            count_links,
        ).drop("node")

    return materialize_and_clean_up(documents.sparkSession, run_join)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each component found by `find_similar_documents`."""

    def find_duplicates() -> DataFrame:
        joined = _similarity_join(
            documents,
            threshold_to_fraction(threshold),
            shingle_words,
            FREQUENCY_CLASS_LIMITS,
            count_links=False,
        )
        return joined.where(~col("doc_id").eqNullSafe(col("component_id"))).select(
            "doc_id", "node"
        )

    rows = documents.select(
        "doc_id", xxhash64("text").alias("node"), struct("*").alias("row")
    )
    return null_safe_join(
        rows,
        materialize_and_clean_up(documents.sparkSession, find_duplicates),
        ["doc_id", "node"],
        "anti",
    ).select("row.*")


def compute_signatures(
    tokens: Ragged,
    widths: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    n_classes: int,
) -> Ragged:
    """Hash token combinations into signatures, such that any two sets that meet `threshold` share at least one.

    `tokens` holds each set's shared tokens in the global order. `sizes` also counts the tokens unique to each set,
    which sort first. `widths` gives the combination size for each token's frequency class, from 1 to `n_classes`.

    To limit the number of combinations, each class is hash-partitioned and tokens are only combined within a
    partition. Both sets of a pair must use the same partitioning, so it is based on the pair's tier: the size of the
    larger set, rounded down to a power of two. Each set is indexed in every tier in which it could have a match.
    """

    def min_overlap(larger_sizes: np.ndarray) -> np.ndarray:
        return -(-larger_sizes * threshold.numerator // threshold.denominator)

    # A partition can hold width - 1 tokens without forming a combination. The overlap must exceed the total slack.
    slack = max(1, sum(range(n_classes)))
    tiers = np.int64(1) << (np.frexp(sizes)[1] - 1)
    positions = Ragged(np.arange(len(widths)), tokens.offsets)
    signatures = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    while len(
        rows := np.flatnonzero(
            (max_missing := tokens.sizes - min_overlap(np.maximum(sizes, tiers))) >= 0
        )
    ):
        indices, offsets = positions.take(rows)
        n_partitions = (min_overlap(tiers[rows]) - 1) // slack
        combinations = _prefix_combinations(
            Ragged(tokens.values[indices], offsets),
            widths[indices],
            n_partitions,
            max_missing[rows],
        )
        signatures += [(rows[set_ids], hashes) for set_ids, hashes in combinations]
        tiers = tiers * 2
    set_ids, hashes = map(np.concatenate, zip(*signatures))
    return Ragged(
        hashes[np.argsort(set_ids)],
        sizes_to_offsets(np.bincount(set_ids, minlength=len(sizes))),
    ).distinct()


def _prefix_combinations(
    tokens: Ragged,
    widths: np.ndarray,
    n_partitions: np.ndarray,
    max_missing: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the set indices and hashes of the token combinations in each set's prefix.

    A prefix is extended until any set that shares none of its combinations must lack more than `max_missing` tokens.
    """
    set_ids, values = tokens.owners(), tokens.values
    widths = np.where(n_partitions[set_ids] > 0, widths, 1)
    partition_ids = np.where(
        widths > 1, values % np.maximum(n_partitions, 1)[set_ids], 0
    )
    order = np.lexsort((partition_ids, widths, set_ids))
    n_preceding = ranges(
        0, np.diff(run_offsets(set_ids[order], widths[order], partition_ids[order]))
    )
    ends_combination = np.empty(len(order), bool)
    ends_combination[order] = n_preceding >= widths[order] - 1
    coverage = sizes_to_offsets(ends_combination)
    in_prefix = (
        coverage[:-1] - coverage[tokens.offsets[set_ids]] <= max_missing[set_ids]
    )

    hashes = mix(values[order])
    last = np.flatnonzero((in_prefix & ends_combination)[order])
    hash_sums = hashes[last]
    n_remaining = widths[order[last]] - 1
    while len(last):
        yield set_ids[order[last[n_remaining == 0]]], hash_sums[n_remaining == 0]
        n_choices = np.where(n_remaining > 0, n_preceding[last], 0)
        last = ranges(last - n_choices, n_choices)
        hash_sums = np.repeat(hash_sums, n_choices) + hashes[last]
        n_remaining = np.repeat(n_remaining, n_choices) - 1


def _similarity_join(
    documents: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    class_limits: Sequence[int],
    count_links: bool,
) -> DataFrame:
    """Cluster similar documents, collapsing exact duplicates into one node. Texts are read twice and never shuffled."""
    get_shingles = partial(_shingle_sets, shingle_words)
    n_shingles = make_text_udf(lambda texts: [get_shingles(texts).sizes], "size long")(
        "text"
    )["size"]
    texts = documents.select("doc_id", xxhash64("text").alias("node"), "text")
    doc_nodes = materialize(texts.select("doc_id", "node", n_shingles.alias("size")))
    by_node = doc_nodes.where(col("size") > 0).groupBy("node", "size")
    nodes = materialize(
        by_node.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )

    shingles = find_shared_keys(
        texts.drop("doc_id"), get_shingles, nodes.agg(F.sum("size")).first()[0] or 0
    )
    token_sets = materialize(
        _order_tokens_by_frequency(materialize(shingles), nodes, threshold)
    )
    build_index = partial(_build_postings, threshold, tuple(class_limits))
    postings = materialize(
        token_sets.mapInArrow(build_index, "node long, rank long, keys array<long>")
    )
    candidate_groups = build_candidate_groups(
        postings.select("node", "rank", explode("keys").alias("key"))
    )

    def make_verifier(batch: pa.RecordBatch) -> JaccardVerifier:
        return JaccardVerifier(
            Ragged.from_arrow(batch["tokens"]), batch["size"].to_numpy(), threshold
        )

    verifier_input = token_sets.select("node", "size", "copies", "tokens")
    extra_columns = []
    if count_links:
        edges, node_stats = find_edges_and_degrees(
            candidate_groups, verifier_input, make_verifier
        )
        node_stats = nodes.join(node_stats, "node", "left").withColumn(
            "n_links", zeroifnull("n_links") + col("copies") - 1
        )
        extra_columns.append(zeroifnull("n_links").alias("n_links"))
    else:
        edges = find_spanning_edges(candidate_groups, verifier_input, make_verifier)
        node_stats = nodes
    clustered = node_stats.join(
        min_by_component(edges, nodes, "first_id"), "node", "left"
    )
    clustered = materialize(
        clustered.where((col("copies") > 1) | isnotnull("lowest")).drop(
            "size", "copies"
        )
    )
    component_id = coalesce("lowest", "first_id", "doc_id").alias("component_id")
    return lookup_join(doc_nodes, clustered, ["node"]).select(
        "doc_id", col("size").alias("n_shingles"), component_id, *extra_columns, "node"
    )


def _shingle_sets(shingle_words: int, texts: Texts) -> Ragged:
    return texts.hashes(texts.words(NOT_WHITE_SPACE)).shingles(shingle_words).distinct()


def _order_tokens_by_frequency(
    shingles: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's shared `tokens` and their `frequencies`, rarest first, dropping nodes with too few to match."""
    partial_postings = shingles.where("is_part")
    frequencies = materialize(
        partial_postings.groupBy("key").agg(F.sum(size("nodes")).alias("frequency"))
    )
    complete_postings = shingles.where(~col("is_part")).withColumn(
        "frequency", size("nodes")
    )
    postings = lookup_join(partial_postings, frequencies, ["key"], "inner").unionByName(
        complete_postings
    )
    by_node = (
        postings.select("frequency", "key", explode("nodes").alias("node"))
        .repartition("node")
        .distinct()
    )
    # The size of each collected list is bounded by the length of its text.
    tokens = sort_array(collect_list(struct("frequency", "key")))
    token_sets = by_node.groupBy("node").agg(tokens.alias("shared")).join(nodes, "node")
    n_shared = size("shared").cast("long")
    # The text with the fewest unshared tokens is likely the original in its group, which makes it the best hub.
    rank = shiftleft(col("size") - n_shared, 32) + pmod("node", lit(2**32))
    return token_sets.where(
        n_shared * threshold.denominator >= col("size") * threshold.numerator
    ).select(
        "node",
        "size",
        "copies",
        rank.alias("rank"),
        col("shared.key").alias("tokens"),
        col("shared.frequency").alias("frequencies"),
    )


def _build_postings(
    threshold: Fraction, class_limits: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = Ragged.from_arrow(batch["tokens"])
        sizes = batch["size"].to_numpy()
        widths = 1 + np.searchsorted(
            class_limits, batch["frequencies"].flatten().to_numpy()
        )
        keys, offsets = compute_signatures(
            tokens, widths, sizes, threshold, len(class_limits) + 1
        )
        yield batch.select(["node", "rank"]).append_column(
            "keys", Ragged(keys.view(np.int64), offsets).to_arrow()
        )
