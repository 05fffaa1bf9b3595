"""Top-1 similarity join on the Jaccard index of trigram sets, without an all-pairs comparison.

The search uses three optimizations:

* Prefix filtering: with trigrams sorted by ascending frequency, the first two trigrams shared by two similar sets
  fall within a prefix of each (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). That pair is the
  signature they are joined on.
* Index deduplication: targets with the same suffix after a signature overlap equally with any query for which it is
  the first shared signature, so only the smallest is indexed. Many near-duplicates therefore cost no more than one.
* Threshold tightening: the better the current best match, the shorter the prefix to probe for a better one. An initial
  pass over the rarest trigrams finds a good match cheaply, which lets the full search skip the frequent ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc,
    bit_count,
    bit_xor,
    ceil,
    char_length,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from instalake.functions.binary import single_bit_mask
from instalake.operators.joins import lookup_join, salted_join
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.sequences import top_per_group
from instalake.operators.skew import (
    RowSample,
    estimate_partition_count,
    repartition_if_small,
)
from instalake.workspace import materialize

# Queries with more trigrams than this would generate too many pairs, so they use single-trigram signatures.
LONG_TEXT_TRIGRAMS = 100

# Number of rarest trigrams probed per text in the initial pass: twice the number that one typo affects.
INITIAL_PROBE_TRIGRAMS = 6

# Keeps floating-point error from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-9


def with_trigrams(texts: DataFrame, text_col: str) -> DataFrame:
    """Add `grams`: the text's sorted, distinct code point trigrams, each packed losslessly into one integer.

    Texts shorter than three characters are dropped.
    """

    def pack_trigram(start: Column) -> Column:
        return sum(
            shiftleft(get("_codes", start + offset), 21 * offset) for offset in range(3)
        )

    code_points = transform(
        split(text_col, ""), lambda character: F.ascii(character).cast("bigint")
    )
    encoded = with_columns_evaluated_once(
        repartition_if_small(texts.where(char_length(text_col) >= 3)),
        _codes=code_points,
    )
    grams = transform(sequence(lit(0), F.size("_codes") - 3), pack_trigram)
    return with_columns_evaluated_once(
        encoded, grams=sort_array(array_distinct(grams))
    ).drop("_codes")


def best_matches(queries: DataFrame, targets: DataFrame, threshold: float) -> DataFrame:
    """Return each query's most similar target and their exact `similarity`, if it is at least `threshold`.

    `queries` must be materialized and have `query_id` and `grams`; `targets` must have `target_id` and `grams`.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("expected 0.5 < threshold <= 1")
    targets = materialize(
        targets.groupBy("grams").agg(F.min("target_id").alias("target_id"))
    )
    joined = materialize(lookup_join(queries, targets, ["grams"]))
    exact_matches = (
        joined.where(isnotnull("target_id"))
        .drop("grams")
        .withColumn("similarity", lit(1.0))
    )

    frequencies = materialize(
        targets.select(explode("grams").alias("gram")).groupBy("gram").count()
    )
    unmatched = _sort_grams_by_frequency(
        joined.where(isnull("target_id")), "query_id", frequencies
    )
    index = materialize(
        _build_index(
            _sort_grams_by_frequency(targets, "target_id", frequencies), threshold
        )
    )

    def search_index(probes: DataFrame) -> DataFrame:
        return _score_candidates(
            materialize(_find_candidate_pairs(probes, index)), unmatched, targets
        )

    def select_best(scored: DataFrame) -> DataFrame:
        matches = scored.where(col("similarity") >= threshold)
        return top_per_group(
            matches, ["query_id"], [desc("similarity"), asc("target_id")], 1
        ).drop("place")

    is_initial_probe = (
        greatest(col("last") - col("unknown"), "target_skipped")
        < INITIAL_PROBE_TRIGRAMS
    )
    initial_matches = materialize(
        select_best(
            search_index(
                _build_probes(unmatched.withColumn("bar", lit(threshold))).where(
                    is_initial_probe
                )
            )
        )
    )
    tightened_queries = unmatched.join(initial_matches, "query_id", "left").withColumn(
        "bar", greatest("similarity", lit(threshold))
    )
    return exact_matches.unionByName(
        select_best(
            initial_matches.unionByName(
                search_index(_build_probes(tightened_queries.drop("target_id")))
            )
        )
    )


def _build_index(targets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of representative targets, keyed by `signature` and the number of trigrams skipped."""
    may_match_short = F.size("grams") * threshold <= LONG_TEXT_TRIGRAMS + _EPSILON
    may_match_long = F.size("grams") >= threshold * LONG_TEXT_TRIGRAMS
    postings = _generate_signatures(
        targets.withColumn("bar", lit(threshold)), may_match_short, may_match_long
    )
    skipped = col("size") - col("reach")
    return top_per_group(
        postings, ["signature", "tail"], [asc("size"), asc("target_id")], 1
    ).select(
        "signature",
        skipped.alias("target_skipped"),
        "target_id",
        *(col(name).alias(f"target_{name}") for name in ("size", "reach", "bitmap")),
    )


def _build_probes(queries: DataFrame) -> DataFrame:
    """Generate the index keys under which each query could find a match that meets its similarity threshold, `bar`.

    Frequent trigrams sort last in a target. Including the target's skipped trigram count in the join key therefore
    avoids probing long posting lists unless they could contain a match.
    """
    is_short = F.size("grams") <= LONG_TEXT_TRIGRAMS
    max_skipped = floor(col("reach") / col("bar") - col("size") + _EPSILON).cast("int")
    return _generate_signatures(queries, is_short, ~is_short).withColumn(
        "target_skipped", _explode_range(lit(0), max_skipped)
    )


def _find_candidate_pairs(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return the distinct id pairs that share an index key and whose overlap upper bound meets the query's threshold.

    Each trigram flips one bit of its set's `bitmap`, so the Hamming distance between two bitmaps is a lower bound on
    the number of trigrams in which the sets differ.
    """
    total_size = col("size") + col("target_size")
    hamming_distance = bit_count(col("bitmap").bitwiseXOR(col("target_bitmap")))
    max_overlap = least("reach", "target_reach", (total_size - hamming_distance) / 2)
    # Spark estimates exploded rows at the size of their source, so hint a sort-merge join to avoid broadcasting probes.
    joined = salted_join(
        probes.hint("merge"), index, ["signature", "target_skipped"], "inner"
    )
    return (
        joined.where(max_overlap >= col("bar") * (total_size - max_overlap) - _EPSILON)
        .select("query_id", "target_id")
        .distinct()
    )


def _score_candidates(
    candidates: DataFrame, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    sample = RowSample(candidates)
    pairs = lookup_join(candidates, queries, ["query_id"], "inner", sample)
    pairs = lookup_join(
        pairs,
        targets.withColumnRenamed("grams", "target_grams"),
        ["target_id"],
        "inner",
        sample,
    )
    overlaps = with_columns_evaluated_once(
        pairs, shared=F.size(array_intersect("grams", "target_grams"))
    )
    similarity = col("shared") / (
        F.size("grams") + F.size("target_grams") - col("shared")
    )
    return overlaps.select("query_id", "target_id", similarity.alias("similarity"))


def _sort_grams_by_frequency(
    gram_sets: DataFrame, id_col: str, frequencies: DataFrame
) -> DataFrame:
    """Sort `grams` by ascending frequency among the targets, and add `unknown` and `bitmap`.

    `unknown` counts the trigrams that appear in no target; these sort first.
    """
    return materialize(
        lookup_join(
            gram_sets.select(id_col, explode("grams").alias("gram")),
            frequencies,
            ["gram"],
        )
        .repartition(estimate_partition_count(gram_sets), id_col)
        .groupBy(id_col)
        .agg(
            sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"),
            count_if(isnull("count")).cast("int").alias("unknown"),
            bit_xor(single_bit_mask(xxhash64("gram"))).alias("bitmap"),
        )
    )


def _generate_signatures(
    gram_sets: DataFrame, use_pairs: Column, use_singles: Column
) -> DataFrame:
    """Generate one row per trigram pair, or single trigram, in the prefix implied by each set's threshold, `bar`.

    `reach` is the maximum overlap if this is the first shared signature, and `tail` is a hash of the trigrams after it.
    """
    size = F.size("grams")
    first = col("first")
    last = col("last")
    max_unmatched = size - ceil(col("bar") * size - _EPSILON).cast("int")
    last_positions = _explode_range(
        col("unknown"), least(max_unmatched + use_pairs.cast("int"), size - 1)
    )
    first_positions = _explode_range(
        when(use_pairs, col("unknown")).otherwise(last),
        when(use_singles, last).otherwise(last - 1),
    )
    signature = xxhash64(get("grams", first), get("grams", last))
    return (
        with_columns_evaluated_once(
            gram_sets.withColumn("last", last_positions),
            tail=xxhash64(F.slice("grams", last + 1, size)),
        )
        .withColumn("first", first_positions)
        .withColumns(
            {
                "signature": signature,
                "size": size,
                "reach": size - last + (first < last).cast("int"),
            }
        )
        .drop("grams")
    )


def _explode_range(low: Column, high: Column) -> Column:
    """Generate one row per integer from `low` to `high` inclusive, or no rows if `high` is less than `low`."""
    return explode(when(low <= high, sequence(low, high)))
