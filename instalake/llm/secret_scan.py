"""Regex-based secret scanning, prefiltered by a trigram index. Data is processed only by built-in Spark functions.

Each rule is compiled to a Boolean query over trigrams. For each trigram and each block of 64 ids, the index stores a
bitmap of the documents that contain it, so posting list intersection and union are bitwise operations. A rule's
pattern then runs only on its candidates. A rule without required trigrams runs on every document.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from instalake.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from instalake.workspace import materialize

_BLOCK_BITS = 6


class Rule(NamedTuple):
    """A Java regex with no empty matches. A match is reported if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/=-]{20,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{4,}+@"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[\w-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per finding: `doc_id`, `rule` (position in `rules`), `kind`, and `start` and `end` in code points.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short. Matches of different
    rules may overlap. If no prebuilt `index` of these documents is given, one is built for the rules' trigrams.

    A null or empty text has no findings. Findings from duplicate rows are deduplicated. Other columns are ignored.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    texts = documents.select(
        "doc_id", "text", _doc_block_id().alias("block"), _doc_bit_mask().alias("bit")
    )
    if any(query != MATCH_ALL for query in queries):
        index = (
            build_index(documents, _collect_trigrams(queries))
            if index is None
            else index
        )
        texts = texts.join(materialize(candidates(index, queries)), "block", "left")

    def match_rule(rule_idx: int, rule: Rule) -> Column:
        text = col("text")
        is_candidate = col("candidates")[rule_idx].bitwiseAND(col("bit")) != 0
        should_scan = lit(True) if queries[rule_idx] == MATCH_ALL else is_candidate
        return when(
            should_scan & text.rlike(rule.pattern), _match_lengths_and_gaps(text, rule)
        )

    matches_by_rule = array(
        *(match_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules))
    )
    matches = texts.select(
        "doc_id", xxhash64("text").alias("version"), matches_by_rule.alias("by_rule")
    )
    matches = matches.select(
        "doc_id", "version", posexplode("by_rule").alias("rule", "matches")
    )
    matches = matches.select(
        "doc_id", "version", "rule", posexplode("matches").alias("place", "match")
    ).distinct()
    running_window = Window.partitionBy("doc_id", "version", "rule").orderBy("place")
    with_offsets = matches.withColumn(
        "end", F.sum(col("match.gap") + col("match.length")).over(running_window)
    )
    kind = lit([rule.kind for rule in rules])[col("rule")]
    return with_offsets.where("match.counts").select(
        "doc_id",
        "rule",
        kind.alias("kind"),
        (col("end") - col("match.length")).alias("start"),
        "end",
    )


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one `documents` bitmap per lowercased byte `trigram` and `block` of ids.

    A full index can be reused for any rule. Restricting it to the given `trigrams` makes it much smaller.
    """
    lower_bytes = lower("text").cast("binary")
    texts = documents.select(
        _doc_block_id().alias("block"),
        _doc_bit_mask().alias("bit"),
        lower_bytes.alias("bytes"),
    )
    positions = texts.withColumn(
        "place", explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    )
    postings = positions.select(
        F.substring("bytes", col("place"), 3).alias("trigram"), "block", "bit"
    )
    trigram_filter = (
        length("trigram") == 3 if trigrams is None else _is_in_trigrams(trigrams)
    )
    return (
        postings.where(trigram_filter)
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("documents"))
    )


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return `candidates`, one bitmap of matching documents per query, for each `block` of ids with any match."""

    def evaluate(term: str | Query) -> Column:
        if isinstance(term, str):
            return zeroifnull(col("postings")[term])
        operation = "bitwiseAND" if term.needs_all else "bitwiseOR"
        return reduce(
            lambda acc, bitmap: getattr(acc, operation)(bitmap),
            map(evaluate, sorted(term.terms, key=repr)),
        )

    # Each block has at most one row per queried trigram.
    postings = map_from_entries(
        collect_list(struct(col("trigram").cast("string"), "documents"))
    )
    blocks = (
        index.where(_is_in_trigrams(_collect_trigrams(queries)))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    bitmaps = array(
        *(lit(0) if query == MATCH_ALL else evaluate(query) for query in queries)
    )
    return blocks.select("block", bitmaps.alias("candidates")).where(
        exists("candidates", lambda bits: bits != 0)
    )


def _collect_trigrams(queries: Sequence[Query]) -> set[str]:
    return set().union(*(query.trigrams() for query in queries))


def _is_in_trigrams(trigrams: Collection[str]) -> Column:
    return col("trigram").cast("string").isin(sorted(trigrams))


def _doc_block_id() -> Column:
    """Return the document's block id. Duplicate or null ids share a bit, which can only add extra candidates."""
    return shiftright(zeroifnull("doc_id").cast("long"), _BLOCK_BITS)


def _doc_bit_mask() -> Column:
    return expr(f"shiftleft(1L, int(pmod(zeroifnull(doc_id), {2**_BLOCK_BITS})))")


def _match_lengths_and_gaps(text: Column, rule: Rule) -> Column:
    """Return each match's length and preceding gap. Their running sum gives the offsets that Spark does not expose."""

    def get_lengths(substrings: Column) -> Column:
        return transform(substrings, lambda substring: length(substring))

    captures = regexp_extract_all(text, lit(rule.pattern), rule.group)
    return arrays_zip(
        get_lengths(split(text, rule.pattern)).alias("gap"),
        get_lengths(regexp_extract_all(text, lit(rule.pattern), 0)).alias("length"),
        transform(captures, lambda capture: length(capture) >= rule.min_length).alias(
            "counts"
        ),
    )
