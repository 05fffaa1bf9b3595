"""Detect benchmark contamination (questions and answers) in training documents.

Each word n-gram of a benchmark item is added as a pattern to an Aho-Corasick automaton. Documents are normalised the
same way and scanned once, regardless of the number of patterns, and matches are mapped back to offsets in the
original text. Documents are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from instalake.llm.tasks import WorkerSingleton
from instalake.llm.texts import LETTERS_AND_DIGITS, Texts, make_text_udf
from instalake.operators.joins import lookup_join
from instalake.workspace import materialize

WINDOW_WORDS = 10
# An automaton uses about 500 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1024**2

_SPAN_TYPE = "struct<first_word long, end_word long, start long, end long>"
_NORMALISATION_TABLE = bytes(
    byte if LETTERS_AND_DIGITS[byte] else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids` and their `spans`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `benchmark` has an
    `item_id` and text in `item_columns`, such as a question and an answer. A window is `window_words` consecutive
    words of one such text; a shorter text with at least one word is a single window. `n_hit` counts the words covered
    by any window match. A span is a maximal run of matched words, given as word indices and as code point offsets in
    the original text, with exclusive ends.

    Null text has no words, in either input. An item with a null id still matches but is omitted from `item_ids`.
    Duplicate items have no effect, duplicate documents get the same result, other columns are ignored, and an empty
    benchmark matches nothing.

    Up to `automaton_text_bytes` of benchmark text are broadcast. A larger benchmark is split into shards of about
    that size, which requires one scan per shard and gives the same result.
    """
    scanned = _with_contamination(
        documents, benchmark, item_columns, window_words, automaton_text_bytes
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the documents in which `find_contamination` finds no match."""
    scanned = _with_contamination(
        documents, benchmark, item_columns, window_words, automaton_text_bytes
    )
    return scanned.where(F.size("spans") == 0).select("row.*")


def _with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str],
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*item_columns)).alias("text")
    )
    items = items.where(isnotnull("text")).withColumn(
        "text", col("text").cast("binary")
    )
    n_shards = math.ceil(
        (items.agg(F.sum(length("text") + 1)).first()[0] or 1) / shard_bytes
    )
    rows = documents.select("doc_id", struct("*").alias("row"))

    def scan_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).collect()
        scanner = WorkerSingleton(
            documents.sparkSession,
            _ContaminationScanner,
            list(map(tuple, shard_items)),
            window_words,
        )
        scan_udf = make_text_udf(
            lambda texts: scanner.get().scan(texts),
            f"n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>",
        )
        return rows.withColumn("found", scan_udf("row.text")).select(
            *rows.columns, "found.*"
        )

    if n_shards == 1:
        return scan_shard(0)
    text_hash = xxhash64("row.text")
    scans = (
        scan_shard(shard)
        .withColumn("version", text_hash)
        .drop(*rows.columns)
        .distinct()
        for shard in range(n_shards)
    )
    merged = reduce(DataFrame.union, map(materialize, scans)).groupBy(
        "version", "n_words"
    )
    merged = merged.agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        _merge_spans(flatten(collect_list("spans"))).alias("spans"),
    )
    return lookup_join(
        rows.withColumn("version", text_hash), materialize(merged), ["version"], "inner"
    )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        sort_array(spans), array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )


def _normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each so only whole words match, decoding one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


class _ContaminationScanner:
    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            words = _normalised_words(bytes(text))
            for start in range(max(len(words) - window_words + 1, bool(words))):
                item_ids_by_pattern[
                    _join_padded_words(words[start : start + window_words])
                ].add(item_id)
        self._sources = [
            tuple(item_ids - {None}) for item_ids in item_ids_by_pattern.values()
        ]
        self._widths = np.array(
            [pattern.count(" ") - 1 for pattern in item_ids_by_pattern]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(item_ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: Texts) -> Iterable[tuple]:
        results = []
        for row, text in enumerate(texts.each()):
            words = _normalised_words(text)
            matches = (
                list(self._automaton.iter(_join_padded_words(words)))
                if self._sources
                else []
            )
            results.append(
                (len(words), *self._describe(texts.only(row), matches))
                if matches
                else (len(words), [], [])
            )
        return zip(*results)

    def _describe(
        self, text: Texts, matches: list[tuple[int, int]]
    ) -> tuple[list[str], list[tuple]]:
        end_offsets, pattern_ids = np.array(matches).T
        item_ids = sorted(
            {
                item_id
                for pattern_id in set(pattern_ids.tolist())
                for item_id in self._sources[pattern_id]
            }
        )
        words = text.words(LETTERS_AND_DIGITS)
        char_offsets = text.characters_before()
        ends = (
            np.searchsorted(np.cumsum(words.ends - words.starts + 1), end_offsets) + 1
        )
        size = len(words.starts) + 1
        coverage = np.cumsum(
            np.bincount(ends - self._widths[pattern_ids], minlength=size)
            - np.bincount(ends, minlength=size)
        )
        first, end = (
            np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
        )
        spans = np.column_stack(
            [
                first,
                end,
                char_offsets[words.starts[first]],
                char_offsets[words.ends[end - 1]],
            ]
        )
        return item_ids, list(map(tuple, spans.tolist()))
