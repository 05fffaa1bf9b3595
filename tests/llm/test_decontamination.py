import hashlib
from collections import defaultdict
from itertools import groupby

import pytest

from instalake.llm.decontamination import drop_contaminated, find_contamination
from instalake.llm.queries import contamination_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_shingles,
    find_word_matches,
)
from tests.support import assert_same_rows, get_query_plan, records, table

QUESTION = generate_text(1, 30)
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, QUESTION, "Forty-two"),
    (10, " ".join(QUESTION.split()[15:]) + " and a tail of its own", None),
    (3, "ÉCOLE x", "?!"),
    (None, "has no id", ""),
    (2, QUESTION, "Forty-two"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 é {QUESTION.upper().replace(' ', ', ')} and a tail of its own; more",
    " ".join(QUESTION.split()[:9]),
    "x" + " ".join(QUESTION.split()[:10]),
    "forty two, FORTY TWO but not forty twofold. It has no id",
    f"{generate_text(2, 100_000)} forty\ntwo",
]


def brute_force_contamination(rows, benchmark_items):
    ngram_index = defaultdict(set)
    for item_id, *texts in benchmark_items:
        for text in texts:
            for ngram in make_shingles(
                [match[0] for match in find_word_matches(text)], 10
            ):
                ngram_index[ngram].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        matches, hit_positions, item_ids, spans = (
            find_word_matches(text),
            set(),
            set(),
            [],
        )
        words = tuple(match[0] for match in matches)
        for start in range(len(words)):
            for ngram in filter(
                ngram_index.__contains__,
                (words[start : start + width] for width in widths),
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram] - {None}
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__):
            if is_hit and (run := list(run)):
                spans.append(
                    (
                        run[0],
                        run[-1] + 1,
                        matches[run[0]].start(),
                        matches[run[-1]].end(),
                    )
                )
        yield doc_id, len(words), len(hit_positions), sorted(map(str, item_ids)), spans


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id long, text string, answer string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("budget", [10**6, 200])
def test_matches_brute_force_with_single_or_multiple_automata(spark, benchmark, budget):
    rows = [*enumerate(TEXTS), (6, TEXTS[6]), (None, "forty two")]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark,
        ["text", "answer"],
        automaton_text_bytes=budget,
    )
    assert_same_rows(result_df, brute_force_contamination(rows, BENCHMARK_ITEMS))


def test_keeps_clean_documents_without_shuffle(spark, benchmark):
    input_df = documents(spark, [(1, QUESTION), (2, generate_text(5, 50)), (3, None)])
    clean_df = drop_contaminated(input_df, benchmark)
    assert "Exchange" not in get_query_plan(clean_df)
    assert_same_rows(clean_df, input_df.where("doc_id > 1"))


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark.limit(0)
    ).collect() == [(1, 30, 0, [], [])]


def test_report_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
    benchmark_items = [
        (row["item_id"], row["text"]) for row in records(data_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids, _ in brute_force_contamination(
            rows, benchmark_items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination_report(spark, data_dir).drop("spans"), expected)
