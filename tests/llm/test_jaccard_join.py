import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from instalake.llm.arrays import Ragged
from instalake.llm.jaccard_join import (
    drop_near_duplicates,
    compute_signatures,
    find_similar_documents,
)
from instalake.llm.queries import near_duplicate_documents
from instalake.llm.sql import SHINGLE_COMPONENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_linked_pairs,
    are_similar,
    documents,
    replace_words,
    min_by_component,
    generate_text,
    make_shingles,
)
from tests.support import assert_matches_sql, assert_same_rows


def make_corpus() -> list[tuple]:
    chain_words = generate_text(1, 200).split()
    base_text = generate_text(2, 90)
    excluded_base_text = generate_text(3, 70)
    numbered_words = [f"w{number}" for number in range(14)]
    texts = [
        *2 * EDGE_CASE_TEXTS,
        "ONE",
        "four words are few",
        "Four  words\nare few",
        *(" ".join(numbered_words[:length]) for length in (14, 12, 10)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)),
        *(replace_words(base_text, seed, seed % 4) for seed in range(40)),
        *(replace_words(excluded_base_text, seed, 1) for seed in range(30)),
        *(f"{base_text} {generate_text(seed, 60)}" for seed in range(10, 20)),
        generate_text(4, 30_000),
        replace_words(generate_text(4, 30_000), 1, 300),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    return [*rows, rows[20], rows[0]]


def brute_force_jaccard_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [
        make_shingles((row[1] or "").encode().lower().split(), 5) for row in rows
    ]
    pairs = find_linked_pairs(shingle_sets, are_similar)
    n_links = Counter(i for pair in pairs for i in pair)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            min_by_component(ids, pairs),
            (n_links[i] for i in range(len(rows))),
        )
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = random.Random(percent)
    token_sets = []
    for size in (1, 2, 4, 5, 8, 9, 16, 20, 33, 70, 130):
        for min_token in (0, 100, 300):
            pool = rng.sample(range(min_token, 600), size)
            token_sets += [
                set(rng.sample(pool, rng.randint(max(1, size * percent // 110), size)))
                for _ in range(8)
            ]
    tokens = Ragged.from_arrow(pa.array(map(sorted, token_sets)))
    widths = 1 + np.searchsorted([100, 300], tokens.values, "right")
    signatures = (
        compute_signatures(tokens, widths, tokens.sizes, Fraction(percent, 100), 3)
        .to_arrow()
        .to_pylist()
    )
    pairs = find_linked_pairs(
        token_sets, lambda left, right: are_similar(left, right, percent)
    )
    assert pairs and all(set(signatures[i]) & set(signatures[j]) for i, j in pairs)


def test_single_shared_frequent_token_yields_no_candidate_pair():
    tokens = Ragged.from_arrow(pa.array([[0, *range(100, 140)], [0, *range(200, 240)]]))
    for width, expected in ((1, True), (2, False)):
        left, right = (
            compute_signatures(
                tokens, np.full(82, width), tokens.sizes, Fraction(4, 5), 3
            )
            .to_arrow()
            .to_pylist()
        )
        assert bool(set(left) & set(right)) == expected


def test_components_match_brute_force(spark, in_small_blocks):
    result_df = find_similar_documents(
        documents(spark, make_corpus()), class_limits=(2, 12)
    )
    assert_same_rows(
        result_df, [row[:3] for row in brute_force_jaccard_clusters(make_corpus())]
    )


def test_link_counts_match_brute_force(spark, in_small_blocks):
    assert_same_rows(
        find_similar_documents(documents(spark, make_corpus()), count_links=True),
        brute_force_jaccard_clusters(make_corpus()),
    )


def test_keeps_one_document_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 1)),
        (None, text),
        (4, None),
        (5, None),
        (6, "a"),
        (6, "a"),
        (None, "b"),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, data_dir), SHINGLE_COMPONENTS, data_dir
    )
