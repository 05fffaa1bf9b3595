import random

import numpy as np
import pytest

from instalake.llm.arrays import Ragged, mix
from instalake.llm.line_dedup import (
    DEFAULT_MATCHING_CONFIG,
    dedup_lines,
    drop_duplicate_lines,
    compute_minhash_signatures,
)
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
from tests.support import assert_same_rows


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n") for doc_id, text in rows
    }
    line_keys = [
        (doc_id, line_no)
        for doc_id, lines in lines_by_doc.items()
        for line_no in range(len(lines))
    ]
    shingle_sets = [
        make_shingles(lines_by_doc[doc_id][line_no].strip(" \t\r"), 5)
        for doc_id, line_no in line_keys
    ]
    retained_keys = set(
        min_by_component(line_keys, find_linked_pairs(shingle_sets, are_similar))
    )
    return [
        (
            doc_id,
            len(lines_by_doc[doc_id]),
            [
                line_no
                for line_no in range(len(lines_by_doc[doc_id]))
                if (doc_id, line_no) not in retained_keys
            ],
            text
            and "\n".join(
                line
                for line_no, line in enumerate(lines_by_doc[doc_id])
                if (doc_id, line_no) in retained_keys
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("size", [9, 45, 900])
def test_minhash_estimates_similarity_and_lsh_finds_pairs_at_threshold(size):
    n_pairs = 500
    shift = size // 9
    bands = DEFAULT_MATCHING_CONFIG.bands
    band_rows = DEFAULT_MATCHING_CONFIG.band_rows
    hashes = mix(np.arange(n_pairs * (size + shift))).reshape(n_pairs, -1)
    left, right = (
        compute_minhash_signatures(
            Ragged(subset.ravel(), np.arange(n_pairs + 1) * size), bands * band_rows
        )
        for subset in (hashes[:, :size], hashes[:, shift:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(n_pairs, band_rows, bands).all(axis=1).any(
        axis=1
    ).mean() >= 0.99
    assert not (left[1:] == right[:-1]).any()


def test_matches_brute_force(spark, in_small_blocks):
    rng = random.Random(0)
    footer = generate_text(1, 40)
    long_line = generate_text(2, 20_000)
    lines = [
        footer,
        f"  {footer}\r",
        "",
        " ",
        "ok",
        "ok.",
        "Ünïcödé 😀",
        *(generate_text(seed, 12) for seed in range(10, 60)),
    ]
    lines += [replace_words(footer, seed, (1, 1, 7)[seed % 3]) for seed in range(45)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(70)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "twice\ntwice\n",
                long_line,
                replace_words(long_line, 1, 50),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows.append(rows[7])
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force_line_dedup(rows))


def test_drops_documents_with_only_duplicate_lines_and_preserves_schema(spark):
    input_df = documents(
        spark,
        [
            (1, "head\nbody"),
            (2, "head\n\nbody"),
            (3, "head\nown"),
            (4, None),
            (5, ""),
            (None, "x"),
        ],
    )
    deduped_df = drop_duplicate_lines(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "head\nbody"), (3, "own"), (4, None), (5, ""), (None, "x")],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
