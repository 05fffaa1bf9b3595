import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from instalake.llm.texts import LETTERS_AND_DIGITS, chunks
from instalake.llm.union_find import find_roots, find_local_roots
from tests.llm.corpus import (
    as_texts,
    min_by_component,
    make_shingles,
    find_word_matches,
)
from tests.support import table

text_lists = st.lists(
    st.none() | st.text("aAb1é😀 .\n\x00", max_size=40) | st.text("ab", max_size=30),
    min_size=1,
)
fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(text_lists)
def test_word_hashes_match_iff_words_are_equal(texts):
    chunk = as_texts(texts)
    hashes = chunk.hashes(chunk.words(LETTERS_AND_DIGITS))
    words_per_text = [[match[0] for match in find_word_matches(text)] for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@fast_settings
@given(text_lists)
def test_shingle_set_sizes_match_brute_force(texts):
    actual = as_texts(texts).code_points().shingles(3).distinct()
    expected = [make_shingles(text or "", 3) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert len(set(actual.values)) == len(set().union(*expected))


@fast_settings
@given(text_lists)
def test_chunking_does_not_split_texts(texts):
    actual = [
        text
        for _, chunk in chunks(pa.array(["x", *texts], pa.string())[1:], 20)
        for text in chunk.each()
    ]
    assert actual == [(text or "").encode() for text in texts]


@fast_settings
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_local_union_find(edges):
    assert find_local_roots(30, *np.array(edges).T).tolist() == min_by_component(
        range(30), edges
    )


def test_union_find_merges_chain_and_star_graphs_too_large_for_one_task(
    spark, as_if_huge
):
    chain = np.random.default_rng(0).permutation(70).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 150) for leaf in range(100, 150)),
        (200, 201),
        (200, 201),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(100, 151), 100)
        | {200: 200, 201: 200}
    )
    assert sorted(
        find_roots(table(spark, "src long, dst long", edges)).collect()
    ) == sorted(expected.items())
