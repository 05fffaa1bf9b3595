import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from instalake.llm.embedding_dedup import ProductCode, find_near_duplicate_vectors
from instalake.llm.queries import near_duplicate_embeddings
from instalake.llm.sql import COSINE_COMPONENTS
from tests.llm.corpus import find_linked_pairs, min_by_component
from tests.support import assert_matches_sql, assert_same_rows, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def are_linked(one: tuple, other: tuple) -> bool:
    vectors = one[1], other[1]
    if (
        one[2] is None
        or one[2] != other[2]
        or not all(vectors)
        or len(one[1]) != len(other[1])
    ):
        return False
    if not all(
        None not in vector and np.isfinite(vector).all() and any(vector)
        for vector in vectors
    ):
        return False
    return (
        np.dot(
            *(
                l2_normalize(np.array(vector) / np.abs(vector).max())
                for vector in vectors
            )
        )
        >= 0.93
    )


def test_list_decoding_returns_exactly_the_filters_meeting_threshold():
    code = ProductCode(blocks=3, codewords=12)
    scores = l2_normalize(
        np.random.default_rng(0).standard_normal((50, 20))
    ) @ code.codebooks(20)
    totals = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    expected = np.nonzero(totals.reshape(50, -1) >= code.bound)
    assert len(expected[0]) > 50 and np.array_equal(code.decode(scores), expected)


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(100, 16), (10**4, 64), (10**7, 400)]
)
def test_recall_at_threshold_holds_across_table_sizes(vectors, dimensions):
    left, noise = l2_normalize(
        np.random.default_rng(1).standard_normal((2, 300, dimensions))
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * l2_normalize(
        noise - left * (left * noise).sum(axis=1, keepdims=True)
    )
    matched_rows = set()
    for code in ProductCode.sized_for(vectors).repeated(0.93, 1e-4):
        codebooks = code.codebooks(dimensions)
        matched_rows |= {
            row
            for row, _ in set(zip(*code.decode(left @ codebooks)))
            & set(zip(*code.decode(right @ codebooks)))
        }
    assert len(matched_rows) >= 298


def test_matches_brute_force(spark, in_small_blocks):
    rng = np.random.default_rng(2)
    centre, chain_start = rng.standard_normal((2, 32))
    vectors = [
        *(centre + rng.standard_normal((40, 32)) * 0.27),
        *(
            math.cos(step / 4) * chain_start + math.sin(step / 4) * centre[::-1]
            for step in range(10)
        ),
        *rng.standard_normal((60, 32)),
        *[centre] * 5,
        centre * 1e200,
        centre[:5],
        centre[:5] * 3,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([value, *centre[1:]] for value in (None, math.nan, math.inf)),
    ]
    labelled = [(list(vector), 1) for vector in vectors] + [
        (vector, 1) for vector in 2 * invalid_vectors
    ]
    labelled += [(list(centre), label) for label in (2, None, None)]
    rows = [
        (vec_id, *row)
        for vec_id, row in zip(rng.permutation(len(labelled)).tolist(), labelled)
    ]
    rows.append(rows[0])
    ids = [row[0] for row in rows]
    pairs = find_linked_pairs(rows, are_linked)
    n_links = Counter(index for pair in pairs for index in pair)
    cluster_ids = min_by_component(ids, pairs)
    input_df = table(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["node", "group", "kept", "size"], lit("other"))
    )
    expected = [
        (vec_id, n_links[index], cluster_ids[index], cluster_ids[index] == vec_id)
        for index, vec_id in enumerate(ids)
    ]
    assert_same_rows(find_near_duplicate_vectors(input_df), expected)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).collect() == []


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_embeddings(spark, data_dir), COSINE_COMPONENTS, data_dir
    )
