import zlib

import numpy as np
import pytest

from instalake.llm.quality import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from instalake.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, as_texts, documents, generate_text
from tests.support import records, table

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic, deliberately low-quality text."""
    return (
        f"{generate_text(seed, 1)} " * 40
        if seed % 4
        else generate_text(seed, 40).upper().replace(" ", "!! ")
    )


EXAMPLES = [
    (seed, generate_text(seed, 40) if seed % 2 else generate_low_quality_text(seed))
    for seed in range(160)
]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same", "same same", *EDGE_CASE_TEXTS, generate_text(1, 30)]
    indices, values = DEFAULT_TRAINING_CONFIG.features(as_texts(texts))
    for text, (start, end) in zip(texts, indices.bounds(), strict=True):
        single_indices, single_values = DEFAULT_TRAINING_CONFIG.features(
            as_texts([text])
        )
        assert np.array_equal(single_indices.values, indices.values[start:end])
        assert np.array_equal(single_values, values[start:end])


def test_sharded_training_is_partition_independent_and_classifies_unseen_text(spark):
    rows = [
        *EXAMPLES,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], 1000),
        EXAMPLES[0],
        (None, "no id"),
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            *((seed, seed % 2) for seed in range(120)),
            (1000, 0),
            (1001, None),
            (None, 1),
        ],
    )
    docs_df = documents(spark, rows)
    config = TrainingConfig(max_rows=100, shard_bytes=8000)
    model = train_quality_model(docs_df, labels_df, config)
    assert train_quality_model(
        docs_df.coalesce(1), labels_df, config
    ).weights == pytest.approx(model.weights)
    scored_rows = score_quality(docs_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(round(scores[seed]) == seed % 2 for seed in range(120, 160))
    assert scores[1000] == scores[1001] and scores[1006] > 0.5


def test_empty_tables(spark):
    model = train_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), model).collect() == [(1, 0.5)]


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in records(data_dir, "labels")}
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.75), (1, 0.95)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
