"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). It runs in
parallel on shards of the labelled documents, and their optimiser states are averaged after each round. Scoring is one
sparse dot product per document and needs no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from instalake.llm.arrays import Ragged, hash_sequences, run_offsets
from instalake.llm.texts import (
    LETTERS_AND_DIGITS,
    NOT_WHITE_SPACE,
    Texts,
    chunks,
    make_text_udf,
)
from instalake.workspace import materialize, short_lived

# Runs of punctuation also count as words, since they often indicate low-quality text.
_WORD_CLASSES = bytes(
    non_space + alnum for non_space, alnum in zip(NOT_WHITE_SPACE, LETTERS_AND_DIGITS)
)
# 0 for punctuation, 1 for lowercase and non-ASCII, 2 for uppercase and 3 for digits.
_BYTE_SHAPES = np.array(
    [
        LETTERS_AND_DIGITS[byte] + bytes([byte]).isupper() + 2 * bytes([byte]).isdigit()
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_SHAPE_LENGTH = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Feature extraction and training parameters for the classifier.

    Training samples up to `max_rows` labelled rows, taking those with the lowest id hashes. The model has
    `2 ** hash_bits` weights regardless of vocabulary size. `alpha`, `beta`, `l1` and `l2` are the FTRL-Proximal
    hyperparameters. A shard holds about `shard_bytes` of text, and each of the `rounds` makes `epochs` passes over it.
    """

    max_rows: int = 20_000
    hash_bits: int = 18
    longest_ngram: int = 2
    rounds: int = 2
    epochs: int = 3
    shard_bytes: int = 6 * 1024**2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def features(self, texts: Texts) -> tuple[Ragged, np.ndarray]:
        """Return the sparse feature indices and values of each text.

        Each value is the square root of the feature's relative frequency, except for the intercept, which is 1.

        N-grams are built from both words and word shapes. A shape encodes a word's case, its length and whether it
        repeats one of the previous two words, so it generalises to unseen words.
        """
        words = texts.words(_WORD_CLASSES)
        data = np.frombuffer(texts.data, np.uint8)
        hashes = texts.hashes(words)
        row_ids = hashes.owners()
        is_repeat = np.zeros(len(hashes.values), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= (hashes.values[lag:] == hashes.values[:-lag]) & (
                row_ids[lag:] == row_ids[:-lag]
            )
        length_buckets = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) // 2
        first_shape = _BYTE_SHAPES[data[words.starts]]
        last_shape = _BYTE_SHAPES[data[words.ends - 1]]
        word_shapes = hash_sequences(
            [first_shape, last_shape, length_buckets, is_repeat]
        )

        n_features = 1 << self.hash_bits
        rows = np.arange(len(texts.offsets))
        flat_indices = [rows[:-1] * n_features]
        for tokens in (hashes, Ragged(word_shapes, words.offsets)):
            for ngram_size in range(1, self.longest_ngram + 1):
                ngrams = tokens.shingles(ngram_size)
                indices = np.maximum(ngrams.values >> (64 - self.hash_bits), 1).view(
                    np.int64
                )
                flat_indices.append(
                    np.repeat(rows[:-1] * n_features, ngrams.sizes) + indices
                )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_bounds = run_offsets(flat_indices)
        flat_indices = flat_indices[run_bounds[:-1]]
        counts = np.diff(run_bounds)
        indices = Ragged(
            flat_indices & (n_features - 1),
            np.searchsorted(flat_indices, rows * n_features),
        )
        values = np.sqrt(counts / np.repeat(indices.sums(counts), indices.sizes))
        values[indices.offsets[:-1]] = 1
        return indices, values

    def weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums (z) and the squared gradient sums (n)."""
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the config that defines their features."""

    weights: np.ndarray
    training: TrainingConfig


def train_quality_model(
    examples: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Train the classifier on the documents in `examples` that are labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Rows with a null id or any other label, including null, are ignored. Duplicate rows each count as an example. With
    no training data, every score is 0.5. Apart from rounding, the model does not depend on the input partitioning.
    """
    spark = examples.sparkSession
    valid_labels = labels.select("doc_id", "label").where(
        isnotnull("doc_id") & col("label").isin(0, 1)
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "label").limit(training.max_rows)
    )
    state = np.zeros((2, 1 << training.hash_bits))
    with short_lived(spark):
        rows = examples.select("doc_id", "text").join(sampled_labels, "doc_id")
        rows = materialize(
            rows.select(
                xxhash64("doc_id", "label", "text").alias("turn"), "label", "text"
            )
        )
        n_shards = math.ceil(
            (rows.agg(F.sum(octet_length("text"))).first()[0] or 1)
            / training.shard_bytes
        )
        by_shard = (
            rows.withColumn("shard", pmod("turn", lit(n_shards)))
            .repartition(n_shards, "shard")
            .groupBy("shard")
        )
        for _ in range(training.rounds):
            deltas = by_shard.applyInArrow(
                _make_shard_trainer(training, state),
                "feature long, pull double, squares double",
            )
            # Collects at most one row per weight to the driver.
            features, *totals = (
                deltas.groupBy("feature").sum("pull", "squares").toArrow().columns
            )
            state = state.copy()
            state[:, features.to_numpy()] += (
                np.array([total.to_numpy() for total in totals]) / n_shards
            )
    return QualityModel(training.weights(*state), training)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for each document: the probability of label 1, based only on its full text.

    A null or empty text is scored by the intercept alone. Duplicate rows get the same score.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = make_text_udf(
        partial(_score_texts, model.training, weights), "score double"
    )
    return documents.select("doc_id", score_udf("text")["score"].alias("score"))


def _logistic(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _score_texts(training: TrainingConfig, weights, texts: Texts) -> list[np.ndarray]:
    indices, values = training.features(texts)
    return [_logistic(indices.sums(weights.value[indices.values] * values))]


def _make_shard_trainer(training: TrainingConfig, state: np.ndarray):
    """Return a function that trains on one shard, starting from `state`, and returns the per-feature state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, vectors = shard.sort_by("turn"), []
        for _, texts in chunks(shard["text"].combine_chunks()):
            indices, values = training.features(texts)
            vectors += [
                (indices.values[start:end], values[start:end])
                for start, end in indices.bounds()
            ]
        linear_acc, squared_acc = local_state = state.copy()
        for (indices, values), label in training.epochs * list(
            zip(vectors, shard["label"].to_pylist())
        ):
            old_squared = squared_acc[indices]
            weights = training.weights(linear_acc[indices], old_squared)
            gradient = (_logistic(weights @ values) - label) * values
            squared_acc[indices] = new_squared = old_squared + gradient**2
            linear_acc[indices] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared))
                / training.alpha
                * weights
            )
        deltas = local_state - state
        updated_features = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            [updated_features, *deltas[:, updated_features]],
            ["feature", "pull", "squares"],
        )

    return train_shard
