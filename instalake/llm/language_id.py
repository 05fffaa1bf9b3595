"""Language identification with one character n-gram model per language.

The models use interpolated Kneser-Ney smoothing (Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998). They are trained on all labelled documents and stored as sorted arrays of n-gram hashes. A
text is assigned the language with the lowest cross-entropy in bits per character, and is rejected if that exceeds
the language's threshold.

Only letters and marks are modelled, lowercased; each run of other characters is collapsed to a single space.

Small models are broadcast. Large models are built by Spark and stored in a table, from which each chunk of texts
looks up the entries it needs. Both strategies give the same results.
"""

import math
import unicodedata
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from instalake.llm.arrays import (
    Ragged,
    to_binary_array,
    hash_sequences,
    sizes_to_offsets,
    ranges,
    run_offsets,
    search,
)
from instalake.llm.texts import Texts, chunks, make_text_udf
from instalake.workspace import materialize_and_clean_up, materialize

UNDETERMINED = "und"

# Cost in bits of an out-of-vocabulary character: Unicode has about 2 ** 17 letters.
UNKNOWN_BITS = 17
# One in this many texts is held out of the models used to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 10

_CHUNK_BYTES = 1024**2
_CODE_POINT_BYTES = 4
_SPACE = ord(" ")
_DISCOUNT_RANGE = 0.3, 0.9


@dataclass(frozen=True)
class LanguageModels:
    """N-gram tables and rejection thresholds for each of the sorted `languages`.

    For each language and each order, lowest first, `tables` holds the sorted n-gram hashes, their discounted
    probabilities, the sorted context hashes and their backoff weights. A text of n characters is rejected above
    `limits + allowances / sqrt(n)` bits per character.

    Tables too large to broadcast are stored as a DataFrame in this run's workspace, with one row per hash: `model`
    (the language index), `level` (the zero-based order), `is_context`, `key` (the hash) and `value`.
    """

    order: int
    languages: Sequence[str]
    tables: list | DataFrame
    limits: np.ndarray
    allowances: np.ndarray


def train_language_models(
    labelled: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    z_score: float = 3.0,
) -> LanguageModels:
    """Train on the `text` and `lang` of all rows with a language and at least one letter, including duplicate rows.

    No n-grams are pruned. `max_ngrams` only selects the execution strategy: if the number of highest-order n-grams
    across all languages exceeds it, the models are joined to the texts instead of being broadcast.

    Rejection thresholds are calibrated on held-out texts. A language's threshold is the midpoint between the
    cross-entropy of its own texts and that of the nearest other language's texts under its model. Short texts get a
    margin of `z_score` standard errors. A language with no held-out text rejects nothing.
    """
    if order < 2:
        raise ValueError("a language model needs an order of 2 or more")
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    rows = labelled.where(isnotnull("lang")).select(
        col("lang").cast("string"), is_held_out.alias("held_out"), "text"
    )
    counts = materialize(_count_ngrams(rows, order))
    model_sizes = dict(counts.groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    build_tables = (
        _build_local_tables
        if sum(model_sizes.values()) <= max_ngrams
        else _build_distributed_tables
    )
    tables, calibration_tables = build_tables(counts, order, languages)
    limits, std_devs = _calibrate(
        rows.where("held_out"), order, languages, calibration_tables
    )
    return LanguageModels(order, languages, tables, limits, z_score * std_devs)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return one row per document: `doc_id`, `lang_pred`, `score`, `bits_per_char` and `rejected`.

    Predictions use the full text and nothing else. `lang_pred` is the most likely language even if it is rejected,
    with ties going to the first. `score` is its likelihood normalised over all languages plus an unknown language
    scored exactly at the rejection threshold. Text that is null or has no letters, or any text if no language was
    trained, is labelled `und` and rejected, with a score of 0 and null `bits_per_char`. Duplicate rows get the same
    result, and other columns are ignored.
    """
    return _predict_languages(documents.select("doc_id", "text"), models).select(
        "row.doc_id", "found.*"
    )


def drop_unidentified(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the documents that `identify_languages` does not reject."""
    return (
        _predict_languages(documents, models)
        .where(~col("found.rejected"))
        .select("row.*")
    )


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Fit one language's tables from its distinct highest-order n-grams (rows of code points) and their counts.

    Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
    """
    tables = []
    while ngrams.shape[1]:
        keys, first_indices, inverse = np.unique(
            _hash_rows(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        counts = np.bincount(inverse, counts)
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), *_DISCOUNT_RANGE)
        contexts, context_ids, n_types = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts)
        # The appended entries are the defaults for hashes that are not found.
        probs = np.append((counts - discount) / totals[context_ids], 0)
        backoffs = np.append(discount * n_types / totals, 1)
        tables.append((keys, probs.astype("f4"), contexts, backoffs.astype("f4")))
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return tables[::-1]


def ngram_bits(tables: list, ngrams: np.ndarray) -> np.ndarray:
    """Return, per language, the negative log2 probability of each n-gram's last character given its context."""
    probabilities = np.full((len(tables), len(ngrams)), 2.0**-UNKNOWN_BITS)
    for level in range(ngrams.shape[1]):
        suffixes, suffix_ids = np.unique(
            _hash_rows(ngrams[:, -1 - level :]), return_inverse=True
        )
        prefixes, prefix_ids = np.unique(
            _hash_rows(ngrams[:, -1 - level : -1]), return_inverse=True
        )
        for language_probs, levels in zip(probabilities, tables):
            keys, discounted_probs, contexts, backoffs = levels[level]
            language_probs *= backoffs[search(contexts, prefixes)][prefix_ids]
            language_probs += discounted_probs[search(keys, suffixes)][suffix_ids]
    return -np.log2(probabilities)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return hash_sequences([np.zeros(len(ngrams), np.uint64), *ngrams.T])


def _unpack_ngrams(ngrams: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(Texts.from_arrow(ngrams).data, np.uint32).reshape(
        len(ngrams), width
    )


def _extract_ngrams(texts: Texts, order: int) -> tuple[np.ndarray, Ragged]:
    """Return a chunk's distinct n-grams and each text as indices into them. A text with no letters has no n-grams."""
    code_points = texts.code_points(" " * (order - 1), " ")
    is_present = np.zeros(code_points.values.max() + 1, bool)
    is_present[code_points.values] = True
    symbol_map = np.full(len(is_present), _SPACE, np.uint32)
    is_letter = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbol_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    symbols = symbol_map.take(code_points.values)
    keep = symbols != _SPACE
    keep[1:] |= symbols[:-1] != _SPACE
    keep[code_points.offsets[:-1, None] + np.arange(order - 1)] = True
    symbols, offsets = Ragged(symbols, code_points.offsets).where(keep)

    has_letter = np.logical_or.reduceat(
        is_letter.take(code_points.values), code_points.offsets[:-1]
    )
    counts = (np.diff(offsets) - order + 1) * has_letter
    starts = ranges(offsets[:-1], counts)
    hashes = hash_sequences(
        [symbols[shift : len(symbols) - order + 1 + shift] for shift in range(order)]
    )
    ngram_ids, unique_hashes = pd.factorize(hashes[starts], size_hint=2**15)
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[ngram_ids] = starts
    return symbols[unique_starts[:, None] + np.arange(order)], Ragged(
        ngram_ids, sizes_to_offsets(counts)
    )


def _count_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Count n-grams by `lang` and `gram`, over all texts (`total`) and excluding held-out texts (`rest`)."""
    partial_counts = rows.mapInArrow(
        partial(_count_batch_ngrams, order),
        "lang string, gram binary, total long, rest long",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        *(F.sum(name).alias(name) for name in ("total", "rest"))
    )


def _count_batch_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            partial_counts = []
            is_held_out = language_batch["held_out"].to_numpy(zero_copy_only=False)
            for rows, texts in chunks(language_batch["text"], _CHUNK_BYTES):
                ngrams, ngram_ids = _extract_ngrams(texts, order)
                total_counts = np.bincount(ngram_ids.values, minlength=len(ngrams))
                train_counts = total_counts - np.bincount(
                    ngram_ids.take(np.flatnonzero(is_held_out[rows])).values,
                    minlength=len(ngrams),
                )
                packed = to_binary_array(
                    ngrams.ravel(), np.arange(0, ngrams.size + 1, order)
                )
                partial_counts.append(
                    pa.table(
                        {"gram": packed, "total": total_counts, "rest": train_counts}
                    )
                )
            by_ngram = pa.concat_tables(partial_counts).group_by(
                "gram", use_threads=False
            )
            sums = by_ngram.aggregate([("total", "sum"), ("rest", "sum")])
            columns = [
                pa.repeat(language, len(sums)),
                sums["gram"],
                sums["total_sum"],
                sums["rest_sum"],
            ]
            yield from pa.table(columns, ["lang", "gram", "total", "rest"]).to_batches()


def _build_local_tables(
    counts: DataFrame, order: int, languages: list[str]
) -> tuple[list, list]:
    """Build the full tables and the calibration tables (excluding held-out texts) as arrays on the driver."""
    collected = counts.toArrow()
    tables = []
    calibration_tables = []
    for language in languages:
        language_counts = collected.filter(pc.field("lang") == language)
        ngrams = _unpack_ngrams(language_counts["gram"].combine_chunks(), order)
        total_counts = language_counts["total"].to_numpy()
        train_counts = language_counts["rest"].to_numpy()
        tables.append(fit_kneser_ney(ngrams, total_counts))
        calibration_tables.append(
            fit_kneser_ney(ngrams[train_counts > 0], train_counts[train_counts > 0])
        )
    return tables, calibration_tables


def _build_distributed_tables(
    counts: DataFrame, order: int, languages: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Build the same tables as `_build_local_tables` as DataFrames, for counts of any size."""
    model_index = (array_position(lit(languages), col("lang")) - 1).cast("int")

    def build_table(count_column: str) -> DataFrame:
        model_counts = counts.where(col(count_column) > 0).select(
            model_index.alias("model"), "gram", col(count_column).alias("count")
        )
        return materialize_and_clean_up(
            counts.sparkSession,
            partial(_fit_kneser_ney_distributed, model_counts, order),
        )

    return build_table("total"), build_table("rest")


def _fit_kneser_ney_distributed(counts: DataFrame, order: int) -> DataFrame:
    """Compute the equivalent of `fit_kneser_ney` for all languages at once, from rows of `model`, `gram` and `count`."""
    count, discount, total = map(col, ("count", "discount", "total"))
    n1 = count_if(count == 1)
    n2 = count_if(count == 2)
    min_discount, max_discount = map(lit, _DISCOUNT_RANGE)
    discount_estimate = least(
        greatest(n1 / greatest(n1 + 2 * n2, lit(1)), min_discount), max_discount
    )
    prob = ((count - discount) / total).cast("float")
    backoff = (discount * col("kinds") / total).cast("float")
    tables = []
    for level in reversed(range(order)):
        discounts = counts.groupBy("model").agg(discount_estimate.alias("discount"))
        ngrams = counts.withColumn(
            "context", substring("gram", 1, _CODE_POINT_BYTES * level)
        )
        contexts = ngrams.groupBy("model", "context").agg(
            F.sum(count).alias("total"), F.count("*").alias("kinds")
        )
        # One discount per language is safe to broadcast. Skew is bounded: a context has at most one n-gram per letter.
        contexts = materialize(contexts.join(broadcast(discounts), "model"))
        ngrams = ngrams.join(contexts, ["model", "context"])
        tables.append(
            ngrams.select(
                "model", lit(level), lit(False), _ngram_key("gram", level + 1), prob
            )
        )
        tables.append(
            contexts.select(
                "model", lit(level), lit(True), _ngram_key("context", level), backoff
            )
        )
        if level:
            suffix = substring("gram", _CODE_POINT_BYTES + 1, _CODE_POINT_BYTES * level)
            counts = materialize(counts.groupBy("model", suffix.alias("gram")).count())
    return reduce(
        DataFrame.union,
        (
            table.toDF("model", "level", "is_context", "key", "value")
            for table in tables
        ),
    )


def _ngram_key(ngram_column: str, width: int) -> Column:
    def hash_ngrams(packed: pa.Array) -> pa.Array:
        return pa.array(_hash_rows(_unpack_ngrams(packed, width)).view(np.int64))

    return arrow_udf(hash_ngrams, "long")(ngram_column)


def _text_bits(tables: list, order: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's negative log-likelihood in bits under each language, and its character count."""
    ngrams, ngram_ids = _extract_ngrams(texts, order)
    bits = [
        ngram_ids.sums(language_bits.take(ngram_ids.values))
        for language_bits in ngram_bits(tables, ngrams)
    ]
    return np.column_stack(bits), ngram_ids.sizes


def _score_rows(
    rows: DataFrame,
    order: int,
    n_languages: int,
    tables: list | DataFrame,
    postprocess: Callable,
    schema: str,
) -> DataFrame:
    """Return each input row as a `row` struct, with `postprocess` applied to the `_text_bits` of its `text` as `found`."""
    row = struct("*").alias("row")
    if not isinstance(tables, DataFrame):
        broadcast_tables = rows.sparkSession.sparkContext.broadcast(tables)
        scored = make_text_udf(
            lambda texts: postprocess(
                *_text_bits(broadcast_tables.value, order, texts)
            ),
            schema,
            _CHUNK_BYTES,
        )
        return rows.select(row, scored("text").alias("found"))

    result_type = to_arrow_type(StructType.fromDDL(schema))

    def score_chunk(texts: pa.Table, entries: pa.Table) -> pa.Table:
        chunk_tables = _entries_to_tables(entries, order, n_languages)
        fields = postprocess(
            *_text_bits(
                chunk_tables, order, Texts.from_arrow(texts["text"].combine_chunks())
            )
        )
        columns = [
            pa.array(values, field.type)
            for values, field in zip(fields, result_type, strict=True)
        ]
        return pa.table([texts["item"], *columns], ["item", *result_type.names])

    # Chunk and item ids are non-deterministic, so materialize them to keep them stable across task retries.
    chunk_id_udf = make_text_udf(
        lambda texts: [np.full(len(texts.offsets) - 1, uuid.uuid4().int >> 65)],
        "id long",
        _CHUNK_BYTES,
    )
    item_id = monotonically_increasing_id().alias("item")
    rows_with_ids = materialize(
        rows.select(row, chunk_id_udf("text")["id"].alias("chunk"), item_id)
    )
    texts = rows_with_ids.select("chunk", "item", "row.text")
    lookup_keys = texts.mapInArrow(
        partial(_emit_lookup_keys, order),
        "chunk long, level int, is_context boolean, key long",
    )
    entries = lookup_keys.join(tables, ["level", "is_context", "key"])
    scored = (
        texts.groupBy("chunk")
        .cogroup(entries.groupBy("chunk"))
        .applyInArrow(score_chunk, f"item long, {schema}")
    )
    return rows_with_ids.join(scored, "item").select(
        "row", struct(*result_type.names).alias("found")
    )


def _emit_lookup_keys(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes that `ngram_bits` looks up, deduplicated per chunk to limit skew from frequent n-grams."""
    for batch in filter(len, batches):
        chunk_ids = batch["chunk"].to_numpy()
        for start, end in pairwise(run_offsets(chunk_ids).tolist()):
            ngrams, _ = _extract_ngrams(
                Texts.from_arrow(batch["text"][start:end]), order
            )
            for level, is_context in product(range(order), (False, True)):
                keys = pd.unique(
                    _hash_rows(ngrams[:, -1 - level : order - is_context])
                ).view(np.int64)
                constant_columns = [
                    np.full(len(keys), value)
                    for value in (chunk_ids[start], np.int32(level), is_context)
                ]
                yield pa.record_batch(
                    [*constant_columns, keys], ["chunk", "level", "is_context", "key"]
                )


def _entries_to_tables(entries: pa.Table, order: int, n_languages: int) -> list:
    """Convert rows of the distributed tables to the arrays that `ngram_bits` expects."""
    model, level, is_context = (
        entries[name].to_numpy() for name in ("model", "level", "is_context")
    )
    keys = entries["key"].to_numpy().view(np.uint64)
    values = entries["value"].to_numpy()
    table_ids = 2 * (model * order + level) + is_context
    indices_by_table = Ragged(
        np.lexsort((keys, table_ids)),
        sizes_to_offsets(np.bincount(table_ids, minlength=2 * n_languages * order)),
    )

    def get_arrays(table_id: int, default: int) -> tuple:
        indices = indices_by_table.rows(table_id, table_id + 1).values
        return keys[indices], np.append(values[indices], np.float32(default))

    levels = [
        (*get_arrays(2 * i, 0), *get_arrays(2 * i + 1, 1))
        for i in range(n_languages * order)
    ]
    return [levels[start : start + order] for start in range(0, len(levels), order)]


def _calibrate(
    held_out: DataFrame, order: int, languages: list[str], tables: list | DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's rejection threshold in bits per character and its per-character standard deviation."""
    limits = np.full(len(languages), np.inf)
    std_devs = np.zeros(len(languages))
    if not languages:
        return limits, std_devs

    def to_columns(bits: np.ndarray, sizes: np.ndarray) -> tuple:
        return [
            text_bits if size else [] for text_bits, size in zip(bits, sizes)
        ], sizes

    calibration_rows = held_out.where(col("lang").isin(languages))
    scored = _score_rows(
        calibration_rows,
        order,
        len(languages),
        tables,
        to_columns,
        "bits array<double>, chars long",
    )
    scored = scored.select(
        "row.lang", "found.chars", posexplode("found.bits").alias("model", "bits")
    )
    bits_per_char = F.sum("bits") / F.sum("chars")
    variance = (
        F.sum(col("bits") ** 2 / col("chars")) - bits_per_char * F.sum("bits")
    ) / F.count("*")
    # Safe to collect: there is only one row per pair of languages.
    summary = (
        scored.groupBy("model", "lang")
        .agg(bits_per_char.alias("rate"), variance.alias("variance"))
        .collect()
    )
    for target in (row for row in summary if row.lang == languages[row.model]):
        other_rates = (
            row.rate
            for row in summary
            if row.model == target.model and row.lang != target.lang
        )
        limits[target.model] = (
            target.rate + max(target.rate, min(other_rates, default=UNKNOWN_BITS))
        ) / 2
        std_devs[target.model] = math.sqrt(max(target.variance, target.rate**2))
    return limits, std_devs


def _predict_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    schema = "lang_pred string, score double, bits_per_char double, rejected boolean"
    if not models.languages:
        default_prediction = struct(*map(lit, (UNDETERMINED, 0.0, None, True))).cast(
            f"struct<{schema}>"
        )
        return documents.select(
            struct("*").alias("row"), default_prediction.alias("found")
        )
    limits = models.limits
    allowances = models.allowances
    labels = np.array(models.languages, object)

    def predict(bits: np.ndarray, sizes: np.ndarray) -> tuple:
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_blank = sizes == 0
        sizes = np.maximum(sizes, 1)
        threshold_bits = limits[best] * sizes + allowances[best] * np.sqrt(sizes)
        log_evidence = np.logaddexp2.reduce(
            -np.column_stack([bits, threshold_bits]), axis=1
        )
        score = np.where(is_blank, 0, np.minimum(np.exp2(-min_bits - log_evidence), 1))
        bits_per_char = pa.array(min_bits / sizes, mask=is_blank)
        return (
            np.where(is_blank, UNDETERMINED, labels[best]),
            score,
            bits_per_char,
            is_blank | (min_bits > threshold_bits),
        )

    return _score_rows(
        documents, models.order, len(labels), models.tables, predict, schema
    )
