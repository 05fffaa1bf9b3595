import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from instalake.llm import language_id
from instalake.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_models,
)
from instalake.llm.queries import language_report
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, records, table

# Synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ung ei ü tz ge ach pf".split(),
    "cc": "да ко ни ло ве ст".split(),
}
UNSEEN_SYLLABLES = "qwy xj hoo fyx wc gh".split()
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(60)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [
            *rows,
            rows[0],
            (None, "aa"),
            ("123", "dd"),
            (generate_text(1, 80, UNSEEN_SYLLABLES), None),
        ],
    )


def test_conditional_probabilities_sum_to_one():
    text = generate_text(1, 300)
    counts = Counter(
        tuple(map(ord, text[start : start + 3])) for start in range(len(text) - 2)
    )
    tables = language_id.fit_kneser_ney(
        np.array(list(counts)), np.array(list(counts.values()))
    )
    alphabet = sorted(set(text))
    for context in ("ka", "a ", "#a", "##"):
        ngrams = np.array([list(map(ord, context + char)) for char in [*alphabet, "#"]])
        *known_probs, unknown_prob = 2 ** -language_id.ngram_bits([tables], ngrams)[0]
        assert sum(known_probs) + unknown_prob * (
            2**language_id.UNKNOWN_BITS - len(alphabet)
        ) == pytest.approx(1, abs=1e-5)


def test_backoff_uses_continuation_counts_instead_of_frequency():
    ngrams = np.array([list(map(ord, ngram)) for ngram in ("qu", "ab", "cb", "db")])
    tables = language_id.fit_kneser_ney(ngrams, np.array([100, 1, 1, 1]))
    frequent_bits, multi_context_bits = language_id.ngram_bits(
        [tables], np.array([[0, ord("u")], [0, ord("b")]])
    )[0]
    assert multi_context_bits < frequent_bits


@pytest.mark.parametrize("max_ngrams", [10**6, 900])
def test_identifies_known_languages_and_rejects_others(spark, labelled, max_ngrams):
    known_samples = [
        (generate_text(99, n_words, SYLLABLES_BY_LANGUAGE[lang]).title() + "!", lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n_words in (2, 50, 60_000)
    ]
    unknown_texts = [
        generate_text(1, 100, UNSEEN_SYLLABLES),
        "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=900)),
        "語" * 300,
    ]
    non_alpha_texts = [None, "", "12 + 3 😀 ́"]
    input_df = documents(
        spark,
        [
            *enumerate(
                [text for text, _ in known_samples] + unknown_texts + non_alpha_texts
            ),
            (0, known_samples[0][0]),
        ],
    )
    models = train_language_models(labelled, max_ngrams=max_ngrams)
    _, *rows = sorted(identify_languages(input_df, models).collect())
    assert [(row.lang_pred, row.rejected) for row in rows[:9]] == [
        (lang, False) for _, lang in known_samples
    ]
    assert all(0.9 < row.score <= 1 for row in rows[:9])
    assert all(
        row.rejected and row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 <= row.score < 0.5
        for row in rows[9:12]
    )
    assert [row[1:] for row in rows[12:]] == [("und", 0.0, None, True)] * 3
    assert_same_rows(drop_unidentified(input_df, models), input_df.where("doc_id < 9"))


def test_models_too_large_to_broadcast_give_the_same_results(
    spark, labelled, as_if_huge
):
    # Synthetic language with a large alphabet, so all of its n-grams are rare.
    alphabet = [chr(0x4E00 + offset) for offset in range(400)]
    train_df = labelled.union(
        table(
            spark,
            LABELLED_SCHEMA,
            [(generate_text(seed, 40, alphabet), "ee") for seed in range(40)],
        )
    )
    texts = [
        generate_text(seed, 30, syllables)
        for syllables in (*SYLLABLES_BY_LANGUAGE.values(), UNSEEN_SYLLABLES, alphabet)
        for seed in (1, 98, 99)
    ]
    input_df = documents(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    )
    broadcast_models = train_language_models(train_df)
    join_models = train_language_models(train_df, max_ngrams=100)
    assert join_models.languages == broadcast_models.languages
    assert join_models.limits == pytest.approx(broadcast_models.limits, rel=1e-9)
    assert join_models.allowances == pytest.approx(
        broadcast_models.allowances, rel=1e-9
    )
    for df in (input_df, documents(spark, [(1, None)]), documents(spark, [])):
        assert_same_rows(
            identify_languages(df, join_models),
            identify_languages(df, broadcast_models),
        )
    assert isinstance(join_models.tables, DataFrame)


def test_empty_tables_and_single_training_example(spark):
    empty_models = train_language_models(table(spark, LABELLED_SCHEMA, []))
    assert identify_languages(
        documents(spark, [(1, "text")]), empty_models
    ).collect() == [(1, "und", 0.0, None, True)]
    single_example_models = train_language_models(
        table(spark, LABELLED_SCHEMA, [("a", "aa")])
    )
    assert (
        identify_languages(documents(spark, []), single_example_models).collect() == []
    )
    assert identify_languages(
        documents(spark, [(1, "text")]), single_example_models
    ).first()[:3] == (1, "aa", 1.0)


def test_held_out_accuracy(spark, data_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in records(data_dir, "documents")}
    rows = language_report(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) <= 0.005
