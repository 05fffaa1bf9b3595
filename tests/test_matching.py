"""Tests for title matching against brute-force pairwise comparison, and product resolution against ground truth."""

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from instalake import schemas
from instalake.plans.matching import products, titles
from tests.brute_force import find_connected_components
from tests.support import assert_same_rows, at, records, table, write_tables


def normalize_title(title):
    return " ".join((title or "").lower().split())


def count_normalized_titles(data_dir):
    return Counter(
        filter(
            None, (normalize_title(row["title"]) for row in records(data_dir, "offers"))
        )
    )


def is_one_typo_apart(left, right):
    common_len = len(commonprefix([left, right]))
    left, right = left[common_len:][::-1], right[common_len:][::-1]
    common_len = len(commonprefix([left, right]))
    return all(
        len(diff) <= 1 and not re.search("[0-9]", diff)
        for diff in (left[common_len:], right[common_len:])
    )


def expected_groups(data_dir):
    counts = count_normalized_titles(data_dir)
    edges = [pair for pair in combinations(counts, 2) if is_one_typo_apart(*pair)] + [
        (title, title) for title in counts
    ]
    return [
        (
            title,
            counts[title],
            min(group, key=lambda variant: (-counts[variant], variant)),
            len(group),
        )
        for group in find_connected_components(edges)
        for title in group
    ]


def assert_best_matches(spark, data_dir):
    def extract_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    trigrams_by_model = {
        row["smartphone_id"]: extract_trigrams(
            normalize_title(f"{row['smartphone_brand']} {row['smartphone_model']}")
        )
        for row in records(data_dir, "smartphones")
        if None not in (row["smartphone_brand"], row["smartphone_model"])
    }
    scores = {
        title: {
            model: len(title_grams & model_grams) / len(title_grams | model_grams)
            for model, model_grams in trigrams_by_model.items()
        }
        for title in count_normalized_titles(data_dir)
        if (title_grams := extract_trigrams(title))
    }
    best_scores = {
        (title, max(similarities.values())) for title, similarities in scores.items()
    }
    actual = titles.approx_title_match(spark, data_dir).collect()
    assert_same_rows(
        [(row.normal_title, row.similarity) for row in actual],
        [match for match in best_scores if match[1] >= 0.7],
    )
    assert all(
        scores[title][model] == similarity for title, model, similarity in actual
    )


@pytest.fixture
def mutated_dir(spark, tmp_path):
    """Write a dataset with clusters of near-duplicate titles, from short to very long, over a small alphabet."""
    rng = random.Random(9)

    def mutate(text):
        for _ in range(rng.randrange(1 + len(text) // 15 + 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "1", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abcdefgя12", k=length))
        for length in (1, 2, 4, 6, 12, 25, 40, 90, 105, 115, 150, 400)
    ]
    models = [
        (model_id, "", mutate(rng.choice(originals)), 1) for model_id in range(80)
    ]
    offers = [
        {"crawled_at": at(), "title": mutate(rng.choice(originals))} for _ in range(400)
    ]
    return write_tables(tmp_path, {"offers": offers, "smartphones": models})


def test_variant_groups(spark, any_dir):
    assert_same_rows(
        titles.title_variant_groups(spark, any_dir), expected_groups(any_dir)
    )


def test_variant_groups_with_near_duplicates(spark, mutated_dir):
    assert_same_rows(
        titles.title_variant_groups(spark, mutated_dir), expected_groups(mutated_dir)
    )


def test_every_title_gets_its_best_match(spark, any_dir):
    assert_best_matches(spark, any_dir)


def test_best_matches_with_near_duplicates(spark, mutated_dir):
    assert_best_matches(spark, mutated_dir)


def test_resolution_merges_colour_and_bundle_variants_but_not_premium_editions(spark):
    price_factors = {
        "{} black": 1,
        "{} white": 1.02,
        "{} black, free case": 1.03,
        "{} Pro black": 1.4,
        "{} Pro white": 1.41,
    }
    offers = [
        (
            at(),
            template.format(f"Acme K{model}"),
            str(int(1000 * model * factor)),
            "A",
            "4 Гб",
            "64 Гб",
        )
        for model in range(1, 6)
        for template, factor in price_factors.items()
    ]
    offers += [
        (at(), "Acne K1 white", "1000", "A", "4 GB", "64 Гб"),
        (at(), "ACME K1 black", "1500", "A", "4 Гб", "256 Гб"),
    ]
    offers += [(at(), "K1 Acmewhite", None, "A", None, "64 Гб")]
    catalog = table(spark, schemas.SMARTPHONES, [(77, "Acme", "K1 white", 1000)])
    resolved = products.resolve_products(
        table(spark, schemas.OFFERS, offers), catalog
    ).collect()
    assert len({row.product_id for row in resolved}) == 11
    base_model_titles = {
        "Acme K1 black",
        "Acme K1 white",
        "Acme K1 black, free case",
        "Acne K1 white",
        "K1 Acmewhite",
    }
    assert {
        row.title for row in resolved if row.smartphone_id == 77
    } == base_model_titles


def test_resolved_products_match_model_numbers_and_storage(spark, data_dir):
    resolved = products.offer_product_resolution(spark, data_dir).collect()
    labeled = [
        (row.product_id, match.groups())
        for row in resolved
        if (match := re.search(r"(?is)([0-9]{4}).*?([0-9]+)g?b", row.title))
    ]
    confusion_matrix = Counter(
        (left[0] == right[0], left[1] == right[1])
        for left, right in combinations(labeled, 2)
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives / (true_positives + confusion_matrix[True, False]) > 0.98
    assert true_positives / (true_positives + confusion_matrix[False, True]) > 0.9


def test_same_title_with_different_specs_resolves_to_separate_products(spark):
    variants = [("1000", "4 Гб", "64 Гб")] * 2 + [
        ("1000", None, "64 Гб"),
        ("2500", "12 Гб", "512 Гб"),
    ]
    offers = table(
        spark,
        schemas.OFFERS,
        [(at(), "Acme K1", price, "A", *specs) for price, *specs in variants],
    )
    resolved = products.resolve_products(
        offers, table(spark, schemas.SMARTPHONES, [])
    ).collect()
    assert sorted((row.ram_mb, row.offers) for row in resolved) == [
        (4096, 3),
        (12288, 1),
    ]
    assert len({row.product_id for row in resolved}) == 2


def test_detects_missing_space_between_long_words(spark):
    words = ["a" * 70, "b" * 90]
    tokens = table(spark, "word string", zip([*words * 8, "".join(words)]))
    assert products.learn_typos(tokens).collect() == [("".join(words), words)]
