"""Small synthetic corpora and helpers for comparing operators with brute-force implementations."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from instalake.llm.texts import Texts
from tests.support import table

SYLLABLES = "ka to mi ru se na lo vi de pa zu be on ar el is".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "one", "123 456", "naïve 😀 ÉCOLE x\x00y"]


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace randomly chosen words with words unique to the given seed."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"q{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra unhashable columns that collide with operators' internal names."""
    names = "row node version found lines size score spans n_words block bit label length offset _salt a.b".split()
    colliding_columns = (create_map(lit(name), lit(1)).alias(name) for name in names)
    return table(spark, "doc_id long, text string", rows).select(
        *colliding_columns, "doc_id", "text"
    )


def as_texts(texts: Iterable[str | None]) -> Texts:
    return Texts.from_arrow(pa.array(texts, pa.string()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def make_shingles(items: Sequence, width: int) -> set[tuple]:
    return {
        tuple(items[start : start + width])
        for start in range(max(len(items) - width + 1, bool(len(items))))
    }


def are_similar(one: set, other: set, percent: int = 80) -> bool:
    overlap = len(one & other)
    return overlap > 0 and 100 * overlap >= percent * (len(one) + len(other) - overlap)


def find_linked_pairs(items: Sequence, predicate: Callable) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(items)), 2)
        if predicate(items[i], items[j])
    ]


def min_by_component(
    values: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return, for each index, the minimum value in its connected component."""
    components = [{node} for node in range(len(values))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return [min(values[node] for node in component) for component in components]
