"""Resolve offers to the same physical phone across colours, bundles and seller-specific wording.

Colours and marketing terms are learned from the data rather than read from a stop word list. Titles with the same
model numbers and specifications form a family, and each word is classified using the families where it appears in
only some titles. A word is cosmetic if it is often omitted and has little effect on price. Titles in a family that
match on all remaining words form one product. For example, "black" and "with free case" are ignored, while a "Pro"
that raises the price distinguishes two products.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    avg,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    ln,
    lower,
    max_by,
    md5,
    median,
    min_by,
    mode,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from instalake.functions.prices import is_finite, usable_price
from instalake.functions.specs import megabytes
from instalake.functions.text import normal_form
from instalake.operators.joins import lookup_join
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.typos import GAP_KEY_COLUMNS, generate_gap_keys
from instalake.plans.matching.titles import catalog_titles
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:\.[0-9]+)?\+?"
_SIZE_COLUMNS = {"ram_mb": "ram", "storage_mb": "memory"}


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for classifying a word as a typo or as cosmetic."""

    # A word is a typo if another word one edit away appears in at least this many times as many titles.
    typo_ratio: float = 8.0
    # Minimum number of families in which a cosmetic word appears in some titles but not others.
    min_families: int = 2
    # Minimum share of offers that omit a cosmetic word, averaged over the multi-title families containing it.
    min_absence: float = 0.25
    # Maximum median absolute log-price difference associated with a cosmetic word.
    max_price_gap: float = 0.08


DEFAULT_EVIDENCE_THRESHOLDS = EvidenceThresholds()


def build_title_features(offers: DataFrame) -> DataFrame:
    """Compute the offer count, median `log_price`, `words` and `family` per title, RAM and storage size.

    Titles with no words are dropped. A missing size is imputed with the mode for the title, falling back to the mode
    across titles with the same digit-containing words.
    """
    price = usable_price(col("price"))
    # Rounding to two decimals keeps cardinality low enough for the built-in median, even when a title is a hot key.
    log_price = when(is_finite(price), F.round(ln(price), 2))
    words = sort_array(
        array_distinct(regexp_extract_all(lower("title"), lit(_WORD_PATTERN), 0))
    )
    parsed_offers = offers.select(
        "title",
        "price",
        *(megabytes(col(name)).alias(size) for size, name in _SIZE_COLUMNS.items()),
    )
    size_modes = [
        mode(size, deterministic=True).alias(f"usual_{size}") for size in _SIZE_COLUMNS
    ]
    imputed_sizes = {size: coalesce(size, f"usual_{size}") for size in _SIZE_COLUMNS}
    titles = materialize(
        lookup_join(
            parsed_offers,
            materialize(parsed_offers.groupBy("title").agg(*size_modes)),
            ["title"],
            "inner",
        )
        .withColumns(imputed_sizes)
        .groupBy("title", *_SIZE_COLUMNS)
        .agg(count("*").alias("offers"), median(log_price).alias("log_price"))
        .withColumns({"words": words, "title_id": monotonically_increasing_id()})
        .withColumn("numbers", xxhash64(F.filter("words", _contains_digit)))
        .where(F.size("words") > 0)
    )
    return (
        lookup_join(titles, titles.groupBy("numbers").agg(*size_modes), ["numbers"])
        .withColumns(imputed_sizes)
        .withColumn("family", xxhash64("numbers", *_SIZE_COLUMNS))
        .select(
            "title_id",
            "title",
            "offers",
            "log_price",
            *_SIZE_COLUMNS,
            "words",
            "family",
        )
    )


def learn_typos(
    title_words: DataFrame, thresholds: EvidenceThresholds = DEFAULT_EVIDENCE_THRESHOLDS
) -> DataFrame:
    """Map each misspelled `word` to its much more frequent replacement words in `meant`, skipping words with digits."""
    # Put the frequency first in the ID so that `max` selects the most frequent word for each gap key.
    word_id = struct("count", monotonically_increasing_id().alias("serial"))
    vocabulary = materialize(
        title_words.where(~_contains_digit(col("word")))
        .groupBy("word")
        .count()
        .withColumn("word_id", word_id)
    )
    return (
        _find_single_edit_corrections(vocabulary)
        .unionByName(_split_concatenated_words(vocabulary))
        .where(col("meant_count") >= thresholds.typo_ratio * col("word_id.count"))
        .groupBy("word_id")
        .agg(F.max(struct("meant_count", "meant"))["meant"].alias("meant"))
        .join(vocabulary, "word_id")
        .select("word", "meant")
    )


def learn_cosmetic_words(
    titles: DataFrame, thresholds: EvidenceThresholds = DEFAULT_EVIDENCE_THRESHOLDS
) -> DataFrame:
    """Return words that are optional within a `family` and have little effect on price, with supporting statistics.

    Among titles that add or omit a word relative to the family's most frequent title, use the one with the fewest
    other differences, since it best isolates that word's effect on price.
    """
    price_comparison = when(
        col("differs") & isnotnull("price_gap"), struct("differences", "price_gap")
    )
    return (
        _compare_with_top_titles(titles)
        .groupBy("word", "family")
        .agg(
            (1 - F.sum(col("share") * col("used").cast("int"))).alias("absence"),
            F.min(price_comparison)["price_gap"].alias("price_gap"),
        )
        .groupBy("word")
        .agg(
            count("price_gap").alias("families"),
            avg("absence").alias("absence"),
            median(F.round("price_gap", 3)).alias("price_gap"),
        )
        .where(
            (col("families") >= thresholds.min_families)
            & (col("absence") >= thresholds.min_absence)
            & (col("price_gap") <= thresholds.max_price_gap)
        )
    )


def resolve_products(
    offers: DataFrame,
    catalog: DataFrame,
    thresholds: EvidenceThresholds = DEFAULT_EVIDENCE_THRESHOLDS,
) -> DataFrame:
    """Return one row per raw title, RAM and storage size, with its resolved product.

    `product_id` is a hash of the product's words and sizes, and `product_title` is its most frequent title.
    `smartphone_id` comes from the most frequent of its titles that has a catalog match.
    """
    titles = build_title_features(offers)
    corrected_words = lookup_join(
        _explode_title_words(titles),
        materialize(learn_typos(_explode_title_words(titles), thresholds)),
        ["word"],
    )
    corrected_words = corrected_words.withColumn(
        "word", explode(coalesce("meant", array("word")))
    )
    titles = materialize(_with_words(titles, corrected_words))
    identifying_words = lookup_join(
        _explode_title_words(titles),
        materialize(learn_cosmetic_words(titles, thresholds)),
        ["word"],
        "anti",
    )

    product_id = md5(to_json(struct("words", *_SIZE_COLUMNS)))
    catalog_ids = (
        catalog_titles(catalog)
        .groupBy("normal_title")
        .agg(F.min("smartphone_id").alias("own_id"))
    )
    members = materialize(
        _with_words(titles, identifying_words)
        .select("title", *_SIZE_COLUMNS, "offers", product_id.alias("product_id"))
        .withColumn("normal_title", normal_form(col("title")))
        .join(catalog_ids, "normal_title", "left")
    )
    frequency_order = struct(-col("offers"), "title")
    products = members.groupBy("product_id").agg(
        min_by("title", frequency_order).alias("product_title"),
        min_by("own_id", when(isnotnull("own_id"), frequency_order)).alias(
            "smartphone_id"
        ),
    )
    return lookup_join(members, products, ["product_id"]).select(
        "title", *_SIZE_COLUMNS, "offers", *products.columns
    )


def offer_product_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all offer titles to products."""
    return resolve_products(*read_tables(spark, data_dir, "offers", "smartphones"))


def _contains_digit(word: Column) -> Column:
    return word.rlike("[0-9]")


def _find_single_edit_corrections(vocabulary: DataFrame) -> DataFrame:
    gap_keys = materialize(generate_gap_keys(vocabulary, "word_id", "word"))
    candidates = lookup_join(
        gap_keys,
        gap_keys.groupBy(*GAP_KEY_COLUMNS).agg(F.max("word_id").alias("meant_id")),
        GAP_KEY_COLUMNS,
        "inner",
    )
    best_candidates = candidates.groupBy("word_id").agg(
        F.max("meant_id").alias("meant_id")
    )
    correction_lookup = vocabulary.withColumnRenamed("word_id", "meant_id")
    return best_candidates.join(correction_lookup, "meant_id").select(
        "word_id", array("word").alias("meant"), col("count").alias("meant_count")
    )


def _split_concatenated_words(vocabulary: DataFrame) -> DataFrame:
    """Generate candidate two-word splits for missing-space typos, scored by the frequency of the rarer part."""
    length = char_length("word")
    split_pos = col("cut")
    # Safe to collect: n distinct word lengths require about n * n / 2 characters, so n is small for any vocabulary.
    lengths = lit(
        [row[0] for row in vocabulary.select(length).distinct().collect()]
    ).cast("array<int>")
    split_positions = array_intersect(
        lengths, transform(lengths, lambda suffix_length: length - suffix_length)
    )
    candidates = vocabulary.withColumn("cut", explode(split_positions))
    splits = candidates.select(
        "word_id",
        array(left("word", split_pos), right("word", length - split_pos)).alias(
            "meant"
        ),
    )
    part_counts = lookup_join(
        splits.withColumn("word", explode("meant")),
        vocabulary.drop("word_id"),
        ["word"],
    )
    return part_counts.groupBy("word_id", "meant").agg(
        F.min(coalesce("count", lit(0))).alias("meant_count")
    )


def _explode_title_words(titles: DataFrame) -> DataFrame:
    return titles.select("title_id", explode("words").alias("word"))


def _with_words(titles: DataFrame, title_words: DataFrame) -> DataFrame:
    """Replace each title's `words` with those in `title_words`, keeping the originals if it has no rows there."""
    word_sets = title_words.groupBy("title_id").agg(
        sort_array(collect_set("word")).alias("new_words")
    )
    joined = titles.join(word_sets, "title_id", "left")
    return joined.withColumn("words", coalesce("new_words", "words")).drop("new_words")


def _compare_with_top_titles(titles: DataFrame) -> DataFrame:
    """Compare each title with its family's most frequent title, returning one row per word in either.

    `used` flags words present in the title, and `differs` flags words present in only one of the two.
    """
    families = titles.groupBy("family").agg(
        max_by(struct("words", "log_price"), struct("offers", "title")).alias("leader"),
        F.sum("offers").alias("family_offers"),
        count("*").alias("members"),
    )
    added = array_except("words", "leader.words")
    dropped = array_except("leader.words", "words")
    compared = with_columns_evaluated_once(
        lookup_join(titles, families.where(col("members") > 1), ["family"], "inner"),
        share=col("offers") / col("family_offers"),
        differences=F.size(added) + F.size(dropped),
        price_gap=F.abs(col("log_price") - col("leader.log_price")),
    )

    def tag_words(words: Column, **tags: bool) -> Column:
        flags = [lit(value).alias(name) for name, value in tags.items()]
        return transform(words, lambda word: struct(word.alias("word"), *flags))

    all_words = concat(
        tag_words(array_intersect("words", "leader.words"), used=True, differs=False),
        tag_words(added, used=True, differs=True),
        tag_words(dropped, used=False, differs=True),
    )
    return compared.select(
        "family", "share", "differences", "price_gap", inline(all_words)
    )
