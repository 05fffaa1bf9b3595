"""Pipeline that turns raw documents into packed training sequences using the `instalake.llm` operators.

Each stage consumes the previous stage's output. Every stage except the last preserves its input columns.
Each result is materialized to shared storage before the next stage starts, so executor loss never reruns earlier stages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from instalake.llm.decontamination import drop_contaminated
from instalake.llm.jaccard_join import drop_near_duplicates
from instalake.llm.language_id import drop_unidentified, train_language_models
from instalake.llm.line_dedup import drop_duplicate_lines
from instalake.llm.packing import pack_pieces
from instalake.llm.tables import (
    END_OF_DOCUMENT_ID,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from instalake.llm.tokenization import tokenize_into_pieces
from instalake.workspace import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on the documents labeled with `lang`, and drop documents that match no language.

    A null `lang` alone does not drop a document; a text that is null or has no letters does. If no document has a
    `lang`, all are dropped. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_models(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all their lines are dropped. Null and blank texts are unchanged. Duplicate rows get the same
    result.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and blank texts are never clustered and are kept. Duplicate rows count as one document and are kept or
    dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its position in a 2,048-token sequence.

    These rows are all that `assemble_sequences` needs to build one row per sequence.
    A null or empty text yields a single one-token piece. Duplicate rows are each packed. Other columns are dropped.
    """
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
