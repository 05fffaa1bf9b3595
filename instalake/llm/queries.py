"""Report queries, each of which runs one operator over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from instalake.llm.decontamination import find_contamination
from instalake.llm.embedding_dedup import find_near_duplicate_vectors
from instalake.llm.jaccard_join import find_similar_documents
from instalake.llm.language_id import identify_languages, train_language_models
from instalake.llm.licenses import scan_licenses
from instalake.llm.line_dedup import dedup_lines
from instalake.llm.packing import pack_pieces
from instalake.llm.quality import score_quality, train_quality_model
from instalake.llm.secret_scan import GENERIC_RULES, find_secrets
from instalake.llm.tables import (
    END_OF_DOCUMENT_ID,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from instalake.llm.tokenization import tokenize_into_pieces
from instalake.operators.joins import null_safe_join

# Favor recall: dropping a good document is considered worse than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_structs(col("spans"), "start", "end").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return find_similar_documents(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels that are not `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = train_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = score_quality(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges to same-label vectors with cosine similarity >= 0.93, and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name mentions (the `base` columns) and the labels of all its template matches.

    `score` is the fraction of the document's words covered by license text.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["form"] == "mention")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(mentions).alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's finding count per generic rule, a digest of those findings, and the spans of all rules."""
    findings = find_secrets(read_documents(spark, data_dir))
    # The collected list is bounded: each rule has at most one finding per character of the text.
    sorted_findings = sort_array(collect_list(struct("start", "rule", "kind", "end")))
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    by_document = null_safe_join(
        doc_ids,
        findings.groupBy("doc_id").agg(sorted_findings.alias("found")),
        ["doc_id"],
    )
    all_findings = coalesce("found", array())

    def filter_by_kind(kind: str) -> Column:
        return F.filter(all_findings, lambda finding: finding["kind"] == kind)

    generic_findings = F.filter(
        all_findings, lambda finding: finding["rule"] < len(GENERIC_RULES)
    )
    return by_document.select(
        "doc_id",
        *(
            _count(filter_by_kind(rule.kind)).alias(f"n_{rule.kind}")
            for rule in GENERIC_RULES
        ),
        sha2(_format_structs(generic_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(all_findings, "kind", "start", "end").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _count("removed_lines").alias("n_removed"),
        array_join("removed_lines", ",").alias("removed_lines"),
        "text",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models trained on the documents that are not `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_models(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and report each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _count(items: Column | str) -> Column:
    return size(items).cast("long")


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
