from array import array

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from instalake.llm.packing import assemble_sequences
from instalake.llm.tables import END_OF_DOCUMENT_ID, resolve_tokenizer_path
from instalake.workspace import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text(100, 12)
QUESTION = generate_text(101, 15)
ORIGINAL = generate_text(102, 120)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)} | {
    40: FOOTER,
    41: ORIGINAL,
    42: generate_text(42, 20_000),
}
WORDS = ORIGINAL.split()
# Synthetic documents that give each filter stage something to remove.
FLAWED_DOCS = {
    50: None,
    51: "",
    52: "語彙" * 200,
    53: CLEAN_DOCS[0],
    54: f"{generate_text(54, 60)}\n{FOOTER}!",
    55: "\n".join(" ".join(WORDS[start : start + 10]) for start in range(0, 120, 10)),
    56: f"{generate_text(56, 60)} {QUESTION}",
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rows = [
        (doc_id, text, "aa", None, len(text)) for doc_id, text in CLEAN_DOCS.items()
    ]
    rows += [(doc_id, text, None, "web", None) for doc_id, text in FLAWED_DOCS.items()]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, [*rows, rows[1]]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, corpus_dir):
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = input_df = input_df.withColumns(
        dict.fromkeys(["row", "node", "held_out", "length"], lit("other"))
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = CLEAN_DOCS.keys() | FLAWED_DOCS.keys()
    for (_, stage), dropped_ids in zip(
        filter_stages, [{50, 51, 52}, {53}, {55}, {56}], strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(corpus_dir))),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*remaining_ids, 1]
        )
    expected = CLEAN_DOCS | {54: generate_text(54, 60)}
    assert all(
        row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in docs_df.collect()
    )
    assert {
        row.doc_id for row in pack(spark, docs_df, str(corpus_dir)).collect()
    } == remaining_ids


def test_packing_stage_preserves_all_tokens(spark, corpus_dir):
    _, pack = corpus_pipeline.STAGES[-1]
    sequences = assemble_sequences(
        pack(spark, documents(spark, CLEAN_DOCS.items()), str(corpus_dir))
    ).collect()
    pieces = sorted(
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in sequences
        for piece in row.pieces
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in CLEAN_DOCS.items():
        token_ids = array(
            "I",
            b"".join(
                id_bytes
                for piece_doc_id, _, id_bytes in pieces
                if piece_doc_id == doc_id
            ),
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]


def test_empty_input(spark, corpus_dir):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), corpus_dir / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(corpus_dir)).collect() == []
