import math
import random
import zlib
from array import array
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, pmod, xxhash64
from tokenizers import Tokenizer

from instalake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from instalake.llm.queries import packed_pieces
from instalake.llm.tables import resolve_tokenizer_path
from instalake.llm.texts import Texts
from instalake.llm.tokenization import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, as_texts, documents, generate_text
from tests.support import assert_same_rows, records, table

PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [*"aZ1.é語😀 \n\t \u0085 \x1c", "  ", "'s", " the", "<|endoftext|>"]
fast_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = [*encoding.ids, 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, array(
                "I", token_ids[start:end]
            ).tobytes()


def validate_and_measure_sequences(rows, capacity) -> list[int]:
    """Assert that sequences fit the capacity without gaps or overlaps, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "literal"),
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_word_cache_does_not_change_token_ids(name, literal):
    tokenizer_json = Path(resolve_tokenizer_path()).with_stem(name).read_text()
    encoder = CachingEncoder(tokenizer_json, literal)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = literal

    @fast_settings
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(as_texts(texts)).to_arrow().to_pylist() == expected

    assert_token_ids_match()


def test_batch_encoding_uncached_words_does_not_change_token_ids():
    rng = random.Random(4)
    # Include synthetic invalid UTF-8.
    fragments = [*map(str.encode, FRAGMENTS), b"\xff", b"\xc3", b"\x00"]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(1000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]
    encoded = CachingEncoder(Path(resolve_tokenizer_path()).read_text(), False).encode(
        Texts.from_arrow(pa.array(texts))
    )
    assert encoded.to_arrow().to_pylist() == expected


@fast_settings
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(load for load in bin_loads.values() if load + length <= 20)
        )
        bin_loads[bin_id] += length


def test_packing_round_trip_preserves_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), resolve_tokenizer_path(), 0, 64),
        PackingConfig(64),
    )
    expected = list(expected_pieces(rows, 64))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in assemble_sequences(packed_df).collect()
        for piece in row.pieces
    ]
    assert_same_rows(unpacked, [(row[0], row[1], row[4]) for row in expected])


def test_tree_merge_combines_underfull_bins_across_partitions(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 12)) for doc_id in range(300)]
    pieces_df = table(spark, PIECES_SCHEMA, rows).withColumns(
        dict.fromkeys(["item", "bin", "row", "offset"], lit("other"))
    )
    config = PackingConfig(capacity=1000, slack=0, partition_items=20, fan_in=4)
    packed_df = pack_pieces(pieces_df, config)
    assert_same_rows(packed_df.select("doc_id", "piece", "length"), rows)
    assert len(validate_and_measure_sequences(packed_df.collect(), 1000)) <= 3
    assert_same_rows(pack_pieces(pieces_df.repartition(3), config), packed_df)


def test_all_underfull_bins_in_a_partition_remain_mergeable(spark):
    assignments = (
        spark.range(60).select("id", pmod(xxhash64("id", lit(0)), lit(3))).collect()
    )
    rows = [
        (doc_id, 0, length)
        for target_partition, lengths in enumerate(
            [(60, 60, 60), (40, 100, 100), (35, 100, 100)]
        )
        for doc_id, length in zip(
            (
                doc_id
                for doc_id, partition in assignments
                if partition == target_partition
            ),
            lengths,
        )
    ]
    packed_df = pack_pieces(
        table(spark, PIECES_SCHEMA, rows),
        PackingConfig(capacity=100, slack=0, partition_items=3, fan_in=3),
    )
    assert (
        sorted(validate_and_measure_sequences(packed_df.collect(), 100))
        == [60, 95] + [100] * 5
    )


@pytest.mark.parametrize("short", [[], [45, 45, 45, 30, 20, 7]])
def test_tree_merge_terminates_when_most_bins_stay_underfull(spark, short):
    rows = [
        (doc_id, 0, length)
        for doc_id, length in enumerate([*range(51, 99), *range(51, 99), *short])
    ]
    packed_df = pack_pieces(
        table(spark, PIECES_SCHEMA, rows),
        PackingConfig(capacity=100, slack=0, partition_items=2, fan_in=2),
    )
    assert_same_rows(packed_df.select("doc_id", "piece", "length"), rows)
    assert (
        sum(sorted(validate_and_measure_sequences(packed_df.collect(), 100))[:2]) > 100
    )


def test_empty_input_and_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), resolve_tokenizer_path(), 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark,
                PIECES_SCHEMA,
                [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 2048)],
            )
        )


def test_report_contains_all_pieces_with_low_padding(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]
    report = packed_pieces(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in report],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 2048)],
    )
    sequence_lengths = validate_and_measure_sequences(report, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
