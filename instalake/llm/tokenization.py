"""Token ids from a `tokenizers` file, cut into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from instalake.llm.arrays import Ragged, to_binary_array, sizes_to_offsets, ranges
from instalake.llm.tasks import WorkerSingleton
from instalake.llm.texts import Texts, chunks

_CHUNK_BYTES = 2 * 1024**2
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_JOINED_WORDS = 64
_ENCODE_BATCH_SIZE = 16


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    literal_special_tokens: bool = False,
) -> DataFrame:
    """One row per piece: `doc_id`, `piece` (from 0), `start` (the ids before it), `length` and `ids`.

    A document's ids are the tokenizer's for its whole text, with nothing added but `end_id` after them, as
    little-endian unsigned 32-bit integers. Only a document of over `capacity` ids is cut: into full pieces, of which
    the first may be shorter. With `literal_special_tokens`, a special token's spelling in a text is ordinary text.

    A null or empty text is one piece that holds `end_id`. Repeated rows each give their pieces, and other columns are
    ignored. The tokenizer's file is read here and sent to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        documents.sparkSession, CachingEncoder, definition, literal_special_tokens
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch["text"], _CHUNK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][rows], encoder.get().encode(texts), end_id, capacity
                )

    id_type = documents.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


class CachingEncoder:
    """A tokenizer that remembers the ids of words, where that cannot change the result.

    Byte-level BPE never merges a token across the start of a run of white space. A text can be cut there, and
    nine words in ten have been seen before. The others are joined at such places and encoded many at a time. Any
    other kind of tokenizer gets whole texts.
    """

    def __init__(self, definition: str, literal_special_tokens: bool):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_special_tokens
        settings = json.loads(definition)
        self._token_bytes = (
            _token_bytes(settings) if _is_plain_byte_level(settings) else None
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> Ragged:
        """The ids of each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        texts = _replace_invalid_utf8(texts)
        cuts = _find_word_boundaries(texts)
        words = to_binary_array(
            np.frombuffer(texts.data, np.uint8), cuts
        ).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary).take(
            words.indices.to_numpy()
        )
        return Ragged(ids, offsets[np.searchsorted(cuts, texts.offsets)])

    def _encode_words(self, words: pa.Array) -> Ragged:
        spellings = words.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._cache.get, spellings.tolist())), pa.binary())
        if packed.null_count:
            is_new = packed.is_null()
            new_words = Texts.from_arrow(words.filter(is_new))
            found = to_binary_array(*self._encode_joined(new_words))
            packed = pc.replace_with_mask(packed, is_new, found)
            if len(self._cache) < _MAX_CACHED_WORDS:
                is_short = np.diff(new_words.offsets) <= _MAX_CACHED_WORD_LENGTH
                short_words = spellings[is_new.to_numpy(zero_copy_only=False)][is_short]
                self._cache.update(
                    zip(
                        short_words,
                        found.filter(is_short).to_numpy(zero_copy_only=False),
                    )
                )
        data, offsets = Texts.from_arrow(packed)
        return Ragged(np.frombuffer(data, np.uint32), offsets // 4)

    def _encode_joined(self, words: Texts) -> Ragged:
        """Tokens spell out their text byte for byte, so their lengths tell where each word's ids begin."""
        stays_apart = ~_safe_split_mask(words.data)[words.offsets]
        stays_apart[::_JOINED_WORDS] = True
        ids = self._encode_each(Texts(words.data, words.offsets[stays_apart])).values
        return Ragged(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def _encode_each(self, texts: Texts) -> Ragged:
        decoded = [text.decode(errors="replace") for text in texts.each()]
        lists = []
        for first in range(0, len(decoded), _ENCODE_BATCH_SIZE):
            batch = decoded[first : first + _ENCODE_BATCH_SIZE]
            lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        offsets = sizes_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return Ragged(
            np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1]), offsets
        )


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    reaches_space = (
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in definition.get("added_tokens", ())
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (
            splitter["add_prefix_space"]
            or definition.get("normalizer")
            or any(reaches_space)
        )
        and "merges" in model
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _token_bytes(definition: dict) -> np.ndarray:
    """By id, how many bytes of text a token stands for. A byte-level vocabulary spells a byte as one character."""
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition.get("added_tokens", ())
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _replace_invalid_utf8(texts: Texts) -> Texts:
    """The same texts with a replacement character for whatever is not UTF-8."""
    mended = [text.decode(errors="replace").encode() for text in texts.each()]
    return Texts(
        b"".join(mended),
        sizes_to_offsets(np.fromiter(map(len, mended), np.int64, len(mended))),
    )


def _safe_split_mask(text: bytes) -> np.ndarray:
    """For each offset, whether a space or line feed stands there and follows what is certainly no white space."""
    data = np.frombuffer(text, np.uint8)
    solid = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is white space.
    solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & solid[:-1]
    return cut


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    cut = _safe_split_mask(texts.data)
    cut[texts.offsets] = True
    return np.flatnonzero(cut)


def _build_piece_batch(
    doc_ids: pa.Array, encoded: Ragged, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    sizes = encoded.sizes + 1
    counts = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = ranges(0, counts)
    ends = sizes[document] - (counts[document] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(document),
        "piece": piece.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_array(
            ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
        ),
    }
    return pa.record_batch(columns)
