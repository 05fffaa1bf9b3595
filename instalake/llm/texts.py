"""Whole texts in small chunks, as flat arrays of bytes, words and characters."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from instalake.llm.arrays import GOLDEN_RATIO_64, Ragged, mix, sizes_to_offsets, ranges

# A chunk of this size and the arrays made from it stay in the processor's cache.
CHUNK_BYTES = 128 * 1024

# Tables that give each byte a class. A word is a run of bytes of one class other than 0.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Where the words of a chunk lie in its bytes, and which of them belong to each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """UTF-8 texts, stored end to end."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Texts":
        """Null becomes empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = _byte_offsets(column)
        return cls(
            column.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
            offsets - offsets[0],
        )

    def each(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def only(self, row: int) -> "Texts":
        start, end = self.offsets[row : row + 2]
        return Texts(self.data[start:end], np.array([0, end - start]))

    def words(self, classes: bytes) -> WordSpans:
        kinds = np.frombuffer(self.data.translate(classes), np.uint8)
        cut = np.ones(len(kinds) + 1, bool)
        cut[1:-1] = kinds[1:] != kinds[:-1]
        cut[self.offsets] = True
        cuts = np.flatnonzero(cut)
        kept = np.flatnonzero(kinds[cuts[:-1]] > 0)
        starts = cuts[kept]
        return WordSpans(starts, cuts[kept + 1], np.searchsorted(starts, self.offsets))

    def hashes(self, words: WordSpans) -> Ragged:
        """A hash of each word with A-Z in lower case. Words are read eight bytes at a time."""
        eights = np.ndarray(
            len(self.data) + 1, "<u8", self.data.lower() + bytes(8), strides=(1,)
        )

        def blocks(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix(
                (eights[starts] & _PREFIX_BYTE_MASKS[np.minimum(left, 8)])
                + left.astype(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = words.ends - words.starts
        hashes = blocks(words.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        counts = (lengths[long] - 1) // 8
        word = np.repeat(long, counts)
        skipped = 8 * ranges(1, counts)
        rest = blocks(words.starts[word] + skipped, lengths[word] - skipped)
        hashes[long] = mix(
            hashes[long] + np.add.reduceat(rest, sizes_to_offsets(counts)[:-1])
        )
        return Ragged(hashes, words.offsets)

    def code_points(self, before: str = "", after: str = "") -> Ragged:
        """The characters of each text, between those of `before` and `after`."""
        decoded = [
            before + text.decode(errors="replace") + after for text in self.each()
        ]
        points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        return Ragged(
            points, sizes_to_offsets(np.fromiter(map(len, decoded), np.int64))
        )

    def characters_before(self) -> np.ndarray:
        """For each byte offset, the offset in code points."""
        return sizes_to_offsets(np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Consecutive rows with their texts: `size` bytes at most, or one longer text. No text is cut."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets, start = _byte_offsets(column), 0
    while start < len(column):
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end), Texts.from_arrow(column[start:end])
        start = end


def make_text_udf(
    function: Callable[[Texts], Sequence], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function from a text to a struct. `function` returns the struct's fields for a chunk, as columns."""
    struct = StructType.fromDDL(schema)
    kind = to_arrow_type(struct)

    def of_chunk(texts: Texts) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(function(texts), kind, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    def of_batch(column: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [of_chunk(texts) for _, texts in chunks(column, chunk_bytes)], kind
        ).combine_chunks()

    return arrow_udf(of_batch, struct)


def _byte_offsets(column: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
