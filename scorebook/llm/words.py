"""Split batches of texts into words without making a Python object per word.

A word is a maximal run of characters other than the space and the ASCII controls from tab to
carriage return. A null text has no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.llm.arrays import binary_array, binary_parts, slice_by_size

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 1024


def word_count(text: Column | str) -> Column:
    """Count the words of a text with built-in functions."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Join the words of a text by single spaces with built-in functions."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")), F.lit("")
    )


def iter_text_slices(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes, so that memory follows the longest text only."""
    yield from slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, limit
    )
    # Workers outlive their tasks, and would otherwise carry one operator's freed buffers into the next.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts, numbered through.

    ``data`` holds their UTF-8 bytes, each word followed by one space. Word ``i`` begins at
    ``data[starts[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split an array of strings or of their bytes."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        closed = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        raw, text_offsets = binary_parts(closed)
        in_word = ~is_space(raw)
        closes_word = np.zeros(len(raw), bool)
        np.greater(in_word[:-1], in_word[1:], out=closes_word[1:])
        kept = in_word | closes_word
        data = raw[kept]
        spaces = np.flatnonzero(closes_word[kept])
        data[spaces] = ord(" ")
        return cls(
            data,
            np.concatenate([[0], spaces + 1]),
            np.searchsorted(np.flatnonzero(closes_word), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the different words, each with its closing space, and every word's index among them."""
        encoded = binary_array(self.data, self.starts).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(self, begin: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the words from each ``begin`` up to its ``end``, joined by single spaces."""
        low = self.starts[begin]
        high = np.maximum(self.starts[end] - 1, low)
        return map(
            self.data.tobytes().__getitem__,
            map(slice, memoryview(low), memoryview(high)),
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Mark the bytes that separate words."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))
