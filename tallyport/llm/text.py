"""Tokenisation, and helpers for reading text from Arrow batches in size-bounded chunks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyport.llm.arrays import SpanHasher, bounded_slices

# Splits the ``text`` column into words on ASCII whitespace.
WORDS_EXPR = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_exprs``; drop null IDs and fill null text with ''."""
    return documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of text; larger rows are yielded alone."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Terms:
    """The lowercased alphanumeric tokens of a batch of texts, stored as byte spans.

    Terms ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    spans: SpanHasher

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        lowercased = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        is_term_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # Treat non-ASCII as letters, except Latin-1 symbols and general and CJK punctuation.
        for prefix, char_bytes in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            positions = np.flatnonzero(data == prefix[0])
            positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
            is_term_byte[positions[:, None] + np.arange(char_bytes)] = False
        boundaries = np.flatnonzero(np.diff(is_term_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(starts, ends, np.searchsorted(starts, offsets), SpanHasher(data))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        return self.spans.of(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
