"""Vectorized word splitting and hashing, directly on the bytes of an Arrow column."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillbook.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    mask_to_ranges,
    batch_slices,
    spread,
    segment_sums,
)

# Intermediate arrays are about 30x the text size, so a task processes this many bytes at a time.
_SLICE_BYTES = 1024**2

_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordHashes:
    """The 64-bit word hashes of a batch of texts, with each text's offsets into them."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        n_windows = max(len(self.hashes) - n + 1, 0)
        rolling_hashes = self.hashes[:n_windows].copy()
        for offset in range(1, n):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += self.hashes[offset : offset + n_windows]
        text_idx = self.owners
        starts = np.flatnonzero(
            text_idx[:n_windows] == text_idx[n - 1 : n - 1 + n_windows]
        )
        return starts, splitmix64(rolling_hashes[starts])


@dataclass(frozen=True)
class Texts:
    """A batch of texts as one UTF-8 byte array plus offsets, with a newline appended to each."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
        )

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges of words: runs of anything except ASCII whitespace."""
        return mask_to_ranges(
            (self.data != ord(" ")) & ((self.data < 9) | (self.data > 13))
        )

    def term_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges of terms: runs of letters and digits in any script."""
        return mask_to_ranges(self.classified(str.isalnum).view(bool))

    def classified(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return each byte's character class, calling ``classify`` once per distinct character."""
        ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        lead_idx = np.flatnonzero(
            (self.data[non_ascii_idx] >= 0xC0)
            | (np.diff(non_ascii_idx, prepend=-2) > 1)
        )
        starts = non_ascii_idx[lead_idx]
        widths = np.diff(lead_idx, append=len(non_ascii_idx))
        _, first_idx, inverse = np.unique(
            self.hashes(starts, starts + widths), return_index=True, return_inverse=True
        )
        unique_chars = self.strings(
            starts[first_idx], starts[first_idx] + widths[first_idx]
        )
        char_classes = np.array([classify(char[0]) for char in unique_chars], np.uint8)
        classes[non_ascii_idx] = np.repeat(char_classes[inverse], widths)
        return classes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        view = memoryview(self.data)
        return [
            str(view[a:b], "utf-8", "replace")
            for a, b in zip(starts.tolist(), ends.tolist())
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full byte range, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return splitmix64(
                uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
            )

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        range_idx, chunk_idx = spread(n_tail_chunks)
        range_idx = long_idx[range_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_hashes = hash_chunks(
            starts[range_idx] + offsets, lengths[range_idx] - offsets
        )
        hashes[long_idx] += segment_sums(
            splitmix64(tail_hashes + offsets.view(np.uint64)),
            sizes_to_offsets(n_tail_chunks),
        )
        return splitmix64(hashes + lengths.view(np.uint64))

    def words(self, spans: tuple[np.ndarray, np.ndarray] | None = None) -> WordHashes:
        starts, ends = spans or self.word_spans()
        return WordHashes(
            self.hashes(starts, ends), np.searchsorted(starts, self.bounds)
        )


def hash_terms(texts: pa.Array) -> tuple[WordHashes, np.ndarray]:
    """Return the hashes of the lowercased terms in ``texts`` and each term's length in bytes."""
    lowercased = Texts.of(pc.utf8_lower(texts))
    starts, ends = lowercased.term_spans()
    return lowercased.words((starts, ends)), ends - starts


def hash_words(texts: pa.Array) -> WordHashes:
    """Hash the words in ``texts``, one slice at a time to limit memory use."""
    parts = [
        Texts.of(texts[row_slice]).words()
        for row_slice in _text_slices(texts, _SLICE_BYTES)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return WordHashes(
        np.concatenate([part.hashes for part in parts]), sizes_to_offsets(sizes)
    )


def _text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes=_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in _text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def map_text_batches(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to slices of ``columns`` as an Arrow UDF, without a shuffle.

    The first column must be the text column, and defaults to ``text``.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        slices = _text_slices(arrays[0], _SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    text_col, *other_cols = columns or ["text"]
    return arrow_udf(apply, return_type)(make_valid_utf8(text_col), *other_cols)
