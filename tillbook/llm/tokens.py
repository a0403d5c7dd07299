"""Compute exact token counts while running the tokenizer on only a small part of the text.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each one independently, so
a text's token count is the sum of its pre-token counts. These are looked up map-side in a
two-level cache: a broadcast table of frequent pre-tokens, then a local cache in each Python
worker. Only pre-tokens that miss both levels are encoded. Pre-tokens are never shuffled.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tillbook.llm.arrays import segment_sums
from tillbook.llm.documents import pack_rows, text_or_empty, unpack_rows
from tillbook.llm.words import Texts, map_text_batches, split_batches
from tillbook.operators.skew import input_bytes

# Each slot is 8 bytes: 4 MiB for the broadcast table and 32 MiB for each worker's cache.
_TABLE_SLOTS, _CACHE_SLOTS = 2**19, 2**22

# A slot's low bits store the count, since the slot index already encodes the hash's low bits.
_COUNT_MASK = np.uint64(0xFFFF)

_LETTER, _DIGIT, _SYMBOL, _SPACE, _BARRIER = range(5)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, sample_bytes: int = 4 * 1024**2
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to ``docs``; both are 0 for null or empty text.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file, and
    only needs to exist on the driver. No special tokens, truncation or padding are applied.
    Tokenizers other than plain byte-level BPE encode whole texts instead of pre-tokens.

    The broadcast table is built from a sample of about ``sample_bytes`` of text. The sample only
    affects the cache hit rate, never the counts.
    """
    sc = docs.sparkSession.sparkContext
    path = Path(tokenizer_file)
    tokenizer_bc = sc.broadcast({"suffix": path.suffix, "content": path.read_bytes()})
    cache_bc = sc.broadcast(_build_token_count_cache(docs, tokenizer_bc, sample_bytes))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _get_encoder(tokenizer_bc).count(Texts.of(texts), cache_bc.value)
        )

    packed_df = pack_rows(docs, map_text_batches(count_batch, "long").alias("n_tokens"))
    n_bytes = octet_length(text_or_empty("row.text")).cast("long")
    return unpack_rows(packed_df, n_bytes=n_bytes, n_tokens=col("n_tokens"))


def _build_token_count_cache(
    docs: DataFrame, tokenizer_bc: Broadcast, sample_bytes: int
) -> np.ndarray:
    """Build a hash table of token counts for sampled pre-tokens; collisions keep the most frequent."""

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_bc)
        table = np.zeros(_TABLE_SLOTS, np.uint64)
        bytes_left = sample_bytes
        hashes = [np.zeros(0, np.uint64)]
        counts = [np.zeros(0, np.int64)]
        for batch in split_batches(batches):
            if bytes_left > 0:
                texts = Texts.of(batch["text"])
                starts, ends = encoder.pretokens(texts)
                hashes.append(texts.hashes(starts, ends))
                counts.append(encoder.cached_counts(texts, starts, ends, hashes[-1]))
                bytes_left -= len(texts.data)
        unique_hashes, first_idx, freqs = np.unique(
            np.hstack(hashes), return_index=True, return_counts=True
        )
        rarest_first = np.argsort(freqs)
        _put_cached_counts(
            table,
            unique_hashes[rarest_first],
            np.hstack(counts)[first_idx[rarest_first]],
        )
        yield pa.record_batch({"table": [table.tobytes()]})

    fraction = min(1.0, sample_bytes / max(input_bytes(docs), 1))
    sample_df = docs.select("text").sample(fraction, seed=0).repartition(1)
    rows = sample_df.mapInArrow(build_table, "table binary").collect()
    return np.frombuffer(rows[0].table if rows else bytes(8 * _TABLE_SLOTS), np.uint64)


def _slot_indices(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _get_cached_counts(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the cached count for each hash, or 0 on a cache miss."""
    entries = table[_slot_indices(table, hashes)]
    return np.where((entries ^ hashes) <= _COUNT_MASK, entries & _COUNT_MASK, 0).view(
        np.int64
    )


def _put_cached_counts(
    table: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> None:
    fits_in_slot = counts <= _COUNT_MASK
    hashes = hashes[fits_in_slot]
    counts = counts[fits_in_slot].view(np.uint64)
    table[_slot_indices(table, hashes)] = hashes & ~_COUNT_MASK | counts


def _get_encoder(tokenizer_bc: Broadcast) -> "_Encoder":
    """Return this worker's encoder, stored on the broadcast value so its cache survives across tasks."""
    worker_state = tokenizer_bc.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = _Encoder(
            worker_state["suffix"], worker_state["content"]
        )
    return worker_state["encoder"]


class _Encoder:
    """A per-worker tokenizer wrapper that caches the token counts it computes."""

    def __init__(self, suffix: str, content: bytes):
        self._cache = np.zeros(_CACHE_SLOTS, np.uint64)
        self._split = None
        if suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            return

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
        config = json.loads(content)
        if _is_plain_byte_level(config):
            self._split = tokenizer.pre_tokenizer.pre_tokenize_str
            self._classes: dict[str, int] = {}
            special_tokens = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            longest_first = sorted(special_tokens, key=len, reverse=True)
            self._specials = re.compile(
                b"|".join(map(re.escape, longest_first)) or b"(?!)"
            )

    def count(self, texts: Texts, broadcast_cache: np.ndarray) -> np.ndarray:
        starts, ends = self.pretokens(texts)
        hashes = texts.hashes(starts, ends)
        counts = _get_cached_counts(broadcast_cache, hashes)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = self.cached_counts(
            texts, starts[misses], ends[misses], hashes[misses]
        )
        return segment_sums(counts, np.searchsorted(starts, texts.bounds))

    def cached_counts(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        counts = _get_cached_counts(self._cache, hashes)
        misses = np.flatnonzero(counts == 0)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        strings = texts.strings(starts[misses[first_idx]], ends[misses[first_idx]])
        new_counts = np.fromiter(
            map(len, self._encode(strings)), np.int64, len(strings)
        )
        _put_cached_counts(self._cache, new_hashes, new_counts)
        counts[misses] = new_counts[inverse]
        return counts

    def pretokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return byte ranges that encode to the same tokens in isolation as in their full text.

        A pre-token is a run of letters, digits or symbols with at most one leading space, or a
        run of the remaining whitespace. Letters are not split from a preceding apostrophe, so
        that the tokenizer itself handles contractions.
        """
        if self._split is None:
            return texts.bounds[:-1], texts.bounds[1:] - 1
        data = texts.data
        classes = texts.classified(self._class_of)
        text_ends = texts.bounds[1:] - 1
        classes[text_ends] = _BARRIER
        for start, end in zip(texts.bounds.tolist(), text_ends.tolist()):
            for match in self._specials.finditer(data, start, end):
                classes[match.start() : match.end()] = _BARRIER

        prev_class, curr_class = classes[:-1], classes[1:]
        is_visible = curr_class < _SPACE
        follows_space = (data[:-1] == ord(" ")) & is_visible
        follows_apostrophe = (data[:-1] == ord("'")) & (curr_class == _LETTER)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (prev_class != curr_class) & ~follows_space & ~follows_apostrophe
        )
        last_spaces = np.flatnonzero((prev_class == _SPACE) & is_visible)
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = is_boundary[text_ends] = is_boundary[
            texts.bounds
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        separator_idx = np.searchsorted(boundaries, text_ends)
        return np.delete(boundaries[:-1], separator_idx), np.delete(
            boundaries[1:], separator_idx
        )

    def _class_of(self, char: str) -> int:
        """Classify a character using the tokenizer, whose Unicode tables may differ from Python's."""
        if char not in self._classes:
            class_matches = [len(self._split(probe + char)) == 1 for probe in "a1!"]
            self._classes[char] = (
                class_matches.index(True) if any(class_matches) else _SPACE
            )
        return self._classes[char]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
