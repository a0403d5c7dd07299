"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Every document window with the same length as an item is a candidate for it. A window matches if it
contains enough of the item's shingle weight, and matches are ranked by the exact weighted Jaccard
similarity of their shingles. Pairs whose SimHash fingerprints are within a Hamming radius are
verified first. A partial match can be at any Hamming distance, so the remaining pairs are verified
too, unless their shingle overlap is too low to pass or to tie an already verified window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillbook.functions.measures import sum_or_zero
from tillbook.llm.arrays import (
    sizes_to_offsets,
    join_sorted,
    build_hash_filter,
    to_list_array,
    might_contain,
    splitmix64,
    run_start_mask,
    batch_slices,
    spread,
    to_struct_array,
    segment_sums,
)
from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_keyed_text,
    pack_rows,
    unpack_rows,
)
from tillbook.llm.simhash import HammingIndex, fingerprints
from tillbook.llm.steps import materialize, materialize_with_cleanup
from tillbook.llm.words import map_text_batches, hash_terms

SHINGLE_TERMS = 3

# Terms are weighted by byte length, up to this cap, because short terms are the most common.
MAX_TERM_WEIGHT = 8

_TERMS_PER_BATCH = 2**16
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a window to a benchmark item.

    The window must contain at least ``share`` of the item's shingle weight, regardless of its other
    content. ``radius`` only controls which windows are verified first and never affects results.
    Items with fewer than ``min_terms`` terms are ignored, as they are too short to indicate a leak.
    """

    share: float = 0.5
    radius: int = 14
    min_terms: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    broadcast_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` by matching against ``benchmark`` (``item_id``, ``text``).

    Texts are compared as lowercased terms, ignoring case, punctuation and whitespace. Each leak has
    the item id and the ``start``, exclusive ``end`` and Jaccard ``similarity`` of its best match,
    with ties going to the earliest. Text surrounding a partial match lowers the similarity,
    possibly below the required share. A text shorter than an item is treated as a single window.
    Null and empty texts never match. Items are deduplicated by text, keeping the smallest id.

    A benchmark of up to ``broadcast_bytes`` is broadcast, so the documents aren't shuffled. A
    larger one is split into shards of about that size, with one pass over the documents per shard.
    """
    items = benchmark.filter(col("text").isNotNull()).groupBy("text")
    items = materialize(items.agg(F.min("item_id").cast("long").alias("item_id")))
    n_shards = (
        1 + items.agg(sum_or_zero(octet_length("text"))).first()[0] // broadcast_bytes
    )
    if n_shards == 1:
        packed_df = pack_rows(docs, _build_leaks_column(items, criteria).alias("leaks"))
    else:
        leaks_df = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _find_leaks_sharded(docs, items, n_shards, criteria),
        )
        packed_df = join_results(docs, leaks_df)
    leaks = sort_array(coalesce("leaks", array()))
    return unpack_rows(packed_df, contaminated=size(leaks) > 0, leaks=leaks)


def _find_leaks_sharded(
    docs: DataFrame, items: DataFrame, n_shards: int, criteria: MatchCriteria
) -> DataFrame:
    leaks_df = None
    for shard in range(n_shards):
        leaks = _build_leaks_column(
            items.filter(pmod(xxhash64("text"), n_shards) == shard), criteria
        )
        shard_df = materialize(
            select_keyed_text(docs).select(
                *DOC_KEY_COLUMNS, explode(leaks).alias("leak")
            )
        )
        leaks_df = shard_df if leaks_df is None else leaks_df.union(shard_df)
    return leaks_df.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("leak").alias("leaks"))


def _build_leaks_column(items: DataFrame, criteria: MatchCriteria) -> Column:
    benchmark_broadcast = items.sparkSession.sparkContext.broadcast(
        {"items": items.toArrow()}
    )

    def search_batch(texts: pa.Array) -> pa.ListArray:
        worker_cache = benchmark_broadcast.value
        if "index" not in worker_cache:
            worker_cache["index"] = _BenchmarkIndex(worker_cache["items"], criteria)
        return worker_cache["index"].leaks(texts)

    return map_text_batches(search_batch, _LEAKS_SCHEMA)


class _ShingledTexts:
    """Hashes and weights of a batch's terms, and of the shingle starting at each term."""

    def __init__(self, texts: pa.Array):
        self.terms, lengths = hash_terms(texts)
        self.term_weights = np.minimum(lengths, MAX_TERM_WEIGHT)
        self.firsts, hashes = self.terms.ngrams(SHINGLE_TERMS)
        self.shingles = np.zeros_like(self.terms.hashes)
        self.weights = np.zeros_like(lengths)
        prefix_sums = sizes_to_offsets(self.term_weights)
        self.shingles[self.firsts] = hashes
        self.weights[self.firsts] = (
            prefix_sums[self.firsts + SHINGLE_TERMS] - prefix_sums[self.firsts]
        )

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.terms.bounds, positions, "right") - 1

    def fitted(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Clip window sizes so that no window extends past the end of its text."""
        return np.minimum(sizes, self.terms.bounds[self.owners_of(starts) + 1] - starts)

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sizes = self.fitted(starts, sizes)
        window_idx, term_offsets = spread(sizes)
        positions = starts[window_idx] + term_offsets
        return fingerprints(
            self.terms.hashes[positions],
            self.term_weights[positions],
            sizes_to_offsets(sizes),
        )

    def places_in(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and start position of every shingle in each window."""
        window_idx, term_offsets = spread(
            self.fitted(starts, sizes) - SHINGLE_TERMS + 1
        )
        return window_idx, starts[window_idx] + term_offsets

    def shingles_in(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the window index, (window, shingle) hash and weight of each window's shingles."""
        window_idx, positions = self.places_in(starts, sizes)
        return (
            window_idx,
            self.shingles[positions] ^ splitmix64(window_idx.view(np.uint64)),
            self.weights[positions],
        )


class _BenchmarkIndex:
    """Search index over the benchmark items, local to one Python worker."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        self._criteria = criteria
        self._text = _ShingledTexts(items["text"].combine_chunks())
        terms = self._text.terms
        shingle_starts = self._text.firsts
        is_usable = terms.sizes >= max(criteria.min_terms, SHINGLE_TERMS)
        self._ids = items["item_id"].combine_chunks().filter(is_usable)
        self._starts = terms.bounds[:-1][is_usable]
        self._sizes = terms.sizes[is_usable]
        weights = segment_sums(self._text.weights, terms.bounds)
        self._weights = weights[is_usable]
        simhashes = np.zeros(len(self._sizes), np.uint64)
        for batch in batch_slices(self._sizes, _TERMS_PER_BATCH):
            simhashes[batch] = self._text.fingerprints(
                self._starts[batch], self._sizes[batch]
            )
        self._index = HammingIndex(simhashes, self._sizes, criteria.radius)

        # For pruning: the item sizes each shingle occurs in, and the minimum item weight per size.
        shingle_starts = shingle_starts[is_usable[terms.owners[shingle_starts]]]
        shingles = self._text.shingles[shingle_starts]
        sizes = terms.sizes[terms.owners[shingle_starts]]
        order = np.lexsort((sizes, shingles))
        order = order[run_start_mask(shingles[order], sizes[order])]
        self._shingles = shingles[order]
        self._shingle_sizes = sizes[order]
        self._filter = build_hash_filter(self._shingles)
        self._least_weights = np.full(terms.sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(self._least_weights, terms.sizes, weights)

        # Inverted index from (shingle, item size) to the items that contain the shingle.
        item_idx, positions = self._text.places_in(self._starts, self._sizes)
        keys = self._text.shingles[positions] ^ splitmix64(
            self._sizes[item_idx].view(np.uint64)
        )
        order = np.lexsort((item_idx, keys))
        order = order[run_start_mask(keys[order], item_idx[order])]
        self._keys = keys[order]
        self._holders = item_idx[order]

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        shingled = _ShingledTexts(texts)
        starts, sizes = self._possible_windows(shingled)
        matches = [(starts[:0], starts[:0], np.zeros(0))]
        for batch in batch_slices(sizes, _TERMS_PER_BATCH):
            matches += self._copies(shingled, starts[batch], sizes[batch])

        starts, items, similarities = map(np.concatenate, zip(*matches))
        doc_idx = shingled.owners_of(starts)
        sizes = shingled.fitted(starts, self._sizes[items])
        order = np.lexsort((starts, -similarities, items, doc_idx))
        best = order[run_start_mask(doc_idx[order], items[order])]
        starts = starts[best] - shingled.terms.bounds[doc_idx[best]]
        items = items[best]
        leaks = to_struct_array(
            item_id=self._ids.take(items),
            start=starts,
            end=starts + sizes[best],
            similarity=similarities[best],
        )
        return to_list_array(
            leaks, sizes_to_offsets(np.bincount(doc_idx[best], minlength=len(texts)))
        )

    def _possible_windows(
        self, shingled: _ShingledTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of every window that could match an item of the same size.

        A hit is a shingle that occurs in some item of that size. A window's total hit weight must
        reach the required share of the lowest-weight such item. Each window is generated once, from
        its first hit.
        """
        positions = np.flatnonzero(might_contain(self._filter, shingled.shingles))
        probe_idx, postings = join_sorted(shingled.shingles[positions], self._shingles)
        hits = np.sort(self._shingle_sizes[postings] << 32 | positions[probe_idx])
        sizes, positions = hits >> 32, hits & 0xFFFFFFFF
        n_shingles = sizes - SHINGLE_TERMS + 1

        prefix_sums = sizes_to_offsets(shingled.weights[positions])
        window_weights = (
            prefix_sums[np.searchsorted(hits, hits + n_shingles)] - prefix_sums[:-1]
        )
        can_be_first_hit = (
            window_weights / self._least_weights[sizes] >= self._criteria.share
        )
        n_starts = np.minimum(np.diff(hits, prepend=-1), n_shingles)
        first_hits, shifts = spread(n_starts * can_be_first_hit)
        starts = positions[first_hits] - shifts
        sizes = sizes[first_hits]

        doc_idx = shingled.owners_of(positions[first_hits])
        text_starts = shingled.terms.bounds[doc_idx]
        text_ends = shingled.terms.bounds[doc_idx + 1]
        in_bounds = (starts >= text_starts) & (
            starts <= np.maximum(text_ends - sizes, text_starts)
        )
        return starts[in_bounds], sizes[in_bounds]

    def _copies(
        self, shingled: _ShingledTexts, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield verified matches for these windows, including the best for each text and item."""

        def make_pair_keys(starts: np.ndarray, items: np.ndarray) -> np.ndarray:
            return shingled.owners_of(starts) * len(self._sizes) + items

        window_idx, items = self._index.search(
            shingled.fingerprints(starts, sizes), sizes
        )
        match_starts, items, similarities = self._verified(
            shingled, starts[window_idx], items
        )
        yield match_starts, items, similarities
        keys = make_pair_keys(match_starts, items)
        order = np.lexsort((-similarities, keys))
        best = order[run_start_mask(keys[order])]

        for window_idx, items, upper_bounds in self._overlaps(shingled, starts, sizes):
            candidate_idx, best_idx = join_sorted(
                make_pair_keys(starts[window_idx], items), keys[best]
            )
            should_verify = np.ones(len(items), bool)
            should_verify[candidate_idx] = (
                upper_bounds[candidate_idx] >= similarities[best[best_idx]]
            )
            yield self._verified(
                shingled, starts[window_idx[should_verify]], items[should_verify]
            )

    def _overlaps(
        self, shingled: _ShingledTexts, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield all (window, item) pairs that could pass, with an upper bound on their scores.

        The bound is the weight of the window's shingles that occur in the item, divided by the
        item's weight. Neither the share nor the similarity can exceed it.
        """
        window_idx, positions = shingled.places_in(starts, sizes)
        keys = shingled.shingles[positions] ^ splitmix64(
            sizes[window_idx].view(np.uint64)
        )
        n_postings = self._keys.searchsorted(keys, "right") - self._keys.searchsorted(
            keys
        )
        offsets = sizes_to_offsets(np.bincount(window_idx))
        for batch in batch_slices(segment_sums(n_postings, offsets), _TERMS_PER_BATCH):
            probe_idx, postings = join_sorted(
                keys[offsets[batch.start] : offsets[batch.stop]], self._keys
            )
            probe_idx += offsets[batch.start]
            pair_keys = (
                window_idx[probe_idx] * len(self._sizes) + self._holders[postings]
            )
            pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
            pair_windows, items = np.divmod(pair_keys, len(self._sizes))
            upper_bounds = (
                np.bincount(inverse, shingled.weights[positions[probe_idx]])
                / self._weights[items]
            )
            is_candidate = upper_bounds >= self._criteria.share
            yield pair_windows[is_candidate], items[is_candidate], upper_bounds[
                is_candidate
            ]

    def _verified(
        self, shingled: _ShingledTexts, starts: np.ndarray, items: np.ndarray
    ) -> tuple:
        """Verify candidate pairs and return the starts, items and similarities of the matches."""
        matches = [(starts[:0], items[:0], np.zeros(0))]
        for batch in batch_slices(self._sizes[items], _TERMS_PER_BATCH):
            matches.append(self._verified_slice(shingled, starts[batch], items[batch]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _verified_slice(
        self, shingled: _ShingledTexts, starts: np.ndarray, items: np.ndarray
    ) -> tuple:
        sizes = self._sizes[items]
        pair_idx, keys, weights = shingled.shingles_in(starts, sizes)
        item_pair_idx, item_keys, item_weights = self._text.shingles_in(
            self._starts[items], sizes
        )
        _, first_idx, inverse = np.unique(
            np.concatenate([keys, item_keys]), return_index=True, return_inverse=True
        )
        pair_idx = np.concatenate([pair_idx, item_pair_idx])
        signed_weights = np.concatenate([weights, -item_weights])
        diff_weight = np.bincount(
            pair_idx[first_idx], np.abs(np.bincount(inverse, signed_weights))
        )
        total_weight = np.bincount(pair_idx, np.abs(signed_weights))
        similarities = (total_weight - diff_weight) / (total_weight + diff_weight)
        is_match = (total_weight - diff_weight) / (
            2 * self._weights[items]
        ) >= self._criteria.share
        return starts[is_match], items[is_match], similarities[is_match]
