"""Detect licences using the Dice coefficient between the word bigrams of a text and a template."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from tillbook.llm.arrays import (
    sizes_to_offsets,
    distinct,
    build_hash_filter,
    might_contain,
    segment_sums,
)
from tillbook.llm.documents import pack_rows, unpack_rows
from tillbook.llm.license_templates import TEMPLATES
from tillbook.llm.words import map_text_batches, hash_terms

# Templates are serialised with every task. The full SPDX list is well within this limit.
MAX_TEMPLATE_BYTES = 16 * 1024**2

_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    similarity: float = 0.85,
) -> DataFrame:
    """Add the best-matching ``license``, its ``similarity`` and all matching ``licenses``.

    ``templates`` are (licence name, text) pairs. Texts are normalised to lowercase alphanumeric
    tokens. A notice is usually a small part of its document, so any contiguous span of words is a
    candidate passage. A passage matches its most similar template if the Dice coefficient is at
    least ``similarity``. Licences resemble each other, so each piece of text counts towards only
    one match: overlaps are resolved by selecting the passages with the best combined score.

    Ties are broken by licence name. If nothing matches, as with null or empty text, ``license``
    and ``similarity`` are null and ``licenses`` is empty. No shuffle is required.
    """
    if not 0 < sum(len(text.encode()) for _, text in templates) <= MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_BYTES} bytes"
        )
    matcher = _TemplateMatcher(templates, similarity)
    matches = map_text_batches(
        matcher.licenses, "array<struct<license: string, similarity: double>>"
    )
    best_match = get("found", 0)
    return unpack_rows(
        pack_rows(docs, matches.alias("found")),
        license=best_match["license"],
        similarity=best_match["similarity"],
        licenses=col("found"),
    )


class _TemplateMatcher:
    """Match texts against licence templates, stored as bigram sets sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str]], similarity: float):
        bigrams = [
            distinct(hash_terms(pa.array([text]))[0].ngrams(2)[1])
            for _, text in templates
        ]
        order = np.argsort([len(hashes) for hashes in bigrams])
        self._templates = [
            (templates[i][0], frozenset(bigrams[i].tolist())) for i in order
        ]
        self._sizes = np.array([len(bigrams[i]) for i in order])
        self._known = distinct(np.concatenate(bigrams))
        self._filter = build_hash_filter(self._known)
        self._similarity = similarity
        # Length filter: two sets can only match if their smaller-to-larger size ratio reaches this.
        self._least_ratio = similarity / (2 - similarity) * (1 - 1e-12)

    def licenses(self, texts: pa.Array) -> pa.ListArray:
        terms, _ = hash_terms(texts)
        starts, bigrams = terms.ngrams(2)
        offsets = np.searchsorted(starts, terms.bounds)
        is_known = might_contain(self._filter, bigrams)
        is_known[is_known] = np.isin(bigrams[is_known], self._known)

        doc_scores = [{} for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(
            segment_sums(is_known, offsets) >= self._least_shared(self._sizes[0])
        ):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            for passage in self._passages(bigrams[doc_slice], is_known[doc_slice]):
                name, similarity = self._best_match(passage)
                doc_scores[doc_idx][name] = max(
                    similarity, doc_scores[doc_idx].get(name, 0)
                )
        return pa.array(
            [sorted(scores.items(), key=_match_sort_key) for scores in doc_scores],
            pa.list_(_MATCH_TYPE),
        )

    def _best_match(self, bigrams: set[int]) -> tuple[str, float] | None:
        size = len(bigrams)
        low, high = self._sizes.searchsorted(
            [size * self._least_ratio, size / self._least_ratio]
        )
        scored = (
            (name, 2 * len(bigrams & template) / (size + len(template)))
            for name, template in self._templates[low:high]
        )
        matches = (match for match in scored if match[1] >= self._similarity)
        return min(matches, key=_match_sort_key, default=None)

    def _least_shared(self, size: int) -> int:
        """Return the minimum bigram overlap needed to match a template of the given size."""
        return max(ceil(size * self._least_ratio), 1)

    def _passages(
        self, bigrams: np.ndarray, is_known: np.ndarray
    ) -> Iterator[set[int]]:
        """Yield the bigram set of each matching passage in one text.

        A match consumes only its template's bigrams, so a nested notice is found in a later pass.
        """
        is_unmatched = is_known.copy()
        while selected := self._best_cover(bigrams, self._hits(bigrams, is_unmatched)):
            for hits in selected:
                is_unmatched[hits] = False
                yield set(bigrams[hits[0] : hits[-1] + 1].tolist())

    def _hits(
        self, bigrams: np.ndarray, is_unmatched: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Return (size, hit positions) for each template with enough unmatched bigrams in a text."""
        positions = np.flatnonzero(is_unmatched)
        unmatched = bigrams[positions].tolist()
        unmatched_set = set(unmatched)
        high = self._sizes.searchsorted(len(unmatched_set) / self._least_ratio)
        return [
            (len(template), positions[[bigram in template for bigram in unmatched]])
            for _, template in self._templates[:high]
            if len(unmatched_set & template) >= self._least_shared(len(template))
        ]

    def _best_cover(
        self, bigrams: np.ndarray, templates: list[tuple[int, np.ndarray]]
    ) -> list[np.ndarray]:
        """Return the hit positions of the non-overlapping matches that maximise the total margin.

        A passage's margin is its Dice coefficient minus the threshold, times the combined size of
        both sets. Two consecutive notices therefore outscore one passage spanning half of each.
        """
        if not templates:
            return []
        prev_pos, next_pos = _find_adjacent_occurrences(bigrams)
        candidates = sorted(
            self._openings(templates, prev_pos, next_pos), key=lambda c: -c[1][0]
        )

        # Dynamic programming, right to left: totals[i] is the best total margin from position i on.
        totals = np.zeros(len(bigrams) + 1)
        filled_from = len(bigrams)
        improving_hits = []
        for size, hits in candidates:
            start = hits[0]
            totals[start:filled_from], filled_from = totals[filled_from], start
            overlaps = np.cumsum(prev_pos[hits] < start)
            combined_sizes = (
                size + np.cumsum(prev_pos[start : hits[-1] + 1] < start)[hits - start]
            )
            margins = (
                2 * overlaps / combined_sizes - self._similarity
            ) * combined_sizes
            candidate_totals = np.where(margins >= 0, margins + totals[hits + 1], -1)
            best_end = candidate_totals.argmax()
            if candidate_totals[best_end] >= totals[start]:
                totals[start] = candidate_totals[best_end]
                improving_hits.append(hits[: best_end + 1])

        selected = []
        for hits in reversed(improving_hits):
            if not selected or hits[0] > selected[-1][-1]:
                selected.append(hits)
        return selected

    def _openings(
        self,
        templates: list[tuple[int, np.ndarray]],
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (template size, hit positions in range) for each hit that could start a match.

        The range ends where the first bigram repeats, since a shorter passage would score at least
        as well, or where the bigrams first seen in the passage alone exceed the size bound.
        """
        distinct_counts = sizes_to_offsets(prev_pos < 0)
        for size, hits in templates:
            limits = (
                distinct_counts.searchsorted(
                    distinct_counts[hits] + int(size / self._least_ratio), "right"
                )
                - 1
            )
            stops = hits.searchsorted(np.minimum(limits, next_pos[hits]))
            for start in np.flatnonzero(
                stops - np.arange(len(hits)) >= self._least_shared(size)
            ):
                yield size, hits[start : stops[start]]


def _find_adjacent_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value's previous (or -1) and next (or ``len(values)``) occurrence."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    earlier = order[:-1][is_repeat]
    later = order[1:][is_repeat]
    prev_pos = np.full(len(values), -1)
    next_pos = np.full(len(values), len(values))
    prev_pos[later], next_pos[earlier] = earlier, later
    return prev_pos, next_pos


def _match_sort_key(match: tuple[str, float]) -> tuple[float, str]:
    return -match[1], match[0]
