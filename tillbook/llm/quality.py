"""Filter low-quality documents with two heuristic rules and an isolation forest on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, xxhash64

from tillbook.llm.arrays import (
    ranges_to_mask,
    splitmix64,
    run_start_mask,
    to_struct_array,
    segment_sums,
)
from tillbook.llm.documents import with_struct_fields
from tillbook.llm.isolation_forest import IsolationForest
from tillbook.llm.steps import materialize
from tillbook.llm.words import Texts, WordHashes, map_text_batches
from tillbook.storage import scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_letters",
    "n_letter_words",
)

# Features are ratios. A value this far from all good examples is guaranteed to be split off.
_SPLIT_MARGIN = 0.1

_SCORE_BINS = 1000
_OTHER, _SYMBOL, _UPPER, _LETTER = range(4)


@dataclass(frozen=True)
class QualityModel:
    """A model that rejects documents with an anomaly score at or above ``threshold``."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    num_trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit the forest and tune its threshold on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Only labelled documents that pass the heuristic rules are used. The forest is trained on a
    hash-based sample of at most ``max_training_rows`` good documents, because bad ones form
    clusters that cause anomaly masking. The threshold minimizes misclassifications over all
    labelled documents. Null labels are ignored, and conflicting labels resolve to bad. Unless both
    classes are present, the model rejects nothing.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good")).dropna()
    )
    stats_df = docs.select(
        "doc_id",
        map_text_batches(_compute_statistics_struct, _build_result_schema()).alias(
            "measured"
        ),
    )
    with scratch_scope():
        labelled_df = materialize(
            stats_df.select("doc_id", "measured.*").join(
                doc_labels.hint("merge"), "doc_id"
            )
        ).filter(~col("base_failed"))
        good_df = labelled_df.filter("is_good")
        sample_hash = xxhash64("doc_id", *STATISTICS, lit(seed))
        # Downsample before the limit, otherwise every task would send a full-size sample.
        sampled_df = good_df.filter(
            sample_hash % max(good_df.count() // max_training_rows, 1) == 0
        ).orderBy(sample_hash)
        sample = sampled_df.select(*STATISTICS).limit(max_training_rows).toArrow()
        forest = IsolationForest.fit(
            _build_features(sample), num_trees, rows_per_tree, _SPLIT_MARGIN, seed
        )

        @arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                forest.scores(_build_features(dict(zip(STATISTICS, columns))))
            )

        histogram = labelled_df.groupBy(
            floor(score(*STATISTICS) * _SCORE_BINS), "is_good"
        ).count()
        return QualityModel(forest, _find_best_threshold(histogram.collect()))


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` columns to ``docs``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once in the
    text. ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or
    more than 50% repeated words. All other texts are ``kept`` unless the model rejects them. No
    shuffle is required.
    """

    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        statistics = _compute_statistics(texts)
        scores = model.forest.scores(_build_features(statistics))
        is_kept = ~statistics["base_failed"] & (scores < model.threshold)
        return to_struct_array(**statistics, anomaly_score=scores, kept=is_kept)

    return with_struct_fields(
        docs,
        map_text_batches(
            evaluate_batch, _build_result_schema("anomaly_score double", "kept boolean")
        ),
    )


def _build_result_schema(*extra_fields: str) -> str:
    return ", ".join(
        [*(f"{name} long" for name in STATISTICS), "base_failed boolean", *extra_fields]
    )


def _compute_statistics_struct(texts: pa.Array) -> pa.StructArray:
    return to_struct_array(**_compute_statistics(texts))


def _compute_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(column)
    starts, ends = texts.word_spans()
    words = texts.words((starts, ends))
    char_classes = texts.classified(_class_of)
    is_continuation_byte = texts.data & 0xC0 == 0x80
    char_classes[is_continuation_byte] = _OTHER

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int64)

    n_words = words.sizes
    n_repeat_words = _count_repeated_words(words)
    is_letter = char_classes >= _UPPER
    n_lines, n_distinct_lines = _count_lines(texts, starts)
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return {
        "n_words": n_words,
        "word_chars": segment_sums(ends - starts, words.bounds)
        - count_per_text(is_continuation_byte),
        "n_symbols": count_per_text(char_classes == _SYMBOL),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "n_lines": n_lines,
        "n_upper": count_per_text(char_classes == _UPPER),
        "n_letters": count_per_text(is_letter),
        "n_letter_words": segment_sums(
            np.logical_or.reduceat(is_letter, starts), words.bounds
        ),
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
    }


def _class_of(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LETTER
    return _SYMBOL if character in SYMBOLS else _OTHER


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    ngram_starts, hashes = words.ngrams(3)
    hashes ^= splitmix64(words.owners[ngram_starts].view(np.uint64))
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(hashes[order]))
    repeat_starts = ngram_starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return segment_sums(
        ranges_to_mask(repeat_starts, repeat_starts + 3, len(words.hashes)),
        words.bounds,
    )


def _count_lines(
    texts: Texts, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(word_starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    hashes = texts.hashes(starts, ends) ^ splitmix64(doc_indices.view(np.uint64))
    unique_indices = np.unique(hashes, return_index=True)[1]
    n_texts = len(texts.bounds) - 1
    return np.bincount(doc_indices, minlength=n_texts), np.bincount(
        doc_indices[unique_indices], minlength=n_texts
    )


def _build_features(statistics: dict | pa.Table) -> np.ndarray:
    """Build the feature matrix from ratios only, so length alone doesn't make a document an outlier."""
    ratios = (
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_symbols", "n_words"),
        ("n_letters", "word_chars"),
        ("n_upper", "n_letters"),
        ("n_letter_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
    )
    return np.column_stack(
        [
            np.asarray(statistics[numerator]) / np.maximum(statistics[denominator], 1)
            for numerator, denominator in ratios
        ]
    )


def _find_best_threshold(counts_by_bin: list[tuple[int, bool, int]]) -> float:
    """Return the threshold with the fewest misclassifications, taking the median on ties."""
    counts = np.zeros((2, _SCORE_BINS + 2), np.int64)
    for score_bin, is_good, count in counts_by_bin:
        counts[int(is_good), score_bin + 1] = count
    bad_below, good_below = counts.cumsum(axis=1)
    if not (bad_below[-1] and good_below[-1]):
        return np.inf
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return best_bins[len(best_bins) // 2] / _SCORE_BINS
