"""Score documents with a word n-gram model using Stupid Backoff (Brants et al., 2007)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillbook.llm.arrays import run_start_mask
from tillbook.llm.documents import DOC_KEY_COLUMNS, join_results, unpack_rows
from tillbook.llm.ngrams import chunk_documents, count_ngrams, map_with_ngram_counts
from tillbook.llm.steps import materialize_with_cleanup
from tillbook.llm.words import WordHashes


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Add ``n_words``, ``log_score`` (base 10, summed over words) and ``perplexity`` to ``docs``.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's
    context, multiplied by ``backoff`` for each context word dropped. For unigrams the denominator
    is the corpus size plus 1, and out-of-vocabulary words get a count of ``backoff``. Text is split
    on ASCII whitespace, with A to Z lowercased.

    Counts are computed over all of ``corpus``. If it is omitted, scoring is leave-one-out: each row
    is scored against all other rows of ``docs``, including its duplicates, and its own n-grams are
    excluded. A text with no words has a ``log_score`` of 0 and a null ``perplexity``.
    """

    def compute_scores() -> DataFrame:
        doc_chunks = chunk_documents(docs)
        corpus_chunks, min_count = (
            (doc_chunks, 2) if corpus is None else (chunk_documents(corpus), 1)
        )
        # With leave-one-out, an n-gram that occurs once never affects a score and can be pruned.
        count_tables = [
            count_ngrams(corpus_chunks, partial(_ngram_hashes, n=n), min_count)
            for n in range(1, order + 1)
        ]
        score_fn = partial(
            _compute_log_scores,
            corpus_words=corpus_chunks.n_words,
            backoff=backoff,
            leave_out=corpus is None,
        )
        scores_df = map_with_ngram_counts(
            doc_chunks, count_tables, score_fn, "n_words long, log_score double"
        )
        return scores_df.dropDuplicates(DOC_KEY_COLUMNS)

    return unpack_rows(
        join_results(docs, materialize_with_cleanup(docs.sparkSession, compute_scores)),
        n_words=col("n_words"),
        log_score=col("log_score"),
        perplexity=F.pow(10.0, -try_divide("log_score", "n_words")),
    )


def _ngram_hashes(words: WordHashes, n: int) -> np.ndarray:
    return words.ngrams(n)[1]


def _compute_log_scores(
    words: WordHashes,
    counts_by_order: list[np.ndarray],
    corpus_words: int,
    backoff: float,
    leave_out: bool,
) -> dict:
    doc_idx = words.owners

    def lookup_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram start positions, and the count of the n-gram starting at each word."""
        starts, hashes = words.ngrams(n)
        order = np.argsort(hashes)
        # Sorting by (n-gram, position) makes a document's occurrences of an n-gram contiguous.
        occurrences = np.sort(
            (np.cumsum(run_start_mask(hashes[order])) - 1) << 32 | starts[order]
        )
        ngram_ids = occurrences >> 32
        positions = occurrences & 0xFFFFFFFF
        in_doc_counts = np.diff(
            np.flatnonzero(run_start_mask(ngram_ids, doc_idx[positions])),
            append=len(occurrences),
        )
        counts = np.zeros(len(doc_idx), np.int64)
        counts[positions] = counts_by_order[n - 1][ngram_ids] - leave_out * np.repeat(
            in_doc_counts, in_doc_counts
        )
        return starts, counts

    _, context_counts = lookup_counts(1)
    corpus_sizes = corpus_words - leave_out * words.sizes
    scores = np.maximum(context_counts, backoff) / (corpus_sizes + 1)[doc_idx]
    for n in range(2, len(counts_by_order) + 1):
        starts, counts = lookup_counts(n)
        known_starts = np.flatnonzero(counts > 0)
        scores[starts + n - 1] *= backoff
        scores[known_starts + n - 1] = counts[known_starts] / np.maximum(
            context_counts[known_starts], 1
        )
        context_counts = counts
    log_scores = np.bincount(doc_idx, np.log10(scores), len(words.sizes)).astype(
        np.float64
    )
    return {"n_words": words.sizes, "log_score": log_scores}
