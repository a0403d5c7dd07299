import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    ngrams,
    words,
)
from tillbook.llm.language_model import score_documents


def brute_force_log_score(text, corpus, order=3, backoff=0.4):
    corpus = [words(ascii_lower(doc)) for doc in corpus]
    counts = Counter(
        ngram for doc in corpus for n in range(1, order + 1) for ngram in ngrams(doc, n)
    )

    def score(ngram):
        if len(ngram) == 1:
            return max(counts[ngram], backoff) / (sum(map(len, corpus)) + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score(ngram[1:])
        )

    tokens = words(ascii_lower(text))
    text_ngrams = (
        tuple(tokens[max(0, end - order) : end]) for end in range(1, len(tokens) + 1)
    )
    return sum(math.log10(score(ngram)) for ngram in text_ngrams)


def test_leave_one_out_scores_match_brute_force(spark):
    generator = RandomTextGenerator(vocabulary=12)
    texts = (
        [generator.prose(size) for size in range(1, 40)] + EDGE_CASE_TEXTS + ["One two"]
    )
    expected = [
        brute_force_log_score(text, texts[:i] + texts[i + 1 :])
        for i, text in enumerate(texts)
    ]
    word_counts, scores, perplexities = zip(
        *collect_by_id(
            score_documents(create_documents_df(spark, texts)),
            "n_words",
            "log_score",
            "perplexity",
        )
    )
    assert list(word_counts) == [len(words(text)) for text in texts]
    assert list(scores) == pytest.approx(expected)
    assert [value is None for value in perplexities] == [
        count == 0 for count in word_counts
    ]


def test_reference_corpus_word_order_has_lower_perplexity(spark):
    corpus = ["the cat sat on the mat", "the dog sat on the rug"]
    texts = ["The cat sat on the rug", "rug the on sat cat the", "wholly unknown words"]
    result = score_documents(
        create_documents_df(spark, texts), create_documents_df(spark, corpus), order=2
    )
    scores, perplexities = zip(*collect_by_id(result, "log_score", "perplexity"))
    assert list(scores) == pytest.approx(
        [brute_force_log_score(text, corpus, order=2) for text in texts]
    )
    assert list(perplexities) == sorted(perplexities)
