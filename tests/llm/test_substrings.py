import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
    words,
)
from tillbook.llm import substrings
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.suffix_automaton import build_automaton, matching_statistics


def brute_force_substring_dedup(texts, n):
    seen, expected = set(), []
    for doc_words in map(words, texts):
        removed_positions = set()
        for start, ngram in enumerate(ngrams(doc_words, n)):
            if ngram in seen:
                removed_positions.update(range(start, start + n))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        expected.append((remaining_words, len(doc_words), len(removed_positions)))
    return expected


def collect_words_and_counts(result_df):
    rows = collect_by_id(result_df, "text", "n_words", "n_removed")
    return [(words(text), *counts) for text, *counts in rows]


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_matching_statistics_match_naive_search(alphabet):
    rng = np.random.default_rng(alphabet)
    reference = rng.integers(alphabet, size=400)
    stream = rng.integers(alphabet + 1, size=700)
    stream[100:300] = reference[150:350]
    actual = matching_statistics(build_automaton(reference), stream, limit=7)
    reference_bytes = bytes(reference.tolist())
    stream_bytes = bytes(stream.tolist())
    for end, (length, first_end) in enumerate(zip(*actual), 1):
        longest = max(
            n
            for n in range(min(7, end) + 1)
            if stream_bytes[end - n : end] in reference_bytes
        )
        first_start = reference_bytes.find(stream_bytes[end - longest : end])
        assert (length, first_end) == (longest, first_start + longest - 1)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10**7])
def test_matches_brute_force_for_any_broadcast_size(spark, broadcast_bytes):
    generator = RandomTextGenerator()
    small_vocab_generator = RandomTextGenerator(seed=1, vocabulary=3)
    passages = [generator.prose(size) for size in (5, 6, 7, 30)]
    texts = [small_vocab_generator.prose(40) for _ in range(30)] + EDGE_CASE_TEXTS
    texts += [
        f"{generator.prose(3)}\n{generator.random.choice(passages)}\t"
        for _ in range(900)
    ]
    generator.random.shuffle(texts)
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), 6, broadcast_bytes
    )
    assert collect_words_and_counts(result_df) == brute_force_substring_dedup(texts, 6)


def test_deduplicates_long_text_across_automata_and_shards(spark):
    generator = RandomTextGenerator()
    long_text_words = generator.prose(160_000).split()
    boundary_passage = " ".join(long_text_words[149_970:150_030])
    texts = [generator.prose(60) for _ in range(20)]
    texts += [
        " ".join(long_text_words + long_text_words[:25]),
        boundary_passage,
        *texts,
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), 20, broadcast_bytes=0
    )
    assert collect_words_and_counts(result_df) == brute_force_substring_dedup(texts, 20)


def test_preserves_whitespace_merges_spans_and_orders_null_id_last(spark):
    texts = [" x\na b c d\n\ny  a b c", "a b c d", "a b c d"]
    rows = remove_repeated_passages(
        create_documents_df(spark, texts, ids=[None, 7, 7]), 3
    ).collect()
    assert sorted((row.text, row.removed_spans) for row in rows) == [
        (" x\ny  ", [(1, 5), (6, 9)]),
        ("a b c d", []),
        ("a b c d", []),
    ]


def test_automata_process_only_shared_passages_of_long_texts(spark, monkeypatch):
    processed_words = spark.sparkContext.accumulator(0)
    original_earlier_spans = substrings._earlier_spans

    def count_and_find_spans(reference, query_docs, min_words):
        streamed_words = sum(
            len(text.split()) for text in query_docs["text"].to_pylist()
        )
        processed_words.add(int(reference["starts"][-1]) + streamed_words)
        return original_earlier_spans(reference, query_docs, min_words)

    monkeypatch.setattr(substrings, "_earlier_spans", count_and_find_spans)
    generator = RandomTextGenerator()
    texts = [generator.prose(5000) for _ in range(60)]
    excerpts = [" ".join(text.split()[1010:1050]) for text in texts]
    texts.append(" ".join(f"{generator.prose(1100)} {excerpt}" for excerpt in excerpts))
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), 20, broadcast_bytes=0
    )
    assert collect_words_and_counts(result_df) == brute_force_substring_dedup(texts, 20)
    assert 2 * 60 * 40 <= processed_words.value < 4 * 60 * 40


@pytest.mark.parametrize(
    "ids", [[5] * 8, [-(2**40), -3, -3, -3, 255, 256, 2**40, 2**40]]
)
def test_keeps_shared_passage_once_with_duplicate_ids(spark, ids):
    generator = RandomTextGenerator()
    passage = generator.prose(30)
    texts = [
        f"{generator.prose(size)} {passage}"
        for size in (3000, 9, 1500, 70, 2100, 1, 400, 1020)
    ]
    docs_df = create_documents_df(spark, texts, ids=ids).selectExpr(
        "*", "text AS given", "xxhash64(text) AS tie"
    )
    rows = remove_repeated_passages(docs_df, 20).orderBy("doc_id", "tie").collect()
    actual = [(words(row.text), row.n_words, row.n_removed) for row in rows]
    assert actual == brute_force_substring_dedup([row.given for row in rows], 20)
