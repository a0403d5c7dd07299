import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
)
from tillbook.llm.decontamination import MAX_TERM_WEIGHT, MatchCriteria, find_leaks
from tillbook.llm.simhash import HammingIndex


def weight(*terms):
    return sum(min(len(term.encode()), MAX_TERM_WEIGHT) for term in terms)


def brute_force_leaks(text, items, criteria=MatchCriteria()):
    """Find leaks by comparing every sliding window of the text with every benchmark item."""

    def tokenize(raw_text):
        return re.findall(r"[^\W_]+", (raw_text or "").lower())

    def sum_weights(shingles):
        return sum(weight(*shingle) for shingle in shingles.elements())

    leaks = []
    for item_id, item in enumerate(map(tokenize, items)):
        matches = []
        item_shingles = Counter(ngrams(item, 3))
        for start, window in enumerate(
            ngrams(tokenize(text), len(item)) or [tokenize(text)]
        ):
            window_shingles = Counter(ngrams(window, 3))
            if len(item) >= criteria.min_terms and item_shingles & window_shingles:
                similarity = sum_weights(item_shingles & window_shingles) / sum_weights(
                    item_shingles | window_shingles
                )
                if (
                    sum_weights(item_shingles & window_shingles)
                    / sum_weights(item_shingles)
                    >= criteria.share
                ):
                    matches.append((item_id, start, start + len(window), similarity))
        leaks += sorted(matches, key=lambda match: -match[3])[:1]
    return leaks


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [10**6, 700])
def test_matches_brute_force_with_single_or_multiple_shards(spark, broadcast_bytes):
    generator = RandomTextGenerator()
    long_items = [generator.prose(size) for size in (5, 14, 14, 25, 40, 60)]
    items = [*long_items, "echo " * 8, "too short", "", None]
    texts = [
        f"{generator.prose(n_edits * 3)} {generator.edited(item, n_edits)} {generator.prose(n_edits * 2)}"
        for item in long_items
        for n_edits in (0, 1, 1, 2, 3, 5)
    ]
    item_words = long_items[4].split()
    texts += [
        " ".join(item_words[:20]),
        " ".join(item_words[20:]),
        " ".join(long_items * 2),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join(item.split()[offset:])
        for item in long_items
        for offset in (1, 2, 6, 12)
    ]
    docs = create_documents_df(spark, texts)
    benchmark = create_benchmark_df(spark, items)
    result = find_leaks(docs, benchmark, broadcast_bytes=broadcast_bytes)
    assert collect_by_id(result, "leaks") == [
        brute_force_leaks(text, items) for text in texts
    ]


def test_flags_reformatted_and_edited_items_but_not_clean_documents(spark):
    generator = RandomTextGenerator()
    items = [generator.prose(size) for size in range(20, 60)]
    variants = [item.upper().replace(" ", ",\n") for item in items]
    variants += [generator.edited(item, len(item.split()) // 20) for item in items]
    texts = [
        f"{generator.prose(2000)} “{passage}” {generator.prose(50)}"
        for passage in variants
    ]
    texts += [generator.prose(500) for _ in range(100)]
    flags = collect_by_id(
        find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "contaminated",
    )
    assert all(flags[:40]) and sum(flags[40:80]) >= 39 and not any(flags[80:])


def test_detects_item_with_one_word_deleted(spark):
    generator = RandomTextGenerator()
    items = [generator.prose(size) for size in range(30, 60)]
    texts = [" ".join(item.split()[:10] + item.split()[11:]) for item in items]
    result = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    spans = [[leak[:3] for leak in leaks] for leaks in collect_by_id(result, "leaks")]
    assert spans == [
        [(item_id, 0, len(text.split()))] for item_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("criteria", [MatchCriteria(), MatchCriteria(radius=0)])
def test_detects_partial_copies_regardless_of_fingerprint_distance(spark, criteria):
    generator = RandomTextGenerator()
    items = [generator.prose(40) for _ in range(50)]
    items += [generator.edited(item, 3) for item in items[:10]]
    passages = [" ".join(item.split()[:30]) for item in items] + items[:10]
    texts = [
        f"{generator.prose(15)} {passage} {generator.prose(15)}" for passage in passages
    ]
    texts += [f"{passage} {generator.prose(15)}" for passage in passages]
    result = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items), criteria
    )
    assert collect_by_id(result, "leaks") == [
        brute_force_leaks(text, items) for text in texts
    ]


def test_flags_half_of_item_standalone_or_embedded(spark):
    # The item has 40 equally weighted shingles, and its first 22 words contain 20 of them.
    generator = RandomTextGenerator()
    item = [f"word{i:02d}" for i in range(42)]
    texts = [" ".join(item[:size]) for size in (21, 22, 26)]
    texts += [
        f"{generator.prose(100)} {passage} {generator.prose(100)}" for passage in texts
    ]
    result = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, [" ".join(item)])
    )
    assert collect_by_id(result, "contaminated") == [False, True, True] * 2


def test_empty_benchmark_flags_no_documents(spark):
    result = find_leaks(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    )
    assert not any(collect_by_id(result, "contaminated"))


@pytest.mark.parametrize("radius", [0, 4, 9, 14])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((600, 64)) < rng.random((600, 1)) * 0.2
    fingerprints = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0x123456789ABCDEF0
    )
    groups = rng.integers(2, size=600)
    matches = HammingIndex(fingerprints[:300], groups[:300], radius).search(
        fingerprints, groups
    )
    within_radius = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints[:300]) <= radius
    )
    assert np.array_equal(
        matches, np.nonzero(within_radius & (groups[:, None] == groups[:300]))
    )
