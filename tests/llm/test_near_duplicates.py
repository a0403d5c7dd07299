from itertools import combinations

import numpy as np
import pyarrow as pa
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
from tillbook.llm.arrays import to_binary_array
from tillbook.llm.metric_join import _split_region_locally
from tillbook.llm.near_duplicates import group_near_duplicates


def brute_force_clusters(texts, n, threshold_pct):
    tokenized = [words(ascii_lower(text)) for text in texts]
    shingles = [set(ngrams(tokens, min(n, len(tokens)))) for tokens in tokenized]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, shingles), components, degrees))


def generate_near_duplicates():
    """Generate variants of two texts with a shared prefix, a sliding-window chain, and edge cases."""
    generator = RandomTextGenerator()
    prefix = generator.prose(100)
    originals = [f"{prefix} {generator.prose(size)}" for size in (20, 45)]
    texts = [
        generator.edited(original, i % 4) for original in originals for i in range(50)
    ]
    chain_words = generator.prose(500).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 400, 4)]
    texts += [generator.prose(30) for _ in range(10)] + EDGE_CASE_TEXTS * 2
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "n, percent, capacity", [(3, 90, 10**6), (3, 90, 12_000), (5, 80, 40_000)]
)
def test_matches_brute_force_regardless_of_region_split_depth(
    spark, n, percent, capacity
):
    texts = generate_near_duplicates()
    result = group_near_duplicates(
        create_documents_df(spark, texts), n, percent / 100, capacity
    )
    assert collect_by_id(
        result, "n_shingles", "component_id", "n_links"
    ) == brute_force_clusters(texts, n, percent)


def test_pivot_partitioning_compares_each_chain_edge_exactly_once():
    nodes = np.arange(600)
    elements = to_binary_array(
        (nodes[:, None] + np.arange(100)).ravel(), 100 * np.arange(601)
    )
    columns = {
        "region": 0 * nodes,
        "sides": 0 * nodes,
        "node": nodes,
        "weight": nodes**0,
    }
    candidate_pairs = [
        (left["node"], right["node"])
        for region in _split_region_locally(
            pa.table(columns | {"elements": elements}), radius=0.1
        )
        for left, right in combinations(region.sort_by("node").to_pylist(), 2)
        if left["sides"] & right["sides"] == 0
    ]
    edges = {
        (low, high) for low, high in combinations(range(600), 2) if high - low <= 5
    }
    assert (
        edges <= set(candidate_pairs)
        and len(candidate_pairs) == len(set(candidate_pairs)) < 600 * 599 / 4
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = RandomTextGenerator().prose(24).split()
    texts = [
        " ".join(part)
        for part in (tokens[:12], tokens[:11], tokens[12:23], tokens[12:22])
    ]
    result = group_near_duplicates(
        create_documents_df(spark, texts, ids=[-5, 2**40, 2**41, 2**42]), 3, 0.9
    )
    expected = [(-5, True), (-5, False), (2**41, True), (2**42, True)]
    assert collect_by_id(result, "component_id", "is_first") == expected
