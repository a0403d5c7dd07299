import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_id,
    create_documents_df,
    words,
)
from tillbook.llm.mixing import mix_sources, explode_copies


def compute_expected_targets(sizes, weights, total_budget, max_epochs):
    targets = {}
    while True:
        uncapped_weights = {
            source: w for source, w in weights.items() if source not in targets
        }
        budget_per_weight = (total_budget - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        allocations = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        targets |= {source: max_epochs * sizes[source] for source in over_cap}


def test_sources_meet_capped_targets_using_full_epochs_first(spark):
    generator = RandomTextGenerator()
    sources = ["B"] * 10 + ["a"] * 400 + ["b"] * 90 + ["é"] * 40 + [None] * 100
    texts = [generator.prose(generator.random.randint(1, 60)) for _ in sources]
    texts[: len(EDGE_CASE_TEXTS)] = EDGE_CASE_TEXTS
    docs = create_documents_df(spark, texts, source=sources)
    mixed_df = mix_sources(docs, (3, 1, 2), budget=1.2)
    rows = sorted(mixed_df.collect())
    assert [row.size for row in rows] == [len(words(text)) for text in texts]

    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in weights
    }
    for source, target in compute_expected_targets(
        sizes, weights, 1.2 * sum(sizes.values()), 2
    ).items():
        source_rows = [row for row in rows if row.source == source and row.size]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
        assert max(row.copies for row in source_rows) <= 2

    assert explode_copies(mixed_df).count() == sum(row.copies for row in rows)
    assert (
        sorted(mix_sources(docs.repartition(5), (3, 1, 2), budget=1.2).collect())
        == rows
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_samples_documents_in_proportion_to_quality(spark):
    quality_tier = col("doc_id") % 3
    docs = spark.range(30_000).toDF("doc_id").withColumn("source", lit("web"))
    quality = when(quality_tier == 1, 1).when(quality_tier == 2, 4)
    mixed_df = mix_sources(docs, [1], budget=0.05, quality=quality, size=lit(1))
    sampled_by_tier = dict(mixed_df.groupBy(quality_tier).sum("taken").collect())
    assert sampled_by_tier[0] == 0 and sampled_by_tier[1] + sampled_by_tier[2] == 1500
    assert 3.2 < sampled_by_tier[2] / sampled_by_tier[1] < 4.6


def test_excludes_source_without_weight_even_if_budget_is_unmet(spark):
    docs = create_documents_df(
        spark, ["a b", "c d", "e f"], source=["books", "web", None]
    )
    mixed_df = mix_sources(docs, {"books": 1, None: 5}, budget=10, max_epochs=3)
    assert collect_by_id(mixed_df, "copies", "target") == [(3, 6.0), (0, 0.0), (3, 6.0)]
