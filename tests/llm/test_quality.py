from collections import Counter

from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_id,
    create_documents_df,
    ngrams,
    words,
)
from tillbook.llm.jobs import read_table
from tillbook.llm.quality import fit_quality_model, evaluate_quality

COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force_and_only_rules_apply_without_labels(spark):
    generator = RandomTextGenerator(vocabulary=7)
    texts = [
        generator.prose(n).replace("a", "#").replace(" ", "\n", 9)
        for n in range(40, 240, 2)
    ]
    repeated_prefix = "a b c d e " * 5
    texts += [
        repeated_prefix + RandomTextGenerator().prose(25),
        repeated_prefix + "a " + RandomTextGenerator().prose(25),
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(spark, texts)
    model = fit_quality_model(
        docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")
    )
    expected = [(*row, not row[-1]) for row in map(brute_force, texts)]
    assert collect_by_id(evaluate_quality(docs, model), *COLUMNS, "kept") == expected


def test_random_forest_classifies_held_out_documents(spark, sample_data):
    docs, labels = (
        read_table(spark, sample_data / "sf0.1", table)
        for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    model = fit_quality_model(docs, labels.filter(~is_held_out), max_training_rows=1000)
    predictions_df = evaluate_quality(
        docs.join(labels.filter(is_held_out), "doc_id"), model
    )
    keep_rate = avg(col("kept").cast("int"))
    keep_rate_by_label = dict(
        predictions_df.filter(~col("base_failed"))
        .groupBy("quality")
        .agg(keep_rate)
        .collect()
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.02
