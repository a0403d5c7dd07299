"""Jobs that run the operators with production parameters on the tables in a folder.

The folder contains ``documents.parquet``, plus ``labels.parquet`` and ``benchmark.parquet`` for the
jobs that need them. Each job returns results for every document, with digests instead of full text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.documents import WORD_PATTERN
from tillbook.llm.language_model import score_documents
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.lines import drop_frequent_lines
from tillbook.llm.mixing import mix_sources, prose_ratio
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.quality import fit_quality_model, evaluate_quality
from tillbook.llm.secrets import BASE_RULES, scan_secrets
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.tokens import count_tokens

# Weights cycle through 3, 1, 2 in source order, and each source is capped at two epochs.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; report counts and a digest of the rest."""
    cleaned_df = drop_frequent_lines(read_table(spark, folder), min_documents=10)
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a leave-one-out trigram model; low-quality text has high perplexity."""
    scored_df = score_documents(read_table(spark, folder), order=3)
    return scored_df.select("doc_id", "n_words", "log_score", "perplexity")


def secret_scan(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Count each document's secrets by base kind, and list all findings as ``kind:start:end``."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, folder), ledger).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources to a budget of 1.5 times the corpus size and report the words sampled."""
    mixed_df = mix_sources(
        read_table(spark, folder), quality=prose_ratio(), **MIX_CONFIG
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license, if any, from its license text or notice."""
    scanned_df = scan_licenses(read_table(spark, folder))
    return scanned_df.select("doc_id", "license", "similarity", "licenses")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the best-matching item."""
    leaks_df = find_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    similarities = col("leaks.similarity")
    best_idx = array_position(similarities, array_max(similarities)) - 1
    best_match = get("leaks", best_idx.cast("int"))
    return leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("best_item"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate quality with the fixed rules and an isolation forest calibrated on the labels."""
    docs = read_table(spark, folder)
    evaluated_df = evaluate_quality(
        docs, fit_quality_model(docs, read_table(spark, folder, "labels"))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's tokens and flag those that exceed the context ``limit``.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts_df = count_tokens(read_table(spark, folder), tokenizer_file)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier; report counts and a digest of the rest."""
    cleaned_df = remove_repeated_passages(read_table(spark, folder), min_words=20)
    kept_words = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    kept_sha256 = sha2(kept_words, 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    grouped_df = group_near_duplicates(
        read_table(spark, folder), shingle_words=3, similarity=0.9
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "n_links")
