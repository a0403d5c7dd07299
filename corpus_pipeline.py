"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last return their input columns. Extra
columns pass through regardless of name, duplicate rows are kept or dropped together, and empty
input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.documents import WORD_PATTERN, unpack_rows
from tillbook.llm.jobs import MIX_CONFIG, read_table
from tillbook.llm.lines import drop_frequent_lines
from tillbook.llm.mixing import mix_sources, prose_ratio, explode_copies
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.quality import fit_quality_model, evaluate_quality
from tillbook.llm.steps import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those rejected by the quality rules or random forest."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_passthrough_columns(
        evaluate_quality(_pack_passthrough_columns(docs), model).filter("kept")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents, then drop documents with no words left."""
    cleaned_df = drop_frequent_lines(_pack_passthrough_columns(docs), min_documents=10)
    cleaned_df = cleaned_df.filter(col("text").rlike(WORD_PATTERN))
    return _unpack_passthrough_columns(cleaned_df).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Documents without words are all kept."""
    clustered_df = group_near_duplicates(
        _pack_passthrough_columns(docs), shingle_words=5, similarity=0.8
    )
    return _unpack_passthrough_columns(clustered_df.filter("is_first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    scanned_df = find_leaks(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(scanned_df.filter(~col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words, returning one row per copy, numbered by ``epoch``."""
    sampled_df = explode_copies(
        mix_sources(
            _pack_passthrough_columns(docs), quality=prose_ratio(), **MIX_CONFIG
        )
    )
    return _unpack_passthrough_columns(sampled_df, epoch=col("epoch"))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack the rest in a struct so outputs cannot overwrite them."""
    passthrough = struct("*").withField("text", lit("")).alias("row")
    return docs.select("doc_id", "text", "source", passthrough)


def _unpack_passthrough_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    return unpack_rows(df, text=col("text"), **extra_columns)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output as Parquet until the next finishes."""

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
