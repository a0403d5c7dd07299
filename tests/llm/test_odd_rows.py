"""Test all operators and stages on nulls, duplicates, column name collisions and empty input."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, RandomTextGenerator, create_documents_df
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.language_model import score_documents
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.lines import drop_frequent_lines
from tillbook.llm.mixing import mix_sources, prose_ratio
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.quality import fit_quality_model, evaluate_quality
from tillbook.llm.secrets import scan_secrets
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.tokens import count_tokens

INTERNAL_COLUMN_NAMES = [
    "row",
    "id",
    "digest",
    "key",
    "hash",
    "result",
    "first",
    "quality",
    "a.b",
]
OUTPUT_COLUMN_NAMES = [
    "N_Words",
    "n_lines",
    "kept",
    "size",
    "blob",
    "is_first",
    "contaminated",
    "epoch",
]

OPERATORS = {
    "lines": drop_frequent_lines,
    "language_model": lambda docs: score_documents(docs, order=2),
    "secrets": scan_secrets,
    "mixing": lambda docs: mix_sources(docs, [2, 1], quality=prose_ratio()),
    "licenses": scan_licenses,
    "decontamination": lambda docs: find_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "quality": lambda docs: evaluate_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", col("doc_id") % 2))
    ),
    "tokens": lambda docs: count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ),
    "substrings": remove_repeated_passages,
    "near_duplicates": group_near_duplicates,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    text_a = RandomTextGenerator().prose(80)
    text_b = RandomTextGenerator(seed=1).prose(80)
    texts = [*EDGE_CASE_TEXTS, text_a, text_a, text_b, text_a, text_b, None]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, None]
    sources = pa.array([None if text == text_a else "web" for text in texts])
    docs = create_documents_df(
        spark, texts, ids, source=sources, n_chars=pa.nulls(len(texts), pa.int64())
    )
    return docs.select(
        "*",
        *(
            lit("given").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = result.collect()
    assert result.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd_docs.collect()
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {
        "given"
    }
    first, duplicate = (row for row in rows if row.doc_id == 50 and row.source is None)
    assert first == duplicate


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, name):
    assert OPERATORS[name](odd_docs.filter(col("doc_id") < 0)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_passthrough_columns(spark, sample_data, odd_docs, name, stage):
    result = stage(spark, odd_docs, str(sample_data / "sf0.001"))
    assert sorted(result.columns) == sorted(odd_docs.columns)
    passthrough_columns = [
        column
        for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        if column != "epoch"
    ]
    assert {
        row[column] for row in result.collect() for column in passthrough_columns
    } == {"given"}
