import duckdb
import pytest

from tests.compare import assert_rows_equal
from tillbook.llm import jobs
from tillbook.statements import read_job_statement


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.substring_dedup, jobs.jaccard_join]
)
def test_job_matches_reference_sql(spark, sample_data, job):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(read_job_statement(job))
        result = job(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_model_scores,
        jobs.secret_scan,
        jobs.source_mix,
        jobs.license_scan,
        jobs.quality_verdicts,
        jobs.token_counts,
    ],
)
def test_job_returns_one_row_per_document(spark, sample_data, job):
    data_dir = str(sample_data / "sf0.001")
    actual_ids = [(row.doc_id,) for row in job(spark, data_dir).collect()]
    assert_rows_equal(actual_ids, jobs.read_table(spark, data_dir).select("doc_id"))


def test_flags_all_documents_with_verbatim_benchmark_items(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    items = [
        row.text for row in jobs.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, data_dir).collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    contaminated_df = jobs.benchmark_leaks(spark, data_dir).filter("contaminated")
    flagged_ids = {row.doc_id for row in contaminated_df.collect()}
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(verbatim_ids)
