"""Test that every job with a reference SQL statement returns exactly the same columns and rows."""

import inspect
import re
from functools import partial

import pytest

from tests.compare import LARGE_DATA_SETTINGS, assert_matches_sql, get_physical_plan
from tillbook.cli import discover_jobs
from tillbook.session import run_concurrently
from tillbook.statements import read_job_statement


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if read_job_statement(job)]
)
def test_job_matches_sql_on_sample_messy_and_empty_data(
    job, spark, sample_data, messy_shop, empty_shop
):
    # Load all batches at once here. The crash recovery and late data tests load them one at a time.
    options = (
        {"at_once": True} if "at_once" in inspect.signature(job).parameters else {}
    )

    def check_job(source_dir, settings: dict) -> None:
        # The cases run concurrently, so each needs its own session to isolate views and settings.
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        try:
            result = job(session, str(source_dir), **options)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
            )
            assert_matches_sql(result, read_job_statement(job), source_dir)
        except Exception as error:
            error.add_note(
                f"On the tables in {source_dir}, with the settings {settings}"
            )
            raise

    run_concurrently(
        spark,
        partial(check_job, sample_data / "sf0.01", {}),
        partial(check_job, messy_shop, {}),
        partial(check_job, messy_shop, LARGE_DATA_SETTINGS),
        partial(check_job, empty_shop, {}),
    )
