from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tillbook import cli
from tillbook.storage.table import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_passes_options_to_job_and_writes_result(spark, tiny_shop, tmp_path):
    options = [
        "--clocks",
        "2024-01-09T06:00",
        "--warn-after",
        "0.5",
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["check_freshness", "--folder", tiny_shop, *options]) == 0
    report_df = spark.read.parquet(f"{tmp_path}/out").select("as_of", "status")
    assert_rows_equal(report_df, [(datetime(2024, 1, 9, 6), "warn")])


def test_freshness_check_defaults_to_current_time(tiny_shop, tmp_path, spark):
    assert (
        cli.main(
            ["check_freshness", "--folder", tiny_shop, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    (report_row,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert abs(report_row.as_of - datetime.now()) < timedelta(days=1)


def test_repeated_runs_reuse_target(spark, tiny_shop, tmp_path, capsys):
    for _ in range(2):
        assert (
            cli.main(["run_models", "--folder", tiny_shop, "--target", str(tmp_path)])
            == 0
        )
    assert "dim_customers" in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/small_incremental").read().count() == 2


def test_exit_code_is_nonzero_for_failed_checks_and_missing_sources(
    tiny_shop, messy_shop, capsys
):
    assert cli.main(["check_report", "--folder", tiny_shop, "--strict"]) == 0
    assert cli.main(["check_report", "--folder", messy_shop, "--strict"]) == 1
    assert cli.main(["stg_items", "--catalog", "nowhere"]) == 1
    assert "Source 'items' cannot be read" in capsys.readouterr().err
