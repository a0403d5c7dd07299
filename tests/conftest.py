import os
from pathlib import Path

import pytest

from tests import tables
from tests.compare import LARGE_DATA_SETTINGS
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Checksum and _SUCCESS files would double the cost of the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("tiny"), **tables.TINY_SHOP)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("messy"), **tables.messy_shop())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "as_if_large"])
def either_plan(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
