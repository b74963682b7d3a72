"""Shared test fixtures: a Spark session and the sample, edge-case and empty marketplaces."""

import os
from pathlib import Path

import pytest

from basketry.session import build_session
from tests.odd_market import generate_edge_case_tables
from tests.support import Market, make_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Daylight saving time exposes results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The tests run many small jobs, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data, tmp_path_factory):
    """Return a realistic marketplace dataset that is large enough to train the models."""
    return Market(str(test_data / "sf0.01"), str(tmp_path_factory.mktemp("sample")))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return make_market(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return make_market(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "odd"])
def market(request):
    return request.getfixturevalue(request.param)
