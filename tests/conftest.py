"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from placewise.models.recipes import DEFAULT_BOOSTING
from placewise.operators.skew import HOT_KEY_ROWS_SETTING
from placewise.runtime import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_above(configure):
    """Return a function that sets the row count above which a key is hot during the test."""
    return lambda threshold: configure(HOT_KEY_ROWS_SETTING, threshold)


@pytest.fixture(params=["ordinary", "hot"])
def either_way(request, hot_above):
    """Run the test once with no hot keys and once with every key treated as hot."""
    if request.param == "hot":
        hot_above(0)


@pytest.fixture
def few_trees(monkeypatch):
    """Limit the default boosting model to ten trees during the test."""
    monkeypatch.setitem(DEFAULT_BOOSTING.params, "n_estimators", 10)
