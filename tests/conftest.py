import os
from pathlib import Path

import pytest

from forecourt.operators.joins import BROADCAST_LIMIT_SETTING
from forecourt.operators.partitions import SINGLE_TASK_LIMIT_SETTING
from forecourt.session import build_session
from forecourt.sources.tables import TABLE_SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # As on a cluster, Python workers must not find the package in their working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths: many range partitions, salted joins, no broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_SETTING: "0",
            SINGLE_TASK_LIMIT_SETTING: "0",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with default settings and with the large-table code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
