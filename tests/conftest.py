"""Shared fixtures for the local Spark session and test data directories."""

import logging
import os
from functools import cache
from pathlib import Path

import pytest

from tallyforge.plans.catalog import get_named_queries
from tallyforge.runtime import get_session, materialize
from tallyforge.sources.schemas import TABLES
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import write_tables


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def tiny_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(scope="session")
def awkward_result(spark, awkward_dir):
    """Return a function that runs a named query on the edge-case tables, cached across tests."""
    return cache(
        lambda name: materialize(get_named_queries()[name](spark, awkward_dir))
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and unset the keys on teardown."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def reported(caplog):
    """Capture job log output at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tallyforge")
    return caplog
