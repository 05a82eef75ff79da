"""Shared fixtures for the Spark session and test data exports."""

import os

import pytest

from forecourt.session import build_session, setting
from forecourt.sources.lake import Lake
from forecourt.sources.scratch import clear_scratch
from forecourt.sources.warehouse import Warehouse
from tests.support.exports import (
    EXPORT_KINDS,
    generate_edge_case_tables,
    export_of_kind,
    write_export,
)
from tests.support.plans import DISABLE_BROADCAST_CONF


def get_export_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def sample_export():
    return get_export_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export():
    return get_export_path("sf0.01")


@pytest.fixture(scope="session")
def large_export():
    return get_export_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_plans(spark):
    with setting(spark, *DISABLE_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plans(request):
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


@pytest.fixture(params=EXPORT_KINDS)
def export(request):
    with export_of_kind(request) as folder:
        yield folder


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
