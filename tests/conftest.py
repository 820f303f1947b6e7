"""Shared fixtures: the Spark session, sample extracts and generated edge-case extracts."""

from __future__ import annotations

import os
import shutil

import pytest

from tests import tiny_shop
from tests.awkward import write_edge_case_extracts, write_extracts
from tillhouse.session import build_session
from tillhouse.sources.extracts import import_extracts
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The tests write many small files, so skip the per-file checksums for speed.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tiny_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("tiny"), tiny_shop.TABLES)


@pytest.fixture(scope="session")
def imported_tiny_shop(spark, tiny_extracts, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("imported"))
    import_extracts(Lake.under(spark, root), tiny_extracts)
    return root


@pytest.fixture
def tiny_lake(spark, imported_tiny_shop, tmp_path) -> Lake:
    """Return an isolated lake with the tiny shop dataset loaded into bronze and staging."""
    return Lake.under(
        spark, str(shutil.copytree(imported_tiny_shop, tmp_path / "tiny_lake"))
    )


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
