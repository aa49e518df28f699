from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from flatbed.session import RECOMMENDED_SETTINGS
from tests.support.archives import write_archive, write_edge_case_archive
from tests.support.model import ReferenceModel, get_reference_model

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Spark jobs and the first use of the Unicode tables exceed Hypothesis's default time limits.
settings.register_profile(
    "spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to catch time-zone-dependent results.

    It starts in an empty directory so that workers can't import the library from the checkout.
    The JVM uses only the C1 JIT compiler, which is faster for the many short jobs that tests run.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("spark-warehouse"))
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory, small_archive) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"), small_archive)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory, small_archive) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), small_archive)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def model(data_dir) -> ReferenceModel:
    return get_reference_model(data_dir)
