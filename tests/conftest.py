"""Shared test fixtures, including the Spark session and datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.errors import StreamingQueryException

from logfold.session import build_session
from logfold.settings import (
    BROADCAST_BYTES,
    CACHE_BYTES,
    HOT_KEY_ROWS,
    SMALL_GRAPH_EDGES,
)
from logfold.sources import workspace
from logfold.sources.folders import Folder
from tests.messy_data import write_messy_dataset

# Use few examples, since each one runs a Spark job over many generated rows.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual time zone and locale, which must not affect results."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logfold tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Path:
    """Write a small dataset consisting mostly of edge-case records."""
    return write_messy_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a session setting until the test ends."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data plans: slice hot keys and disable table broadcasts and log caching."""
    configure(HOT_KEY_ROWS.name, 2)
    configure(BROADCAST_BYTES.name, 0)
    configure(CACHE_BYTES.name, 0)
    configure(SMALL_GRAPH_EDGES.name, 20)


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test once with the small-data plans and once with the large-data plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Provide a runner that crashes a job after each write and restarts it until it completes."""
    original_publish = Folder.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("planned crash")

    def run_with_crashes(job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish", publish_and_crash)
            for crash_count in range(20):
                try:
                    job()
                except (OSError, StreamingQueryException) as error:
                    if "planned crash" not in str(error):
                        raise
                else:
                    assert crash_count, "The job wrote nothing"
                    return
        pytest.fail("The job kept writing")

    return run_with_crashes


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch) -> Path:
    """Redirect the shared folder to a per-test directory so leftover files can be inspected."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


@pytest.fixture
def places(tmp_path):
    """Provide a function that maps names to unused temporary paths."""
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture(params=["sf0.001", "sf0.01"])
def sample(request, datasets) -> Path:
    """Parametrize a test over the two smaller sample datasets."""
    return datasets / request.param
