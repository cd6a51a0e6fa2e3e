import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from lendlake import build_session
from lendlake.sources.releases import Draft, Release
from tests.builders import write_extract

# Force small inputs through the code paths used for large, skewed tables.
_LARGE_SCALE_CONF = {
    "spark.lendlake.broadcastBytes": "-1",
    "spark.lendlake.hotKeyRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, so use only the C1 JIT compiler, which warms up faster. Hadoop spawns a process
        # for each local file it creates, so use vfork to make that cheap and skip checksum files.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This time zone has a DST gap in the hour after midnight, which must not affect any result.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry a failed task once, since a cluster would also retry it.
    return build_session("local[*,2]", conf)


@pytest.fixture
def as_if_huge(spark):
    for name, value in _LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in _LARGE_SCALE_CONF:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def set_conf(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_names = []

    def override_conf(name: str, value: object) -> None:
        overridden_names.append(name)
        spark.conf.set(name, str(value))

    yield override_conf
    for name in overridden_names:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def extract(tmp_path_factory):
    """Return a function that writes a new extract and returns its path; see :func:`tests.builders.write_extract`."""
    return lambda **rows: write_extract(tmp_path_factory.mktemp("extract"), **rows)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def read(spark, location):
    """Return a function that reads a table from the latest release at ``location``."""
    return lambda name: Release(spark, location).read(name)


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that interrupts a job after all its writes, just before it publishes."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_before_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Draft, "publish", raise_interrupted)
            yield

    return interrupt_before_publish
