"""Shared Spark session and data directory fixtures."""

import os
from contextlib import contextmanager

import pytest

from tallymap.datasets import BLOCK_BYTES_CONFIG_KEY
from tallymap.operators.joins import BROADCAST_SETTING
from tallymap.session import local_session
from tallymap.sinks.versions import Versions
from tests import samples

pytest.register_assert_rewrite("tests.expectations")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # Above this limit Spark evicts skipped stages first, even those that a test is about to measure.
        "spark.ui.retainedStages": "100000",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log -XX:TieredStopAtLevel=1",
    }
    session = local_session(8, settings=settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that forces tiny inputs through the code paths meant for large data.

    Broadcast joins and partition coalescing are disabled, and files of a few hundred bytes are split.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set(BLOCK_BYTES_CONFIG_KEY, "256")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the directory of standard tables with extra nulls and duplicates, or skip if it is missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("The test data has no folder odd.")
    return path


@pytest.fixture(scope="session")
def awkward_tables():
    return samples.generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return samples.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the standard, dirty and edge-case data directories."""
    return request.getfixturevalue(request.param)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stopping_before_commit(monkeypatch):
    """Return a context manager that injects and expects a crash before the ``nth`` commit to the directory ``name``."""

    @contextmanager
    def crash_before_commit(name, nth=1):
        original_commit = Versions.commit
        commit_attempts = []

        def failing_commit(self, draft, **metadata):
            if self.root.endswith(f"/{name}"):
                commit_attempts.append(draft)
                if len(commit_attempts) == nth:
                    raise SimulatedCrash("stopped on purpose")
            original_commit(self, draft, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Versions, "commit", failing_commit)
            yield

    return crash_before_commit
