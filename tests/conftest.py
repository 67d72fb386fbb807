from __future__ import annotations

import os

import pytest

from tests.sessions import start_spark
from wedgework.plans.joins import BROADCAST_ROWS_CONF, SHARD_ROWS_CONF


@pytest.fixture(scope="session")
def spark():
    session = start_spark()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Return a session that forces salting on tiny inputs: broadcasts are disabled and most keys count as hot."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SHARD_ROWS_CONF, "4")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session where a few thousand rows exceed the broadcast threshold but no key counts as hot."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_CONF, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "salting_spark"])
def either_spark(request):
    """Run a test with both the small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def path(tmp_path):
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "state")
