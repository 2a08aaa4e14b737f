"""Shared fixtures for Spark sessions and test data directories."""

import os
import threading
from collections import defaultdict

import pytest

from fourleaf.operators.sizing import TINY_TABLE_CONF_KEY
from fourleaf.plans.customers import features
from fourleaf.session import build_session
from fourleaf.workspace import materialize
from tests.odd_data import write_edge_case_copy


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that simulates large data by disabling auto-broadcast and shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TINY_TABLE_CONF_KEY, "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_copy(tiny_dir, tmp_path_factory.mktemp("odd"))


def _memoize_by_input(build):
    cache, locks = {}, defaultdict(threading.Lock)

    def memoized(lines, targets, *options):
        key = (*lines.inputFiles(), *targets.inputFiles(), *options)
        with locks[key]:
            if key not in cache:
                cache[key] = materialize(build(lines, targets, *options))
        return cache[key]

    return memoized


@pytest.fixture(scope="session", autouse=True)
def shared_features():
    """Build customer features once per data directory, since about thirty jobs share them."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("purchase_histories", "build_features"):
            patch.setattr(features, name, _memoize_by_input(getattr(features, name)))
        yield
