"""Shared Spark session and table folders for the tests.

``TEST_DATA_DIR`` names the folder that holds the stored table sets
``sf0.001``, ``sf0.01`` and ``sf0.1``; tests that read stored tables are
skipped when it is not set.
"""

from __future__ import annotations

import os

import pytest

from airwave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", app_name="airwave-tests", shuffle_partitions=4, conf={
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def table_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no stored tables at {folder}")
    return folder


@pytest.fixture(scope="session")
def small_tables() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return table_folder("sf0.001")
