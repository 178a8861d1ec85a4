from __future__ import annotations

import os

import pytest

from nearwise.plans.sizing import BLOCK_BYTES, BROADCAST_BYTES, BUCKET_ROWS
from nearwise.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("nearwise-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    overridden_keys = set()

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
            overridden_keys.add(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def small_blocks(configure):
    """Use 128-row blocks and 16-row buckets so that a few hundred rows trigger skew handling."""
    configure({BLOCK_BYTES: 128 * 256, BUCKET_ROWS: 16})


@pytest.fixture
def no_broadcasts(configure):
    configure({BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
