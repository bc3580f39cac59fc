from __future__ import annotations

import os

import pytest

from forumpulse.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session, overridden
from tests.awkward_data import generate_edge_case_tables
from tests.building import SHORT_JOB_JVM_OPTIONS, write_data_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Neither UTC nor Rome, and off by half an hour: no result may depend on the session's zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("forumpulse-tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def questions(spark, monkeypatch) -> list[str]:
    """Lists the actions that run a Spark job for an answer, rather than to write rows."""
    asked, frame_type = [], type(spark.range(0))

    def watched(action):
        def run(rows):
            asked.append(action.__name__)
            return action(rows)

        return run

    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(frame_type, name, watched(getattr(frame_type, name)))
    return asked


@pytest.fixture
def nothing_is_small(spark):
    """Makes every operator take the path meant for tables too large to broadcast, with many hot keys."""
    settings = {
        BROADCAST_BYTES.key: "-1",
        HOT_KEY_ROWS.key: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield
