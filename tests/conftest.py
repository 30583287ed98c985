import os

import pytest
from pyspark.sql import DataFrameWriter

from tellerhouse.session import build_session, session_settings
from tests.comparison import get_physical_plan
from tests.hard_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone no job uses, to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    return build_session("tellerhouse tests", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hard_dir(data_root, tmp_path_factory) -> str:
    """Create a data directory with deliberately corrupted tables."""
    data_dir = str(tmp_path_factory.mktemp("tables"))
    write_edge_case_tables(f"{data_root}/sf0.001", data_dir)
    return data_dir


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test, since most jobs do their work on write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Asia/Tokyo")], ids=["ansi-utc", "lenient-tokyo"]
)
def any_session(spark, request):
    """Yield the session with ANSI mode on and off, each in a different time zone."""
    ansi_enabled, time_zone = request.param
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": time_zone,
        },
    ):
        yield spark
