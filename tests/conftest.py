import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests import odd_tables
from tests.support import append_table_file, get_physical_plan
from tickertalk.operators import ordering, tag_sets
from tickertalk.session import build_session
from tickertalk.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with daylight saving, to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.build(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a directory of tables that are empty except for the lookup lists that jobs require."""
    data_dir = tmp_path_factory.mktemp("empty")
    lookup_rows = [
        {"list_name": name, "line_no": 1, "line": ""}
        for name in ("positive", "negative", "rise_days", "fall_days")
    ]
    for name in SCHEMAS:
        append_table_file(data_dir, name, lookup_rows if name == "lookup_lines" else [])
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fragmented(configure, monkeypatch):
    """Exercise large-data code paths on small inputs: many partitions and blocks, long tag sets, no broadcasts."""
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 16)
    monkeypatch.setattr(tag_sets, "SHORT_SET", 3)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate DataFrame that a query checkpoints or writes."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: DataFrameWriter(record_plan(df)))
    )
    return plans
