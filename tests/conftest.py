import contextlib
import os

import pytest

from jobloom.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start Spark outside the repository so that workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes tables, given as lists of dicts, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(autouse=True)
def retries_without_pause(monkeypatch):
    for module in ("operators.tasks", "operators.prompting", "plans.catalog.indexing"):
        monkeypatch.setattr(f"jobloom.{module}.FIRST_PAUSE_SECONDS", 0)


@pytest.fixture
def many_partitions(spark):
    """Prevent adaptive query execution from coalescing a test's small shuffle partitions into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_fits(spark, monkeypatch, many_partitions):
    """Lower all size thresholds so that small inputs use the query plans intended for large data."""
    monkeypatch.setattr("jobloom.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("jobloom.operators.joins.ROWS_PER_SALT", 50)
    monkeypatch.setattr("jobloom.operators.neighbours.BROADCAST_QUERIES", 0)
    monkeypatch.setattr("jobloom.operators.tiles.MIN_TILE_EDGE", 40)
    monkeypatch.setattr("jobloom.operators.tiles.MAX_TILE_EDGE", 150)
    monkeypatch.setattr("jobloom.operators.tiles.COPIES_IN_PLACE", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
