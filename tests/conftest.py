import os

import pytest

from ordermill.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd feed folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base / "warehouse"),
        "spark.driver.memory": "8g",
    }
    # Tests own their checkpoint folder; a cluster names a shared one.
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        conf["spark.checkpoint.dir"] = str(base / "checkpoints")
    session = build_session("ordermill-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def fresh_store(spark, tmp_path):
    """Point the table store at an empty folder for one test."""
    old_tables = spark.conf.get("ordermill.tables.dir", None)
    spark.conf.set("ordermill.tables.dir", str(tmp_path / "tables"))
    yield tmp_path
    if old_tables is None:
        spark.conf.unset("ordermill.tables.dir")
    else:
        spark.conf.set("ordermill.tables.dir", old_tables)
