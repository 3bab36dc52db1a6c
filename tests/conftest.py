import os
from pathlib import Path

import pytest

from recoup.runtime import build_session
from tests.samples import write_dirty_copy

# Tests run many small, distinct query plans, so the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast joins disabled, to mimic large tables, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not (directory := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(directory)


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """Return the path of the optional edge-case dataset with nulls, duplicate rows and duplicate keys."""
    if not (data_dir / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no odd tables")
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def tables_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tables_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tables_dir, output_dir)
    return str(output_dir)
