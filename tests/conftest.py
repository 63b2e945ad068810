from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook import build_session
from daybook.operators import joins
from daybook.sinks.output import Output
from tests.odd_rows import generate_edge_case_tables
from tests.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Dderby.system.home={spark_dir}",
        # Without Hadoop's native library, every local file write spawns a chmod process.
        *(
            ["-Djdk.lang.Process.launchMechanism=vfork"]
            if sys.platform == "linux"
            else []
        ),
    ]
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("daybook tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables, three files per table, and return their directory."""
    tables = Warehouse(tmp_path_factory.mktemp("odd"))
    for table, rows in generate_edge_case_tables(seed=1).items():
        for part in range(3):
            tables.add(table, *rows[part::3])
    return tables.path


@pytest.fixture
def warehouse(tmp_path: Path) -> Warehouse:
    return Warehouse(tmp_path / "tables")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-table code paths: no broadcast joins, no inline ID lists, salted keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "MAX_INLINE_IDS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
