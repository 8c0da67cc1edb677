from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rimecast.session import STARTUP_OPTIONS, apply_defaults
from rimecast.sources.tables import SCHEMAS
from tests.awkward import make_edge_case_rows
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with one task retry and a time zone far from UTC whose DST must not affect results."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_defaults(session)


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark SQL options for one test and restore them afterwards."""
    original_values = {}

    def override_option(option: str, value: str) -> None:
        original_values.setdefault(option, spark.conf.get(option))
        spark.conf.set(option, value)

    yield override_option
    for option, value in original_values.items():
        spark.conf.set(option, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    sample_dir = data_root / "sf0.001"
    edge_case_rows = make_edge_case_rows()
    tables = {
        name: pa.concat_tables(
            [
                pq.read_table(sample_dir / f"{name}.parquet"),
                make_arrow_table(name, edge_case_rows[name]),
            ]
        )
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)
