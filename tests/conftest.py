import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from chronodim import Store
from chronodim.operators.hot_keys import HOT_ROWS_SETTING
from chronodim.session import build_session, settings
from tests.rough_data import DirtyDataGenerator, write_warehouse
from tests.support import get_physical_plan


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes accidental conversions to timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            # On small inputs, code generation takes longer than running the query.
            "spark.sql.codegen.wholeStage": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("rough"), DirtyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def small_slices(spark):
    """Treat keys with more than 30 rows as hot so that small inputs exercise skew handling."""
    with settings(spark, {HOT_ROWS_SETTING: "30"}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.fixture
def opened_folders(monkeypatch) -> list[str]:
    """Record every table directory passed to the Parquet reader."""
    read_paths = []
    original_read = DataFrameReader.parquet

    def spy_read(reader, *paths, **options):
        read_paths.extend(paths)
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    return read_paths
