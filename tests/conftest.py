from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import (
    physical_plan,
    start_session,
    with_string_ids,
    without_broadcasts,
)
from tests.warehouses import SMALL_TABLES, make_edge_case_tables, write_warehouse
from wardline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def small(spark: SparkSession, small_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, small_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    with without_broadcasts(spark):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def text_ids_dir(small: Warehouse, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the small warehouse with string ids (e.g. MRN-1) and return its path."""
    output_dir = tmp_path_factory.mktemp("text_ids")
    for name in {*SMALL_TABLES, "site_config"}:
        df = small.table(name)
        if "patient_num" in df.columns:
            df = with_string_ids(
                df, "patient_ide" if name == "crosswalk" else "patient_num"
            )
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)
