"""Unified access to the input tables, regardless of their data source."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardline.errors import InputError
from wardline.functions.calendar import Calendar
from wardline.functions.frames import run_concurrently
from wardline.functions.joins import find_hot_keys
from wardline.schemas import INPUT_TABLES
from wardline.settings import SiteSettings
from wardline.sources.readers import conform_to_schema, read_table
from wardline.storage.scratch import materialize_if_size_unknown

# Mapping tables of unknown size are materialized once so that joins have size statistics for them.
_MAPPING_TABLES = ("code_map", "med_map", "lab_map")


class Warehouse:
    """A site's input tables, exposed as attributes such as `warehouse.facts` or `warehouse.stays`.

    Each table is loaded lazily and validated against its declared schema on first access, so a
    job only requires the tables it reads.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, input_dir: str, file_format: str = "parquet"
    ) -> Warehouse:
        """Create a warehouse from files or directories at `<input_dir>/<table>.<format>`."""

        def open_table(name: str) -> DataFrame:
            path = f"{input_dir}/{name}.{file_format}"
            return read_table(spark, path, INPUT_TABLES[name], file_format)

        return cls(spark, open_table)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None = None, **table_names: str
    ) -> Warehouse:
        """Create a warehouse from catalog tables or views, in `database` if given.

        `table_names` maps input names to catalog names where they differ.
        """
        unknown = sorted(table_names.keys() - INPUT_TABLES.keys())
        if unknown:
            raise InputError(f"there is no input called {', '.join(unknown)}")

        def open_table(name: str) -> DataFrame:
            full_name = ".".join(filter(None, [database, table_names.get(name, name)]))
            return conform_to_schema(spark.table(full_name), INPUT_TABLES[name])

        return cls(spark, open_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Create a warehouse from DataFrames, such as those returned by `spark.read.jdbc`."""

        def raise_missing_table(name: str) -> DataFrame:
            raise InputError(f"the warehouse was given no {name} table")

        return cls(spark, raise_missing_table).with_tables(**tables)

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a new warehouse with the given tables overridden."""
        overrides = {
            name: conform_to_schema(df, INPUT_TABLES[name])
            for name, df in tables.items()
        }
        return Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def require(self, *inputs: str) -> None:
        """Load the given inputs concurrently so that a job fails fast if any is invalid."""
        loaded = self._opened.keys() | vars(self).keys()
        pending = [name for name in dict.fromkeys(inputs) if name not in loaded]
        run_concurrently(self.spark, partial(getattr, self), pending)

    def table(self, name: str) -> DataFrame:
        """Return an input table by name, loading it on first access."""
        if name not in self._opened:
            df = self._open_table(name)
            self._opened[name] = (
                materialize_if_size_unknown(df) if name in _MAPPING_TABLES else df
            )
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def id_type(self) -> str:
        """The data type of the site's patient IDs, from the first available patient table."""
        for name in ("cohort", "patients", "facts"):
            with suppress(AnalysisException, InputError):
                return dict(self.table(name).dtypes)["patient_num"]
        return INPUT_TABLES["cohort"].columns["patient_num"]

    @cached_property
    def busy_patients(self) -> list[int]:
        """The hot keys in `facts`, computed once by `find_hot_keys` from `patient_num` alone."""
        return find_hot_keys(self.facts, ["patient_num"])

    @cached_property
    def site(self) -> SiteSettings:
        """The settings in `site_config`."""
        return SiteSettings.from_table(self.site_config)

    @cached_property
    def calendar(self) -> Calendar:
        """The study calendar in `date_list`."""
        return Calendar.from_table(self.date_list)
