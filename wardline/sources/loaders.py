"""Load a site's CSV files into typed, persistent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from wardline.errors import StorageError
from wardline.functions.columns import month_of
from wardline.functions.frames import run_concurrently, union_all
from wardline.schemas import FACTS, INPUT_TABLES, MONTH_COLUMN, InputTable
from wardline.settings import SiteSettings
from wardline.sources.readers import read_table, require_non_null
from wardline.sources.warehouse import Warehouse
from wardline.storage import files
from wardline.storage.tables import StoredTable

SITE_TABLES = ("site_config", "code_map", "med_map", "lab_map")


def read_csv_strict(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read CSV files, failing the job on malformed records or nulls in non-nullable columns."""
    return require_non_null(read_table(spark, path, table, "csv"), table)


def load_site_mapping(
    spark: SparkSession, source_dir: str, store_dir: str
) -> Warehouse:
    """Load `site_config.csv` and the three mapping files, and return the stored tables.

    The settings and all headers are validated first. Each table is then replaced atomically, or
    skipped if its source files have not changed since the last load.
    """
    paths = {name: f"{source_dir}/{name}.csv" for name in SITE_TABLES}
    source_tables = run_concurrently(
        spark,
        lambda name: read_csv_strict(spark, paths[name], INPUT_TABLES[name]),
        paths,
    )
    SiteSettings.from_table(source_tables["site_config"])

    def store_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{store_dir}/{name}")
        table.replace(source_tables[name], label=files.fingerprint(spark, paths[name]))
        return table.read()

    stored_tables = run_concurrently(spark, store_table, paths)
    return Warehouse.from_frames(spark, **stored_tables)


def list_mappings(warehouse: Warehouse) -> DataFrame:
    """Union a site's three mapping tables so that the loaded rows can be reviewed."""
    mappings = [
        warehouse.code_map.selectExpr(
            "'code' AS map_name", "code AS standard_code", "local_code"
        ),
        warehouse.med_map.selectExpr(
            "'med' AS map_name",
            "med_class AS standard_code",
            "local_med_code AS local_code",
            "code_type",
        ),
        warehouse.lab_map.selectExpr(
            "'lab' AS map_name",
            "loinc AS standard_code",
            "local_lab_code AS local_code",
            "scale_factor",
            "lab_units",
            "lab_name",
        ),
    ]
    return union_all(mappings).select(lit(warehouse.site.siteid).alias("siteid"), "*")


def load_fact_files(spark: SparkSession, source_path: str, store_dir: str) -> DataFrame:
    """Load a full CSV export of the facts into a table partitioned by month, and return it.

    Keeps only the four columns needed for extraction. The load overwrites the whole table and is
    skipped if the source files have not changed. Notes contain line breaks, so the files are not
    splittable: large exports should be supplied as many files.
    """
    facts = read_csv_strict(spark, source_path, FACTS).select(FACTS.required)
    table = StoredTable(spark, f"{store_dir}/{FACTS.name}", partition_by=MONTH_COLUMN)
    table.replace(
        facts.withColumn(MONTH_COLUMN, month_of("start_date")),
        files.fingerprint(spark, source_path),
    )
    return table.read()


def with_loaded_tables(warehouse: Warehouse, store_dir: str) -> Warehouse:
    """Return a warehouse in which the tables loaded into `store_dir` override the originals."""
    table_names = INPUT_TABLES.keys() & files.list_names(warehouse.spark, store_dir)
    if not table_names:
        raise StorageError(f"no input table has been loaded into {store_dir}")
    stored_tables = {
        name: StoredTable(warehouse.spark, f"{store_dir}/{name}").read()
        for name in table_names
    }
    return warehouse.with_tables(**stored_tables)


def compute_fact_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly counts and sums for reconciliation against the source system."""
    return facts.groupBy(month_of("start_date").alias(MONTH_COLUMN)).agg(
        count("*").alias("n_facts"),
        count_distinct("patient_num").alias("n_patients"),
        count_distinct("concept_cd").alias("n_concepts"),
        count("nval_num").alias("n_values"),
        zeroifnull(F.sum("nval_num")).cast("decimal(38,5)").alias("value_total"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
