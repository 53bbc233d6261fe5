"""Schemas for the warehouse input tables and the four result tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Partition column for tables partitioned by calendar month. Holds the first day of the month.
MONTH_COLUMN = "month_start"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class InputTable:
    """Input table schema. `optional` columns may be absent; `filled` columns are non-nullable."""

    name: str
    columns: Mapping[str, str]
    filled: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that every source of this table must have."""
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True)
class ResultTable:
    """Result table schema, primary key and sort order. All columns are non-nullable."""

    name: str
    saved_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    order: tuple[str, ...]


FACTS = InputTable(
    "facts",
    {
        "patient_num": "bigint",
        "concept_cd": "string",
        "start_date": "timestamp_ntz",
        "nval_num": "decimal(18,5)",
        "tval_char": "string",
        "units_cd": "string",
        "observation_blob": "string",
        "import_date": "timestamp_ntz",
        MONTH_COLUMN: "date",
    },
    filled=("patient_num", "concept_cd", "start_date"),
    optional=("tval_char", "units_cd", "observation_blob", "import_date", MONTH_COLUMN),
)
COHORT = InputTable(
    "cohort",
    {
        "patient_num": "bigint",
        "admission_date": "date",
        "severe": "int",
        "severe_date": "date",
        "death_date": "date",
    },
    filled=("patient_num", "admission_date", "severe"),
)
STAYS = InputTable(
    "stays",
    {"patient_num": "bigint", "admission_date": "date", "discharge_date": "date"},
    filled=("patient_num", "admission_date", "discharge_date"),
)
DEMOGRAPHICS = InputTable(
    "demographics",
    {"patient_num": "bigint", "sex": "string", "age_group": "string", "race": "string"},
    filled=("patient_num",),
)
CROSSWALK = InputTable(
    "crosswalk",
    {"patient_ide": "string", "patient_ide_source": "string", "patient_num": "bigint"},
    filled=("patient_ide", "patient_num"),
    optional=("patient_ide_source",),
)
PATIENTS = InputTable(
    "patients",
    {
        "patient_num": "bigint",
        "sex_cd": "string",
        "race_cd": "string",
        "age_group": "string",
        "death_date": "date",
    },
    filled=("patient_num",),
)
VISITS = InputTable(
    "visits",
    {
        "encounter_num": "bigint",
        "patient_num": "bigint",
        "visit_type": "string",
        "start_date": "date",
        "end_date": "date",
    },
    filled=("encounter_num", "patient_num"),
)
DATE_LIST = InputTable("date_list", {"d": "date"}, filled=("d",))
SITE_CONFIG = InputTable(
    "site_config",
    {
        "siteid": "string",
        "include_race": "int",
        "race_in_fact_table": "int",
        "hispanic_in_fact_table": "int",
        "death_data_accurate": "int",
        "code_prefix_icd9cm": "string",
        "code_prefix_icd10cm": "string",
        "code_prefix_icd9proc": "string",
        "code_prefix_icd10pcs": "string",
        "obfuscation_blur": "int",
        "obfuscation_small_count_mask": "int",
        "obfuscation_small_count_delete": "int",
        "obfuscation_demographics": "int",
        "output_as_columns": "int",
        "output_as_csv": "int",
    },
    filled=("siteid", "include_race"),
    optional=(
        "race_in_fact_table",
        "hispanic_in_fact_table",
        "death_data_accurate",
        "obfuscation_blur",
        "obfuscation_small_count_mask",
        "obfuscation_small_count_delete",
        "obfuscation_demographics",
        "output_as_columns",
        "output_as_csv",
    ),
)
CODE_MAP = InputTable(
    "code_map",
    {"code": "string", "local_code": "string"},
    filled=("code", "local_code"),
)
MED_MAP = InputTable(
    "med_map",
    {"med_class": "string", "code_type": "string", "local_med_code": "string"},
    filled=("med_class", "code_type", "local_med_code"),
)
LAB_MAP = InputTable(
    "lab_map",
    {
        "loinc": "string",
        "local_lab_code": "string",
        "scale_factor": "decimal(15,6)",
        "lab_units": "string",
        "lab_name": "string",
    },
    filled=("loinc",),
)

# The study's exchange format: table names, columns, keys and sort order that recipients expect.
SUMMARY = ResultTable(
    "summary",
    "LocalPatientSummary",
    {
        "siteid": "string",
        "patient_num": "bigint",
        "admission_date": "date",
        "days_since_admission": "int",
        "last_discharge_date": "date",
        "still_in_hospital": "int",
        "severe_date": "date",
        "severe": "int",
        "death_date": "date",
        "deceased": "int",
        "sex": "string",
        "age_group": "string",
        "race": "string",
        "race_collected": "int",
    },
    key=("patient_num",),
    order=("admission_date", "patient_num"),
)
COURSE = ResultTable(
    "course",
    "LocalPatientClinicalCourse",
    {
        "siteid": "string",
        "patient_num": "bigint",
        "days_since_admission": "int",
        "calendar_date": "date",
        "in_hospital": "int",
        "severe": "int",
        "deceased": "int",
    },
    key=("patient_num", "days_since_admission"),
    order=("patient_num", "days_since_admission"),
)
OBSERVATIONS = ResultTable(
    "observations",
    "LocalPatientObservations",
    {
        "siteid": "string",
        "patient_num": "bigint",
        "days_since_admission": "int",
        "concept_type": "string",
        "concept_code": "string",
        "value": "decimal(18,5)",
    },
    key=("patient_num", "concept_type", "concept_code", "days_since_admission"),
    order=("patient_num", "concept_type", "concept_code", "days_since_admission"),
)
MAPPING = ResultTable(
    "mapping",
    "LocalPatientMapping",
    {"siteid": "string", "patient_num": "bigint", "study_num": "bigint"},
    key=("patient_num", "study_num"),
    order=("patient_num",),
)

RESULT_TABLES = {
    table.name: table for table in (SUMMARY, COURSE, OBSERVATIONS, MAPPING)
}

# Extracts received from other sites. Patients have a composite key of site ID and study number.
RECEIVED_SUMMARY = InputTable(
    "received_summary", SUMMARY.columns, filled=("siteid", *SUMMARY.key)
)
RECEIVED_OBSERVATIONS = InputTable(
    "received_observations", OBSERVATIONS.columns, filled=("siteid", *OBSERVATIONS.key)
)

INPUT_TABLES = {
    table.name: table
    for table in (
        FACTS,
        COHORT,
        STAYS,
        DEMOGRAPHICS,
        CROSSWALK,
        PATIENTS,
        VISITS,
        DATE_LIST,
        SITE_CONFIG,
        CODE_MAP,
        MED_MAP,
        LAB_MAP,
        RECEIVED_SUMMARY,
        RECEIVED_OBSERVATIONS,
    )
}

# Maximum string length, in characters, that the exchange format allows in any column.
MAX_TEXT_LENGTH = 50
