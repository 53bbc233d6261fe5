"""Small test warehouses. All patients, codes and notes are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.schemas import INPUT_TABLES, MONTH_COLUMN

Rows = Iterable[Sequence | Mapping]

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,5)": (pa.decimal128(18, 5), lambda value: Decimal(str(value))),
    "decimal(15,6)": (pa.decimal128(15, 6), lambda value: Decimal(str(value))),
}


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an input table from tuples or dicts. Dates may be strings; missing columns are null."""
    columns = {
        c: _TYPES[dtype]
        for c, dtype in INPUT_TABLES[name].columns.items()
        if c != MONTH_COLUMN
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.table(
        {
            column: pa.array(
                [
                    None if row.get(column) is None else parse(row[column])
                    for row in records
                ],
                dtype,
            )
            for column, (dtype, parse) in columns.items()
        }
    )


def write_warehouse(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for `site_config`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        rows = {"site_config": [SITE], **tables}.get(name, [])
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_csv(folder: Path, name: str, rows: Rows) -> str:
    """Write a CSV that mimics an external export: nulls are empty and other values are quoted."""

    def format_field(value: object) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    table = arrow_table(name, rows)
    records = [",".join(map(format_field, row.values())) for row in table.to_pylist()]
    path = folder / f"{name}.csv"
    path.write_bytes("\n".join([",".join(table.column_names), *records, ""]).encode())
    return str(path)


def date_range_rows(start_date: str, end_date: str) -> list[tuple[date]]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [(start + timedelta(days),) for days in range((end - start).days + 1)]


SITE = {
    "siteid": "SITE_A",
    "include_race": 1,
    "code_prefix_icd9cm": "D9:",
    "code_prefix_icd10cm": "D10:",
    "code_prefix_icd9proc": "P9:",
    "code_prefix_icd10pcs": "P10:",
}

# Four-patient dataset with manually calculated expected results.
SMALL_AS_OF = date(2020, 4, 10)
SMALL_TABLES = {
    "cohort": [
        (1, "2020-04-03", 1, "2020-04-05", None),  # readmitted and still in hospital
        (2, "2020-04-06", 0, None, "2020-04-08"),  # died
        (4, "2020-04-09", 0, None, None),  # has no stay
        (10, "2020-04-08", 0, None, "2021-01-01"),  # future death date, no demographics
    ],
    "stays": [
        (1, "2020-03-01", "2020-03-04"),  # before the index date
        (1, "2020-04-03", "2020-04-05"),
        (1, "2020-04-08", "2020-04-10"),  # ongoing stay
        (2, "2020-04-06", "2020-04-08"),
        (2, "2020-04-07", "2020-04-08"),  # overlaps the previous stay
        (10, "2020-04-07", "2020-04-10"),  # spans the index date
        (10, "2020-04-08", "2020-04-08"),
    ],
    "demographics": [
        (1, "female"),
        (1, None, "age_2"),
        (1, None, None, "asian"),
        (1, None, None, "white"),
        (2, "male"),
    ],
    "facts": [
        (1, "D9:250.00", "2019-04-04 00:00:00"),  # day -365
        (1, "D9:401.9", "2019-04-03 23:59:59"),  # day -366
        (1, "D9:E849.0", "2020-04-02 23:00:00"),
        (1, "D10:J12.81", "2020-04-03 08:00:00"),
        (1, "D10:J12.89", "2020-04-03 20:00:00"),
        (1, "D10:U07.1", "2020-05-01 00:00:00"),  # after the as-of date
        (1, "MED:1", "2020-04-04 08:00:00"),
        (1, "MED:2", "2020-04-04 09:00:00"),
        (1, "MED:9", "2020-04-04 09:00:00"),  # unmapped
        (1, "LAB:1", "2020-04-04 06:00:00", "1.5"),
        (1, "LAB:2", "2020-04-04 18:00:00", 10),
        (1, "LAB:2", "2020-04-04 19:00:00", -1),
        (1, "LAB:2", "2020-04-04 20:00:00", None),
        (1, "LAB:3", "2020-02-03 00:00:00", 0),  # day -60
        (1, "LAB:3", "2020-02-02 23:59:59", 1),  # day -61
        (1, "LAB:4", "2020-04-04 06:00:00", 80),  # no scale factor
        (2, "LAB:2", "2020-04-06 06:00:00", "0.5"),
        (2, "P9:96.04", "2020-04-05 23:00:00"),  # before the index date
        (2, "P9:96.71", "2020-04-06 00:00:00"),
        (2, "P9:96.710", "2020-04-06 01:00:00"),  # loose matching only
        (2, "P9:96.73", "2020-04-06 01:00:00"),
        (2, "P10:0BH17EZ", "2020-04-07 01:00:00"),
        (2, "P10:5A09357", "2020-04-07 02:00:00"),
        (2, "P10:5A1935Z", "2020-04-07 03:00:00"),
        (4, "D10:U07.1", "2020-04-09 10:00:00"),
        (99, "D10:U07.1", "2020-04-09 10:00:00"),  # not in the cohort
    ],
    "crosswalk": [
        ("1", "EHR", 2),
        ("1", "LAB", 2),
        ("2", "EHR", 10),
        ("010", "EHR", 30),
    ],
    "date_list": date_range_rows("2020-04-01", "2020-04-10"),
    "code_map": [
        ("inpatient", "I"),
        ("female", "F"),
        ("white", "W"),
        ("covidpos", "TEST:POS"),
    ],
    "med_map": [
        ("CLASS_A", "Custom", "MED:1"),
        ("CLASS_A", "Custom", "MED:2"),
        ("CLASS_B", "Custom", "MED:3"),
    ],
    "lab_map": [
        ("1988-5", "LAB:1", 10, "mg/L"),
        ("1988-5", "LAB:2", 1, "mg/L", "CRP"),
        ("48065-7", "LAB:3", 1000, "ng/mL"),
        ("2703-7", "LAB:4", None),
    ],
}

# Strings that exercise edge cases in quoting, sorting and length calculation.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    "NULL",
    "N/A",
    "all",
    'a,"b"',
    "a\nb",
    "c\r\nd",
    "\\",
    "é",
    "𝐀",
    "ｚ",
]
EDGE_CASE_TEXTS += ["𝐀" * 50, "x" * 51]

# Overlapping prefixes that contain regex and LIKE metacharacters.
EDGE_CASE_SITE = {
    "siteid": '#1, "North"',
    "include_race": 1,
    "code_prefix_icd9cm": "D.%",
    "code_prefix_icd10cm": "D.%𝐀",
    "code_prefix_icd9proc": "P(\\E :",
    "code_prefix_icd10pcs": "P(\\E :",
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case inputs for 40 patients, skewed so one has about a third of the rows."""
    rng = random.Random(seed)
    patient_nums = [-7, 0, 2**53 + 1, *range(1, 45)]
    hot_key = 3

    def random_patient() -> int:
        return hot_key if rng.random() < 1 / 3 else rng.choice(patient_nums)

    def random_date() -> date:
        anchors = [
            date(2020, 3, 8),
            date(2020, 11, 1),
            date(2020, 12, 31),
            date(2021, 1, 31),
        ]
        return rng.choice(anchors) + timedelta(
            rng.choice([0, 0, -1, 1, rng.randint(-20, 20)])
        )

    def value_or_null(value, probability=0.5):
        return value if rng.random() < probability else None

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 5)

    index_dates = {patient: random_date() for patient in patient_nums}

    def random_offset_date(patient: int, *offsets: int) -> date:
        return index_dates[patient] + timedelta(rng.choice(offsets))

    procedures = ["96.04", "96.040", "96.71", "96.710"]
    procedures += ["96x71", "96\n71", "96\r72", "96𝐀70", "96.7"]
    procedures += [
        "0BH17EZ",
        "0BH17EZ\n",
        "5A093",
        '5A094,"x"\n' + "y" * 50,
        "1;P(\\E :5A095",
    ]
    diagnoses = ["", "1", "A1 ", "E849.0", "518.82", 'a,"', "a\nb"]
    diagnoses += ["𝐀J80", "𝐀𝐀12", "𝐀ｚ1", "𝐀B2", "𝐀"]
    labs = ["L:1", "L:2", "L:3", "L:4", "L:5", "BOTH"]
    codes = [f"P(\\E :{code}" for code in procedures] + [
        f"D.%{code}" for code in diagnoses
    ] * 2
    codes += labs * 4 + ["M:1", "M:2", "M:9", "POS", "POS2", "POS"] * 2
    codes += [
        "DX%250",
        "d.%250",
        " L:1",
        "l:2 ",
        "\tL:1",
        "Ｌ:1",
        "",
        ":",
        "x;P(\\E :96.71",
    ]
    offsets = [-366, -365, -61, -60, -31, -3, -2, -1, -1]
    offsets += [0, 0, 1, 2, 3, 4, 14, 15, 29, 30, 60, 90, 91]
    times_of_day = [
        "00:00:00",
        "01:30:00",
        "02:30:00",
        "02:30:00.000001",
        "23:59:59.999999",
    ]
    numeric_values = [
        None,
        0,
        -1,
        "0.00001",
        "0.00002",
        "0.5",
        1,
        "1.00005",
        7,
        100,
        "12345678.9",
    ]
    import_dates = [
        None,
        "2020-11-30 23:59:59.999999",
        "2020-12-01",
        "2021-01-01",
        "2020-03-09",
    ]

    def make_fact() -> tuple:
        patient = random_patient()
        timestamp = (
            f"{random_offset_date(patient, *offsets)} {rng.choice(times_of_day)}"
        )
        text_values = [
            value_or_null(rng.choice(EDGE_CASE_TEXTS), 0.2) for _ in range(3)
        ]
        return (
            patient,
            rng.choice(codes),
            timestamp,
            rng.choice(numeric_values),
            *text_values,
            rng.choice(import_dates),
        )

    def make_stay_dates(patient: int) -> tuple[date, date]:
        start = random_offset_date(patient, -9, -1, 0, 0, 0, 1, 3, 4, 8, 33, 34, 40)
        duration = timedelta(rng.choice([-2, 0, 0, 2, 3, 7, 45]))
        return start, date(2021, 1, 31) if rng.random() < 0.08 else start + duration

    def make_visit(visit_id: int) -> tuple:
        patient = random_patient()
        start = random_offset_date(
            patient, -373, -366, -352, -351, -68, -60, -8, -1, 0, 13, 14
        )
        end = value_or_null(start + timedelta(rng.randint(-2, 30)), 0.8)
        return (
            visit_id,
            patient,
            rng.choice(["I", "I", "1", "I ", "i", None]),
            value_or_null(start, 0.9),
            end,
        )

    facts = [make_fact() for _ in range(3000)]
    reimported_facts = [
        (*row[:3], rng.choice(numeric_values), *row[4:7], rng.choice(import_dates))
        for row in facts[:200]
    ]
    sites = ["A", "a", "Hôpital 2"]
    local_codes = ["F", "1", "2", "NULL", "", " F", None]
    chained_mappings = [
        (f"OLD-{link + step}", "OLD", 900 - link)
        for link in range(25)
        for step in (0, 1)
    ]
    return {
        "site_config": [EDGE_CASE_SITE],
        "cohort": [
            (
                patient,
                index_dates[patient],
                rng.choice([0, 0, 1, 1, 2]),
                value_or_null(random_offset_date(patient, -3, 0, 2, 9, 400)),
                value_or_null(
                    random_offset_date(patient, -2, 0, 3, 29, 30, 20000), 0.4
                ),
            )
            for patient in patient_nums[:40]
        ],
        "stays": with_duplicates(
            [
                (patient, *make_stay_dates(patient))
                for patient in (random_patient() for _ in range(170))
            ]
        ),
        "demographics": with_duplicates(
            [
                (
                    random_patient(),
                    value_or_null(rng.choice(["female", "male", "MALE", ""])),
                    value_or_null(rng.choice(["young", "old", "all"])),
                    value_or_null(rng.choice(EDGE_CASE_TEXTS)),
                )
                for _ in range(130)
            ]
        ),
        "facts": with_duplicates(facts + reimported_facts),
        "crosswalk": with_duplicates(
            [(str(patient), "EHR", i) for i, patient in enumerate(patient_nums[:36])]
            + [(str(hot_key), "LAB", 500 + i) for i in range(30)]
            + [
                ("007", "LAB", 700),
                ("35 ", "LAB", 701),
                ("34", "LAB", 505),
                ("36", "LAB", 12),
            ]
            + chained_mappings
        ),
        "patients": [
            (
                patient,
                *rng.choices(local_codes, k=2),
                value_or_null("old"),
                value_or_null(random_date(), 0.2),
            )
            for patient in patient_nums[2:]
        ],
        "visits": [make_visit(visit_id) for visit_id in range(400)],
        "date_list": [
            d for d in date_range_rows("2020-02-28", "2021-02-03") if rng.random() > 0.1
        ],
        "code_map": [
            *[("inpatient", "I"), ("inpatient", "I"), ("inpatient", "1")],
            *[("covidpos", "POS"), ("covidpos", "POS"), ("covidpos", "POS2")],
            *[("female", "F"), ("female", "1"), ("male", "1")],
            *[("asian", "2"), ("black", "2"), ("N/A", "NULL"), ('a,"b"', "")],
        ],
        "med_map": [
            *[("PRESSOR", "x", "M:1"), ("PRESSOR", "y", "M:1"), ('a,"b"', "x", "M:1")],
            *[
                ("", "", "M:2"),
                ("B", "x", "BOTH"),
                ("B", "x", "D.%1"),
                ("UNUSED", "x", "M:0"),
            ],
        ],
        "lab_map": [
            *[
                ("1-1", "L:1", "0.5", ""),
                ("1-1", "L:1", "0.5", ""),
                ("1-1", "L:2", "0.017342"),
            ],
            *[
                ("2-2", "L:2", 1000, " mg ", "NULL"),
                ("2-2", "L:3", None),
                ("2703-7", "L:4", None),
            ],
            *[("3-3", "L:5", "-0.5"), ("4-4", "BOTH", 0), ("5-5", "P(\\E :96.71", 1)],
            ("6-6", None, 1, None, "a\nb"),
        ],
        "received_summary": with_duplicates(
            [
                {
                    "siteid": site,
                    "patient_num": patient,
                    "severe": rng.choice([0, 0, 1, 1, 2, None]),
                }
                for site in sites
                for patient in patient_nums[:40]
            ]
        ),
        "received_observations": [
            (
                rng.choice(sites),
                random_patient(),
                rng.choice([-1, 0, 0, 0, 7]),
                rng.choice(["LAB-LOINC"] * 5 + ["MED-CLASS"]),
                rng.choice(["1-1", "1-1", "1-1 ", ""]),
                rng.choice(numeric_values),
            )
            for _ in range(2000)
        ],
    }
