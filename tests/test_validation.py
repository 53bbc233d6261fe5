import pytest

from tests.support import rows_as_strings
from wardline.errors import IntegrityError
from wardline.functions.frames import local_frame
from wardline.operators.validation import (
    Violation,
    contract_violations,
    validate_tables,
)
from wardline.schemas import MAPPING, to_ddl


def mapping(spark, *rows):
    return {"mapping": local_frame(spark, rows, to_ddl(MAPPING.columns))}


def test_violations_are_counted_per_rule_and_null_keys_are_not_duplicates(spark):
    rows = [
        ("𝐀" * 50, 1, 1),
        ("x" * 51, 1, 1),
        ("s", 1, 1),
        (None, None, 2),
        ("s", None, 2),
    ]
    assert rows_as_strings(contract_violations(mapping(spark, *rows))) == [
        "mapping,duplicate_key,key,3",
        "mapping,null_value,patient_num,2",
        "mapping,null_value,siteid,1",
        "mapping,null_value,study_num,0",
        "mapping,too_long,siteid,1",
    ]


def test_empty_table_is_valid(spark):
    assert validate_tables(mapping(spark)) == []


def test_length_violation_is_reported_without_raising(spark):
    violations = validate_tables(mapping(spark, ("x" * 51, 1, 1)))
    assert violations == [Violation("mapping", "too_long", "siteid", 1)]


@pytest.mark.parametrize(
    ("rows", "rule"),
    [([("s", 1, None)], "null_value"), ([("s", 1, 1), ("t", 1, 1)], "duplicate_key")],
)
def test_nulls_and_duplicate_keys_raise_integrity_error(spark, rows, rule):
    with pytest.raises(IntegrityError, match=rule):
        validate_tables(mapping(spark, *rows))
