"""Validate the result tables' key, not-null and length constraints, which Spark doesn't enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from wardline.errors import IntegrityError
from wardline.functions.frames import union_all
from wardline.schemas import MAX_TEXT_LENGTH, RESULT_TABLES, ResultTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Violation:
    """The number of rows that violate a rule for a given table and column."""

    table_name: str
    rule: str
    column_name: str
    n_rows: int

    def __str__(self) -> str:
        return (
            f"{self.table_name}.{self.column_name}: {self.rule} in {self.n_rows} row(s)"
        )


def table_violations(
    rows: DataFrame, table: ResultTable, may_repeat: Column | None = None
) -> DataFrame:
    """Count the rows that violate each rule in a single pass, including zero counts.

    'null_value' applies to all columns and 'too_long' to string columns. 'duplicate_key' counts all
    rows that share a fully non-null key. If only some rows can have duplicate keys, pass a
    `may_repeat` predicate that selects them, so the rest are counted without being shuffled.
    """
    row_rules = {}
    for name, data_type in table.columns.items():
        row_rules["null_value", name] = f"{name} IS NULL"
        if data_type == "string":
            row_rules["too_long", name] = f"length({name}) > {MAX_TEXT_LENGTH}"
    needs_key_check = lit(True) if may_repeat is None else may_repeat
    counts_by_key = rows.groupBy(
        *(when(needs_key_check, col(name)).alias(name) for name in table.key)
    ).agg(
        count("*").alias("copies"),
        *(
            expr(f"count_if({predicate}) AS {rule}_{name}")
            for (rule, name), predicate in row_rules.items()
        ),
    )

    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    count_exprs = {(rule, name): f"{rule}_{name}" for rule, name in row_rules}
    count_exprs["duplicate_key", "key"] = (
        f"if(copies > 1 AND {key_not_null}, copies, 0)"
    )
    stack_args = ", ".join(
        f"'{table.name}', '{rule}', '{name}', coalesce(sum({count_expr}), 0)"
        for (rule, name), count_expr in count_exprs.items()
    )
    return counts_by_key.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (table_name, rule, column_name, n_rows)"
    )


def contract_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the union of `table_violations` for the given result tables, keyed by name."""
    return union_all(
        table_violations(df, RESULT_TABLES[name]) for name, df in tables.items()
    )


def validate_tables(tables: Mapping[str, DataFrame]) -> list[Violation]:
    """Raise `IntegrityError` on nulls or duplicate keys. Log and return length violations."""
    results = [Violation(*row) for row in contract_violations(tables).collect()]
    violations = sorted(violation for violation in results if violation.n_rows)
    errors = [
        str(violation) for violation in violations if violation.rule != "too_long"
    ]
    if errors:
        raise IntegrityError("; ".join(errors))
    for violation in violations:
        logger.warning("Text over %d characters (%s)", MAX_TEXT_LENGTH, violation)
    return violations
