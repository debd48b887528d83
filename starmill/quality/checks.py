"""Declarative data quality checks. A suite of any size runs as a single query plan with one large shuffle."""

import json
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.operators.frames import union_all

Severity = Literal["error", "warn"]

_CHECK_KEY_COLUMNS = ("table_name", "column_name", "check_name")


@dataclass(frozen=True)
class Check:
    """An assertion about one column. Create with `not_null`, `unique`, `accepted_values` or `relationships`."""

    table_name: str
    column_name: str
    check_name: str
    severity: Severity = "error"
    accepted: tuple = ()
    parent: tuple[str, str] | None = None


def not_null(table: str, column: str, severity: Severity = "error") -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check(table, column, "not_null", severity)


def unique(table: str, column: str, severity: Severity = "error") -> Check:
    """Create a check that counts one failure per non-null value that occurs more than once."""
    return Check(table, column, "unique", severity)


def accepted_values(
    table: str, column: str, values: Sequence, severity: Severity = "error"
) -> Check:
    """Create a check that counts one failure per distinct non-null value not in `values`."""
    return Check(table, column, "accepted_values", severity, accepted=tuple(values))


def relationships(
    table: str,
    column: str,
    parent: str,
    parent_column: str,
    severity: Severity = "error",
) -> Check:
    """Create a check that counts one failure per row whose non-null foreign key is missing from the parent column."""
    return Check(
        table, column, "relationships", severity, parent=(parent, parent_column)
    )


def get_required_tables(checks: Sequence[Check]) -> set[str]:
    """Return the names of all tables referenced by the checks."""
    return {check.table_name for check in checks} | {
        check.parent[0] for check in checks if check.parent
    }


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `status`: pass, or warn or fail depending on severity."""
    violations = _find_violations(tables, checks)
    check_indexes = violations.sparkSession.range(
        0, len(checks), numPartitions=1
    ).selectExpr("int(id) AS check_index")
    totals = (
        union_all([violations, check_indexes])
        .groupBy("check_index")
        .agg(
            F.count("row_count").alias("bad_values"),
            total("row_count").alias("bad_rows"),
        )
    )
    counts_distinct_values = F.col("check_name").isin("unique", "accepted_values")
    failures = F.when(counts_distinct_values, F.col("bad_values")).otherwise(
        F.col("bad_rows")
    )
    status = (
        F.when(failures == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return _add_check_metadata(totals, checks).select(
        *_CHECK_KEY_COLUMNS,
        "severity",
        failures.alias("failures"),
        status.alias("status"),
    )


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and failing value (cast to string), with its row count."""
    return _add_check_metadata(_find_violations(tables, checks), checks).select(
        *_CHECK_KEY_COLUMNS, "failing_value", "row_count"
    )


def _find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return `check_index`, `failing_value` and `row_count` for every value that violates a check."""

    def is_check_type(check_name: str) -> Column:
        return F.col("check_index").isin(
            [i for i, check in enumerate(checks) if check.check_name == check_name]
        )

    value_counts = (
        union_all(_select_candidate_values(tables, checks))
        .groupBy("check_index", "failing_value")
        .agg(F.count("*").alias("row_count"), F.max("in_parent").alias("in_parent"))
    )
    has_value = F.col("failing_value").isNotNull()
    is_violation = (
        F.when(is_check_type("unique"), has_value & (F.col("row_count") > 1))
        .when(is_check_type("relationships"), has_value & ~F.col("in_parent"))
        .otherwise(True)
    )
    return value_counts.filter(is_violation).drop("in_parent")


def _select_candidate_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield the values to aggregate: all key and parent values for key checks, only violations for row-level checks."""

    def select_values(
        df: DataFrame, index: int | str, column: str, in_parent: bool = False
    ) -> DataFrame:
        value_expr = f"string(`{column}`) AS failing_value"
        return df.selectExpr(
            f"{index} AS check_index", value_expr, f"{in_parent} AS in_parent"
        )

    row_checks: dict[str, dict[int, Check]] = {}
    for index, check in enumerate(checks):
        if check.check_name in ("not_null", "accepted_values"):
            row_checks.setdefault(check.table_name, {})[index] = check
            continue
        yield select_values(tables[check.table_name], index, check.column_name)
        if check.parent:
            parent, parent_column = check.parent
            yield select_values(tables[parent], index, parent_column, in_parent=True)

    # Row-level checks share one scan per table. The predicate is pushed down, so files whose statistics rule out
    # a violation are skipped.
    for table_name, table_checks in row_checks.items():
        conditions = {
            index: _violation_condition(check) for index, check in table_checks.items()
        }
        stack_exprs = [
            expr
            for index, check in table_checks.items()
            for expr in (
                F.when(conditions[index], index),
                F.expr(f"string(`{check.column_name}`)"),
            )
        ]
        failing_rows = tables[table_name].filter(
            reduce(operator.or_, conditions.values())
        )
        stacked = failing_rows.select(
            F.stack(F.lit(len(table_checks)), *stack_exprs).alias("failed", "value")
        )
        yield select_values(stacked.filter("failed IS NOT NULL"), "failed", "value")


def _violation_condition(check: Check) -> Column:
    if check.check_name == "not_null":
        return F.expr(f"`{check.column_name}` IS NULL")
    return ~F.col(check.column_name).isin(*check.accepted)


def _add_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the table name, column name, check name and severity for each row's `check_index`."""
    fields = (*_CHECK_KEY_COLUMNS, "severity")
    metadata_json = json.dumps(
        [{field: getattr(check, field) for field in fields} for check in checks]
    )
    check = F.get(
        F.from_json(F.lit(metadata_json), "array<map<string, string>>"), "check_index"
    )
    return df.withColumns({field: check[field] for field in fields})
