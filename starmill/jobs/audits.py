"""Jobs that store data quality check results and quarantine invalid lines and records."""

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import tables
from starmill.quality.checks import (
    Check,
    find_failing_values,
    run_checks,
    get_required_tables,
)
from starmill.quality.lines import (
    INVALID_LINE_CLASSES,
    count_lines_by_class,
    classify_lines,
)
from starmill.quality.rejected import get_rejected_rows
from starmill.quality.suites import GOLD_CHECKS, SILVER_CHECKS
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.table import TableSpec
from starmill.warehouse import Warehouse

CheckedLayer = Literal["silver", "gold"]


class CheckSuite(NamedTuple):
    """A layer's checks and the tables that store their results and failures."""

    checks: tuple[Check, ...]
    results: TableSpec
    failures: TableSpec


CHECK_SUITES = {
    "silver": CheckSuite(
        SILVER_CHECKS, tables.SILVER_CHECK_RESULTS, tables.SILVER_CHECK_FAILURES
    ),
    "gold": CheckSuite(
        GOLD_CHECKS, tables.GOLD_CHECK_RESULTS, tables.GOLD_CHECK_FAILURES
    ),
}


def store_check_results(
    warehouse: Warehouse, layer: CheckedLayer, **external_tables: DataFrame
) -> DataFrame:
    """Run a layer's checks, then store and return one result row per check. A failing check does not abort the job.

    `external_tables` supplies, by name, any table that is not stored in this warehouse.
    """
    suite = CHECK_SUITES[layer]
    return warehouse.table(suite.results).replace(
        run_checks(_read_suite_inputs(warehouse, suite, external_tables), suite.checks)
    )


def store_check_failures(
    warehouse: Warehouse, layer: CheckedLayer, **external_tables: DataFrame
) -> DataFrame:
    """Store and return the values that fail a layer's checks."""
    suite = CHECK_SUITES[layer]
    return warehouse.table(suite.failures).replace(
        find_failing_values(
            _read_suite_inputs(warehouse, suite, external_tables), suite.checks
        )
    )


def quarantine_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Store malformed and type-mismatched lines unchanged in `quarantined_lines`, and return class counts per file."""
    is_invalid = F.col("class").isin(*INVALID_LINE_CLASSES)
    detail_columns = {
        column: F.when(is_invalid, F.col(column)) for column in ("line_no", "line")
    }
    # Checkpoint so both outputs share one parse. Valid lines populate only two columns, which compress very well.
    classified_df = checkpoint_to_parquet(
        classify_lines(lines_df.select("file_name", "line_no", "line")).withColumns(
            detail_columns
        )
    )
    warehouse.table(tables.QUARANTINED_LINES).replace(classified_df.filter(is_invalid))
    return count_lines_by_class(classified_df)


def quarantine_rejected(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Store and return the records rejected by cleaning, with all their fields and a rejection reason."""
    spec = tables.REVIEWS_REJECTED
    records_df = bronze_df.select(
        *(column for column in spec.columns if column != "reason")
    )
    return warehouse.table(spec).replace(get_rejected_rows(records_df))


def _read_suite_inputs(
    warehouse: Warehouse, suite: CheckSuite, external_tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    tables_to_read = get_required_tables(suite.checks) - external_tables.keys()
    return external_tables | {
        name: warehouse.read(tables.BY_NAME[name]) for name in tables_to_read
    }
