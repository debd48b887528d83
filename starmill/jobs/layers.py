"""Full rebuilds of the Silver and Gold tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starmill.concurrency import run_concurrently
from starmill.plans import gold, silver
from starmill.quality.profiles import count_by, retention
from starmill.sources.table import MultiTableTransaction, TableSpec
from starmill.tables import (
    ENRICHED_EVENTS,
    PRODUCT_STATS,
    REVIEWS_CLEAN,
    REVIEWS_ENRICHED,
    SENTIMENT_COUNTS,
    STAR,
)
from starmill.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_clean(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite `reviews_clean`, and return the stored table."""
    return warehouse.table(REVIEWS_CLEAN).replace(silver.build_clean_reviews(bronze))


def rebuild_enriched(
    warehouse: Warehouse, bronze: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Atomically overwrite the events and product statistics of `reviews_enriched`, and return the stored result."""
    transaction = MultiTableTransaction()
    events_df = transaction.stage(
        warehouse.table(ENRICHED_EVENTS), silver.latest_events(bronze, now)
    )
    transaction.stage(warehouse.table(PRODUCT_STATS), silver.product_stats(events_df))
    transaction.publish()
    return warehouse.read(REVIEWS_ENRICHED)


def rebuild_star(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = STAR,
    snapshot: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite the star schema tables in `specs`, and return them by name.

    All are built from the same `snapshot` of `reviews_clean`, which defaults to the current one.
    """
    transaction = MultiTableTransaction()
    star_tables = stage_star(
        warehouse,
        transaction,
        warehouse.read(REVIEWS_CLEAN) if snapshot is None else snapshot,
        specs,
    )
    transaction.publish()
    return star_tables


def stage_star(
    warehouse: Warehouse,
    transaction: MultiTableTransaction,
    clean_df: DataFrame,
    specs: Sequence[TableSpec] = STAR,
) -> dict[str, DataFrame]:
    """Build the star schema tables from clean reviews, stage them in `transaction`, and return them by name."""

    def stage_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, transaction.stage(
            warehouse.table(spec), gold.BUILDERS[spec.name](clean_df)
        )

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(stage_table, spec) for spec in specs)
        )
    )


def report_cleaning(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Log how many rows cleaning read, kept and removed, and store per-category counts in `sentiment_counts`."""
    clean_df = warehouse.read(REVIEWS_CLEAN)
    counts_df = count_by(clean_df, "category", "sentiment", name="reviews")
    store_counts = partial(warehouse.table(SENTIMENT_COUNTS).replace, counts_df)
    retention_stats, _ = run_concurrently(
        warehouse.spark, retention(bronze, clean_df).first, store_counts
    )
    log.info(
        "Cleaning read %d rows, kept %d and removed %d (%s%% kept).", *retention_stats
    )
