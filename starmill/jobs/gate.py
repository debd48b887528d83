"""Quality gate that quarantines reviews that would fail a check, and publishes the star schema only if all pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.jobs.audits import store_check_results
from starmill.jobs.layers import stage_star
from starmill.operators.joins import broadcast_if_small
from starmill.plans.gold import review_key
from starmill.schemas import CATEGORIES
from starmill.sources.scratch import Store, workspace
from starmill.sources.table import MultiTableTransaction
from starmill.tables import HELD_REVIEWS, REVIEWS_CLEAN
from starmill.warehouse import Warehouse

# Quarantine reasons in priority order. A review is assigned the first one that applies.
HOLD_REASONS = (
    "null_category",
    "unknown_category",
    "fractional_rating",
    "key_collision",
)


def publish_checked_star(warehouse: Warehouse) -> bool:
    """Quarantine invalid reviews in `held_reviews`, build the star schema from the rest, and store its check results.

    If every check passes, all five tables are published atomically. Otherwise, or if the job is interrupted, readers
    still see the previous versions. Returns whether the tables were published.
    """
    transaction = MultiTableTransaction()
    with workspace(warehouse.spark) as checkpoint:
        flagged_df = checkpoint(
            _with_quarantine_reason(warehouse.read(REVIEWS_CLEAN), checkpoint)
        )
        _, star_tables = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(HELD_REVIEWS).replace(
                flagged_df.filter("reason IS NOT NULL")
            ),
            lambda: stage_star(
                warehouse, transaction, flagged_df.filter("reason IS NULL")
            ),
        )
    all_passed = (
        store_check_results(warehouse, "gold", **star_tables)
        .filter("status != 'pass'")
        .isEmpty()
    )
    if all_passed:
        transaction.publish()
    return all_passed


def _with_quarantine_reason(clean_df: DataFrame, checkpoint: Store) -> DataFrame:
    null_category, unknown_category, fractional_rating, key_collision = HOLD_REASONS
    has_event_time = F.col("event_datetime").isNotNull()
    row_level_reason = (
        F.when(F.col("category").isNull(), null_category)
        .when(~F.col("category").isin(*CATEGORIES), unknown_category)
        .when(has_event_time & (F.col("rating") % 1 != 0), fractional_rating)
    )
    keyed_df = clean_df.withColumn(
        "review_key", F.when(has_event_time & row_level_reason.isNull(), review_key())
    )
    duplicate_keys_df = checkpoint(
        keyed_df.groupBy("review_key")
        .count()
        .filter("count > 1 AND review_key IS NOT NULL")
    )
    reason = F.coalesce(
        row_level_reason, F.when(F.col("count").isNotNull(), key_collision)
    )
    return keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "review_key", "left"
    ).select(*clean_df.columns, reason.alias("reason"))
