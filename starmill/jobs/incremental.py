"""Incremental updates of the stored tables from a batch of new Bronze rows.

Each job produces the same table as a full rebuild, but writes only the changes, in a single commit. The Gold jobs
run after `merge_clean`. They recompute the affected rows from Silver rather than adjusting stored means, so
aggregates do not drift and it is safe to replay a batch or resume it after an interruption. No job here rewrites
a table: merging the changes into the base files is left to compaction.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.functions.measures import total
from starmill.operators.changes import (
    diff_as_multisets,
    diff_by_key,
    get_rows_to_upsert,
)
from starmill.operators.frames import union_all
from starmill.operators.joins import bloom_filter_by_keys
from starmill.plans import gold, silver
from starmill.quality.profiles import count_by
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.table import TableSpec
from starmill.tables import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_USER,
    ENRICHED_EVENTS,
    FACT_REVIEWS,
    HELD_REVIEWS,
    PRODUCT_STATS,
    REFRESH_PROGRESS,
    REVIEWS_CLEAN,
    REVIEWS_RAW,
)
from starmill.warehouse import Warehouse


def refresh(
    warehouse: Warehouse, now: datetime | None = None, *, silver_only: bool = False
) -> None:
    """Apply the Bronze writes since the last refresh or full rebuild, tracked by table version rather than by time.

    If the quality gate manages Gold, `silver_only` is required. Refreshing Gold then raises an error, because it would
    add quarantined reviews to only those partitions and dimension members that the batch affects.
    """
    bronze_table = warehouse.table(REVIEWS_RAW)
    progress = warehouse.table(REFRESH_PROGRESS).read().first()
    version = bronze_table.version()
    if (
        progress
        and not silver_only
        and (
            progress.silver_only
            or _count_gate_runs(warehouse) > (progress.gate_runs or 0)
        )
    ):
        raise ValueError(
            "Gold is kept by the gate. Run through the gate again, or rebuild Silver and Gold without it."
        )
    batch = (
        bronze_table.appended_since(progress.bronze_version)
        if progress
        else warehouse.read(REVIEWS_RAW)
    )
    if batch is not None:
        apply_batch(warehouse, batch, now, silver_only=silver_only)
        record_applied_version(warehouse, version, silver_only=silver_only)


def record_applied_version(
    warehouse: Warehouse, bronze_version: int, *, silver_only: bool = False
) -> None:
    """Record the latest Bronze version applied to Silver and, unless `silver_only`, to Gold."""
    progress_df = warehouse.spark.sql(
        "SELECT ?, ?, ?", [bronze_version, silver_only, _count_gate_runs(warehouse)]
    )
    warehouse.table(REFRESH_PROGRESS).replace(
        progress_df.toDF(*REFRESH_PROGRESS.columns)
    )


def apply_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    now: datetime | None = None,
    *,
    silver_only: bool = False
) -> None:
    """Apply the batch to both Silver tables and, unless `silver_only`, to the whole star schema."""

    def update_clean_and_gold() -> None:
        merge_clean(warehouse, batch)
        if silver_only:
            return
        incremental_jobs = (
            backfill_facts,
            extend_dim_date,
            refresh_dim_product,
            refresh_dim_user,
        )
        # Rebuild this dimension: a batch affects nearly every category, and distinct counts are not additive.
        rebuild_dim_category = partial(
            warehouse.table(DIM_CATEGORY).replace,
            gold.dim_category(warehouse.read(REVIEWS_CLEAN)),
        )
        run_concurrently(
            warehouse.spark,
            rebuild_dim_category,
            *(partial(job, warehouse, batch) for job in incremental_jobs)
        )

    run_concurrently(
        warehouse.spark,
        update_clean_and_gold,
        partial(upsert_enriched, warehouse, batch, now),
    )


def merge_clean(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge the batch into `reviews_clean`, and return the rows written, with `change` set to inserted or updated."""
    table = warehouse.table(REVIEWS_CLEAN)
    upserts_df = get_rows_to_upsert(
        table.read(),
        silver.get_valid_reviews(batch),
        silver.REVIEW_KEY,
        silver.CLEAN_DEDUP_ORDER,
    )
    return table.upsert(silver.derive_clean_columns(upserts_df))


def upsert_enriched(
    warehouse: Warehouse, batch: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert the batch's events into `reviews_enriched`, along with one statistics row per affected product.

    Returns the events written, with `change` set to inserted or updated.
    """
    events_table = warehouse.table(ENRICHED_EVENTS)
    stats_table = warehouse.table(PRODUCT_STATS)
    existing_df = events_table.read()
    upserts_df = get_rows_to_upsert(
        existing_df,
        silver.get_event_versions(batch, now),
        ["event_id"],
        silver.EVENT_DEDUP_ORDER,
    )
    # An update can move an event to another product, which also changes the previous product's statistics.
    upserts_df = checkpoint_to_parquet(
        upserts_df.withColumn("left_product", F.col("displaced.product_id")).drop(
            "displaced"
        )
    )
    affected_products_df = upserts_df.select(
        F.explode(F.array("product_id", "left_product")).alias("product_id")
    )

    updated_ids_df = checkpoint_to_parquet(
        upserts_df.filter("change = 'updated'").select("event_id")
    )
    old_events_df, old_stats_df = (
        bloom_filter_by_keys(df, affected_products_df, ["product_id"])
        for df in (existing_df, stats_table.read())
    )
    new_stats_df = silver.product_stats(
        union_all(
            [old_events_df.join(updated_ids_df, "event_id", "left_anti"), upserts_df]
        )
    )
    # Write the events last: until they are committed, a retry finds the same upserts and repairs the statistics.
    stats_table.upsert(diff_by_key(old_stats_df, new_stats_df, PRODUCT_STATS.key))
    return events_table.upsert(silver.derive_event_columns(upserts_df))


def read_enriched_with_change(warehouse: Warehouse) -> DataFrame:
    """Read `reviews_enriched` with the last upsert's `change`, set to restated where only the statistics changed."""
    events_df, stats_df = (
        warehouse.table(spec).read(with_change=True)
        for spec in (ENRICHED_EVENTS, PRODUCT_STATS)
    )
    joined_df = silver.join_product_stats(
        events_df.withColumnRenamed("change", "own_change"), stats_df
    )
    is_restated = (F.col("own_change") == "unchanged") & (
        F.col("change") != "unchanged"
    )
    return joined_df.withColumn(
        "change", F.when(is_restated, "restated").otherwise(F.col("own_change"))
    ).drop("own_change")


def refresh_dim_product(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Refresh `dim_product` for the batch's products, and return the changed rows with `change`, including deletes."""
    return _refresh_dimension(warehouse, DIM_PRODUCT, "product_id", batch)


def refresh_dim_user(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Refresh `dim_user` for the batch's users, and return the changed rows with `change`."""
    return _refresh_dimension(warehouse, DIM_USER, "user_id", batch)


def extend_dim_date(warehouse: Warehouse, batch: DataFrame) -> None:
    """Insert the batch's new dates into `dim_date`. Review timestamps are immutable, so dates are never deleted."""
    table = warehouse.table(DIM_DATE)
    new_dates_df = gold.dim_date(silver.get_valid_reviews(batch)).join(
        table.read(), "date_key", "left_anti"
    )
    table.upsert(new_dates_df.withColumn("change", F.lit("inserted")))


def backfill_facts(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Overwrite the (category, year) partitions of `fact_reviews` that the batch changes, regardless of their age.

    Returns, per partition, the row counts before and after, the rows added and removed, and whether it was restated.
    """
    table = warehouse.table(FACT_REVIEWS)
    partition_columns = FACT_REVIEWS.partition_by
    existing_df = table.read()
    recomputed_df = gold.fact_reviews(warehouse.read(REVIEWS_CLEAN))

    natural_key = ["user_id", "product_id", "event_datetime"]
    valid_batch_df = silver.get_valid_reviews(batch)
    # There are few enough distinct years to collect. Review timestamps are immutable, so other years can be pruned.
    in_batch_years = F.col("year").isin(
        [
            year
            for (year,) in gold.fact_reviews(valid_batch_df)
            .select("year")
            .distinct()
            .collect()
        ]
    )
    # `review_key` is derived from the other columns, so the diff does not need to compute or shuffle it.
    old_df, new_df = (
        bloom_filter_by_keys(
            df.filter(in_batch_years).drop("review_key"), valid_batch_df, natural_key
        )
        for df in (existing_df, recomputed_df)
    )
    count_delta = F.col("surplus")
    changed_partitions_df = checkpoint_to_parquet(
        diff_as_multisets(old_df, new_df)
        .groupBy(*partition_columns)
        .agg(
            total(F.when(count_delta > 0, count_delta)).alias("rows_added"),
            total(F.when(count_delta < 0, -count_delta)).alias("rows_removed"),
        )
    )
    table.replace_slices(recomputed_df, changed_partitions_df)

    row_counts = [
        count_by(existing_df, *partition_columns, name="rows_before"),
        count_by(table.read(), *partition_columns, name="rows_after"),
    ]
    measures = (
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "rows_added", "rows_removed")
    )
    report_df = (
        union_all([*row_counts, changed_partitions_df])
        .groupBy(*partition_columns)
        .agg(*measures)
    )
    return report_df.withColumn(
        "restated", F.col("rows_added") + F.col("rows_removed") > 0
    )


def _count_gate_runs(warehouse: Warehouse) -> int:
    return warehouse.table(HELD_REVIEWS).version()


def _refresh_dimension(
    warehouse: Warehouse, spec: TableSpec, key_column: str, batch: DataFrame
) -> DataFrame:
    table = warehouse.table(spec)
    valid_batch_df = silver.get_valid_reviews(batch)
    # Both sides use the same Bloom filter, so false positives compare as unchanged.
    existing_df, reviews_df = (
        bloom_filter_by_keys(df, valid_batch_df, [key_column])
        for df in (table.read(), warehouse.read(REVIEWS_CLEAN))
    )
    return table.upsert(
        diff_by_key(existing_df, gold.BUILDERS[spec.name](reviews_df), spec.key)
    )
