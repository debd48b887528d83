"""End-to-end pipeline from the topic and landing files to validated Gold tables and their views."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starmill import tables
from starmill.concurrency import run_concurrently
from starmill.jobs import audits, gate, incremental, layers, views
from starmill.operators.frames import union_all
from starmill.quality.reconcile import summarize_tables
from starmill.streaming.consumer import land_topic
from starmill.streaming.loader import load_bronze
from starmill.warehouse import Warehouse

STAGES = ("land", "bronze", "silver", "gold", "checks", "views", "selections")

log = logging.getLogger(__name__)


def run_stages(
    warehouse: Warehouse,
    stages: Sequence[str] = STAGES,
    *,
    messages: DataFrame | None = None,
    landing_folders: Sequence[str] = (),
    incrementally: bool = False,
    gated: bool = False,
    now: datetime | None = None,
) -> bool:
    """Run the selected stages in pipeline order, and return whether the run completed.

    Stages share data only through stored files and tables, so each can be run alone or retried after a failure. `land`
    is skipped without a `messages` stream, and `views` and `selections` are skipped if the warehouse has no catalog.
    `incrementally` applies only new Bronze rows to Silver and Gold, and requires both stages. With `gated`, the gold
    stage runs `gate.publish_checked_star`, and the run stops there if nothing is published.
    """
    selected_stages = set(stages)
    transform_stages = {"silver", "gold"}
    use_gate = gated and "gold" in stages
    if unknown := selected_stages - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
    if incrementally and not transform_stages <= selected_stages:
        raise ValueError("An incremental run needs both the silver and the gold stage.")

    if "land" in selected_stages and messages is not None:
        log.info("Landing the topic.")
        land_topic(warehouse, messages)
    if "bronze" in selected_stages:
        log.info("Loading new files into Bronze.")
        load_bronze(warehouse, landing_folders)
    if incrementally:
        log.info("Applying Bronze's new rows.")
        incremental.refresh(warehouse, now, silver_only=use_gate)
        selected_stages -= transform_stages
    _rebuild_and_check(warehouse, selected_stages, now, silver_only=use_gate)
    if use_gate and not gate.publish_checked_star(warehouse):
        log.warning("A Gold check failed, so readers keep the earlier tables.")
        return False
    if "views" in selected_stages and warehouse.catalog:
        log.info("Published the views %s.", ", ".join(views.publish_views(warehouse)))
    if "selections" in selected_stages and warehouse.catalog:
        log.info("Storing the dashboards' figures for every selection.")
        views.publish_selections(warehouse)
    return True


def summary(warehouse: Warehouse) -> DataFrame:
    """Return one row for each of the eight main tables, with its row count and stored check results."""
    specs = (
        tables.REVIEWS_RAW,
        tables.REVIEWS_CLEAN,
        tables.REVIEWS_ENRICHED,
        *tables.STAR,
    )
    return summarize_tables(
        {(spec.layer, spec.name): warehouse.read(spec) for spec in specs},
        _read_check_results(warehouse),
    )


def read_failed_checks(warehouse: Warehouse) -> DataFrame:
    """Return the stored results of failed checks, excluding warnings."""
    return _read_check_results(warehouse).filter("status = 'fail'")


def _read_check_results(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(suite.results) for suite in audits.CHECK_SUITES.values()
    )


def _rebuild_and_check(
    warehouse: Warehouse, stages: set[str], now: datetime | None, *, silver_only: bool
) -> None:
    bronze_version = warehouse.table(tables.REVIEWS_RAW).version()
    bronze_df = warehouse.read(tables.REVIEWS_RAW) if "silver" in stages else None

    def run_gold_branch() -> None:
        if "gold" in stages and not silver_only:
            layers.rebuild_star(warehouse)
        if "checks" in stages and not silver_only:
            audits.store_check_results(warehouse, "gold")

    def run_clean_branch() -> None:
        layers.rebuild_clean(warehouse, bronze_df)
        run_concurrently(
            warehouse.spark,
            run_gold_branch,
            partial(layers.report_cleaning, warehouse, bronze_df),
        )

    def run_enriched_branch() -> None:
        if "silver" in stages:
            layers.rebuild_enriched(warehouse, bronze_df, now)
        if "checks" in stages:
            audits.store_check_results(warehouse, "silver")

    # Gold reads only the clean table and the Silver checks only the enriched one, so the branches can run concurrently.
    run_concurrently(
        warehouse.spark,
        run_clean_branch if "silver" in stages else run_gold_branch,
        run_enriched_branch,
    )
    if {"silver", "gold"} <= stages:
        incremental.record_applied_version(
            warehouse, bronze_version, silver_only=silver_only
        )
