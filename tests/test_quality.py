"""Test that data quality checks and audits detect injected errors. The invalid lines are synthetic."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starmill import tables
from starmill.jobs import audits
from starmill.plans import gold, reports, silver
from starmill.quality import checks, delivery, lines, reconcile
from starmill.quality.suites import GOLD_CHECKS, SILVER_CHECKS
from starmill.queries.ingestion import topic_resume_from_commits
from starmill.queries.quality import consumer_lag
from tests import samples
from tests.comparison import rows
from tests.samples import NOW, make_commit, make_message, make_review

CHECK_SUITE = [
    checks.not_null("child", "id"),
    checks.not_null("child", "stars"),
    checks.unique("child", "id"),
    checks.unique("parent", "key"),
    checks.accepted_values("child", "stars", [1, 2]),
    checks.relationships("child", "id", "parent", "key", severity="warn"),
]


@pytest.fixture
def faulty(spark):
    child_rows = [
        (1, 1.0),
        (2, 3.5),
        (2, 3.5),
        (2, 2.0),
        (3, 9.0),
        (None, 1.0),
        (None, 1.0),
    ]
    return {
        "child": spark.createDataFrame(child_rows, "id int, stars float"),
        "parent": spark.createDataFrame(
            [(1,), (3,), (8,), (None,), (None,)], "key bigint"
        ),
    }


def test_suites_have_expected_check_counts():
    assert (len(set(SILVER_CHECKS)), len(set(GOLD_CHECKS))) == (25, 30)
    counts_by_type = Counter(
        check.check_name for check in (*SILVER_CHECKS, *GOLD_CHECKS)
    )
    assert counts_by_type == {
        "not_null": 39,
        "unique": 5,
        "accepted_values": 10,
        "relationships": 1,
    }


def test_run_checks_counts_failures_per_check_type(faulty):
    assert rows(
        checks.run_checks(faulty, CHECK_SUITE),
        "column_name",
        "check_name",
        "failures",
        "status",
    ) == Counter(
        [
            ("id", "not_null", 2, "fail"),
            ("stars", "not_null", 0, "pass"),
            ("id", "unique", 1, "fail"),
            ("key", "unique", 0, "pass"),
            ("stars", "accepted_values", 2, "fail"),
            ("id", "relationships", 3, "warn"),
        ]
    )


def test_find_failing_values_returns_values_and_row_counts(faulty):
    assert rows(
        checks.find_failing_values(faulty, CHECK_SUITE),
        "check_name",
        "failing_value",
        "row_count",
    ) == Counter(
        [
            ("not_null", None, 2),
            ("unique", "2", 3),
            ("accepted_values", "3.5", 2),
            ("accepted_values", "9.0", 1),
            ("relationships", "2", 3),
        ]
    )


def test_empty_tables_pass(faulty):
    empty_tables = {name: df.limit(0) for name, df in faulty.items()}
    assert rows(checks.run_checks(empty_tables, CHECK_SUITE), "failures", "status") == {
        (0, "pass"): len(CHECK_SUITE)
    }


def test_checks_stage_stays_healthy_with_warnings(spark):
    results_df = spark.createDataFrame([("pass",), ("warn",)], "status string")
    health_df = reports.stage_health(
        spark.range(2), spark.range(1), spark.range(0), results_df, results_df
    )
    assert rows(health_df) == Counter(
        [
            ("bronze", 2, True),
            ("silver", 1, True),
            ("gold", 0, False),
            ("checks", 0, True),
        ]
    )


def test_reconcile_star_schema_counts_unmatched_facts(spark):
    valid_df = silver.get_valid_reviews(
        samples.bronze(
            spark, [make_review(user_id="a"), make_review(user_id="b", category=None)]
        )
    )
    star_tables = {name: build(valid_df) for name, build in gold.BUILDERS.items()}
    star_tables["dim_user"] = star_tables["dim_user"].filter("user_id = 'a'")
    unmatched = dict(
        reconcile.reconcile_star_schema(star_tables)
        .select("table_name", "unmatched_facts")
        .collect()
    )
    assert unmatched == {
        "fact_reviews": None,
        "dim_date": 0,
        "dim_product": 0,
        "dim_user": 1,
        "dim_category": 1,
    }


EXPECTED_LINE_CLASSES = {
    " \t": "blank",
    "\r": "malformed",
    "[{}]": "malformed",
    '{"rating": 4} x': "malformed",
    '{"rating": NaN}': "malformed",
    '{"rating": "4", "text": "cut sh': "malformed",
    '{"rating": "4"}': "mistyped",
    '{"rating": ""}': "mistyped",
    '{"rating": {"a": 1, "a": 2}}': "mistyped",
    '{"helpful_vote": 2.0}': "mistyped",
    '{"helpful_vote": 1e2}': "mistyped",
    '{"timestamp": 9223372036854775808}': "mistyped",
    '{"verified_purchase": 1}': "mistyped",
    '{"rating": 1e30, "timestamp": -9223372036854775808, "helpful_vote": null}': "sound",
    '{"user_id": 5, "Rating": "x", "client": {"rating": "x"}}': "sound",
}


def landing_lines(spark, raw_lines):
    records = [
        {"file_name": "f", "line_no": n, "line": text, "landed_at": NOW}
        for n, text in enumerate(raw_lines)
    ]
    return samples.make_dataframe(spark, "landing_lines", records)


def test_invalid_lines_are_quarantined_unchanged(spark, warehouse):
    counts = (
        audits.quarantine_lines(warehouse, landing_lines(spark, EXPECTED_LINE_CLASSES))
        .first()
        .asDict()
    )
    assert counts == {
        "file_name": "f",
        "lines": len(EXPECTED_LINE_CLASSES),
        **Counter(EXPECTED_LINE_CLASSES.values()),
    }
    expected = [
        ("f", n, text, line_class)
        for n, (text, line_class) in enumerate(EXPECTED_LINE_CLASSES.items())
        if line_class in lines.INVALID_LINE_CLASSES
    ]
    assert rows(warehouse.read(tables.QUARANTINED_LINES)) == Counter(expected)


def test_schema_drift_lists_top_level_fields_by_exact_name_and_type(spark):
    raw_lines = [
        '{"rating": 1, "Rating": "1", "client": {"os": 1, "os": 2}}',
        '{"rating": null}',
        '{"rating": 2.5}',
        "[]",
    ]
    drift_df = lines.detect_schema_drift(landing_lines(spark, raw_lines))
    assert rows(drift_df, "field", "json_type", "lines", "in_schema") == Counter(
        [
            ("rating", "number", 2, True),
            ("rating", "null", 1, True),
            ("Rating", "string", 1, False),
            ("client", "object", 1, False),
        ]
    )


def test_delivery_audits(spark):
    def make_landed_review(offset: int) -> dict:
        return make_review(
            _kafka_topic="product-reviews", _kafka_partition=0, _kafka_offset=offset
        )

    produced = [
        make_message(offset, None, 0, NOW - timedelta(seconds=offset))
        for offset in (1, 2, 3, 4, 50)
    ]
    messages_df = samples.make_dataframe(
        spark, "topic_messages", [*produced, make_message(1, None, 1)]
    )
    landed_df = samples.make_dataframe(
        spark,
        "landed_reviews",
        [make_landed_review(offset) for offset in (1, 2, 2, 2, 99)],
    )
    commits_df = samples.make_dataframe(
        spark, "consumer_offsets", [make_commit(0, 4), make_commit(1, 9, "auditor")]
    )

    audit_df = delivery.audit_delivery(messages_df, landed_df, commits_df).drop("topic")
    assert rows(audit_df) == Counter([(0, 5, 1, 1, 2, 1, 2), (1, 1, 0, 0, 0, 0, 1)])
    assert rows(delivery.find_offset_gaps(landed_df).drop("topic")) == {
        (0, 3, 98, 96): 1
    }
    lag_df = delivery.compute_consumer_lag(messages_df, commits_df).select(
        "group_id", "pending", F.unix_seconds("oldest_pending")
    )
    committed = [("bronze-writer", 2, NOW.timestamp() - 50), ("auditor", 0, None)]
    uncommitted = [
        ("bronze-writer", 1, NOW.timestamp()),
        ("auditor", 5, NOW.timestamp() - 50),
    ]
    assert rows(lag_df) == Counter(committed + uncommitted)


@pytest.mark.parametrize("data", ["given", "odd"])
def test_consumer_lag_matches_messages_consumed_on_resume(spark, data_dirs, data):
    lag_df = consumer_lag(spark, data_dirs[data]).filter(
        "group_id = 'bronze-writer' AND topic = 'product-reviews'"
    )
    resumed_df = topic_resume_from_commits(spark, data_dirs[data])
    assert rows(lag_df, "msg_partition", "pending") == rows(
        resumed_df, "msg_partition", "consumed"
    )


def test_landing_latency_excludes_missing_and_invalid_timestamps(spark):
    timestamps = [
        (NOW - timedelta(seconds=delay)).isoformat() for delay in (60, 61, 90_000, -1)
    ] + ["soon", None]
    events = [
        make_review(_kafka_topic="t", ingestion_ts=timestamp)
        for timestamp in timestamps
    ]
    latency_df = delivery.compute_landing_latency(
        samples.make_dataframe(spark, "landed_reviews", [*events, make_review()])
    )
    assert rows(latency_df) == {(NOW.date(), 6, 3, 1, 2, 2, 30040.33, 90_000): 1}
