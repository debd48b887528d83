"""Tests for ingestion from the topic through landing files to Bronze. Malformed lines and messages are synthetic."""

import json
import math
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from starmill import tables
from starmill.jobs.repair import replay_lost_messages
from starmill.jobs.run import read_failed_checks, run_stages
from starmill.queries.ingestion import topic_publish
from starmill.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, REVIEW_SCHEMA
from starmill.sources import files, landing, topic
from starmill.sources.inputs import stream_input
from starmill.streaming.consumer import land_from_committed_offsets, land_topic
from starmill.streaming.loader import load_bronze, load_bronze_monitored
from starmill.streaming.runner import run_stream
from tests import samples
from tests.comparison import rows
from tests.faults import FAILURE_POINTS, crash
from tests.samples import (
    NOW,
    E,
    make_commit,
    write_landing_file,
    line,
    to_local_path,
    make_message,
)


def read_landed_offsets(warehouse, landing_dir: str) -> list[int]:
    return sorted(
        row["_kafka_offset"]
        for row in landing.read_landing(
            warehouse.spark, landing_dir, REVIEW_SCHEMA
        ).collect()
    )


def test_published_messages_round_trip(spark, tmp_path):
    records = [
        row
        for row in samples.make_edge_case_inputs()["landed_reviews"]
        if not math.isnan(row["rating"] or 0)
    ]
    records.append(samples.make_review(user_id='"rating":"Infinity"', rating=-math.inf))
    published = topic_publish(
        spark, samples.write_inputs(tmp_path, landed_reviews=records)
    ).collect()

    expected = [
        row | {"product_id": row["asin"]} if row["product_id"] is None else row
        for row in records
    ]
    decoded = [json.loads(row.msg_value) for row in published]
    assert Counter(tuple(map(e.get, EVENT_SCHEMA)) for e in decoded) == Counter(
        tuple(map(e.get, EVENT_SCHEMA)) for e in expected
    )
    for row, event in zip(published, decoded, strict=True):
        assert event.keys() <= EVENT_SCHEMA.keys()
        assert (row.topic, row.msg_key) == (
            topic.REVIEW_TOPIC,
            event.get("product_id") or None,
        )
        assert row[3:] == tuple(
            map(event.get, ("event_id", "user_id", "rating", "timestamp"))
        )


def test_messages_map_to_and_from_kafka_connector_columns(spark):
    sent = topic.to_kafka_columns(
        topic.encode_messages(
            samples.bronze(spark, [samples.make_review(product_id="é")])
        )
    )
    assert sent.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]
    received = topic.from_kafka_columns(
        sent.selectExpr("*", "2 AS partition", "9L AS offset", "now() AS timestamp")
    )
    assert received.dtypes == list(MESSAGE_SCHEMA.items())
    assert rows(
        topic.decode_messages(received), "msg_partition", "msg_offset", "product_id"
    ) == {(2, 9, "é"): 1}


def test_land_topic_is_exactly_once_across_restarts_and_limits_events_per_file(
    spark, warehouse, tmp_path
):
    malformed_messages = [
        make_message(100 + n, value)
        for n, value in enumerate([None, "", "[1]", '{"a', b'{"a": "\xff"}'])
    ]
    for batch_offsets in (range(7), [], range(7, 10)):
        samples.add_input(
            tmp_path,
            "topic_messages",
            [make_message(offset, line()) for offset in batch_offsets]
            or malformed_messages,
        )
        land_topic(
            warehouse,
            stream_input(spark, str(tmp_path), "topic_messages"),
            events_per_file=3,
        )
    assert read_landed_offsets(warehouse, warehouse.topic_landing) == list(range(10))
    assert (
        max(
            path.read_text().count("\n")
            for path in to_local_path(warehouse.topic_landing).glob("part-*")
        )
        == 3
    )


def test_landing_line_preserves_unknown_and_mistyped_fields(spark):
    event = {"rating": "4", "client": {"os": "é"}, "_kafka_offset": "stale"}
    messages = samples.make_dataframe(
        spark,
        "topic_messages",
        [make_message(2**40, json.dumps(event, indent=1), partition=5)],
    )
    kafka_metadata = {
        "_kafka_topic": topic.REVIEW_TOPIC,
        "_kafka_partition": 5,
        "_kafka_offset": 2**40,
    }
    assert (
        json.loads(topic.with_landing_line(messages).first().line)
        == event | kafka_metadata
    )


def test_replacing_stale_kafka_metadata_preserves_other_members_verbatim(spark):
    other_members = r""""n": 0.12345678901234567890123,"big":1e400, "in": [{"_kafka_topic": 1}, "\u00e9\",}"]"""
    messages = samples.make_dataframe(
        spark,
        "topic_messages",
        [make_message(7, f'{{"_kafka_offset": [1, 2],{other_members}}}')],
    )
    assert (
        topic.with_landing_line(messages)
        .first()
        .line.startswith(f'{{{other_members},"_kafka_topic":')
    )


def test_interrupted_flush_completes_without_duplicates_before_committing_offsets(
    spark, warehouse, tmp_path, monkeypatch
):
    offsets_table = warehouse.table(tables.CONSUMER_OFFSETS)
    original_hand_over = files.hand_over
    initial_offsets = rows(
        offsets_table.replace(
            samples.make_dataframe(
                spark,
                "consumer_offsets",
                [make_commit(1, 99), make_commit(0, 1, "auditor")],
            )
        )
    )
    samples.add_input(
        tmp_path,
        "topic_messages",
        [*(make_message(n, line(), n % 2) for n in range(4)), make_message(8, None)],
    )

    def consume() -> None:
        land_topic(
            warehouse,
            stream_input(spark, str(tmp_path), "topic_messages"),
            events_per_file=1,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            files, "hand_over", lambda *args: original_hand_over(*args) or 1 / 0
        )
        consume()
    assert len(read_landed_offsets(warehouse, warehouse.topic_landing)) == 1
    with crash("before", tables.CONSUMER_OFFSETS):
        consume()
    assert rows(offsets_table.read()) == initial_offsets
    consume()
    assert read_landed_offsets(warehouse, warehouse.topic_landing) == [0, 1, 2, 3]
    assert rows(offsets_table.read(), "msg_partition", "next_offset") == Counter(
        [(0, 9), (1, 99), (0, 1)]
    )


def test_lost_messages_are_replayed_exactly_once_after_crash(spark, warehouse):
    warehouse.table(tables.CONSUMER_OFFSETS).replace(
        samples.make_dataframe(spark, "consumer_offsets", [make_commit(0, 3)])
    )
    landed_line = line(
        "e0", _kafka_topic=topic.REVIEW_TOPIC, _kafka_partition=0, _kafka_offset=0
    )
    write_landing_file(warehouse.file_landing, "a.jsonl", landed_line)
    message_rows = [
        make_message(0, line("e0")),
        make_message(1, line("e1")),
        make_message(2, "["),
        make_message(3, line()),
        make_message(0, line(), 1),
    ]
    messages = samples.make_dataframe(spark, "topic_messages", message_rows)
    load_bronze(warehouse)
    with crash("before", tables.REVIEWS_RAW):
        replay_lost_messages(warehouse, messages)
    assert replay_lost_messages(warehouse, messages).isEmpty()
    assert rows(warehouse.read(tables.REVIEWS_RAW), "event_id", "_kafka_offset") == {
        ("e0", 0): 1,
        ("e1", 1): 1,
    }


def test_long_running_consumer_flushes_on_trigger_and_at_shutdown(
    spark, warehouse, tmp_path
):
    samples.add_input(tmp_path, "topic_messages", [make_message(0, line())])
    messages = stream_input(spark, str(tmp_path), "topic_messages")
    stop_event = Event()
    first_commit_file = (
        to_local_path(f"{warehouse.topic_landing}_progress") / "commits" / "0"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(land_topic, warehouse, messages, stop_event, "1 hour")
        try:
            deadline = time.monotonic() + 60
            while not first_commit_file.exists() and time.monotonic() < deadline:
                time.sleep(0.1)
            assert read_landed_offsets(warehouse, warehouse.topic_landing) == [0]
            samples.add_input(tmp_path, "topic_messages", [make_message(1, line())])
        finally:
            stop_event.set()
        future.result()
    assert read_landed_offsets(warehouse, warehouse.topic_landing) == [0, 1]


def test_graceful_shutdown_completes_in_flight_batch(spark, tmp_path):
    stop_event, batch_ids = Event(), []

    def process_slow_batch(batch_df, batch_id: int) -> None:
        batch_ids.append(batch_id)
        stop_event.set()
        time.sleep(3)
        batch_df.count()

    samples.add_input(tmp_path, "topic_messages", [make_message(0, line())])
    writer = stream_input(
        spark, str(tmp_path), "topic_messages"
    ).writeStream.foreachBatch(process_slow_batch)
    run_stream(spark, writer, str(tmp_path / "progress"), stop_event, "1 hour")
    assert batch_ids == [0]


def test_bronze_ignores_staging_files_from_failed_landing_task(
    spark, warehouse, tmp_path
):
    load_bronze(warehouse)
    samples.add_input(tmp_path, "topic_messages", [make_message(0, line("landed"))])
    write_landing_file(
        f"{warehouse.topic_landing}_staging/0/failed",
        "part-00000-of-a-lost-task.txt",
        line("left behind"),
    )
    land_topic(warehouse, stream_input(spark, str(tmp_path), "topic_messages"))
    load_bronze(warehouse)
    assert rows(warehouse.read(tables.REVIEWS_RAW), "event_id") == {("landed",): 1}


def test_offsets_are_committed_after_landing_without_affecting_other_groups(
    spark, warehouse
):
    offsets_table = warehouse.table(tables.CONSUMER_OFFSETS)
    offsets_table.replace(
        samples.make_dataframe(
            spark,
            "consumer_offsets",
            [make_commit(0, 5), make_commit(1, 99), make_commit(0, 1, "auditor")],
        )
    )
    message_rows = [
        make_message(4, line()),
        make_message(5, line()),
        make_message(8, None),
        make_message(6, line(), 1),
        make_message(7, line(), 2),
    ]
    messages = samples.make_dataframe(spark, "topic_messages", message_rows)

    with crash("before", tables.CONSUMER_OFFSETS):
        land_from_committed_offsets(warehouse, messages)
    assert read_landed_offsets(warehouse, warehouse.file_landing) == [5, 7]
    progress = land_from_committed_offsets(warehouse, messages).drop("topic")
    assert rows(progress) == Counter(
        [(0, 5, 2, 1, 9), (1, None, 0, 0, 99), (2, 7, 1, 1, 8)]
    )
    assert rows(land_from_committed_offsets(warehouse, messages), "consumed") == {
        (0,): 3
    }
    assert rows(offsets_table.read(), "msg_partition", "next_offset") == Counter(
        [(0, 9), (1, 99), (2, 8), (0, 1)]
    )


def test_mistyped_field_is_null_without_affecting_other_fields(spark, tmp_path):
    cases = {
        '{"rating": "4.0", "helpful_vote": 2.5, "user_id": "a"}': ("a", None, None),
        '{"rating": "NaN", "helpful_vote": {"n": [1]}, "user_id": "b"}': (
            "b",
            None,
            None,
        ),
        '{"rating": 4, "helpful_vote": 9223372036854775808, "user_id": 7}\r': (
            "7",
            4.0,
            None,
        ),
        '{"user_id": {"id": [1]}, "Rating": 1, "helpful_vote": -1}': (
            '{"id":[1]}',
            None,
            -1,
        ),
        '[{"user_id": "c"}, {"user_id": "d"}]': (None, None, None),
        '{"user_id": "e", "rating": 5': (None, None, None),
    }
    write_landing_file(str(tmp_path), "f.jsonl", "", *cases, " \t")
    records = landing.read_landing(spark, str(tmp_path), REVIEW_SCHEMA)
    assert rows(records, "user_id", "rating", "helpful_vote") == Counter(cases.values())


def test_restored_files_have_expected_names_line_numbers_and_sizes(
    spark, large_tables, tmp_path
):
    lines_by_file = {
        "big 100%+é=.jsonl": [f"é{n}" for n in range(300)],
        "_small": ["", "x"],
    }
    lines_by_file |= {"": ["y"], "a._COPYING_": ["z"]}
    numbered_lines = [
        (name, n, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, start=1)
    ]
    archived_lines = [
        {"file_name": name, "line_no": 10 * n, "line": text, "landed_at": NOW}
        for name, n, text in numbered_lines
    ]
    landing.restore_files(
        samples.make_dataframe(spark, "landing_lines", archived_lines[::-1]),
        str(tmp_path),
    )

    assert rows(landing.read_lines(spark, str(tmp_path)).drop("landed_at")) == Counter(
        numbered_lines
    )
    expected_sizes = {
        name: sum(len(text.encode()) + 1 for text in lines)
        for name, lines in lines_by_file.items()
    }
    write_landing_file(str(tmp_path), "no bytes.jsonl")
    assert dict(
        landing.list_landing_files(spark, str(tmp_path)).collect()
    ) == expected_sizes | {"no bytes.jsonl": 0}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_landing_file(str(tmp_path), "a b.jsonl", *map(str, range(1, 501)))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    actual = rows(
        landing.read_lines(small_split_session, str(tmp_path)).drop("landed_at")
    )
    assert actual == Counter(("a b.jsonl", n, str(n)) for n in range(1, 501))


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_each_file_is_loaded_exactly_once_after_crash(warehouse, moment):
    write_landing_file(warehouse.file_landing, "a.jsonl", line("e1"), line("e1"))
    write_landing_file(warehouse.file_landing, f"{E}.jsonl", "not json")
    with crash(moment, tables.REVIEWS_RAW):
        load_bronze(warehouse, files_per_batch=1)
    load_bronze(warehouse, files_per_batch=1)
    assert rows(warehouse.read(tables.REVIEWS_RAW), "event_id", "category") == {
        ("e1", E): 2,
        (None, E): 1,
    }


def test_files_load_exactly_once_when_landing_dirs_change_between_runs(
    warehouse, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    for landing_dir in (warehouse.file_landing, first_dir, second_dir):
        write_landing_file(landing_dir, "a.jsonl", line(landing_dir))
    for extra_dirs in ([first_dir], [second_dir], [f"{second_dir}/", first_dir]):
        load_bronze(warehouse, extra_dirs)
    assert rows(warehouse.read(tables.REVIEWS_RAW), "event_id") == Counter(
        zip([warehouse.file_landing, first_dir, second_dir])
    )


def test_category_too_long_for_partition_path_reaches_gold_and_fails_quality_check(
    warehouse,
):
    write_landing_file(
        warehouse.file_landing, "a.jsonl", line(category="x" * 300), line("e2", "u2")
    )
    run_stages(warehouse)
    assert rows(warehouse.read(tables.FACT_REVIEWS), "category") == {
        ("x" * 300,): 1,
        (E,): 1,
    }
    failed_checks = rows(
        read_failed_checks(warehouse), "table_name", "column_name", "check_name"
    )
    assert ("fact_reviews", "category", "accepted_values") in failed_checks


def test_file_with_old_modification_time_is_still_loaded(warehouse, tmp_path):
    write_landing_file(str(tmp_path / "more"), "new.jsonl", line("new"))
    load_bronze(warehouse, [str(tmp_path / "more")])
    write_landing_file(str(tmp_path / "more"), "old.jsonl", line("old"))
    os.utime(tmp_path / "more" / "old.jsonl", (1e9, 1e9))
    load_bronze(warehouse, [str(tmp_path / "more")])
    assert rows(warehouse.read(tables.REVIEWS_RAW), "file_name") == {
        ("new.jsonl",): 1,
        ("old.jsonl",): 1,
    }


def test_monitored_totals_recover_after_crash_and_are_recomputed_on_full_reset(
    warehouse,
):
    write_landing_file(
        warehouse.file_landing,
        "a.jsonl",
        line(),
        line(None, rating=9.0),
        line(product_id=None, asin="p", rating=0.0),
    )
    expected = [
        ("event_id_not_null", 2, 1),
        ("user_id_not_null", 3, 0),
        ("product_id_not_null", 2, 1),
    ]
    expected.append(("rating_valid", 1, 2))
    with crash("after", tables.REVIEWS_MONITORED):
        load_bronze_monitored(warehouse)
    for full_reset in (False, True):
        assert rows(load_bronze_monitored(warehouse, full_reset=full_reset)) == Counter(
            expected
        )
        assert warehouse.read(tables.REVIEWS_MONITORED).count() == 3
