"""Test data builders and sample rows. All data is synthetic, including the deliberately malformed lines and messages."""

import json
import random
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.plans.bronze import to_bronze
from starmill.schemas import EVENT_SCHEMA, REVIEW_SCHEMA
from starmill.sources.inputs import INPUT_SCHEMAS
from starmill.sources.topic import LANDING_GROUP, REVIEW_TOPIC

# Base timestamp (Tuesday, 2023-11-14 22:13:20 UTC) and the length of one day, both in milliseconds.
T0, DAY = 1_700_000_000_000, 86_400_000
NOW = datetime(2024, 4, 2, tzinfo=UTC)
E, H = "Electronics", "Home_and_Kitchen"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_review(
    event_id="e1",
    user_id="u1",
    product_id="p1",
    rating=5.0,
    category=E,
    timestamp=T0,
    **overrides,
) -> dict:
    """Build a landed review record that is valid by default."""
    core_fields = {
        "event_id": event_id,
        "user_id": user_id,
        "product_id": product_id,
        "rating": rating,
    }
    defaults = {
        "verified_purchase": True,
        "file_name": "reviews_0.jsonl",
        "landed_at": NOW,
    }
    return {
        **core_fields,
        "category": category,
        "timestamp": timestamp,
        **defaults,
        **overrides,
    }


def line(*args, **kwargs) -> str:
    """Serialize a `make_review` record as a JSON line, omitting the file metadata fields."""
    return json.dumps(
        {
            name: value
            for name, value in make_review(*args, **kwargs).items()
            if name not in _FILE_FIELDS
        }
    )


def make_message(
    offset: int, value: str | bytes | None, partition: int = 0, time: datetime = NOW
) -> dict:
    """Build a message for the review topic."""
    payload = value.encode() if isinstance(value, str) else value
    return dict(
        topic=REVIEW_TOPIC,
        msg_partition=partition,
        msg_offset=offset,
        msg_value=payload,
        msg_time=time,
    )


def make_commit(
    partition: int,
    next_offset: int,
    group_id: str = LANDING_GROUP,
    topic: str = REVIEW_TOPIC,
) -> dict:
    """Build a committed offset record for a consumer group."""
    return {
        "group_id": group_id,
        "topic": topic,
        "msg_partition": partition,
        "next_offset": next_offset,
    }


_FILE_FIELDS = ("file_name", "landed_at")

# One record for each cleaning and modelling rule.
EDGE_CASE_REVIEWS = [
    make_review("e1", "u1", "p1", 5.0, helpful_vote=1),
    make_review("e1", "u1", "p1", 5.0, helpful_vote=1),
    make_review(
        "e2",
        "u1",
        "p1",
        5.0,
        timestamp=T0 + 120,
        verified_purchase=None,
        helpful_vote=2**31,
    ),
    make_review(
        None,
        "u2",
        None,
        3.0,
        None,
        asin="p2",
        verified_purchase=False,
        file_name="Home_and_Kitchen.jsonl",
    ),
    make_review("e3", "u2", "p1", 3.5, " Electronics ", helpful_vote=-4),
    make_review("e4", None, "p1", 4.0),
    make_review("e5", "u3", "p1", None),
    make_review("e6", "u3", "p1", 0.0),
    make_review("e7", "u3", None, 2.0),
    make_review("e8", "u3", "p1", 1.0, H, T0 + 4 * DAY),
    make_review("e9", "u4", "p3", 4.0, timestamp=None),
    make_review("e10", "u4", "p4", 2.0, None),
    make_review("e10", "u4", "p4", 4.0, None, T0 + 5 * DAY),
]


def make_arrow_table(input_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in INPUT_SCHEMAS[input_name].items()
        ),
    )


def make_dataframe(
    spark: SparkSession, input_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input, using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(input_name, rows))


def bronze(
    spark: SparkSession, reviews: Sequence[dict], now: datetime = NOW
) -> DataFrame:
    """Convert landed review records to a Bronze DataFrame."""
    return to_bronze(make_dataframe(spark, "landed_reviews", reviews), now)


def add_input(data_dir: Path, input_name: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to the named input in `data_dir`."""
    (data_dir / f"{input_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(input_name, rows),
        data_dir / f"{input_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def write_inputs(data_dir: Path, **inputs: Sequence[dict]) -> str:
    """Create a data directory with two Parquet files per input. Omitted inputs are empty."""
    for input_name in INPUT_SCHEMAS:
        for file_index in (0, 1):
            add_input(data_dir, input_name, inputs.get(input_name, [])[file_index::2])
    return str(data_dir)


def to_local_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def write_landing_file(landing_dir: str, file_name: str, *lines: str) -> None:
    """Write lines to a plain text file in a landing directory."""
    to_local_path(landing_dir).mkdir(parents=True, exist_ok=True)
    (to_local_path(landing_dir) / file_name).write_bytes(
        "".join(f"{text}\n" for text in lines).encode()
    )


_IDS = [None, "", " a", "a", "A", "é", "￮", "😀", "a|b"]
_FILE_NAMES = [
    "reviews_0.jsonl",
    "Electronics.jsonl",
    "electronics.jsonl",
    "Home_and_Kitchen+Electronics.jsonl",
    "_Home_and_Kitchen 100% é=1.jsonl",
    "[a]{b}*%41.jsonl",
]
_EDGE_CASE_VALUES = {
    "event_id": [*_IDS, *[None] * 20, *(f"e{n}" for n in range(150))],
    "user_id": [*_IDS, *(f"u{n}" for n in range(8))],
    "product_id": [*_IDS, None, None, *["hot"] * 8, *(f"p{n}" for n in range(6))],
    "asin": [None, None, "p1", "only-asin"],
    "parent_asin": [None, "", "family", "Family", "p2"],
    "event_type": [None, "review", "review", "view", "Review", ""],
    "rating": [
        None,
        -1.0,
        0.0,
        0.5,
        1.0,
        1.5,
        2.0,
        3.0,
        3.0,
        3.5,
        4.0,
        4.0,
        4.25,
        5.0,
        5.0,
        5.0,
        5.0,
        5.5,
    ],
    "category": [
        None,
        None,
        None,
        "",
        "  ",
        E,
        E,
        E,
        H,
        H,
        f" {E} ",
        "electronics",
        "Electrónica",
        "a/b=c%20",
        "007",
    ],
    "timestamp": [
        *(
            None,
            -1,
            0,
            999,
            T0 // 1000,
            T0 * 1000,
            253_402_300_799_999,
            253_402_300_800_000,
            -(2**63),
            2**63 - 1,
        ),
        *(T0, T0 + 1, T0 + 120, T0 + 4 * DAY, 1_672_531_199_999, 1_672_531_200_000),
        *(T0 - days * DAY for days in (28, 29, 340, 380, 700, 1100)),
    ],
    "verified_purchase": [None, True, False],
    "helpful_vote": [None, 0, 0, 1, 7, -3, 2**31 - 1, 2**31, -(2**31) - 1],
    "data_source": [None, "reviews_2023", " "],
    "ingestion_ts": [
        None,
        "soon",
        "2024-03-20T10:00:00.5+00:00",
        "2024-03-21T23:59:30Z",
        "2024-03-25T03:00:00+05:30",
    ],
    "_kafka_partition": [None, 0, 0, 1, 2**31],
    "_kafka_offset": [None, *range(0, 140, 3), 63, 64, 65, 2**22, 2**43 + 1, 2**50],
    "_kafka_topic": [None, REVIEW_TOPIC, REVIEW_TOPIC, "other"],
    "text": [
        None,
        "",
        "  ",
        "\n",
        "Great <b>sound</b>",
        "broken\tagain",
        "壊れた 😀",
        "fine " * 3000 + "broken",
    ],
    "title": [None, "", "Superb", "awful"],
}
_EDGE_CASE_TEXTS = [
    *(
        "",
        " \t ",
        "not json",
        '{"user_id": "a", "rat',
        "[]",
        '[{"user_id": "a"}]',
        "7",
        "null",
        '"text"',
        "{}",
    ),
    *(
        '{"user_id": "a"} junk',
        '{"user_id": "a"}{"user_id": "b"}',
        "{'user_id': 'a'}",
        ' {"user_id": "a"} ',
    ),
    '{"event_id": 5, "user_id": true, "product_id": {"id":[1,2]}, "rating": 4, "category": ["x"]}',
    '{"event_id": "q", "user_id": "a", "product_id": "p1", "rating": "4.0", "verified_purchase": "yes"}',
    '{"event_id": "r", "user_id": "a", "product_id": "p1", "rating": 2, "helpful_vote": 2.5, "timestamp": "1"}',
    '{"user_id": "a", "helpful_vote": 9223372036854775808, "rating": [5], "images": [], "client": {"os": "x"}}',
    '{"user_id": "\\u00e9\\n", "rating": null, "locale": "de-DE", "_kafka_offset": 1.5}',
]


def make_edge_case_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input from small pools of edge-case values, to combine duplicates, ties and nulls."""
    rng = random.Random(seed)

    def random_record(schema=REVIEW_SCHEMA) -> dict:
        return {field: rng.choice(_EDGE_CASE_VALUES[field]) for field in schema}

    def random_line(schema) -> str:
        record = {
            field: value
            for field, value in random_record(schema).items()
            if value is not None or rng.random() < 0.5
        }
        return (
            rng.choice(_EDGE_CASE_TEXTS)
            if rng.random() < 0.15
            else json.dumps(record, ensure_ascii=False)
        )

    def random_time_near(day: int) -> datetime:
        return datetime(2024, 3, day, tzinfo=UTC) + timedelta(
            seconds=rng.choice([-200_000, -30, -0.001, 0, 29, 9e4])
        )

    def random_review(**overrides) -> dict:
        return {
            **random_record(),
            "file_name": rng.choice(_FILE_NAMES),
            "landed_at": random_time_near(22),
            **overrides,
        }

    reviews = [random_review() for _ in range(1500)] + [
        random_review(rating=float(text)) for text in ("nan", "inf", "-inf")
    ]
    lines = [
        {
            "file_name": name,
            "line_no": 3 * line_index,
            "line": random_line(REVIEW_SCHEMA),
            "landed_at": random_time_near(31) if file_index % 2 else NOW,
        }
        for file_index, name in enumerate(_FILE_NAMES)
        for line_index in range(100)
    ]
    lines.append(
        {"file_name": "only_blank.jsonl", "line_no": 1, "line": " ", "landed_at": NOW}
    )
    payloads = [random_line(EVENT_SCHEMA) for _ in range(500)] + [
        None,
        b'{"user_id": "\xff"}',
        '{\n  "user_id": "a"\r\n}\n',
    ]
    messages = [
        make_message(
            offset + (2**40 if offset % 7 == 0 else 0),
            payload,
            offset % 3,
            random_time_near(28),
        )
        for offset, payload in enumerate(payloads + payloads[:100])
    ]
    titles = [
        {
            "product_id": product_id,
            "title": rng.choice([None, "", "Z", "é"]),
            "updated_at": rng.choice([None, NOW]),
        }
        for product_id in rng.choices([*_IDS[1:], "hot", "p1", "unreviewed"], k=25)
    ]
    return {
        "landed_reviews": reviews + reviews[:100],
        "landing_lines": lines,
        "topic_messages": messages,
        "consumer_offsets": [
            make_commit(0, 90),
            make_commit(1, 2**41),
            make_commit(2, 50, "auditor"),
            make_commit(0, 5, topic="other"),
        ],
        "product_titles": titles,
    }
