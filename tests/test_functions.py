"""Tests for column expressions. The malformed JSON is synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.functions import json_text, labels, measures, times
from starmill.schemas import CATEGORIES
from tests.samples import T0, E, H


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, sql_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {sql_type}"
        ).coalesce(1)
        assert dict(input_df.select("x", column_fn(F.col("x"))).collect()) == expected

    return assert_mapping


def test_sentiment_is_neutral_only_for_exactly_three_stars(check):
    expected = {
        1.0: "negative",
        2.9: "negative",
        3.0: "neutral",
        3.5: "negative",
        4.0: "positive",
        5.0: "positive",
    }
    check(labels.sentiment, "double", expected)


def test_find_first_label_is_case_sensitive_and_respects_list_order(check):
    expected = {f"{H}_{E}.jsonl": E, f"x{H}x": H, "electronics.jsonl": None, None: None}
    check(lambda name: labels.find_first_label(name, CATEGORIES), "string", expected)


@pytest.mark.parametrize(("precision", "kept"), [("millis", 999), ("seconds", 0)])
def test_epoch_millis_to_timestamp_supports_years_1970_to_9999(check, precision, kept):
    max_millis = times.MAX_EPOCH_MILLIS
    expected = {
        None: None,
        -1: None,
        0: 0,
        T0 + 999: T0 + kept,
        max_millis: max_millis - 999 + kept,
        max_millis + 1: None,
        2**62: None,
    }
    check(
        lambda millis: F.unix_millis(
            times.epoch_millis_to_timestamp(millis, precision)
        ),
        "bigint",
        expected,
    )


def test_utc_functions_ignore_session_time_zone(check):
    check(
        lambda millis: times.format_utc_timestamp(F.timestamp_millis(millis)),
        "bigint",
        {T0 + 5: "2023-11-14 22:13:20"},
    )
    check(
        lambda millis: times.utc_date(F.timestamp_millis(millis)),
        "bigint",
        {T0: date(2023, 11, 14)},
    )
    check(
        lambda millis: times.utc_month(F.timestamp_millis(millis)),
        "bigint",
        {-1: date(1969, 12, 1)},
    )


def test_date_key_and_is_weekend(check):
    check(times.date_key, "date", {date(2024, 2, 9): 20240209})
    check(
        times.is_weekend,
        "date",
        {date(2023, 11, day): day in (18, 19) for day in range(17, 21)},
    )


def test_parse_zoned_timestamp_requires_time_zone_and_valid_date(check):
    expected = {
        "1970-01-01T01:00:07+01:00": 7,
        "1970-01-01T00:00:09.5Z": 9,
        "1970-01-01T00:00:00": None,
    }
    check(
        lambda text: F.unix_seconds(times.parse_zoned_timestamp(text)),
        "string",
        expected | {"2024-13-01T00:00:00Z": None},
    )


def test_ratios_round_half_away_from_zero(check):
    check(
        lambda numerator: measures.rounded_ratio(numerator, F.lit(40)),
        "int",
        {41: 1.03, -41: -1.03, 1: 0.03},
    )
    check(
        lambda denominator: measures.percentage(F.lit(23), denominator),
        "int",
        {160: 14.38, 0: None},
    )


def test_is_object_accepts_exactly_one_strict_json_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r\n', '{"a": "}"}']
    invalid = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    check(
        json_text.is_object,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_member_types_identifies_every_json_type(check):
    string_cases = dict.fromkeys(
        map(json.dumps, ["1", "", "true", '": [', "\\", '\n"' * 20_000]), "string"
    )
    non_string_cases = {
        "-1": "number",
        "1e400": "number",
        "false": "boolean",
        '["a"]': "array",
        "null": "null",
        "{}": "object",
    }
    expected = {
        f'{{"a\\"" : {value}}}': [('a"', json_type)]
        for value, json_type in (string_cases | non_string_cases).items()
    }
    check(json_text.member_types, "string", expected)


@pytest.mark.parametrize(
    "text",
    [
        "{}",
        "{ \n }\n",
        '\t{"a": 2.0,\r\n "b": {"c": {}}}',
        '{"n": "old"}',
        '{"a": "say \\"n\\"\\n", "n": 1, "b": 2.0, "c": null, "d": {"n": [1], "n": 2}, "é": "7"}',
    ],
)
def test_upsert_members_preserves_other_members_and_returns_single_line(spark, text):
    result = (
        spark.range(1)
        .select(json_text.upsert_members(F.lit(text), {"n": F.lit(7)}))
        .first()[0]
    )
    actual_members = json.loads(result, object_pairs_hook=list, parse_float=str)
    other_members = [
        pair
        for pair in json.loads(text, object_pairs_hook=list, parse_float=str)
        if pair[0] != "n"
    ]
    assert actual_members == [*other_members, ("n", 7)]
    assert result.splitlines() == [result]
