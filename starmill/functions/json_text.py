"""Strict parsing, validation and editing of strings that should each contain one JSON object."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.schemas import Schema, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER_FIELD = "_starmill_end_of_text"
_CORRUPT_RECORD_FIELD = "_starmill_corrupt_text"
_JSON_WHITESPACE = " \t\r\n"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)
_TOKEN_PATTERN = rf'"{_STRING_BODY_PATTERN}"|[^"\[\]{{}},]++|[\[\]{{}},]'
# Maps a value's first character to its JSON type, after string values have been emptied. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_with_end_marker(text: Column, schema: Schema) -> Column:
    """Parse `[text, end marker]` into an array of structs, for use with `extract_parsed_object`.

    Spark's parser stops after the first value, so it would accept `{...} junk` or two concatenated objects.
    The end marker is the second element only when the text is exactly one value.
    """
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER_FIELD}":true}}]'))
    return F.from_json(
        json_array,
        f"array<struct<{to_ddl({**schema, _END_MARKER_FIELD: 'boolean'})}>>",
        STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(parsed: Column) -> Column:
    """Return the object parsed by `parse_with_end_marker`, or null if the text was not exactly one object."""
    return F.when(F.get(parsed, 1)[_END_MARKER_FIELD], F.get(parsed, 0))


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object. The result is never null."""
    starts_with_brace = F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith("{")
    return F.coalesce(
        starts_with_brace
        & F.get(parse_with_end_marker(text, {}), 1)[_END_MARKER_FIELD],
        F.lit(False),
    )


def has_type_mismatch(text: Column, schema: Schema) -> Column:
    """Return whether parsing the JSON object with `schema` would lose a value because of a type mismatch."""
    options = {
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    }
    return F.from_json(
        text, to_ddl({**schema, _CORRUPT_RECORD_FIELD: "string"}), options
    )[_CORRUPT_RECORD_FIELD].isNotNull()


def member_types(text: Column) -> Column:
    """Return an object's top-level members as `key` and `value` entries, where `value` is the JSON type name.

    The type is one of string, number, boolean, array, object or null.
    """

    def infer_json_type(key: Column, value: Column) -> Column:
        type_name = F.when(value.isNull(), "null")
        for first_char, json_type in _TYPE_BY_FIRST_CHAR.items():
            type_name = type_name.when(
                F.substring(value, 1, 1) == first_char, json_type
            )
        return type_name.otherwise("number")

    # Empty the string values first: parsed as text, the string "4" and the number 4 are indistinguishable.
    with_empty_strings = F.regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3")
    return F.map_entries(
        F.transform_values(_parse_members(with_empty_strings), infer_json_type)
    )


def upsert_members(text: Column, updates: Mapping[str, Column]) -> Column:
    """Return the JSON object on one line, with `updates` appended and existing members of the same names removed.

    The text must be a valid object. Its other members are preserved byte for byte.
    """
    # In valid JSON, a line break can only be whitespace between tokens.
    single_line = F.replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    raw_members = F.regexp_extract(single_line, r"(?s)\{\s*+(.*)\}", 1)
    may_conflict = reduce(operator.or_, (text.contains(name) for name in updates))
    retained_members = F.when(
        may_conflict, _drop_members(raw_members, list(updates))
    ).otherwise(raw_members)
    suffix = F.substr(
        F.to_json(F.struct(*(value.alias(name) for name, value in updates.items()))),
        F.lit(2),
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", F.array_remove(F.array(retained_members, suffix), "")),
    )


def _parse_members(text: Column) -> Column:
    """Parse an object into a map in member order, with strings unquoted and all other values as JSON text."""
    return F.from_json(text, "map<string, string>", STRICT_JSON_OPTIONS)


def _drop_members(members: Column, keys: list[str]) -> Column:
    """Remove the members with the given `keys` from a single line of comma-separated JSON members."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        text = F.concat(
            acc["text"], F.when((token == ",") & (depth == 0), "\n").otherwise(token)
        )
        return F.struct(depth.alias("depth"), text.alias("text"))

    def should_keep(member: Column) -> Column:
        return ~F.get(
            F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0
        ).isin(keys)

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    member_lines = F.aggregate(
        F.regexp_extract_all(members, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        append_token,
    )["text"]
    return F.array_join(F.filter(F.split(member_lines, "\n"), should_keep), ",")
