"""Format pairs of chosen and rejected conversations for preference training.

The longest common prefix of turns is rendered once as the prompt. The remaining turns on each side form its completion,
with a loss mask that is 1 only on assistant tokens.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import CHUNK_BYTES, ColumnData, map_batches
from starmill.llm.tokens import Vocabulary
from starmill.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_skewed_lookup,
)
from starmill.sources.scratch import checkpoint_to_parquet

SEGMENT_TURNS = 1024

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, `after_role`, text, `end`, `after_turn`. Defaults to ChatML.

    The two special tokens use the first ids after the vocabulary, so they cannot be injected through literal text.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    *,
    segment_turns: int = SEGMENT_TURNS,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair conversations by id and format them. Both inputs have one row per turn, with `turn`, `role` and `text`.

    The output has the texts `prompt`, `chosen` and `rejected`, their token ids (`prompt_ids`, ...), `chosen_mask`,
    `rejected_mask`, `prompt_turns`, and `usable` (whether both completions contain an assistant turn). Loss masks cover
    the assistant's texts and their end tokens. Turns match if their number, role and text are equal.

    A pair is normally one row with `segment` 0. Turns numbered `segment_turns` or higher go into additional rows, whose
    columns concatenate in `segment` order. This preserves conversations of any length without collecting them in a
    single task. Texts are never split or truncated.

    Identical conversations produce only a prompt, and a missing side is empty; neither case is usable. Null roles and
    texts become empty strings, null ids form one conversation, and null turn numbers become -1. Rows are deduplicated,
    and distinct rows with the same turn number are ordered by role and text. Other columns are ignored, and empty input
    gives empty output.
    """
    inputs = zip(_SIDES, (chosen, rejected), strict=True)
    turns_df = functools.reduce(
        DataFrame.union,
        (_prepare_turns(df, side, id_column, segment_turns) for side, df in inputs),
    )
    # Union multi-segment divergence points as rows with a null turn; a join would shuffle the texts a second time.
    grouped = turns_df.unionByName(
        _multi_segment_divergence(turns_df, template), allowMissingColumns=True
    ).groupBy("id", "segment")
    turn_sets = (
        F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text")))
        for side in _SIDES
    )
    segments_df = grouped.agg(
        F.min("fork"), F.min("usable"), *map(F.sort_array, turn_sets)
    )
    segments_df = segments_df.toDF("id", "segment", "fork", "usable", *_SIDES)
    divergence_df = segments_df.withColumn(
        "fork", F.least("fork", F.array_min(F.zip_with(*_SIDES, _divergent_turn)))
    )

    def is_prompt_turn(turn: Column) -> Column:
        return F.col("fork").isNull() | (turn["turn"] < F.col("fork"))

    completions = {
        side: F.filter(side, lambda turn: ~is_prompt_turn(turn)) for side in _SIDES
    }
    split_df = divergence_df.withColumns(
        {"prompt": F.filter("chosen", is_prompt_turn), **completions}
    )
    has_response = (
        F.array_contains(f"{side}.role", template.trained_role) for side in _SIDES
    )
    split_df = split_df.withColumn(
        "usable", F.coalesce("usable", F.least(*has_response))
    )
    schema = [
        f"id {turns_df.dtypes[0][1]}, segment long, usable boolean, prompt_turns int",
        *(f"{part} string, {part}_ids array<int>" for part in _PARTS),
        *(f"{side}_mask array<tinyint>" for side in _SIDES),
    ]
    formatted_df = map_batches(
        split_df,
        functools.partial(_format_batches, vocabulary, template),
        ", ".join(schema),
    )
    return formatted_df.withColumnRenamed("id", id_column)


def _prepare_turns(
    df: DataFrame, side: str, id_column: str, segment_turns: int
) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn")
    string_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns_df = df.select(
        F.col(id_column).alias("id"), F.lit(side).alias("side"), turn, *string_columns
    )
    return turns_df.withColumn("segment", F.expr(f"turn div {segment_turns}"))


def _divergent_turn(chosen: Column, rejected: Column) -> Column:
    return F.when(
        ~chosen.eqNullSafe(rejected), F.least(chosen["turn"], rejected["turn"])
    )


def _multi_segment_divergence(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each segment of multi-segment pairs with the pair's first divergent turn (`fork`) and `usable` flag."""
    long_pair_ids_df = broadcast_if_small(
        checkpoint_to_parquet(turns_df.filter("segment != 0").select("id").distinct())
    )
    hashed_df = join_null_safe(
        turns_df.withColumn("text", F.unhex(F.md5("text"))), long_pair_ids_df, ["id"]
    )
    by_content = hashed_df.groupBy("id", "segment", "turn", "role", "text")
    side_flags_df = by_content.agg(
        *(F.bool_or(F.col("side") == side).alias(side) for side in _SIDES)
    )
    first_divergence = F.min(
        F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))
    ).alias("fork")
    response_turns = (
        F.when(F.col(side) & (F.col("role") == template.trained_role), F.col("turn"))
        for side in _SIDES
    )
    last_responses = (
        F.max(turn).alias(side)
        for turn, side in zip(response_turns, _SIDES, strict=True)
    )
    segments_df = checkpoint_to_parquet(
        side_flags_df.groupBy("id", "segment").agg(first_divergence, *last_responses)
    )

    is_usable = F.coalesce(
        (F.max("chosen") >= F.min("fork")) & (F.max("rejected") >= F.min("fork")),
        F.lit(False),
    )
    pairs_df = segments_df.groupBy("id").agg(
        F.min("fork").alias("fork"),
        is_usable.alias("usable"),
        F.count("*").alias("rows"),
    )
    return join_skewed_lookup(
        segments_df.select("id", "segment"),
        pairs_df,
        ["id"],
        weight=F.col("rows"),
        spread_by=["segment"],
    )


def _format_batches(
    vocabulary: Vocabulary, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnData]:
    for batch in batches:
        rows_per_chunk = CHUNK_BYTES * len(batch) // max(batch.nbytes, 1) + 1
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch[start : start + rows_per_chunk]
            columns = {name: chunk[name] for name in ("id", "segment", "usable")}
            for part in _PARTS:
                rendered = _apply_chat_template(chunk[part], vocabulary, template)
                columns[part], columns[f"{part}_ids"], columns[f"{part}_mask"] = (
                    rendered
                )
            yield columns | {"prompt_turns": chunk["prompt"].value_lengths()}


def _apply_chat_template(
    conversations: pa.Array, vocabulary: Vocabulary, template: ChatTemplate
) -> tuple[list, pa.Array, pa.Array]:
    """Return the rendered text, token ids and loss mask for each list of turns."""
    turns = conversations.flatten()
    turn_offsets = arrays.lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    parts = [
        (role + template.after_role, text, template.after_turn)
        for role, text in zip(roles, texts, strict=True)
    ]
    rendered = [
        f"{template.start}{header}{text}{template.end}{suffix}"
        for header, text, suffix in parts
    ]

    # Tokenize each part separately so that no token crosses a mask boundary.
    ids, offsets = vocabulary.encode(
        pa.array([part for turn in parts for part in turn], pa.large_string())
    )
    is_trained_role = np.array(
        [role == template.trained_role for role in roles], np.int8
    )
    special_token_positions = offsets[:-1].reshape(-1, 3)[:, [0, 2]].ravel()
    ids = np.insert(
        ids,
        special_token_positions,
        np.tile([vocabulary.size, vocabulary.size + 1], len(roles)),
    )
    loss_mask = np.repeat(
        np.outer(is_trained_role, [0, 1, 0]).ravel(), np.diff(offsets)
    )
    loss_mask = np.insert(
        loss_mask, special_token_positions, np.outer(is_trained_role, [0, 1]).ravel()
    )
    token_offsets = offsets[3 * turn_offsets] + 2 * turn_offsets
    return (
        [
            "".join(rendered[start:end])
            for start, end in zip(turn_offsets[:-1], turn_offsets[1:], strict=True)
        ],
        arrays.to_lists(ids.astype(np.int32), token_offsets),
        arrays.to_lists(loss_mask.astype(np.int8), token_offsets),
    )
