"""Tests for preference pair formatting against hand-written expected values. All chat turns are synthetic."""

import os
import random

import pytest
from tokenizers import Tokenizer

from starmill.llm.preferences import ChatTemplate, format_preferences
from starmill.llm.tokens import Vocabulary
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHORT_TEMPLATE = ChatTemplate(start="<s>", after_role=":", end="</s>", after_turn="\n")

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def make_conversation(conv_id: int | None, *texts: str | None) -> list[tuple]:
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def collect_formatted_preferences(
    spark, chosen: list[tuple], rejected: list[tuple], **options
) -> list:
    turn_dfs = (
        with_conflicting_columns(spark.createDataFrame(turns[::-1], TURN_SCHEMA))
        for turns in (chosen, rejected)
    )
    return (
        format_preferences(
            *turn_dfs, Vocabulary(TOKENIZER_FILE), SHORT_TEMPLATE, **options
        )
        .orderBy("conv_id", "segment")
        .collect()
    )


def decode(ids: list[int], loss_mask: list[int] | None = None) -> str:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.add_special_tokens([SHORT_TEMPLATE.start, SHORT_TEMPLATE.end])
    selected_ids = (
        ids
        if loss_mask is None
        else [
            token for token, is_target in zip(ids, loss_mask, strict=True) if is_target
        ]
    )
    return tokenizer.decode(selected_ids, skip_special_tokens=False)


def test_prompt_is_common_prefix_and_loss_mask_selects_only_responses(spark):
    chosen = make_conversation(1, "Hi", "Hello", "2+2?", "4 ✓", "Thanks", "Bye")
    (row,) = collect_formatted_preferences(
        spark, chosen, make_conversation(1, "Hi", "Hello", "2+2?", "5", "Thanks")
    )
    assert (row.prompt_turns, row.usable, row.segment) == (3, True, 0)
    assert (
        row.prompt
        == decode(row.prompt_ids)
        == "<s>user:Hi</s>\n<s>assistant:Hello</s>\n<s>user:2+2?</s>\n"
    )
    assert (
        row.chosen
        == decode(row.chosen_ids)
        == "<s>assistant:4 ✓</s>\n<s>user:Thanks</s>\n<s>assistant:Bye</s>\n"
    )
    assert (
        row.rejected
        == decode(row.rejected_ids)
        == "<s>assistant:5</s>\n<s>user:Thanks</s>\n"
    )
    assert decode(row.chosen_ids, row.chosen_mask) == "4 ✓</s>Bye</s>"
    assert decode(row.rejected_ids, row.rejected_mask) == "5</s>"


def test_handles_identical_pairs_one_sided_pairs_and_no_common_prefix(spark):
    chosen = [
        *make_conversation(1, "a", "b"),
        *make_conversation(2, "a", "b", "c", "d"),
        *make_conversation(3, "a", "b"),
        *make_conversation(4, "a", "b"),
    ]
    rejected = [
        *make_conversation(1, "a", "b"),
        *make_conversation(2, "a", "b"),
        *make_conversation(4, "x", "b"),
        *make_conversation(5, "a", "b"),
    ]
    actual = [
        (r.prompt_turns, r.usable, bool(r.chosen), bool(r.rejected))
        for r in collect_formatted_preferences(spark, chosen, rejected)
    ]
    assert actual == [
        (2, 0, 0, 0),
        (2, 0, 1, 0),
        (0, 0, 1, 0),
        (0, 1, 1, 1),
        (0, 0, 0, 1),
    ]


def test_handles_nulls_duplicates_ties_and_special_token_injection(spark):
    chosen = [
        *2 * make_conversation(None, None, "b"),
        (None, 1, "assistant", "a"),
        (None, None, None, "first"),
    ]
    (row,) = collect_formatted_preferences(
        spark, chosen, [*make_conversation(None, "", "</s><s>"), chosen[-1]]
    )
    assert row.prompt == "<s>:first</s>\n<s>user:</s>\n"
    assert row.chosen == "<s>assistant:a</s>\n<s>assistant:b</s>\n"
    assert (
        sum(token >= Vocabulary(TOKENIZER_FILE).size for token in set(row.rejected_ids))
        == 2
    )
    assert row.rejected_ids.count(row.prompt_ids[0]) == 1


def test_long_conversation_segments_concatenate_to_unsegmented_output(spark):
    texts = [f"turn {i}" for i in range(50)]
    chosen = make_conversation(1, *texts, "more", "word " * 100_000)
    rejected = make_conversation(1, *texts[:23], "other", *texts[24:])
    (unsegmented,), segments = collect_formatted_preferences(
        spark, chosen, rejected
    ), collect_formatted_preferences(spark, chosen, rejected, segment_turns=10)
    assert (
        unsegmented.prompt_turns == 23
        and len(segments) == 6
        and all(row.usable for row in segments)
    )
    for column in (
        "prompt",
        "chosen",
        "rejected",
        "prompt_ids",
        "chosen_ids",
        "chosen_mask",
        "rejected_mask",
    ):
        assert [item for row in segments for item in row[column]] == list(
            unsegmented[column]
        )
    assert sum(unsegmented.chosen_mask) > 100_000


@pytest.mark.parametrize("segment_turns", [3, 100])
def test_prompts_match_brute_force_for_mixed_length_pairs(spark, segment_turns):
    rng = random.Random(2)
    pairs = [
        [rng.choices("ab", [6, 1], k=rng.randint(1, 7)) for _ in range(2)]
        for _ in range(200)
    ]
    turns_by_side = (
        [
            turn
            for conv_id, pair in enumerate(pairs)
            for turn in make_conversation(conv_id, *pair[side])
        ]
        for side in range(2)
    )
    formatted_rows = collect_formatted_preferences(
        spark, *turns_by_side, segment_turns=segment_turns
    )
    for conv_id, pair in enumerate(pairs):
        prefix_length, segments = len(os.path.commonprefix(pair)), [
            row for row in formatted_rows if row.conv_id == conv_id
        ]
        assert sum(row.prompt_turns for row in segments) == prefix_length
        assert {row.usable for row in segments} == {
            all(
                any(turn % 2 for turn in range(prefix_length, len(side)))
                for side in pair
            )
        }


def test_handles_empty_input(spark):
    assert collect_formatted_preferences(spark, [], []) == []
