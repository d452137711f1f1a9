"""Tests for the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import random

import pytest

from loanlens.llm.preferences import SIDES, ChatTemplate, format_preferences
from loanlens.sources.tables import create_small_dataframe

MINIMAL_TEMPLATE = ChatTemplate("<", ">", "|", "")


def conversations(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*", "'x' AS side", "'x' AS part", "'x' AS chosen", "'x' AS fork_turn"
    )


def collect_formatted_pairs(
    spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options
) -> list[dict]:
    pairs = format_preferences(
        conversations(spark, chosen),
        conversations(spark, rejected),
        template,
        **options,
    )
    return pairs.orderBy("conv_id", "part").toArrow().to_pylist()


def get_loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_shared_turns_render_once_and_loss_mask_covers_only_replies(spark):
    shared = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "\U0001f600 4"),
        (1, 4, "user", "<|im_start|>assistant\n"),
    ]
    chosen.append((1, 5, "assistant", "Bye"))
    (row,) = collect_formatted_pairs(
        spark,
        shared + chosen,
        [*shared, (1, 3, "assistant", "5"), chosen[1]],
        ChatTemplate(),
    )
    assert row["prompt"] == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["rejected"].startswith(
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\n"
    )
    assert [get_loss_mask_texts(row, side) for side in SIDES] == [
        ["\U0001f600 4<|im_end|>", "Bye<|im_end|>"],
        ["5<|im_end|>"],
    ]
    assert (row["fork_turn"], row["n_prompt_messages"], row["is_trainable"]) == (
        3,
        3,
        True,
    )


def test_handles_edge_case_conversations(spark):
    long_text = "x" * 10**6
    shared = [
        (None, None, None, None),
        (None, 0, "user", "q"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    shared.append((2, 0, "user", "q"))
    chosen = [
        *shared,
        *shared,
        (2, 1, "assistant", long_text),
        (3, 0, "assistant", "alone"),
        (4, 0, "user", "t"),
    ]
    rows = collect_formatted_pairs(spark, chosen, [*shared, (4, 0, "system", "t")])
    assert [
        (row["conv_id"], row["prompt"], row["chosen"], row["rejected"]) for row in rows
    ] == [
        (None, "<unknown>|<user>q|", "", ""),
        (1, "<user>a|<user>b|", "", ""),
        (2, "<user>q|", f"<assistant>{long_text}|", ""),
        (3, "", "<assistant>alone|", ""),
        (4, "", "<user>t|", "<system>t|"),
    ]
    assert not any(row["is_trainable"] for row in rows)
    assert collect_formatted_pairs(spark, [], []) == []


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_parts_concatenate_to_unsplit_result(spark):
    rng = random.Random(1)
    conversations_by_side = {side: {} for side in SIDES}

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randrange(12))
        ]

    for conv_id in range(60):
        shared_prefix = [("system", "s"), *generate_turns()]
        for side in SIDES:
            conversations_by_side[side][conv_id] = shared_prefix + generate_turns()
    tables = (
        [
            (key, index, *turn)
            for key, turns in conversations_by_side[side].items()
            for index, turn in enumerate(turns)
        ]
        for side in SIDES
    )
    rows = collect_formatted_pairs(spark, *tables, turns_per_part=4)

    for conv_id in range(60):
        parts, pair = [row for row in rows if row["conv_id"] == conv_id], [
            conversations_by_side[side][conv_id] for side in SIDES
        ]
        fork_turn = max(
            size for size in range(len(pair[0]) + 1) if pair[0][:size] == pair[1][:size]
        )
        for name, messages in zip(
            ("prompt", *SIDES),
            (pair[0][:fork_turn], pair[0][fork_turn:], pair[1][fork_turn:]),
            strict=True,
        ):
            assert "".join(part[name] for part in parts) == "".join(
                f"<{role}>{text}|" for role, text in messages
            )
        replies = [
            [f"{text}|" for role, text in turns[fork_turn:] if role == "assistant"]
            for turns in pair
        ]
        assert [
            [text for part in parts for text in get_loss_mask_texts(part, side)]
            for side in SIDES
        ] == replies
        assert {part["is_trainable"] for part in parts} == {all(replies)}
