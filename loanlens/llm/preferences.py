"""Formatting pairs of a chosen and a rejected conversation for preference training, with built-in functions only.

The turns that both conversations start with are rendered once, as the prompt. What follows on each side is a
completion, with a mask that tells which of its characters the model should be trained on.

The fork is found on digests, so the texts are shuffled once. A row holds a bounded range of turns, so that even an
endless conversation is spread over many tasks; an ordinary one is a single row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.corpus import text_or_empty
from loanlens.operators.lookup import lookup
from loanlens.sources.scratch import checkpoint_to_table

SIDES = ("chosen", "rejected")

_NULL_TURN = -(2**63)


@dataclass(frozen=True)
class ChatTemplate:
    """A message reads ``role_start``, role, ``role_end``, text, ``message_end``, ``separator``; by default ChatML."""

    role_start: str = "<|im_start|>"
    role_end: str = "\n"
    message_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair the conversations of two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by their id.

    The result has these columns:

    - ``conv_id``, and ``part``: a row holds the turns whose number divided by ``turns_per_part`` gives the part.
    - ``fork_turn``: the lowest turn at which the sides differ in role or text, or that only one has; null if none.
    - ``prompt``, and ``n_prompt_messages``: the messages before the fork.
    - ``chosen`` and ``rejected``: each side's messages from the fork on.
    - ``chosen_mask`` and ``rejected_mask``: half-open spans of code points in those, one over the text and the end
      marker of each message of the trained role.
    - ``is_trainable``: whether both sides have such a message after the fork, in any part.

    A null text is empty, a null role is ``missing_role``, and a null id is an id like any other. A null turn comes
    before all others, as the lowest bigint. Repeated rows count once. Different messages with one turn number are
    ordered by role and text, and must all be on both sides for the turn to be shared. Other columns are ignored.
    """
    messages = _prepare_messages(chosen, 1, template, turns_per_part).union(
        _prepare_messages(rejected, 2, template, turns_per_part)
    )
    message = F.struct("turn", "role", "text")
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == bit, message))).alias(side)
        for bit, side in enumerate(SIDES, 1)
    )
    parts = (
        messages.unionByName(
            _find_fork_turns(messages, template), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            F.min("fork_turn").alias("fork_turn"),
            F.bool_or("is_trainable").alias("is_trainable"),
            *sides,
        )
    )

    def is_shared(one: Column) -> Column:
        return F.coalesce(one["turn"] < F.col("fork_turn"), F.lit(True))

    split = parts.withColumn("shared", F.filter("chosen", is_shared))
    split = split.withColumns(
        {side: F.filter(side, lambda one: ~is_shared(one)) for side in SIDES}
    )
    split = split.withColumns(
        {f"{side}_mask": _mask(F.col(side), template) for side in SIDES}
    )
    return split.select(
        "conv_id",
        "part",
        "fork_turn",
        F.size("shared").alias("n_prompt_messages"),
        _render_messages(F.col("shared"), template).alias("prompt"),
        *(_render_messages(F.col(side), template).alias(side) for side in SIDES),
        *(f"{side}_mask" for side in SIDES),
        "is_trainable",
    )


def _prepare_messages(
    conversations: DataFrame, side_bit: int, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    numbered = conversations.select(
        "conv_id",
        F.lit(side_bit).alias("side"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN)).alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    return numbered.withColumn(
        "part", F.expr(f"greatest(turn, 0) DIV {turns_per_part:d}")
    )


def _find_fork_turns(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """``fork_turn`` and ``is_trainable`` of each conversation, in one row for each of its parts."""
    is_reply = (F.col("role") == template.trained_role).alias("is_reply")
    digest = F.unhex(F.md5(F.concat(F.md5("role"), "text")))
    on_sides = messages.groupBy("conv_id", "part", "turn", is_reply, digest).agg(
        F.bit_or("side").alias("sides")
    )
    last_replies = (
        F.max(
            F.when(
                F.col("is_reply") & (F.col("sides").bitwiseAND(bit) != 0), F.col("turn")
            )
        ).alias(side)
        for bit, side in enumerate(SIDES, 1)
    )
    first_difference = F.min(
        F.when(F.bit_count("sides") < len(SIDES), F.col("turn"))
    ).alias("fork_turn")
    parts = checkpoint_to_table(
        on_sides.groupBy("conv_id", "part").agg(first_difference, *last_replies),
        "forks",
    )

    both_reply = (F.max("chosen") >= F.min("fork_turn")) & (
        F.max("rejected") >= F.min("fork_turn")
    )
    whole = parts.groupBy("conv_id").agg(
        F.min("fork_turn").alias("fork_turn"),
        F.coalesce(both_reply, F.lit(False)).alias("is_trainable"),
    )
    return lookup(parts.select("conv_id", "part"), whole, ["conv_id"], "inner")


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.role_start), message["role"], F.lit(template.role_end)
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    ending = F.lit(template.message_end + template.separator)
    return F.concat_ws(
        "",
        F.transform(
            messages,
            lambda one: F.concat(_render_header(one, template), one["text"], ending),
        ),
    )


def _mask(messages: Column, template: ChatTemplate) -> Column:
    """Spans are counted, not searched for, so a text that imitates the template's markers cannot shift them."""

    def advance(state: Column, message: Column) -> Column:
        start = state["length"] + F.length(_render_header(message, template))
        end = start + F.length(message["text"]) + len(template.message_end)
        with_span = F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(message["role"] == template.trained_role, with_span).otherwise(
            state["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    nothing = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(messages, nothing, advance, lambda state: state["spans"])
