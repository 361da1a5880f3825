"""Chat formatting by perspective rotation: one training sample for each participant of a dialogue.

In a participant's sample, their turns take the assistant role, other speakers become named users,
and system turns keep their role. The loss mask covers that participant's messages, including the
end token. Everything runs in the JVM.

A dialogue with more than ``max_turns`` turns is split into consecutive parts without dropping any
turns. Only these dialogues need a distributed sort; all others are shuffled once.

Edge cases: turns are ordered by ``turn``, nulls last, then by speaker and text. Identical rows are
deduplicated. Null text becomes an empty message. A null speaker is an unnamed user and gets no
sample. Rows with a null ``conv_id`` form one dialogue. A dialogue with no participants produces no
rows. Special tokens inside a text or name are escaped by inserting a space, so that they cannot be
mistaken for a turn boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import integer_divide
from threadtally.llm.columns import null_to_empty, span, total_span_length
from threadtally.operators.frames import select_with_barrier
from threadtally.operators.ordered import range_partition
from threadtally.sources.scratch import materialize

MAX_TURNS = 1000
SYSTEM_ROLE = "system"

# Special tokens of the ChatML template.
_START_TOKEN = "<|im_start|>"
_END_TOKEN = "<|im_end|>"
_ASSISTANT_HEADER = f"{_START_TOKEN}assistant\n"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", max_turns: int = MAX_TURNS
) -> DataFrame:
    """Build a ChatML training sample for each participant and dialogue part.

    ``turns_df`` needs the columns ``conv_id``, ``turn``, ``text`` and the one named by
    ``speaker_col``. Returns ``(conv_id, perspective, part, n_turns, text, mask_spans,
    n_trained_chars)``. The spans are the zero-based, end-exclusive character ranges to train on.
    """
    samples_df = _parts_by_perspective(turns_df, speaker_col, max_turns)
    messages = F.transform(
        "turns", lambda turn: _format_message(turn, F.col("perspective"))
    )
    rendered_df = select_with_barrier(
        samples_df, "dialogue", "perspective", "part", messages.alias("messages")
    )
    return rendered_df.select(
        "dialogue.conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        _mask_spans(F.col("messages")).alias("mask_spans"),
    ).withColumn("n_trained_chars", total_span_length("mask_spans"))


def _parts_by_perspective(
    turns_df: DataFrame, speaker_col: str, max_turns: int
) -> DataFrame:
    """Return ``(dialogue, part, turns, perspective)`` rows with up to ``max_turns`` sorted turns."""
    sortable_turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        "text",
    )
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("dialogue"), sortable_turn.alias("turn")
    )
    turn_counts_df = keyed_df.groupBy("dialogue").count()
    long_dialogues_df = materialize(
        turn_counts_df.where(F.col("count") > max_turns).select("dialogue")
    )

    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda name: name != SYSTEM_ROLE
    )
    single_part_df = (
        keyed_df.join(long_dialogues_df, "dialogue", "left_anti")
        .groupBy("dialogue")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .withColumns(
            {"part": F.lit(0).cast("long"), "perspective": F.explode(participants)}
        )
    )
    if long_dialogues_df.isEmpty():
        return single_part_df
    return single_part_df.unionByName(
        _split_long_dialogues(
            keyed_df.join(long_dialogues_df, "dialogue", "left_semi"), max_turns
        )
    )


def _split_long_dialogues(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split dialogues that are too long for one task, returning a row per part and participant."""
    partitioned = range_partition(turns_df.distinct(), "turn", by=["dialogue"])
    parts_df = (
        partitioned.numbered("place")
        .groupBy(
            "dialogue", integer_divide(F.col("place") - 1, max_turns).alias("part")
        )
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    speakers_df = partitioned.rows.select(
        "dialogue", F.col("turn.speaker").alias("perspective")
    )
    # Materialize this side so that Spark can split skewed partitions in the join.
    participants_df = materialize(
        speakers_df.where(F.col("perspective") != SYSTEM_ROLE).distinct()
    )
    return parts_df.join(participants_df, "dialogue")


def _format_message(turn: Column, perspective: Column) -> Column:
    """Format a turn for the sample of ``perspective``, returning a ``(text, is_own)`` struct."""
    is_assistant = turn.speaker.eqNullSafe(perspective)
    name = F.translate(_escape_special_tokens(turn.speaker), "\r\n", "  ")
    header = (
        F.when(is_assistant, _ASSISTANT_HEADER)
        .when(turn.speaker == SYSTEM_ROLE, f"{_START_TOKEN}{SYSTEM_ROLE}\n")
        .when(turn.speaker.isNull(), f"{_START_TOKEN}user\n")
        .otherwise(F.concat(F.lit(f"{_START_TOKEN}user name="), name, F.lit("\n")))
    )
    text = F.concat(
        header,
        _escape_special_tokens(null_to_empty(turn.text)),
        F.lit(f"{_END_TOKEN}\n"),
    )
    return F.struct(text.alias("text"), is_assistant.alias("is_own"))


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _mask_spans(messages: Column) -> Column:
    """Return assistant message spans in the joined text, excluding headers and trailing newlines."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc.length + F.length(message.text)
        assistant_span = span(acc.length + len(_ASSISTANT_HEADER), end - 1)
        spans = F.when(
            message.is_own, F.array_append(acc.spans, assistant_span)
        ).otherwise(acc.spans)
        return F.struct(end.alias("length"), spans.alias("spans"))

    state_type = "struct<length: int, spans: array<struct<start: int, end: int>>>"
    return F.aggregate(
        messages, F.struct(F.lit(0), F.array()).cast(state_type), accumulate_spans
    ).spans
