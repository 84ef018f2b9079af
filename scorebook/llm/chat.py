"""Render conversations from each speaker's perspective, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.partitioning import with_group_offsets
from scorebook.operators.joins import materialize_lookup_table

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MESSAGE_FIELDS = ("unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    own_role: str = "assistant"
    other_role: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape message delimiters in text by inserting a space, to prevent message injection."""
        for delimiter in (self.begin, self.end):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``; other
    columns are ignored. The result has ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``text`` and
    ``loss_mask``: the zero-based ``start`` and ``end`` character offsets of each assistant message body,
    including its end delimiter. System messages keep their role and are never in the loss mask. A
    conversation with only system messages produces one row with a null perspective.

    Messages are ordered by turn (nulls last), then by speaker and text. Duplicate rows are preserved. A
    null or empty speaker becomes ``unknown``, null text becomes an empty string, and rows with a null
    ``conv_id`` form one conversation. To bound row and task size, conversations with more than
    ``part_turns`` messages are split into parts, each rendered only for the speakers in that part. Empty
    input returns an empty result.
    """
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(
            F.nullif(F.col(speaker_col).cast("string"), F.lit("")),
            F.lit(UNKNOWN_SPEAKER),
        ).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = _split_conversations(messages, part_turns).groupBy("conversation", "part")
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct(*_MESSAGE_FIELDS))).alias("messages")
    )
    speakers = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)
    perspectives = parts.withColumn("perspective", F.explode_outer(speakers))
    perspectives = perspectives.withColumn(
        "rendered", F.transform("messages", lambda msg: _render_message(msg, template))
    )
    return perspectives.select(
        "conversation.conv_id",
        "part",
        "perspective",
        F.size("rendered").alias("n_turns"),
        F.array_join(
            F.transform(
                "rendered", lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
            ),
            "",
        ).alias("text"),
        _assistant_spans(F.col("rendered")).alias("loss_mask"),
    )


def _split_conversations(messages: DataFrame, part_turns: int) -> DataFrame:
    """Assign each message a ``part`` index. Offsets are computed only for conversations that need splitting."""
    oversized_keys = materialize_lookup_table(
        messages.groupBy("conversation")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    unsplit_messages = messages.join(
        oversized_keys, "conversation", "left_anti"
    ).withColumn("part", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_messages
    group_cols = ["conversation", *_MESSAGE_FIELDS]
    message_counts = (
        messages.join(oversized_keys, "conversation", "left_semi")
        .groupBy(*group_cols)
        .count()
    )
    message_runs = with_group_offsets(
        message_counts, "conversation", _MESSAGE_FIELDS, "offset", size="count"
    )
    first_pos = F.col("offset")
    last_pos = F.expr("offset + count - 1")
    message_runs = message_runs.withColumn(
        "part",
        F.explode(
            F.sequence(F.floor(first_pos / part_turns), F.floor(last_pos / part_turns))
        ),
    )
    part_start = F.col("part") * part_turns
    positions = F.sequence(
        F.greatest(first_pos, part_start),
        F.least(last_pos, part_start + part_turns - 1),
    )
    return unsplit_messages.unionByName(
        message_runs.withColumn("place", F.explode(positions)).select(
            *group_cols, "part"
        )
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    is_assistant = message.speaker.eqNullSafe(F.col("perspective"))
    speaker_name = F.regexp_replace(message.speaker, r"\s", "_")
    role = F.when(is_assistant, template.own_role).when(
        message.speaker == SYSTEM, SYSTEM
    )
    role = role.otherwise(
        F.concat(F.lit(template.other_role), template.defused(speaker_name))
    )
    return F.struct(
        F.concat(F.lit(template.begin), role, F.lit("\n")).alias("head"),
        F.concat(template.defused(message.text), F.lit(template.end)).alias("body"),
        is_assistant.alias("own"),
    )


def _assistant_spans(rendered_messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(message.head)
        end = start + F.length(message.body)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("position"),
            F.when(message.own, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<position: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return F.aggregate(
        rendered_messages, initial_value, accumulate_spans, lambda acc: acc.spans
    )
