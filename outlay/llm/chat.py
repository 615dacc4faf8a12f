"""Reconstruct chats from event logs and render them for training, using only DataFrame operations.

A log has one row per event: `conv_id`, `seq`, `turn`, `message_id`, `kind`, `role` and `text`.

| kind         | effect on the message                                  |
|--------------|--------------------------------------------------------|
| `message`    | creates it with `text`                                 |
| `delta`      | appends `text`                                         |
| `edit`       | replaces it with `text`                                |
| `regenerate` | resets it to `text`, usually empty; deltas follow      |
| `delete`     | removes it, unless a later event recreates it          |
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    last,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    url_decode,
    url_encode,
    when,
)

from outlay.operators.frames import with_columns_once

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 1000

_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, the percent-encoded role, a newline, the text and `turn_end`.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    each marker and `reserved` string. This prevents turn injection and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self):
        control_tokens = (self.turn_start, self.turn_end, *self.reserved)
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )
        if not all(
            re.fullmatch(r"<[^<>]+>|\[[^\[\]]+\]", marker)
            for marker in control_tokens[:2]
        ):
            raise ValueError("Turn markers must be written <like this> or [like this].")

    def escape(self, text: Column) -> Column:
        patterns = map(
            re.escape, (self.turn_start, self.turn_end, *self.reserved, "\\")
        )
        return regexp_replace(text, f"(?s)(?={'|'.join(patterns)}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def compact_events(
    events: DataFrame, turns_per_part: int | None = TURNS_PER_PART
) -> DataFrame:
    """Compact an event log into the final state of each message.

    Returns `conv_id`, `part`, `turn`, `message_id`, `role` and `text`. This is the only shuffle;
    `render` reuses its partitioning. To limit skew, each conversation is split into parts of
    `turns_per_part` turn numbers; None keeps the whole conversation in part 0.

    Events may arrive in any order and are deduplicated. Ties on `seq` are broken by `EVENT_KINDS`
    order, then by text; a null `seq` sorts first. Events of null or unknown kind are ignored. A
    message takes its last non-null role, defaulting to an empty string, and null text is treated
    as empty. Null is a valid key value for `conv_id`, `turn` and `message_id`. Other columns are
    ignored.
    """
    event_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        "seq", array_position(lit(list(EVENT_KINDS)), col("kind")), "text", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    restart_step = F.max(when(col("kind") != "delta", col("step"))).over(full_window)
    return (
        events.select(
            "conv_id",
            _part_index(turns_per_part),
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
            "text",
        )
        .filter(col("kind").isin(*EVENT_KINDS))
        # Omit a constant `part`: Spark drops it from downstream keys and would reshuffle for each.
        .repartition(*(_PART_KEYS if turns_per_part else ["conv_id"]))
        .distinct()
        .withColumn("step", row_number().over(event_window))
        .withColumns(
            {
                "restart": restart_step,
                "role": last("role", ignorenulls=True).over(full_window),
            }
        )
        .filter("restart IS NULL OR step >= restart")
        .groupBy(*_MESSAGE_KEYS, coalesce("role", lit("")).alias("role"))
        .agg(
            array_join(_collect_ordered("step", col("text")), "").alias("text"),
            bool_or(col("kind") == "delete").alias("deleted"),
        )
        .filter("NOT deleted")
        .drop("deleted")
    )


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render one training example per part: `conv_id`, `part`, `text` and `loss_mask`.

    The mask lists the zero-based `start` and `length`, in code points of `text`, of each escaped
    message body from the loss role. Messages are ordered by `turn` (nulls last), role and text.
    """
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    header = concat(lit(template.turn_start), url_encode("role"), lit("\n"))
    length = F.length("body")
    start = (
        F.sum(F.length("written")).over(running_window)
        - len(template.turn_end)
        - length
    )
    span = struct(start.alias("start"), length.alias("length"))
    return (
        messages.select(*_PART_KEYS, "turn", "role", "text")
        .withColumn("body", template.escape(col("text")))
        .withColumn("written", concat(header, "body", lit(template.turn_end)))
        .withColumn("place", row_number().over(turn_window))
        .withColumn("span", when(col("role") == template.loss_role, span))
        .groupBy(*_PART_KEYS)
        .agg(
            array_join(_collect_ordered("place", col("written")), "").alias("text"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered `examples`, adding `turns` (role, text) and the mask-selected `loss_text`."""

    def parse_turn(rendered_turn: Column) -> Column:
        role_and_body = split(
            substr(rendered_turn, lit(len(template.turn_start) + 1)), "\n", 2
        )
        role = url_decode(role_and_body[0])
        text = template.unescape(role_and_body[1])
        return struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        # UTF-32 is fixed-width, so slicing takes constant time. Start one code point early,
        # because decoding would drop a leading byte-order mark.
        span_bytes = substr(
            "wide", 4 * (span["start"] - 1) + 1, 4 * (span["length"] + 1)
        )
        return template.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

    rendered_turns = F.filter(
        split("text", re.escape(template.turn_end)), lambda turn: turn != ""
    )
    df = examples.select(*_PART_KEYS, "text", "loss_mask")
    return with_columns_once(df, {"wide": encode("text", "UTF-32")}).select(
        *df.columns,
        transform(rendered_turns, parse_turn).alias("turns"),
        array_join(transform("loss_mask", extract_span), "").alias("loss_text"),
    )


def compute_round_trip_digests(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compact, render and parse a log, returning counts and SHA-256 digests per conversation.

    Use these to validate the output against the source chats; they do not depend on
    `turns_per_part`. A single-part conversation is hashed in the partition that rendered it.
    Partial SHA-256 digests cannot be merged, so the texts of a multi-part conversation are shuffled
    together for the final hash only.
    """
    single_part_convs = (
        events.select("conv_id", _part_index(turns_per_part))
        .groupBy("conv_id")
        .agg(
            F.min("part").alias("part"), (F.min("part") == F.max("part")).alias("uncut")
        )
        .filter("uncut")
    )

    def hash_if_single_part(text: Column) -> Column:
        return when(col("uncut"), unhex(sha2(text, 256))).otherwise(text.cast("binary"))

    def finalize_digest(parts: Column) -> Column:
        multi_part_digest = sha2(array_join(parts.cast("array<string>"), ""), 256)
        return when(col("uncut"), lower(F.hex(parts[0]))).otherwise(multi_part_digest)

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        parse_examples(
            render(compact_events(events, turns_per_part), template), template
        )
        # A shuffle hash join builds on the ids and streams the texts; sort-merge would sort them.
        .join(single_part_convs.hint("shuffle_hash"), list(_PART_KEYS), "left")
        .groupBy("conv_id", "uncut")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            _collect_ordered("part", hash_if_single_part(array_join(lines, ""))).alias(
                "turns_sha256"
            ),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            _collect_ordered("part", hash_if_single_part(col("loss_text"))).alias(
                "loss_sha256"
            ),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumns(
            {
                name: finalize_digest(col(name))
                for name in ("turns_sha256", "loss_sha256")
            }
        )
        .drop("uncut")
    )


def _part_index(turns_per_part: int | None) -> Column:
    part_expr = f"coalesce(turn DIV {turns_per_part}, 0)" if turns_per_part else "0L"
    return expr(part_expr).alias("part")


def _collect_ordered(order_col: str, value: Column) -> Column:
    """Collect a group's values into an array sorted by `order_col`."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
