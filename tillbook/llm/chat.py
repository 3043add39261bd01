"""Convert chat logs to training text: replay events into final messages, then apply a template.

A log has the columns `conv_id`, `turn` (the message's position in its conversation), `seq` (the
event order), `kind`, `role` and `text`. The event kinds are:

- `message` creates a message with the given role. Later events in the same turn apply to it.
- `delta` appends streamed text.
- `edit` replaces the text, and `regenerate` restarts it; deltas may follow either.
- `delete` removes the message, unless it is edited or regenerated afterwards.

Only built-in functions are used, and the log is shuffled once. Conversations are split into parts
with a bounded number of turns, so even a heavily skewed `conv_id` is distributed across tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import null_to_empty

# Listed in tie-break order for events with the same `seq`.
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: `role_open`, role, `role_close`, text, `turn_end`.

    These markers and the `reserved` strings are control strings, which must have at least two
    characters and no backslashes. Roles and texts are escaped by inserting a backslash after the
    first character of each control string and doubling existing backslashes. This prevents a text
    from injecting a turn and lets every text round-trip.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that must be escaped inside a role or text."""
        return (self.role_open, self.role_close, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in `text`."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the escaping added by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs."""
        markers = map(re.escape, (self.role_open, self.role_close, self.turn_end))
        turn_pattern = F.lit("(?s)" + "(.*?)".join(markers))
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def messages_as_events(messages: DataFrame) -> DataFrame:
    """Convert a table of final messages (`conv_id`, `turn`, `role`, `text`) to an event log."""
    return messages.select("conv_id", "turn", "role", "text").withColumns(
        {"seq": F.lit(None).cast("long"), "kind": F.lit("message")}
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as rows of `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`.

    Concatenating a conversation's parts in ascending order gives its full text; most have only
    part 0. The spans (`start`, exclusive `end`, in code points of `formatted`) cover the text of
    the trained roles.

    A null role or text is treated as empty, null turns sort last, and a null `conv_id` is treated
    as a regular conversation. Multiple messages in one turn are all kept, ordered by `seq`, role
    and text. Identical events with the same `seq` are deduplicated as redeliveries; events with a
    null `seq` are never deduplicated and apply first. Events of unknown or null kind are ignored,
    and orphan events with no `message` event form their own message. A conversation with no
    remaining messages produces no rows. Other columns are ignored.
    """
    return _render(replay_events(events, turns_per_part), template)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into final messages: `conv_id`, `part`, `turn`, `place`, `role` and `text`."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        F.floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        "seq",
        "kind",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    # Later steps group by a superset of this window's partition keys, so they reuse its shuffle.
    kind = F.col("kind")
    event = F.struct("turn", "seq", "kind", "role", "text")
    turn_key = ["conv_id", "part", "turn"]
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "seq", F.array_position(F.lit(list(EVENT_KINDS)), kind), "role", "text"
    )
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_dup = F.isnotnull("seq") & event.eqNullSafe(F.lag(event).over(part_window))
    deduped_events = (
        valid_events.withColumns(
            {"step": F.row_number().over(part_window), "redelivered": is_dup}
        )
        .filter(~F.col("redelivered"))
        .withColumn("place", F.count_if(kind == "message").over(running_window))
    )

    # Aggregate only the latest non-delta event of each message and the deltas after it.
    msg_window = Window.partitionBy(*turn_key, "place")
    latest_events = deduped_events.withColumns(
        {
            "restart": F.max(F.when(kind != "delta", F.col("step")).otherwise(0)).over(
                msg_window
            ),
            "role": F.min_by("role", "step").over(msg_window),
        }
    ).filter(F.col("step") >= F.col("restart"))
    chunks = F.sort_array(F.collect_list(F.struct("step", "text")))
    return (
        latest_events.groupBy(*turn_key, "place", "role")
        .agg(
            F.concat_ws("", chunks.text).alias("text"),
            F.bool_or(kind == "delete").alias("gone"),
        )
        .filter(~F.col("gone"))
        .drop("gone")
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    body = template.escape(F.col("text"))
    rendered = F.concat(
        F.lit(template.role_open),
        template.escape(F.col("role")),
        F.lit(template.role_close),
        body,
        F.lit(template.turn_end),
    )
    turns = messages.withColumns({"rendered": rendered, "body_chars": F.length(body)})

    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "place")
    body_end = F.sum(F.length("rendered")).over(part_window) - len(template.turn_end)
    span = F.struct((F.col("end") - F.col("body_chars")).alias("start"), "end")
    is_trained_role = F.col("role").isin(*template.trained_roles)
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    return (
        turns.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", sorted_turns.rendered).alias("formatted"),
            F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias(
                "loss_spans"
            ),
        )
    )
