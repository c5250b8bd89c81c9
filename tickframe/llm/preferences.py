"""Formatting chosen and rejected conversations as one prompt and two masked completions.

Everything here is a built-in column expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, its role, ``role_end``, its text, ``turn_end`` and ``separator``.

    The loss covers the text and ``turn_end`` of the turns of ``trained_role``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.turn_end))

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""

        def rendered(turn: Column) -> Column:
            return concat(self._header(turn), self._body(turn), lit(self.separator))

        return array_join(transform(turns, rendered), "")

    def loss_mask(self, turns: Column) -> Column:
        """The spans ``[start, stop)`` of the rendered characters that the loss covers."""

        def advance(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + length(self._header(turn))
            stop = start + length(self._body(turn))
            span = struct(start.alias("start"), stop.alias("stop"))
            spans = when(
                turn["role"] == self.trained_role, array_append(so_far["spans"], span)
            )
            return struct(
                (stop + len(self.separator)).alias("length"),
                spans.otherwise(so_far["spans"]).alias("spans"),
            )

        no_spans = array().cast("array<struct<start: int, stop: int>>")
        nothing = struct(lit(0).alias("length"), no_spans.alias("spans"))
        return aggregate(turns, nothing, advance)["spans"]


def _join_conversation_parts(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Per ``conv_id`` and ``part``, the ordered ``chosen`` and ``rejected`` turns."""
    number = col("turn").cast("bigint")
    said = struct(
        coalesce(col("role").cast("string"), lit(template.missing_role)).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    # A key that cannot be null gets no filter from a join, so all readers share one shuffle.
    part = zeroifnull(floor(greatest(number, lit(0)) / turns_per_part))
    columns = [
        col("conv_id"),
        part.alias("part"),
        struct(number.alias("number"), said.alias("said")).alias("turn"),
    ]
    turns = chosen.select(*columns, lit("chosen").alias("side")).unionByName(
        rejected.select(*columns, lit("rejected").alias("side"))
    )

    def in_order(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("turn"))))["said"]

    return (
        turns.filter(col("conv_id").isNotNull())
        .groupBy("conv_id", "part")
        .agg(*(in_order(side).alias(side) for side in _SIDES))
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the longest common run of first turns as ``prompt``, and each side's rest after it.

    Both inputs have a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are equal
    if role and text are. The result has ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, and
    for each side the completion (``chosen``), its loss spans (``chosen_mask``) and its length in
    turns (``n_chosen_turns``).

    A conversation is one row, unless its turn numbers reach ``turns_per_part``: then each such run
    of numbers is a row, and concatenating a column by ``part`` gives the whole. So no task ever
    holds an endless conversation.

    Identical sides give empty completions, and a missing side gives an empty prompt. Repeated rows
    count once; different turns with one number are ordered by role and text. A null number comes
    first, a null text is empty, and a null role is the template's ``missing_role``. Rows without a
    ``conv_id`` belong to no conversation. Other columns are ignored.
    """
    agreements = zip_with(*_SIDES, lambda first, second: first.eqNullSafe(second))
    n_agreeing = array_position(array_append(agreements, False), False).cast("int") - 1
    parts = _join_conversation_parts(chosen, rejected, template, turns_per_part)
    parts = parts.withColumn("n_agreeing", n_agreeing)

    differs = col("n_agreeing") < greatest(*map(size, _SIDES))
    along = Window.partitionBy("conv_id").orderBy("part")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    forks = parts.select(
        "conv_id", "part", bool_or(differs).over(earlier).alias("has_forked")
    )

    n_prompt_turns = col("n_prompt_turns")
    completions = []
    for side in _SIDES:
        rest = F.slice(side, n_prompt_turns + 1, size(side))
        completions += [
            template.render(rest).alias(side),
            template.loss_mask(rest).alias(f"{side}_mask"),
            size(rest).alias(f"n_{side}_turns"),
        ]
    return (
        parts.join(forks, ["conv_id", "part"])
        .withColumn(
            "n_prompt_turns", when(col("has_forked"), 0).otherwise(col("n_agreeing"))
        )
        .select(
            "conv_id",
            "part",
            n_prompt_turns,
            template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
            *completions,
        )
    )
