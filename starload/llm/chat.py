"""Formatting conversations for training, with built-in expressions alone.

A state machine over the roles checks the order of turns. A declarative template cuts each turn
into segments of text, each flagged for whether the loss is computed on it.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starload.llm.corpus import bind_once
from starload.operators.copies import READ_POSITION, with_read_position
from starload.operators.ordering import OrderedGroups

_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine whose state is the role that spoke last.

    ``first`` holds the roles allowed at the start, ``after`` those allowed in each state, and
    ``last`` the states in which a conversation may end.
    """

    first: Sequence[str]
    after: Mapping[str, Sequence[str]]
    last: Sequence[str]

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """Why ``role`` may not speak in ``state`` (null at the start), or null if it may."""
        allowed = when(state.isNull(), role.isin(*self.first))
        for name, successors in self.after.items():
            allowed = allowed.when(state == name, role.isin(*successors))
        place = coalesce(concat(lit("after '"), state, lit("'")), lit("first"))
        return when(
            ~allowed.otherwise(False),
            format_string("'%s' may not speak %s", role, place),
        ).when(
            is_last & ~role.isin(*self.last),
            format_string("'%s' may not speak last", role),
        )


DIALOGUE_STATE_MACHINE = RoleStateMachine(
    first=("system", "user"),
    after={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    last=("assistant",),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    The loss covers the texts of ``trained_roles``, and with ``train_on_end`` their end markers.

    Inside roles and texts, a backslash becomes ``\\0``, and the markers and any further
    ``controls`` become a backslash and their number. So no text can forge a turn, and the
    original can always be restored.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    controls: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        _, *markers = self._reserved(in_role=True)
        if len(markers) > 9:
            raise ValueError("a template can reserve nine strings at most")
        for marker in markers:
            if not marker or marker[0].isdigit() or _ESCAPE in marker:
                raise ValueError(f"{marker!r} could not be told from an escape")
        for end in (self.role_end, self.turn_end):
            if any(end.endswith(end[:size]) for size in range(1, len(end))):
                raise ValueError(
                    f"{end!r} overlaps itself, so a text could end in half of it"
                )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """``text`` without any reserved string."""
        for number, reserved in enumerate(self._reserved(in_role)):
            text = replace(text, lit(reserved), lit(f"{_ESCAPE}{number}"))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        for number, reserved in reversed(list(enumerate(self._reserved(in_role=True)))):
            text = replace(text, lit(f"{_ESCAPE}{number}"), lit(reserved))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """The segments of one turn, as an array of ``part``, ``text`` and ``loss``."""
        is_trained = role.isin(*self.trained_roles)
        role_name = self.escape(role, in_role=True)
        parts = [
            (
                "header",
                concat(lit(self.turn_start), role_name, lit(self.role_end)),
                False,
            ),
            ("content", self.escape(text), is_trained),
            ("end", self.turn_end, is_trained & lit(self.train_on_end)),
            ("separator", self.separator, False),
        ]
        fields = ("part", "text", "loss")
        return array(
            *(
                struct(*(lit(v).alias(name) for name, v in zip(fields, part)))
                for part in parts
            )
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

        def turn(body: Column) -> Column:
            return bind_once(
                split(body, re.escape(self.role_end), 2),
                lambda parts: struct(
                    self.unescape(parts[0]).alias("role"),
                    self.unescape(parts[1]).alias("text"),
                ),
            )

        pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        return transform(regexp_extract_all(formatted, lit(pattern), 1), turn)

    def _reserved(self, in_role: bool) -> list[str]:
        everywhere = [_ESCAPE, self.turn_start, self.turn_end, *self.controls]
        return [*everywhere, self.role_end] if in_role else everywhere


def build_chat_segments(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    machine: RoleStateMachine = DIALOGUE_STATE_MACHINE,
) -> DataFrame:
    """Cut stored turns (``conv_id``, ``turn``, ``role``, ``text``) into segments.

    Returns ``conv_id``, ``position`` (of the turn, from 0), ``segment`` (within it), ``part``,
    ``text``, ``loss``, ``start`` (in the formatted conversation) and the turn's ``violation``.

    Turns are in the order of ``turn``, nulls last, and ties in that of role and text. A null role
    or text is empty. A repeated row is another turn, and rows without ``conv_id`` form one
    conversation. Invalid conversations are flagged, not dropped, and no text is cut. A
    conversation too long for one task is spread over several.
    """
    rows = with_read_position(turns.select("conv_id", "turn", "role", "text"))
    rows = rows.fillna("", ["role", "text"]).withColumn("unnumbered", isnull("turn"))
    role = col("role")
    segments = template.segments(col("role"), col("text"))
    ordered = (
        OrderedGroups.of(
            rows, ["conv_id"], ["unnumbered", "turn", "role", "text", READ_POSITION]
        )
        .last_before("state", role)
        .sum_before("position", lit(1))
        .sum_of_group("n_turns", lit(1))
        .sum_before("turn_start", _total_length(segments))
        .rows
    )
    is_last = col("position") == col("n_turns") - 1
    checked = ordered.select(
        *("conv_id", "position", "turn_start"),
        machine.violation(col("state"), role, is_last).alias("violation"),
        posexplode(bind_once(segments, _with_offsets)).alias("segment", "piece"),
    )
    return checked.select(
        *("conv_id", "position", "segment", "piece.part", "piece.text", "piece.loss"),
        (col("turn_start") + col("piece.offset")).alias("start"),
        "violation",
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """One training example per conversation, which therefore has to fit in a row.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start`` and ``end`` in code points),
    ``loss_text`` (what they cover), ``valid`` and the first ``violation``.
    """
    end = col("start") + length("text")
    pieces = sort_array(collect_list(struct("position", "segment", "text", "loss")))
    spans = collect_list(when(col("loss"), struct("start", end.alias("end"))))
    flawed_position = when(col("violation").isNotNull(), col("position"))
    return segments.groupBy("conv_id").agg(
        concat_ws("", pieces["text"]).alias("formatted"),
        sort_array(spans).alias("loss_spans"),
        concat_ws("", F.filter(pieces, lambda piece: piece["loss"])["text"]).alias(
            "loss_text"
        ),
        (count("violation") == 0).alias("valid"),
        min_by("violation", flawed_position).alias("violation"),
    )


def compute_round_trip_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the turns and digest what the output says, to audit a template against its source.

    Per conversation: ``n_turns`` and ``turns_sha256`` (of role and text, each ended by a line
    break) as parsed from the formatted text, ``loss_chars`` and ``loss_sha256`` of the unescaped
    text under the loss mask, ``formatted_chars`` and ``valid``.
    """
    line_break = lit("\n")
    read_back = assemble_conversations(
        build_chat_segments(turns, template)
    ).withColumns(
        {
            "turns": template.parse(col("formatted")),
            "trained": template.unescape(col("loss_text")),
        }
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], line_break, turn["text"], line_break)
    )
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", transcript), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def _total_length(segments: Column) -> Column:
    return aggregate(
        segments, lit(0), lambda total, piece: total + length(piece["text"])
    )


def _with_offsets(segments: Column) -> Column:
    return transform(
        segments,
        lambda piece, index: piece.withField(
            "offset", _total_length(F.slice(segments, 1, index))
        ),
    )
