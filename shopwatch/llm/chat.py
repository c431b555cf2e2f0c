"""Format conversations for training using built-in Spark SQL functions.

A template defines a finite-state machine over roles and the segments that each turn is rendered as.
The state is the previous turn's role, so each turn can be validated from its predecessor alone, and
a conversation too large for one task is validated in slices.

If no conversation is that large, the text is shuffled only once: packing, and any later grouping by
conversation, reuse the state machine's partitioning.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shopwatch.operators.skew import HotKeys, salted_join

_SLICE_BITS = 8


@dataclass(frozen=True)
class Segment:
    """Part of a turn. ``{role}`` and ``{text}`` in `pattern` are replaced with escaped values."""

    pattern: str
    loss_roles: tuple[str, ...] = ()
    """Roles for which this segment contributes to the training loss."""


@dataclass(frozen=True)
class ChatTemplate:
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    """Escape character. It and each control string are encoded as this character plus a letter."""

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(self.escape in s for s in self.control_strings):
            raise ValueError(
                "The escape must be one character that no control string holds."
            )
        if len(self.control_strings) > 24 or any(
            s[:1].isupper() for s in self.control_strings
        ):
            raise ValueError(
                "Give at most 24 control strings, none starting with a capital."
            )

    def escaped(self, text: Column, escape_newlines: bool = False) -> Column:
        """Escape the control strings in `text`, and also newlines if `escape_newlines` is set."""
        replacements = self._codes if escape_newlines else self._codes[:-1]
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the original text. This is the inverse of `escaped`."""
        replacements = [pair[::-1] for pair in reversed(self._codes)]
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
        )

    @property
    def turn_pattern(self) -> str:
        """A regular expression matching one turn, capturing ``role`` and then ``text``."""
        groups = {"{role}": "([^\n]*?)", "{text}": "(.*?)"}
        parts = _parts("".join(segment.pattern for segment in self.segments))
        return "(?s)" + "".join(groups.get(part, re.escape(part)) for part in parts)

    @property
    def _codes(self) -> list[tuple[str, str]]:
        reserved = enumerate([self.escape, *self.control_strings, "\n"], ord("A"))
        return [
            (string, self.escape + chr(code_point)) for code_point, string in reserved
        ]


CHATML = ChatTemplate(
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def render_chat_segments(
    turns: DataFrame, template: ChatTemplate = CHATML, valid_only: bool = False
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as the segments of `template`.

    Returns ``conv_id``, the turn's zero-based ``position``, the ``segment`` index, its ``text`` and
    ``loss`` flag, ``in_order`` (whether the role transition is valid) and ``may_end`` (whether the
    turn may end the conversation). With `valid_only`, conversations that `validate_conversations`
    rejects are filtered out.

    Null texts and roles are treated as empty, and an unknown role is out of order. Rows with a null
    ``conv_id`` form one conversation. Every row is a turn: ties on turn number are broken by role
    and text, and null turn numbers sort last. Other columns are dropped, and empty input returns no
    rows.
    """
    role = F.col("role")
    values = {
        "{role}": template.escaped(role, True),
        "{text}": template.escaped(F.col("text")),
    }

    def render_segment(index: int, segment: Segment) -> Column:
        text = F.concat(
            *(values.get(part, F.lit(part)) for part in _parts(segment.pattern))
        )
        loss = role.isin(*segment.loss_roles)
        return F.struct(
            F.lit(index).alias("segment"), text.alias("text"), loss.alias("loss")
        )

    segments = F.inline(F.array(*starmap(render_segment, enumerate(template.segments))))
    if valid_only:
        turns = _filter_valid_conversations(turns, template)
    checked_turns = _run_state_machine(turns, template, ["role", "text"])
    return checked_turns.select("conv_id", "position", segments, "in_order", "may_end")


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Validate the role sequence of each ``conv_id``, returning ``valid`` and ``first_fault``.

    ``first_fault`` is the position of the first out-of-order turn. It is null if there is none, such
    as when a conversation is invalid only because it ends too early. The text column is not read.
    """
    conversations = _run_state_machine(turns, template, ["role"]).groupBy("conv_id")
    return conversations.agg(
        (F.bool_and("in_order") & F.max_by("may_end", "position")).alias("valid"),
        _first_fault(),
    )


def apply_with_skew_isolation(
    turns: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-conversation `transform` separately to very long conversations and to the rest.

    The result equals ``transform(turns)``, but the rest avoid the extra shuffles that slicing needs.
    """
    hot_keys = HotKeys(turns, ["conv_id"])
    if not hot_keys:
        return transform(turns)
    return transform(turns.filter(~hot_keys.is_hot)).union(
        transform(turns.filter(hot_keys.is_hot))
    )


def _first_fault() -> Column:
    return F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault")


def _filter_valid_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    valid_keys = (
        validate_conversations(turns, template).filter("valid").select(join_key)
    )
    keyed_turns = turns.select(join_key, "conv_id", "turn", "role", "text")
    return salted_join(keyed_turns, valid_keys, ["key"], "left_semi")


def _run_state_machine(
    turns: DataFrame, template: ChatTemplate, columns: list[str]
) -> DataFrame:
    """Return `columns` (also the sort tie-breakers) with ``position``, ``in_order`` and ``may_end``."""
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in columns)
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn")
    turn_and_role = F.struct("turn", "role")
    aggregates = {
        "position": RunningAggregate(F.sum, F.lit(1)),
        "previous": RunningAggregate(F.max, turn_and_role),
    }
    bit_shifts = (3 * _SLICE_BITS, _SLICE_BITS) if HotKeys(turns, ["conv_id"]) else ()
    slices = [F.shiftright("turn", bits) for bits in bit_shifts]
    df = turns.select("conv_id", turn_number, *filled_cols)
    df = with_running_aggregates(
        df, aggregates, ["conv_id"], ["turn", *columns], slices
    )
    previous_role = F.col("previous.role")
    role = F.col("role")
    is_allowed = F.when(previous_role.isNull(), role.isin(*template.first_roles))
    for from_role, next_roles in template.next_roles.items():
        is_allowed = is_allowed.when(previous_role == from_role, role.isin(*next_roles))
    flags = {
        "in_order": is_allowed.otherwise(False),
        "may_end": role.isin(*template.last_roles),
    }
    return df.fillna(0, "position").withColumns(flags)


def pack_segments(segments: DataFrame, turns_per_chunk: int = 256) -> DataFrame:
    """Concatenate segments into one ``text`` per conversation, or per chunk (``piece``) of a long one.

    ``loss_spans`` holds the ``start`` and ``length``, in code points, of each segment that
    contributes to the loss. ``first_fault`` is the position of the chunk's first out-of-order turn,
    if any, and ``may_end`` comes from its last turn.
    """
    chunk_id = F.floor(F.col("position") / turns_per_chunk).alias("piece")
    length = F.length("text").cast("long")
    window = Window.partitionBy("conv_id", "piece").orderBy("position", "segment")
    with_offsets = segments.select("*", chunk_id).withColumn(
        "start", F.sum(length).over(window) - length
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", "segment", "text"))
    )
    span = F.when(F.col("loss"), F.struct("start", length.alias("length")))
    return with_offsets.groupBy("conv_id", "piece").agg(
        F.array_join(sorted_segments["text"], "").alias("text"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
        _first_fault(),
        F.max_by("may_end", "position").alias("may_end"),
    )


def parse_packed_text(chunks: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse each packed ``text`` into ``turns`` and add its unescaped ``loss_text``."""
    roles, texts = (
        F.regexp_extract_all("text", F.lit(template.turn_pattern), group)
        for group in (1, 2)
    )

    def unescape_turn(role: Column, text: Column) -> Column:
        plain_role = template.unescaped(role)
        plain_text = template.unescaped(text)
        return F.struct(plain_role.alias("role"), plain_text.alias("text"))

    def extract_span(span: Column) -> Column:
        return template.unescaped(
            F.col("text").substr(span["start"] + 1, span["length"])
        )

    loss_text = F.array_join(F.transform("loss_spans", extract_span), "")
    return chunks.withColumns(
        {"turns": F.zip_with(roles, texts, unescape_turn), "loss_text": loss_text}
    )


def _parts(pattern: str) -> list[str]:
    return [part for part in re.split(r"(\{role\}|\{text\})", pattern) if part]
