"""Format conversations as training text and validate them with a declarative chat template.

The template defines each role's markers, whether its text contributes to the loss, and a finite-state machine for the
allowed role order. Markers inside texts are escaped, so the output can be parsed back losslessly.

Conversations are split into parts with a bounded number of consecutive turns, so a very long one never ends up in a
single row. To validate a whole conversation, each part is reduced to a mapping from entry state to exit state, and
these mappings are composed in order.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from kerfwise.llm.expressions import null_to_empty
from kerfwise.llm.tables import store, with_exclusive_prefix_sum
from kerfwise.operators.layout import join_with_auto_broadcast

PART_TURNS = 1024
# State entered after an out-of-order turn. Template states are numbered from 0.
_INVALID_STATE = -1
_TURN_SORT_FIELDS = ("unnumbered", "turn", "role", "text")


class RoleFormat(NamedTuple):
    """The markers around a role's text, and whether that text contributes to the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role formats and the state machine that validates turn order.

    ``transitions`` maps each state to its allowed roles and their next states. Its first key is the initial state.
    A conversation is valid if it ends in one of ``final_states``. A turn with an unknown role is rendered between
    the ``other`` markers as the role name, ``name_end`` and the text.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    begin: str = "<s>"
    other: RoleFormat = RoleFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self):
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if unknown := (target_states | self.final_states) - self.transitions.keys():
            raise ValueError(
                f"these states have no entry in transitions: {sorted(unknown)}"
            )
        for (first_index, first), (second_index, second) in product(
            enumerate(self.markers), repeat=2
        ):
            if re.search(r"[&;]|^\d*$", first):
                raise ValueError(
                    f"the marker {first!r} could be mistaken for part of an escape"
                )
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or first_index != second_index and first in second:
                raise ValueError(f"the markers {first!r} and {second!r} overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in (*self.roles.values(), self.other)
            for marker in (role.opening, role.closing)
        )
        return [self.begin, self.name_end, *role_markers]

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Each control string paired with its numbered escape sequence."""
        return [
            (control, f"&{index};")
            for index, control in enumerate(["&", *self.markers])
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=frozenset({"answered"}),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows into one row per ``conv_id`` and ``part``.

    ``segments`` is an array of (``text``, ``loss``) structs, and the ``text`` column concatenates their texts. A part
    holds up to ``part_turns`` turns, so ``n_parts`` is usually 1. Parts are numbered from 0, and concatenating them in
    order gives the same text regardless of part size. ``valid``, ``problem`` (``out_of_order`` or ``unfinished``) and
    ``bad_turn`` apply to the whole conversation. Invalid conversations are still formatted.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort last. Turns
    with the same number, including duplicate rows, are all kept and sorted by role, then text. Rows with a null ID
    form one conversation. Extra columns are ignored, and empty input produces empty output.
    """

    def collect_part_turns(turn: Column) -> DataFrame:
        repeated_turns = collect_list(array_repeat(turn, "times"))
        return assigned_turns.groupBy("place").agg(
            sort_array(flatten(repeated_turns)).alias("turns")
        )

    assigned_turns = _assign_turns_to_parts(turns, part_turns)
    bos_segments = array_repeat(
        _build_segment(lit(template.begin)), (col("place.part") == 0).cast("int")
    )
    turn_segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    return (
        collect_part_turns(struct(*_TURN_SORT_FIELDS))
        .join(
            _verdicts(collect_part_turns(struct(*_TURN_SORT_FIELDS[:-1])), template),
            "place",
        )
        .withColumn("segments", concat(bos_segments, turn_segments))
        .withColumn("text", array_join("segments.text", ""))
        .select(
            "place.*", "n_parts", "segments", "text", "valid", "problem", "bad_turn"
        )
    )


def compute_roundtrip_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute digests for checking formatted conversations against their source, one row per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` come from parsing the text, with a newline after each role and each turn's text.
    ``loss_chars`` and ``loss_sha256`` cover the text included in the loss. ``formatted_chars`` is the total length.
    """

    def build_digests(lines: Column, loss_text: Column) -> Column:
        return struct(
            size(lines).cast("bigint").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("bigint").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    turns = parse_turns(col("text"), template)
    transcript = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = formatted.withColumns(
        {"lines": transcript, "loss": extract_loss_text(col("segments"), template)}
    )
    # SHA-256 digests cannot be merged, so a multi-part conversation's texts must be collected into one row.
    is_single_part = col("n_parts") == 1
    conversations = parts.groupBy("conv_id", "valid", "problem").agg(
        F.first(when(is_single_part, build_digests(col("lines"), col("loss")))).alias(
            "digests"
        ),
        sort_array(
            collect_list(when(~is_single_part, struct("part", "lines", "loss")))
        ).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    digests = coalesce(
        "digests", build_digests(flatten("parts.lines"), array_join("parts.loss", ""))
    )
    return conversations.withColumn("digests", digests).select(
        "conv_id", "digests.*", "formatted_chars", "valid", "problem"
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text into the ``role`` and original ``text`` of each turn."""
    opening_pattern = "|".join(
        re.escape(role.opening) for role in (*template.roles.values(), template.other)
    )

    def parse_turn(chunk: Column) -> Column:
        def strip_markers(role: RoleFormat) -> Column:
            return substring(
                chunk,
                len(role.opening) + 1,
                length(chunk) - len(role.opening + role.closing),
            )

        known_role_cases = (
            when(
                chunk.startswith(role.opening),
                array(escape(lit(name), template), strip_markers(role)),
            )
            for name, role in template.roles.items()
        )
        return coalesce(
            *known_role_cases,
            split(strip_markers(template.other), re.escape(template.name_end)),
        )

    def unescape_turn(pair: Column) -> Column:
        return struct(
            unescape(pair[0], template).alias("role"),
            unescape(pair[1], template).alias("text"),
        )

    chunks = F.filter(
        split(text, f"(?={opening_pattern})"),
        lambda chunk: ~chunk.isin(template.begin, ""),
    )
    return transform(transform(chunks, parse_turn), unescape_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate the segments included in the loss, without separators, and unescape the result."""
    return unescape(
        array_join(
            F.filter(segments, lambda segment: segment.loss).getField("text"), ""
        ),
        template,
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        template.escapes,
        text,
    )


def unescape(text: Column, template: ChatTemplate) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        template.escapes[::-1],
        text,
    )


def _assign_turns_to_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``place`` (conversation ID and part) and ``times`` (its repeat count in that part).

    Only multi-part conversations need their turns numbered. This uses a range-partitioned prefix sum with duplicate
    rows collapsed, so neither a very long conversation nor a heavily duplicated turn causes task skew.
    """

    def assign_part(df: DataFrame, part_sql: str, repeats_sql: str) -> DataFrame:
        part_key = struct(
            "conversation.conv_id", expr(part_sql).cast("bigint").alias("part")
        )
        return df.select(
            part_key.alias("place"),
            *_TURN_SORT_FIELDS,
            expr(repeats_sql).cast("int").alias("times"),
        )

    fields = (
        isnull("turn"),
        col("turn").cast("bigint"),
        null_to_empty("role"),
        null_to_empty("text"),
    )
    # Wrap the ID in a struct to make the joins null-safe.
    rows = turns.select(struct("conv_id"), *fields).toDF(
        "conversation", *_TURN_SORT_FIELDS
    )
    join_keys = ["conversation"]
    long_convs = store(
        rows.groupBy(join_keys).count().filter(col("count") > part_turns)
    )
    if long_convs.isEmpty():
        return assign_part(rows, "0", "1")
    turn_counts = (
        join_with_auto_broadcast(rows, long_convs, join_keys, "left_semi")
        .groupBy(*rows.columns)
        .count()
    )
    conv_offsets = store(
        with_exclusive_prefix_sum(long_convs, "origin", col("count"), join_keys).drop(
            "count"
        )
    )
    turn_offsets = join_with_auto_broadcast(
        with_exclusive_prefix_sum(turn_counts, "before", col("count"), rows.columns),
        conv_offsets,
        join_keys,
    )
    spans = turn_offsets.selectExpr(
        "*", "before - origin AS start", "start + count AS end"
    )
    exploded = spans.selectExpr(
        "*",
        f"explode(sequence(start div {part_turns}, (end - 1) div {part_turns})) AS part",
    )
    repeats_sql = (
        f"least(end, (part + 1) * {part_turns}) - greatest(start, part * {part_turns})"
    )
    return assign_part(
        join_with_auto_broadcast(rows, long_convs, join_keys, "left_anti"), "0", "1"
    ).union(assign_part(exploded, "part", repeats_sql))


def _build_segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def add_markers(opening: Column, role: RoleFormat) -> Column:
        content = _build_segment(escape(turn.text, template), role.loss)
        return array(
            _build_segment(opening), content, _build_segment(lit(role.closing))
        )

    known_role_cases = (
        when(turn.role == name, add_markers(lit(role.opening), role))
        for name, role in template.roles.items()
    )
    fallback_opening = concat(
        lit(template.other.opening), escape(turn.role, template), lit(template.name_end)
    )
    return coalesce(*known_role_cases, add_markers(fallback_opening, template.other))


def _verdicts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate each conversation with the state machine and return the result for each part, keyed by ``place``."""
    state_ids = {state: index for index, state in enumerate(template.transitions)}

    def build_state(state: Column, turn: Column | None = None) -> Column:
        return struct(state.alias("state"), lit(turn).cast("bigint").alias("turn"))

    def apply_turn(acc: Column, turn: Column) -> Column:
        transitions = (
            when(
                (acc.state == state_ids[state]) & (turn.role == role), state_ids[target]
            )
            for state, next_states in template.transitions.items()
            for role, target in next_states.items()
        )
        return when(acc.state == _INVALID_STATE, acc).otherwise(
            build_state(coalesce(*transitions, lit(_INVALID_STATE)), turn.turn)
        )

    def apply_part(acc: Column, part: Column) -> Column:
        return when(acc.state == _INVALID_STATE, acc).otherwise(part.exits[acc.state])

    exit_states = transform(
        lit(list(state_ids.values())),
        lambda state: aggregate("turns", build_state(state), apply_turn),
    )
    part_transitions = parts.select(
        struct("place", exit_states.alias("exits")).alias("part")
    )
    conversations = part_transitions.groupBy("part.place.conv_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    end_states = conversations.select(
        "parts.place", aggregate("parts", build_state(lit(0)), apply_part).alias("end")
    )
    is_out_of_order = col("end.state") == _INVALID_STATE
    is_valid = col("end.state").isin(*map(state_ids.get, template.final_states))
    return end_states.select(
        explode("place").alias("place"),
        size("place").alias("n_parts"),
        is_valid.alias("valid"),
        when(is_out_of_order, "out_of_order")
        .when(~is_valid, "unfinished")
        .alias("problem"),
        when(is_out_of_order, col("end.turn")).alias("bad_turn"),
    )
