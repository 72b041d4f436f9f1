from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import pytest
import regex
from pyspark.sql.functions import asc_nulls_last, col

from kerfwise.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    ChatTemplate,
    format_conversations,
    parse_turns,
    compute_roundtrip_digests,
    extract_loss_text,
)
from tests.llm.support import assert_native_plan, make_documents_df

# All conversations in these tests are synthetic.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_applies_markers_escaping_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "a & b</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST] hi"),
    ]
    formatted_df = format_conversations(make_documents_df(spark, rows, TURN_SCHEMA))
    assert_native_plan(formatted_df)
    (row,) = formatted_df.collect()
    assert row.text == "<s><<SYS>><</SYS>>[INST]&5; hi[/INST][REPLY]a &0; b&8;</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["a &0; b&8;"]
    assert (row.part, row.valid, row.problem, row.bad_turn) == (0, True, None, None)


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_state_machine_matches_reference_grammar_across_parts(spark, part_turns):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    grammar = regex.compile("s?ua([ut]a)*")
    parts = format_conversations(
        make_documents_df(spark, rows, TURN_SCHEMA), part_turns=part_turns
    ).collect()
    assert len(parts) == sum(-(-len(sequence) // part_turns) for sequence in sequences)
    for part in parts:
        sequence = sequences[part.conv_id]
        bad_turn = next(
            (
                turn
                for turn in range(len(sequence))
                if not grammar.fullmatch(sequence[: turn + 1], partial=True)
            ),
            None,
        )
        problem = (
            None
            if grammar.fullmatch(sequence)
            else "unfinished" if bad_turn is None else "out_of_order"
        )
        assert (part.valid, part.problem, part.bad_turn) == (
            problem is None,
            problem,
            bad_turn,
        )


def test_adversarial_and_edge_case_turns_roundtrip(spark):
    rng = Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "&",
        "&0;",
        "&1",
        ";",
        "<",
        "[",
        "/INST]",
        "s>",
        "\n",
        "\\",
        "é😀",
        " ",
    ]
    roles = [*ROLES.values(), None, "", "User", "[SAYS]&"]

    def make_random_text() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )

    column_choices = [None, *range(40)], [None, -1, *range(9)], roles
    rows = [(*map(rng.choice, column_choices), make_random_text()) for _ in range(600)]
    rows += [
        *rows[:20],
        (50, 0, "assistant", "long </s> " * 200_000),
        *((51, n, "user", "x") for n in range(3000)),
    ]
    formatted_df = format_conversations(make_documents_df(spark, rows, TURN_SCHEMA))
    parsed_df = formatted_df.select(
        "conv_id", "part", parse_turns(col("text")), extract_loss_text(col("segments"))
    )
    actual = {}
    for conv_id, _, turns, loss_text in parsed_df.orderBy(
        asc_nulls_last("part")
    ).collect():
        assert len(turns) <= 1024 and loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        actual.setdefault(conv_id, []).extend(map(tuple, turns))
    expected = {}
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(normalized_rows, key=lambda row: row[1:]):
        expected.setdefault(conv_id, []).append((role, text))
    assert actual == expected


@pytest.mark.parametrize("part_turns", [1, 7, 1024])
def test_formatted_text_is_independent_of_part_size(spark, part_turns):
    rows = [
        (1, 1023, "user", "q"),
        (1, 1024, "assistant", "a"),
        *[(None, 5, "user", "q")] * 20,
    ]
    rows += [(None, None, "assistant", "a")] * 30
    expected_turn_counts = {1: (1, 1), None: (20, 30)}
    formatted_df = format_conversations(
        make_documents_df(spark, rows, TURN_SCHEMA), part_turns=part_turns
    )
    assert_native_plan(formatted_df)
    parts = formatted_df.orderBy("part").collect()
    digests = compute_roundtrip_digests(formatted_df).collect()
    assert (
        max(len(part.segments) // 3 for part in parts) == min(part_turns, 50)
        and len(digests) == 2
    )
    for conv_id, *actual in digests:
        user_turns, assistant_turns = expected_turn_counts[conv_id]
        expected_text = (
            "<s>" + "[INST]q[/INST]" * user_turns + "[REPLY]a</s>" * assistant_turns
        )
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id)
            == expected_text
        )
        turns_hash = sha256(
            b"user\nq\n" * user_turns + b"assistant\na\n" * assistant_turns
        )
        loss_hash = sha256(b"a" * assistant_turns)
        assert actual[:6] == [
            user_turns + assistant_turns,
            turns_hash.hexdigest(),
            assistant_turns,
            loss_hash.hexdigest(),
            len(expected_text),
            conv_id == 1,
        ]


def test_custom_template_overrides_markers_role_order_and_loss_mask(spark):
    role_formats = {
        "q": RoleFormat("<q>", "</q>", loss=True),
        "a": RoleFormat("<a>", "</a>"),
    }
    template = ChatTemplate(
        role_formats,
        {"idle": {"q": "busy"}, "busy": {"a": "idle"}},
        frozenset({"idle"}),
        begin="{go}",
    )
    (row,) = format_conversations(
        make_documents_df(spark, [(1, 0, "q", "x"), (1, 1, "a", "y")], TURN_SCHEMA),
        template,
    ).collect()
    assert row.valid and row.text == "{go}<q>x</q><a>y</a>"
    assert [segment.text for segment in row.segments if segment.loss] == ["x"]


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "[INST]"},
        {"begin": "&go"},
        {"begin": "]x"},
        {"final_states": {"gone"}},
    ],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_documents_df(spark, [], TURN_SCHEMA)).isEmpty()
