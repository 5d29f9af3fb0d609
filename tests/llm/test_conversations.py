"""Test conversation repair against an exhaustive search of edits. All turns are synthetic."""

import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm import conversation_repair
from fleetlake.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from fleetlake.llm.corpus import SCHEMAS
from fleetlake.llm.edit_lattice import END, cheapest_edits
from tests.llm.support import table


def enumerate_repairs(shape: str, roles: str = "", inserts: int = 0):
    """Yield the cost and audit string of every valid repair of a shape, with at most two consecutive inserts."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not shape and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    options = [("I", 2, role) for role in "ua" if inserts < 2] + [("D", 3, "")] * bool(
        shape
    )
    if shape and shape[0] != "x":
        penalty = shape[0].isupper()
        options += [
            ("K", penalty, shape[0].lower()),
            *(("R", 2 + penalty, role) for role in "ua"),
        ]
    for edit, edit_cost, role in options:
        suffixes = (
            enumerate_repairs(shape, roles + role, inserts + 1)
            if edit == "I"
            else enumerate_repairs(shape[1:], roles + role)
        )
        yield from ((edit_cost + cost, edit + audit) for cost, audit in suffixes)


def reference_repair(rows: list[tuple]) -> tuple:
    """Return one conversation's counts, audit and repaired turns, using dynamic programming over the last role."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, best = [], [(0, "", [])]

    def extend_repairs(options):
        by_last_role = {}
        for (cost, audit, turns), (edit, edit_cost, new_turns) in itertools.product(
            best, options
        ):
            initials = "".join(role[:1] or "?" for role, _ in turns + new_turns)
            if re.fullmatch("s?(ua)*u?", initials):
                by_last_role.setdefault(initials[-1:], []).append(
                    (cost + edit_cost, audit + edit, turns + new_turns)
                )
        return list(map(min, by_last_role.values()))

    inserts = [("", 0, []), ("I", 2, [("user", "")]), ("I", 2, [("assistant", "")])]
    inserts += [
        ("II", 4, first[2] + second[2])
        for first, second in itertools.permutations(inserts[1:])
    ]
    for i, (_, role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        options, penalty = [("D", 3, [])], defects[-1] == "truncated"
        if defects[-1] in (None, "truncated"):
            options.append(("K", penalty, [(role, text)]))
            options += [
                ("R", 2 + penalty, [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        best = extend_repairs(inserts)
        best = extend_repairs(options)
    cost, audit, turns = min(
        repair
        for repair in extend_repairs(inserts)
        if not repair[2] or repair[2][-1][0][0] == "a"
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in itertools.pairwise(rows)
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
        turns,
    )


def merge_repair_parts(parts: list) -> tuple:
    turns = [(turn.role, turn.text) for part in parts for turn in part.turns]
    return (
        *(sum(part[column] for part in parts) for column in COUNT_COLUMNS),
        "".join(part.audit for part in parts),
        turns,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("suaoSUAOx", max_size=4))
def test_cheapest_edits_matches_exhaustive_search(shape):
    assert cheapest_edits(shape + END) == min(enumerate_repairs(shape))


@pytest.mark.parametrize(
    ("shape", "expected"),
    [
        ("sua", (0, "KKK")),
        ("s", (3, "D")),
        ("a", (2, "IK")),
        ("uu", (2, "KR")),
        ("U", (3, "D")),
        ("uxua", (5, "KDIKK")),
    ],
)
def test_cheapest_edits_matches_known_examples(shape, expected):
    assert cheapest_edits(shape + END) == expected


@pytest.mark.parametrize(
    ("join_strategy", "part_rows"),
    [("broadcast", 1000), ("broadcast", 7), ("salted", 1)],
    indirect=["join_strategy"],
)
def test_repair_of_malformed_conversations_is_independent_of_part_size(
    spark, monkeypatch, join_strategy, part_rows
):
    def generate_turn(turn):
        role = rng.choice(
            [*["user", "assistant"] * 4, "system", "tool", "agent", "User", "", None]
        )
        text = rng.choice(
            [
                *[f"Turn {turn}."] * 5,
                f"Cut {turn}",
                "Again?\t\n",
                "é! ",
                " \v",
                "",
                None,
            ]
        )
        return rng.choice([turn] * 8 + [turn - 1, turn + 3, None]), role, text

    monkeypatch.setattr(conversation_repair, "PART_ROWS", part_rows)
    rng = random.Random(part_rows)
    conversations = {
        conv_id: list(map(generate_turn, range(rng.randrange(1, 14))))
        for conv_id in range(-20, 100)
    }
    conversations |= {
        200: list(map(generate_turn, range(300))),
        201: [(0, "user", "Hi.")] * 30,
        202: [(0, "user", "long " * 10**6)],
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ] + [(None, 0, "user", "Nobody's.")]
    conflicting_columns = dict.fromkeys(
        ["part", "rows", "shape", "count", "cost", "row_no"], F.lit("x")
    )
    parts = repair_conversations(
        table(spark, rows, SCHEMAS["conversations"]).withColumns(conflicting_columns)
    ).collect()

    by_conversation = itertools.groupby(
        sorted(parts, key=lambda part: part[:2]), lambda part: part.conv_id
    )
    assert {
        conv_id: merge_repair_parts(list(group)) for conv_id, group in by_conversation
    } == {conv_id: reference_repair(turns) for conv_id, turns in conversations.items()}
    assert max(len(part.audit.replace("I", "")) for part in parts) <= part_rows
    assert all(
        part.is_whole == (len(conversations[part.conv_id]) <= part_rows)
        for part in parts
    )


def test_empty_input_returns_no_rows(spark):
    assert not repair_conversations(
        table(spark, [], SCHEMAS["conversations"])
    ).collect()
