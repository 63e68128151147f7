"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matinee.llm import conversations
from matinee.llm.conversations import (
    EditCosts,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from matinee.llm.tables import SCHEMAS
from tests.compare import rows
from tests.llm import corpus

MESSAGE_SCHEMA = SCHEMAS["conversations"]
ROLES = ["user", "assistant", "system", "tool"]


def find_violations(messages: list[tuple]) -> list[str | None]:
    def classify_fault(i: int) -> str | None:
        stripped = messages[i][1].strip(" \t\n\x0b\x0c\r")
        if not stripped:
            return "blank"
        return (
            "duplicate"
            if messages[i] in messages[:i]
            else None if stripped[-1] in ".!?" else "truncated"
        )

    return list(map(classify_fault, range(len(messages))))


def min_cost_repair(messages: list[tuple], costs: EditCosts) -> tuple[int, str, tuple]:
    """Find the cheapest repair by trying every edit, keeping the best viable script for each eight-role suffix."""

    def prune(scripts):
        best = {}
        for script in sorted(scripts):
            if re.fullmatch(
                "s?(ua)*u?",
                initials := "".join([role[:1] or "?" for role, _ in script[2]]),
            ):
                best.setdefault(initials[-8:], script)
        return list(best.values())

    def with_insertions(scripts):
        for (cost, ops, repaired), n in itertools.product(scripts, range(3)):
            for inserted in itertools.product(ROLES[:2], repeat=n):
                yield cost + n * costs.insert, ops + "I" * n, repaired + tuple(
                    (role, "") for role in inserted
                )

    scripts = [(0, "", ())]
    for (role, text), fault in zip(messages, find_violations(messages)):
        edits, penalty = [(costs.delete, "D", ())], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (costs.rerole + penalty, "R", ((new_role, text),))
                for new_role in ROLES[:2]
            ]
        scripts = prune(
            (c + dc, o + do, r + dr)
            for c, o, r in with_insertions(scripts)
            for dc, do, dr in edits
        )
    return min(
        s
        for s in with_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in s[2]))
    )


def reference_repairs(table_rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Return the expected report and repaired messages for each conversation."""
    grouped, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in table_rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, group in grouped.items():
        messages, turns = [row[2:] for row in sorted(group)], {
            turn for has_turn, turn, _, _ in group if has_turn
        }
        faults, (cost, ops, repaired) = find_violations(messages), min_cost_repair(
            messages, costs
        )
        n_illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(messages)
        )
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        repairs[conv_id] = (
            gaps,
            *map(faults.count, conversations.FAULT_TYPES),
            n_illegal,
            cost,
            ops,
            digest,
        ), repaired
    return repairs


def assert_repairs(plan, expected: dict) -> None:
    reports = {
        conv_id: tuple(rest) for conv_id, *rest in rows(build_repair_report(plan))
    }
    assert reports == {conv_id: report for conv_id, (report, _) in expected.items()}
    expected_rows = {
        (conv_id, turn, *msg)
        for conv_id, (_, msgs) in expected.items()
        for turn, msg in enumerate(msgs)
    }
    actual_rows = rows(apply_repairs(plan), "conv_id", "turn", "role", "text")
    assert set(actual_rows) == expected_rows and len(actual_rows) == len(expected_rows)


def generate_conversation(conv_id, n_messages: int, seed) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        rng.choice([f"Line {n}.", f"Why {n}? \n", f"cut {n}", "Same!", " \t", None])
        for n in range(n_messages)
    )
    roles = (
        rng.choice([*ROLES, *ROLES[:2] * 2, "admin", "User", None])
        for _ in range(n_messages)
    )
    return [
        (conv_id, rng.choice([None, n - 1, *[n] * 6, 3 * n]), *rest)
        for n, rest in enumerate(zip(roles, texts))
    ]


def test_all_short_conversations_match_reference(table):
    variants = [(role, ending) for role in ROLES for ending in (".", "")] + [
        ("user", None)
    ]
    sequences = (
        sequence
        for n in range(1, 4)
        for sequence in itertools.product(variants, repeat=n)
    )
    messages = [
        (conv_id, turn, role, "" if ending is None else f"Line {turn}{ending}")
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, ending) in enumerate(sequence)
    ]
    assert_repairs(
        plan_repairs(table(messages, MESSAGE_SCHEMA)), reference_repairs(messages)
    )


def test_repair_matches_hand_computed_example(table):
    messages = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "And so"),
    ]
    plan = plan_repairs(table(messages, MESSAGE_SCHEMA))
    assert rows(build_repair_report(plan).drop("repaired_sha256")) == [
        (1, 2, 0, 1, 1, 2, 10, "KKDR")
    ]
    assert rows(apply_repairs(plan))[-1] == (1, 2, "assistant", "And so", "R")


@pytest.mark.parametrize(
    "costs, part_bytes",
    [
        (EditCosts(), 2**20),
        (EditCosts(), 1),
        (EditCosts(), 1500),
        (EditCosts(2, 1, 1, 0), 800),
    ],
)
def test_repairs_are_independent_of_chunk_size(table, costs, part_bytes):
    messages = [
        row
        for conv_id in [None, *range(60)]
        for row in generate_conversation(conv_id, 1 + (conv_id or 9) % 25, str(conv_id))
    ]
    assert_repairs(
        plan_repairs(table(messages, MESSAGE_SCHEMA), costs, part_bytes),
        reference_repairs(messages, costs),
    )


def test_skewed_conversation_is_processed_in_chunks(table, set_limits):
    set_limits(group_rows=20, broadcast_bytes=2**20)
    messages = (
        generate_conversation(7, 150, 0)
        + [(7, 40, "user", "Again.")] * 60
        + generate_conversation(8, 9, 1)
    )
    plan = plan_repairs(table(messages, MESSAGE_SCHEMA), part_bytes=4000)
    assert_repairs(plan, reference_repairs(messages))
    assert plan.agg(F.max(F.size("edits"))).first()[0] < 40


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(table):
    messages = [
        (2**62, turn, ROLES[turn % 2], text)
        for turn, text in enumerate(corpus.EDGE_CASE_TEXTS * 2)
    ]
    conflicting_cols = {
        name: F.lit("extra")
        for name in (
            *corpus.CONFLICTING_COLUMNS,
            "fault",
            "part",
            "whole",
            "first",
            "messages",
        )
    }
    assert_repairs(
        plan_repairs(table(messages, MESSAGE_SCHEMA).withColumns(conflicting_cols)),
        reference_repairs(messages),
    )
    empty_plan = plan_repairs(table([], MESSAGE_SCHEMA))
    assert_repairs(empty_plan, {})
    missing_conv_report = build_repair_report(
        empty_plan, expected=table(messages, MESSAGE_SCHEMA)
    )
    assert rows(missing_conv_report) == [
        (2**62, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]


def test_rejects_zero_edit_cost(table):
    with pytest.raises(ValueError, match="at least 1"):
        plan_repairs(table([], MESSAGE_SCHEMA), EditCosts(insert=0))
