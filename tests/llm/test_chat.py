"""Test that role repair is valid, has minimum cost and preserves all text. All conversations are synthetic."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import functions as F

from routebook.llm.chat import ChatTemplate, TurnRules, format_conversations
from tests.support.compare import to_pandas_df, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(opening="[{role:.1}:", closing="]", joiner="+")
VALID_ROLE_SEQUENCE = re.compile(r"s?(ua)+")
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def least_cost(roles: str) -> int:
    """Return the minimum repair cost by brute force over every relabel, merge and insertion for each turn."""

    def enumerate_costs(remaining: str, repaired: str, cost: int):
        if not any(
            VALID_ROLE_SEQUENCE.fullmatch(repaired + suffix)
            for suffix in ("", "a", "ua")
        ):
            return
        if not remaining:
            yield cost + 4 * min(
                len(suffix)
                for suffix in ("", "a", "ua")
                if VALID_ROLE_SEQUENCE.fullmatch(repaired + suffix)
            )
            return
        for role in "sua":
            cost_with_relabel = cost + 5 * (role != remaining[0])
            if repaired.endswith(role):
                yield from enumerate_costs(
                    remaining[1:], repaired, cost_with_relabel + 3
                )
            for inserted in ("", "u", "a"):
                yield from enumerate_costs(
                    remaining[1:],
                    repaired + inserted + role,
                    cost_with_relabel + 4 * len(inserted),
                )

    return min(enumerate_costs(roles, "", 0))


def test_repair_is_valid_and_minimum_cost_with_and_without_splitting(spark):
    role_sequences = [
        "".join(roles) for size in range(1, 5) for roles in product("sua?", repeat=size)
    ] + ["uuuaas?"]
    rows = [
        (conv_id, i, ROLES[role], str(i))
        for conv_id, roles in enumerate(role_sequences)
        for i, role in enumerate(roles)
    ]
    turns = spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    min_costs = list(map(least_cost, role_sequences))
    for part_turns in (1000, 2):
        parts = to_pandas_df(
            format_conversations(turns, template=SHORT_TEMPLATE, part_turns=part_turns)
        )
        assert parts.n_turns.max() <= part_turns
        conversations = (
            parts.sort_values("part")
            .groupby("conv_id")
            .agg({"text": "".join, "cost": "sum"})
        )
        assert conversations.cost.tolist() == min_costs
        for roles, text in zip(role_sequences, conversations.text):
            assert VALID_ROLE_SEQUENCE.fullmatch(re.sub(r"\[(.):[\d+]*\]", r"\1", text))
            assert re.findall(r"\d", text) == list(map(str, range(len(roles))))


def test_merge_relabel_and_insertion_repairs_with_loss_spans(spark):
    role_sequences = {1: "uaa", 2: "uuua", 3: "au"}
    rows = [
        (conv_id, i, ROLES[role], f"é{i}")
        for conv_id, roles in role_sequences.items()
        for i, role in enumerate(roles)
    ]
    result = (
        format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), template=SHORT_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.text, row.merges, row.relabels, row.insertions) for row in result] == [
        ("[u:é0][a:é1+é2]", 1, 0, 0),
        ("[u:é0][a:é1][u:é2][a:é3]", 0, 1, 0),
        ("[u:][a:é0][u:é1][a:]", 0, 0, 2),
    ]
    spans = [[row.text[start:stop] for start, stop in row.loss_spans] for row in result]
    assert spans == [["é1+é2]"], ["é1]", "é3]"], ["é0]", "]"]]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, 5, " Assistant ", None),
        (None, None, None, "first"),
        (2, 0, "user", "x" * 3_000_000),
    ]
    rows += [
        (1, 0, "assistant", "a"),
        (1, 0, "user", "c"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"turns": F.lit("mine"), "part": F.lit(7)}
    )
    assert to_sorted_tuples(
        format_conversations(turns, template=SHORT_TEMPLATE).select("conv_id", "text")
    ) == [
        (None, "[u:first][a:]"),
        (1, "[u:b+c][a:a]"),
        (2, f"[u:{'x' * 3_000_000}][a:]"),
    ]
    assert format_conversations(turns.limit(0)).isEmpty()


def test_custom_rules_support_tool_role(spark):
    rules = TurnRules(
        ["user"],
        {
            "user": ["assistant"],
            "assistant": ["user", "tool"],
            "tool": ["tool", "assistant"],
        },
    )
    turns = spark.createDataFrame(
        [(1, 0, "user", "q"), (1, 1, "tool", "r"), (1, 2, "tool", "s")], TURNS_SCHEMA
    )
    assert (
        format_conversations(turns, rules, SHORT_TEMPLATE).first().text
        == "[u:q][a:][t:r][t:s][a:]"
    )
