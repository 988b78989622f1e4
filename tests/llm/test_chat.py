"""Tests for chat role repair and rendering. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from claimtide.llm import queries
from claimtide.llm.chat import ChatFormat, format_conversations
from claimtide.llm.turn_repair import RepairCosts
from tests.llm.corpus import records, stored, with_conflicting_columns

ROLES = ("system", "user", "assistant")
PLAIN_FORMAT = ChatFormat(opening="[{role}]", ending=";", joiner="+")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def make_turn_rows(conversations):
    return [
        (conv_id, turn, role, f"t{turn}é")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]


def brute_force_min_cost(input_roles: tuple, costs: RepairCosts) -> int:
    """Return the minimum repair cost over all role assignments and transitions between turns."""
    transition_options = [
        (0, "{}"),
        (costs.merge, "={}"),
        (costs.insert, "u{}"),
        (costs.insert, "a{}"),
    ]
    candidate_costs, n = [], len(input_roles)
    for roles, transitions in product(
        product(ROLES, repeat=n), product(transition_options, repeat=n)
    ):
        encoded = "".join(
            template.format(role[0]) for role, (_, template) in zip(roles, transitions)
        )
        merged = re.sub(r"(.)(?:=\1)+", r"\1", encoded)
        label_costs = (
            costs.relabel * (a != b) if a else costs.guess
            for a, b in zip(input_roles, roles)
        )
        cost = sum(label_costs) + sum(cost for cost, _ in transitions)
        suffixes = (
            suffix
            for suffix in ("", "a", "ua")
            if re.fullmatch("s?(ua)+", merged + suffix)
        )
        candidate_costs += [cost + costs.insert * len(suffix) for suffix in suffixes]
    return min(candidate_costs)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=7, insert=2, relabel=3)]
)
def test_repairs_produce_valid_role_order_at_minimum_cost(spark, costs):
    conversations = [
        roles for n in (1, 2, 3) for roles in product((*ROLES, None), repeat=n)
    ]
    conversations += random.Random(19).sample(
        list(product((*ROLES, None), repeat=4)), 8
    )
    result_df = format_conversations(
        make_turns_df(spark, make_turn_rows(conversations)), ChatFormat(costs=costs)
    )
    for row, input_roles in zip(
        records(result_df, "conv_id"), conversations, strict=True
    ):
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role in row["roles"]))
        assert re.findall(r"t(\d)é", row["text"]) == [
            str(turn) for turn in range(len(input_roles))
        ]
        assert row["repair_cost"] == brute_force_min_cost(
            input_roles, costs
        ), input_roles


def test_renders_expected_text_and_reply_spans(spark):
    conversations = [
        ("system", " Human", "gpt"),
        ("user", "user", "assistant", "assistant"),
        ("assistant", "user"),
        ("user", "system", "user", None),
    ]
    rows = records(
        format_conversations(
            make_turns_df(spark, make_turn_rows(conversations)), PLAIN_FORMAT
        ),
        "conv_id",
    )
    assert [
        (r["text"], r["n_merged"], r["n_inserted"], r["n_relabelled"]) for r in rows
    ] == [
        ("[system]t0é;[user]t1é;[assistant]t2é;", 0, 0, 0),
        ("[user]t0é+t1é;[assistant]t2é+t3é;", 2, 0, 0),
        ("[user];[assistant]t0é;[user]t1é;[assistant];", 0, 2, 0),
        ("[user]t0é;[assistant]t1é;[user]t2é;[assistant]t3é;", 0, 0, 2),
    ]
    replies = [
        [r["text"][s["start"] : s["end"]] for s in r["reply_spans"]] for r in rows
    ]
    assert replies == [["t2é"], ["t2é", "t3é"], ["t0é"], ["t1é", "t3é"]]


def test_splitting_long_conversation_preserves_repair_cost(spark, tiny_hot_keys):
    rng = random.Random(20)
    rows = make_turn_rows([rng.choices((*ROLES, None), k=n) for n in (300, 41, 7, 8)])
    turns_df = make_turns_df(spark, rows + rows[5:6] * 30)
    unsplit_rows = records(format_conversations(turns_df, PLAIN_FORMAT), "conv_id")
    parts = records(
        format_conversations(turns_df, PLAIN_FORMAT, part_turns=7), "conv_id", "part"
    )
    assert max(part["n_turns"] for part in parts) == 7
    for row in unsplit_rows:
        conv_parts = [part for part in parts if part["conv_id"] == row["conv_id"]]
        text = "".join(part["text"] for part in conv_parts)
        assert sum(part["repair_cost"] for part in conv_parts) == row["repair_cost"]
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", row["text"])
        assert re.fullmatch(
            r"(\[system][^;[]*;)?(\[user][^;[]*;\[assistant][^;[]*;)+", text
        )


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "z" * 500_000
    rows = [(1, None, "assistant", long_text), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(2, 0, "user", "c"), (2, 0, "user", "c"), (None, None, None, None)]
    open_ended_format = ChatFormat("[{role}]", ";", "+", must_end_with_reply=False)
    result_df = format_conversations(make_turns_df(spark, rows), open_ended_format)
    assert [row["text"] for row in records(result_df, "conv_id")] == [
        f"[user]a+b;[assistant]{long_text};",
        "[user]c+c;",
        "[user];",
    ]
    assert format_conversations(make_turns_df(spark, [])).count() == 0


def test_chat_formatting_query_preserves_all_turns(spark, medium_extract):
    rows = {
        row.conv_id: row
        for row in queries.chat_formatting(spark, medium_extract).collect()
    }
    turns = stored(medium_extract, "conversations")
    assert sum(row["n_turns"] for row in rows.values()) == len(turns)
    assert all(
        f"{turn['role']}\n{turn['text']}<" in rows[turn["conv_id"]]["text"]
        for turn in turns
    )
