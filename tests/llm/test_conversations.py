"""The chat turns in these tests are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import collect_list, sort_array, struct

from lendlake.llm import stitching
from lendlake.llm.conversations import ConversationRepair, summarize_edits
from lendlake.llm.queries import conversation_edits
from lendlake.llm.viterbi import AT_END, START, EditCosts, Lattice
from lendlake.runtime import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    with_colliding_columns,
)
from tests.llm.plain_repair import summarize_conversations

ROLES = ("user", "assistant")


def make_messages(spark, rows):
    return with_colliding_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )


def collect_repair_summaries(spark, rows, **settings):
    report = ConversationRepair(**settings).report(make_messages(spark, rows))
    return {
        conv_id: row[1:] for conv_id, row in collect_by_id(report, "conv_id").items()
    }


def enumerate_repairs(symbols, costs, role_prefix="", insertions=0):
    """Yield (cost, audit) for every repair with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", role_prefix):
        return
    if not symbols and re.fullmatch("(s?(ua)+)?", role_prefix):
        yield 0, ""
    transitions = [("I", costs.insert, role) for role in "ua"] * (insertions < 2)
    if symbols:
        truncation_cost = costs.truncated * symbols[0].isupper()
        keep_transitions = [
            ("K", truncation_cost, symbols[0].lower()),
            *(("R", costs.rerole + truncation_cost, role) for role in "ua"),
        ]
        transitions += [("D", costs.delete, "")] + keep_transitions * (
            symbols[0] != "-"
        )
    for edit, edit_cost, role in transitions:
        remaining, next_insertions = (
            (symbols, insertions + 1) if edit == "I" else (symbols[1:], 0)
        )
        yield from (
            (edit_cost + cost, edit + audit)
            for cost, audit in enumerate_repairs(
                remaining, costs, role_prefix + role, next_insertions
            )
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 9, 2, 1)]
)
def test_audit_has_min_cost_with_lexicographic_tie_break(costs):
    lattice = Lattice(costs)
    for symbols in (
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("suaoSU-", repeat=size)
    ):
        assert (
            "".join(lattice.script(symbols, START, AT_END, True))[::2]
            == min(enumerate_repairs(symbols, costs))[1]
        )


def test_backward_rerun_stops_at_convergence():
    lattice, symbols = Lattice(EditCosts()), "ua" * 50
    speculative = lattice.backward(symbols, AT_END)
    end = lattice.backward("a", AT_END)[0]
    poisoned = [-1] * 90 + speculative[90:]
    assert (
        end != AT_END and lattice.backward(symbols, end, poisoned)[:90] == poisoned[:90]
    )
    assert lattice.backward(symbols, end, speculative) == lattice.backward(symbols, end)


def test_edits_match_worked_example(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hi!"),
        ("assistant", "Hi!"),
        ("user", " "),
        ("user", "Why?"),
    ]
    turns += [("user", "Because."), ("user", "And the"), ("assistant", "Yes. ")]
    edits = ConversationRepair().edits(
        make_messages(spark, [(1, 2 * n, *turn) for n, turn in enumerate(turns)])
    )
    assert edits.orderBy("position").select(
        "edit", "cost", "fault", "role", "text"
    ).collect() == [
        ("K", 0, None, "system", "Be brief."),
        ("I", 3, None, "user", ""),
        ("K", 0, None, "assistant", "Hi!"),
        ("D", 4, "duplicate", None, None),
        ("D", 4, "blank", None, None),
        ("K", 0, None, "user", "Why?"),
        ("R", 3, None, "assistant", "Because."),
        ("K", 3, "truncated", "user", "And the"),
        ("K", 0, None, "assistant", "Yes. "),
    ]
    assert summarize_edits(edits).first()[:-1] == (1, 7, 1, 1, 1, 5, 17, "KIKDDKRKK")


@pytest.mark.parametrize("chunk_messages", [256, 5, 1])
def test_matches_reference_for_any_chunk_size(spark, chunk_messages):
    rng = random.Random(chunk_messages)

    def make_random_message(conv_id, turn):
        role = rng.choice(
            [ROLES[turn % 2]] * 12
            + [*ROLES, "system", "tool", "user2", "User", "", None]
        )
        text = rng.choice(
            [f"{turn}.", f"{turn}?\n", f"{turn}!", f"{turn}", "again.", "\t", None]
        )
        return conv_id, rng.choice([turn] * 20 + [None, turn - 1, turn + 3]), role, text

    rows = [
        make_random_message(conv_id, turn)
        for conv_id in range(150)
        for turn in range(rng.randint(1, 30))
    ]
    assert collect_repair_summaries(
        spark, rows, chunk_messages=chunk_messages
    ) == summarize_conversations(rows)


@pytest.mark.parametrize("converges", [True, False])
def test_skewed_conversation_is_split_across_tasks(
    spark, range_sizes, monkeypatch, converges
):
    directions = []
    original_composed = stitching._composed
    monkeypatch.setattr(
        stitching,
        "_composed",
        lambda *args: directions.append(args[1]) or original_composed(*args),
    )
    if converges:
        rows = [
            (1, turn, ROLES[turn % 2], f"{turn}.") for turn in range(2000) if turn % 47
        ]
    else:
        rows = [(1, turn, "user", f"{turn}.") for turn in range(1001)] + [
            (1, 500, "user", "500.")
        ] * 1000
    rows.append((2, 0, "user", "Short."))
    assert collect_repair_summaries(
        spark, rows, chunk_messages=63
    ) == summarize_conversations(rows)
    assert max(range_sizes) < 0.6 * len(rows)
    assert directions == ([-1] if converges else [1, -1])


def test_handles_edge_case_rows(spark):
    rows = [(n, None, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None, None)
    ] * 3
    rows += [
        (None, -5, "user", "word " * 400_000 + "."),
        (None, 2**40, "assistant", " "),
        (20, 0, "system", "Alone."),
    ]
    assert (
        collect_repair_summaries(spark, rows)
        == collect_repair_summaries(spark, rows, chunk_messages=2)
        == summarize_conversations(rows)
    )


def test_expected_conversation_without_messages_gets_empty_summary(spark):
    edits = ConversationRepair().edits(make_messages(spark, []))
    assert edits.collect() == summarize_edits(edits).collect() == []
    expected_ids_df = create_small_df(spark, [(4,), (4,)], "conv_id int")
    report = ConversationRepair().report(make_messages(spark, []), expected_ids_df)
    assert report.collect() == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]


def test_expected_conversation_with_messages_is_reported_once(spark):
    messages_df = make_messages(
        spark,
        [
            (None, 0, "user", "Hi."),
            (1, 0, "user", "Hi."),
            (1, 1, "assistant", "Hello."),
        ],
    )
    expected_ids_df = create_small_df(spark, [(None,), (1,), (2,)], "conv_id int")
    report = collect_by_id(
        ConversationRepair().report(messages_df, expected_ids_df), "conv_id"
    )
    assert {conv_id: row.audit for conv_id, row in report.items()} == {
        None: "KI",
        1: "KK",
        2: "",
    }


def test_report_shuffles_short_conversations_once(spark, as_if_huge, tmp_path):
    rows = [
        (conv_id, turn, ROLES[turn % 3 % 2], f"{turn % 5}.")
        for conv_id in range(40)
        for turn in range(7)
    ]
    make_messages(spark, rows).write.parquet(str(tmp_path / "chats"))
    messages_df = spark.read.parquet(str(tmp_path / "chats"))
    repair = ConversationRepair()
    report = repair.report(messages_df)
    assert get_executed_plan(report).count("Exchange") == 1
    assert collect_by_id(report, "conv_id") == collect_by_id(
        summarize_edits(repair.edits(messages_df).repartition(5)), "conv_id"
    )


def test_sample_conversations_are_well_formed_after_repair(spark, sample):
    repaired_df = conversation_edits(spark, sample).filter("edit <> 'D'")
    role_sequences = (
        repaired_df.groupBy("conv_id")
        .agg(sort_array(collect_list(struct("position", "role")))["role"])
        .collect()
    )
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", "".join(role[0] for role in roles))
        for _, roles in role_sequences
    )
