import random
from collections import Counter, defaultdict

import pytest

from lendlake.definitions import get_sql_definition
from lendlake.llm.line_dedup import LineDeduplicator
from lendlake.llm.line_index import LineIndex
from lendlake.llm.queries import shared_line_removal
from lendlake.runtime import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_match_sql,
    make_documents,
    get_executed_plan,
)

NOTICE = "All rights reserved by the owners of this made-up site."


def reference_line_dedup(rows, least_length=40):
    """Yield the expected (doc_id, text, n_lines, n_dropped) for each row."""

    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add((doc_id is not None, doc_id))
    owner_by_line = {
        line: max(ids)[1]
        for line, ids in doc_ids_by_line.items()
        if len(line) >= least_length and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_row_counts(df):
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


def make_line_hashes(spark, doc_id, letters):
    return create_small_df(
        spark,
        [(letter.encode(), doc_id) for letter in letters],
        "line_hash binary, doc_id long",
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_for_any_batch_count(spark, at_any_size, batches):
    rng = random.Random(batches)

    def make_random_line():
        content = f"{'Éé'[rng.randrange(2)]}{int(rng.paretovariate(0.5)):0{rng.choice([38, 39, 40])}}x"
        return "".join(
            map(
                rng.choice,
                (
                    ["", " ", "\t\r", "\u00a0"],
                    [content, content[:-1] + "X", ""],
                    ["", "\v\f "],
                ),
            )
        )

    rows = [
        (doc_id, "\n".join(make_random_line() for _ in range(rng.randint(1, 9))))
        for doc_id in range(-100, 200)
    ]
    actual = collect_row_counts(
        LineDeduplicator(least_length=41, batches=batches).deduplicate(
            make_documents(spark, rows)
        )
    )
    assert (
        actual == Counter(reference_line_dedup(rows, least_length=41))
        and 50 < sum(row[3] > 0 for row in actual) < 290
    )


def test_handles_edge_case_rows(spark):
    below_threshold_line = "A line that only four documents hold, though many times."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, NOTICE),
        (None, f"x\n{NOTICE}"),
        (20, f"{NOTICE}\n" * 20_000 + below_threshold_line),
    ]
    rows += [(21, f"{below_threshold_line}\n{NOTICE}")] * 3 + [
        (21, f"{NOTICE}\nx"),
        (22, f"{below_threshold_line}\n{NOTICE}\n"),
    ]
    rows.append((23, f"{NOTICE}\n{below_threshold_line}\n{NOTICE.upper()}"))
    docs = make_documents(spark, rows)
    result = LineDeduplicator().deduplicate(docs)
    assert (
        collect_row_counts(result) == Counter(reference_line_dedup(rows))
        and collect_row_counts(result)[20, below_threshold_line, 20_001, 20_000] == 1
    )
    assert (
        set(result.columns) == {*docs.columns, "n_dropped"}
        and result.first().lines == "extra"
    )
    assert (
        LineDeduplicator(batches=2).deduplicate(make_documents(spark, [])).collect()
        == []
    )


def test_compacts_full_levels_without_losing_lines(spark, location):
    levels = []
    for batch, letters in enumerate(["ab", "bc", "ad", "e", "abcdef"]):
        index = LineIndex(spark, location, fan_in=2, buckets=2 + batch)
        duplicates_df = index.add(str(batch), make_line_hashes(spark, batch, letters))
        levels.append(index.levels())
    assert levels == [[1], [2], [1, 1], [2, 1], [1, 0, 1]]
    assert sorted(row.line_hash.decode() for row in duplicates_df.collect()) == list(
        "abcde"
    )
    doc_counts = {
        line.decode(): doc_count for line, doc_count in index.holders().collect()
    }
    assert doc_counts == {"a": 3, "b": 3, "c": 2, "d": 2, "e": 2}


def test_merges_batch_without_shuffling_stored_runs(spark, location, monkeypatch):
    plans = defaultdict(list)
    original_add_run = LineIndex._add_run

    def record_plan(index, draft, family, level, hashes):
        plans[family.number].append(get_executed_plan(hashes))
        return original_add_run(index, draft, family, level, hashes)

    monkeypatch.setattr(LineIndex, "_add_run", record_plan)
    index = LineIndex(spark, location, fan_in=2)
    for batch in range(4):
        index.add(str(batch), make_line_hashes(spark, batch, "abc"))
    _, _, compaction_plan, _, last_batch_plan = plans["owner"]
    assert "Exchange" not in compaction_plan
    assert [
        last_batch_plan.count(operator)
        for operator in ("SortMergeJoin", "LeftAnti", "Exchange", "Sort [")
    ] == [2, 2, 1, 1]
    # A batch's duplicates are shuffled twice to count distinct documents. The only other scans are the two runs.
    _, _, compaction_plan, _, last_batch_plan = plans["documents"]
    assert "Exchange" not in compaction_plan
    assert [
        last_batch_plan.count(operator)
        for operator in ("SortMergeJoin", "FileScan", "Exchange", "Sort [")
    ] == [2, 3, 2, 1]


def test_incremental_dedup_recovers_from_interruption_and_is_idempotent(
    spark, location, stopped
):
    def get_modified_doc_ids(batch, *doc_ids):
        docs = make_documents(
            spark, [(doc_id, f"{doc_id}\n{NOTICE}") for doc_id in doc_ids]
        )
        result = LineDeduplicator(least_documents=4).deduplicate_batch(
            docs, LineIndex(spark, location), batch
        )
        return sorted(row.doc_id for row in result.collect() if row.n_dropped)

    assert get_modified_doc_ids("monday", 1, 2) == []
    with stopped():
        get_modified_doc_ids("tuesday", 3)
    assert (
        get_modified_doc_ids("tuesday", 3) == get_modified_doc_ids("tuesday", 3) == []
    )
    assert get_modified_doc_ids("friday", 4, 5) == [4, 5]
    assert get_modified_doc_ids("tuesday", 3) == []


def test_query_matches_sql_definition(spark, sample):
    result = shared_line_removal(spark, sample)
    assert_columns_match_sql(result, get_sql_definition(shared_line_removal), sample)
    assert not result.filter("n_dropped > 0").isEmpty()
