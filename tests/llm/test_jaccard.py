import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lendlake.definitions import get_sql_definition
from lendlake.llm.components import connected_components
from lendlake.llm.jaccard import JaccardJoin
from lendlake.llm.queries import near_duplicate_groups
from lendlake.llm.shingles import hashed_prefix, intersection_sizes
from lendlake.runtime import create_small_df
from lendlake.scratch import ScratchSpace
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents,
    apply_random_edits,
    random_words,
    spaced_words,
)


def brute_force_components(texts, width=5, threshold=Fraction(4, 5)):
    """Return (doc_id, n_shingles, component_id, representative_id, n_links) per text by comparing all pairs."""
    shingle_sets = [
        (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
        for words in map(spaced_words, texts)
    ]
    labels, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                (labels[a], labels[b]),
            )
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (
            n,
            len(shingle_sets[n]),
            labels[n],
            shingle_sets.index(shingle_sets[n]) if shingle_sets[n] else n,
            link_counts[n],
        )
        for n in range(len(texts))
    ]


def make_edge_case_texts():
    """Build exact duplicates, a near-duplicate cluster, a transitive chain, shared boilerplate and borderline pairs."""
    rng = random.Random(5)
    cluster_base, chain, boilerplate, borderline = (
        random_words(rng, size) for size in (70, 140, 40, 14)
    )
    word_lists = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(150)
    ]
    word_lists += [chain[start : start + 50] for start in range(0, 90, 4)]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(1, 12)) for _ in range(60)
    ]
    word_lists += [
        borderline,
        borderline[:12],
        borderline[:9],
        borderline[:8],
        borderline[:4],
        borderline[:4],
        borderline[:3],
    ]
    word_lists += [
        random_words(rng, rng.randint(1, 40), vocabulary=2) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb  C",
        "a b c",
        "É b",
        "é b",
        *map(" ".join, word_lists),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_when_large_buckets_are_split(spark, as_if_huge):
    texts = make_edge_case_texts()
    rows = (
        JaccardJoin(least_block_sets=8)
        .groups(make_documents(spark, enumerate(texts)))
        .drop("row_key")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        row[:4] for row in brute_force_components(texts)
    ]


@pytest.mark.parametrize(
    "width, threshold", [(5, Fraction(4, 5)), (2, Fraction(3, 10))]
)
def test_link_counts_match_brute_force(spark, width, threshold):
    texts = make_edge_case_texts()
    join = JaccardJoin(width, float(threshold), least_block_sets=20)
    rows = (
        join.groups(make_documents(spark, enumerate(texts)), count_links=True)
        .drop("row_key")
        .collect()
    )
    assert sorted(map(tuple, rows)) == brute_force_components(texts, width, threshold)


@pytest.mark.parametrize("is_template", [False, True])
def test_work_is_linear_in_cluster_size(spark, monkeypatch, is_template):
    rng = random.Random(13)
    assignment_counts = []
    original_compare = JaccardJoin._compare
    base_words, size = random_words(rng, 100), 2000

    def count_assignments(join, sets_df, assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_compare(join, sets_df, assignments_df)

    def make_variant():
        return (
            base_words + random_words(rng, 16, 10**9)
            if is_template
            else apply_random_edits(rng, base_words, 1)
        )

    monkeypatch.setattr(JaccardJoin, "_compare", count_assignments)
    docs = make_documents(spark, ((n, " ".join(make_variant())) for n in range(size)))
    groups_df = JaccardJoin(least_block_sets=10, most_block_sets=10).groups(docs)
    assert groups_df.select("component_id").distinct().count() == (
        size if is_template else 1
    )
    # An all-pairs block comparison would replicate every set 200 times.
    assert sum(assignment_counts) < (3 if is_template else 6) * size


def test_query_work_scales_linearly_when_cluster_size_doubles(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(20)
    assignment_counts = Counter()
    original_compare = JaccardJoin._compare
    base_words = random_words(rng, 100)

    def count_assignments(join, sets_df, assignments_df):
        assignment_counts[size] += assignments_df.count()
        return original_compare(join, sets_df, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_compare", count_assignments)
    for size in (1500, 3000):
        cluster_rows = (
            (n, " ".join([*base_words[: n % 100], f"own{n}", *base_words[n % 100 :]]))
            for n in range(size)
        )
        make_documents(spark, cluster_rows).write.parquet(
            f"{tmp_path}/{size}/documents.parquet"
        )
        assert (
            near_duplicate_groups(spark, f"{tmp_path}/{size}")
            .select("component_id")
            .distinct()
            .count()
            == 1
        )
    assert (
        assignment_counts[3000] < 2.3 * assignment_counts[1500]
        and assignment_counts[3000] < 4 * 3000
    )


def test_additional_hash_order_prunes_candidates():
    rng = np.random.default_rng(6)
    token_sets = [rng.choice(1000, 50, replace=False) for _ in range(60)]
    prefixes_by_order = [
        [hashed_prefix(tokens, order, Fraction(4, 5)) for tokens in token_sets]
        for order in (1, 2)
    ]
    candidate_masks = [
        intersection_sizes(prefixes, prefixes) > 0 for prefixes in prefixes_by_order
    ]
    assert (candidate_masks[0] & candidate_masks[1]).sum() < 0.7 * min(
        candidate_masks[0].sum(), candidate_masks[1].sum()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(random.Random(7), 150_000)
    expected_rows = [
        (1, " ".join(words)),
        (3, " ".join(words[:100_000])),
        (4, "twice"),
        (5, None),
        (6, None),
        (None, "no id"),
    ]
    duplicate_rows = [
        (2, " ".join(words[20_000:])),
        (4, "twice"),
        (None, "Twice"),
        (None, "no id"),
    ]
    result = JaccardJoin().keep_one_per_group(
        make_documents(spark, duplicate_rows + expected_rows)
    )
    assert sorted(result.collect(), key=str) == sorted(
        make_documents(spark, expected_rows).collect(), key=str
    )


def test_empty_table_has_no_groups(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, leaf) for leaf in range(100, 400)]
        + [(900, 900)]
    )
    with ScratchSpace(spark, "test") as scratch:
        labels = dict(
            connected_components(
                create_small_df(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert (
        len(labels) == 343
        and len(set(labels.values())) == 3
        and all(labels[a] == labels[b] for a, b in edges)
    )


def test_query_groups_near_duplicates_transitively(spark, tmp_path):
    words = random_words(random.Random(17), 64)
    texts = [" ".join(words[start : start + 54]) for start in (0, 0, 5, 10)] + [
        "alone",
        "",
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [row[:4] for row in brute_force_components(texts)]
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, str(tmp_path)).collect()))
        == expected
    )


def test_query_matches_sql_definition(spark, sample):
    assert_columns_match_sql(
        near_duplicate_groups(spark, sample),
        get_sql_definition(near_duplicate_groups),
        sample,
    )
