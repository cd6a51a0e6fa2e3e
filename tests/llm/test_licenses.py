import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendlake.definitions import get_sql_definition
from lendlake.llm.licenses import (
    PRIORITIES,
    LicenseRule,
    scan_licenses,
    load_default_rules,
)
from lendlake.llm.queries import license_scan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_match_sql,
    collect_by_id,
    make_documents,
    get_executed_plan,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    ' * Licensed under the Apache\n * License, Version 2.0 (the "License");': [
        "apache-2.0"
    ],
    "See the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc",
        "all-rights-reserved",
    ],
    "We submit license forms to the general public. Mit freundlichen Grüßen": [],
}


def brute_force_detections(text, rules):
    """Return all detections and those left after overlap resolution, trying every rule and comparing all pairs."""
    normalized_text = (
        " "
        + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
        + " "
    )
    detections = [
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()),
            PRIORITIES[rule.kind],
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    ]

    def is_subsumed_by(a, b):
        return (
            b[0] <= a[0]
            and a[1] <= b[1]
            and (a[:2] != b[:2] or (-b[2], b[3]) < (-a[2], a[3]))
        )

    outermost = [
        a for a in detections if not any(is_subsumed_by(a, b) for b in detections)
    ]
    resolved = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] > a[2] for b in outermost)
    ]
    return sorted(detections), sorted(resolved)


def test_default_rules_have_over_250_unique_patterns():
    assert (
        len({rule.pattern for rule in load_default_rules()})
        == len(load_default_rules())
        > 250
    )


@pytest.mark.parametrize("first", range(0, len(load_default_rules()), 50))
@given(data=st.data())
@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_every_match_contains_rule_keyword(first, data):
    for rule in load_default_rules()[first : first + 50]:
        assert rule.keyword in data.draw(
            st.from_regex(rule.pattern, fullmatch=True)
        ).split(" "), rule


def test_most_specific_rule_takes_precedence(spark):
    rows = collect_by_id(scan_licenses(make_documents(spark, enumerate(NOTICES))))
    assert [
        [detection.label for detection in rows[n].licenses] for n in range(len(NOTICES))
    ] == list(NOTICES.values())
    assert (rows[0].score, rows[1].score, rows[7].score) == (0.9, 1.0, 0.0)
    assert "gpl" in [detection.label for detection in rows[3].detections]


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    patterns = [
        "a b",
        "a b",
        "b c",
        "a b c",
        "c a b a",
        "b(?: b)+",
        "c é",
        "b c a",
        "a",
        "k a",
    ]
    rules = [
        LicenseRule(f"l{n}", rng.choice(list(PRIORITIES)[:4]), pattern[0], pattern)
        for n, pattern in enumerate(patterns)
    ]
    fragments = ["a ", "B,", "c\n", "b_", "É ", "é ", "A-", "\u212a ", "K "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(60)),
    ]
    rows = collect_by_id(scan_licenses(make_documents(spark, enumerate(texts)), rules))
    for doc_id, text in enumerate(texts):
        detection_lists = (rows[doc_id].detections, rows[doc_id].licenses)
        assert tuple(
            sorted((d.start, d.end, d.priority, d.rule) for d in x)
            for x in detection_lists
        ) == brute_force_detections(text, rules)


def test_scans_long_text_without_truncation(spark):
    row = scan_licenses(
        make_documents(spark, [(1, "MIT license " * 20_000 + "é " * 200_000 + "GPLv3")])
    ).first()
    assert (row.n_words, len(row.licenses), row.licenses[-1].start) == (
        240_001,
        20_001,
        240_000,
    )


def test_handles_nulls_duplicates_and_empty_table(spark):
    rows = scan_licenses(
        make_documents(spark, [(None, "mit license"), (1, None), (1, None)])
    ).collect()
    assert sorted((row.n_words, len(row.licenses), row.score) for row in rows) == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 1, 0.4),
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_matches_sql_definition_without_python_udfs_or_shuffles(spark, sample):
    result = license_scan(spark, sample)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result))
    assert_columns_match_sql(
        result, get_sql_definition(license_scan, "license_mentions"), sample
    )
    labels = {row.labels for row in result.collect()}
    assert {
        "",
        "mit",
        "apache,apache-2.0",
        "gpl,gpl-3.0",
        "cc-by-nc",
        "all-rights-reserved",
    } <= labels
