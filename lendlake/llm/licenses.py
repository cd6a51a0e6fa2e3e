"""License scans by ordered signature rules, on built-in functions alone and without a shuffle.

A text is reduced to its words, so that line breaks, comment marks and punctuation cannot hide a notice. Each rule is a
regular expression over those words, and runs only on texts that hold its keyword. Overlapping detections are then
resolved: one that lies within another is suppressed, and of two that cross, the one with the lower priority.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from lendlake.llm.corpus import select_id_and_text
from lendlake.llm.expressions import nested_literal, let, matches, preceding_max_end

# How surely each kind of signature shows that a license applies, from 0 to 100.
PRIORITIES = {
    "tag": 100,
    "text": 95,
    "notice": 90,
    "link": 80,
    "version": 70,
    "name": 50,
    "mention": 40,
}

# Every ASCII character but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<rule: int, label: string, kind: string, priority: int, pattern: string>>>"


class LicenseRule(NamedTuple):
    """``pattern`` matches whole lower-case words with single spaces between, and ``keyword`` is always among them."""

    label: str
    kind: str
    keyword: str
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """The rules in ``license_rules.txt``, in their order."""
    lines = (
        (resources.files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        LicenseRule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    ]


def _index_rules_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    gated = defaultdict(list)
    for number, (label, kind, keyword, pattern) in enumerate(rules):
        whole_words = f" (?:{pattern})(?= )"
        gated[keyword].append(
            dict(
                rule=number,
                label=label,
                kind=kind,
                priority=PRIORITIES[kind],
                pattern=whole_words,
            )
        )
    return nested_literal(gated, _RULES_BY_KEYWORD_SCHEMA)


def _normalize_text(text: Column) -> Column:
    """The words with A-Z in lower case, and one space before, between and after them."""
    words = regexp_replace(concat(lit(" "), text, lit(" ")), _SEPARATORS, " ")
    return translate(words, string.ascii_uppercase, string.ascii_lowercase)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _match_rules(spaced: Column, rules: Column) -> Column:
    """Every match of every rule. A detection comes after all that contain it, and after better ones of equal extent."""

    def detections(rule: Column) -> Column:
        def with_sort_key(match: Column) -> Column:
            fields = [match[name].alias(name) for name in ("start", "end")]
            fields += [
                rule[name].alias(name) for name in ("label", "kind", "priority", "rule")
            ]
            order = array(
                match["start"], -match["end"], -rule["priority"], rule["rule"]
            )
            return struct(order.alias("order"), struct(*fields).alias("detection"))

        return transform(matches(spaced, rule["pattern"], _count_spaces), with_sort_key)

    return sort_array(flatten(transform(rules, detections)))["detection"]


def _drop_nested_detections(detections: Column) -> Column:
    return let(
        preceding_max_end(detections),
        lambda reach: F.filter(detections, lambda one, at: one["end"] > reach[at]),
    )


def _resolve_overlaps(outermost: Column) -> Column:
    """The detections that none of a higher priority crosses.

    No two of them start or end on the same word, so one of n words can cross only its n neighbours on either side.
    """

    def is_beaten(one: Column, at: Column) -> Column:
        def beats(other: Column) -> Column:
            crosses = (other["start"] < one["end"]) & (one["start"] < other["end"])
            return crosses & (other["priority"] > one["priority"])

        words = one["end"] - one["start"]
        return exists(
            F.slice(outermost, greatest(at + 1 - words, lit(1)), 2 * words + 1), beats
        )

    return F.filter(outermost, lambda one, at: ~is_beaten(one, at))


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, detections, licenses and score.

    ``detections`` lists every match as (start, end, label, kind, priority, rule), in words from 0 with the end
    exclusive, and ``licenses`` those that are not suppressed. Of detections with the same extent the higher priority
    stays, and then the earlier rule. ``score`` is the highest priority in ``licenses`` as a fraction.

    Words are runs of anything but ASCII punctuation, controls and spaces. A null or empty text has no words, no
    detections and score 0. Texts of any length are scanned whole; repeated rows and null ids are scanned like others.
    An empty table gives no rows.
    """
    by_keyword = _index_rules_by_keyword(
        load_default_rules() if rules is None else rules
    )
    # Full lower-casing is much faster than that of A-Z alone. It keeps the word count, and can only add keywords.
    words = array_remove(split(lower("text"), _SEPARATORS), "")
    keywords = array_intersect("words", map_keys(by_keyword))
    gated = flatten(transform("keywords", lambda keyword: by_keyword[keyword]))
    detections = let(
        _normalize_text(col("text")), lambda spaced: _match_rules(spaced, gated)
    )
    return (
        select_id_and_text(docs)
        .withColumn("words", words)
        .select(
            "doc_id",
            "text",
            size("words").cast("long").alias("n_words"),
            keywords.alias("keywords"),
        )
        .withColumn(
            "detections", when(size("keywords") > 0, detections).otherwise(array())
        )
        .withColumn(
            "licenses",
            let(let(col("detections"), _drop_nested_detections), _resolve_overlaps),
        )
        .withColumn("score", coalesce(array_max("licenses.priority"), lit(0)) / 100)
        .drop("text", "keywords")
    )
