"""URL filtering by site rules first, then by a weighted blocklist matched with Aho-Corasick. No shuffle is needed.

URL parsing, rule matching and verdicts are column expressions. Only the automaton runs in Python.
"""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract,
    size,
    sort_array,
    startswith,
    substring_index,
    translate,
    try_element_at,
    when,
)

from lendlake.llm.corpus import sanitize_text
from lendlake.llm.expressions import nested_literal

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class BlocklistVocabulary(NamedTuple):
    """Blocklist terms, in lowercase and without accents.

    Any strict term blocks a URL. Soft terms block it once their distinct count and total weight both reach the minimum.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    least_soft_terms: int = 2
    least_soft_weight: float = 1.0


@cache
def standard_vocabulary() -> BlocklistVocabulary:
    """Load ``url_terms.txt``, which covers adult content, gambling, pharmacies, piracy and spam in four languages."""
    text = (resources.files(__package__) / "url_terms.txt").read_text(encoding="utf-8")
    lines = [
        line.split() for line in text.splitlines() if line and not line.startswith("#")
    ]
    strict = frozenset(
        term for kind, *terms in lines if kind == "strict" for term in terms
    )
    return BlocklistVocabulary(
        strict,
        {
            term: float(kind)
            for kind, *terms in lines
            if kind != "strict"
            for term in terms
        },
    )


def _normalize_url(url: str) -> str:
    text = unquote(url)
    if not text.isascii():
        text = "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        )
    return f" {text.lower()} "


def _find_word_boundary_matches(
    automaton: ahocorasick.Automaton, text: str
) -> list[str]:
    """Return every term match that reaches a word boundary on both sides, directly or through adjacent matches."""
    left_anchored, ends = [], set()
    for last_index, term in automaton.iter(text):
        start = last_index + 1 - len(term)
        end = last_index + 1
        if start in ends or not text[start - 1].isalpha():
            left_anchored.append((start, end, term))
            ends.add(end)
    terms, starts = [], set()
    for start, end, term in reversed(left_anchored):
        if end in starts or not text[end].isalpha():
            terms.append(term)
            starts.add(start)
    return terms


def _match_terms(url: Column, terms: Sequence[str]) -> Column:
    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = (
                _find_word_boundary_matches(automaton, _normalize_url(url))
                for url in urls.to_pylist()
            )
            yield pa.array(matches, pa.list_(pa.string()))

    return find_terms(url) if terms else array().cast("array<string>")


def _best_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the most specific rule matching ``host`` and ``path``. Only rules for the host's suffixes are checked."""
    rules_by_host = defaultdict(list)
    for rank, rule in enumerate(
        sorted(
            rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
        )
    ):
        rules_by_host[rule.host].append({"rank": rank, **rule._asdict()})
    rule_map = nested_literal(
        rules_by_host,
        "map<string, array<struct<rank: int, verdict: string, host: string, path: string>>>",
    )
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)
    suffixes = (
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    candidates = flatten(
        array_compact(array(*(try_element_at(rule_map, suffix) for suffix in suffixes)))
    )
    return array_max(
        F.filter(candidates, lambda rule: startswith("path", rule["path"]))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: BlocklistVocabulary | None = None,
) -> DataFrame:
    """Label each row of ``pages`` (page_id, url) as ``allow`` or ``block``, along with the matching rule and terms.

    The longest matching rule wins; ties go to the longer host, then to a blocking rule. If no rule matches, the verdict
    comes from ``vocabulary``, which defaults to the standard one. Terms are matched against the full percent-decoded
    URL, ignoring case and accents. Matches must cover a whole run of letters, alone or concatenated: ``freecasino``
    matches two terms and ``essex`` matches none.

    The host follows the first ``://`` and includes the port. A URL that is null or lacks ``://`` has an empty host and
    path and matches no rule. Duplicate rows and null ids are processed like any other row, and an empty table returns
    no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"A rule needs a host, and {ALLOW} or {BLOCK} as its verdict.")
    strict, soft, min_soft_terms, min_soft_weight = vocabulary or standard_vocabulary()
    url = sanitize_text("url")
    parsed = pages.select(
        col("page_id").cast("long"),
        translate(
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        _match_terms(url, [*strict, *soft]),
    ).toDF("page_id", "host", "path", "hits")

    weights = nested_literal(
        {term: weight for term, weight in soft.items() if term not in strict},
        "map<string, double>",
    )
    distinct_terms = sort_array(array_distinct("hits"))
    scored = parsed.withColumns(
        {
            "site": _best_matching_rule(rules),
            "strict_terms": F.filter(
                distinct_terms, lambda term: weights[term].isNull()
            ),
            "soft_terms": F.filter(
                distinct_terms, lambda term: weights[term].isNotNull()
            ),
        }
    ).withColumn(
        "soft_weight",
        aggregate("soft_terms", lit(0.0), lambda acc, term: acc + weights[term]),
    )
    meets_soft_thresholds = (size("soft_terms") >= min_soft_terms) & (
        col("soft_weight") >= min_soft_weight
    )
    term_verdict = when(
        (size("strict_terms") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        concat("site.host", "site.path").alias("rule"),
        coalesce("site.verdict", term_verdict).alias("verdict"),
        "strict_terms",
        "soft_terms",
        size("hits").cast("long").alias("term_hits"),
        "soft_weight",
    )
