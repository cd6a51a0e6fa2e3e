import random
import re
from functools import cache

import pytest

from lendlake.definitions import get_sql_definition
from lendlake.llm.queries import SITE_RULES, url_filter
from lendlake.llm.urls import (
    SiteRule,
    BlocklistVocabulary,
    filter_urls,
    standard_vocabulary,
)
from lendlake.runtime import create_small_df
from tests.llm.helpers import assert_columns_match_sql, with_colliding_columns


def classify_urls(spark, urls, *args):
    """Run the URL filter on synthetic URLs and return the result rows in input order."""
    pages = with_colliding_columns(
        create_small_df(spark, list(enumerate(urls)), "page_id long, url string")
    )
    return sorted(filter_urls(pages, *args).collect())


def test_terms_require_word_boundaries_and_soft_terms_must_cooccur(spark):
    expected = {
        "http://a.test/xxx/1": "block",
        "http://a.test/%50orn4u": "block",
        "http://freecasinobonus.test/": "block",
        "http://a.test/?q=cheap+pills": "block",
        "http://essex-specialist.test/maxxx": "allow",
        "http://casino.test/casino/casino": "allow",
        "http://a.test/free-online-download": "allow",
        "http://freecasinoland.test/": "allow",
        "http://a.test/" + "a" * 300_000 + "/warez": "block",
    }
    rows = classify_urls(spark, expected)
    assert [row.verdict for row in rows] == list(expected.values())
    assert (rows[2].soft_terms, rows[2].soft_weight) == (
        ["bonus", "casino", "free"],
        1.25,
    )
    assert (rows[5].soft_terms, rows[5].term_hits) == (["casino"], 3)


def test_counts_match_naive_substring_search(spark):
    rng, (strict, soft, *_) = random.Random(1), standard_vocabulary()
    terms = {*strict, *soft}

    @cache
    def is_segmentable(text):
        return not text or any(
            text[:n] in terms and is_segmentable(text[n:]) for n in range(len(text) + 1)
        )

    def classify_naively(url):
        hits = [
            token[start:end]
            for token in re.findall("[a-z]+", url.lower())
            for end in range(len(token) + 1)
            for start in range(end)
            if token[start:end] in terms
            and is_segmentable(token[:start])
            and is_segmentable(token[end:])
        ]
        matches = sorted(strict.intersection(hits)), sorted(set(hits) - strict)
        weight = sum(soft[term] for term in matches[1])
        return (
            "block" if matches[0] or (len(matches[1]) > 1 and weight >= 1) else "allow",
            *matches,
            len(hits),
            weight,
        )

    fragments = [*sorted(terms), *["/", "-", ".", "7", "s", "E", "the"] * 70]
    urls = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(2000)]
    assert len(terms) > 300 and [
        tuple(row[4:]) for row in classify_urls(spark, urls)
    ] == list(map(classify_naively, urls))


def test_precision_and_recall_on_labelled_paths(spark):
    # All of these paths are synthetic test data.
    spam_paths = """
    best-online-casino-bonus free-slots-no-deposit buy-tramadol-overnight live-sex-cams hot-milfs-near-you
    editor-crack-keygen win-cash-betting-tips payday-loans-instant-approval cheap-replica-watches nulled-themes-download
    apuestas-deportivas-bono comprar-pastillas-sin-receta chicas-desnudas tragaperras-gratis descargar-torrent-gratis
    vidéos-érotiques-gratuites rencontre-coquine acheter-pilules-sans-ordonnance gagner-à-la-roulette film-vf-streaming
    potenzmittel-rezeptfrei sportwetten-bonus gl%C3%BCcksspiel-online nackte-frauen freispiele-ohne-einzahlung
    miracle-fat-burner followers-for-sale xxx/4711 adserver/popunder.js lucky-spin-palace
    """.split()
    benign_paths = """
    essex-county-council sussex/history adult-education-courses sex-differences-in-memory casino-royale-review
    free-online-courses download/python-3 track-your-parcel poker-face-lyrics hot-chocolate-recipe analysis/specialist
    alphabet-soup farmacia-de-guardia premio-nobel cursos-gratis-online citas-celebres paris-musees pharmacie-de-garde
    telecharger-le-formulaire apotheke-notdienst fahrkarten-online-kaufen wetten-dass-geschichte amateur-radio
    torrent-duck-facts naked-mole-rat odds-ratio-explained carbon-dating gambling-addiction-help-online
    fast-track-visa super-bowl-xxx
    """.split()
    verdicts = [
        row.verdict
        for row in classify_urls(
            spark, [f"https://a.test/{path}" for path in spam_paths + benign_paths]
        )
    ]
    true_positives = verdicts[: len(spam_paths)].count("block")
    precision = true_positives / verdicts.count("block")
    recall = true_positives / len(spam_paths)
    print("Precision and recall:", precision, recall)
    assert precision >= 0.9 and recall >= 0.8


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark):
    expected = {
        "https://WWW.Example.COM/en/porn?x#y": (
            "www.example.com",
            "/en/porn",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://net/es/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "xxx.com/en/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        tuple(row[1:5]) for row in classify_urls(spark, expected, SITE_RULES)
    ] == list(expected.values())


def test_conflicting_rules_and_edge_case_inputs(spark):
    rules = [SiteRule("allow", "a.test"), SiteRule("block", "a.test")]
    empty_vocab = BlocklistVocabulary(frozenset(), {})
    assert [
        row.verdict
        for row in classify_urls(spark, ["x://a.test/", "x://xxx/"], rules, empty_vocab)
    ] == ["block", "allow"]
    duplicates_df = create_small_df(
        spark, [(None, "x://a"), (None, "x://a")], "page_id long, url string"
    )
    assert filter_urls(duplicates_df).count() == 2 and classify_urls(spark, []) == []
    with pytest.raises(ValueError):
        filter_urls(duplicates_df, [SiteRule("maybe", "a.test")])


def test_query_matches_reference_sql(spark, sample):
    assert_columns_match_sql(
        url_filter(spark, sample),
        get_sql_definition(url_filter, "site_rule_matches"),
        sample,
    )
