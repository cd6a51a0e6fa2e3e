import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendlake.errors import InputError
from lendlake.llm.language import (
    identify_languages,
    filter_known_languages,
    train_prototypes,
    trigram_vectors,
)
from lendlake.llm.queries import language_id
from tests.llm.helpers import collect_by_id, make_documents

TRAINING_ROWS = [
    (
        1,
        "The weather is nice and the children are playing in the garden with their friends.",
        "en",
    ),
    (
        2,
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
        "de",
    ),
    (3, "Погода хорошая, и дети играют в саду со своими друзьями.", "ru"),
    (4, "There is nothing that they would rather have than this.", "en"),
    (5, "An unlabelled text teaches nothing.", None),
    (6, None, "fr"),
    (7, "12345", "es"),
]


def build_language_profile(*texts):
    normalized_texts = [
        " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " " for text in texts
    ]
    counts = Counter(
        text[i : i + 3] for text in normalized_texts for i in range(len(text) - 2)
    )
    packed_trigrams = np.array(
        [ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in counts]
    )
    return np.array(
        [round(4 * math.sqrt(count)) for count in counts.values()]
    ) @ trigram_vectors(packed_trigrams, 2048)


@pytest.fixture(scope="module")
def prototypes(spark):
    return train_prototypes(make_documents(spark, TRAINING_ROWS))


def test_trigram_vectors_are_nearly_orthogonal_even_with_shared_letters():
    packed_trigrams = np.array(
        [
            ord(a) << 42 | ord(b) << 21 | ord(c)
            for a in "abc"
            for b in "abc"
            for c in "abc"
        ]
    )
    vectors = trigram_vectors(packed_trigrams, 2048).astype(float)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(27)).max() < 0.1


def test_prototypes_and_cosine_scores_match_reference(spark, prototypes):
    assert prototypes.languages == ["de", "en", "ru"]
    english_profile = build_language_profile(TRAINING_ROWS[0][1], TRAINING_ROWS[3][1])
    assert prototypes.vectors[1].tolist() == english_profile.tolist()
    texts = ["THE friends, the garden: there!", "die Freunde spielen", "дети играют"]
    rows = collect_by_id(
        identify_languages(make_documents(spark, enumerate(texts)), prototypes)
    )
    assert [rows[n].lang_pred for n in range(3)] == ["en", "de", "ru"]
    doc_profile = build_language_profile(texts[0])
    assert rows[0].score == pytest.approx(
        doc_profile
        @ english_profile
        / np.linalg.norm(doc_profile)
        / np.linalg.norm(english_profile)
    )


def test_handles_edge_case_rows(spark, prototypes):
    rows = [
        (1, None),
        (2, ""),
        (3, "42 !? 😀 \u0301"),
        (None, "x"),
        (5, "the"),
        (5, "the"),
    ]
    rows.append((6, "1 " * 600_000 + "die Kinder spielen"))
    predictions = identify_languages(make_documents(spark, rows), prototypes).collect()
    assert sorted(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == [(1, 0), (2, 0), (3, 0)]
    assert sorted(row.lang_pred for row in predictions if row.doc_id in (5, 6)) == [
        "de",
        "en",
        "en",
    ]
    assert len(predictions) == 7 and all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(make_documents(spark, []), prototypes).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_prototypes(docs)).collect()
    } == {"aa"}


def test_filter_drops_text_matching_no_known_language(spark, prototypes):
    rng = random.Random(4)
    noise = "".join(rng.choices("αβγδεζηθικλμ ", k=500))
    docs = make_documents(
        spark,
        [(1, "the children are in the garden"), (2, noise), (3, None), (4, "404")],
    )
    assert (
        filter_known_languages(docs, prototypes).collect()
        == docs.filter("doc_id = 1").collect()
    )
    empty_prototypes = train_prototypes(docs)
    assert sorted(collect_by_id(filter_known_languages(docs, empty_prototypes))) == [
        1,
        2,
    ]
    assert {
        row.lang_pred for row in identify_languages(docs, empty_prototypes).collect()
    } == {"und"}


def test_held_out_accuracy(spark, sample, sample_documents):
    rows = collect_by_id(language_id(spark, sample))
    is_correct = [
        row.lang_pred == sample_documents[doc_id]["lang"]
        for doc_id, row in rows.items()
        if row.held_out
    ]
    assert (
        rows.keys() == sample_documents.keys()
        and 0.15 < len(is_correct) / len(rows) < 0.25
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("english_texts", [29, 30])
def test_filter_is_consistent_across_small_training_sets(
    spark, sample_documents, english_texts
):
    english_corpus = {
        row["text"]
        for row in sample_documents.values()
        if row["lang"] == "en" and len(set(row["text"])) > 25
    }
    labeled_rows = [
        (n, text, "en")
        for n, text in enumerate(
            sorted(english_corpus, key=lambda text: text[::-1])[-english_texts:]
        )
    ]
    # The random letters are synthetic test data.
    noise = "".join(
        random.Random(6).choices("abcdefghijklmnopqrstuvwxyz     ", k=5_000)
    )
    docs = make_documents(spark, [*labeled_rows, (-1, noise)])
    assert sorted(
        collect_by_id(filter_known_languages(docs, train_prototypes(docs)))
    ) == list(range(english_texts))


def test_raises_on_too_many_languages(spark):
    with pytest.raises(InputError, match="more than 2 values"):
        train_prototypes(make_documents(spark, TRAINING_ROWS), most_languages=2)
