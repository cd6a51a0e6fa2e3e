"""The secret and the benchmark question in these tests are synthetic."""

import random
import string
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from lendlake.llm.tokens import read_tokenizer
from lendlake.runtime import get_shared_folder, create_small_df
from tests.llm.helpers import make_documents

QUESTION = "Which of the three rivers in the northern valley is the longest one?"
STORY = (
    "the old man walked along the river every morning and watched the boats that carried their heavy loads to the"
    " harbour where the traders were already waiting for them with their carts and their horses"
)
ROWS = [
    (1, STORY, "en"),
    (1, STORY, "en"),
    (2, STORY + " again", "en"),
    (3, f"The teacher then asked them this. {QUESTION.upper()}", "en"),
    (4, 'Then they wrote that the password = "hunter2hunter2" in the letter.', "en"),
    (5, "Die Kinder spielen jeden Morgen mit ihren Freunden im Garten.", "de"),
    (None, "They were there with their horses in the morning.", None),
    (6, None, "en"),
    (7, "", None),
    (8, "12 34 !!", "en"),
    (9, "ξψζ θφχ ωπρ", None),
    (10, "The boats were waiting there. " * 5_000, "en"),
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows):
        make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = create_small_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables


def test_applies_all_stages_and_skips_them_on_restart(
    spark, tables, tmp_path, monkeypatch
):
    input_dir = tables(ROWS)
    output_dir = str(tmp_path / "output")
    token_chunks = corpus_pipeline.run_pipeline(spark, input_dir, output_dir).collect()
    expected_ids_by_stage = {
        "language_id": [0, 1, 1, 2, 3, 4, 5, 10],
        "near_duplicates": [0, 1, 3, 4, 5, 10],
        "decontamination": [0, 1, 4, 5, 10],
        "secret_redaction": [0, 1, 4, 5, 10],
    }
    for stage, doc_ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{output_dir}/{stage}")
        assert stage_df.dtypes == make_documents(spark, []).dtypes
        assert sorted(row.doc_id or 0 for row in stage_df.collect()) == doc_ids

    (redacted_token_ids,) = (
        np.frombuffer(row.ids, "<u4").tolist()
        for row in token_chunks
        if row.doc_id == 4
    )
    assert Tokenizer.from_str(read_tokenizer()).decode(redacted_token_ids[:-1]) == ROWS[
        4
    ][1].replace("hunter2" * 2, "[SECRET]")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run_pipeline(spark, input_dir, output_dir).count() == len(
        token_chunks
    )


def test_rerun_after_failed_write_needs_no_cleanup(
    spark, tables, tmp_path, monkeypatch
):
    input_dir = tables(ROWS)
    output_dir = str(tmp_path / "output")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) as id"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", lambda *_: failing_df)])
    with pytest.raises(PySparkException):
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, docs, sf_dir: docs)]
    )
    assert corpus_pipeline.run_pipeline(spark, input_dir, output_dir).count() == len(
        ROWS
    )


def test_drops_unknown_language_in_known_script(spark, sample, sample_documents):
    # The Finnish sentences and the random letters are synthetic test data.
    finnish = (
        "Tänään on kaunis ilma ja lapset leikkivät puutarhassa ystäviensä kanssa."
        " Huomenna menemme yhdessä järvelle uimaan ja kalastamaan."
    )
    noise = "".join(random.Random(6).choices(string.ascii_lowercase + " " * 5, k=5_000))
    known_language_rows = [
        (doc_id, row["text"], row["lang"]) for doc_id, row in sample_documents.items()
    ]
    prose_by_id = {
        doc_id: text
        for doc_id, text, _ in known_language_rows
        if len(set(text.split())) >= 20
    }
    unknown_language_rows = [
        (-1, finnish, None),
        (-2, noise, None),
        (-3, finnish, "en"),
        (-4, noise, "en"),
    ]
    repetitive_row = (-5, f"{prose_by_id[min(prose_by_id)][:100]} " * 500, None)
    docs = make_documents(
        spark, [*known_language_rows, *unknown_language_rows, repetitive_row]
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.language_id(spark, docs, sample)
        .select("doc_id")
        .collect()
    }
    assert sorted(doc_id for doc_id in retained_ids if doc_id < 0) == [-5]
    assert retained_ids >= prose_by_id.keys() and len(retained_ids) >= 0.995 * len(
        known_language_rows
    )


def test_empty_input_succeeds_and_leaves_no_scratch_tables(spark, tables):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("lendlake/*"))
    assert corpus_pipeline.run(spark, tables([])).collect() == []
    assert set(scratch_dir.glob("lendlake/*")) == paths_before
