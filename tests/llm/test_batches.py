import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from lendlake.llm import batches
from lendlake.llm.expressions import prefix_scan
from tests.llm.helpers import spaced_words

_PIECES = [
    "a",
    "A",
    "é",
    "\x00",
    "abcdefgh",
    "x" * 31,
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_PIECES), max_size=12).map("".join), min_size=1, max_size=6
)


@given(_TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    hashes_per_text = batches.hash_word_ngrams(
        batches.hash_whitespace_tokens(pa.array(texts)), n
    ).rows()
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = spaced_words(text)
        pairs.update(
            zip(
                (tuple(words[i : i + n]) for i in range(len(words) - n + 1)),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_alphanumeric_tokens_ignore_unicode_case_and_punctuation():
    raw, normalized = batches.hash_alphanumeric_tokens(
        pa.array(["«Él»—DIJO: it’s 4½…", "él dijo it s 4½"])
    ).rows()
    assert raw.tolist() == normalized.tolist() and len(normalized) == 5


def test_split_batches_preserves_all_rows_and_keeps_long_texts_intact():
    texts = ["ab", "c" * 50, "", "de", "fgh", "i"]
    sub_batches = batches.split_batches(
        [pa.record_batch({"text": texts})], size=5, rows=2
    )
    assert [batch["text"].to_pylist() for batch in sub_batches] == [
        ["ab"],
        ["c" * 50],
        ["", "de"],
        ["fgh", "i"],
    ]


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    numbers = F.slice(sequence(lit(1), lit(500)), 1, col("id").cast("int"))
    for length, sums in (
        spark.range(0, 500, 3)
        .select("id", prefix_scan(numbers, lambda a, b: a + b))
        .collect()
    ):
        assert sums == [n * (n + 1) // 2 for n in range(1, length + 1)]
