"""Language identification using hyperdimensional computing.

Each letter maps to a random vector of +1 and -1. A trigram vector binds its three letter vectors by rotating each
according to its position and multiplying them. A text's profile bundles (sums) its trigram vectors, and a language's
prototype bundles those of all its training texts. The prediction is the prototype with the highest cosine similarity.

Trigrams are weighted by the square root of their count so that a repeated line cannot dominate the profile. Weights
are integers, so sums are exact and results do not depend on partitioning.
"""

import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    md5,
    median,
    posexplode,
    try_element_at,
    unhex,
)

from lendlake.errors import InputError
from lendlake.llm.batches import (
    RaggedArray,
    dictionary_encode,
    count_unique,
    splitmix64,
    sizes_to_offsets,
    split_batches,
    filter_windows_within_rows,
)
from lendlake.llm.corpus import (
    prepare_texts_for_python,
    unwrap_rows,
    configure_arrow_batch_size,
    sanitize_text,
    wrap_rows,
)
from lendlake.llm.expressions import nested_literal
from lendlake.operators.joins import exclude_keys
from lendlake.scratch import ScratchSpace

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_TRIGRAM_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 512
_NUM_LENGTH_BANDS = 3 * _CODE_POINT_BITS + 1


class TrigramCounts(NamedTuple):
    """A sparse count matrix in COO format, sorted by ``column``: ``trigrams[column]`` occurs ``count`` times in ``row``."""

    trigrams: np.ndarray
    column: np.ndarray
    row: np.ndarray
    count: np.ndarray


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )


def _extract_trigrams(texts: pa.Array) -> RaggedArray:
    """Pack each character trigram into an integer, after lowercasing and collapsing runs of non-letters to a space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        "".join(padded).encode("utf-32-le"), dtype=np.uint32
    ).astype(np.int64)
    normalization_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(normalization_table)
    normalization_table[distinct_code_points] = [
        _normalize_code_point(code_point)
        for code_point in distinct_code_points.tolist()
    ]
    letters = normalization_table[code_points]

    keep_mask = letters != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    letters = letters[positions]
    packed = (
        (letters[:-2] << 2 * _CODE_POINT_BITS)
        | (letters[1:-1] << _CODE_POINT_BITS)
        | letters[2:]
    )
    return filter_windows_within_rows(packed, np.searchsorted(positions, offsets), 3)


def _count_trigrams(
    trigrams: np.ndarray, rows: np.ndarray, row_count: int
) -> TrigramCounts:
    vocabulary, columns = dictionary_encode(trigrams)
    flat_indices, counts = count_unique(columns.astype(np.int64) * row_count + rows)
    return TrigramCounts(vocabulary, *np.divmod(flat_indices, row_count), counts)


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one vector of +1 and -1 per trigram. Letter vectors are hash bits, so multiplication is done with XOR."""
    word_salts = np.arange(1, dimensions // 64 + 1) << _CODE_POINT_BITS
    packed_bits = np.zeros((len(trigrams), dimensions // 8), dtype=np.uint8)
    for position in range(3):
        letters = (trigrams >> position * _CODE_POINT_BITS) % 2**_CODE_POINT_BITS
        packed_bits ^= np.roll(
            splitmix64(splitmix64(letters[:, None] | word_salts)).view(np.uint8),
            position,
            axis=1,
        )
    return 1 - 2 * np.unpackbits(packed_bits, axis=1).view(np.int8)


def _bundle_trigram_vectors(
    trigram_counts: TrigramCounts, row_count: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row."""
    weights = np.rint(4 * np.sqrt(trigram_counts.count))
    exact_dtype = (
        np.float32
        if np.bincount(trigram_counts.row, weights, 1).max() < 2**24
        else np.float64
    )
    bundles = np.zeros((row_count, dimensions), dtype=exact_dtype)
    for start in range(0, len(trigram_counts.trigrams), _TRIGRAM_BATCH_SIZE):
        vectors = trigram_vectors(
            trigram_counts.trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        ).astype(exact_dtype)
        batch_slice = slice(
            *np.searchsorted(trigram_counts.column, [start, start + len(vectors)])
        )
        rows, row_indices = dictionary_encode(trigram_counts.row[batch_slice])
        dense_weights = np.zeros((len(rows), len(vectors)), dtype=exact_dtype)
        dense_weights[row_indices, trigram_counts.column[batch_slice] - start] = (
            weights[batch_slice]
        )
        bundles[rows] += dense_weights @ vectors
    return bundles.astype(np.float64)


class LanguagePrototypes(NamedTuple):
    """One prototype vector per language, ordered by language name."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language, with its cosine similarity as ``score``. Ties go to the first language.

        ``left_out_score`` is the leave-one-out similarity, with the text's own profile subtracted from that prototype.
        ``band`` is the bit length of the text's distinct trigram count, so repeating a line does not increase it.
        """
        predictions = np.full(len(texts), UNDETERMINED, dtype=object)
        bands = np.zeros(len(texts), dtype=np.int32)
        scores, leave_one_out_scores = np.zeros((2, len(texts)))
        alpha_rows = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages and len(alpha_rows):
            trigrams = _extract_trigrams(texts.take(alpha_rows))
            trigram_counts = _count_trigrams(
                trigrams.values, trigrams.owners(), len(alpha_rows)
            )
            profiles = _bundle_trigram_vectors(
                trigram_counts, len(alpha_rows), self.vectors.shape[1]
            )
            text_norms = np.linalg.norm(profiles, axis=1)
            lang_norms = np.linalg.norm(self.vectors, axis=1)
            cosines = profiles @ self.vectors.T / np.outer(text_norms, lang_norms)
            best = cosines.argmax(axis=1)
            best_cosine = cosines.max(axis=1)
            residual_norms = np.sqrt(
                np.maximum(
                    lang_norms[best] ** 2
                    - 2 * best_cosine * text_norms * lang_norms[best]
                    + text_norms**2,
                    1,
                )
            )
            predictions[alpha_rows], scores[alpha_rows] = np.array(
                self.languages, dtype=object
            )[best], best_cosine.clip(0, 1)
            leave_one_out_scores[alpha_rows] = (
                best_cosine * lang_norms[best] - text_norms
            ) / residual_norms
            bands[alpha_rows] = np.frexp(np.bincount(trigram_counts.row))[1]
        fields = [
            pa.array(predictions, pa.string()),
            scores,
            leave_one_out_scores,
            bands,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "left_out_score", "band"]
        )


def train_prototypes(
    labelled_docs: DataFrame, dimensions: int = 2048, most_languages: int = 2_000
) -> LanguagePrototypes:
    """Train on all rows of ``labelled_docs`` (text, lang) that have a language label and at least one letter.

    Duplicate rows are counted each time they occur.

    :param dimensions: a multiple of 64. Unrelated texts have a cosine similarity of about ``dimensions ** -0.5``.
    :param most_languages: the maximum number of prototypes, which are sent to every task. More distinct ``lang`` values
        raise an error.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            languages = pc.dictionary_encode(batch["lang"])
            trigrams = _extract_trigrams(batch["text"])
            rows = np.repeat(languages.indices.to_numpy(), trigrams.sizes)
            trigram_counts = _count_trigrams(
                trigrams.values, rows, len(languages.dictionary)
            )
            labels = languages.dictionary.take(trigram_counts.row)
            yield pa.record_batch(
                {
                    "lang": labels,
                    "trigram": trigram_counts.trigrams[trigram_counts.column],
                    "count": trigram_counts.count,
                }
            )

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = pc.dictionary_encode(batch["lang"])
            trigrams = batch["trigram"].to_numpy()
            counts = batch["count"].to_numpy()
            trigram_counts = TrigramCounts(
                trigrams, np.arange(len(trigrams)), languages.indices.to_numpy(), counts
            )
            sums = _bundle_trigram_vectors(
                trigram_counts, len(languages.dictionary), dimensions
            )
            yield pa.record_batch(
                {"lang": languages.dictionary, "sums": pa.array(list(sums))}
            )

    configure_arrow_batch_size(labelled_docs.sparkSession)
    rows = (
        labelled_docs.select(sanitize_text().alias("text"), col("lang").cast("string"))
        .filter(col("lang").isNotNull())
        .mapInArrow(count_by_language, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(bundle_by_language, "lang string, sums array<double>")
        .select("lang", posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(most_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if rows.num_rows > most_languages * dimensions:
        raise InputError(f"The column lang has more than {most_languages} values.")
    return LanguagePrototypes(
        rows["lang"].unique().to_pylist(),
        rows["value"].to_numpy().reshape(-1, dimensions),
    )


def predict_language(text: Column, prototypes: LanguagePrototypes) -> Column:
    """Apply :meth:`LanguagePrototypes.nearest` to a non-null text column."""

    @arrow_udf("lang_pred string, score double, left_out_score double, band int")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], rows=_TEXT_BATCH_SIZE
        )
        return pa.concat_arrays(
            [prototypes.nearest(batch["text"]) for batch in batches]
        )

    return predict(text)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return doc_id, lang_pred and score (cosine similarity, 0 to 1) for each row of ``docs`` (doc_id, text).

    A text that is null or has no letters gets ``und`` with score 0, as does every text if there are no prototypes.
    Texts are never truncated, and duplicate rows and null ids get no special handling. An empty input returns no rows.
    """
    predictions = prepare_texts_for_python(docs).select(
        "doc_id", predict_language(col("text"), prototypes).alias("nearest")
    )
    return predictions.select("doc_id", "nearest.lang_pred", "nearest.score")


def _compute_thresholds(
    scored_docs: DataFrame, fraction: float
) -> dict[str, list[float]]:
    """Return a threshold per language and length band, as ``fraction`` of the expected score of an unseen text.

    The expected score is the median leave-one-out score of the language's labelled texts, which stays valid however few
    there are. Scores rise with length, so thresholds are non-decreasing across bands, and empty bands are interpolated.
    Duplicate texts count once, and texts whose prediction differs from their label are excluded.
    """
    correct_predictions = scored_docs.filter(col("lang") == col("lang_pred")).distinct()
    rows = (
        correct_predictions.groupBy("lang", "band")
        .agg(median(F.round("left_out_score", 3)))
        .collect()
    )
    thresholds = {}
    for language, language_rows in groupby(sorted(rows), lambda row: row.lang):
        _, bands, medians = zip(*language_rows)
        expected_scores = np.interp(
            np.arange(_NUM_LENGTH_BANDS),
            (-1, *bands),
            np.maximum.accumulate((0, *medians)),
        )
        thresholds[language] = (fraction * expected_scores).tolist()
    return thresholds


def filter_known_languages(
    docs: DataFrame,
    prototypes: LanguagePrototypes,
    least_score: float = 0.1,
    expected_score_fraction: float = 0.4,
) -> DataFrame:
    """Return the rows of ``docs`` (text, lang), with all their columns, whose text is close enough to a known language.

    A text must reach both ``least_score`` and ``expected_score_fraction`` of the expected score for its nearest
    language and length, estimated from the labelled rows. This drops unknown languages and random letters in a known
    script. Each text is scored once, and the corpus is filtered at the scan to avoid a shuffle.

    Texts that are null or have no letters are always dropped. If there are no prototypes, the remaining texts cannot be
    scored, so they are all kept. An empty input returns no rows.
    """
    if not 0 < least_score <= 1:
        raise ValueError("least_score must be above 0 and at most 1.")
    docs_with_letters = docs.filter(sanitize_text().rlike(r"\p{L}"))
    text_key = unhex(md5(sanitize_text())).alias("text_key")
    if not prototypes.languages:
        return docs_with_letters
    configure_arrow_batch_size(docs.sparkSession)
    predictions = docs_with_letters.select(
        text_key,
        col("lang").cast("string"),
        predict_language(sanitize_text(), prototypes).alias("nearest"),
    )
    with ScratchSpace(docs.sparkSession, "languages") as scratch:
        scored_docs = scratch.table(predictions.select("text_key", "lang", "nearest.*"))
        thresholds = nested_literal(
            _compute_thresholds(scored_docs, expected_score_fraction),
            "map<string, array<double>>",
        )
        required_score = greatest(
            lit(least_score), try_element_at(thresholds, "lang_pred")[col("band")]
        )
        rejected_keys = scratch.table(
            scored_docs.filter(col("score") < required_score)
            .select("text_key")
            .distinct()
        )
        return unwrap_rows(
            exclude_keys(
                wrap_rows(docs_with_letters, text_key),
                scratch.result(rejected_keys),
                "text_key",
            )
        )
