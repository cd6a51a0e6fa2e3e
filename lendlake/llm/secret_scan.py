"""Secret detection with character-level Markov models, using only built-in Spark functions.

Regex signatures match secrets with a known format. Any other long token is scored by two first-order Markov chains,
one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under the first.
A token that is not random as a whole, such as a path, is searched for random spans between its separators.
Training shuffles only transition counts, and scanning needs no shuffle.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    flatten,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from lendlake.llm.corpus import select_id_and_text, sanitize_text
from lendlake.llm.expressions import nested_literal, let, matches, preceding_max_end


class SecretSignature(NamedTuple):
    """A regex for a known secret format.

    The secret is capture group ``group``, which must end the match. Secrets shorter than ``least_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


SIGNATURES = (
    SecretSignature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretSignature("access", r"AKIA[A-Z0-9]{12,}"),
    SecretSignature("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_-",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_SEPARATOR = "[/_-]"
_NUM_ASCII_CODES = 128
# Interpolation weight of the character-class estimate, so that words from unseen languages still score as words.
_CLASS_WEIGHT = 0.25


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram of a non-empty ASCII token as an integer."""

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes) - 1),
            lambda code, i: codes[i] * _NUM_ASCII_CODES + code,
        )

    return let(transform(split(token, ""), lambda char: F.ascii(char)), encode_bigrams)


def _fit_markov_chain(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate transition probabilities by interpolating character-level and class-level frequencies."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CHAR_TO_CLASS[first]] += count
        class_pair_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        class_prob = (class_pair_counts[source, target] / len(target) + 1) / (
            class_totals[source] + len(_CHAR_TO_CLASS)
        )
        char_prob = (counts[first, second] + class_prob) / (char_totals[first] + 1)
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * char_prob

    return {
        pair: estimate_probability(*pair) for pair in product(_CHAR_TO_CLASS, repeat=2)
    }


class SecretModel(NamedTuple):
    """Per-transition log-likelihood ratios in bits, and the thresholds for classifying a token as random."""

    bits: list[float]
    least_length: int = 16
    least_bits: float = 16.0
    least_bits_per_character: float = 0.75

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits, of the random-string chain to the identifier chain."""
        bits = nested_literal(self.bits, "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + bits[transition],
        )

    def _suffices(self, bits: Column, length: Column) -> Column:
        return bits >= greatest(
            lit(self.least_bits), length * self.least_bits_per_character
        )

    def is_random(self, token: Column) -> Column:
        return self._suffices(self.evidence(token), F.length(token))

    def random_stretches(self, token: Column) -> Column:
        """Return (start, end) spans: the whole token if it is random, otherwise each random run of its segments.

        Segments are delimited by ``/``, ``_`` and ``-``. As in Kadane's maximum subarray algorithm, a run restarts when
        its score falls below the per-character threshold. A detected span is extended over any later segments that
        together meet that threshold.
        """

        def make_span(start: Column, end: Column) -> Column:
            return struct(start.alias("start"), end.alias("end"))

        def make_state(*fields: Column) -> Column:
            names = ("found", "next_start", "run_start", "run_bits", "bits_since_found")
            return struct(*(field.alias(name) for field, name in zip(fields, names)))

        def score_segment(segment: Column) -> Column:
            bits = when(F.length(segment) > 1, self.evidence(segment)).otherwise(
                zero_bits
            )
            return struct(F.length(segment).alias("length"), bits.alias("bits"))

        def update_state(state: Column, segment: Column) -> Column:
            spans = state["found"]
            offset = state["next_start"]
            continues_run = (
                state["run_bits"]
                > (offset - state["run_start"]) * self.least_bits_per_character
            )
            start = when(continues_run, state["run_start"]).otherwise(offset)
            end = offset + segment["length"]
            bits = (
                when(continues_run, state["run_bits"]).otherwise(zero_bits)
                + segment["bits"]
            )
            last_span = try_element_at(spans, lit(-1))
            bits_since_last = state["bits_since_found"] + segment["bits"]

            def emit_span(prior_spans: Column, span_start: Column) -> Column:
                return make_state(
                    array_append(prior_spans, make_span(span_start, end)),
                    end + 1,
                    end + 1,
                    zero_bits,
                    zero_bits,
                )

            extends_last_span = (
                bits_since_last
                >= (end - last_span["end"]) * self.least_bits_per_character
            )
            return (
                when(
                    extends_last_span,
                    emit_span(F.slice(spans, 1, size(spans) - 1), last_span["start"]),
                )
                .when(
                    (end - start >= self.least_length)
                    & self._suffices(bits, end - start),
                    emit_span(spans, start),
                )
                .otherwise(make_state(spans, end + 1, start, bits, bits_since_last))
            )

        zero_bits = lit(0.0)
        full_span = array(make_span(lit(0), F.length(token)))
        initial_state = make_state(
            array().cast("array<struct<start: int, end: int>>"),
            lit(0),
            lit(0),
            zero_bits,
            zero_bits,
        )
        segment_spans = aggregate(
            transform(split(token, _SEPARATOR), score_segment),
            initial_state,
            update_state,
        )["found"]
        return when(self.is_random(token), full_span).otherwise(segment_spans)


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains to ``samples`` (value, is_random); see :mod:`lendlake.llm.secret_samples`.

    Rows containing a null are ignored. With no samples the chains are identical and no token is classified as random.
    """
    tokens = regexp_extract_all("value", lit(f"[{_TOKEN_CHARACTERS}]+"), 0)
    transitions = (
        samples.filter(col("is_random").isNotNull())
        .select("is_random", explode(tokens).alias("token"))
        .select(
            "is_random", explode(_encode_transitions(col("token"))).alias("transition")
        )
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[is_random][
            chr(transition // _NUM_ASCII_CODES), chr(transition % _NUM_ASCII_CODES)
        ] = count

    random_probs = _fit_markov_chain(counts[True])
    identifier_probs = _fit_markov_chain(counts[False])
    bits = [0.0] * _NUM_ASCII_CODES**2
    for first, second in random_probs:
        bits[ord(first) * _NUM_ASCII_CODES + ord(second)] = round(
            math.log2(random_probs[first, second] / identifier_probs[first, second]), 3
        )
    return SecretModel(bits)


def _make_span(start: Column, end: Column, order: int, kind: str) -> Column:
    return struct(
        start.alias("start"),
        lit(order).alias("order"),
        end.alias("end"),
        lit(kind).alias("kind"),
    )


def _find_signature_spans(
    text: Column, signature: SecretSignature, order: int
) -> Column:
    def match_to_span(match: Column) -> Column:
        length = F.length(
            regexp_extract(match["text"], signature.pattern, signature.group)
        )
        return _make_span(match["end"] - length, match["end"], order, signature.kind)

    spans = transform(matches(text, lit(signature.pattern)), match_to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["start"] >= signature.least_length
    )


def _find_random_spans(text: Column, model: SecretModel, order: int) -> Column:
    def find_token_spans(token: Column) -> Column:
        def to_absolute_span(span: Column) -> Column:
            return _make_span(
                token["start"] + span["start"],
                token["start"] + span["end"],
                order,
                RANDOM_KIND,
            )

        return transform(model.random_stretches(token["text"]), to_absolute_span)

    tokens = matches(text, lit(f"[{_TOKEN_CHARACTERS}]{{{model.least_length},}}"))
    return flatten(transform(tokens, find_token_spans))


def find_secret_spans(
    text: Column, model: SecretModel, signatures: Sequence[SecretSignature] = SIGNATURES
) -> Column:
    """Return the secrets in a text as (kind, start, end), with 0-based code point offsets and an exclusive end.

    Spans are sorted by start, then by signature order. Signatures are matched independently, so their spans can
    overlap. A random span is dropped if it is contained in a signature span.
    """

    def finalize_spans(spans: Column) -> Column:
        def drop_covered_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != RANDOM_KIND)
                | (span["end"] > max_ends[i]),
            )

        def select_fields(span: Column) -> Column:
            return struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            )

        return transform(
            let(preceding_max_end(spans), drop_covered_spans), select_fields
        )

    def find_all_spans(value: Column) -> Column:
        signature_spans = (
            _find_signature_spans(value, signature, order)
            for order, signature in enumerate(signatures)
        )
        return sort_array(
            concat(*signature_spans, _find_random_spans(value, model, len(signatures)))
        )

    return let(let(text, find_all_spans), finalize_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each region covered by the sorted ``spans`` with ``mask``. Return null if there are no spans."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one byte order mark, so prepend one to preserve any that belongs to the text.
        with_bom = concat(
            lit(codecs.BOM_UTF32_BE), substring(utf32, 4 * start + 1, 4 * (end - start))
        )
        return decode(with_bom, "UTF-32")

    def join_gaps(secrets: Column, utf32: Column, max_ends: Column) -> Column:
        starts = array_append(secrets["start"], (F.length(utf32) / 4).cast("int"))
        gaps = zip_with(
            max_ends,
            starts,
            lambda start, end: when(start <= end, slice_utf32(utf32, start, end)),
        )
        return array_join(gaps, mask)

    def apply_mask(secrets: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan the preceding text.
        masked = let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                preceding_max_end(secrets), lambda ends: join_gaps(secrets, utf32, ends)
            ),
        )
        return when(size(secrets) > 0, masked)

    return let(spans, apply_mask)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    signatures: Sequence[SecretSignature] = SIGNATURES,
) -> DataFrame:
    """Return doc_id and ``secrets`` (see :func:`find_secret_spans`) for each row of ``docs`` (doc_id, text).

    A null or empty text has no secrets, and long texts are not truncated. Duplicate rows and null ids are scanned like
    any other row, and an empty table returns no rows. Random UUIDs are flagged deliberately: many services issue keys
    and session tokens in that format, and the string alone cannot be distinguished from an order number.
    """
    return select_id_and_text(docs).select(
        "doc_id", find_secret_spans(col("text"), model, signatures).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    signatures: Sequence[SecretSignature] = SIGNATURES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns. Overlapping secrets share one mask.

    ``n_chars``, if present, is recomputed from the redacted text. Rows without secrets are unchanged.
    """
    # Spark resolves nested lambdas in a bounded number of passes per select, so each step gets its own projection.
    texts = docs.select(struct("*").alias("row"), sanitize_text().alias("text"))
    scanned = texts.withColumn(
        "secrets", find_secret_spans(col("text"), model, signatures)
    )
    masked = _mask_spans(col("text"), col("secrets"), mask)
    updates = {"text": col("masked"), "n_chars": F.length("masked")}

    def build_output_column(field: StructField) -> Column:
        old = col("row")[field.name]
        new = updates.get(field.name)
        return (old if new is None else coalesce(new.cast(field.dataType), old)).alias(
            field.name
        )

    return scanned.select("row", masked.alias("masked")).select(
        *map(build_output_column, docs.schema)
    )
