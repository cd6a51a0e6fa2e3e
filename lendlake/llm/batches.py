"""Vectorized NumPy and Arrow helpers for small batches of text, for use on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Translation tables that map a byte to 1 if it is part of a word.
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_WORD_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(9)], dtype=np.uint64
)
# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text, in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_ragged_array(rows: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
    )


def from_arrow(list_array: pa.ListArray | pa.ChunkedArray) -> RaggedArray:
    return RaggedArray(
        pc.list_flatten(list_array).to_numpy(),
        sizes_to_offsets(pc.list_value_length(list_array).to_numpy()),
    )


def expand_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes ``start, start + 1, ...`` of all spans."""
    indexes = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indexes += np.arange(len(indexes))
    return indexes


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into that dictionary."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**19, rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``size`` bytes of ``text`` each to bound memory use. A longer text is never split."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + size, side="right"))
                - 1
                - start
            )
            slice_length = min(max(rows_within_limit, 1), rows)
            yield batch.slice(start, slice_length)
            start += slice_length


def concat_utf8(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each wrapped in ``before`` and ``after``, and return the bytes and segment offsets."""
    segments = [
        before + text + after for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(segments), sizes_to_offsets([len(segment) for segment in segments])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(values.dtype)


def _hash_words(texts: pa.Array, word_byte_table: bytes) -> RaggedArray:
    data, offsets = concat_utf8(texts, after=b" ")
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.translate(word_byte_table), dtype=bool), prepend=False
        )
    )
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(
        len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,)
    )

    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(sizes > byte_offset) if byte_offset else slice(None)
        chunk = (
            uint64_windows[starts[remaining] + byte_offset]
            & _PREFIX_BYTE_MASKS[np.minimum(sizes[remaining] - byte_offset, 8)]
        )
        hashes[remaining] = splitmix64(hashes[remaining] ^ chunk)
    for word_index in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : starts[word_index] + sizes[word_index]]
        )
    return RaggedArray(hashes.view(np.int64), np.searchsorted(starts, offsets))


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and return a 64-bit hash of each token."""
    return _hash_words(pc.ascii_lower(texts), _NON_SPACE_TABLE)


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each lowercased run of letters and digits in any script. Punctuation is dropped."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return _hash_words(cleaned, _WORD_BYTE_TABLE)


def hash_multilingual_tokens(texts: pa.Array) -> RaggedArray:
    """Like :func:`hash_alphanumeric_tokens`, but each character is a token in scripts written without spaces."""
    pattern = rf"([{_UNSPACED_SCRIPTS}])|[^\x00-\x7F\pL\pN\pM]"
    return _hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 "),
        _WORD_BYTE_TABLE,
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each window of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.full(num_ngrams, n, dtype=np.uint64)
    for shift in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_ngrams].view(np.uint64)
    return splitmix64(hashes).view(np.int64)


def filter_windows_within_rows(
    windows: np.ndarray, offsets: np.ndarray, n: int
) -> RaggedArray:
    """Given one value per sliding window of ``n`` items over concatenated rows, drop those that span a row boundary."""
    sizes = np.maximum(np.diff(offsets) - n + 1, 0)
    return RaggedArray(
        windows[expand_spans(offsets[:-1], sizes)], sizes_to_offsets(sizes)
    )


def hash_word_ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Return the n-gram hashes of each text, in order. A text with fewer than ``n`` words has none."""
    return filter_windows_within_rows(
        ngram_hashes(word_hashes.values, n), word_hashes.offsets, n
    )
