"""Byte-level BPE tokenization with a vocabulary in the ``tokenizers`` library's file format."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from lendlake.errors import ConfigurationError
from lendlake.llm.batches import RaggedArray, to_ragged_array

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def read_tokenizer(file: str | None = None) -> str:
    """Read and validate a tokenizer definition from a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The tokenizer must be plain byte-level BPE with token ids that increase in merge order, as in the GPT-2 family.
    """
    if file is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR.")
    path = Path(file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    is_plain_byte_level = (
        not config["normalizer"]
        and _BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
    )
    if not is_plain_byte_level or model["type"] != "BPE":
        raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer.")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ConfigurationError(
            f"The ids of {path} do not follow the order of its merges."
        )
    return definition


def _build_byte_decoder() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (256 and up) back to space and the non-printable bytes.

    All other bytes are stored as their Latin-1 characters and need no mapping.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster via tiktoken."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        byte_decoder = _build_byte_decoder()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # About a million consecutive whitespace characters overflow the stack of tiktoken's regex engine.
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                dtype=ID_TYPE,
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return to_ragged_array(
            [self._ids(text).astype(ID_TYPE, copy=False) for text in texts.to_pylist()]
        )
