"""Byte-level BPE encoding with a tokenizer stored in the ``tokenizers`` JSON format.

The vocabulary is loaded into tiktoken, which produces the same token ids nine times as fast.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clipyard.llm.text import encode_utf8

# The ByteLevel pre-tokenizer's split pattern. Alternatives without lookahead are grouped so that
# they run as a single automaton.
_PRETOKENIZE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes stored as their own code point in the file. The others map to 256, 257 and so on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_TEXT_BATCH_SIZE = 512
_LONG_WHITESPACE_CHARS = 2**16
_LONG_WHITESPACE_RE = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}}"
)


def encode_text(
    text: Column, tokenizer_path: str, eos_id: int
) -> tuple[Column, np.dtype]:
    """Encode text as binary token ids followed by ``eos_id``, using the smallest dtype that fits.

    Null text is treated as empty. As in ``tokenizers``, a special token's literal text is encoded
    as that token. The tokenizer file is read on the driver.
    """
    ranks, special_tokens = _read_vocabulary(tokenizer_path)
    id_type = np.min_scalar_type(
        max(eos_id, *ranks.values(), *special_tokens.values())
    ).newbyteorder("<")
    eos_bytes = np.array([eos_id], id_type).tobytes()

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(ranks, special_tokens, id_type)
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                texts = batch[offset : offset + _TEXT_BATCH_SIZE].to_pylist()
                yield pa.array(
                    [
                        encoder.encode(t.decode(errors="replace")) + eos_bytes
                        for t in texts
                    ]
                )

    return encode(encode_utf8(text)), id_type


class _Encoder:
    """A tiktoken wrapper that avoids regex stack overflows on very long runs of whitespace."""

    def __init__(
        self, ranks: dict[bytes, int], special_tokens: dict[str, int], id_type: np.dtype
    ):
        self._id_type = id_type
        self._vocabulary = {"mergeable_ranks": ranks, "special_tokens": special_tokens}
        self._special = tuple(special_tokens)
        self._splitting = tiktoken.Encoding(
            "splitting", pat_str=_PRETOKENIZE_PATTERN, **self._vocabulary
        )

    def encode(self, text: str) -> bytes:
        parts, offset = [], 0
        for run in (
            _LONG_WHITESPACE_RE.finditer(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else ()
        ):
            # The last whitespace character before a word is tokenized with that word or on its own.
            is_trailing = run.end() == len(text) or text.startswith(
                self._special, run.end()
            )
            end = run.end() if is_trailing else run.end() - 1
            whitespace_encoding = tiktoken.Encoding(
                "whole", pat_str=r"\s+", **self._vocabulary
            )
            parts += [
                (self._splitting, text[offset : run.start()]),
                (whitespace_encoding, text[run.start() : end]),
            ]
            offset = end
        parts.append((self._splitting, text[offset:]))
        id_arrays = (
            encoding.encode_to_numpy(part, allowed_special="all")
            for encoding, part in parts
        )
        return b"".join(ids.astype(self._id_type).tobytes() for ids in id_arrays)


def _read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Load the regular and special token ids. Token ids must also serve as merge ranks."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = spec["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if "merges" not in model or changes_text or not is_byte_level:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(f"The ids of {path} are not in the order of its merges")

    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable, start=256))
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens
