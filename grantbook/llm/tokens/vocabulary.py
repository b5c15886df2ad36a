"""Load the pre-tokenizer, symbols and merges of a byte-level BPE from the tokenizers library's JSON format."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from grantbook.llm.tokens.merges import MergeTable

# The ByteLevel pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class Vocabulary:
    """Encoding and decoding tables loaded from a tokenizer file. Raises ``ValueError`` for unsupported tokenizers.

    ``inner_symbol`` and ``final_symbol`` map each byte to its token id inside and at the end of a pre-token.
    Decoding looks up each id's bytes in ``spellings`` and joins them with ``separator``.
    """

    def __init__(self, path: str):
        spec_json = Path(path).read_text("utf-8")
        spec = json.loads(spec_json)
        _check_support(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(merge_pairs)
            }
        )
        self.inner_symbol, self.final_symbol = (
            np.array(
                [
                    vocab[character + suffix]
                    for character in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
                ],
                dtype=np.int32,
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.pre_tokens = _PreTokenizer(spec, Tokenizer.from_str(spec_json))

        to_bytes, self.separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )


class _PreTokenizer:
    """Normalises text and splits it into pre-tokens, keeping each special token as a single pre-token.

    Python and the tokenizers library use different Unicode versions. Text containing a character that they
    might handle differently falls back to the library's much slower normaliser and pre-tokenizer.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._steps = [
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._pre_token = regex.compile(
            _get_split_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        if any(
            self._pre_token.fullmatch(special_token) for special_token in special_tokens
        ):
            raise ValueError(
                "unsupported tokenizer: an added token looks like an ordinary pre-token"
            )
        self._recent_character = re.compile(f"[^{_stable_unicode_ranges()}]")
        self._normalizer: Normalizer | None = tokenizer.normalizer
        self._pre_tokenizer: PreTokenizer = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            pre_tokens += [part] if index % 2 else self._split_ordinary(part)
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        if self._recent_character.search(text):
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            return [
                _token_to_bytes(pre_token).decode()
                for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self._steps:
            text = step(text)
        return self._pre_token.findall(text, concurrent=False)


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _stable_unicode_ranges() -> str:
    """Return regex character class ranges for emoji and the Basic Multilingual Plane characters of Unicode 3.2."""
    runs = groupby(
        range(0x10000),
        lambda code_point: unicodedata.ucd_3_2_0.category(chr(code_point)) != "Cn",
    )
    assigned_ranges = [
        list(code_points) for is_assigned, code_points in runs if is_assigned
    ]
    return (
        "".join(
            rf"\u{code_points[0]:04x}-\u{code_points[-1]:04x}"
            for code_points in assigned_ranges
        )
        + r"\U0001f300-\U0001faff"
    )


def _check_support(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("unsupported tokenizer: not a plain BPE model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {spec['decoder']['type']}")
    if any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("unsupported tokenizer: added tokens must match literally")


def _get_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases one character at a time, so it never produces a word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            compiled = regex.compile(pattern)
            replacement = content.replace("\\", r"\\")
            return lambda text: compiled.sub(replacement, text, concurrent=False)
    raise ValueError(f"unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
