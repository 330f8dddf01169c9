"""Split texts into pre-tokens so that the tokenizer model runs only once per distinct pre-token.

The ``tokenizers`` library spends most of its time tracking offsets. For the two common byte-level BPE
configurations, this module derives the same pre-tokens with a vectorised pass over adjacent character
classes. Each character's class and lowercase form come from the library, so both paths use the same
Unicode version. Other tokenizers, and texts with special tokens or context-dependent normalisation,
fall back to the library.
"""

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fillbook.llm.arrays import counts_to_bounds
from fillbook.llm.batches import to_utf8_buffer, to_python_strings

_UNKNOWN, _LETTER, _DIGIT, _SPACE, _OTHER = range(5)
# Contraction suffixes that both configurations split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The (normalizer, pre-tokenizer) pair of each configuration, as serialized in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Byte-level models map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 255 + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype(np.uint32)


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", "."), filename).read_text(
        encoding="utf-8"
    )


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. ``codes[bounds[n]:bounds[n + 1]]`` are the ``vocabulary`` indices of text n."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray


class BoundedCache(dict):
    """A memoization cache that is cleared whenever it would exceed ``limit`` entries."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key: object) -> object:
        if len(self) >= self._limit:
            self.clear()
        self[key] = value = self._function(key)
        return value


class PreTokenizer:
    """Runs pre-tokenization and the tokenizer model as separate steps.

    Together they produce the same ids as ``encode(text, add_special_tokens=False)``.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pipeline = (config["normalizer"], config["pre_tokenizer"])
        self._vectorised = pipeline in (
            _SPACE_PRESERVING_CONFIG,
            _SPACE_DROPPING_CONFIG,
        )
        self._keeps_spaces = pipeline == _SPACE_PRESERVING_CONFIG
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._normal = np.zeros(sys.maxunicode + 1, np.uint32)

    def pieces(self, pre_token: str) -> list[int]:
        """Return the token ids for one pre-token."""
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens in one pre-token."""
        return (
            1
            if pre_token in self._special_ids
            else len(self._model.tokenize(pre_token))
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens in the form the model expects. Nulls are treated as empty strings."""
        strings = to_python_strings(texts)
        fallback_splits = {
            row: self._split_by_library(text)
            for row, text in enumerate(strings)
            if not self._is_plain(text)
        }
        for row in fallback_splits:
            strings[row] = ""
        pre_tokens = self._split_by_classes(strings)
        if not fallback_splits:
            return pre_tokens

        vocabulary = {
            pre_token: code for code, pre_token in enumerate(pre_tokens.vocabulary)
        }
        codes = [
            vocabulary.setdefault(pre_token, len(vocabulary))
            for split in fallback_splits.values()
            for pre_token in split
        ]
        counts = np.zeros(len(strings), np.int64)
        counts[list(fallback_splits)] = [
            len(split) for split in fallback_splits.values()
        ]
        codes = np.insert(
            pre_tokens.codes, np.repeat(pre_tokens.bounds[:-1], counts), codes
        )
        return PreTokens(
            list(vocabulary), codes, pre_tokens.bounds + counts_to_bounds(counts)
        )

    def _is_plain(self, text: str) -> bool:
        if not self._vectorised or any(
            special in text for special in self._special_ids
        ):
            return False
        # The dotted capital I is the only letter that lowercases to two characters.
        return self._keeps_spaces or (
            unicodedata.is_normalized("NFC", text) and "İ" not in text
        )

    def _split_by_library(self, text: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2 == 0 and self._normalizer:
                part = self._normalizer.normalize_str(part)
            if i % 2 == 0 and self._splitter:
                pre_tokens += [
                    pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)
                ]
            elif part:
                pre_tokens.append(part)
        return pre_tokens

    def _split_by_classes(self, texts: list[str]) -> PreTokens:
        text_bounds = counts_to_bounds([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)
        if self._normalizer:
            code_points = self._normal.take(code_points)
        boundaries = np.flatnonzero(self._cuts(code_points, classes, text_bounds))

        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode() + b"\0", np.uint8
        )
        offsets = np.flatnonzero(data & 0xC0 != 0x80)[boundaries]
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        starts = boundaries[:-1]
        if not self._keeps_spaces:
            non_space = classes[starts] != _SPACE
            parts = parts.filter(non_space)
            starts = starts[non_space]
        encoded = parts.dictionary_encode()
        vocabulary = _bytes_to_unicode(encoded.dictionary)
        return PreTokens(
            vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, text_bounds)
        )

    def _cuts(
        self, code_points: np.ndarray, classes: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask marking the start of each pre-token or dropped whitespace run, plus the end of the input."""
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_bounds] = True
        is_boundary = is_text_boundary.copy()
        class_changes = classes[1:] != classes[:-1]
        if self._keeps_spaces:
            # Split off the last whitespace character before non-whitespace. A plain space attaches to the next pre-token.
            is_boundary[:-2] |= (
                class_changes & (classes[:-1] == _SPACE) & ~is_text_boundary[1:-1]
            )
            is_boundary[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        else:
            is_boundary[1:-1] |= class_changes | (classes[1:] == _DIGIT)

        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + len(suffix) + 1] = (
                False,
                True,
            )
        return is_boundary

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the class of each character after normalisation."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            character = (
                self._normalizer.normalize_str(chr(code_point))
                if self._normalizer
                else chr(code_point)
            )
            self._normal[code_point], self._classes[code_point] = ord(
                character
            ), self._probe(character)
        return self._classes.take(code_points)

    def _probe(self, character: str) -> int:
        """Infer a character's class by checking which reference character the library groups it with."""
        for reference, char_class in (("a", _LETTER), ("!", _OTHER), ("\n", _SPACE)):
            if [
                span
                for _, span in self._splitter.pre_tokenize_str(reference + character)
            ] == [(0, 2)]:
                return char_class
        return _DIGIT if self._splitter.pre_tokenize_str(character) else _SPACE


def _bytes_to_unicode(byte_strings: pa.Array) -> list[str]:
    """Map byte strings to the byte-level alphabet. It contains no newline, so newline is a safe delimiter."""
    data, bounds = to_utf8_buffer(byte_strings)
    code_points = np.insert(
        _BYTE_TO_UNICODE.take(np.frombuffer(data, np.uint8)), bounds[1:], ord("\n")
    )
    return code_points.tobytes().decode("utf-32-le").split("\n")[:-1]
