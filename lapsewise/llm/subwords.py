"""Subword tokenization using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus repeat. If a tokenizer provably encodes words independently, each word is
encoded once per worker and cached; any other tokenizer is given whole texts. Either way, the token
IDs match the library's output.
"""

import json
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapsewise.errors import InputError
from lapsewise.llm.batches import (
    StringCache,
    Parts,
    to_list_array,
    flatten_binary_array,
    lookup_byte_pairs,
    lengths_to_offsets,
)

WORDS_PER_CALL = 512

# Normalizers and first-stage pre-tokenizers that process each word independently of its neighbours.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LOCAL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Non-ASCII whitespace code points.
_NON_ASCII_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


@dataclass(frozen=True)
class Subwords:
    """A tokenizer definition, serialized with the job so that executors do not need the file.

    As in the library, a special token's string inside a text is encoded as that token unless
    ``special_as_text`` is set. Special tokens are never added; truncation and padding are disabled.
    """

    definition: str = field(repr=False)
    special_as_text: bool = False

    @classmethod
    def load(cls, path: str | Path, special_as_text: bool = False) -> "Subwords":
        return cls(Path(path).read_text(encoding="utf-8"), special_as_text)

    @property
    def n_ids(self) -> int:
        return _get_encoder(self).n_ids

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text and append ``end_id``. Returns flat uint32 token IDs and their offsets."""
        ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, subwords: Subwords):
        self._tokenizer = Tokenizer.from_str(subwords.definition)
        self._tokenizer.encode_special_tokens = subwords.special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._cuts = _build_safe_split_table(json.loads(subwords.definition))
        self._word_ids = StringCache(self._encode_words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, _ = flatten_binary_array(texts)
        is_start = lookup_byte_pairs(text_bytes, self._cuts)
        _remove_splits_after_non_ascii_spaces(text_bytes, is_start)
        words = Parts.cut(texts, is_start)
        return words.chain(self._word_ids(words.distinct))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words. A space plus letters is one pre-token, so such words are joined for speed."""
        is_plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._cuts.any()
        ids, lengths = [], [np.zeros(0, np.int64)]
        for as_text in (False, True):
            selected_words = words.filter(is_plain == as_text).to_numpy(
                zero_copy_only=False
            )
            for batch in batched(selected_words, WORDS_PER_CALL):
                batch_ids, batch_lengths = self._call_library(batch, as_text)
                ids.append(batch_ids)
                lengths.append(batch_lengths)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return to_list_array(
            flat_ids, lengths_to_offsets(np.concatenate(lengths))
        ).take(inverse_order)

    def _call_library(
        self, words: tuple[str, ...], as_text: bool
    ) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            "".join(words) if as_text else words,
            is_pretokenized=not as_text,
            add_special_tokens=False,
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        if len(lengths) > len(words):
            # Lowercasing can introduce a combining mark, which splits one pre-token into several.
            return self._call_library(words, as_text=False)
        return encoding.ids, lengths


@lru_cache(maxsize=2)
def _get_encoder(subwords: Subwords) -> _Encoder:
    return _Encoder(subwords)


def _build_safe_split_table(definition: dict[str, Any]) -> np.ndarray:
    """Build a lookup table of byte pairs where a text can be split without changing its token IDs.

    A split is safe between a visible character and whitespace, or between a letter and punctuation,
    unless the pair occurs in a special token.
    """
    can_split = np.zeros((256, 256), bool)
    if _encodes_words_independently(definition):
        can_split[ord("!") :, list(string.whitespace.encode())] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
    for token_bytes in (
        token["content"].encode() for token in definition["added_tokens"]
    ):
        can_split[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return can_split


def _encodes_words_independently(definition: dict[str, Any]) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict[str, Any]]:
        step = definition[component]
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict[str, Any], specs: tuple[dict[str, Any], ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    context_sensitive_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_LOCAL_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _WORD_LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token[option]
            for token in definition["added_tokens"]
            for option in context_sensitive_options
        )
        and not any(" " in token["content"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _remove_splits_after_non_ascii_spaces(
    text_bytes: np.ndarray, is_start: np.ndarray
) -> None:
    """Clear, in place, the split points that follow a non-ASCII space within a whitespace run."""
    candidates = np.flatnonzero(is_start[1:] & (text_bytes[:-1] > 127)) + 1
    for space in _NON_ASCII_SPACES:
        split_points = candidates
        for lookback, byte in enumerate(reversed(chr(space).encode()), start=1):
            split_points = split_points[
                text_bytes.take(split_points - lookback, mode="clip") == byte
            ]
        is_start[split_points] = False
