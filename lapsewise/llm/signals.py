"""Text statistics (counts and ratios) used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapsewise.llm.batches import (
    Parts,
    code_points,
    in_categories,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    count_unique_values,
    window_hashes,
)
from lapsewise.llm.frames import to_struct_array, apply_text_udf, with_struct_fields

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?"
REPEAT_WORDS = 3
SHORT_WORD_CHARS = 3
LONG_WORD_CHARS = 20

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
RATIO_COLUMNS = (
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "letterless_word_share",
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "repeat_word_share",
    "dup_line_share",
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``; all are 0 for a null or blank text."""
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in RATIO_COLUMNS
    ]
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: to_struct_array(compute_signals(texts)), ", ".join(fields)
        ),
    )


def compute_signals(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute all signals, keyed by column name.

    ``word_chars`` counts the code points in words and is the denominator of the character ratios.
    Lines are split on line feeds and blank ones are ignored; a duplicate line equals an earlier one.
    ``n_repeat_words`` counts the words covered by any trigram that occurs at least twice in the text.
    """
    words = Parts.words(texts)
    codepoints, word_offsets = code_points(words.distinct)
    word_lengths = np.diff(word_offsets)
    n_words = words.counts
    word_chars = words.total(word_lengths)

    def count_category_chars(category: str) -> np.ndarray:
        return segment_sums(in_categories(category).take(codepoints), word_offsets)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.total(mask), n_words)

    lines = Parts.split(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )
    n_dup_lines = lines.counts - _count_distinct_and_top(lines)[0]
    n_symbols = words.total(segment_sums(_is_in(codepoints, SYMBOLS), word_offsets))
    n_distinct_words, top_word_count = _count_distinct_and_top(words)
    n_repeat_words = _count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_lines": lines.counts,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": _safe_ratio(n_symbols, word_chars),
        "capital_share": _safe_ratio(
            words.total(count_category_chars("Lu")), word_chars
        ),
        "digit_share": _safe_ratio(words.total(count_category_chars("N")), word_chars),
        "punctuation_share": _safe_ratio(
            words.total(count_category_chars("P")), word_chars
        ),
        "letterless_word_share": word_ratio(count_category_chars("L") == 0),
        "short_word_share": word_ratio(word_lengths <= SHORT_WORD_CHARS),
        "long_word_share": word_ratio(word_lengths > LONG_WORD_CHARS),
        "sentence_end_share": word_ratio(
            _is_in(codepoints[word_offsets[1:] - 1], SENTENCE_ENDS)
        ),
        "distinct_word_share": _safe_ratio(n_distinct_words, n_words),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "repeat_word_share": _safe_ratio(n_repeat_words, n_words),
        "dup_line_share": _safe_ratio(n_dup_lines, lines.counts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_in(codepoints: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [codepoints == ord(character) for character in characters]
    )


def _build_part_keys(parts: Parts) -> np.ndarray:
    """Build integer keys that match only for equal parts of the same text."""
    return offsets_to_segment_ids(parts.offsets) << 32 | parts.index


def _count_distinct_and_top(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct parts and the count of its most frequent part."""
    keys, counts = count_unique_values(_build_part_keys(parts))
    text_ids = keys >> 32
    max_counts = np.zeros_like(parts.counts)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, minlength=len(max_counts)), max_counts


def _count_repeated_words(words: Parts) -> np.ndarray:
    word_hashes = mix64(mix64(_build_part_keys(words).view(np.uint64)))
    hashes, offsets = window_hashes(word_hashes, words.offsets, REPEAT_WORDS)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    is_repeated = pc.is_in(hashes, pa.array(duplicate_hashes)).to_numpy(
        zero_copy_only=False
    )
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[is_repeated]
    is_covered = np.zeros(len(words.index), bool)
    for shift in range(REPEAT_WORDS):
        is_covered[starts + shift] = True
    return segment_sums(is_covered, words.offsets)
