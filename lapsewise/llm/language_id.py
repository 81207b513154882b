"""Word-based language identification with backoff to character n-grams.

A word found in any language profile is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word is scored by the mean over its known 5-grams, backing off to 4-grams
and so on down to single letters. A known unit (word or n-gram) that is missing from a language gets
a fixed low frequency, which is also the floor for all frequencies. A word is a lowercased sequence
of letters and combining marks.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log10,
    map_from_entries,
    map_values,
    max_by,
    rint,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
    zip_with,
)

from lapsewise.errors import InputError
from lapsewise.functions.numbers import complex_literal
from lapsewise.llm.batches import (
    Parts,
    to_list_array,
    code_points,
    hash_strings,
    in_categories,
    flatten_list_array,
    offsets_to_segment_ids,
    iter_slices,
    aggregate_counts,
    count_unique_values,
    window_hashes,
)
from lapsewise.llm.frames import (
    MaterializedRows,
    to_struct_array,
    apply_text_udf,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from lapsewise.llm.shipping import ship_package
from lapsewise.operators.joins import join_group_stats, skew_join
from lapsewise.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ENTRIES = 2_000_000
# Exceeds the number of ISO 639 language codes.
MAX_LANGUAGES = 10_000
# The log10 frequency assigned to a unit that is missing from a language.
UNSEEN_LOG_FREQUENCY = -8.0

# Backoff order. A level is the n-gram length, or 0 for whole words.
_LEVELS = (0, 5, 4, 3, 2, 1)
_QUANTIZATION_STEPS_PER_DECADE = 100
# Multiples of this value sum without rounding error, so sums are independent of row order.
_GAIN_UNIT = 2.0**-28
# Distinct words produce many n-grams per byte, so they are processed in smaller slices than texts.
_WORD_SLICE_BYTES = 1 << 19
_TEXT_EVIDENCE_SCHEMA = (
    "n_words long, has_letter boolean, gains array<double>, "
    "open array<struct<word string, key long, times long>>"
)
_WORD_EVIDENCE_SCHEMA = (
    "key long, level int, n_known long, gains array<double>, open array<long>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-level lookup tables of ``unit`` (a hash), ``language`` (an index) and ``gain``.

    The gain is the unit's log10 frequency in the language minus that of an unseen unit.
    ``entries`` is broadcast and contains either all of a unit's entries or none. Any units that do
    not fit are stored in ``others`` as ``level``, ``unit`` and a ``gains`` map keyed by language.
    """

    languages: list[str]
    entries: dict[int, pa.Table]
    others: DataFrame | None = None

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        words = _tokenize_words(texts)
        gains = self._text_gains(words, list(self._back_off(words.distinct, _LEVELS)))
        return _predict_languages(
            self.languages, gains, words.counts, _has_letter(texts)
        )

    def _look_up_words(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's gains from broadcast words and the counts of its unmatched words."""
        words = _tokenize_words(texts)
        [match] = self._back_off(words.distinct, _LEVELS[:1])
        unmatched = words.where(match.n_known == 0)
        pair_ids, counts = count_unique_values(
            offsets_to_segment_ids(unmatched.offsets) * len(unmatched.distinct)
            + unmatched.index
        )
        row_indices, word_indices = np.divmod(pair_ids, len(unmatched.distinct))
        keys = hash_strings(unmatched.distinct).view(np.int64).take(word_indices)
        word_counts = to_struct_array(
            {
                "word": unmatched.distinct.take(word_indices),
                "key": keys,
                "times": counts,
            }
        )
        return to_struct_array(
            {
                "n_words": words.counts,
                "has_letter": _has_letter(texts),
                "gains": _matrix_to_list_array(self._text_gains(words, [match])),
                "open": to_list_array(
                    word_counts, np.searchsorted(row_indices, np.arange(len(texts) + 1))
                ),
            }
        )

    def _look_up_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per word and level, down to the first level with a broadcast n-gram."""
        for words in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch["word"], _WORD_SLICE_BYTES)
        ):
            keys = hash_strings(words).view(np.int64)
            for match in self._back_off(words, _LEVELS[1:]):
                unmatched = match.units.where(~match.is_known)
                gain_sums = [
                    match.total_gains(language)
                    for language in range(len(self.languages))
                ]
                yield pa.record_batch(
                    {
                        "key": keys.take(match.words),
                        "level": np.full(len(match.words), match.level, np.int32),
                        "n_known": match.n_known,
                        "gains": _matrix_to_list_array(np.column_stack(gain_sums)),
                        "open": to_list_array(
                            unmatched.distinct.take(unmatched.index), unmatched.offsets
                        ),
                    }
                )

    def _text_gains(self, words: Parts, matches: list["_Match"]) -> np.ndarray:
        gains = np.zeros((len(words.counts), max(len(self.languages), 1)))
        for language in range(len(self.languages)):
            word_gains = np.zeros(len(words.distinct))
            for match in matches:
                word_gains[match.words] += match.mean_gains(language)
            gains[:, language] = words.total(word_gains)
        return gains

    def _back_off(
        self, words: pa.StringArray, levels: Sequence[int]
    ) -> Iterator["_Match"]:
        unmatched_indices = np.arange(len(words))
        for level in levels:
            units = _hash_units(words.take(unmatched_indices), level)
            entries = self.entries[level]
            unit_indices = pc.index_in(entries["unit"], units.distinct)
            hits = entries.append_column("place", unit_indices).filter(
                unit_indices.is_valid()
            )
            is_known = np.zeros(len(units.distinct), bool)
            is_known[hits["place"].to_numpy()] = True
            n_known = units.total(is_known)
            yield _Match(level, unmatched_indices, units, is_known, n_known, hits)
            unmatched_indices = unmatched_indices[n_known == 0]


@dataclass(frozen=True)
class _Match:
    """Lookup result for one backoff level: the remaining words, their units and matched entries."""

    level: int
    words: np.ndarray
    units: Parts
    is_known: np.ndarray
    n_known: np.ndarray
    hits: pa.Table

    def total_gains(self, language: int) -> np.ndarray:
        hits = self.hits.filter(pc.equal(self.hits["language"], language))
        gains = np.zeros(len(self.units.distinct))
        gains[hits["place"].to_numpy()] = hits["gain"].to_numpy()
        return self.units.total(gains)

    def mean_gains(self, language: int) -> np.ndarray:
        means = self.total_gains(language) / np.maximum(self.n_known, 1)
        return np.rint(means / _GAIN_UNIT) * _GAIN_UNIT


def train_language_profiles(
    docs: DataFrame, max_entries: int = MAX_ENTRIES
) -> LanguageProfiles:
    """Build language profiles from the word and n-gram counts of rows with a non-null ``lang``.

    Duplicate rows are counted each time, and no entries are pruned. Up to ``max_entries`` entries
    are broadcast, covering the most frequent units within a language and level. The rest are looked
    up with joins, which gives the same results. Raises ``InputError`` if ``lang`` has more than
    10,000 distinct values, since it cannot then be a language column.
    """
    ship_package()
    labelled = docs.where(col("lang").isNotNull())
    texts = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    word_counts = texts.mapInArrow(_count_words, "lang string, word string, count long")
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    units = word_counts.mapInArrow(
        lambda batches: aggregate_counts(_count_units(batches)),
        "lang string, level int, unit long, count long",
    )
    # Counts are pre-aggregated per task, so one shuffle serves both the sums and the per-unit maps.
    grouped = units.repartition("level", "unit").groupBy("level", "unit", "lang")
    grouped = grouped.agg(F.sum("count").alias("count")).groupBy("level", "unit")
    counts = map_from_entries(collect_list(struct("lang", "count")))
    units = materialize(grouped.agg(counts.alias("counts")))

    totals = _compute_level_totals(units)
    frequent_entries, rare_units = _split_entries(
        _with_gains(units, totals), max_entries
    )
    lookup_table, languages = frequent_entries.toArrow(), sorted(totals[0])
    lookup_table = lookup_table.append_column(
        "language", pc.index_in(lookup_table["lang"], pa.array(languages, "string"))
    )
    entries = lookup_table.select(["unit", "language", "gain"])
    by_level = {
        n: entries.filter(pc.equal(lookup_table["level"], n)).combine_chunks()
        for n in _LEVELS
    }
    return LanguageProfiles(languages, by_level, rare_units)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, keep_text: bool = True
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred`` and a confidence ``score``.

    The score ranges from 0 to 1 and is normalized across all languages. Null texts and texts
    without letters get ``und`` and 0, as does every text if the profiles have no languages. Ties
    are broken alphabetically. Long texts are not truncated, duplicate rows get identical results,
    and empty input gives empty output. Other columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.

    If some entries are not broadcast, the rows are materialized and joined, which is much cheaper
    with ``keep_text=False``.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        replace(profiles, others=None)
    )
    languages = profiles.languages
    prediction_schema = "lang_pred string, score double"
    drop_cols = [] if keep_text else ["text"]
    if profiles.others is None:
        prediction = apply_text_udf(
            lambda texts: broadcast_profiles.value._predict(texts), prediction_schema
        )
        return with_struct_fields(docs, prediction).drop(*drop_cols)

    evidence_col = temp_column_name("seen")
    joined_gains_col = temp_column_name("gained")
    word_lookup = apply_text_udf(
        lambda texts: broadcast_profiles.value._look_up_words(texts),
        _TEXT_EVIDENCE_SCHEMA,
    )
    materialized = MaterializedRows(
        docs.withColumn(evidence_col, word_lookup).drop(*drop_cols)
    )
    unmatched_words = materialized.table.select(
        materialized.id, inline(f"{evidence_col}.open")
    )
    word_gains = _with_word_gains(unmatched_words, profiles, broadcast_profiles)
    gain_sums = word_gains.groupBy(materialized.id).agg(
        _sum_gains(languages, col("times")).alias(joined_gains_col)
    )

    def predict_batch(
        gains: pa.Array, n_words: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        gain_matrix = flatten_list_array(gains)[0].reshape(-1, len(languages))
        return _predict_languages(
            languages, gain_matrix, n_words.to_numpy(), has_letter
        )

    evidence = col(evidence_col)
    gains = coalesce(
        zip_with(evidence["gains"], joined_gains_col, lambda a, b: a + b),
        evidence["gains"],
    )
    prediction = arrow_udf(predict_batch, prediction_schema).asNondeterministic()
    joined = materialized.table.join(gain_sums, materialized.id, "left")
    predicted = with_struct_fields(
        joined, prediction(gains, evidence["n_words"], evidence["has_letter"])
    )
    return predicted.drop(materialized.id, evidence_col, joined_gains_col)


def _compute_level_totals(units: DataFrame) -> list[dict[str, int]]:
    """Return the total unit count per language for each level."""
    entries = units.select("level", explode("counts").alias("lang", "count"))
    totals = entries.groupBy("lang", "level").sum("count")
    totals = totals.take(MAX_LANGUAGES * len(_LEVELS) + 1)
    if len({row.lang for row in totals}) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
    return [
        {lang: total for lang, level, total in totals if level == n}
        for n in sorted(_LEVELS)
    ]


def _with_gains(units: DataFrame, totals: list[dict[str, int]]) -> DataFrame:
    """Replace each unit's ``counts`` with its ``gains``."""
    level_totals = complex_literal(totals, "array<map<string, long>>")[col("level")]

    def compute_gain(lang: Column, count: Column) -> Column:
        return _quantize_gain(
            greatest(log10(count / level_totals[lang]) - UNSEEN_LOG_FREQUENCY, lit(0.0))
        )

    return units.select(
        "level", "unit", transform_values("counts", compute_gain).alias("gains")
    )


def _split_entries(
    units: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``max_entries`` entries of the most frequent units, and any remaining units."""
    gain_bin = floor(array_max(map_values("gains")) * _QUANTIZATION_STEPS_PER_DECADE)
    histogram = sorted(
        units.groupBy(gain_bin).agg(F.sum(F.size("gains"))).collect(), reverse=True
    )
    cumulative_sizes = accumulate(count for _, count in histogram)
    broadcast_bins = [
        value
        for (value, _), size in zip(histogram, cumulative_sizes)
        if size <= max_entries
    ]
    is_frequent = gain_bin >= min(broadcast_bins, default=sys.maxsize)
    frequent_entries = units.where(is_frequent).select(
        "level", "unit", explode("gains")
    )
    rare_units = (
        units.where(~is_frequent) if len(broadcast_bins) < len(histogram) else None
    )
    return frequent_entries.toDF("level", "unit", "lang", "gain"), rare_units


def _with_word_gains(
    words: DataFrame, profiles: LanguageProfiles, shared: Broadcast
) -> DataFrame:
    """Replace ``word`` and its hash ``key`` with ``gains``, backing off to n-grams for OOV words.

    Words without a single known letter contribute no gain and are dropped.
    """
    vocabulary = profiles.others.where("level = 0").select(
        col("unit").alias("key"), "gains"
    )
    # The vocabulary is the smaller side and has unique keys, so a hash join beats a sort-merge join.
    joined = skew_join(words, vocabulary.hint("shuffle_hash"), ["key"], "left")
    is_oov = col("gains").isNull()
    backoff_cols = {name: when(is_oov, col(name)) for name in ("word", "key")}
    joined = materialize(joined.withColumns(backoff_cols))
    known_words = (
        joined.where(~is_oov)
        .withColumn("gains", _gains_to_array(profiles.languages))
        .drop("word")
    )

    oov_words = joined.where(is_oov).drop("gains")
    ngram_gains = _compute_ngram_gains(
        oov_words.select("word").distinct(), profiles, shared
    )
    oov_gains = skew_join(oov_words.drop("word"), ngram_gains, ["key"], is_costly=True)
    return known_words.unionByName(oov_gains).drop("key")


def _compute_ngram_gains(
    words: DataFrame, profiles: LanguageProfiles, shared: Broadcast
) -> DataFrame:
    """Return each word's ``key`` and the mean ``gains`` of its longest known n-grams."""
    ngrams = words.mapInArrow(
        lambda batches: shared.value._look_up_grams(batches), _WORD_EVIDENCE_SCHEMA
    )
    ngrams = materialize(ngrams)
    unmatched_ngrams = ngrams.select("key", "level", explode("open").alias("unit"))
    joined = skew_join(
        unmatched_ngrams, profiles.others.where("level > 0"), ["level", "unit"]
    )
    joined = joined.withColumns(
        {"n_known": lit(1), "gains": _gains_to_array(profiles.languages)}
    )
    known_ngrams = (
        ngrams.where("n_known > 0").drop("open").unionByName(joined.drop("unit"))
    )
    # Repartition by word key so both aggregations and the downstream join reuse one shuffle.
    by_level = known_ngrams.repartition("key").groupBy("key", "level")
    sums = by_level.agg(
        F.sum("n_known").alias("n_known"), _sum_gains(profiles.languages).alias("gains")
    )
    means = transform("gains", lambda total: _quantize_gain(total / col("n_known")))
    return sums.groupBy("key").agg(max_by(means, "level").alias("gains"))


def _gains_to_array(languages: list[str]) -> Column:
    return array(*(zeroifnull(col("gains")[name]) for name in languages))


def _sum_gains(languages: list[str], times: Column | int = 1) -> Column:
    return array(*(F.sum(col("gains")[i] * times) for i in range(len(languages))))


def _quantize_gain(gain: Column) -> Column:
    return rint(gain / _GAIN_UNIT) * _GAIN_UNIT


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _has_letter(texts: pa.StringArray) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")


def _predict_languages(
    languages: list[str],
    gains: np.ndarray,
    n_words: np.ndarray,
    has_letter: pa.BooleanArray,
) -> pa.StructArray:
    # Words in a text are not independent, so divide the gains by the square root of the word count.
    scaled_gains = gains / np.sqrt(np.maximum(n_words, 1))[:, None]
    confidence = 1 / (
        10 ** (scaled_gains - scaled_gains.max(axis=1, keepdims=True))
    ).sum(axis=1)
    has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    label_indices = np.where(has_prediction, gains.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
    return to_struct_array({"lang_pred": labels, "score": confidence * has_prediction})


@cache
def _build_letter_table() -> np.ndarray:
    is_word_char = in_categories("L", "M")
    return np.where(is_word_char, np.arange(len(is_word_char)), ord(" ")).astype("<u4")


def _tokenize_words(texts: pa.StringArray) -> Parts:
    codes, offsets = code_points(pc.utf8_lower(texts))
    letters = _build_letter_table().take(codes).tobytes().decode("utf-32-le")
    normalized_texts = [
        letters[start:end] for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return Parts.words(pa.array(normalized_texts, pa.string()))


def _hash_units(words: pa.StringArray, level: int) -> Parts:
    """Hash each word's units. For n-grams with n > 1, pad the word with a space at each end."""
    if not level:
        hashes = hash_strings(words)
        offsets = np.arange(len(words) + 1)
    else:
        padding = " " if level > 1 else ""
        padded = pc.binary_join_element_wise(padding, words, padding, "")
        hashes, offsets = window_hashes(*code_points(padded), level)
    return Parts.of(pa.array(hashes.view(np.int64)), offsets)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for texts in iter_slices(batch["text"]):
            words = _tokenize_words(texts)
            counts = np.bincount(words.index)
            word_counts = pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.distinct,
                    "count": counts,
                }
            )
            yield word_counts.take(_argsort_words(words.distinct))


def _argsort_words(words: pa.StringArray) -> pa.Array:
    """Return indices that sort words by byte length, then value, to improve shuffle compression.

    Spark's partial aggregates and shuffle files preserve the order in which words first appear. In
    this order, consecutive rows mostly share a prefix up to the end of the word. The order does not
    affect any result.
    """
    sort_keys = pa.record_batch({"length": pc.binary_length(words), "word": words})
    return pc.sort_indices(sort_keys, [("length", "ascending"), ("word", "ascending")])


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        weights = batch["count"].to_numpy()
        for words in iter_slices(batch["word"]):
            for level in _LEVELS:
                units = _hash_units(words, level)
                counts = np.bincount(
                    units.index, np.repeat(weights[: len(words)], units.counts)
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "level": np.full(len(counts), level, np.int32),
                        "unit": units.distinct,
                        "count": counts.astype(np.int64),
                    }
                )
            weights = weights[len(words) :]
