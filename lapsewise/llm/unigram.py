"""A word unigram model with an unbounded vocabulary, used as a baseline for other language models.

A text's tokens are its words, with A to Z lowercased, followed by one end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    octet_length,
    rint,
    struct,
    when,
    zeroifnull,
)

from lapsewise.llm.batches import Parts, to_list_array, iter_slices
from lapsewise.llm.frames import (
    MaterializedRows,
    to_struct_array,
    apply_text_udf,
    temp_column_name,
    sanitize_text,
)
from lapsewise.llm.shipping import ship_package
from lapsewise.operators.joins import skew_join
from lapsewise.sources.scratch import materialize

SMOOTHING = 0.1
MAX_COMMON_WORDS = 2_000_000
MAX_COMMON_WORD_BYTES = 32

# Words are never empty, so the empty string can represent the end token.
_END_TOKEN = ""
# Multiples of this unit sum without rounding error, so totals do not depend on row order.
_GAIN_UNIT = 2.0**-34


@dataclass(frozen=True)
class WordCounts:
    """A materialized table of ``count`` per ``word``, including the end token, and its totals."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count all tokens. A null text has only the end token, and duplicate rows are each counted."""
    ship_package()
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word string, count long"
    )
    # Counts are already aggregated per batch, so another map-side aggregation would gain little.
    counts_df = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts_df = materialize(counts_df)
    end_token_count = when(col("word") == _END_TOKEN, col("count"))
    totals = counts_df.agg(F.sum("count"), count("*"), F.sum(end_token_count)).first()
    return WordCounts(counts_df, *(total or 0 for total in totals))


def score_by_word_counts(
    docs: DataFrame, counts: WordCounts, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, its log10 probability.

    A token with count c has probability (c + 0.1) / (N + 0.1 * (V + 1)), where N is the total token
    count and V is the vocabulary size. Short words with a relative frequency of at least
    1 / ``max_common_words`` are broadcast, which caps the broadcast at that many words. All other
    words are looked up with a join, so the result is exact.

    If ``counts`` is empty, every token is unknown and has probability 1. A null or empty text has
    only the end token. Duplicate rows are all kept and get equal scores, and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    lookup = WordLookup(docs, counts, max_common_words)
    return lookup.with_scores(lookup.rows)


class WordLookup:
    """The two phases of ``score_by_word_counts``, for jobs that derive more columns from the texts.

    The first phase looks up common words and computes ``extra_columns`` in a single pass, then
    materializes ``rows`` to shared storage without ``text``. Callers can consume and drop large
    columns before the second phase shuffles.
    """

    def __init__(
        self,
        docs: DataFrame,
        counts: WordCounts,
        max_common_words: int = MAX_COMMON_WORDS,
        **extra_columns: Column,
    ):
        self._counts = counts
        self._seen = temp_column_name("common")
        self._is_common = (col("count") >= counts.n_tokens / max_common_words) & (
            octet_length("word") <= MAX_COMMON_WORD_BYTES
        )
        common_counts = counts.table.where(self._is_common).toArrow().combine_chunks()
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)
        lookup_result = apply_text_udf(
            lambda texts: _lookup_word_gains(texts, broadcast_counts.value),
            "n_words long, n_known long, gain double, rare array<string>",
        )
        materialized = MaterializedRows(
            docs.withColumns({self._seen: lookup_result, **extra_columns}).drop("text")
        )
        self.rows = materialized.table
        self._id = materialized.id

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the final scores to ``df``, which must still have this lookup's temporary columns."""
        counts = self._counts
        common_col = self._seen
        rare_col = temp_column_name("rare")
        rare_words = self.rows.select(
            self._id, explode(f"{common_col}.rare").alias("word")
        )
        gain = rint(log10(1 + col("count") / SMOOTHING) / _GAIN_UNIT) * _GAIN_UNIT
        gains_df = counts.table.where(~self._is_common).select(
            "word", gain.alias("gain")
        )
        # The vocabulary has unique keys and is the smaller side, so a hash join beats sort-merge.
        matched_df = skew_join(rare_words, gains_df.hint("shuffle_hash"), ["word"])
        aggregates = struct(count("*").alias("n_known"), F.sum("gain").alias("gain"))
        rare_totals = matched_df.groupBy(self._id).agg(aggregates.alias(rare_col))

        def sum_common_and_rare(field: str) -> Column:
            return col(common_col)[field] + zeroifnull(col(rare_col)[field])

        n_tokens = col(common_col)["n_words"] + 1
        end_token_gain = math.log10(1 + counts.n_texts / SMOOTHING)
        unknown_log_prob = math.log10(
            SMOOTHING / (counts.n_tokens + SMOOTHING * (counts.n_distinct + 1))
        )
        score_columns = {
            "n_tokens": n_tokens,
            "n_known": sum_common_and_rare("n_known") + int(counts.n_texts > 0),
            "base_score": n_tokens * unknown_log_prob
            + sum_common_and_rare("gain")
            + end_token_gain,
        }
        return (
            df.join(rare_totals, self._id, "left")
            .withColumns(score_columns)
            .drop(self._id, common_col, rare_col)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})
        slice_counts = []
        for texts in iter_slices(batch.column(0)):
            words = Parts.words(pc.ascii_lower(texts))
            slice_counts.append(
                pa.table({"word": words.distinct, "count": np.bincount(words.index)})
            )
        by_word = pa.concat_tables(slice_counts).group_by("word", use_threads=False)
        batch_counts = by_word.aggregate([("count", "sum")]).select(
            ["word", "count_sum"]
        )
        yield from batch_counts.rename_columns(["word", "count"]).to_batches()


def _lookup_word_gains(
    texts: pa.StringArray, common_counts: pa.Table
) -> pa.StructArray:
    """Sum the gains of each text's common words and list its rare words.

    A word's gain is its log10 probability minus that of an unknown word.
    """
    words = Parts.words(pc.ascii_lower(texts))
    indices = pc.index_in(common_counts["word"], words.distinct)
    counts = np.zeros(len(words.distinct))
    counts[indices.drop_null().to_numpy()] = (
        common_counts["count"].filter(indices.is_valid()).to_numpy()
    )
    rare_words = words.where(counts == 0)
    return to_struct_array(
        {
            "n_words": words.counts,
            "n_known": words.counts - rare_words.counts,
            "gain": words.total(np.log10(1 + counts / SMOOTHING)),
            "rare": to_list_array(
                rare_words.distinct.take(rare_words.index), rare_words.offsets
            ),
        }
    )
