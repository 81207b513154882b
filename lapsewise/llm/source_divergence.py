"""Term distribution divergence between corpus sources, and each source's most distinctive terms.

Each source, and each language overall, assigns every vocabulary term a smoothed frequency ``p`` in
parts per billion: ``1 + floor(10^9 * (count + 1) / (N + V))`` for ``N`` occurrences of ``V`` terms.
Against a reference frequency ``q``, a term's weight is ``floor((p - q)^2 / q)``, its contribution to
the chi-squared divergence. Integer arithmetic makes the results independent of summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from lapsewise.functions.numbers import quoted
from lapsewise.llm.batches import (
    flatten_list_array,
    offsets_to_segment_ids,
    segment_sums,
    count_unique_values,
)
from lapsewise.llm.frames import sanitize_text
from lapsewise.llm.term_vectors import MAX_VOCABULARY_BYTES, MIN_DOCUMENTS, term_sums
from lapsewise.operators.columns import require_columns
from lapsewise.operators.joins import join_group_stats
from lapsewise.sources.scratch import materialize

TOP_TERMS = 200

_WEIGHTS_SCHEMA = "lang string, source string, part string, item string, value long"


def source_divergence(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    max_vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` per ``lang`` and ``source``, labeled by ``part``.

    ``pair`` rows give the divergence from each other source of the language over the whole
    vocabulary. ``term`` rows give the ``top_terms`` highest-weighted terms that occur in the source
    with a higher smoothed frequency than in the language overall. ``rank`` starts at 1 and follows
    descending value, with ties broken by the item's UTF-8 bytes.

    Terms are extracted as in ``term_sums``: a null text, language or source is treated as empty,
    long texts are not truncated, and duplicate rows count as separate documents. A source without
    terms is still compared, and every pair has value 0 in a language with an empty vocabulary.
    Empty input gives empty output. Other columns are ignored.
    """
    require_columns(docs, ["text", lang, source], source="the corpus")
    term_counts = term_sums(docs, lang, source, min_documents, max_vocabulary_bytes)
    source_keys = docs.select(
        sanitize_text(quoted(lang)).alias("lang"),
        sanitize_text(quoted(source)).alias("source"),
    )
    language_stats = materialize(_aggregate_language_stats(source_keys, term_counts))

    # Add an empty placeholder block so that a language with no term blocks still emits its pairs.
    headers = language_stats.select("lang", lit(-1).alias("block"))
    headers = term_counts.where("source IS NULL").unionByName(
        headers, allowMissingColumns=True
    )
    blocks = join_group_stats(headers, language_stats, ["lang"]).unionByName(
        term_counts.where("source IS NOT NULL"), allowMissingColumns=True
    )

    def compute_weights(rows: pa.Table) -> pa.Table:
        block = _TermBlock(rows)
        return pa.concat_tables(
            [block.pair_weights(), block.weightiest_terms(top_terms)]
        )

    weights = materialize(
        blocks.groupBy("lang", "block").applyInArrow(compute_weights, _WEIGHTS_SCHEMA)
    )
    pairs = weights.where("part = 'pair'").groupBy("lang", "source", "part", "item")
    pairs = pairs.agg(F.sum("value").alias("value"))
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(rank_window)
    terms = weights.where("part = 'term'").withColumn("rank", rank)
    return pairs.withColumn("rank", rank).unionByName(
        terms.where(col("rank") <= top_terms)
    )


def compute_smoothed_frequencies(
    counts: np.ndarray, n_smoothed: np.ndarray
) -> np.ndarray:
    """Compute ``1 + 10^9 * (counts + 1) // n_smoothed``, using long division to avoid overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, n_smoothed)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _weight(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _aggregate_language_stats(
    source_keys: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Aggregate ``n_terms``, their occurrences ``n_uses``, and ``sources`` totals per language.

    The collected source list stays small: about the square root of the number of output pairs.
    """
    sizes = term_counts.select(
        "lang", "source", "total", size("terms").alias("n_terms")
    )
    groups = (
        sizes.unionByName(source_keys, allowMissingColumns=True)
        .fillna(0)
        .groupBy("lang", "source")
    )
    groups = groups.agg(
        F.sum("total").alias("total"), F.sum("n_terms").alias("n_terms")
    )
    source_total = when(isnotnull("source"), struct("source", "total"))
    return groups.groupBy("lang").agg(
        F.sum("n_terms").alias("n_terms"),
        F.max("total").alias("n_uses"),
        sort_array(collect_list(source_total)).alias("sources"),
    )


class _TermBlock:
    """Smoothed frequencies of one block of terms, for a language and each of its sources.

    All terms absent from a source have the same ``unused`` frequency, so storage is sparse:
    ``share`` has one segment per source, with the frequencies of the terms indexed by ``slots``.
    """

    def __init__(self, rows: pa.Table):
        header = rows.filter(rows["source"].is_null()).combine_chunks().to_batches()[0]
        source_totals = header["sources"].flatten()
        self.lang = header["lang"][0]
        self.sources = source_totals.field("source")
        self.terms = header["terms"].flatten()
        n_terms = max(header["n_terms"][0].as_py(), 1)
        self.overall = compute_smoothed_frequencies(
            flatten_list_array(header["counts"])[0],
            header["n_uses"][0].as_py() + n_terms,
        )

        rows = rows.select(["slots", "counts"]).take(
            pc.index_in(self.sources, rows["source"])
        )
        self.slots, self.offsets = flatten_list_array(rows["slots"].combine_chunks())
        self.owner = offsets_to_segment_ids(self.offsets)
        n_smoothed = source_totals.field("total").to_numpy() + n_terms
        self.share = compute_smoothed_frequencies(
            flatten_list_array(rows["counts"].combine_chunks())[0],
            n_smoothed[self.owner],
        )
        self.unused = compute_smoothed_frequencies(np.int64(0), n_smoothed)

    def pair_weights(self) -> pa.Table:
        """Compute this block's contribution to the divergence of every ordered pair of sources.

        For each reference source, the others are first scored as if they contained no terms, which
        takes one step per distinct frequency. Corrections are then added for the terms they contain.
        """
        weights = np.zeros((len(self.sources), len(self.sources)), np.int64)
        default_freqs = self.unused[self.owner]
        for ref_idx, ref_default_freq in enumerate(self.unused):
            ref_slice = slice(*self.offsets[ref_idx : ref_idx + 2])
            q = np.full(len(self.terms), ref_default_freq)
            q[self.slots[ref_slice]] = self.share[ref_slice]
            unique_freqs, n_terms = count_unique_values(q)
            ref_freqs = q[self.slots]
            corrections = _weight(self.share, ref_freqs) - _weight(
                default_freqs, ref_freqs
            )
            weights[:, ref_idx] = _weight(self.unused[:, None], unique_freqs) @ n_terms
            weights[:, ref_idx] += segment_sums(corrections, self.offsets)
        source_idx, ref_idx = np.nonzero(~np.eye(len(self.sources), dtype=bool))
        return self._rows(
            source_idx, "pair", self.sources.take(ref_idx), weights[source_idx, ref_idx]
        )

    def weightiest_terms(self, n: int) -> pa.Table:
        """Return each source's top ``n`` terms in this block, as candidates for its global top ``n``."""
        is_overrepresented = self.share > self.overall[self.slots]
        source_idx = self.owner[is_overrepresented]
        slots = self.slots[is_overrepresented]
        weights = _weight(self.share[is_overrepresented], self.overall[slots])
        order = np.lexsort(
            (pc.rank(self.terms).to_numpy()[slots], -weights, source_idx)
        )
        top_idx = order[
            np.arange(len(source_idx)) - np.searchsorted(source_idx, source_idx) < n
        ]
        return self._rows(
            source_idx[top_idx],
            "term",
            self.terms.take(slots[top_idx]),
            weights[top_idx],
        )

    def _rows(
        self, source_idx: np.ndarray, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "lang": pa.repeat(self.lang, len(items)),
                "source": self.sources.take(source_idx),
                "part": pa.repeat(part, len(items)),
                "item": items,
                "value": values,
            }
        )
