"""Train a causal self-attention language model on a full corpus and use it to score texts.

Texts are encoded once, and both training and scoring read the token ids. Unigram counts determine
the hierarchical softmax tree; everything about token order is learned by gradient descent.

Training runs for one epoch. The corpus is hash-partitioned into shards of a few million tokens, and
the shards are grouped into rounds, each four times the size of the previous one. All shards in a
round start from the same weights. Each weight's update is then averaged over only the shards that
changed it, so rare tokens are learned as fast in a large round as in a small one. Sharding depends
only on the rows, so the model is independent of cluster size.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from lapsewise.llm.attention import Architecture, Attention
from lapsewise.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    segment_sums,
    iter_slices,
    count_unique_values,
)
from lapsewise.llm.frames import apply_text_udf, apply_batch_udf
from lapsewise.llm.shipping import ship_package
from lapsewise.llm.subwords import Subwords
from lapsewise.llm.tree_softmax import IdTree
from lapsewise.operators.joins import detect_hot_keys

TOKENS_PER_SHARD = 2_000_000
ROUND_GROWTH_FACTOR = 4

# Shard updates use fixed point so that sums are independent of aggregation order.
_WEIGHT_UNIT = 2.0**-20
_SQUARE_UNIT = 2.0**-4
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_UPDATE_DTYPE = np.dtype(
    [("place", "i4"), ("n_shares", "i4"), ("step", "i8"), ("squares", "i8")]
)
_UPDATES_SCHEMA = "part long, lessons binary, n_tokens long"
_WEIGHTS_PER_PARTITION = 1 << 12


@dataclass(frozen=True)
class LanguageModel:
    """Attention layer state after training on ``n_tokens`` tokens.

    Its size is bounded by the vocabulary, regardless of corpus size.
    """

    shape: Architecture
    tree: IdTree
    parameters: np.ndarray
    squares: np.ndarray
    n_tokens: int = 0

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture
    ) -> "LanguageModel":
        """Initialize a model from unigram counts. The last id is the end-of-text token."""
        tree = IdTree.of(counts, architecture.n_branches)
        parameters = Attention(architecture, tree).parameters
        return cls(architecture, tree, parameters, np.zeros_like(parameters))

    @property
    def end_id(self) -> int:
        return self.tree.padding - 1

    def windows(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        return self.shape.windows(
            *flatten_binary_array(texts, _get_id_dtype(self.end_id)), self.tree.padding
        )

    def scores(self, texts: pa.BinaryArray) -> pa.Array:
        windows, offsets = self.windows(texts)
        log_probs = Attention(self.shape, self.tree, self.parameters).log_probabilities(
            windows
        )
        return pa.array(
            segment_sums(log_probs.ravel(), offsets * self.shape.stride) / math.log(10)
        )

    def report_on(self, texts: pa.BinaryArray) -> pa.Table:
        """Train on one shard and return its updates, one row per changed weight partition."""
        layer = Attention(self.shape, self.tree, self.parameters.copy())
        squares, n_tokens = self.squares.copy(), 0
        for chunk in iter_slices(texts):
            windows, _ = self.windows(chunk)
            windows = windows.take(
                np.random.default_rng(0).permutation(len(windows)), axis=0
            )
            layer.learn(windows, squares)
            n_tokens += np.count_nonzero(
                windows[:, -self.shape.stride :] != self.tree.padding
            )
        changed_indices = np.flatnonzero(layer.parameters != self.parameters)
        updates = np.ones(len(changed_indices), _UPDATE_DTYPE)
        updates["place"] = changed_indices
        updates["step"] = np.rint(
            (layer.parameters - self.parameters)[changed_indices] / _WEIGHT_UNIT
        )
        updates["squares"] = np.rint(
            (squares - self.squares)[changed_indices] / _SQUARE_UNIT
        )
        partition_ids, sizes = count_unique_values(
            changed_indices // _WEIGHTS_PER_PARTITION
        )
        # Append a final row that holds the token count and no updates.
        return pa.table(
            {
                "part": np.append(partition_ids, 0),
                "lessons": to_binary_array(
                    updates, lengths_to_offsets(np.append(sizes, 0))
                ),
                "n_tokens": np.append(np.zeros_like(partition_ids), n_tokens),
            }
        )

    def taught(self, summed_updates: pa.Table) -> "LanguageModel":
        """Return a new model with one round's shard updates averaged and applied."""
        updates, _ = flatten_binary_array(
            summed_updates["lessons"].combine_chunks(), _UPDATE_DTYPE
        )
        parameters = self.parameters.copy()
        squares = self.squares.copy()
        parameters[updates["place"]] += (
            updates["step"] * _WEIGHT_UNIT / updates["n_shares"]
        )
        squares[updates["place"]] += (
            updates["squares"] * _SQUARE_UNIT / updates["n_shares"]
        )
        n_tokens = self.n_tokens + sum(summed_updates["n_tokens"].to_pylist())
        return replace(self, parameters=parameters, squares=squares, n_tokens=n_tokens)


def subword_ids(subwords: Subwords, text: Column | str = "text") -> Column:
    """Encode a text as packed token ids plus the end-of-text token. Store the result as ``ids``.

    ASCII letters are lowercased and ASCII whitespace is normalized to spaces. A null or empty text
    encodes to just the end-of-text token, and long texts are not truncated.
    """
    end_id = subwords.n_ids

    def encode(texts: pa.StringArray) -> pa.Array:
        text_bytes, byte_offsets = flatten_binary_array(texts)
        normalized = np.frombuffer(
            text_bytes.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        ids, offsets = subwords.encode(
            to_binary_array(normalized, byte_offsets).view(pa.string()), end_id
        )
        return to_binary_array(ids.astype(_get_id_dtype(end_id)), offsets)

    return apply_text_udf(encode, "binary", text)


def train_language_model(
    encoded: DataFrame,
    subwords: Subwords,
    architecture: Architecture = Architecture(),
    share_tokens: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train on every token of rows with ``doc_id`` and ``ids``. Each round rescans the input.

    Null ``ids`` are treated as an empty text, and duplicate rows are counted each time. Empty input
    gives a uniform distribution over token ids. A hot ``doc_id`` with thousands of rows is salted
    with the input partition id when sharding. Other columns are ignored.
    """
    ship_package()
    encoded = encoded.select("doc_id", _coalesce_ids(subwords.n_ids).alias("ids"))
    counts = _count_token_ids(encoded, subwords.n_ids)
    n_shards = math.ceil(counts.sum() / share_tokens)
    key_cols = [col("doc_id"), col("ids")]
    if (is_hot_key := detect_hot_keys(encoded, ["doc_id"])) is not None:
        key_cols.append(when(is_hot_key, spark_partition_id()))
    sharded = encoded.select("ids", xxhash64(*key_cols).alias("key"))
    sharded = sharded.withColumn("share", pmod("key", lit(n_shards)))

    model = LanguageModel.untrained(counts, architecture)
    for shard_ids in schedule_rounds(n_shards):
        model = _train_round(model, sharded, shard_ids)
    return model


def schedule_rounds(n_shards: int) -> Iterator[range]:
    """Yield the range of shard ids to train in parallel in each round."""
    start, size = 0, 1
    while start < n_shards:
        yield range(start, min(start + size, n_shards))
        start = start + size
        size = size * ROUND_GROWTH_FACTOR


def score_by_language_model(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``ids`` with ``score``, the log10 probability of the subwords and end-of-text token.

    Each token is scored once, given the preceding tokens in its window. No shuffle is required.

    Null ``ids`` are treated as an empty text. Duplicate rows are retained and get identical scores,
    and empty input gives empty output. Other columns are preserved, except that an existing
    ``score`` column is overwritten.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    score = apply_batch_udf(
        lambda texts: broadcast_model.value.scores(texts),
        "double",
        _coalesce_ids(model.end_id),
    )
    return encoded.withColumn("score", score).drop("ids")


def _get_id_dtype(end_id: int) -> str:
    return "<u2" if end_id < 1 << 16 else "<u4"


def _coalesce_ids(end_id: int) -> Column:
    return coalesce("ids", lit(np.array([end_id], _get_id_dtype(end_id)).tobytes()))


def _count_token_ids(encoded: DataFrame, end_id: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_binary_array(chunk, _get_id_dtype(end_id))[0],
                    minlength=end_id + 1,
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    token_counts = (
        encoded.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ids, frequencies = (column.to_numpy() for column in token_counts.toArrow().columns)
    return np.bincount(ids, frequencies, end_id + 1)


def _train_round(
    model: LanguageModel, sharded: DataFrame, shard_ids: range
) -> LanguageModel:
    broadcast_model = sharded.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        return broadcast_model.value.report_on(
            shard.sort_by("key")["ids"].combine_chunks()
        )

    round_df = sharded.where(col("share").between(shard_ids[0], shard_ids[-1]))
    round_df = round_df.withColumn("share", (col("share") - shard_ids[0]).cast("int"))
    # Shards are cheap to shuffle but slow to train on, so give each its own task.
    round_df = round_df.repartitionById(len(shard_ids), "share")
    shard_updates = round_df.groupBy("share").applyInArrow(train_shard, _UPDATES_SCHEMA)
    summed_updates = (
        shard_updates.groupBy("part")
        .applyInArrow(_aggregate_updates, _UPDATES_SCHEMA)
        .toArrow()
    )
    broadcast_model.unpersist()
    return model.taught(summed_updates)


def _aggregate_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum all shard updates for one weight partition into a single row."""
    sums = np.zeros(_WEIGHTS_PER_PARTITION, _UPDATE_DTYPE)
    n_tokens = 0
    for batch in batches:
        updates, _ = flatten_binary_array(batch["lessons"], _UPDATE_DTYPE)
        local_indices = updates["place"] % _WEIGHTS_PER_PARTITION
        sums["place"][local_indices] = updates["place"]
        for name in ("n_shares", "step", "squares"):
            np.add.at(sums[name], local_indices, updates[name])
        partition_id = batch["part"][:1]
        n_tokens = n_tokens + sum(batch["n_tokens"].to_pylist())
    sums = sums[sums["n_shares"] > 0]
    updates = to_binary_array(sums, np.array([0, len(sums)]))
    yield pa.record_batch(
        {"part": partition_id, "lessons": updates, "n_tokens": [n_tokens]}
    )
