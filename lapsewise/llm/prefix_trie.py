"""Build a trie of conversation prefixes to find shared turns and the bytes saved by deduplication.

The trie is built by van Emde Boas recursion. A *path* is a sequence of consecutive turns that
descends from a given node. Paths of up to a given height are split at half that height. The prefix
before the split is hashed to a node id, which becomes the root of the lower half. The upper trie
and the subtrees below it are then forests of half the height, and are built together in a single
recursive call. As the recursion unwinds, each lower subtree's totals are propagated to the path
above its split point.

The number of steps is therefore logarithmic in the length of the longest conversation. Paths are
deduplicated before they are split, and paths too short to split are not shuffled. Only turn
digests (SHA-256 truncated to 128 bits) are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    least,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from lapsewise.llm.frames import with_rank
from lapsewise.operators.columns import require_columns
from lapsewise.operators.joins import skew_join
from lapsewise.sources.observed import observe_write
from lapsewise.sources.scratch import (
    MAX_BROADCAST_KEYS,
    materialize,
    copy_if_broadcastable,
)

# Maximum number of turns per row. Above this height, each symbol represents a whole chunk.
TURNS_PER_CHUNK = 1 << 16

# A turn's symbol is its digest, followed by the byte length of its text.
_NODE_ID_BYTES = 16
_SYMBOL_BYTES = _NODE_ID_BYTES + 4
_ROOT_ID = bytes(_NODE_ID_BYTES)

# A path has ``length`` turns and descends from node ``root`` at ``depth``. ``tip`` is the id of its
# last node if it spans the full height. Each path also carries a ``conv_id`` that contains it.
_PATH_COLUMNS = ["root", "depth", "length", "symbols", "tip"]
_NODE_COLUMNS = ["parent", "depth", "conv_id", "n_convs", "n_ends"]
_TOTAL_COLUMNS = ["n_leaves", "saved_bytes"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes.

    ``nodes`` has one row per distinct prefix, including the empty prefix:

    - ``node``, ``parent``: the ids of this prefix and of the prefix one turn shorter
    - ``depth``: the number of turns; the prefix is the first ``depth`` turns of ``conv_id``
    - ``conv_id``, ``parent_conv_id``: the minimum conversation id for this node and for its parent
    - ``n_convs``, ``n_ends``: the number of conversations with this prefix, and how many end here
    - ``n_children``, ``n_leaves``: the number of direct children, and of leaves in the subtree
    - ``saved_bytes``: the bytes of UTF-8 text saved in the subtree by storing each node once

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    piece_turns: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build the prefix trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by role and text, treating nulls as empty strings. They are ordered by
    ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as separate
    turns. Long texts and conversations are never truncated. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored. ``conversations`` may list additional ids, which have
    no turns and end at the root. If there are no conversations, the trie has no nodes, not even a
    root.
    """
    if piece_turns < 2 or piece_turns.bit_count() != 1:
        raise ValueError("the turns of a piece must be a power of two, at least 2")
    splitter = _Cutter(_encode_turns(turns), piece_turns)
    full_paths = splitter.conversations.withColumns(
        {"n_convs": lit(1), "n_ends": lit(1)}
    )
    forest = _build_forest(full_paths, splitter.height, splitter)

    ends = splitter.last_nodes(full_paths)
    all_convs = full_paths.select("conv_id", lit(0).alias("n_ends"))
    if conversations is not None:
        empty_convs = (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(full_paths, "conv_id", "anti")
        )
        empty_convs = materialize(empty_convs)
        ends = ends.union(empty_convs.withColumn("node", lit(_ROOT_ID)))
        all_convs = all_convs.union(empty_convs.withColumn("n_ends", lit(1)))
    root = all_convs.groupBy(
        lit(_ROOT_ID).alias("node"), lit(0).cast("long").alias("depth")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.sum("n_ends").alias("n_ends"),
        F.min("n_ends").alias("n_leaves"),
    )

    parts = [
        root,
        forest.nodes,
        forest.nodes.selectExpr("parent AS node", "1 AS n_children"),
        forest.trees.selectExpr("root AS node", *_TOTAL_COLUMNS),
        splitter.along_paths(forest.grafts),
    ]
    return PrefixTrie(_assemble_nodes(parts), ends)


@dataclass(frozen=True)
class _Forest:
    """Intermediate result of the recursive trie construction.

    ``nodes`` holds each node's own contribution to the totals, and ``trees`` the totals below each
    root. ``grafts`` maps each height to paths whose totals must still be added to all their nodes.
    """

    nodes: DataFrame
    trees: DataFrame
    grafts: dict[int, DataFrame]


def _build_forest(paths: DataFrame, height: int, splitter: "_Cutter") -> _Forest:
    """Build one trie per root from paths of at most ``height`` turns."""
    if height == 1:
        text_bytes = conv(
            F.hex(substring("symbols", _NODE_ID_BYTES + 1, 4)), 16, 10
        ).cast("long")
        nodes = _merge_duplicate_paths(paths).select(
            col("tip").alias("node"),
            col("root").alias("parent"),
            (col("depth") + 1).alias("depth"),
            "conv_id",
            "n_convs",
            "n_ends",
            expr("bigint(n_ends = n_convs) AS n_leaves"),
            ((col("n_convs") - 1) * text_bytes).alias("saved_bytes"),
        )
        trees = nodes.selectExpr(
            "parent AS root", "depth - 1 AS depth", *_TOTAL_COLUMNS
        )
        return _Forest(nodes, trees, {})

    half = height // 2
    paths = splitter.spelt_out(paths, height)
    long_paths = _merge_duplicate_paths(paths.where(f"length >= {half}"))
    short_paths = paths.where(f"length < {half}")
    halves = splitter.halves(long_paths, height)
    forest = _build_forest(
        halves.drop("is_cut").unionByName(short_paths), half, splitter
    )

    subtree_totals = forest.trees.where(f"depth % {height} = {half}").groupBy(
        col("root").alias("tip")
    )
    subtree_totals = subtree_totals.agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    upper_paths = (
        halves.where("is_cut")
        .groupBy(*_PATH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    path_totals = materialize(upper_paths.join(subtree_totals, "tip"))
    upper_trees = forest.trees.where(f"depth % {height} = 0")
    trees = upper_trees.unionByName(path_totals.select(*upper_trees.columns))
    return _Forest(forest.nodes, trees, forest.grafts | {half: path_totals})


def _merge_duplicate_paths(paths: DataFrame) -> DataFrame:
    """Deduplicate paths and sum their counts.

    Sorting by length lets later steps skip the paths they do not split.
    """
    merged = paths.groupBy(*_PATH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_ends").alias("n_ends"),
    )
    return materialize(merged.sortWithinPartitions("length"))


def _assemble_nodes(parts: list[DataFrame]) -> DataFrame:
    """Aggregate the partial results by ``node`` and join in the parent's ``conv_id``."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    sum_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_children", *_TOTAL_COLUMNS)
    ]
    attribute_aggs = [F.max(name).alias(name) for name in _NODE_COLUMNS]
    nodes = materialize(combined.groupBy("node").agg(*attribute_aggs, *sum_aggs))
    parents = nodes.where("n_children > 0")
    parents = parents.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return skew_join(nodes, parents, ["parent"], "left").select(
        *nodes.columns, "parent_conv_id"
    )


class _Cutter:
    """Represents each conversation as a path from the root, and splits paths in half.

    ``height`` is a power of two greater than the longest conversation's length. If it exceeds the
    chunk size, the upper levels operate on digests of whole chunks, so that no row has to hold all
    the turns of a long conversation.
    """

    def __init__(self, symbols: DataFrame, piece_turns: int):
        chunk_depth = expr(f"place - 1 - (place - 1) % {piece_turns} AS depth")
        chunks = symbols.groupBy("conv_id", chunk_depth).agg(
            count("*").alias("length"),
            _concat_symbols("symbol", by="place").alias("symbols"),
        )
        chunks = chunks.sortWithinPartitions("length")
        max_length = expr("max(depth + length)")
        self._pieces, metrics = observe_write(chunks, materialize, longest=max_length)
        self._piece_turns = piece_turns
        self.height = 1 << (metrics["longest"] or 1).bit_length()

        full_paths = self._pieces
        if self.height > piece_turns:
            digests = full_paths.withColumn(
                "symbol", _digest(col("symbols"), _SYMBOL_BYTES)
            )
            full_paths = digests.groupBy("conv_id").agg(
                F.min("depth").alias("depth"),
                F.sum("length").alias("length"),
                _concat_symbols("symbol", by="depth").alias("symbols"),
            )
            full_paths = materialize(full_paths.sortWithinPartitions("length"))
        null_id = lit(None).cast("binary")
        self.conversations = full_paths.withColumns(
            {"root": lit(_ROOT_ID), "tip": null_id}
        )

    def spelt_out(self, paths: DataFrame, height: int) -> DataFrame:
        """Expand each path's chunk digest into turn symbols once ``height`` is the chunk size."""
        if not height == self._piece_turns < self.height:
            return paths
        turns = self._pieces.select("conv_id", "depth", "symbols")
        return materialize(paths.drop("symbols").join(turns, ["conv_id", "depth"]))

    def halves(self, paths: DataFrame, height: int) -> DataFrame:
        """Split each path into an upper half and, if it is long enough, a lower half.

        Both halves inherit the other columns, except that ``n_ends`` counts only toward the half
        containing the last turn. ``is_cut`` flags upper halves that have a lower half.
        """
        half = height // 2
        length = col("length")
        is_lower = col("is_lower")
        n_bytes = _SYMBOL_BYTES * (half // self._piece_turns or half)
        upper_symbols = substring("symbols", 1, n_bytes)
        split_node_id = when(
            length >= half, _digest(concat("root", upper_symbols), _NODE_ID_BYTES)
        )
        is_lower_flags = expr(
            f"explode(IF(length > {half}, array(false, true), array(false)))"
        )
        is_cut = ~is_lower & (length > half)
        lower_upper_exprs = {
            "root": (col("cut"), col("root")),
            "depth": (col("depth") + half, col("depth")),
            "length": (length - half, least(length, lit(half))),
            "symbols": (substring("symbols", n_bytes + 1, n_bytes), upper_symbols),
            "tip": (col("tip"), col("cut")),
        }
        updates = {
            name: when(is_lower, a).otherwise(b)
            for name, (a, b) in lower_upper_exprs.items()
        }
        if "n_ends" in paths.columns:
            updates["n_ends"] = when(is_cut, 0).otherwise(col("n_ends"))
        exploded = paths.withColumn("cut", split_node_id).withColumn(
            "is_lower", is_lower_flags
        )
        return exploded.withColumns(updates | {"is_cut": is_cut}).drop(
            "cut", "is_lower"
        )

    def last_nodes(self, paths: DataFrame) -> DataFrame:
        """Find each conversation's terminal ``node`` by repeatedly keeping the half it lies in."""
        for height in self._heights:
            paths = self.halves(self.spelt_out(paths, height), height).where(
                "NOT is_cut"
            )
        return paths.selectExpr("conv_id", "tip AS node")

    def along_paths(self, totals_by_height: dict[int, DataFrame]) -> DataFrame:
        """Propagate each path's totals to every ``node`` on that path.

        Repeating the splits used to build the trie reproduces the same node ids.
        """
        max_height, *remaining_heights = self._heights
        paths = totals_by_height[max_height // 2]
        for height in remaining_heights:
            halves = self.halves(self.spelt_out(paths, height), height)
            paths = halves.drop("is_cut").unionByName(totals_by_height[height // 2])
        return paths.selectExpr("tip AS node", *_TOTAL_COLUMNS)

    @property
    def _heights(self) -> list[int]:
        return [1 << power for power in range(self.height.bit_length() - 1, 0, -1)]


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``symbol`` and its 1-based position (``place``) in the conversation.

    Text is shuffled only when it is needed as a tiebreaker, or when there are too many tied keys
    to broadcast.
    """
    require_columns(
        turns, ["conv_id", "turn", "role", "text"], source="the table of turns"
    )
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    content = concat_ws(":", octet_length(role), role, text)
    encoded_length = unhex(lpad(F.hex(octet_length(text)), 8, "0"))
    symbol = concat(_digest(content, _NODE_ID_BYTES), encoded_length).alias("symbol")
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, text, symbol
    )

    turns = turns.withColumn("slot", xxhash64("conv_id", "turn"))
    ties = turns.groupBy("slot").agg(expr("count(*) > 1 AS is_tied")).where("is_tied")
    tie_break = struct("role", "text")
    if (
        broadcastable_ties := copy_if_broadcastable(ties, MAX_BROADCAST_KEYS)
    ) is not None:
        turns = turns.join(broadcast(broadcastable_ties), "slot", "left")
        tie_break = when(col("is_tied"), tie_break)
    projected = materialize(
        turns.select("conv_id", "turn", "symbol", tie_break.alias("tie_break"))
    )
    return with_rank(projected, "place", ["conv_id"], ["turn"], ["tie_break"])


def _digest(content: Column, n_bytes: int) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * n_bytes))


def _concat_symbols(symbol_col: str, by: str) -> Column:
    """Return an aggregate expression that concatenates symbols, sorted by the ``by`` column."""
    ordered = sort_array(collect_list(struct(by, F.hex(symbol_col).alias("digits"))))
    return unhex(array_join(ordered["digits"], ""))
