"""Exact Jaccard self-join on word shingles, returning document groups or document pairs.

Signature trees find every link, meaning a pair of sets that meets the similarity threshold. To keep
each tree small, sets are first partitioned into candidate buckets, called cells:

1. Deduplicate identical texts and filter out texts with too few shared shingles to match anything.
2. Compare sets with the same minimum or maximum shingle. This is cheap and connects most near
   duplicates, regardless of their number, but it may miss links.
3. Apply prefix filtering: two linked sets always have a shingle in common among the rarest few of
   each. For every such shingle whose sets are not all connected yet, compare those sets in one
   cell, so no link is missed.

A cell too large for one task is split into blocks, which step 3 compares pairwise. This is the only
quadratic case: a large number of sets whose similarities mostly fall just below the threshold.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewise.functions.numbers import floor_div
from lapsewise.llm.batches import flatten_list_array
from lapsewise.llm.components import EDGE_SCHEMA, connected_components
from lapsewise.llm.frames import temp_column_name, estimate_partition_count
from lapsewise.llm.shingles import BLOCK_BYTES, shared_shingles, text_digest
from lapsewise.llm.signature_tree import merge_similar_groups, similar_set_pairs
from lapsewise.operators.joins import skew_join
from lapsewise.session import get_shuffle_bucket_count, session_setting
from lapsewise.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SETS_PER_BLOCK = 1024
# Blocks shrink down to this size when full blocks would leave tasks idle. A set is replicated for
# every block it is compared with, so MAX_SHRUNK_BLOCKS limits how far shrinking can split a cell.
MIN_SETS_PER_BLOCK = 32
MAX_SHRUNK_BLOCKS = 32
# A set's weight in its block increases by one for every SHINGLES_PER_SET shingles.
SHINGLES_PER_SET = 1024
# Arrow batches live off-heap, with several copies on both the JVM and Python sides.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PAIR_DTYPE = np.dtype([("node", "i8"), ("partner", "i8"), ("jaccard", "f8")])


class SimilarPairs(NamedTuple):
    """Full result of the similarity join, with exact duplicates collapsed to one representative.

    ``members`` has one row per document: ``doc_id``, ``representative`` (the smallest id with the
    same text) and ``n_links`` (the number of other rows it matches, including exact duplicates).
    ``pairs`` has one row per matching pair of distinct texts: their representatives, ``doc_id`` and
    ``other_id`` in ascending order with nulls last, and their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Each text becomes a set of distinct shingles of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two texts match if their Jaccard similarity is
    at least ``threshold``, and ``component_id`` is the smallest id in the connected component.
    Shingles are compared by 64-bit hash. ``sets_per_block`` limits the work per task and never
    affects the result.

    Null texts and texts without words match nothing, and long texts are not truncated. Matching
    uses only the text, so duplicate rows are all retained in the same group. A group whose ids are
    all null has a null ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    doc_digests, texts = _group_texts(docs, threshold, shingle_words, sets_per_block)
    component = when(col("n_shingles") > 0, col("first.doc_id")).otherwise(
        col("doc_id")
    )
    joined = skew_join(doc_digests, materialize(texts), ["digest"])
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))


def similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sets_per_block: int = SETS_PER_BLOCK,
) -> SimilarPairs:
    """Return every match underlying ``similar_groups``, to review what deduplication would remove.

    Exact duplicates add one row each, but a thousand distinct texts that all match produce half a
    million pairs. Prefer ``similar_groups`` when only the groups are needed.

    Null texts and texts without words match nothing, and long texts are not truncated. Duplicate
    rows are all retained and match each other. A text whose ids are all null has a null
    representative. Other columns are ignored. Empty input gives empty output.
    """
    tree_join = _TreeJoin(threshold, sets_per_block)
    doc_digests, sets = _build_shingle_sets(docs, tree_join, shingle_words)
    duplicate_stats = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), count("*").alias("n_copies")
    )
    texts = materialize(
        sets.select("digest", "node", "n_shingles").join(duplicate_stats, "digest")
    )
    partners = texts.selectExpr(
        "node AS partner", "representative AS other", "n_copies AS n_other"
    )
    links = materialize(
        skew_join(
            materialize(tree_join.all_links(_filter_candidate_sets(sets))),
            texts,
            ["node"],
        )
    )
    links = materialize(skew_join(links.drop("digest"), partners, ["partner"]))
    sorted_ids = array_sort(array("representative", "other"))
    pairs = links.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )

    endpoints = links.select("node", "n_other").union(
        links.select("partner", "n_copies")
    )
    neighbor_counts = endpoints.groupBy("node").agg(F.sum("n_other").alias("n_other"))
    n_links = expr(
        "IF(n_shingles > 0, n_copies - 1 + coalesce(n_other, 0), 0) AS n_links"
    )
    link_counts = texts.join(neighbor_counts, "node", "left").select(
        "digest", "representative", n_links
    )
    members = skew_join(doc_digests, materialize(link_counts), ["digest"])
    return SimilarPairs(members.select("doc_id", "representative", "n_links"), pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``similar_groups``.

    All columns are preserved. Rows without words form their own groups and are retained, but rows
    with the same id and text are always deduplicated to one.
    """
    doc_digests, texts = _group_texts(docs, threshold, shingle_words, SETS_PER_BLOCK)
    blank_docs = (
        doc_digests.where(~col("has_word")).select("doc_id", "digest").distinct()
    )
    representatives = texts.where("n_shingles > 0 AND digest = first.digest")
    key_col = temp_column_name("key")
    retained_keys = (
        representatives.select("first.doc_id", "digest")
        .union(blank_docs)
        .select(struct("*").alias(key_col))
    )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", text_digest().alias("digest"))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(materialize(retained_keys), key_col, "left_semi")
        .drop(key_col)
    )


def _group_texts(
    docs: DataFrame, threshold: float, shingle_words: int, sets_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest, and each digest's set size and group representative."""
    tree_join = _TreeJoin(threshold, sets_per_block)
    doc_digests, sets = _build_shingle_sets(docs, tree_join, shingle_words)
    candidates = _filter_candidate_sets(sets)
    roots = connected_components(tree_join.likely_links(candidates))
    roots = connected_components(
        roots.union(tree_join.remaining_links(_with_group(candidates, roots)))
    )

    min_ids = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    texts = materialize(_with_group(sets.drop("shared"), roots).join(min_ids, "digest"))
    representative = F.min(
        struct(isnull("doc_id").alias("is_null"), "doc_id", "digest")
    )
    representatives = texts.groupBy("group").agg(representative.alias("first"))
    texts = skew_join(texts, materialize(representatives), ["group"])
    return doc_digests, texts.select("digest", "n_shingles", "first")


def _build_shingle_sets(
    docs: DataFrame, tree_join: "_TreeJoin", shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest, and each distinct text's shingle set with a ``node`` id."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    doc_digests = materialize(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            octet_length("text").alias("n_bytes"),
            col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True).alias("has_word"),
        )
    )
    n_blocks = estimate_partition_count(doc_digests, col("n_bytes"), BLOCK_BYTES)
    sets = shared_shingles(docs, shingle_words, n_blocks).withColumns(
        {
            "node": monotonically_increasing_id(),
            "shared": when(
                tree_join.prefix_length(tree_join.threshold) > 0, col("shared")
            ),
        }
    )
    # The shuffle files are twice the corpus size, so clean them up without waiting for GC.
    with (
        session_setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"),
        session_setting(docs.sparkSession, _ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES)),
    ):
        return doc_digests, materialize(sets)


def _filter_candidate_sets(sets: DataFrame) -> DataFrame:
    return sets.where("shared IS NOT NULL").drop("digest")


def _with_group(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots, "node", "left")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def _unpack_block(block: pa.Table) -> tuple[list[np.ndarray], list[int], list[int]]:
    """Return the shared shingles, total size and group of each set in a block."""
    shingles, offsets = flatten_list_array(block["shared"].combine_chunks())
    sizes = block["n_shingles"].to_pylist()
    groups = block["group"].to_pylist()
    return np.split(shingles, offsets[1:-1]), sizes, groups


class _TreeJoin:
    def __init__(self, threshold: float, sets_per_block: int):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets_per_block = sets_per_block
        weight = 1 + floor_div(col("n_shingles"), SHINGLES_PER_SET)
        self._weight = least(weight, lit(max(sets_per_block // 4, 1)))

    @staticmethod
    def prefix_length(overlap_ratio: Fraction) -> Column:
        """Return the prefix filter length over a set's shared shingles.

        Any set containing at least ``overlap_ratio`` of this set has a shingle in that prefix.
        """
        min_overlap = -floor_div(
            -col("n_shingles") * overlap_ratio.numerator, overlap_ratio.denominator
        )
        return (size("shared") - min_overlap + 1).cast("int")

    def likely_links(self, sets: DataFrame) -> DataFrame:
        """Find links among sets with the same minimum or maximum shingle.

        A large group's two cells are split into blocks differently, which connects the blocks. Each
        cell's most typical set is replicated to all its blocks, in case the others match only it.
        """
        cell = explode(array(array_min("shared"), bitwise_not(array_max("shared"))))
        members = materialize(
            sets.select("node", "n_shingles", "commonness", cell.alias("cell"))
        )
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("size"),
            ceil(F.sum(self._weight) / self._block_size(members)).alias("n_blocks"),
            max_by("node", "commonness").alias("centre"),
        )
        members = skew_join(
            members, materialize(cell_stats.where("size > 1")), ["cell"]
        )
        assigned_block = array(pmod(xxhash64("node", "cell"), "n_blocks"))
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        tasks = when(col("node") == col("centre"), all_blocks).otherwise(assigned_block)
        singletons = sets.withColumn("group", col("node"))
        return self._links(singletons, members.withColumn("tasks", tasks))

    def remaining_links(self, sets: DataFrame) -> DataFrame:
        """Find enough links between the current groups to complete the connected components."""
        sets = materialize(sets)
        members = materialize(self._open_cells(sets))
        return self._links(sets, self._tasks(members))

    def all_links(self, sets: DataFrame) -> DataFrame:
        """Return each link once as ``node``, a greater ``partner`` and ``jaccard`` similarity."""
        threshold = self.threshold

        def find_pairs(block: pa.Table) -> pa.Table:
            pairs = np.array(
                similar_set_pairs(*_unpack_block(block), threshold), _PAIR_DTYPE
            )
            return pa.table({name: pairs[name] for name in _PAIR_DTYPE.names})

        singletons = sets.withColumn("group", col("node"))
        blocks = self._blocks(
            singletons, self._tasks(materialize(self._open_cells(singletons)))
        )
        return blocks.applyInArrow(
            find_pairs, "node long, partner long, jaccard double"
        ).distinct()

    def _open_cells(self, sets: DataFrame) -> DataFrame:
        """Assign sets to the cells in which they must be compared.

        At threshold t, the smaller set of a link shares at least 2t / (1 + t) of its shingles, so
        the first common shingle falls in a shorter prefix, flagged by ``leads``. Shingles that
        occur most often in the same group map to one cell, keyed by that group, to avoid shuffling
        a set once per shingle.
        """
        prefix = F.slice("shared", 1, self.prefix_length(self.threshold))
        n_leading = self.prefix_length(2 * self.threshold / (1 + self.threshold))
        postings = (
            sets.withColumn("n_leading", n_leading)
            .select("node", "group", "n_shingles", "n_leading", posexplode(prefix))
            .selectExpr(
                "node",
                "group",
                "n_shingles",
                "pos < n_leading AS leads",
                "col AS shingle",
            )
        )
        group_counts = postings.groupBy("shingle", "group").agg(
            count("*").alias("n"), bool_or("leads").alias("leads")
        )
        shingle_cells = group_counts.groupBy("shingle").agg(
            F.max(struct("n", "group"))["group"].alias("cell"),
            ((count("*") > 1) & bool_or("leads")).alias("is_open"),
        )
        candidates = skew_join(
            postings, materialize(shingle_cells.where("is_open")), ["shingle"]
        )
        return candidates.groupBy("cell", "node", "group", "n_shingles").agg(
            bool_or("leads").alias("leads")
        )

    def _tasks(self, members: DataFrame) -> DataFrame:
        """Add a ``tasks`` column with the ids of the block pairs each member belongs to.

        A cell's blocks are numbered consecutively across three categories: the cell's own group,
        other sets flagged by ``leads``, and the rest. The first category is already connected and
        the last cannot link internally, so neither is compared with itself.
        """
        is_own_group = col("group") == col("cell")
        is_leader = ~is_own_group & col("leads")
        is_rest = ~is_own_group & ~col("leads")
        total_weight = F.sum(self._weight)
        block_size = least(total_weight / MAX_SHRUNK_BLOCKS, lit(self._sets_per_block))
        block_size = greatest(block_size, lit(self._block_size(members)))

        def count_blocks(condition: Column) -> Column:
            return ceil(F.sum(self._weight * condition.cast("int")) / block_size)

        cell_stats = members.groupBy("cell").agg(
            (total_weight <= 2 * block_size).alias("is_small"),
            count_blocks(is_own_group).alias("n_own"),
            count_blocks(is_leader).alias("n_leaders"),
            count_blocks(is_rest).alias("n_rest"),
        )
        leaders_start = col("n_own")
        rest_start = leaders_start + col("n_leaders")
        end = rest_start + col("n_rest")

        def build_task_ids(
            own_range: tuple[Column, Column], partner_range: tuple[Column, Column]
        ) -> Column:
            block = own_range[0] + pmod(xxhash64("node"), own_range[1] - own_range[0])
            return transform(
                sequence(partner_range[0], partner_range[1] - 1),
                lambda partner: least(block, partner) * end + greatest(block, partner),
            )

        start = lit(0).cast("long")
        tasks = (
            when(col("is_small"), array(start))
            .when(
                is_own_group,
                build_task_ids((start, leaders_start), (leaders_start, end)),
            )
            .when(is_leader, build_task_ids((leaders_start, rest_start), (start, end)))
            .otherwise(build_task_ids((rest_start, end), (start, rest_start)))
        )
        return skew_join(members, materialize(cell_stats), ["cell"]).withColumn(
            "tasks", tasks
        )

    def _block_size(self, members: DataFrame) -> int:
        total_weight = members.agg(F.sum(self._weight)).first()[0] or 0
        weight_per_bucket = total_weight // get_shuffle_bucket_count(
            members.sparkSession
        )
        return min(max(weight_per_bucket, MIN_SETS_PER_BLOCK), self._sets_per_block)

    def _links(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        threshold = self.threshold

        def find_edges(block: pa.Table) -> pa.Table:
            merged = merge_similar_groups(*_unpack_block(block), threshold)
            edges = np.array(list(merged.items()), np.int64).reshape(-1, 2)
            return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

        return self._blocks(sets, members).applyInArrow(find_edges, EDGE_SCHEMA)

    @staticmethod
    def _blocks(sets: DataFrame, members: DataFrame) -> GroupedData:
        """Group sets by cell and task, joining shingles last so they are never shuffled by cell alone."""
        assigned_sets = members.select("node", "cell", "tasks").join(sets, "node")
        task = explode("tasks").alias("task")
        blocks = assigned_sets.select("cell", task, "group", "n_shingles", "shared")
        return blocks.groupBy("cell", "task")
