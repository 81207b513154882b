"""Tests for the conversation prefix trie. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from lapsewise.llm import prefix_trie as module
from lapsewise.llm.frames import hash_sorted_values, with_rank
from lapsewise.llm.prefix_trie import prefix_trie
from lapsewise.llm.queries import prefix_trie_report
from tests.llm.corpus import make_docs_df, with_conflicting_columns
from tests.skewed_tables import max_partition_rows
from tests.tables import rows_of, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes".split()
)


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(rows: list, empty_conv_ids: tuple = ()) -> list[tuple]:
    """Return each node's statistics, followed by the IDs of the conversations that end at it."""
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    ids_by_prefix = defaultdict(list)
    turns = [
        (c, (t is not None, t), (role or "", text or "")) for c, t, role, text in rows
    ]
    for conv_id, _, turn in sorted(turn for turn in turns if turn[0] is not None):
        paths[conv_id] += (turn,)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def subtree(prefix):
        return [
            prefix,
            *(node for child in children[prefix] for node in subtree(child)),
        ]

    return sorted(
        (
            min(ids),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree(prefix)),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in subtree(prefix)
                if n
            ),
            sorted(conv_id for conv_id in ids if paths[conv_id] == prefix),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def make_branching_conversations(max_turns: int) -> list[tuple]:
    """Generate conversations that each extend a random prefix of an earlier one by a few turns."""
    rng = random.Random(max_turns)
    paths = [[("user", "again")] * max_turns]
    for _ in range(150):
        path = rng.choice(paths)[: rng.randint(0, max_turns)]
        turns = [("user", "again"), ("bot", "again"), ("user", "héllo 🙂")]
        paths.append(
            (path + rng.choices(turns, k=rng.choice([0, 1, 2, 5, 9])))[:max_turns]
        )
    ids = rng.sample(range(-500, 500), len(paths))
    rows = [
        (c, 3 * n, *turn) for c, path in zip(ids, paths) for n, turn in enumerate(path)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(("longest", "piece_turns"), [(16, 1 << 16), (21, 4)])
def test_trie_matches_reference(spark, longest, piece_turns):
    rows = make_branching_conversations(longest)
    trie = prefix_trie(make_docs_df(spark, rows, TURNS_SCHEMA), piece_turns=piece_turns)
    ids_by_end_node = defaultdict(list)
    for conv_id, node in rows_of(trie.ends):
        ids_by_end_node[node].append(conv_id)
    nodes = rows_of(trie.nodes, *NODE_STAT_COLUMNS, "node", "n_ends")
    assert [
        (*stats, ids_by_end_node[node]) for *stats, node, _ in nodes
    ] == reference_trie(rows)
    assert all(n_ends == len(ids_by_end_node[node]) for *_, node, n_ends in nodes)


@pytest.mark.parametrize("max_listed_ties", [100, 1])
def test_edge_case_turns_have_well_defined_ordering_and_equality(
    spark, monkeypatch, max_listed_ties
):
    monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", max_listed_ties)
    long_text = "é" * 500_000
    rows = [
        (1, None, None, None),
        (1, 0, "a", long_text + "x"),
        (2, 5, "", ""),
        (2, 6, "a", long_text + "x"),
    ]
    rows += [
        (3, 1, "a", long_text + "y"),
        (3, 1, "a", long_text + "x"),
        (3, 1, None, ""),
        (None, 0, "a", ""),
    ]
    rows += [
        (4, 0, "a:b", "c"),
        (10, 0, "a", "b:c"),
        (9, None, "a", "b:c"),
        (9, None, "a", "b:c"),
    ]
    conversations_df = table(spark, "conv_id long", [[1], [20], [20], [-7], [None]])
    report_df = prefix_trie_report(
        with_conflicting_columns(make_docs_df(spark, rows, TURNS_SCHEMA)),
        conversations_df,
    )
    expected = [(*stats, digest(ids)) for *stats, ids in reference_trie(rows, (20, -7))]
    assert rows_of(report_df) == expected


def test_trie_without_turns_has_root_only_if_conversations_exist(spark):
    empty_df = make_docs_df(spark, [], TURNS_SCHEMA)
    assert rows_of(prefix_trie_report(empty_df)) == []
    report_df = prefix_trie_report(empty_df, table(spark, "conv_id long", [[10], [9]]))
    assert rows_of(report_df) == [(9, 0, None, 2, 0, 1, 0, digest([9, 10]))]
    with pytest.raises(ValueError, match="power of two"):
        prefix_trie(empty_df, piece_turns=3)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_group_is_ranked_and_hashed_across_partitions(spark):
    skewed_df = spark.range(-9000, 9000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id % 501) AS name", "id * 7 % 18001 AS value"
    )
    groups = defaultdict(list)
    for name, value in rows_of(skewed_df):
        groups[name].append(value)
    ranked_df = with_rank(skewed_df, "place", ["name"], ["value"])
    assert rows_of(ranked_df) == [
        (n, v, rank) for n in groups for rank, v in enumerate(groups[n], 1)
    ]
    assert max_partition_rows(ranked_df) < 6000
    assert rows_of(hash_sorted_values(skewed_df, "name", "value")) == [
        (n, digest(groups[n])) for n in groups
    ]
