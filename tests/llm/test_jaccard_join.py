import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from lapsewise.llm import jaccard_join, shingles
from lapsewise.llm.components import EDGE_SCHEMA, connected_components
from lapsewise.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from lapsewise.llm.shingles import Route, shared_shingles
from lapsewise.llm.signature_tree import merge_similar_groups, similar_set_pairs
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    split_lowercase_words,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import rows_of


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold: Fraction
) -> list[tuple[int, int, float]]:
    return [
        (i, j, overlap / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left | right)) >= threshold
    ]


def brute_force_cluster_roots(
    sets: list[set], threshold: Fraction, groups: list[int]
) -> list[int]:
    for i, j, _ in brute_force_similar_pairs(sets, threshold):
        low, high = sorted([groups[i], groups[j]])
        groups = [low if group == high else group for group in groups]
    return groups


def brute_force_duplicate_groups(
    rows: list[tuple], threshold: float = 0.75, width: int = 5
) -> list[tuple]:
    sets = [shingles_of(text, width) for _, text in rows]
    roots = brute_force_cluster_roots(
        sets, Fraction(str(threshold)), list(range(len(rows)))
    )
    id_root_pairs = [
        (row[0], root) for row, root in zip(rows, roots) if row[0] is not None
    ]
    min_id_by_root = {
        root: doc_id for doc_id, root in sorted(id_root_pairs, reverse=True)
    }
    result = [
        (row[0], len(shingle_set), min_id_by_root.get(root))
        for row, shingle_set, root in zip(rows, sets, roots)
    ]
    return sorted(result, key=lambda row: [(value is None, value) for value in row])


def make_word_sequence(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def make_near_duplicate_docs(n_docs: int) -> list[tuple[int, str]]:
    """Generate texts by randomly editing earlier ones, giving similarities near the threshold."""
    rng = random.Random(0)
    texts = [
        make_word_sequence(prefix, 0, n).split()
        for prefix, n in (("a", 30), ("b", 60), ("c", 90))
    ]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 3)] = [f"w{rng.randrange(8)}"]
        texts.append(words)
    return list(zip(rng.sample(range(10 * n_docs), n_docs), map(" ".join, texts)))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(0, 30)),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.sampled_from([0, 8]),
)
@settings(max_examples=300, deadline=None)
def test_signature_tree_matches_brute_force(members, threshold, bits_per_token):
    sets, groups = map(list, zip(*members))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lapsewise.llm.signature_tree.BITS_PER_TOKEN", bits_per_token)
        tokens = [np.array(list(token_set)) for token_set in sets]
        merged = merge_similar_groups(tokens, list(map(len, sets)), groups, threshold)
        pairs = similar_set_pairs(
            tokens, list(map(len, sets)), range(len(sets)), threshold
        )
    assert sorted(pairs) == brute_force_similar_pairs(sets, threshold)
    assert [merged.get(group, group) for group in groups] == brute_force_cluster_roots(
        sets, threshold, groups
    )


@pytest.mark.parametrize(("size", "n_merged"), [(105, 499), (130, 0)])
def test_signature_tree_prunes_comparisons_for_near_duplicates_and_near_misses(
    monkeypatch, size, n_merged
):
    calls, original_intersect = [], np.intersect1d
    monkeypatch.setattr(
        np, "intersect1d", lambda *sets: calls.append(1) or original_intersect(*sets)
    )
    merged = merge_similar_groups(
        [np.arange(100)] * 500, [size] * 500, range(500), Fraction(3, 4)
    )
    assert len(merged) == len(calls) == n_merged


def test_grouping_and_deduplication_handle_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *[
            (201, make_word_sequence("p", 0, 7)),
            (202, make_word_sequence("p", 0, 8)),
            (203, make_word_sequence("p", 0, 10)),
        ],
        *[
            (301, "ONE"),
            (302, "É"),
            (303, "é"),
            (304, "Same\ttext\ntwice "),
            (305, "text same"),
        ],
        *[
            (400 + step, make_word_sequence("c", 3 * step, 3 * step + 40))
            for step in range(20)
        ],
        *[(501, "la " * 5), (502, "la " * 500), (503, "la " * 4)],
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    actual = rows_of(similar_groups(docs))
    assert actual == brute_force_duplicate_groups(rows)
    assert {
        (202, 4, 201),
        (203, 6, 203),
        (303, 1, 303),
        (419, 36, 400),
        (502, 1, 501),
    } < set(actual)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(deduplicated_df)
    component_ids = {component for *_, component in actual}
    deduplicated_rows = rows_of(deduplicated_df, "doc_id", "text")
    assert sorted(deduplicated_rows, key=str) == sorted(
        {r for r in rows if r[0] in component_ids}, key=str
    )


@pytest.mark.parametrize(
    ("threshold", "width", "sets_per_block", "has_head_start"),
    [(0.75, 5, 8, True), (0.75, 5, 8, False), (0.9, 2, 1024, False)],
)
def test_similar_groups_finds_all_edges_across_blocks(
    spark, monkeypatch, threshold, width, sets_per_block, has_head_start
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 9000)
    if not has_head_start:
        empty_edges = make_docs_df(spark, [], EDGE_SCHEMA)
        monkeypatch.setattr(
            jaccard_join._TreeJoin, "likely_links", lambda *_: empty_edges
        )
    rows = make_near_duplicate_docs(250)
    expected = brute_force_duplicate_groups(rows, threshold, width)
    assert 20 < len({component for *_, component in expected}) < 200
    actual = similar_groups(make_docs_df(spark, rows), threshold, width, sets_per_block)
    assert rows_of(actual) == expected


def test_shared_shingles_are_independent_of_hop_count(spark, monkeypatch):
    docs = make_docs_df(spark, [*make_near_duplicate_docs(250), *make_edge_case_rows()])
    single_hop_rows = rows_of(shared_shingles(docs, 5, 20))
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 3)
    assert Route.between(20) == Route(n_hops=3, fan_out=3)
    assert rows_of(shared_shingles(docs, 5, 20)) == single_hop_rows and any(
        row[-1] for row in single_hop_rows
    )


@pytest.mark.parametrize("n_blocks", [1, 200, 8192, 8193, 250_000, 25_000_000, 10**8])
def test_task_fan_out_stays_bounded_as_block_count_grows(n_blocks):
    route = Route.between(n_blocks)
    rng = np.random.default_rng(0)
    sender = n_blocks - 1
    low, high = 0, 2**64 - 1
    for hop in range(1, route.n_hops + 1):
        hashes = np.sort(rng.integers(low, high, 600_000, np.uint64))
        requests = route.questions(hop, sender, hashes, np.ones(len(hashes)))
        assert len(requests) <= shingles.MAX_FAN_OUT
        sender = requests["receiver"][-1].as_py()
        low = hashes[-len(requests["counts"][-1].as_py())]
        high = hashes[-1]
    assert sender < route.fan_out**route.n_hops < 1.1 * n_blocks


def test_similar_pairs_and_degrees_match_brute_force(spark):
    near_duplicates = [
        (doc_id + 1000, text) for doc_id, text in make_near_duplicate_docs(150)
    ]
    exact_duplicates = [(doc_id + 5000, text) for doc_id, text in near_duplicates[::7]]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        *exact_duplicates,
        (None, near_duplicates[0][1].upper()),
    ]
    actual = similar_pairs(
        with_conflicting_columns(make_docs_df(spark, rows)), sets_per_block=8
    )

    texts = [text or "" for _, text in rows]
    id_text_pairs = [
        (row[0], text) for row, text in zip(rows, texts) if row[0] is not None
    ]
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(id_text_pairs, reverse=True)
    }
    edges = brute_force_similar_pairs(list(map(shingles_of, texts)), Fraction(3, 4))
    degrees = Counter(node for *endpoints, _ in edges for node in endpoints)
    expected_members = [
        (row[0], min_id_by_text.get(texts[i]), degrees[i]) for i, row in enumerate(rows)
    ]
    assert Counter(rows_of(actual.members)) == Counter(expected_members)

    similarity_by_pair = {
        frozenset([texts[i], texts[j]]): similarity for i, j, similarity in edges
    }
    expected_pairs = [
        (
            *sorted(
                map(min_id_by_text.get, text_pair),
                key=lambda doc_id: (doc_id is None, doc_id),
            ),
            similarity,
        )
        for text_pair, similarity in similarity_by_pair.items()
        if len(text_pair) == 2
    ]
    assert len(expected_pairs) > 50 and Counter(rows_of(actual.pairs)) == Counter(
        expected_pairs
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_groups_are_complete_without_partition_skew(spark):
    docs = spark.range(9000, numPartitions=8).selectExpr(
        "id AS doc_id",
        f"""CASE id % 3
            WHEN 0 THEN '{make_word_sequence("a", 0, 30)}'
            WHEN 1 THEN concat('{make_word_sequence("b", 0, 30)} ', id)
            ELSE concat('{make_word_sequence("c", 0, 20)}', repeat(concat(' ', id), 3)) END AS text""",
    )
    groups = similar_groups(docs)
    assert rows_of(groups, "doc_id", "component_id") == [
        (doc_id, doc_id if doc_id % 3 == 2 else doc_id % 3) for doc_id in range(9000)
    ]
    partition_sizes = groups.groupBy(spark_partition_id()).agg(count("component_id"))
    assert max(size for _, size in partition_sizes.collect()) < 1500


def test_variants_similar_only_to_original_are_grouped_without_block_pairs(
    spark, monkeypatch
):
    empty_edges = make_docs_df(spark, [], EDGE_SCHEMA)
    original = make_word_sequence("a", 0, 24)
    monkeypatch.setattr(
        jaccard_join._TreeJoin, "remaining_links", lambda *_: empty_edges
    )
    rows = [
        (n, f"{original} {make_word_sequence(f'v{n}_', 0, 5)}") for n in range(100)
    ] + [(100, original)]
    actual = similar_groups(make_docs_df(spark, rows), sets_per_block=8)
    assert rows_of(actual, "component_id") == [(0,)] * 101


def test_connected_components_converge_across_many_small_partitions(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    paths = nodes[:80], nodes[80:]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    roots = connected_components(
        make_docs_df(spark, edges * 2, EDGE_SCHEMA), links_per_task=30
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert rows_of(roots) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(similar_groups(make_docs_df(spark, []))) == []
    assert list(map(rows_of, similar_pairs(make_docs_df(spark, [])))) == [[], []]
