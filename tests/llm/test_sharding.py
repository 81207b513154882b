import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, octet_length
from xxhash import xxh64_digest

from lapsewise.errors import InputError
from lapsewise.llm.sharding import SlotMap, assign_shards, balance_slots, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import rows_of


def assert_contiguous_positions(assigned_df) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in rows_of(assigned_df, "shard", "position"):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@given(
    st.lists(st.integers(0, 1000), min_size=12), st.integers(1, 12), st.integers(1, 12)
)
@settings(deadline=None)
def test_shard_sizes_differ_by_at_most_largest_slot(slot_bytes, n_before, n_after):
    slot_to_shard = balance_slots(
        slot_bytes, n_after, balance_slots(slot_bytes[::-1], n_before), 0
    )
    shard_sizes = np.bincount(slot_to_shard, slot_bytes, n_after)
    assert len(shard_sizes) == n_after and np.ptp(shard_sizes) <= max(slot_bytes)


def test_adding_shard_rebalances_by_moving_slots_only_to_new_shard():
    slot_bytes = np.array(random.Random(0).choices(range(1, 1000), k=8192))
    before = balance_slots(slot_bytes.tolist(), 40)
    after = np.array(balance_slots(slot_bytes.tolist(), 41, before))
    assert set(after[after != before]) == {40}
    shard_sizes = np.bincount(after, slot_bytes)
    assert np.ptp(shard_sizes) <= 0.01 * shard_sizes.mean()


def test_slot_map_is_versioned_and_updated_only_when_needed(spark, tmp_path, capsys):
    records_df = spark.range(5000).selectExpr("id AS doc_id", "100 + id % 700 AS size")

    def assign(n_shards, df=records_df, key=("doc_id",)):
        return assign_shards(df, col("size"), key, n_shards, tmp_path, n_slots=1024)

    initial_df = assign(8)
    assert rows_of(assign(8, records_df.repartition(3))) == rows_of(initial_df)
    resharded_df = assign(9)
    for assigned_df, version in ((initial_df, 1), (resharded_df, 2)):
        assert_contiguous_positions(assigned_df)
        shard_sizes = rows_of(assigned_df.groupBy("map_version", "shard").sum("size"))
        assert [row[:2] for row in shard_sizes] == [
            (version, shard) for shard in range(7 + version)
        ]
        assert max(row[2] for row in shard_sizes) <= 1.02 * min(
            row[2] for row in shard_sizes
        )

    moved_slots = SlotMap.read(spark, tmp_path).moved_slots(
        SlotMap.read(spark, tmp_path, version=1)
    )
    changed_df = (
        resharded_df.join(initial_df, ["doc_id", "shard"], "anti")
        .select("virtual_slot")
        .distinct()
    )
    assert [slot for (slot,) in rows_of(changed_df)] == moved_slots and len(
        moved_slots
    ) < 1024 / 8
    with pytest.raises(InputError, match="1024 slots by"):
        assign(9, key=["size"])

    resharded_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


def test_initial_assignment_matches_greedy_reference(spark, tmp_path):
    records_df = spark.range(3000).selectExpr(
        "id AS doc_id", "1 + id * id % 997 AS size"
    )
    assigned_df = assign_shards(
        records_df, col("size"), ["doc_id"], 5, tmp_path, n_slots=256
    )

    rows_by_slot = defaultdict(list)
    for doc_id, size in rows_of(records_df):
        # Spark hashes a long with seed 42 and interprets the result as signed.
        key_hash = int.from_bytes(
            xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
        )
        rows_by_slot[key_hash % 256].append((key_hash % 256, key_hash, doc_id, size))

    def total_bytes(rows):
        return sum(size for *_, size in rows)

    shards = [[] for _ in range(5)]
    for slot in sorted(
        rows_by_slot, key=lambda slot: (-total_bytes(rows_by_slot[slot]), slot)
    ):
        min(shards, key=total_bytes).extend(rows_by_slot[slot])
    assert rows_of(assigned_df, "shard", "position", "virtual_slot", "doc_id") == [
        (shard, position, slot, doc_id)
        for shard, rows in enumerate(shards)
        for position, (slot, _, doc_id, _) in enumerate(sorted(rows))
    ]


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    assigned_df = assign_shards(docs_df, octet_length("text"), ["doc_id"], 40, tmp_path)
    assert rows_of(assigned_df, "doc_id", "text") == rows_of(docs_df, "doc_id", "text")
    assert_contiguous_positions(assigned_df)
    assert_extra_columns_preserved(assigned_df, "shard", "position")

    write_shards(assigned_df, tmp_path / "shards")
    shards = [
        pq.read_table(shard_dir) for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, shards)) == len(make_edge_case_rows())
    assert all(
        shard["position"].to_pylist() == list(range(len(shard))) for shard in shards
    )


def test_empty_input_produces_round_robin_slot_map(spark, tmp_path):
    assigned_df = assign_shards(
        make_docs_df(spark, []), length("text"), ["doc_id"], 4, tmp_path, 8
    )
    assert rows_of(assigned_df) == []
    assert SlotMap.read(spark, tmp_path).shard_of == [0, 1, 2, 3] * 2
    write_shards(assigned_df, tmp_path / "shards")
    assert (tmp_path / "shards").is_dir() and not list(
        (tmp_path / "shards").glob("shard=*")
    )
