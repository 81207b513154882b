"""Size-balanced shards that can be rebalanced with little data movement.

A record's key always hashes to the same one of a fixed number of virtual slots. A small versioned
map assigns each slot to a shard. When the data grows or the shard count changes, the map is
updated, and only the records in reassigned slots move.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from lapsewise.errors import InputError
from lapsewise.functions.numbers import complex_literal, quoted
from lapsewise.llm.frames import MaterializedRows
from lapsewise.sources import files

N_SLOTS = 8192
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map ``shard_of``, with slots hashed from ``key`` columns."""

    version: int
    key: list[str]
    n_shards: int
    shard_of: list[int]

    @classmethod
    def read(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Read the given version (default: latest), or return None if ``map_dir`` has no map."""
        names = [
            name
            for name in files.list_names(spark, map_dir)
            if name.startswith("slots-")
        ]
        if not names:
            return None
        name = names[-1] if version is None else cls._file_name(version)
        return cls(**files.read_json(spark, files.join(map_dir, name)))

    def publish(self, spark: SparkSession, map_dir: str) -> None:
        files.publish_json(
            spark, asdict(self), files.join(map_dir, self._file_name(self.version))
        )

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return [slot for slot, (old, new) in pairs if old != new]

    @staticmethod
    def _file_name(version: int) -> str:
        return f"slots-{version:010d}.json"


def assign_shards(
    records: DataFrame,
    size: Column,
    key_cols: Sequence[str],
    n_shards: int,
    map_dir: str,
    n_slots: int = N_SLOTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (gapless from 0 per shard) and ``map_version``.

    The latest map in ``map_dir`` is rebalanced as needed for these records, and published as a new
    version if it changed. Set ``n_slots`` to 100 times the maximum expected number of shards.

    A null size counts as 0, and a null key is hashed like any other. Records with duplicate keys
    are all retained in the same shard, so balance is limited by the largest slot. Empty input gives
    empty output and assigns slots round-robin. Other columns are preserved unless their names
    collide with the new ones.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"the number of shards must be between 1 and {n_slots}")
    spark = records.sparkSession
    slot_map = SlotMap.read(spark, map_dir)
    if slot_map and (slot_map.key, len(slot_map.shard_of)) != (list(key_cols), n_slots):
        raise InputError(
            f"{map_dir} has {len(slot_map.shard_of)} slots by {slot_map.key}"
        )

    key_hash = xxhash64(*map(quoted, key_cols))
    slot = pmod(key_hash, lit(n_slots)).cast("int")
    materialized = MaterializedRows(records.withColumn("virtual_slot", slot))
    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    totals = materialized.table.groupBy("virtual_slot").agg(F.sum(size), count("*"))
    for slot_id, n_bytes, n_rows in totals.collect():
        slot_bytes[slot_id], slot_rows[slot_id] = n_bytes or 0, n_rows

    shard_of = balance_slots(
        slot_bytes, n_shards, slot_map and slot_map.shard_of, tolerance
    )
    if not slot_map or (slot_map.n_shards, slot_map.shard_of) != (n_shards, shard_of):
        slot_map = SlotMap(
            slot_map.version + 1 if slot_map else 1, list(key_cols), n_shards, shard_of
        )
        slot_map.publish(spark, map_dir)

    shard_offsets = [0, *accumulate(_sum_by_shard(slot_rows, shard_of, n_shards))]
    shard = complex_literal(shard_of, "array<int>")[col("virtual_slot")]
    return materialized.numbered(
        [shard, col("virtual_slot"), key_hash], "position"
    ).withColumns(
        {
            "shard": shard,
            "position": col("position")
            - complex_literal(shard_offsets, "array<long>")[shard],
            "map_version": lit(slot_map.version),
        }
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and ordered by ``position``.

    Range partitioning spreads a large shard across many tasks. Rows are written unchanged,
    including nulls and extra columns. Empty input produces a directory with no partitions.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "position")
    sorted_df = sorted_df.sortWithinPartitions("shard", "position")
    sorted_df.write.parquet(str(output_dir), partitionBy="shard")


def balance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None = None,
    tolerance: float = TOLERANCE,
) -> list[int]:
    """Assign each slot to a shard, changing the ``previous`` assignment as little as possible.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move to the
    least-loaded shard until no shard exceeds it by more than ``tolerance`` times the mean load, or
    no move improves the balance.
    """
    shard_of = list(previous or [n_shards] * len(slot_bytes))
    unassigned = [slot for slot, shard in enumerate(shard_of) if shard >= n_shards]
    load_heap = list(
        zip(_sum_by_shard(slot_bytes, shard_of, n_shards), range(n_shards))
    )
    heapify(load_heap)
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        load, shard = load_heap[0]
        heapreplace(load_heap, (load + slot_bytes[slot], shard))
        shard_of[slot] = shard if slot_bytes[slot] else slot % n_shards
    _rebalance_shards(slot_bytes, shard_of, n_shards, tolerance)
    return shard_of


def _rebalance_shards(
    slot_bytes: Sequence[int], shard_of: list[int], n_shards: int, tolerance: float
) -> None:
    """Rebalance ``shard_of`` in place. Each move narrows a load gap, so the loop terminates."""
    loads = _sum_by_shard(slot_bytes, shard_of, n_shards)
    mean_load = sum(loads) / n_shards
    slots_by_shard: list[list[int]] = [[] for _ in loads]
    for slot, shard in enumerate(shard_of):
        slots_by_shard[shard].append(slot)
    while True:
        *sources, target = sorted(range(n_shards), key=lambda shard: -loads[shard])
        for source in sources:
            gap = loads[source] - loads[target]
            movable = [
                slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < gap
            ]
            if movable and gap > tolerance * mean_load:
                break
        else:
            return
        ideal_bytes = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(movable, key=lambda slot: abs(slot_bytes[slot] - ideal_bytes))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].append(slot)
        shard_of[slot] = target
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]


def _sum_by_shard(
    slot_values: Sequence[int], shard_of: Sequence[int], n_shards: int
) -> list[int]:
    totals = [0] * n_shards
    for value, shard in zip(slot_values, shard_of, strict=True):
        if shard < n_shards:
            totals[shard] += value
    return totals
