"""A crash-safe, versioned Parquet table that supports appends and upserts.

Each change is written to a new part directory and becomes visible once a small manifest that
references it is published. The cost of an upsert therefore scales with the change rather than the
table, and stored files are never rewritten or deleted. Only one writer at a time is supported.

Each part is sorted by key, so a batch reads only the pages that contain its keys.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit
from pyspark.sql.types import IntegralType, StructType

from lapsewise.errors import InputError
from lapsewise.functions.numbers import quoted
from lapsewise.sources import files
from lapsewise.sources.observed import observe_write
from lapsewise.sources.parquet import write_table
from lapsewise.sources.scratch import MAX_BROADCAST_KEYS, make_key_filter
from lapsewise.sources.skipping import (
    SMALL_PAGE_OPTIONS,
    KeyStats,
    range_partition_and_sort,
)

# At MAX_PARTS parts, the deltas are compacted into one. They are merged into the base (first) part,
# which rewrites the table, only once they reach COMPACTION_RATIO of its size.
MAX_PARTS = 16
COMPACTION_RATIO = 0.25

_DELETED = "_deleted"


def _identity(rows: DataFrame, extent: KeyStats | None = None) -> DataFrame:
    return rows


class LoadId(NamedTuple):
    """Idempotency key that makes a repeated load a no-op. Streams use ``number`` for batch IDs."""

    name: str
    number: int = 0


class VersionedTable:
    """The latest committed version of the table at ``path``. With ``keys``, rows are unique by key.

    ``condense`` may merge or drop obsolete rows whenever compaction rewrites the table.
    A table without keys is sorted only if ``order`` lists its lookup columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] = _identity,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self._condense = condense
        self._order = order
        self.version = self._newest_version()
        if self.exists:
            self._manifest = files.read_json(spark, self._manifest_path(self.version))
        else:
            self._manifest = {
                "keys": list(keys),
                "parts": [],
                "loads": {},
                "properties": {},
            }

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def keys(self) -> list[str]:
        return self._manifest["keys"]

    @property
    def properties(self) -> Mapping[str, Any]:
        """Small metadata values committed atomically with the data."""
        return self._manifest["properties"]

    def has(self, load: LoadId | None) -> bool:
        return (
            load is not None
            and self._manifest["loads"].get(load.name, -1) >= load.number
        )

    def read(self, to_join: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits.

        Pass the batch that the result will be joined with as ``to_join`` to allow rows with other
        keys to be pruned, mostly without being read.
        """
        if not self.exists:
            raise InputError(f"no table at {self.path}")
        key_filter = (
            _identity
            if to_join is None
            else make_key_filter(to_join, self._keys_in(to_join))
        )
        base_dir, *delta_dirs = self._folders
        base_df = key_filter(
            self.spark.read.schema(self._schema).parquet(base_dir), self._extents[0]
        )
        if not delta_dirs:
            return base_df
        changes_df = self._changes(key_filter)
        if self.keys:
            n_changes = self._manifest.get("n_changes")
            can_broadcast = n_changes is not None and n_changes <= MAX_BROADCAST_KEYS
            superseded_df = (
                broadcast(changes_df.select(*self.keys))
                if can_broadcast
                else changes_df
            )
            base_df = base_df.join(superseded_df, self.keys, "left_anti")
            changes_df = changes_df.where(col(_DELETED).isNull()).drop(_DELETED)
        return changes_df.unionByName(base_df)

    def replace(
        self, rows: DataFrame, load: LoadId | None = None, **properties: Any
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, [], load, **properties)

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._commit(rows, self._manifest["parts"], load)
        self._compact_if_due()

    def upsert(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        deletions: DataFrame | None = None,
        **properties: Any,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletions``. Keys must be unique across both."""
        if not self.keys:
            raise ValueError("a table without keys takes appends, not upserts")
        if deletions is not None and self.exists:
            tombstones_df = deletions.select(*self.keys, lit(True).alias(_DELETED))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(rows, self._manifest["parts"], load, **properties)
        self._compact_if_due()

    def apply(self, changes_df: DataFrame, **properties: Any) -> None:
        """Atomically apply the upserts and deletes in a stored ``changes.diff_rows`` result."""
        upserts_df = changes_df.where("after IS NOT NULL").select("after.*")
        deletions_df = changes_df.where("after IS NULL").select("before.*")
        self.upsert(upserts_df, deletions=deletions_df, **properties)

    def unused_folders(self) -> list[str]:
        """List superseded and partially written parts, safe to delete once no reader needs them."""
        names = set(files.list_names(self.spark, self.path)) - set(
            self._manifest["parts"]
        )
        return [
            files.join(self.path, name)
            for name in sorted(names)
            if name.startswith("part-")
        ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifest["schema"])

    @property
    def _folders(self) -> list[str]:
        return [files.join(self.path, part) for part in self._manifest["parts"]]

    @property
    def _extents(self) -> list[KeyStats | None]:
        stats = self._manifest.get("extents", {})
        return [
            KeyStats(*stats[part]) if part in stats else None
            for part in self._manifest["parts"]
        ]

    def _keys_in(self, df: DataFrame) -> list[str]:
        return [key for key in self.keys if key in df.columns]

    def _changes(self, key_filter: Callable[..., DataFrame] = _identity) -> DataFrame:
        """Read the delta parts: all appended rows, or the latest upsert or tombstone per key."""
        delta_dirs = self._folders[1:]
        if not self.keys:
            return key_filter(self.spark.read.schema(self._schema).parquet(*delta_dirs))
        reader = self.spark.read.schema(self._schema.add(_DELETED, "boolean"))
        filtered_dfs = map(
            key_filter, map(reader.parquet, delta_dirs), self._extents[1:]
        )
        part_dfs = [df.withColumn("_part", lit(i)) for i, df in enumerate(filtered_dfs)]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_part"))
        )
        ranked_df = reduce(DataFrame.unionByName, part_dfs).withColumn(
            "_place", row_number
        )
        return ranked_df.where("_place = 1").drop("_part", "_place")

    def _compact_if_due(self) -> None:
        if len(self._folders) < MAX_PARTS:
            return
        base_size, *delta_sizes = (
            files.size(self.spark, part) for part in self._folders
        )
        if sum(delta_sizes) < base_size * COMPACTION_RATIO:
            self._commit(self._changes(), self._manifest["parts"][:1])
        else:
            self.replace(self._condense(self.read()))

    def _commit(
        self,
        rows: DataFrame,
        retained_parts: Sequence[str],
        load: LoadId | None = None,
        **properties: Any,
    ) -> None:
        if self.has(load):
            return
        input_schema = rows.drop(_DELETED).schema
        schema = self._schema if retained_parts else input_schema
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in input_schema
        }:
            raise InputError(
                f"{self.path} holds {schema.simpleString()}, not {input_schema.simpleString()}"
            )
        part = files.unique_name(f"part-{self.version + 1:010d}")
        n_rows, key_stats = self._write_part(rows, files.join(self.path, part))
        stats_by_part = dict(zip(retained_parts, self._extents)) | {part: key_stats}
        n_prior_changes = (
            self._manifest.get("n_changes") if len(retained_parts) > 1 else 0
        )
        manifest = {
            "keys": self.keys,
            "schema": schema.jsonValue(),
            "parts": [*retained_parts, part],
            "extents": {name: stats for name, stats in stats_by_part.items() if stats},
            "n_changes": (
                n_prior_changes + n_rows
                if retained_parts and n_prior_changes is not None
                else None
            ),
            "loads": self._manifest["loads"] | (dict([load]) if load else {}),
            "properties": {**self.properties, **properties},
        }
        files.publish_json(self.spark, manifest, self._manifest_path(self.version + 1))
        self.version, self._manifest = self.version + 1, manifest

    def _write_part(self, rows: DataFrame, folder: str) -> tuple[int, KeyStats | None]:
        """Write a part and return its row count, plus key stats if the first key is an integer."""
        write_fn = partial(write_table, path=folder)
        agg_exprs = {"n_rows": count("*")}
        if order := self.keys or self._order:
            rows = range_partition_and_sort(rows, order)
            write_fn = partial(write_fn, **SMALL_PAGE_OPTIONS)
        if self.keys and isinstance(rows.schema[order[0]].dataType, IntegralType):
            agg_exprs |= {
                "least": F.min(quoted(order[0])),
                "greatest": F.max(quoted(order[0])),
            }
        _, metrics = observe_write(rows, write_fn, **agg_exprs)
        has_key_stats = metrics.get("least") is not None
        return metrics["n_rows"], (
            KeyStats(order[0], **metrics) if has_key_stats else None
        )

    def _manifest_path(self, version: int) -> str:
        return files.join(self.path, "_versions", f"{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
