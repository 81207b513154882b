"""Tracking of processed Parquet files, so that a rerun reads only new ones.

A file's ID is a hash of its path, size, modification time and the table schema, so a rewritten file
counts as one removed and one added. Spark evaluates filters on this ID while planning the scan, so
pruned files are never opened. One ID per file is collected to the driver, which is less than Spark
itself holds to plan any scan of the table.
"""

from collections.abc import Collection
from functools import cached_property
from typing import Any, NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from lapsewise.sources.reports import create_local_df
from lapsewise.sources.tables import find_first_existing_path, is_versioned, read_table
from lapsewise.sources.versioned import VersionedTable

FILE_ID = "_file_id"

# Identifies a set of files by ledger version (``edition``) and the sum of their IDs (``total``).
Bookmark = dict[str, int]


class FileLedger:
    """Tracks the processed files of ``source`` and the version (``edition``) that recorded each.

    An entry describes only its file, so it stays valid even if the job that wrote it fails. To
    track its own progress, a job commits the ledger's bookmark (``mark``) along with its results.
    """

    def __init__(self, spark: SparkSession, source: str, path: str):
        self.table = VersionedTable(spark, path, keys=[FILE_ID])
        # List files before opening the table, so any that arrive in between wait for a later run.
        self._listing = spark.read.load(
            find_first_existing_path(spark, [source]), "binaryFile"
        )
        self._source = read_table(spark, source)
        self._editions: dict[int, int] = {}
        if self.table.exists:
            self._editions = dict(
                self.table.read().select(FILE_ID, "edition").collect()
            )

    @property
    def entered(self) -> set[int]:
        return set(self._editions)

    @property
    def unread(self) -> set[int]:
        return self._present - self.entered

    @property
    def kept(self) -> set[int]:
        """IDs of the recorded files that still exist unchanged."""
        return {file_id for file_id in self._editions if file_id in self._present}

    @property
    def mark(self) -> Bookmark:
        return {"edition": self.table.version, "total": sum(self._editions)}

    def rows(self, file_ids: Collection[int]) -> DataFrame:
        """Read only the given files, adding a ``FILE_ID`` column."""
        in_list = ", ".join(f"{file_id}L" for file_id in sorted(file_ids))
        return self._with_ids(self._source).where(
            f"{FILE_ID} IN ({in_list})" if in_list else "false"
        )

    def unread_rows(self) -> DataFrame:
        return (
            self.rows(self.unread) if self._editions else self._with_ids(self._source)
        )

    def enter(
        self,
        file_ids: Collection[int],
        metadata_df: DataFrame | None = None,
        **properties: Any,
    ) -> None:
        """Record the files, with optional per-file metadata, and delete removed files' entries."""
        spark = self.table.spark
        next_version = self.table.version + 1
        removed_ids = self.entered - self.kept
        if self.table.exists and not file_ids and not removed_ids:
            return
        added_df, removed_df = (
            create_local_df(
                spark, [{FILE_ID: file_id} for file_id in ids], f"{FILE_ID} long"
            )
            for ids in (file_ids, removed_ids)
        )
        added_df = added_df.withColumn("edition", lit(next_version))
        entries_df = (
            added_df
            if metadata_df is None
            else added_df.join(metadata_df, FILE_ID, "left")
        )
        self.table.upsert(entries_df, deletions=removed_df, **properties)
        retained = {
            file_id: v
            for file_id, v in self._editions.items()
            if file_id not in removed_ids
        }
        self._editions = retained | dict.fromkeys(file_ids, next_version)

    def added_since(self, bookmark: Bookmark | None) -> set[int] | None:
        """Return the IDs of the files recorded since the bookmark.

        Returns None if there is no bookmark or the remaining files no longer match it.
        """
        if bookmark is None:
            return None
        added_ids = {
            file_id for file_id, v in self._editions.items() if v > bookmark["edition"]
        }
        return (
            added_ids
            if sum(self._editions) - sum(added_ids) == bookmark["total"]
            else None
        )

    @cached_property
    def _present(self) -> set[int]:
        return set(
            self._with_ids(self._listing).select(FILE_ID).toArrow()[FILE_ID].to_pylist()
        )

    def _with_ids(self, df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        schema_str = self._source.schema.simpleString()
        hash_cols = (
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        return df.withColumn(
            FILE_ID, xxhash64(*hash_cols, lit(crc32(schema_str.encode())))
        )


class IncrementalRead(NamedTuple):
    """A table's current ``rows`` and the bookmark (``mark``) to commit with the derived output.

    ``added`` holds the rows appended since an earlier bookmark. It is None if the changes may not
    be append-only, in which case the caller must diff all rows.
    """

    rows: DataFrame
    added: DataFrame | None = None
    mark: Bookmark | None = None


def read_incremental(
    spark: SparkSession, source: str, ledger_path: str, since: Bookmark | None
) -> IncrementalRead:
    """Read a table, using only its file listing to detect append-only changes and the new files.

    Versioned tables are always read in full, because an upserted file can supersede existing rows.
    """
    if is_versioned(spark, source):
        return IncrementalRead(read_table(spark, source))
    ledger = FileLedger(spark, source, ledger_path)
    ledger.enter(ledger.unread)
    current_df, added_df = (
        None if file_ids is None else ledger.rows(file_ids).drop(FILE_ID)
        for file_ids in (ledger.entered, ledger.added_since(since))
    )
    return IncrementalRead(current_df, added_df, ledger.mark)
