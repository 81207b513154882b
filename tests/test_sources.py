import os
from contextlib import ExitStack
from types import SimpleNamespace

import pandas as pd
import pytest

from lapsewise.errors import InputError
from lapsewise.operators.columns import dedupe_column_names
from lapsewise.session import NANOS_AS_LONG, run_in_parallel, session_setting
from lapsewise.sources import files, scratch, versioned
from lapsewise.sources.parquet import write_table
from lapsewise.sources.reports import write_report
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId, VersionedTable
from tests.stops import stopped_at
from tests.tables import BASE_TIME, rows_of, table, write_rows

KEY_VALUE_SCHEMA = "key long, value string"


def test_reads_first_existing_table_and_validates_columns(spark, tmp_path):
    missing = tmp_path / "missing"
    present = write_rows(tmp_path / "b.parquet", KEY_VALUE_SCHEMA, [(1, "a")])
    assert rows_of(read_table(spark, [missing, present], ["key"])) == [(1, "a")]
    with pytest.raises(InputError, match="no table"):
        read_table(spark, missing)
    with pytest.raises(InputError, match="lacks the column.*Key"):
        read_table(spark, present, ["Key"])


def test_nanosecond_timestamps_can_be_read_repeatedly(spark, tmp_path):
    timestamps = pd.to_datetime([BASE_TIME]).as_unit("ns") + pd.Timedelta(999, "ns")
    pd.DataFrame({"time": timestamps, "count": [2**60]}).to_parquet(
        tmp_path / "nano times.parquet"
    )
    for _ in range(2):
        assert rows_of(read_table(spark, tmp_path / "nano times.parquet")) == [
            (BASE_TIME, 2**60)
        ]

    with session_setting(spark, NANOS_AS_LONG, "false"):
        with pytest.raises(InputError, match=f"set {NANOS_AS_LONG}"):
            read_table(spark, tmp_path)
        assert spark.conf.get(NANOS_AS_LONG) == "false"
    write_rows(
        tmp_path / "other.parquet", "time timestamp, count long", [(BASE_TIME, 1)]
    )
    with pytest.raises(InputError, match="disagree"):
        read_table(spark, tmp_path)


def test_write_rejects_overwriting_its_own_input(spark, tmp_path):
    path = tmp_path / "my table"
    written_df = write_table(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), path)
    for target in (path, tmp_path):
        with pytest.raises(InputError, match="cannot overwrite"):
            write_table(written_df.where("key > 0"), target)
    assert rows_of(written_df) == [(1, "a")]
    assert rows_of(write_table(table(spark, KEY_VALUE_SCHEMA, [(2, "b")]), path)) == [
        (2, "b")
    ]


@pytest.mark.parametrize("write", [write_table, write_report])
def test_write_overwrites_only_previous_job_output(spark, tmp_path, write):
    df = table(spark, KEY_VALUE_SCHEMA, [(2, "b")])
    user_file = write_rows(
        tmp_path / "mine" / "kept.parquet", KEY_VALUE_SCHEMA, [(1, "a")]
    )
    VersionedTable(spark, tmp_path / "versioned").append(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    )
    for target in (user_file, tmp_path / "mine", tmp_path / "versioned"):
        with pytest.raises(InputError, match="not part of a job's output"):
            write(df, target)
        assert rows_of(read_table(spark, target)) == [(1, "a")]

    write(df, tmp_path / "output")
    (tmp_path / "output" / "_temporary").mkdir()
    assert rows_of(write(df, tmp_path / "output")) == [(2, "b")]


def test_fingerprint_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    assert files.fingerprint(spark, tmp_path)["files"] == 0
    nested_file = tmp_path / "day=1" / "my rows.parquet"
    os.utime(
        write_rows(nested_file, KEY_VALUE_SCHEMA, [(1, "a")]),
        (0, BASE_TIME.timestamp()),
    )
    before = files.fingerprint(spark, tmp_path)
    assert files.fingerprint(spark, tmp_path) == before
    write_rows(nested_file, KEY_VALUE_SCHEMA, [(1, "b")])
    after = files.fingerprint(spark, tmp_path)
    assert after["bytes"] == before["bytes"] and after != before


def test_report_round_trips_through_json(spark, tmp_path):
    report = table(spark, "name string, share double", [("a", 0.1 + 0.2), ("b", None)])
    assert rows_of(write_report(report, tmp_path / "report")) == rows_of(report)


@pytest.mark.parametrize(
    ("names", "unique"),
    [("a a_dup1 a", "a a_dup1 a_dup2"), ("a a a_dup1", "a a_dup1 a_dup1_dup1")],
)
def test_deduplicates_column_names(spark, names, unique):
    renamed = dedupe_column_names(spark.sql("SELECT 1, 2, 3").toDF(*names.split()))
    assert renamed.first().asDict() == dict(zip(unique.split(), [1, 2, 3]))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_path] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_upserts_deletions_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 4)
    changes = [
        ({1: "a", 2: "b", 3: "c"}, []),
        ({2: None, 4: "d"}, [1]),
        ({1: "back"}, [4]),
        ({}, [3]),
    ]
    expected = {}
    for upserts, deleted_keys in changes:
        target_table = VersionedTable(spark, tmp_path, keys=["key"])
        target_table.upsert(
            table(spark, KEY_VALUE_SCHEMA, list(upserts.items())),
            deletions=table(spark, "key long", [[k] for k in deleted_keys]),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert rows_of(read_table(spark, tmp_path)) == sorted(expected.items())
    assert len(target_table.unused_folders()) == 4
    assert not any(
        folder in file_path
        for folder in target_table.unused_folders()
        for file_path in target_table.read().inputFiles()
    )


@pytest.mark.parametrize("keys", [["id"], []])
def test_small_changes_are_compacted_without_full_table_rewrite(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    target_table = VersionedTable(spark, tmp_path, keys)
    target_table.replace(spark.range(100_000))
    original_files = set(target_table.read().inputFiles())
    for step in range(1, 5):
        inserts_df, deletes_df = (
            table(spark, "id long", [[key]]) for key in (-step, step)
        )
        if keys:
            target_table.upsert(inserts_df, deletions=deletes_df)
        else:
            target_table.append(inserts_df)
    assert target_table.unused_folders() and original_files < set(
        target_table.read().inputFiles()
    )
    expected = [-4, -3, -2, -1, 0] + ([] if keys else [1, 2, 3, 4])
    assert [key for (key,) in rows_of(target_table.read().where("id < 5"))] == expected


def test_loads_are_atomic_and_idempotent(spark, tmp_path):
    def append_batch(batch_id):
        VersionedTable(spark, tmp_path).append(
            table(spark, KEY_VALUE_SCHEMA, [(batch_id, "x")]), LoadId("feed", batch_id)
        )

    append_batch(0)
    with stopped_at("_versions"):
        append_batch(1)
    assert rows_of(read_table(spark, tmp_path), "key") == [(0,)]
    for batch_id in (1, 1, 0):
        append_batch(batch_id)
    assert rows_of(read_table(spark, tmp_path), "key") == [(0,), (1,)]


def test_rejects_schema_mismatch_and_concurrent_writers(spark, tmp_path):
    first_writer, second_writer = (VersionedTable(spark, tmp_path) for _ in range(2))
    first_writer.append(table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(InputError, match="holds"):
        first_writer.append(table(spark, "key string, value string", []))
    with pytest.raises(FileExistsError):
        second_writer.append(table(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
    assert rows_of(read_table(spark, tmp_path)) == [(1, "a")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_df] = run_in_parallel(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        assert scoped_df.count() == 3
    assert not any(
        files.exists(spark, file_path) for file_path in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 3


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.parquet.compression.codec"
    default_codec = "snappy"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_setting(spark, key, "zstd"))
        second.enter_context(session_setting(spark, key, "zstd"))
        first.close()
        assert spark.conf.get(key) == "zstd"
    assert spark.conf.get(key) == default_codec
