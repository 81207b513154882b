"""Incremental jobs must match a full recompute and read only the files they need."""

import random

from lapsewise.plans.backfill import MonthlySnapshots
from lapsewise.plans.events import read_events
from lapsewise.plans.outcomes import LabelledScores
from lapsewise.plans.purchase_log import PurchaseLog
from lapsewise.plans.serving import ServingTable
from lapsewise.sources.ledger import FILE_ID, FileLedger, read_incremental
from lapsewise.sources.versioned import VersionedTable
from tests.comparison import assert_tables_equal
from tests.metering import metered
from tests.stops import stopped_at
from tests.tables import (
    EVENTS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    day,
    rows_of,
    table,
    write_rows,
)
from tests.test_outcomes import SCORES_SCHEMA, reference_outcomes


class ParquetFolderFixture(dict):
    """A mapping of file name to rows, kept in sync with a directory of Parquet files."""

    def __init__(self, path, schema):
        self.path, self.schema = path, schema

    def __setitem__(self, name, rows):
        super().__setitem__(name, rows)
        write_rows(self.path / str(name), self.schema, rows)

    def pop(self, name):
        (self.path / str(name)).unlink()
        return super().pop(name)

    @property
    def rows(self):
        return [row for rows in self.values() for row in rows]


def test_incremental_read_distinguishes_appends_from_other_changes(spark, tmp_path):
    folder = ParquetFolderFixture(tmp_path / "50% of a table", "n long")
    folder["shop=1/a b"] = [(1,), (1,)]

    def read_since(checkpoint, ledger_name="ledger"):
        result = read_incremental(
            spark, folder.path, tmp_path / ledger_name, checkpoint
        )
        assert rows_of(result.rows, "n") == sorted(folder.rows)
        return result.mark, None if result.added is None else rows_of(result.added)

    first_checkpoint, added = read_since(None)
    assert added is None and read_since(first_checkpoint) == (first_checkpoint, [])
    folder["shop=2/é%20"], folder["shop=2/empty"] = [(2,)], []
    second_checkpoint, added = read_since(first_checkpoint)
    assert added == [(2, 2)] and read_since(first_checkpoint, "a new ledger")[1] is None
    folder["shop=1/c"] = [(3,)]
    assert read_since(second_checkpoint)[1] == [(3, 1)] and read_since(
        first_checkpoint
    )[1] == [(2, 2), (3, 1)]
    folder.pop("shop=2/é%20")
    assert read_since(second_checkpoint)[1] is None and read_since(first_checkpoint)[
        1
    ] == [(3, 1)]
    folder["shop=1/a b"] = [(4,), (4,)]
    assert read_since(first_checkpoint)[1] is None


def test_ledger_opens_only_requested_files(spark, tmp_path):
    write_rows(tmp_path / "table" / "a", "n long", [(1,)])
    requested_files = FileLedger(spark, tmp_path / "table", tmp_path / "ledger").unread
    (tmp_path / "table" / "b").write_text(
        "made up for the test: this is no Parquet file"
    )
    ledger = FileLedger(spark, tmp_path / "table", tmp_path / "ledger")
    assert len(ledger.unread) == 2 and rows_of(
        ledger.rows(requested_files).drop(FILE_ID)
    ) == [(1,)]


def test_upsert_table_falls_back_to_full_read(spark, tmp_path):
    source = VersionedTable(spark, tmp_path / "log", keys=["user_id"])
    for day_offset in (5, 2):
        source.upsert(table(spark, EVENTS_SCHEMA, [(1, day(day_offset), 1, 1.0)]))
        log = PurchaseLog.follow(spark, source.path, tmp_path / "ledger")
        assert rows_of(log.read(log.days), "event_ts") == [(day(day_offset),)]
        assert read_incremental(spark, source.path, tmp_path / "ledger", None)[1:] == (
            None,
            None,
        )


def test_log_end_is_latest_timestamp_in_current_files(spark, tmp_path):
    folder = ParquetFolderFixture(tmp_path / "log", EVENTS_SCHEMA)

    def get_end_day():
        log = PurchaseLog.follow(spark, folder.path, tmp_path / "ledger")
        return log.end and (log.end / 1e6 - day(0).timestamp()) / 86_400

    folder["empty"] = []
    assert get_end_day() is None
    folder["a"], folder["b"] = [(1, day(3), 1, None), (1, None, 1, None)], [
        (1, day(9), 0, None)
    ]
    assert get_end_day() == 9
    folder["late"] = [(1, day(1), 1, None)]
    assert get_end_day() == 9
    folder["moved"] = folder.pop("b")
    assert get_end_day() == 9
    folder.pop("moved")
    assert get_end_day() == 3


def test_incremental_read_of_raw_feed_matches_full_read(spark, odd_dir, tmp_path):
    feed_path = f"{odd_dir}/event_feed.parquet"
    full_log = PurchaseLog.of(read_events(spark, feed_path))
    for _ in range(2):
        log = PurchaseLog.follow(spark, feed_path, tmp_path)
        assert (log.end, log.time_digests()) == (full_log.end, full_log.time_digests())
        assert (
            rows_of(log.read(log.days)) == rows_of(full_log.read(full_log.days)) != []
        )


def test_serving_table_loads_late_files_incrementally_and_handles_corrections(
    spark, tmp_path
):
    source = ParquetFolderFixture(tmp_path / "published", SNAPSHOTS_SCHEMA)

    def sync_and_verify():
        serving = ServingTable(spark, tmp_path / "serving")
        action = serving.follow(source.path)
        latest_by_user = {row[0]: row for row in sorted(source.rows)}
        assert rows_of(serving.read()) == list(latest_by_user.values())
        return action

    source["first"] = [
        (user_id, day(user_id), 1.0, 1.0, day(0)) for user_id in range(500)
    ]
    assert sync_and_verify() == "restated"
    source["late"] = [(user_id, day(5), 2.0, 1.0, day(0)) for user_id in (-1, 1, 5, 9)]
    with stopped_at("/serving/_versions"):
        sync_and_verify()
    with metered(spark, tmp_path / "work") as metrics:
        assert [sync_and_verify(), sync_and_verify()] == ["loaded", "unchanged"]
    # Four late-arriving rows, plus two file listings of two files each.
    assert metrics.rows_read_from("/published") == 8
    source.pop("late")
    assert sync_and_verify() == "restated"


def test_late_purchase_reads_only_files_near_affected_months(spark, tmp_path):
    log = ParquetFolderFixture(tmp_path / "events", EVENTS_SCHEMA)
    rows_per_file = 200
    for month in range(36):
        timestamps = [day(30 * month + n % 30) for n in range(rows_per_file)]
        log[month] = [(n % 70, ts, n % 2, float(n)) for n, ts in enumerate(timestamps)]

    def sync_and_measure(run_name):
        with metered(spark, tmp_path / run_name) as metrics:
            written_months = MonthlySnapshots(spark, tmp_path / "months").follow(
                log.path
            )
        return written_months, metrics.rows_read_from("/events") - len(log)

    assert len(sync_and_measure("first")[0]) == 35
    assert sync_and_measure("idle") == ([], 0)
    log["compacted"] = log.pop(0) + log.pop(1)
    assert sync_and_measure("compaction") == ([], 2 * rows_per_file)
    log["late"] = [(7, day(500), 1, 1e6)]
    with stopped_at("/_finished"):
        MonthlySnapshots(spark, tmp_path / "months").follow(log.path)
    written_months, n_read = sync_and_measure("late")
    assert (
        written_months == ["2025-09-01", "2025-10-01", "2025-11-01"]
        and n_read <= 6 * rows_per_file + 1
    )

    recomputed = MonthlySnapshots(spark, tmp_path / "fresh")
    recomputed.refresh(table(spark, EVENTS_SCHEMA, log.rows))
    assert_tables_equal(
        MonthlySnapshots(spark, tmp_path / "months").table.read(),
        recomputed.table.read(),
    )


def test_labelled_scores_read_only_new_files_from_append_only_logs(spark, tmp_path):
    scores = ParquetFolderFixture(tmp_path / "scores", SCORES_SCHEMA)
    log = ParquetFolderFixture(tmp_path / "events", EVENTS_SCHEMA)
    scores["first"] = [(n, n % 400, day(n % 100), None, 0.5) for n in range(1000)]
    log["first"] = [(n % 300, day(n % 97), 1, None) for n in range(1000)]
    LabelledScores(spark, tmp_path / "settled").follow(scores.path, log.path)

    scores["second"] = [(1000, 5, day(101), None, 0.5)]
    log["second"] = [
        (5, day(102), 1, None),
        (350, day(60), 1, None),
        (9, day(90), 1, None),
    ]
    labelled_scores = LabelledScores(spark, tmp_path / "settled")
    with metered(spark, tmp_path / "work") as metrics:
        labelled_scores.follow(scores.path, log.path)
    for name, folder in (("/scores", scores), ("/events", log)):
        assert metrics.rows_read_from(name) == len(folder["second"]) + len(folder)
    assert rows_of(labelled_scores.read()) == sorted(
        reference_outcomes(scores.rows, log.rows).values()
    )


def test_labelled_scores_handle_added_deleted_and_rewritten_files(spark, tmp_path):
    scores = ParquetFolderFixture(tmp_path / "scores", SCORES_SCHEMA)
    log = ParquetFolderFixture(tmp_path / "events", EVENTS_SCHEMA)
    rng, path = random.Random(8), tmp_path / "settled"

    def random_timestamp(month):
        start = rng.choice([0, *[30 * month] * 9])
        return rng.choice([None, *[day(start + rng.randrange(60) / 2)] * 20])

    def write_batch(month):
        ids = range(100 * month, 100 * month + 40)
        label_choices = [0, 1, None, None, None]
        scores[month] = [
            (
                n,
                rng.randrange(25),
                random_timestamp(month),
                rng.choice(label_choices),
                0.5,
            )
            for n in ids
        ]
        log[month] = [
            (rng.randrange(25), random_timestamp(month), rng.randrange(2), 1.0)
            for _ in ids
        ]

    def sync_and_verify():
        LabelledScores(spark, path).follow(scores.path, log.path)
        expected = reference_outcomes(scores.rows, log.rows)
        assert rows_of(LabelledScores(spark, path).read()) == sorted(expected.values())

    for month in range(4):
        write_batch(month)
    sync_and_verify()
    write_batch(4)
    with stopped_at("/settled/_versions"):
        sync_and_verify()
    log["compacted"] = log.pop(0) + log.pop(4)
    sync_and_verify()
    log[2] = log[2][::2]
    sync_and_verify()
    log.pop("compacted")
    scores[1] = [(*row[:3], None, 0.5) for row in scores[1][5:]]
    sync_and_verify()
    # Updating from other inputs leaves the ledgers stale, so the next sync must not rely on them.
    other_inputs = table(spark, SCORES_SCHEMA, scores.rows[::2]), table(
        spark, EVENTS_SCHEMA, log.rows[::3]
    )
    LabelledScores(spark, path).update(*other_inputs)
    sync_and_verify()
