"""Incremental label backfills must match a full recompute and process only what changed."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from lapsewise.operators import changes
from lapsewise.plans.outcomes import LabelledScores, backfill_score_labels
from lapsewise.sources.tables import read_table
from tests.metering import metered
from tests.stops import stopped_at
from tests.tables import EVENTS_SCHEMA, BASE_TIME, day, rows_of, table, write_rows

SCORES_SCHEMA = (
    "score_id long, user_id long, scored_ts timestamp, label long, score double"
)


def reference_outcomes(scores: list, events: list) -> dict:
    max_event_ts = max(
        (event_ts for _, event_ts, _, _ in events if event_ts), default=None
    )
    rows_by_id = {}
    for score_id, user_id, scored_ts, recorded_label, score in scores:
        later_purchases = [
            t
            for u, t, flag, _ in events
            if (u, flag) == (user_id, 1) and scored_ts and t and t > scored_ts
        ]
        next_purchase_ts = (
            min(later_purchases, default=None) if recorded_label is None else None
        )
        label = recorded_label
        if recorded_label is None and scored_ts:
            deadline = scored_ts + (day(30) - BASE_TIME)
            label = (
                0
                if next_purchase_ts and next_purchase_ts <= deadline
                else 1 if max_event_ts and deadline <= max_event_ts else None
            )
        rows_by_id[score_id] = (
            score_id,
            user_id,
            scored_ts,
            label,
            score,
            next_purchase_ts,
            recorded_label is not None,
        )
    return rows_by_id


def test_incremental_update_matches_full_recompute_and_returns_only_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "BLOCK_ROWS", 4)
    rng = random.Random(5)

    def make_timestamp(end_day):
        return rng.choice([None, *[day(rng.randrange(2 * end_day) / 2)] * 15])

    def make_score(score_id, end_day):
        return (
            score_id,
            rng.randrange(25),
            make_timestamp(end_day),
            rng.choice([0, 1, None, None, None]),
            0.5,
        )

    def make_event(end_day):
        return (
            rng.randrange(25),
            make_timestamp(end_day),
            rng.choice([0, 1, 1, None]),
            None,
        )

    scores, events, previous = [], [], {}
    # The log is extended twice and then truncated, which makes some labels undetermined again.
    for run, end_day in enumerate((90, 120, 150, 70)):
        scores = [
            make_score(row[0], end_day) if rng.random() < 0.05 else row
            for row in scores
        ]
        scores = [row for row in scores if rng.random() < 0.95]
        scores += [
            make_score(1000 * run + i, end_day) for i in range(20 if run else 200)
        ]
        events = [
            row
            for row in events
            if rng.random() < 0.9 and (row[1] or BASE_TIME) < day(end_day)
        ]
        events += [make_event(end_day) for _ in range(12 if run else 100)]

        inputs = table(spark, SCORES_SCHEMA, scores), table(
            spark, EVENTS_SCHEMA, events
        )
        if run == 1:
            with stopped_at("_versions"):
                LabelledScores(spark, tmp_path).update(inputs[0], inputs[1].limit(0))
        changes_df = LabelledScores(spark, tmp_path).update(*inputs)
        expected = reference_outcomes(scores, events)
        assert rows_of(read_table(spark, tmp_path)) == sorted(expected.values())
        changed_keys = [
            (key,)
            for key in sorted(previous | expected)
            if previous.get(key) != expected.get(key)
        ]
        assert (
            rows_of(changes_df.selectExpr("coalesce(after, before).score_id"))
            == changed_keys
        )
        latest_part = max(
            tmp_path.glob("part-*"), key=lambda part: part.stat().st_mtime
        )
        assert pq.read_table(latest_part).num_rows == len(changed_keys)
        previous = expected


def test_new_score_log_column_triggers_full_rewrite(spark, tmp_path):
    labelled_scores = LabelledScores(spark, tmp_path)
    events_df = table(spark, EVENTS_SCHEMA, [(1, day(3), 1, None)])
    labelled_scores.update(table(spark, SCORES_SCHEMA, []), events_df)
    scores_df = table(spark, SCORES_SCHEMA, [(1, 1, BASE_TIME, None, 0.5)])
    labelled_scores.update(
        scores_df.withColumn("a.b", expr("map('shop', 'north')")), events_df
    )
    assert rows_of(labelled_scores.read(), "label", "`a.b`.shop") == [(0, "north")]


@pytest.mark.usefixtures("nothing_is_small")
def test_rerun_limits_writes_and_shuffles_and_noop_run_skips_log_scan(spark, tmp_path):
    n_scores = 50_000
    schema = f"{SCORES_SCHEMA}, model_name string"
    paths = scores_dir, events_dir, _ = (
        tmp_path / "scores",
        tmp_path / "events",
        tmp_path / "settled",
    )
    score_rows = [
        (n, n, day(n % 300), None if n % 2 else 0, 0.5, "m") for n in range(n_scores)
    ]
    write_rows(scores_dir / "first", schema, score_rows)
    write_rows(
        events_dir / "first",
        EVENTS_SCHEMA,
        [(n, day(n % 1000 + 400), 1, 1.0) for n in range(n_scores)],
    )
    assert backfill_score_labels(spark, *paths).report["n_settled"] == n_scores // 2

    write_rows(scores_dir / "second", schema, [(n_scores, 5, day(400), None, 0.5, "m")])
    write_rows(
        events_dir / "late", EVENTS_SCHEMA, [(7, day(8), 1, 1.0), (9, day(500), 1, 1.0)]
    )
    with metered(spark, tmp_path / "rerun") as metrics:
        report = backfill_score_labels(spark, *paths).report
    assert report == {"n_settled": 2, "n_inserted": 1, "n_updated": 1, "n_deleted": 0}
    assert (
        metrics.shuffled_rows < n_scores / 5
        and metrics.rows_read_from("/events") < n_scores + 10
    )
    # Apart from a few rows, the only write is the temporary copy of the purchases.
    assert metrics.written_rows < n_scores + 200

    with metered(spark, tmp_path / "idle") as metrics:
        retained_df = backfill_score_labels(spark, *paths).table.where("label = 0")
        assert rows_of(retained_df, "score_id") == [(7,), (n_scores,)]
    assert metrics.written_rows == 0 and metrics.rows_read_from("/events") <= 2
