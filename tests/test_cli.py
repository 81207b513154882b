import json

import pytest

from lapsewise.cli import main
from lapsewise.operators.selection import DEFAULT_FEATURES
from lapsewise.queries.streams_sql import DAILY_MODEL_QUALITY
from lapsewise.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import rows_of

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(odd_dir, tmp_path, capsys):
    """Run a CLI command on the edge-case dataset and return its stdout, or stderr on failure."""

    def run_command(command: str, status: int = 0) -> str:
        assert main(command.format(data=odd_dir, out=tmp_path).split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_shows_order_report_by_default(run):
    assert "days_to_next" in run("--data {data}")


def test_missing_input_prints_error(run):
    assert "error: no table at" in run(
        "rollup --events {data}/gone --out {out}", status=1
    )


def test_rejects_nth_from_last_below_one(run):
    with pytest.raises(SystemExit):
        run(
            "features --events {data}/activity_log.parquet --out {out} --nth-from-last 0"
        )


def test_pipeline_runs_end_to_end_in_shared_output_dir(run):
    io_args = "--events {data}/activity_log.parquet --out {out}"
    examples_args = "--examples {out}/training_dataset"
    model_args = "--time as_of_ts --trees 2 --depth 2"
    n_users = json.loads(run(f"features {io_args}"))["n_users"]
    assert json.loads(run(f"training-set {io_args}"))["n_rows"] == n_users
    features = json.loads(run(f"train {examples_args} {model_args} --out {{out}}"))[
        "features"
    ]
    calibration_report = json.loads(
        run(f"calibrate {examples_args} {model_args} --out {{out}}")
    )
    assert set(
        calibration_report["features_used"] + calibration_report["dropped_features"]
    ) == set(features)
    assert (
        json.loads(
            run(f"audit-model {examples_args} --model {{out}}/calibrated_model")
        )["n_rows"]
        == n_users
    )


def test_materializes_serving_table_from_merged_snapshots(spark, run, tmp_path):
    input_args = (
        "--export {data}/stat_exports.parquet --snapshots {data}/stat_snapshots.parquet"
    )
    run(f"merge {input_args} --out {{out}}/merged")
    run("materialize --snapshots {out}/merged --out {out}/serving --start 1960-01-01")
    users_df = read_table(spark, tmp_path / "merged").select("user_id").distinct()
    assert read_table(spark, tmp_path / "serving").count() == users_df.count()


def test_stream_command_processes_available_data_and_exits(
    spark, run, odd_dir, tmp_path
):
    run("stream-quality --scores {data}/score_log.parquet --out {out}")
    assert_tables_equal(
        read_table(spark, tmp_path), run_sql(DAILY_MODEL_QUALITY, odd_dir)
    )


def test_materializes_serving_table_from_backfilled_snapshots(spark, run, tmp_path):
    run("backfill --events {data}/activity_log.parquet --out {out}/months")
    for command in ("materialize", "stream-serving"):
        run(
            f"{command} --snapshots {{out}}/months --time snapshot_ts --out {{out}}/{command}"
        )
        snapshots_by_user = read_table(spark, tmp_path / "months").groupBy("user_id")
        serving_df = read_table(spark, tmp_path / command).select(
            "user_id", "snapshot_ts"
        )
        assert (
            rows_of(serving_df)
            == rows_of(snapshots_by_user.agg({"snapshot_ts": "max"}))
            != []
        )


@pytest.mark.parametrize(
    ("name", "content", "is_usable"),
    [
        ("list.json", '["tenure_days", "gone"]', True),
        ("list.json", '["tenure_da', False),
        ("list.json", '{"tenure_days": 1}', False),
        ("list.parquet", "made up: no Parquet file", False),
        ("list.json", None, False),
    ],
)
def test_unreadable_feature_list_falls_back_to_defaults_with_warning(
    run, tmp_path, caplog, name, content, is_usable
):
    if content:
        (tmp_path / name).write_text(content)
    examples_args = "--examples {data}/churn_examples.parquet --show 0"
    features = json.loads(run(f"drift {examples_args} --feature-list {{out}}/{name}"))[
        "features"
    ]
    assert features == (["tenure_days"] if is_usable else list(DEFAULT_FEATURES))
    assert ("cannot read the feature list" in caplog.text) != is_usable


def test_serving_table_loads_incrementally_and_serves_lookups(run):
    catch_up_command = "catch-up --snapshots {data}/stat_snapshots.parquet --out {out}"
    assert json.loads(run(f"{catch_up_command} --end 2025-03-01"))["n_changed"] > 0
    assert json.loads(run(catch_up_command))["n_changed"] > 0
    assert json.loads(run(f"{catch_up_command} --late-days 30000")) == {"n_changed": 0}
    output = run("lookup --serving {out} --users 1 12345 --now 2025-07-01")
    assert "served" in output and "unknown" in output


def test_reports_availability_audits_and_best_thresholds(run):
    input_args = (
        "--anchors {data}/entity_anchors.parquet --events {data}/activity_log.parquet"
    )
    refresh_args = "--events {data}/activity_log.parquet --out {out}/months"
    assert json.loads(run(f"refresh-snapshots {refresh_args}"))["months_written"]
    view_args = "--snapshots {out}/months --time snapshot_ts --out {out}"
    assert json.loads(run(f"miss-causes {input_args} {view_args}"))["no_purchases"] > 0
    assert json.loads(run(f"late-arrivals {input_args} --out {{out}} --show 0"))[
        "n_anchors_leaking"
    ]
    assert "separable" in run("thresholds --scores {data}/score_log.parquet")


def test_syncs_serving_table_with_source(run):
    sync_command = "sync --snapshots {data}/stat_snapshots.parquet --out {out}"
    assert [json.loads(run(sync_command))["action"] for _ in range(2)] == [
        "restated",
        "unchanged",
    ]
    assert "error: no table at" in run(
        "sync --snapshots {data}/gone --out {out}", status=1
    )
