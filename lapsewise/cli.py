"""Command-line interface with one subcommand per job. Batch jobs print their report as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from lapsewise.errors import InputError, TrainingError
from lapsewise.models import training
from lapsewise.models.boosting import Boosting
from lapsewise.operators.anchors import PENULTIMATE
from lapsewise.operators.feature_view import USER_STATS
from lapsewise.operators.labels import CHURN_HORIZON_DAYS
from lapsewise.operators.metrics import threshold_sweep
from lapsewise.operators.profiling import STRICT_THRESHOLDS, SparsityThresholds
from lapsewise.plans import (
    audits,
    backfill,
    end_to_end,
    events,
    feature_store,
    features,
    models,
    monitoring,
    outcomes,
    serving,
    training_sets,
)
from lapsewise.plans.incremental import IncrementalFeatures
from lapsewise.plans.result import JobResult
from lapsewise.queries.labels import orders_churn_entry
from lapsewise.session import create_session
from lapsewise.sources.reports import create_local_df
from lapsewise.sources.tables import read_table
from lapsewise.sources.versioned import LoadId
from lapsewise.streaming.alerts import maintain_lapse_alerts
from lapsewise.streaming.events import (
    ingest_event_feed,
    maintain_lifetime_rollup,
    maintain_user_features,
)
from lapsewise.streaming.io import TriggerConfig, await_all
from lapsewise.streaming.labels import maintain_churn_labels
from lapsewise.streaming.serving import (
    look_up_features,
    maintain_model_quality,
    maintain_serving_table,
)

Job = Callable[[SparkSession, argparse.Namespace], JobResult | None]
AddCommand = Callable[..., argparse.ArgumentParser]

PATH_HELP = {
    "events": "the event log",
    "anchors": "a table of user_id and as_of_ts",
    "examples": "a table with one labelled row per user",
    "export": "an exported feature file",
    "snapshots": "the feature view's source",
    "serving": "the folder of a serving table",
    "scores": "the log of served scores",
    "model": "the folder of a saved model",
    "out": "the folder to write to",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    try:
        result = args.job(
            SparkSession.getActiveSession() or create_session(args.master), args
        )
    except (InputError, TrainingError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result and args.show:
        result.table.show(args.show, truncate=False)
    if result and result.report:
        print(json.dumps(result.report, indent=2))
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewise",
        description="Customer-churn jobs. Without a command, shows each customer's spend before"
        " their penultimate order in DATA/orders.parquet and whether they then churned.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--data", default="data", help="the data folder (default: %(default)s)"
    )
    parser.set_defaults(
        job=lambda spark, a: JobResult(orders_churn_entry(spark, a.data)), show=20
    )
    subparsers = parser.add_subparsers(title="commands", metavar="COMMAND")

    def add_command(
        name: str, summary: str, path_args: str, job: Job, show: int = 0
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name in path_args.split():
            command.add_argument(
                f"--{arg_name}", required=True, help=PATH_HELP[arg_name]
            )
        command.add_argument(
            "--show", type=int, default=show, help="result rows to print"
        )
        command.set_defaults(job=job)
        return command

    _add_feature_commands(add_command)
    _add_feature_store_commands(add_command)
    _add_model_commands(add_command)
    _add_monitoring_commands(add_command)
    _add_streaming_commands(add_command)
    return parser


def _add_feature_commands(add_command: AddCommand) -> None:
    add_command(
        "ingest",
        "clean a raw event feed and set unreadable rows aside",
        "events out",
        lambda spark, a: events.ingest_event_feed(
            spark, a.events, a.out, a.time_pattern
        ),
    ).add_argument(
        "--time-pattern", help="a Spark datetime pattern, if times are not ISO or epoch"
    )

    add_command(
        "rollup",
        "roll the log up into three measures per user",
        "events out",
        lambda spark, a: events.build_lifetime_rollup(spark, a.events, a.out),
    )

    command = add_command(
        "features", "build the strict feature table", "events out", _build_features
    )
    command.add_argument(
        "--nth-from-last", type=_parse_positive_int, default=PENULTIMATE, metavar="N"
    )
    command.add_argument("--zero-frac", type=float, default=STRICT_THRESHOLDS.zero_frac)
    command.add_argument("--null-frac", type=float, default=STRICT_THRESHOLDS.null_frac)
    command.add_argument(
        "--sample", action="store_true", help="also write an entity sample"
    )

    add_command(
        "inclusive-features",
        "build the feature table whose windows include the last event",
        "events out",
        lambda spark, a: features.build_inclusive_feature_table(
            spark, a.events, a.out, a.sample
        ),
    ).add_argument("--sample", action="store_true", help="also write an entity sample")

    add_command(
        "features-at",
        "build the strict feature table at supplied moments",
        "events anchors out",
        lambda spark, a: features.build_features_at_anchors(
            spark, a.events, a.anchors, a.out
        ),
    )

    command = add_command(
        "refresh", "add new events to a stored feature table", "events out", _refresh
    )
    command.add_argument(
        "--load", required=True, help="a name that identifies this delivery"
    )

    command = add_command(
        "training-set",
        "label a feature table and choose its usable features",
        "events out",
        lambda spark, a: training_sets.build_training_dataset(
            spark, a.events, a.out, a.features, a.horizon
        ),
    )
    command.add_argument(
        "--features", help="the feature table (default: the one in --out)"
    )
    command.add_argument(
        "--horizon",
        type=_parse_positive_int,
        default=CHURN_HORIZON_DAYS,
        metavar="DAYS",
    )

    add_command(
        "purchase-training-set",
        "make a training row at every purchase",
        "events out",
        lambda spark, a: training_sets.build_purchase_level_training_set(
            spark, a.events, a.out
        ),
    )

    add_command(
        "view-training-set",
        "make a training row at every anchor from the feature view",
        "anchors snapshots events out",
        lambda spark, a: training_sets.build_feature_view_training_set(
            spark, a.anchors, a.snapshots, a.events, a.out
        ),
    )


def _add_feature_store_commands(add_command: AddCommand) -> None:
    add_command(
        "repair",
        "rewrite a copy of an export in the feature view's types",
        "export out",
        lambda spark, a: feature_store.repair_feature_export(spark, a.export, a.out),
    )

    add_command(
        "merge",
        "upsert an export into a copy of the snapshots",
        "export snapshots out",
        lambda spark, a: feature_store.merge_export_into_snapshots(
            spark, a.export, a.snapshots, a.out
        ),
    )

    command = add_command(
        "materialize", "load the serving table", "snapshots out", _materialize
    )
    command.add_argument("--start", type=datetime.fromisoformat)
    command.add_argument("--end", type=datetime.fromisoformat)
    _add_view_time_argument(command)

    summary = "load the serving table from where the last catch-up ended"
    command = add_command("catch-up", summary, "snapshots out", _run_catch_up)
    command.add_argument("--end", type=datetime.fromisoformat, help="(default: now)")
    command.add_argument(
        "--late-days", type=float, default=0, help="how much further to look back"
    )
    _add_view_time_argument(command)

    command = add_command(
        "sync",
        "make the serving table follow its source, reading only new files where it can",
        "snapshots out",
        lambda spark, a: serving.sync_serving_table(spark, a.snapshots, a.out, a.view),
    )
    _add_view_time_argument(command)

    command = add_command(
        "lookup",
        "show what is served for some users",
        "serving",
        _run_lookup,
        show=1000,
    )
    command.add_argument("--users", nargs="+", type=int, required=True)
    command.add_argument(
        "--now", type=datetime.fromisoformat, help="the time to judge expiry by"
    )
    _add_view_time_argument(command)

    add_command(
        "serve-from-log",
        "publish monthly snapshots of the log and serve them to entity rows",
        "events anchors out",
        lambda spark, a: serving.serve_features_from_log(
            spark, a.events, a.anchors, a.out
        ),
    )

    add_command(
        "backfill",
        "write monthly snapshots from the log",
        "events out",
        lambda spark, a: backfill.backfill_monthly_snapshots(
            spark, a.events, a.out, a.months
        ),
    ).add_argument(
        "--months", nargs="+", type=date.fromisoformat, help="rebuild only these"
    )

    add_command(
        "refresh-snapshots",
        "rewrite the monthly snapshots that changes in the log bear on",
        "events out",
        lambda spark, a: backfill.refresh_monthly_snapshots(spark, a.events, a.out),
    )


def _add_model_commands(add_command: AddCommand) -> None:
    def add_training_command(
        name: str, summary: str, path_args: str, job: Job, defaults: Boosting
    ):
        command = add_command(name, summary, path_args, job)
        command.add_argument(
            "--trees", type=_parse_positive_int, default=defaults.n_trees
        )
        command.add_argument(
            "--depth", type=_parse_positive_int, default=defaults.max_depth
        )
        command.add_argument("--balance-classes", action="store_true")
        if "examples" in path_args:
            command.add_argument(
                "--time", default=models.EXAMPLE_TIME_COL, help="the time column"
            )
        command.set_defaults(boosting=defaults)
        return command

    add_training_command(
        "train",
        "train the baseline model with early stopping",
        "examples out",
        lambda spark, a: models.train_baseline_model(
            spark, a.examples, a.out, a.time, _build_boosting_config(a)
        ),
        training.BASELINE_BOOSTING,
    )

    add_training_command(
        "train-from-log",
        "go from the log to the baseline model",
        "events out",
        lambda spark, a: end_to_end.baseline_from_log(
            spark, a.events, a.out, _build_boosting_config(a)
        ),
        training.BASELINE_BOOSTING,
    )

    add_training_command(
        "calibrate",
        "train and calibrate a classifier on a saved feature list",
        "examples out",
        _calibrate,
        training.CLASSIFIER_BOOSTING,
    ).add_argument(
        "--feature-list", help="a .json list or a table (default: the baseline's)"
    )

    add_training_command(
        "cross-validate",
        "evaluate boosted trees on five expanding time folds",
        "examples",
        lambda spark, a: models.cross_validate(
            spark, a.examples, a.features, a.time, _build_boosting_config(a)
        ),
        training.CROSS_VALIDATION_BOOSTING,
    ).add_argument("--features", nargs="+", default=models.CROSS_VALIDATION_FEATURES)

    add_training_command(
        "end-to-end",
        "go from the log to calibrated probabilities, resuming after a stop",
        "events out",
        lambda spark, a: end_to_end.churn_end_to_end(
            spark, a.events, a.out, _build_boosting_config(a)
        ),
        training.CLASSIFIER_BOOSTING,
    )

    add_training_command(
        "score-current",
        "give every user a churn probability as of their latest event",
        "events out",
        lambda spark, a: end_to_end.score_current_users(
            spark, a.events, a.out, _build_boosting_config(a)
        ),
        training.CLASSIFIER_BOOSTING,
    )

    add_training_command(
        "score-from-view",
        "learn from the feature view's past values, then score the users that it serves",
        "anchors snapshots events out",
        lambda spark, a: end_to_end.score_from_feature_view(
            spark, a.anchors, a.snapshots, a.events, a.out, _build_boosting_config(a)
        ),
        training.CLASSIFIER_BOOSTING,
    )

    add_command(
        "score",
        "score a table with a saved model",
        "examples model out",
        lambda spark, a: models.score_table(spark, a.examples, a.model, a.out),
    )


def _add_monitoring_commands(add_command: AddCommand) -> None:
    add_command(
        "audit",
        "check every column of a training set",
        "examples",
        lambda spark, a: audits.audit_training_set(spark, a.examples),
        show=1000,
    )

    add_command(
        "audit-model",
        "report the spread and the AUC of a saved model's scores",
        "examples model",
        lambda spark, a: audits.audit_saved_model(spark, a.examples, a.model),
    )

    command = add_command(
        "drift",
        "measure how the listed features shift from training to validation rows",
        "examples",
        lambda spark, a: audits.feature_drift_report(
            spark, a.examples, a.feature_list, a.time
        ),
        show=1000,
    )
    command.add_argument(
        "--feature-list", required=True, help="a .json list of names, or a table"
    )
    command.add_argument(
        "--time", default=models.EXAMPLE_TIME_COL, help="the time column"
    )

    command = add_command(
        "skew",
        "compare published snapshots with what the log gives",
        "snapshots events",
        lambda spark, a: audits.training_serving_skew(
            spark, a.snapshots, a.events, a.view
        ),
        show=1000,
    )
    _add_view_time_argument(command)

    command = add_command(
        "miss-causes",
        "tell why the feature view has nothing for some anchors",
        "anchors snapshots events out",
        lambda spark, a: audits.feature_view_miss_causes(
            spark, a.anchors, a.snapshots, a.events, a.out, a.view
        ),
    )
    _add_view_time_argument(command)

    add_command(
        "late-arrivals",
        "find anchors whose windows count purchases that had not yet arrived",
        "anchors events out",
        lambda spark, a: audits.late_arrival_leak_audit(
            spark, a.anchors, a.events, a.out
        ),
        show=1000,
    )

    add_command(
        "thresholds",
        "show each model's cutoff with the best F1",
        "scores",
        _select_best_thresholds,
        show=100,
    )

    add_command(
        "settle",
        "fill in the outcomes of served scores, in a copy of their log",
        "scores events out",
        lambda spark, a: outcomes.backfill_score_labels(
            spark, a.scores, a.events, a.out
        ),
    )

    add_command(
        "recalibration",
        "test whether calibrating on earlier scores improves later ones",
        "scores out",
        lambda spark, a: monitoring.recalibration_report(spark, a.scores, a.out),
        show=100,
    )


def _add_streaming_commands(add_command: AddCommand) -> None:
    def add_stream(
        name: str, summary: str, path_args: str, start_stream: Callable
    ) -> None:
        def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
            paths = [getattr(args, arg_name) for arg_name in path_args.split()]
            options = {"view": args.view} if "view" in args else {}
            queries = start_stream(
                spark, *paths, pace=TriggerConfig(args.every, args.max_files), **options
            )
            await_all(*(queries if isinstance(queries, tuple) else [queries]))

        command = add_command(f"stream-{name}", summary, path_args, run_stream)
        command.add_argument(
            "--every", help="keep running at an interval such as '5 minutes'"
        )
        command.add_argument(
            "--max-files", type=_parse_positive_int, help="the most files in one batch"
        )
        if "snapshots" in path_args:
            _add_view_time_argument(command)

    add_stream("ingest", "clean a feed as it arrives", "events out", ingest_event_feed)
    add_stream(
        "rollup",
        "keep the lifetime rollup current",
        "events out",
        maintain_lifetime_rollup,
    )
    add_stream(
        "features", "keep window features current", "events out", maintain_user_features
    )
    add_stream(
        "labels", "label arriving anchors", "anchors events out", maintain_churn_labels
    )
    add_stream(
        "alerts", "raise alerts for lapsed buyers", "events out", maintain_lapse_alerts
    )
    add_stream(
        "serving",
        "keep the serving table current",
        "snapshots out",
        maintain_serving_table,
    )
    add_stream(
        "lookup",
        "add features to arriving rows",
        "anchors snapshots out",
        look_up_features,
    )
    add_stream(
        "quality",
        "keep daily model quality current",
        "scores out",
        maintain_model_quality,
    )


def _add_view_time_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--time",
        dest="view",
        type=USER_STATS.timed_by,
        default=USER_STATS.time,
        metavar="COLUMN",
        help="the snapshots' time column (default: %(default)s; backfill writes snapshot_ts)",
    )


def _build_features(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    thresholds = SparsityThresholds(args.zero_frac, args.null_frac)
    return features.build_feature_table(
        spark, args.events, args.out, args.nth_from_last, thresholds, args.sample
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    table = IncrementalFeatures(spark, args.out)
    table.load(events.read_events(spark, args.events), LoadId(args.load))
    return JobResult(table.read())


def _materialize(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    table = serving.ServingTable(spark, args.out, args.view)
    changed_df = table.materialize(
        read_table(spark, args.snapshots), args.start, args.end
    )
    return JobResult(table.read(), {"n_changed": changed_df.count()})


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    table = serving.ServingTable(spark, args.out, args.view)
    end = args.end or datetime.now(UTC)
    changed_df = table.catch_up(read_table(spark, args.snapshots), end, args.late_days)
    return JobResult(changed_df, {"n_changed": changed_df.count()})


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    users_df = create_local_df(
        spark, [{"user_id": user} for user in args.users], "user_id long"
    )
    table = serving.ServingTable(spark, args.serving, args.view)
    return JobResult(table.look_up(users_df, args.now or datetime.now(UTC)))


def _select_best_thresholds(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    sweep_df = threshold_sweep(
        monitoring.read_scores(spark, args.scores), monitoring.MODEL_KEY
    )
    return JobResult(sweep_df.where("is_best").drop("is_best"))


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    feature_cols = (
        models.read_feature_list(spark, args.feature_list)
        if args.feature_list
        else None
    )
    return models.calibrate_churn_model(
        spark,
        args.examples,
        args.out,
        feature_cols,
        args.time,
        _build_boosting_config(args),
    )


def _build_boosting_config(args: argparse.Namespace) -> Boosting:
    return replace(
        args.boosting,
        n_trees=args.trees,
        max_depth=args.depth,
        balance_classes=args.balance_classes,
    )


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)
