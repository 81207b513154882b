import numpy as np
import pandas as pd
import pytest

from lapsewise.errors import InputError
from lapsewise.operators import leakage, profiling, selection
from lapsewise.queries import audits, events, preparation
from tests.tables import NAN, collect_by_key, rows_of, table


def make_df_from_columns(spark, **columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return table(spark, schema, list(zip(*columns.values())))


def assert_near_quantile(estimate, values, q):
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_single_value_with_nulls_is_low_cardinality_but_not_constant(spark):
    df = make_df_from_columns(
        spark,
        gaps=[7, 7, None],
        flat=[7, 7, 7],
        empty=[None, NAN, None],
        zeros=[0.0, -0.0, 0.0],
    )
    diagnostics_df = profiling.feature_diagnostics(df)
    assert rows_of(diagnostics_df, "column_name", "low_unique", "is_constant") == [
        ("empty", True, True),
        ("flat", True, True),
        ("gaps", True, False),
        ("zeros", True, True),
    ]


def test_distinct_counts_are_exact_for_large_ids_and_long_strings(spark):
    rows = [
        (2**60, "a" * 5000 + "x"),
        (2**60 + 1, "a" * 5000 + "y"),
        (None, "a" * 5000 + "y "),
    ]
    profile_df = profiling.exact_column_profile(
        table(spark, "id long, note string", rows)
    )
    assert rows_of(profile_df, "column_name", "n_distinct", "varies") == [
        ("id", 2, True),
        ("note", 3, True),
    ]


def test_empty_input_returns_one_row_per_column(spark):
    empty_df = table(spark, "x double, label long", [])
    assert (
        rows_of(
            profiling.approx_column_profile(empty_df), "approx_distinct", "null_frac"
        )
        == [(0, None)] * 2
    )
    assert rows_of(selection.drop_low_variance(empty_df, ["x"])) == [
        ("x", None, None, "constant", True)
    ]
    assert rows_of(selection.drop_leaky_features(empty_df, ["x"])) == [
        ("x", None, None, "keep", False)
    ]


def test_threshold_leak_scan_treats_nulls_as_minus_one(spark):
    df = make_df_from_columns(
        spark,
        rising=[1, 2, 40, 50],
        gap=[1, 2, 40, None],
        falling=[9, 9, 3, None],
        empty=[None] * 4,
        label=[0, 0, 1, 1],
    )
    assert rows_of(
        leakage.threshold_leak_scan(df, ["rising", "gap", "falling", "empty"])
    ) == [
        ("falling", 3, 1.0, 3.0, "le", True),
        ("gap", 3, 0.75, 2.0, "gt", False),
        ("rising", 4, 1.0, 2.0, "gt", True),
    ]


def test_near_constant_and_low_variance_filters_differ_at_threshold(spark):
    df = make_df_from_columns(spark, x=[0] * 9 + [1], once=[5] + [None] * 9)
    assert rows_of(selection.drop_near_constant(df, ["x", "once"]), "dropped") == [
        (False,),
        (False,),
    ]
    assert rows_of(
        selection.drop_low_variance(df, ["x"], zero_frac=0.9), "verdict"
    ) == [("zeros",)]


def test_selection_falls_back_to_non_null_features_when_none_vary(spark):
    df = make_df_from_columns(spark, b=[1, None], empty=[None, NAN], a=[2, 2])
    selection_df = selection.select_informative(df, df.columns)
    assert rows_of(selection_df, "feature", "list_order") == [
        ("a", 1),
        ("b", 2),
        ("empty", None),
    ]


def test_key_and_target_columns_are_excluded_from_features(spark):
    schema = (
        "user_id long, timestamp_ms long, days_to_next double, churn int, orders_30d long,"
        " x int, note string"
    )
    df = selection.with_standard_label(table(spark, schema, []))
    assert selection.get_candidate_features(df) == ["orders_30d", "x"]
    saved_features = ["x", "X", "label", "orders_30d"]
    assert selection.resolve_feature_list(df, saved_features) == ["x", "orders_30d"]
    assert selection.resolve_feature_list(df, ["gone"]) == ["orders_30d"]
    with pytest.raises(InputError):
        selection.resolve_feature_list(df.drop("orders_30d"))
    with pytest.raises(InputError, match="label, churn, target"):
        selection.with_standard_label(df.drop("label"))


def test_approx_profile_has_close_distinct_counts_and_exact_flags(spark):
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 30000) AS text", "double('NaN') AS nan", "id % 2 AS two"
    )
    profile = collect_by_key(profiling.approx_column_profile(df), "column_name")
    for name, n_distinct in {"id": 200_000, "text": 30_000, "nan": 0, "two": 2}.items():
        assert profile[name]["approx_distinct"] == pytest.approx(n_distinct, rel=0.02)
        assert (
            profile[name]["is_constant"]
            == profile[name]["mostly_null"]
            == (name == "nan")
        )


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_approx_thresholds_report_exact_and_near_optimal_accuracy(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    examples = pd.read_parquet(f"{data_dir}/churn_examples.parquet")
    exact_rules = collect_by_key(audits.threshold_leak_scan(spark, data_dir), "feature")
    approx_rules = collect_by_key(
        audits.approx_threshold_leak_scan(spark, data_dir), "feature"
    )
    assert approx_rules.keys() == exact_rules.keys()
    for name, rule in approx_rules.items():
        values = examples[name]
        predicts_churn = (values.fillna(-1) > rule["threshold"]) == (
            rule["direction"] == "gt"
        )
        assert rule["accuracy"] == pytest.approx(
            (predicts_churn == examples.label).mean()
        )
        assert rule["accuracy"] >= exact_rules[name]["accuracy"] - (
            0.01 if values.nunique() > 10 else 0
        )
        assert values.min() <= rule["threshold"] <= values.max()
        assert rule["n_values"] == values.count()


def test_approx_spend_quantiles_are_within_rank_error(spark, odd_dir):
    activity = pd.read_parquet(f"{odd_dir}/activity_log.parquet")
    amounts = activity.order_value[
        (activity.is_purchase == 1) & activity.event_ts.notna()
    ].dropna()
    actual = rows_of(events.approx_spend_quantiles(spark, odd_dir))
    assert [row[:2] for row in actual] == [
        (pct, len(amounts)) for pct in (20, 40, 50, 60, 80, 90)
    ]
    for pct, _, estimate in actual:
        assert_near_quantile(estimate, amounts, pct / 100)


def test_approx_scaler_quartiles_use_only_training_rows(spark, odd_dir):
    examples = pd.read_parquet(f"{odd_dir}/churn_examples.parquet")
    train = examples[
        examples.event_timestamp <= examples.event_timestamp.quantile(0.8, "lower")
    ]
    stats_by_feature = collect_by_key(
        preparation.approx_scaler_statistics(spark, odd_dir), "feature"
    )
    for name, stats in stats_by_feature.items():
        values = train[name].dropna().to_numpy(np.float64)
        assert stats["n_values"] == len(values)
        if not len(values):
            assert (stats["median"], stats["divisor"]) == (None, 1)
            continue
        for quartile, q in {"q25": 0.25, "median": 0.5, "q75": 0.75}.items():
            assert_near_quantile(stats[quartile], values, q)
        assert stats["divisor"] == (stats["q75"] - stats["q25"] or 1)


def test_approx_column_profile_query_matches_pandas(spark, odd_dir):
    examples = pd.read_parquet(f"{odd_dir}/churn_examples.parquet")
    profile = collect_by_key(
        audits.approx_column_profile(spark, odd_dir), "column_name"
    )
    assert profile.keys() == set(examples.columns)
    for name, stats in profile.items():
        assert stats["approx_distinct"] == pytest.approx(
            examples[name].nunique(), rel=0.02
        )
        assert stats["null_frac"] == pytest.approx(examples[name].isna().mean())
        assert stats["is_constant"] == (examples[name].nunique(dropna=False) == 1)
