import pytest
from pyspark.sql.functions import col, desc, lit

from lapsewise.errors import InputError, TrainingError
from lapsewise.operators import splits
from lapsewise.operators.splits import ClassCounts
from lapsewise.queries import events, events_sql, preparation, preparation_sql
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import BASE_TIME, day, rows_of, table


def examples(spark, n_rows, n_positive):
    return spark.range(n_rows).selectExpr(
        "id AS user_id", f"bigint(id < {n_positive}) AS label"
    )


def test_temporal_split_interpolates_cutoff_and_excludes_null_timestamps(spark):
    df = table(spark, "time timestamp", [[day(n)] for n in range(1, 6)] + [[None]])
    split = splits.temporal_split(df, "time")
    assert split.cutoff_time == day(4.2)
    split_names = [name for _, name in rows_of(df.select("time", split.name))]
    assert split_names == ["train", "train", "train", "train", "valid", None]


def test_temporal_split_has_no_cutoff_when_all_timestamps_are_null(spark):
    df = table(spark, "time timestamp, label long", [(None, 0)])
    split = splits.temporal_split(df, "time")
    assert split.cutoff_time is None
    assert rows_of(splits.label_balance(df, split.subsets)) == [
        ("all", 1, 0, 1, True, 1.0),
        ("train", 0, 0, 0, True, 1.0),
        ("valid", 0, 0, 0, True, 1.0),
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_positive", "quotas"),
    [
        (10_001, 3_700, ClassCounts(1261, 740)),
        (12, 6, ClassCounts(1, 2)),
        (10, 1, ClassCounts(2, 0)),
    ],
)
def test_holdout_has_exact_class_quotas(spark, n_rows, n_positive, quotas):
    df = examples(spark, n_rows, n_positive)
    holdout = splits.stratified_split(df)
    assert holdout.held_out == ClassCounts.of(df.where(holdout.is_held_out)) == quotas
    assert holdout.rest == ClassCounts.of(df.where(~holdout.is_held_out))


def test_holdout_is_deterministic_per_seed_and_unbiased_by_id(spark):
    def get_holdout_ids(df, seed):
        return rows_of(
            df.where(splits.stratified_split(df, seed=seed).is_held_out), "user_id"
        )

    df = examples(spark, 5000, 1000)
    holdout_ids = get_holdout_ids(df, 42)
    assert (
        holdout_ids
        == get_holdout_ids(df.orderBy(desc("user_id")).repartition(3), 42)
        != get_holdout_ids(df, 43)
    )
    assert sum(user for (user,) in holdout_ids) / len(holdout_ids) == pytest.approx(
        2500, abs=150
    )


def test_holdout_requires_both_classes_and_binary_labels(spark):
    with pytest.raises(TrainingError):
        splits.stratified_split(examples(spark, 10, 0))
    with pytest.raises(TrainingError, match="outside the holdout"):
        splits.stratified_split(examples(spark, 2, 1))
    with pytest.raises(InputError, match="other than 0 and 1"):
        ClassCounts.of(table(spark, "label long", [[0], [1], [None]]))


@pytest.mark.parametrize(("n_rows", "starts"), [(14, [4, 6, 8, 10, 12]), (5, [])])
def test_expanding_folds_assign_remainder_to_first_training_set(spark, n_rows, starts):
    df = examples(spark, n_rows, 0)
    assert splits.expanding_folds(df, ["user_id"])[1] == [
        range(start, start + 2) for start in starts
    ]
    assert splits.time_series_folds(df, ["user_id"]).count() == sum(
        start + 2 for start in starts
    )


def test_entity_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    anchors = spark.range(20_000).select(
        col("id").alias("user_id"), lit(BASE_TIME).alias("as_of_ts")
    )
    users = [user for user, _ in rows_of(splits.sample_entities(anchors))]
    assert len(set(users)) == 1000
    assert users == [
        user for user, _ in rows_of(splits.sample_entities(anchors.repartition(5)))
    ]
    assert (
        max(abs(user / 20_000 - rank / 1000) for rank, user in enumerate(users)) < 0.06
    )
    assert splits.sample_entities(anchors.where("user_id < 7")).count() == 7


def test_holdout_query_fills_class_quotas_from_training_rows(spark, odd_dir):
    result_pdf = preparation.stratified_holdout(spark, odd_dir).toArrow().to_pandas()
    training_rows = run_sql(preparation_sql.TRAINING_ROWS, odd_dir)
    assert sorted(result_pdf.user_id) == sorted(training_rows["user_id"].to_pylist())
    assert result_pdf.held_out.sum() == -(-len(result_pdf) // 5)
    assert (
        result_pdf.groupby("label")
        .held_out.transform("sum")
        .equals(result_pdf.class_quota)
    )


def test_sample_query_returns_all_users_when_fewer_than_sample_size(spark, odd_dir):
    all_users_sql = f"SELECT user_id, as_of_ts FROM ({events_sql.NTH_FROM_LAST_ANCHORS}) WHERE n = 1"
    assert_tables_equal(
        events.sample_entities(spark, odd_dir), run_sql(all_users_sql, odd_dir)
    )
