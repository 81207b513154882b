"""Skewed test data (one user has a third of all events) and helpers to inspect skew handling."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lapsewise.sources.parquet import write_table

GUEST, CLOCKLESS = 0, -1
N_EVENTS = 60_000


def write_skewed_tables(spark, output_dir) -> None:
    events_df = spark.range(N_EVENTS, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {GUEST}, IF(id % 7 = 0, {CLOCKLESS}, 1 + id % 1999)) AS user_id",
        f"timestamp_seconds(IF(user_id = {CLOCKLESS}, NULL, pmod(hash(id), 3e7))) AS event_ts",
        "bigint(pmod(hash(id, 1), 4) = 0) AS is_purchase",
        "pmod(hash(id, 2), 4000) / 4 AS order_value",
    )
    events_df = write_table(events_df, output_dir / "activity_log.parquet")
    anchors_df = events_df.where("order_value < 10").selectExpr(
        "user_id", "event_ts AS as_of_ts"
    )
    write_table(anchors_df, output_dir / "entity_anchors.parquet")


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_rows(df) -> int:
    """Return the largest partition's row count. Hashing all columns prevents join elimination."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max(F.hash("*"))
    )
    return max(row.n for row in partition_stats_df.collect())
