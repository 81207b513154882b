"""Profile the event log in a single scan, collecting statistics shared by downstream steps."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, rand, when

from lapsewise.operators.events import is_purchase
from lapsewise.operators.joins import (
    SAMPLE_COUNT_COL,
    SKEW_SAMPLE_FRACTION,
    build_hot_key_condition,
)
from lapsewise.sources.scratch import materialize


@dataclass(frozen=True)
class LogCensus:
    """``amounts`` holds row counts (``copies``) by ``order_value``, ``is_timed`` and ``is_order``.

    ``is_heavy`` is the hot key predicate on ``user_id``, as in ``joins.detect_hot_keys``.
    """

    amounts: DataFrame
    is_heavy: Column | None

    @classmethod
    def take(cls, events: DataFrame) -> "LogCensus":
        """Profile the events. Sampled rows are duplicated so that the exact counts are unaffected."""
        sample_flags = when(
            rand(0) < SKEW_SAMPLE_FRACTION, lit([False, True])
        ).otherwise(lit([False]))
        exploded_df = events.withColumn("entries", sample_flags).withColumn(
            "is_probe", explode("entries")
        )
        exact_count_keys = {
            "is_timed": col("event_ts").isNotNull(),
            "is_order": is_purchase(),
            "order_value": col("order_value"),
        }
        counts = exploded_df.groupBy(
            when(col("is_probe"), col("user_id")).alias("user_id"),
            *(
                when(~col("is_probe"), value).alias(name)
                for name, value in exact_count_keys.items()
            ),
        ).agg(count("*").alias("copies"))
        counts = materialize(counts)
        sample_counts = counts.where("is_timed IS NULL").withColumnRenamed(
            "copies", SAMPLE_COUNT_COL
        )
        return cls(
            counts.where("is_timed IS NOT NULL"),
            build_hot_key_condition(sample_counts, ["user_id"]),
        )

    @property
    def purchase_amounts(self) -> DataFrame:
        return self.amounts.where("is_timed AND is_order").select(
            "order_value", "copies"
        )

    def count_untimed(self) -> int:
        return self.amounts.where("NOT is_timed").agg(F.sum("copies")).first()[0] or 0
