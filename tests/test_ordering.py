import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.functions.numbers import complex_literal
from lapsewise.operators import ordering
from lapsewise.operators.ordering import BLOCK_COL, Blocks
from tests.tables import rows_of, table


def make_skewed_rows(n_duplicates: int) -> list[tuple]:
    """Generate rows with a hot key, a null key, several small keys and duplicates of one row."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] + [f"small {n}" for n in range(4)]
    rows = [
        (rng.choice(keys), rng.randrange(5000), rng.randrange(-9, 9))
        for _ in range(1500)
    ]
    return rows + [("hot", 2500, 1)] * n_duplicates


@pytest.mark.parametrize("copies", [0, 900])
def test_running_aggregates_match_brute_force(spark, copies):
    rows = make_skewed_rows(copies)
    df = table(spark, "key string, at long, value long", rows)
    assert Blocks.choose(df, ["key"], ["at"]).has_heavy_ties == bool(copies)

    value_col = col("value")
    actual = ordering.running_aggregates(
        df,
        ["key"],
        ["at"],
        before=[ordering.total("sum", value_col)],
        after=[ordering.least("min", value_col)],
    )
    expected = {
        (
            key,
            at,
            sum(v for k, t, v in rows if k == key and t == at),
            sum(v for k, t, v in rows if k == key and t < at),
            min((v for k, t, v in rows if k == key and t > at), default=None),
        )
        for key, at in {row[:2] for row in rows}
    }
    actual = rows_of(actual, "key", "at", "sum", "sum_before", "min_after")
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_hot_key_is_split_into_balanced_blocks(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id AS at"
    )
    block_sizes_df = (
        Blocks.choose(df, ["key"], ["at"]).assign(df).groupBy("key", BLOCK_COL).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12


@pytest.mark.parametrize("size", [0, 1, 2000])
def test_row_index_follows_sort_order(spark, size):
    rows = [(i % 3 or None, i * 7919 % 2003) for i in range(size)]
    df = table(spark, "major long, minor long", rows)
    indexed_df, n_rows = ordering.with_row_index(
        df, [col("major"), col("minor")], "position"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1]))
    assert n_rows == size
    assert rows_of(indexed_df, "position", "major", "minor") == [
        (n, *row) for n, row in enumerate(sorted_rows)
    ]


@pytest.mark.parametrize("length", [0, 1, 7, 8, 1000])
def test_binary_search_counts_smaller_elements(spark, length):
    sorted_values = [i // 2 * 3 for i in range(length)]
    values_df = spark.range(-2, 30).union(spark.range(1490, 1505))
    result_df = ordering.with_count_below(
        values_df, "n", complex_literal(sorted_values, "array<long>"), col("id"), length
    )
    assert all(
        count == bisect_left(sorted_values, value)
        for value, count in result_df.where("n >= 0").collect()
    )
