from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.operators.quantiles import (
    compute_distributions,
    grouped_quantiles,
    order_statistics,
    quantile,
)
from tests.tables import NAN, collect_by_key, table

QUANTILES = [0, 0.01, 0.2, 0.5, 0.6, 0.9, 1]
N_ROWS = 3001


@pytest.fixture(scope="module")
def awkward_columns():
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(3, 4, N_ROWS),
        "signed.sparse": np.where(
            rng.random(N_ROWS) < 0.6, NAN, rng.normal(size=N_ROWS)
        ),
        "mostly_zero": np.where(rng.random(N_ROWS) < 0.8, -0.0, rng.random(N_ROWS)),
        "neighbours": np.append(1 + rng.integers(0, 900, N_ROWS - 1) * 2.0**-52, 1.01),
        "tiny_and_huge": rng.choice([-1e300, 5e-324, 1e-310, 1e300], N_ROWS),
        "single": np.append(np.full(N_ROWS - 1, NAN), 4.0),
    }


def test_quantiles_match_numpy(spark, awkward_columns):
    distributions = compute_distributions(
        spark.createDataFrame(pa.table(awkward_columns)),
        list(awkward_columns),
        QUANTILES,
    )
    for name, values in awkward_columns.items():
        sorted_values = np.sort(values[~np.isnan(values)])
        assert all(
            sorted_values[rank] == value
            for rank, value in distributions[name].ranked.items()
        )
        expected = np.quantile(sorted_values, QUANTILES)
        assert [distributions[name].quantile(q) for q in QUANTILES] == pytest.approx(
            expected, rel=1e-9, abs=0
        )


def test_median_filled_quantiles_match_quantiles_of_imputed_data(
    spark, awkward_columns
):
    df = spark.createDataFrame(pa.table(awkward_columns))
    distributions = compute_distributions(
        df, list(awkward_columns), QUANTILES, median_filled=True
    )
    for name, values in awkward_columns.items():
        expected = np.quantile(
            np.where(np.isnan(values), np.nanmedian(values), values), QUANTILES
        )
        assert [
            distributions[name].median_filled_quantile(q) for q in QUANTILES
        ] == pytest.approx(expected)


def test_long_integers_keep_full_precision(spark):
    values = [2**62 + i * i for i in range(2000)] + [-(2**63), 2**63 - 1]
    df = table(spark, "x long", [[value] for value in values])
    stats = order_statistics(df, ["x"], lambda *_: [0, 3, 1000, 2001])["x"]
    assert stats.ranked == {rank: sorted(values)[rank] for rank in (0, 3, 1000, 2001)}
    median = compute_distributions(df, ["x"], [0.5])["x"].exact_quantile(0.5)
    assert median == 2**62 + Fraction(999**2 + 1000**2, 2)


def test_weights_are_treated_as_row_frequencies(spark):
    weighted_df = table(
        spark, "x double, copies long", [(1.0, 8), (2.0, 1), (12.0, 1), (None, 50)]
    )
    assert quantile(weighted_df, "x", 0.9, weight="copies") == pytest.approx(3.0)


def test_quantile_is_none_for_empty_or_all_missing_input(spark):
    assert quantile(table(spark, "x double", []), "x", 0.5) is None
    assert quantile(table(spark, "x double", [[None], [NAN]]), "x", 0.5) is None


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "large": rng.normal(size=2000),
        "tied": rng.integers(0, 3, 700) * 1.0,
        None: [7.0],
    }
    rows = [
        (name, float(value))
        for name, values in groups.items()
        for value in [*values, NAN]
    ]
    df = table(spark, "name string, x double", [*rows, ("empty", None)])
    actual = collect_by_key(
        grouped_quantiles(
            df, ["name"], "x", {f"q{n}": q for n, q in enumerate(QUANTILES)}
        ),
        "name",
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert list(actual[name].values())[1:] == pytest.approx(
            [len(values), *np.quantile(values, QUANTILES)]
        )
