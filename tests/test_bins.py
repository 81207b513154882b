import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.functions.bins import Bins
from lapsewise.operators.buckets import equal_width_bucket, quantile_bucket
from tests.tables import NAN, rows_of, table


@pytest.mark.parametrize(
    ("edges", "labels"),
    [
        ([43.33333, 72.66667, 80], ["(43.332, 72.667]", "(72.667, 80.0]"]),
        ([0, 0, 0, 12.5], ["(-0.001, 12.5]"]),
        ([-0.0123456, 0.000987654], ["(-0.0133, 0.000988]"]),
        ([1.00001, 1.00002, 3], ["(1.0, 1.00002]", "(1.00002, 3.0]"]),
        ([0.001, 1e20], ["(0.0, 100000000000000000000.0]"]),
        ([5, 5, 5], []),
        ([None, None], []),
    ],
)
def test_quantile_labels(edges, labels):
    assert list(Bins.from_quantiles(edges).labels) == labels


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(10**7), 10**7).map(lambda cents: cents / 100),
        min_size=1,
        max_size=3,
    )
)
def test_equal_width_bins_match_pandas(values):
    binned, edges = pd.cut(values, 5, retbins=True)
    bins = Bins.equal_width(min(values), max(values), 5)
    assert bins.edges == pytest.approx(tuple(edges))
    label_upper_bounds = [
        float(label.strip("(]").split(", ")[1]) for label in bins.labels
    ]
    assert label_upper_bounds == pytest.approx(list(binned.categories.right))


def test_imputes_median_before_computing_bin_edges(spark):
    df = table(spark, "x double", [[10.0], [80.0], [None], [NAN], [300.0]])
    assert rows_of(quantile_bucket(df, "x")) == [
        (10.0, 0, 10.0, 66.0, "(9.999, 66.0]"),
        *[(80.0, 1, 66.0, 80.0, "(66.0, 80.0]")] * 3,
        (300.0, 3, 124.0, 300.0, "(124.0, 300.0]"),
    ]


def test_constant_and_all_null_columns(spark):
    zeros_df = table(spark, "x double", [[0.0], [None]])
    nulls_df = table(spark, "x double", [[None]])
    assert (
        rows_of(quantile_bucket(zeros_df, "x")) == [(0.0, None, None, None, None)] * 2
    )
    assert (
        rows_of(equal_width_bucket(zeros_df, "x"), "bin", "bin_label")
        == [(2, "(-0.0002, 0.0002]")] * 2
    )
    assert rows_of(equal_width_bucket(nulls_df, "x")) == [(None,) * 5]
