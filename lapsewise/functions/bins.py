"""Right-closed bins with printable labels such as ``(72.667, 80.0]``."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from lapsewise.functions.numbers import complex_literal

LABEL_DECIMALS = 3
MAX_LABEL_DECIMALS = 19

# Pad equal-width bins by this fraction of the range so that the first bin includes the minimum.
RANGE_MARGIN = 0.001


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges and one label per bin. With no edges, every value maps to null."""

    edges: tuple[float, ...] = ()
    labels: tuple[str, ...] = ()

    @classmethod
    def from_quantiles(cls, quantiles: Sequence[float | None]) -> "Bins":
        """Build bins from the distinct quantiles. The first bin includes its lower edge."""
        edges = sorted({value for value in quantiles if value is not None})
        if len(edges) < 2:
            return cls()
        return cls(tuple(edges), _format_labels(edges, include_lowest=True))

    @classmethod
    def equal_width(cls, low: float | None, high: float | None, n_bins: int) -> "Bins":
        """Build ``n_bins`` equal-width bins covering ``low`` to ``high``."""
        if low is None or high is None:
            return cls()
        margin = (high - low) * RANGE_MARGIN
        if low == high:
            padding = abs(low) * RANGE_MARGIN or RANGE_MARGIN
            low, high = low - padding, high + padding
        width = (high - low) / n_bins
        edges = [low - margin, *(low + i * width for i in range(1, n_bins)), high]
        return cls(tuple(edges), _format_labels(edges, include_lowest=False))

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index: the number of inner edges strictly below the value."""
        if not self.edges:
            return lit(None).cast("int")
        n_edges_below = sum(
            ((value > edge).cast("int") for edge in self.edges[1:-1]), lit(0)
        )
        return when(value.isNotNull(), n_edges_below)

    def label(self, value: Column) -> Column:
        return get(complex_literal(self.labels, "array<string>"), self.index(value))

    def describe(self, value: Column) -> dict[str, Column]:
        """Return the ``bin``, ``lower_edge``, ``upper_edge`` and ``bin_label`` columns."""
        index = self.index(value)
        edges = complex_literal(self.edges, "array<double>")
        return {
            "bin": index.cast("long"),
            "lower_edge": get(edges, index),
            "upper_edge": get(edges, index + 1),
            "bin_label": self.label(value),
        }


def _format_labels(edges: Sequence[float], include_lowest: bool) -> tuple[str, ...]:
    for decimals in range(LABEL_DECIMALS, MAX_LABEL_DECIMALS + 1):
        rounded = [_round_edge(edge, decimals) for edge in edges]
        if len(set(rounded)) == len(rounded):
            break
    if include_lowest:
        rounded[0] -= Decimal(10) ** -decimals
    return tuple(
        f"({_format_edge(low)}, {_format_edge(high)}]"
        for low, high in pairwise(rounded)
    )


def _round_edge(edge: float, decimals: int) -> Decimal:
    """Round to ``decimals`` places, or to that many significant digits if ``abs(edge) < 1``."""
    if 0 < abs(edge) < 1:
        decimals -= math.floor(math.log10(abs(edge))) + 1
    scaled = float(Decimal(edge).scaleb(decimals))
    if abs(scaled) >= 2**53:
        return Decimal(repr(edge))
    return Decimal(round(scaled)).scaleb(-decimals)


def _format_edge(edge: Decimal) -> str:
    integer_part, _, fractional_part = f"{edge:f}".partition(".")
    return f"{integer_part}.{fractional_part.rstrip('0') or '0'}"
