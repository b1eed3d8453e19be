"""Deterministic means of manually entered decimals, independent of row order and partitioning."""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide


@dataclass(frozen=True)
class DecimalMean:
    """A mean whose partial aggregates can be merged across several levels of aggregation.

    Means of short decimals often fall exactly on a rounding tie or a region boundary, where floating-point
    summation order would decide the result. Each value is therefore split into integer units of its last
    decimal place, which doubles sum exactly, and a remainder that is zero unless it has more places.
    This is much cheaper than a DECIMAL sum, and beyond 2**53 units it degrades to a float sum instead of failing.
    """

    column: str
    places: int

    @property
    def _parts(self) -> tuple[str, str, str]:
        return (
            f"{self.column}_units",
            f"{self.column}_remainder",
            f"{self.column}_count",
        )

    def partials(self, weight: Column | int = 1) -> list[Column]:
        """Return partial aggregates over rows that each represent ``weight`` observations; nulls are skipped."""
        value = col(self.column)
        scale = 10.0**self.places
        units = rint(value * scale)
        terms = units, value - units / scale, value.isNotNull().cast("long")
        return [
            F.sum(term * weight).alias(name) for term, name in zip(terms, self._parts)
        ]

    def merged(self, window: WindowSpec | None = None) -> list[Column]:
        """Return aggregate or window expressions that merge partial aggregates from a finer grain."""
        return [
            (F.sum(name).over(window) if window else F.sum(name)).alias(name)
            for name in self._parts
        ]

    def value(self) -> Column:
        """Compute the mean from a row of partial aggregates; null if there were no values."""
        units, remainder, count = map(col, self._parts)
        return try_divide(units, count * 10.0**self.places) + try_divide(
            remainder, count
        )


LATITUDE = DecimalMean("latitude", 6)
LONGITUDE = DecimalMean("longitude", 6)


def partial_position_aggs(weight: Column | int = 1) -> list[Column]:
    """Return the partial aggregates for mean latitude and longitude."""
    return LATITUDE.partials(weight) + LONGITUDE.partials(weight)


def merge_position_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Roll up the latitude and longitude partial aggregates to a coarser grain."""
    return LATITUDE.merged(window) + LONGITUDE.merged(window)


def mean_position(places: int | None = None) -> list[Column]:
    """Return the final means as latitude and longitude columns, rounded if ``places`` is given."""
    return [
        (mean.value() if places is None else F.round(mean.value(), places)).alias(
            mean.column
        )
        for mean in (LATITUDE, LONGITUDE)
    ]
