"""Currency, error and trend metrics. Undefined results are null, never an exception or NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ACCURATE_BELOW_PCT = 15
ACCEPTABLE_BELOW_PCT = 40
TREND_LAG_ROWS = 3

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def cents_to_dollars(cents: ColumnOrName) -> Column:
    """Convert cents to dollars. Sum the cents first: integer sums do not depend on row order."""
    return _to_column(cents) / 100


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = _to_column(value)
    return F.when(value > 0, value)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return _to_column(part) / positive_or_null(total) * 100


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the signed change from ``base`` to ``value`` as a fraction of ``base``."""
    base = _to_column(base)
    return F.try_divide(_to_column(value) - base, base)


def percent_error(estimate: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the signed error of an estimate as a percentage of the actual value."""
    return relative_change(estimate, actual) * 100


def accuracy_tier(error_pct: ColumnOrName) -> Column:
    """Classify a percent error, rounding to one decimal place first to match the displayed value."""
    rounded_error = F.round(F.abs(error_pct), 1)
    return (
        F.when(rounded_error < ACCURATE_BELOW_PCT, "Accurate")
        .when(rounded_error < ACCEPTABLE_BELOW_PCT, "Acceptable")
        .when(rounded_error.isNotNull(), "Unreliable")
        .otherwise("Unknown")
    )


def uncertainty_weighted_mean(*signals: tuple[ColumnOrName, float]) -> Column:
    """Average the non-null ``(signal, uncertainty)`` pairs, weighting each by 1 / uncertainty."""
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0.0)
    for signal, uncertainty in signals:
        signal = _to_column(signal)
        weight = 1 / uncertainty
        weighted_sum += F.zeroifnull(signal * weight)
        total_weight += F.when(signal.isNotNull(), weight).otherwise(0.0)
    return F.try_divide(weighted_sum, total_weight)


def exceeds_with_tolerance(value: ColumnOrName, threshold: Column) -> Column:
    """Test ``value > threshold``, tolerating rounding error from distributed floating-point sums."""
    return _to_column(value) - threshold > F.abs(threshold) * 1e-12


def month_index(date_col: ColumnOrName) -> Column:
    """Return the months since year 0, so that a difference counts the month boundaries crossed."""
    return F.year(date_col) * 12 + F.month(date_col)


def monthly_window(series_key: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by month. Partitions are small: at most a row per month."""
    return Window.partitionBy(*series_key).orderBy("month")


def trend_baseline(value: ColumnOrName, series_key: Sequence[str]) -> Column:
    """Return the trend baseline: the value three rows earlier in the series, regardless of gaps."""
    return F.lag(value, TREND_LAG_ROWS).over(monthly_window(series_key))
