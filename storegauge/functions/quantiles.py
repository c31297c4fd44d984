"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` buffer all of a group's values in one task's memory. This
module counts each distinct value, uses a histogram of narrow buckets to locate the target ranks,
and sorts only the buckets that contain them.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.ranking import value_bucket

# Keys for a series (one column's values within one group) and for a bucket of that series.
_SERIES_KEY_SQL = "_group, _measure"
_BUCKET_KEY = ["_group", "_measure", "_band"]


class Quantile(NamedTuple):
    """Specification of a quantile of one column. Defaults to the median.

    With ``interpolate=False``, the result is the smallest value whose cumulative weight reaches
    ``fraction`` of the group's total weight.
    """

    column: str
    fraction: float = 0.5
    interpolate: bool = True

    @property
    def share(self) -> str:
        """Return SQL for the interpolation weight of a rank range among ``_total`` sorted values.

        The range covers the 1-based ranks in (``_below``, ``_through``]. Ranks are compared as
        integers, so rounding error cannot select an adjacent value.
        """
        numerator, denominator = Fraction(str(self.fraction)).as_integer_ratio()
        if self.interpolate:
            rank = f"(_total - 1) * {numerator} div {denominator} + 1"
            upper_weight = f"(_total - 1) * {numerator} % {denominator} / {denominator}"
        else:
            rank = f"greatest((_total * {numerator} + {denominator - 1}) div {denominator}, 1)"
            upper_weight = "0d"
        return (
            f"if({rank} > _below AND {rank} <= _through, 1 - {upper_weight}, 0)"
            f" + if({rank} >= _below AND {rank} < _through, {upper_weight}, 0)"
        )


def quartiles(
    column: str, q1_name: str, median_name: str, q3_name: str
) -> dict[str, Quantile]:
    """Return the three quartile specs for a column, keyed by the given output names."""
    return {
        q1_name: Quantile(column, 0.25),
        median_name: Quantile(column),
        q3_name: Quantile(column, 0.75),
    }


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values: ``sample_size`` and a column per quantile.

    Null values are ignored, but null is a valid group key. ``weight`` names a column of positive
    integers. ``sample_size`` is the count, or total weight, of the first quantile's values.
    If ``group`` is empty, the result always has exactly one row.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    share_exprs = {
        name: f"CASE _measure WHEN {columns.index(quantile.column)} THEN {quantile.share} END"
        for name, quantile in quantiles.items()
    }
    counts = _value_counts(df, group, columns, weight)
    target_buckets = _cumulative_histogram(counts).filter(
        " OR ".join(f"{share} > 0" for share in share_exprs.values())
    )
    cumulative_weight = f"_below + sum(_weight) OVER (PARTITION BY {_SERIES_KEY_SQL}, _band ORDER BY _value)"
    ranked_values = counts.join(target_buckets, _BUCKET_KEY).withColumns(
        {
            "_below": F.expr(f"{cumulative_weight} - _weight"),
            "_through": F.expr(cumulative_weight),
        }
    )
    return ranked_values.groupBy(
        *(F.expr(f"_group.`{name}` AS `{name}`") for name in group)
    ).agg(
        F.expr("coalesce(max(_total) FILTER (WHERE _measure = 0), 0) AS sample_size"),
        *(
            F.expr(f"sum(_value * {share}) AS `{name}`")
            for name, share in share_exprs.items()
        ),
    )


def _value_counts(
    df: DataFrame, group: Sequence[str], columns: Sequence[str], weight: str | None
) -> DataFrame:
    """Sum the weight of each distinct value. The group key is a struct so nulls match in joins."""
    group_sql = ", ".join(f"`{name}`" for name in group)
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return (
        df.selectExpr(
            f"struct({group_sql}) AS _group" if group else "0 AS _group",
            f"`{weight}` AS _weight" if weight else "1 AS _weight",
            f"posexplode(array({values_sql})) AS (_measure, _value)",
        )
        .filter("_value IS NOT NULL")
        .groupBy("_group", "_measure", "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_band", value_bucket("_value", resolution=4096))
    )


def _cumulative_histogram(counts: DataFrame) -> DataFrame:
    """Return each bucket's exclusive and inclusive cumulative weight, and its series total."""
    cumulative_weight = (
        f"sum(_weight) OVER (PARTITION BY {_SERIES_KEY_SQL} ORDER BY _band)"
    )
    return (
        counts.groupBy(*_BUCKET_KEY)
        .agg(F.sum("_weight").alias("_weight"))
        .selectExpr(
            *_BUCKET_KEY,
            f"{cumulative_weight} - _weight AS _below",
            f"{cumulative_weight} AS _through",
            f"sum(_weight) OVER (PARTITION BY {_SERIES_KEY_SQL}) AS _total",
        )
    )
