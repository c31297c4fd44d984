"""Survival analysis of launches, and projection of user retention beyond the observed months."""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.fitting import minimize
from storegauge.functions.frames import computed_once, repartition_full_width
from storegauge.functions.measures import month_index
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import build_launch_periods
from storegauge.operators.calibration import GENRE_MARKET
from storegauge.operators.forecasts import join_launch_genres
from storegauge.operators.retention import PERIOD_HORIZONS, SEGMENT_KEY
from storegauge.storage.schemas import LAUNCH_MONTHS


def fit_kaplan_meier(subjects: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``at_risk``, ``deaths`` and ``survival`` probability per group and 0-based ``period``.

    A subject is at risk through its ``last_period``, in which it either ``died`` or was censored.
    Subjects are pre-aggregated by last period, so only one row per group and period is exploded.
    """
    cumulative_window = Window.partitionBy(*group).orderBy("period")
    return (
        subjects.groupBy(*group, "last_period")
        .agg(F.count("*").alias("subjects"), F.count_if("died").alias("died"))
        .withColumn("period", F.expr("explode(sequence(0, last_period))"))
        .groupBy(*group, "period")
        .agg(
            F.sum("subjects").alias("at_risk"),
            F.expr("sum(if(period = last_period, died, 0)) AS deaths"),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("deaths") / F.col("at_risk")).over(cumulative_window),
        )
    )


def launch_survival(
    launches: DataFrame, games: DataFrame, last_month: date
) -> DataFrame:
    """Estimate survival probability and median gross of earning launches per genre, market and
    month since launch. Their product is the expected gross, corrected for survivorship bias.

    The death event is the month after a launch's last month with revenue, if the data through
    ``last_month`` covers it. Otherwise the launch is right-censored. A temporary gap in revenue is
    not an event, and launches that never had revenue are excluded.
    """
    age_months = month_index(F.lit(last_month)) - month_index("ob_date")
    observed_launches = join_launch_genres(launches, games).withColumn(
        "horizon", F.least(age_months, F.lit(len(LAUNCH_MONTHS) - 1))
    )
    earning_periods_sql = f"""transform(array({", ".join(LAUNCH_MONTHS)}),
        (usd, period) -> if(usd > 0 AND period <= horizon, period, NULL))"""
    subjects = (
        computed_once(
            observed_launches, last_earning=F.expr(f"array_max({earning_periods_sql})")
        )
        .dropna(subset="last_earning")
        .selectExpr(
            *GENRE_MARKET,
            "least(last_earning + 1, horizon) AS last_period",
            "last_earning < horizon AS died",
        )
    )
    period_key = [*GENRE_MARKET, "period"]
    period_revenue = build_launch_periods(observed_launches).filter(
        "gross_usd > 0 AND period <= horizon"
    )
    medians = exact_quantiles(
        period_revenue, period_key, {"median_gross_usd": Quantile("gross_usd")}
    )
    return (
        fit_kaplan_meier(subjects, GENRE_MARKET)
        .join(medians.drop("sample_size"), period_key, "left")
        .fillna({"median_gross_usd": 0.0})
        .withColumn("expected_gross_usd", F.col("median_gross_usd") * F.col("survival"))
    )


def project_lifetime_value(
    ltv: DataFrame, months: int = 36, bounds: tuple[float, float] = (0.01, 100)
) -> DataFrame:
    """Project each segment's retention and cumulative LTV per download for periods 0 to ``months``.

    In the shifted beta-geometric model (Fader and Hardie, 2007), each user has a constant churn
    probability drawn from a beta distribution. Its ``alpha`` and ``beta`` are fitted within
    ``bounds`` by least squares to the observed periods of ``ltv_from_rpd``. Segments missing any of
    those periods are excluded.
    """
    rate_columns = {period: f"rate_{period}" for period in PERIOD_HORIZONS}
    rate_exprs = (
        F.expr(f"max(retention_pct) FILTER (WHERE period = {period}) / 100 AS {name}")
        for period, name in rate_columns.items()
    )
    segments = (
        ltv.groupBy(*SEGMENT_KEY, "median_rpd")
        .agg(*rate_exprs)
        .dropna(subset=[*rate_columns.values()])
    )

    def squared_error(alpha: Column, beta: Column) -> Column:
        renewal_rates = (
            _renewal_rate(alpha, beta, period)
            for period in range(max(rate_columns) + 1)
        )
        predicted_retention = list(accumulate(renewal_rates, mul))
        return sum(
            (predicted_retention[period] - F.col(name)) ** 2
            for period, name in rate_columns.items()
        )

    def fit_alpha(beta: Column) -> Column:
        return minimize(lambda alpha: squared_error(alpha, beta), *bounds)

    cumulative_window = Window.partitionBy(*SEGMENT_KEY).orderBy("period")
    renewal_rate = _renewal_rate(F.col("alpha"), F.col("beta"), F.col("period"))
    return (
        computed_once(
            repartition_full_width(segments, *SEGMENT_KEY),
            fit=minimize(fit_alpha, *bounds),
        )
        .selectExpr(
            *SEGMENT_KEY,
            f"explode(sequence(0, {months})) AS period",
            "fit.value.at AS alpha",
            "fit.at AS beta",
            "median_rpd",
        )
        .withColumn(
            "retention_pct", F.product(renewal_rate).over(cumulative_window) * 100
        )
        .withColumn(
            "ltv_usd",
            F.sum("retention_pct").over(cumulative_window) / 100 * F.col("median_rpd"),
        )
    )


def _renewal_rate(alpha: Column, beta: Column, period: Column | int) -> Column:
    """Return the fraction of users active at the start of ``period`` who are retained through it."""
    return (beta + period) / (alpha + beta + period)
