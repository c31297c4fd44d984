"""Revenue per download (RPD) for the publisher's apps, their sub-genres and the market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import partitioned_to_fit
from storegauge.functions.measures import (
    monthly_window,
    cents_to_dollars,
    positive_or_null,
)
from storegauge.functions.quantiles import Quantile, exact_quantiles, quartiles
from storegauge.operators.rules import HOME_COUNTRIES

SERIES_KEY = ["unified_app_id", "country", "os"]
_QUARTILES = ("p25_rpd", "median_rpd", "p75_rpd")


def rpd_model(
    own_estimates: DataFrame, countries: Sequence[str] = HOME_COUNTRIES
) -> DataFrame:
    """Compute monthly and running lifetime RPD per app, country and store.

    The monthly aggregation and the running totals share one shuffle, whose partition count scales
    with the size of the estimates.
    """
    cumulative_window = monthly_window(SERIES_KEY)
    return (
        own_estimates.filter(F.col("country").isin(*countries))
        .transform(partitioned_to_fit, *SERIES_KEY)
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.sum("downloads").alias("downloads"), F.sum("revenue_cents").alias("cents")
        )
        .filter("downloads > 0 OR cents > 0")
        .select(
            *SERIES_KEY,
            "month",
            "downloads",
            cents_to_dollars("cents").alias("revenue_usd"),
            (
                cents_to_dollars(positive_or_null("cents"))
                / positive_or_null("downloads")
            ).alias("rpd_usd"),
            F.sum("downloads").over(cumulative_window).alias("cumulative_downloads"),
            cents_to_dollars(F.sum("cents").over(cumulative_window)).alias(
                "cumulative_revenue_usd"
            ),
        )
        .withColumn(
            "lifetime_rpd_usd",
            F.try_divide("cumulative_revenue_usd", "cumulative_downloads"),
        )
    )


def rpd_distribution(rpd: DataFrame) -> DataFrame:
    """Return one row with median monthly RPD and quartiles of each series' latest lifetime RPD."""
    monthly_stats = exact_quantiles(rpd, [], {"median_rpd_usd": Quantile("rpd_usd")})
    lifetime_stats = exact_quantiles(
        _get_latest_lifetime_rpd(rpd.dropna(subset="lifetime_rpd_usd")),
        [],
        quartiles(
            "lifetime_rpd_usd", "lifetime_p25", "lifetime_median", "lifetime_p75"
        ),
    )
    monthly_stats = monthly_stats.withColumnRenamed("sample_size", "rpd_months")
    lifetime_stats = lifetime_stats.withColumnRenamed("sample_size", "series_count")
    return (
        rpd.agg(F.count("*").alias("model_rows"))
        .withColumn("monthly", monthly_stats.select(F.struct("*")).scalar())
        .withColumn("lifetime", lifetime_stats.select(F.struct("*")).scalar())
        .select("model_rows", "monthly.*", "lifetime.*")
    )


def subgenre_rpd(rpd: DataFrame, sub_genres: DataFrame) -> DataFrame:
    """Compute exact quartiles of each series' latest positive lifetime RPD, per sub-genre and
    country."""
    latest_rpd = _get_latest_lifetime_rpd(rpd.filter("lifetime_rpd_usd > 0"))
    return exact_quantiles(
        latest_rpd.join(sub_genres, "unified_app_id"),
        ["sub_genre", "country"],
        quartiles("lifetime_rpd_usd", *_QUARTILES),
    )


def approx_market_rpd(
    unified_estimates: DataFrame, sub_genres: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate the quartiles of all competitors' lifetime RPD, with a relative rank error of at
    most 1 / ``accuracy``."""
    approx_quartiles = F.percentile_approx(
        cents_to_dollars("cents") / F.col("downloads"), [0.25, 0.5, 0.75], accuracy
    )
    return (
        unified_estimates.groupBy(*SERIES_KEY)
        .agg(
            F.sum("downloads").alias("downloads"), F.sum("revenue_cents").alias("cents")
        )
        .filter("downloads > 0 AND cents > 0")
        .join(sub_genres, "unified_app_id")
        .groupBy("sub_genre", "country")
        .agg(F.count("*").alias("sample_size"), approx_quartiles.alias("quartiles"))
        .withColumns(
            {name: F.get("quartiles", index) for index, name in enumerate(_QUARTILES)}
        )
        .drop("quartiles")
    )


def _get_latest_lifetime_rpd(rpd: DataFrame) -> DataFrame:
    return rpd.groupBy(*SERIES_KEY).agg(
        F.max_by("lifetime_rpd_usd", "month").alias("lifetime_rpd_usd")
    )
