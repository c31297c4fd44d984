"""Revenue estimates derived from downloads and chart ranks, blended with the vendor's estimate.

Every blend weights each signal by the inverse of its relative uncertainty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, partitioned_to_fit
from storegauge.functions.measures import (
    accuracy_tier,
    uncertainty_weighted_mean,
    cents_to_dollars,
    percent_error,
    positive_or_null,
)
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import GAME_MONTH
from storegauge.operators.calibration import genre_or_unknown
from storegauge.operators.listings import APP_MARKET_MONTH
from storegauge.operators.rpd import SERIES_KEY
from storegauge.operators.rules import MarketRules

# Composite signal name -> (source column, relative uncertainty).
COMPOSITE_SIGNALS = {
    "revenue": ("calibrated_usd", 0.6),
    "downloads": ("download_usd", 0.8),
    "rank": ("rank_estimate_usd", 0.5),
}
# Confidence level and band half-width, indexed by the number of available signals (0-3).
COMPOSITE_CONFIDENCE = ["LOW", "LOW", "MEDIUM", "HIGH"]
COMPOSITE_BANDS = [0.30, 0.30, 0.20, 0.15]

# Partition key of the download totals, so joining them to the actuals needs no extra shuffle.
_APP_MONTH = ["unified_app_id", "month"]


def rpd_benchmark(
    benchmark: DataFrame,
    market_estimates: DataFrame,
    subgenre_rpd: DataFrame,
    sub_genres: DataFrame,
    rules: MarketRules,
    vendor_uncertainty: float = 0.5,
    rpd_uncertainty: float = 0.4,
) -> DataFrame:
    """Estimate the revenue of the publisher's games as downloads times sub-genre median RPD.

    Each estimate is assigned an accuracy tier and blended with the vendor's estimate.
    """
    median_rpd = subgenre_rpd.selectExpr(
        "sub_genre", "country AS primary_country", "median_rpd"
    )
    rpd_estimates = (
        market_estimates.join(rules.primary_countries, "market")
        .join(sub_genres, "unified_app_id")
        .join(median_rpd, ["sub_genre", "primary_country"])
        .selectExpr(*APP_MARKET_MONTH, "downloads * median_rpd AS rpd_estimate_usd")
    )
    error_pct = percent_error("rpd_estimate_usd", "actual_usd")
    blended = uncertainty_weighted_mean(
        ("estimate_usd", vendor_uncertainty), ("rpd_estimate_usd", rpd_uncertainty)
    )
    return (
        benchmark.filter("actual_usd > 0")
        .transform(join_hot_keys, rpd_estimates, APP_MARKET_MONTH, "left")
        .select(
            *GAME_MONTH,
            "estimate_usd",
            "actual_usd",
            "variance_pct",
            "rpd_estimate_usd",
            error_pct.alias("rpd_variance_pct"),
            accuracy_tier(error_pct).alias("accuracy_tier"),
            F.nvl2("rpd_estimate_usd", blended, "estimate_usd").alias(
                "best_estimate_usd"
            ),
        )
    )


def aggregate_downloads(
    unified_estimates: DataFrame, *extra_cols: str, by_app: bool = False
) -> DataFrame:
    """Sum downloads and USD revenue per app, country, store and month, for rows with downloads.

    ``extra_cols`` are attributes of the unified app to include in the grouping. With ``by_app``
    the result is partitioned by app only. This co-locates an app's months, which compresses better
    and lets a join on the app avoid another shuffle.
    """
    partition_cols = ["unified_app_id"] if by_app else _APP_MONTH
    return (
        partitioned_to_fit(unified_estimates.filter("downloads > 0"), *partition_cols)
        .groupBy(*SERIES_KEY, "month", *extra_cols)
        .agg(
            F.sum("downloads").alias("downloads"),
            cents_to_dollars(F.sum("revenue_cents")).alias("estimate_usd"),
        )
    )


def compute_download_signals(
    download_totals: DataFrame,
    subgenre_rpd: DataFrame,
    rules: MarketRules,
    vendor_uncertainty: float = 0.6,
    synth_uncertainty: float = 0.8,
) -> DataFrame:
    """Estimate revenue from downloads per app, country, store and month.

    Confidence reflects how closely the result agrees with the vendor's estimate.
    ``download_totals`` is the output of ``aggregate_downloads``, including ``sub_genre``. A country
    that belongs to a market uses the median RPD of that market's primary country.
    """
    median_rpd = subgenre_rpd.selectExpr(
        "sub_genre", "country AS rpd_country", "median_rpd"
    )
    vendor_usd = positive_or_null("estimate_usd")
    synth_usd = positive_or_null("synth_usd")
    rel_diff = F.abs(vendor_usd - synth_usd) / F.greatest(vendor_usd, synth_usd)
    confidence = (
        F.when(rel_diff < 0.2, "HIGH").when(rel_diff < 0.5, "MEDIUM").otherwise("LOW")
    )
    blended = uncertainty_weighted_mean(
        ("estimate_usd", vendor_uncertainty), ("synth_usd", synth_uncertainty)
    )
    return (
        download_totals.join(rules.countries, "country", "left")
        .join(rules.primary_countries, "market", "left")
        .withColumn("rpd_country", F.nvl2("market", "primary_country", "country"))
        .join(median_rpd, ["sub_genre", "rpd_country"], "left")
        .withColumn("synth_usd", F.col("downloads") * F.col("median_rpd"))
        .select(
            *SERIES_KEY,
            "month",
            "market",
            "downloads",
            "estimate_usd",
            "synth_usd",
            F.nvl2("synth_usd", blended, "estimate_usd").alias("best_estimate_usd"),
            confidence.alias("confidence"),
        )
    )


def download_triangulation(signals: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add actual revenue and percent errors to the download signals of the publisher's games.

    Other apps get nulls. Actuals are market-level totals. If several games map to the same app, the
    one with the lowest product code is used.
    """
    actuals = (
        benchmark.dropna(subset="market")
        .repartition(*_APP_MONTH)
        .groupBy(*APP_MARKET_MONTH)
        .agg(F.min_by("actual_usd", "product_code").alias("actual_usd"))
        .groupBy(*_APP_MONTH)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(market, actual_usd))) AS by_market"
            )
        )
    )
    joined = signals.join(actuals, _APP_MONTH, "left")
    return joined.withColumn(
        "actual_usd", F.try_element_at("by_market", "market")
    ).select(
        *(name for name in signals.columns if name != "market"),
        "actual_usd",
        percent_error("estimate_usd", "actual_usd").alias("estimate_variance_pct"),
        percent_error("synth_usd", "actual_usd").alias("synth_variance_pct"),
    )


def rank_implied_revenue(benchmark: DataFrame, best_ranks: DataFrame) -> DataFrame:
    """Estimate each ranked game's monthly revenue as the median actual of its rank tier."""
    rank = F.col("best_rank")
    tier = F.when(rank <= 10, "top10").when(rank <= 50, "top50").otherwise("top100")
    ranked_games = join_hot_keys(benchmark, best_ranks, APP_MARKET_MONTH).withColumn(
        "rank_tier", tier
    )
    medians = exact_quantiles(
        ranked_games, ["rank_tier"], {"median": Quantile("actual_usd")}
    )
    # Use a three-entry lookup map: a join would shuffle every row on just three keys.
    median_by_tier = medians.agg(
        F.map_from_entries(F.collect_list(F.struct("rank_tier", "median")))
    )
    estimate = F.try_element_at(median_by_tier.scalar(), "rank_tier").alias(
        "rank_estimate_usd"
    )
    return ranked_games.select(*GAME_MONTH, "best_rank", "rank_tier", estimate)


def composite_benchmark(
    benchmark: DataFrame,
    calibration: DataFrame,
    signals: DataFrame,
    rank_estimates: DataFrame,
    rules: MarketRules,
) -> DataFrame:
    """Blend the positive signals into one estimate per game and month.

    The confidence band narrows as more signals are available. ``calibration`` holds the weighted
    calibration factors, and ``signals`` is the output of ``compute_download_signals`` or
    ``download_triangulation``.
    """
    factors = calibration.groupBy(F.col("genre").alias("factor_genre"), "market").agg(
        F.avg("calibration_factor").alias("factor")
    )
    download_estimates = (
        signals.drop("market")
        .join(rules.countries, "country")
        .groupBy(*APP_MARKET_MONTH)
        .agg(F.sum("best_estimate_usd").alias("download_usd"))
    )
    signals_used = F.array_compact(
        F.array(
            *(F.when(F.col(c) > 0, name) for name, (c, _) in COMPOSITE_SIGNALS.items())
        )
    )
    blended = uncertainty_weighted_mean(
        *(
            (positive_or_null(c), uncertainty)
            for c, uncertainty in COMPOSITE_SIGNALS.values()
        )
    )
    mid = F.col("composite_mid_usd")
    half_width = F.get(F.lit(COMPOSITE_BANDS), F.size("used"))
    return (
        benchmark.withColumn("factor_genre", genre_or_unknown())
        .transform(join_hot_keys, download_estimates, APP_MARKET_MONTH, "left")
        .join(factors, ["factor_genre", "market"], "left")
        .join(
            rank_estimates.select(*GAME_MONTH, "rank_estimate_usd"), GAME_MONTH, "left"
        )
        .withColumn("calibrated_usd", F.expr("estimate_usd * coalesce(factor, 1)"))
        .withColumns({"used": signals_used, "composite_mid_usd": blended})
        .select(
            *GAME_MONTH,
            "genre",
            "estimate_usd",
            "actual_usd",
            *(column for column, _ in COMPOSITE_SIGNALS.values()),
            F.array_join("used", ",").alias("signals_used"),
            mid,
            (mid * (1 - half_width)).alias("composite_low_usd"),
            (mid * (1 + half_width)).alias("composite_high_usd"),
            F.get(F.lit(COMPOSITE_CONFIDENCE), F.size("used")).alias("confidence"),
            percent_error(mid, "actual_usd").alias("variance_pct"),
        )
        .withColumn("accuracy_tier", accuracy_tier("variance_pct"))
    )
