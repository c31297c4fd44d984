"""Market structure: category concentration, market leaders and expansion opportunities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_small_to_large
from storegauge.functions.measures import (
    cents_to_dollars,
    percent_of,
    relative_change,
    trend_baseline,
)
from storegauge.functions.ranking import contenders, top_rows
from storegauge.functions.text import normalize_lookup_key, null_if_empty
from storegauge.operators.estimates import (
    CATEGORY_MONTH,
    aggregate_app_revenue,
    category_revenue,
)
from storegauge.operators.listings import LISTING_KEY
from storegauge.operators.rules import MarketRules

CONCENTRATED_ABOVE_HHI = 0.25
FRAGMENTED_UP_TO_HHI = 0.10

_TOP_N_SIZES = (1, 5, 10)


def genre_concentration(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute market size, top-N shares, HHI and the top app per category, country and month."""
    return compute_concentration(category_standings(monthly, categories), categories)


def category_standings(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Combine ``category_revenue`` totals with top-N revenue in cents and the top app's ID.

    Totals and top apps are computed separately so that no task holds an entire category. Both
    branches reuse one shuffle of the estimates, provided neither adds its own filter. They are
    therefore combined with a union, since Spark would infer filters from a join. For large tables,
    only the top-N candidates are sorted.
    """
    monthly = monthly.dropna(subset=["country", "month"])
    totals = category_revenue(monthly, categories, F.sum("cents").alias("total")).drop(
        "downloads"
    )
    top_app_stats = (
        aggregate_app_revenue(monthly, categories)
        .filter("cents > 0")
        .transform(contenders, CATEGORY_MONTH, "cents", max(_TOP_N_SIZES), "app_id")
        .transform(
            top_rows,
            CATEGORY_MONTH,
            [F.desc("cents"), "app_id"],
            max(_TOP_N_SIZES),
            "place",
        )
        .groupBy(*CATEGORY_MONTH)
        .agg(
            *(
                F.expr(f"sum(cents) FILTER (WHERE place <= {n}) AS top{n}")
                for n in _TOP_N_SIZES
            ),
            # Square as decimals so rounding cannot push the HHI of four equal apps above 0.25.
            F.expr("double(sum(cast(cents AS decimal(19, 0)) * cents)) AS squares"),
            F.min_by("app_id", "place").alias("app_id"),
        )
    )
    combined = totals.unionByName(top_app_stats, allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined.columns
        if name not in CATEGORY_MONTH
    )
    return combined.groupBy(*CATEGORY_MONTH).agg(*agg_exprs)


def compute_concentration(standings: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute shares, HHI and the top app for each ``category_standings`` row with revenue.

    The Herfindahl-Hirschman index (HHI) is computed as the sum of the ten largest squared shares.
    """
    hhi = F.col("squares") / F.pow("total", F.lit(2))
    tier = (
        F.when(hhi > CONCENTRATED_ABOVE_HHI, "HIGH")
        .when(hhi > FRAGMENTED_UP_TO_HHI, "MEDIUM")
        .otherwise("LOW")
    )
    return join_small_to_large(
        standings, categories.select("app_id", "app_name"), ["app_id"]
    ).select(
        *CATEGORY_MONTH,
        "genre_tam_usd",
        "app_count",
        *(
            percent_of(f"top{n}", "total").alias(f"top{n}_share_pct")
            for n in _TOP_N_SIZES
        ),
        hhi.alias("hhi_top10"),
        tier.alias("concentration_tier"),
        F.col("app_id").alias("top1_app_id"),
        F.col("app_name").alias("top1_app_name"),
    )


def with_tam_growth(concentration: DataFrame) -> DataFrame:
    """Add ``tam_growth_3m``, the fractional growth in market size per category and country."""
    baseline = trend_baseline("genre_tam_usd", ["category", "country"])
    return concentration.withColumn(
        "tam_growth_3m", relative_change("genre_tam_usd", baseline)
    )


def breakout_alerts(concentration: DataFrame, jump_pp: float = 10) -> DataFrame:
    """Return months where the top-1 share rose more than ``jump_pp`` points month over month."""
    previous_leaders = concentration.selectExpr(
        "category",
        "country",
        "month AS previous_month",
        "top1_app_id AS previous_app_id",
        "top1_share_pct AS previous_share_pct",
    )
    return (
        concentration.withColumn("previous_month", F.add_months("month", -1))
        .join(previous_leaders, ["category", "country", "previous_month"])
        .selectExpr(
            *CATEGORY_MONTH,
            "top1_app_id",
            "top1_app_name",
            "previous_app_id",
            "top1_share_pct",
            "previous_share_pct",
            "top1_share_pct - previous_share_pct AS jump_pp",
            "top1_app_id != previous_app_id AS is_new_leader",
        )
        .filter(F.col("jump_pp") > jump_pp)
    )


def expansion_markets(
    concentration: DataFrame, actuals: DataFrame, rules: MarketRules
) -> DataFrame:
    """Rank each month's growing category markets, fragmented ones first and then by size.

    Each window partition has at most one row per category and country, regardless of app count.
    """
    own_game_counts = (
        rules.with_category(actuals)
        .groupBy("category", "market", "month")
        .agg(F.count("*").alias("own_games"))
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("is_underserved"), F.desc("genre_tam_usd"), "category", "country"
    )
    return (
        with_tam_growth(concentration)
        .filter("tam_growth_3m > 0")
        .withColumn("is_underserved", F.col("concentration_tier") == "LOW")
        .join(rules.countries, "country", "left")
        .join(own_game_counts, ["category", "market", "month"], "left")
        .select(
            *CATEGORY_MONTH,
            "market",
            "genre_tam_usd",
            "tam_growth_3m",
            "hhi_top10",
            "is_underserved",
            F.zeroifnull("own_games").alias("own_games"),
            F.row_number().over(rank_window).alias("expansion_rank"),
        )
    )


def top_publishers(
    monthly: DataFrame, listings: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top publishers by revenue per country and month, with their share of the total."""
    country_month_key = ["country", "month"]
    publishers = listings.select(
        *LISTING_KEY,
        null_if_empty(normalize_lookup_key("publisher_name")).alias("publisher"),
    )
    revenue_rollup = (
        monthly.filter("revenue_cents > 0")
        .join(publishers, LISTING_KEY, "left")
        .groupBy(*country_month_key, "publisher", "app_id")
        .agg(
            F.sum("revenue_cents").alias("cents"), F.sum("downloads").alias("downloads")
        )
        .groupingSets(
            [[*country_month_key, "publisher"], country_month_key],
            *country_month_key,
            "publisher",
        )
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("downloads").alias("downloads"),
            F.count("*").alias("app_count"),
            (F.grouping("publisher") == 1).alias("is_total"),
        )
        .filter("is_total OR publisher IS NOT NULL")
    )
    # Rank the total row first so one scan of the estimates yields both it and the top publishers.
    sort_order = [F.desc("is_total"), F.desc("cents"), "publisher"]
    total_cents = F.first("cents").over(
        Window.partitionBy(*country_month_key).orderBy("position")
    )
    return (
        top_rows(revenue_rollup, country_month_key, sort_order, count + 1, "position")
        .withColumn("share_pct", percent_of("cents", total_cents))
        .filter("NOT is_total")
        .select(
            *country_month_key,
            (F.col("position") - 1).alias("publisher_rank"),
            "publisher",
            cents_to_dollars("cents").alias("revenue_usd"),
            "downloads",
            "app_count",
            "share_pct",
        )
    )
