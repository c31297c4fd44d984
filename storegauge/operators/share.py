"""Market share of the publisher's games, within their category and across the whole store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import (
    monthly_window,
    cents_to_dollars,
    percent_of,
    positive_or_null,
    relative_change,
    trend_baseline,
)
from storegauge.functions.ranking import with_dense_rank
from storegauge.operators.actuals import GAME_KEY, GAME_MONTH
from storegauge.operators.rules import MarketRules

_PORTFOLIO_KEY = ["genre", "market"]


def market_share(
    actuals: DataFrame,
    category_revenue: DataFrame,
    market_totals: DataFrame,
    rules: MarketRules,
) -> DataFrame:
    """Compute category and store share, rank within genre, and share trend per game and month.

    An ``iap_pct_override`` of 0 is treated as unset here. A category share above 100% indicates
    poor vendor coverage of that market; it is set to null, but still used to compute the trend.
    """
    # Sum as decimals so that offsetting revenue and refunds net to exactly zero.
    category_totals = (
        category_revenue.join(rules.countries, "country")
        .groupBy("category", "market", "month")
        .agg(F.expr("double(sum(cast(net_usd AS decimal(20, 2)))) AS category_usd"))
    )
    store_totals = (
        market_totals.filter("kind = 'store' AND granularity = 'monthly'")
        .join(rules.countries, "country")
        .groupBy("market", F.col("period_date").alias("month"))
        .agg(cents_to_dollars(F.sum("revenue_cents")).alias("store_usd"))
    )
    iap_pct = F.coalesce(positive_or_null("iap_pct_override"), "configured_rate")
    iap_revenue = actuals.withColumns(
        {"iap_pct": iap_pct, "iap_usd": F.col("gross_usd") * iap_pct}
    )
    ranked = with_dense_rank(
        iap_revenue, [*_PORTFOLIO_KEY, "month"], "iap_usd", "portfolio_rank"
    )
    share = percent_of("iap_usd", "category_usd")
    return (
        rules.with_category(ranked)
        .join(store_totals, ["market", "month"], "left")
        .join(category_totals, ["category", "market", "month"], "left")
        .select(
            *GAME_MONTH,
            "product_name",
            "genre",
            "category",
            "gross_usd",
            "iap_pct",
            "iap_usd",
            "category_usd",
            F.when(share <= 100, share).alias("share_pct"),
            "store_usd",
            percent_of("iap_usd", "store_usd").alias("store_share_pct"),
            "portfolio_rank",
            (share - trend_baseline(share, GAME_KEY)).alias("trend_3m_pp"),
        )
    )


def portfolio_summary(shares: DataFrame) -> DataFrame:
    """Summarize combined revenue and share, top game and trend per genre, market and month."""
    top_game = F.min_by(
        F.struct("product_code", "product_name", "share_pct"),
        F.struct(-F.col("iap_usd"), "product_code"),
    )
    share = percent_of("iap_usd", "category_usd")
    return (
        shares.groupBy(*_PORTFOLIO_KEY, "month")
        .agg(
            F.count("*").alias("game_count"),
            F.sum("gross_usd").alias("gross_usd"),
            F.sum("iap_usd").alias("iap_usd"),
            F.max("category_usd").alias("category_usd"),
            top_game.alias("top_game"),
        )
        .withColumns(
            {
                "portfolio_share_pct": share,
                "top_game_code": F.col("top_game.product_code"),
                "top_game_name": F.col("top_game.product_name"),
                "top_game_share_pct": F.col("top_game.share_pct"),
                "trend_3m_pp": share - trend_baseline(share, _PORTFOLIO_KEY),
            }
        )
        .drop("top_game")
    )


def portfolio_rebalancing(shares: DataFrame) -> DataFrame:
    """Return each game's latest month, with a ``stance`` based on share trend and market growth."""
    market_gross = shares.groupBy("market", "month").agg(
        F.sum("gross_usd").alias("market_usd")
    )
    growth = relative_change(
        "category_usd", positive_or_null(trend_baseline("category_usd", GAME_KEY))
    )
    is_gaining_share = F.col("trend_3m_pp") > 0
    is_market_growing = F.col("market_growth") > 0
    stance = (
        F.when(is_gaining_share.isNull() | is_market_growing.isNull(), "unknown")
        .when(is_gaining_share & is_market_growing, "invest")
        .when(is_gaining_share, "ride")
        .when(is_market_growing, "act")
        .otherwise("review")
    )
    return (
        shares.withColumns(
            {
                "market_growth": growth,
                "next_month": F.lead("month").over(monthly_window(GAME_KEY)),
            }
        )
        .filter("next_month IS NULL")
        .join(market_gross, ["market", "month"])
        .select(
            *GAME_MONTH,
            "gross_usd",
            "store_share_pct",
            "trend_3m_pp",
            "market_growth",
            stance.alias("stance"),
            percent_of("gross_usd", "market_usd").alias("gross_weight_pct"),
        )
    )
