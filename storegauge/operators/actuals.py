"""Convert the publisher's actual revenue from months since launch to calendar months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.operators.rules import MarketRules
from storegauge.storage.schemas import LAUNCH_MONTHS

GAME_KEY = ["product_code", "market"]
GAME_MONTH = [*GAME_KEY, "month"]
GAME_SETTINGS = ["iap_pct_override", "benchmark_valid_to"]


def build_launch_periods(
    launches: DataFrame, periods: int = len(LAUNCH_MONTHS)
) -> DataFrame:
    """Unpivot to one row per launch and zero-based ``period``, keeping null ``gross_usd`` values."""
    monthly_revenue = F.expr(f"array({', '.join(LAUNCH_MONTHS[:periods])})")
    id_cols = [name for name in launches.columns if name not in LAUNCH_MONTHS]
    return launches.select(
        *id_cols, F.posexplode(monthly_revenue).alias("period", "gross_usd")
    )


def calendar_revenue(
    launches: DataFrame, games: DataFrame, rules: MarketRules
) -> DataFrame:
    """Return gross and app-store revenue per game and month with revenue, plus the game's settings.

    Where launches overlap, the latest takes precedence. ``actual_usd`` is the portion paid through
    the stores: gross revenue times the game's override (even if 0), or else its configured rate.
    """
    detail_cols = ["product_name", "genre", "unified_app_id"]
    games_with_rate = rules.with_configured_rate(
        games.select(*GAME_KEY, *detail_cols, *GAME_SETTINGS)
    )
    iap_pct = F.coalesce("iap_pct_override", "configured_rate")
    # Shuffle once before exploding; the aggregation and the join both reuse this partitioning.
    partitioned_launches = launches.dropna(subset="ob_date").repartition(*GAME_KEY)
    return (
        build_launch_periods(partitioned_launches)
        .filter("gross_usd > 0")
        .withColumn("month", F.add_months(F.trunc("ob_date", "month"), "period"))
        .groupBy(*GAME_MONTH)
        .agg(
            F.max_by("period", "ob_date").alias("period"),
            F.max_by("gross_usd", "ob_date").alias("gross_usd"),
        )
        .join(games_with_rate, GAME_KEY)
        .select(
            *GAME_MONTH,
            *detail_cols,
            "period",
            "gross_usd",
            "configured_rate",
            iap_pct.alias("iap_pct"),
            (F.col("gross_usd") * iap_pct).alias("actual_usd"),
            *GAME_SETTINGS,
        )
    )
