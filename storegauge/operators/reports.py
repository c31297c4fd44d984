"""Datasets for the management report, before rounding and labelling for display."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import percent_of
from storegauge.functions.text import is_non_empty

_TIERS_BY_SEVERITY = ["LOW", "MEDIUM", "HIGH"]


def executive_summary(graded_games: DataFrame) -> DataFrame:
    """Summarize HIGH-graded months, averages and highest concentration tier per game and market."""
    tiers = F.lit(_TIERS_BY_SEVERITY)
    max_severity = F.max(F.array_position(tiers, F.col("concentration_tier"))).cast(
        "int"
    )
    return graded_games.groupBy("product_name", "market", "genre").agg(
        F.count_if(F.col("opportunity") == "HIGH").alias("high_months"),
        F.avg("gross_usd").alias("avg_gross_usd"),
        F.avg("share_pct").alias("avg_share_pct"),
        F.avg("hhi_top10").alias("avg_hhi"),
        (F.avg("tam_growth_3m") * 100).alias("avg_growth_pct"),
        F.get(tiers, max_severity - 1).alias("top_concentration"),
    )


def recent_months(df: DataFrame, months: int) -> DataFrame:
    """Filter to the latest ``month`` and the given number of ``months`` before it."""
    return df.filter(
        F.col("month") >= df.agg(F.add_months(F.max("month"), -months)).scalar()
    )


def data_quality(
    games: DataFrame,
    shares: DataFrame,
    estimates: DataFrame,
    models: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row with mapping coverage, missing shares, freshness and each model's row count."""
    mapped_count = F.count_if(is_non_empty("unified_app_id"))
    coverage = games.agg(
        F.count("*").alias("games"),
        mapped_count.alias("mapped_games"),
        percent_of(mapped_count, F.count("*")).alias("mapped_pct"),
    )
    share_counts = shares.selectExpr(
        "count(*) AS share_rows",
        "count(share_pct) AS rows_with_share",
        "count_if(category_usd IS NULL) AS rows_without_denominator",
        "count_if(share_pct IS NULL AND category_usd IS NOT NULL) AS nulled_shares",
    )
    latest_revenue_date = estimates.filter("revenue_cents > 0").agg(
        F.max("period_date")
    )
    return coverage.withColumn(
        "shares", share_counts.select(F.struct("*")).scalar()
    ).select(
        *coverage.columns,
        "shares.*",
        latest_revenue_date.scalar().alias("latest_revenue_date"),
        *(df.agg(F.count("*")).scalar().alias(name) for name, df in models.items()),
    )
