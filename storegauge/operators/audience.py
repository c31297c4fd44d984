"""Active-user metrics and monetization gaps between audience size and revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import relative_change
from storegauge.functions.ranking import with_rank
from storegauge.operators.listings import LISTING_KEY
from storegauge.operators.retention import SEGMENT_KEY

_LISTING_MONTH = [*LISTING_KEY, "month"]


def audiences(users: DataFrame, monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Return MAU, stickiness, MAU growth and revenue per categorized listing and month.

    ``stickiness`` is DAU / MAU. Metrics with no source row are null rather than zero.
    """
    user_counts = (
        users.groupBy(*LISTING_KEY, F.col("period_date").alias("month"))
        .agg(
            F.expr("max(active_users) FILTER (WHERE time_period = 'month') AS mau"),
            F.expr("max(active_users) FILTER (WHERE time_period = 'day') AS dau"),
        )
        .filter("mau > 0")
    )
    previous_mau = user_counts.selectExpr(
        *LISTING_KEY, "month AS month_before", "mau AS mau_before"
    )
    return (
        user_counts.join(monthly, _LISTING_MONTH, "left")
        .withColumn("month_before", F.add_months("month", -1))
        .join(previous_mau, [*LISTING_KEY, "month_before"], "left")
        .join(categories.select("app_id", "category"), "app_id")
        .select(
            *_LISTING_MONTH,
            "category",
            "mau",
            (F.col("dau") / F.col("mau")).alias("stickiness"),
            relative_change("mau", "mau_before").alias("mau_growth"),
            "revenue_cents",
        )
    )


def monetization_gap(audience_metrics: DataFrame) -> DataFrame:
    """Rank the output of ``audiences`` by MAU and by revenue within each segment and month.

    Ties share a rank. A positive ``rank_gap`` means an app ranks worse by revenue than by MAU. Apps
    with null revenue are excluded from both rankings.
    """
    partition_cols = [*SEGMENT_KEY, "month"]
    rank_input = audience_metrics.withColumn(
        "ranked_mau", F.when(F.isnotnull("revenue_cents"), F.col("mau"))
    )
    return (
        with_rank(
            rank_input,
            partition_cols,
            user_rank="ranked_mau",
            revenue_rank="revenue_cents",
        )
        .withColumn("rank_gap", F.col("revenue_rank") - F.col("user_rank"))
        .drop("ranked_mau")
    )
