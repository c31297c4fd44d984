"""Rank history summary per app and chart: first appearance, best rank and latest rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.operators.listings import LISTING_KEY
from storegauge.plans.workspace import Workspace
from storegauge.streaming.landing import LandingZone
from storegauge.streaming.progress import ProgressTracker


def chart_careers(ranks_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming ranks to one row per app and chart, regardless of row order."""
    best_entry = F.min(F.struct("chart_rank", "chart_date"))
    return (
        ranks_df.dropna(subset="chart_rank")
        .groupBy(*LISTING_KEY, "chart_type", "category_id")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            F.max_by("chart_rank", "chart_date").alias("latest_rank"),
            best_entry["chart_rank"].alias("best_rank"),
            best_entry["chart_date"].alias("best_date"),
            F.count("*").alias("snapshots"),
            F.count_if(F.col("chart_rank") <= 10).alias("top10_snapshots"),
        )
    )


def track_chart_careers(
    workspace: Workspace, landing: LandingZone, reset: bool = False
) -> None:
    """Update ``chart_careers`` with newly landed chart snapshots.

    Spark's state store counts each batch exactly once, and only updated rows are appended.
    The table mirrors that state, so it is cleared whenever the stream starts with empty state.
    """
    table = workspace.table("chart_careers")
    progress = ProgressTracker(workspace, "chart_careers", landing, ["chart_careers"])
    if reset or not progress.current():
        table.clear()
    progress.begin(reset)
    progress.drain(
        chart_careers(landing.stream(workspace.spark, "chart_ranks")),
        lambda updates_df, _batch_no: table.append(updates_df),
        output_mode="update",
    )
