"""Queries that run the streaming jobs by replaying a stored log.

The whole log is landed in several batches. The job runs after each batch, stops, and resumes from
its checkpoint, as it does between scheduled runs.
"""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.plans.workspace import Workspace
from storegauge.queries.context import REPORT_MONTH
from storegauge.storage.scratch import new_scratch_path
from storegauge.streaming.backfill import run_analytics_after_backfill, run_backfill
from storegauge.streaming.category_totals import track_category_revenue
from storegauge.streaming.chart_careers import track_chart_careers
from storegauge.streaming.ingest import follow_responses
from storegauge.streaming.landing import LandingZone

# The arrival time column of each log table.
_ARRIVAL_TIME_COLUMNS = {
    "api_responses": "fetched_at",
    "app_estimates": "loaded_at",
    "chart_ranks": "chart_date",
}


def stream_sales_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sales response as it lands and return the resulting estimates."""
    ingest_sales = partial(follow_responses, tables=["app_estimates"])
    workspace, _ = _run_streaming_job(spark, data_dir, "api_responses", ingest_sales)
    return workspace.table("app_estimates").read().drop("load_id", "response_id")


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all estimates and restatements and return monthly category revenue."""
    workspace, _ = _run_streaming_job(
        spark, data_dir, "app_estimates", track_category_revenue
    )
    return workspace.table("live_category_revenue").read()


def stream_chart_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all chart snapshots and return each app's chart entry, peak and latest rank."""
    workspace, _ = _run_streaming_job(
        spark, data_dir, "chart_ranks", track_chart_careers
    )
    return workspace.table("chart_careers").read()


def backfill_usage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and summarize each app's usage and retention history."""
    workspace, _ = _run_streaming_job(spark, data_dir, "api_responses", run_backfill)
    history = workspace.read("active_users").unionByName(
        workspace.read("app_retention"), allowMissingColumns=True
    )
    return history.groupBy("app_id", "os").agg(
        F.count("time_period").alias("usage_rows"),
        F.expr(
            "sum(active_users) FILTER (WHERE time_period = 'month') AS monthly_users"
        ),
        F.count("cohort_date").alias("retention_rows"),
        F.avg("retention_d1").alias("mean_d1"),
        F.max("cohort_date").alias("last_cohort"),
    )


def analytics_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core models once the backfill completes and return lifetime value per user."""
    run_id = uuid4().hex
    backfill_job = partial(run_backfill, run_id=run_id)
    workspace, landing = _run_streaming_job(
        spark, data_dir, "api_responses", backfill_job
    )
    run_analytics_after_backfill(workspace, landing, REPORT_MONTH, run_id)
    return workspace.table("ltv_from_active_users").read()


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    log_table: str,
    job: Callable[[Workspace, LandingZone], object],
) -> tuple[Workspace, LandingZone]:
    workspace = Workspace.temporary(spark, data_dir)
    landing = LandingZone(new_scratch_path(spark, "landing"))
    for _ in landing.replay(
        workspace.input(log_table), _ARRIVAL_TIME_COLUMNS[log_table]
    ):
        job(workspace, landing)
    return workspace, landing
