"""Monthly category revenue, updated incrementally from estimates and their restatements."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import positive_or_null
from storegauge.operators.estimates import CATEGORY_MONTH, current_estimates
from storegauge.operators.listings import app_category
from storegauge.plans.workspace import Workspace
from storegauge.storage.scratch import materialized
from storegauge.streaming.landing import LandingZone
from storegauge.streaming.progress import ProgressTracker

_TABLES = ("categorized_estimates", "live_category_revenue")


def track_category_revenue(
    workspace: Workspace, landing: LandingZone, reset: bool = False
) -> None:
    """Update ``live_category_revenue`` with newly landed estimates.

    A restatement must replace the earlier value, so ``categorized_estimates`` stores the latest
    estimate per key. Each batch is appended there, which avoids rewriting a month for a single
    restatement, and the affected months are then re-aggregated. Totals are recomputed rather than
    incremented, so replaying a batch is idempotent.
    """
    estimates_stream = landing.stream(workspace.spark, "app_estimates").filter(
        "granularity = 'monthly'"
    )
    progress = ProgressTracker(workspace, "category_revenue", landing, _TABLES)
    progress.begin(reset)
    app_categories_df = app_category(workspace.read("app_listings")).select(
        "app_id", "category"
    )
    with materialized(app_categories_df, "categories") as categories:
        progress.drain(estimates_stream, partial(_apply_batch, workspace, categories))


def _apply_batch(
    workspace: Workspace, categories: DataFrame, log: DataFrame, _batch_no: int
) -> None:
    estimates_table = workspace.table("categorized_estimates")
    latest_df = current_estimates(log).withColumnRenamed("period_date", "month")
    affected_months = estimates_table.append(
        latest_df.join(categories, "app_id"), newest_by="load_id"
    )
    totals_df = (
        estimates_table.read(affected_months)
        .groupBy(*CATEGORY_MONTH)
        .agg(
            F.zeroifnull(F.sum(positive_or_null("revenue_cents"))).alias(
                "revenue_cents"
            ),
            F.zeroifnull(F.sum(positive_or_null("downloads"))).alias("downloads"),
            F.count("*").alias("row_count"),
        )
    )
    workspace.table("live_category_revenue").replace_slices(totals_df, ["month"])
