"""Queries that read delivered files and landed responses and load them into tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.operators import coverage
from storegauge.operators.estimates import ESTIMATE_KEY
from storegauge.plans import fetched, inspection
from storegauge.plans.workspace import Workspace
from storegauge.queries.context import TODAY
from storegauge.sources import company_exports, payloads, responses, validation
from storegauge.sources.headers import read_file_headers
from storegauge.sources.inputs import read_delivery, read_input
from storegauge.storage.scratch import materialize, new_scratch_path

ESTIMATE_COLUMNS = [*ESTIMATE_KEY, "downloads", "revenue_cents", "origin"]


def validate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed files, counting loadable, superseded, skipped and rejected lines per file."""
    workspace = Workspace.temporary(spark, data_dir)
    return inspection.validate_delivery(
        workspace, new_scratch_path(spark, "reports")
    ).drop("file_name")


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed lines rejected for a missing required value, with the column and reason."""
    lines = validation.checked_lines(read_delivery(spark, data_dir))
    return validation.find_missing_required_values(lines)


def sample_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five lines from across each landed dump and export."""
    return validation.sample_lines(
        validation.checked_lines(read_delivery(spark, data_dir))
    )


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered records from every landed response, logging unusable responses."""
    return responses.extract_response_records(
        read_input(spark, data_dir, "api_responses")
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that yielded no records and why, so their requests can be retried."""
    return responses.get_rejected_responses(
        read_input(spark, data_dir, "api_responses")
    )


def load_sales_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales responses into estimates, resolving aliases, device splits and monetary units."""
    sales = payloads.sales_estimates(read_input(spark, data_dir, "api_responses"))
    return sales.select(*ESTIMATE_COLUMNS)


def load_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all retention response envelopes and field aliases to six horizons per cohort."""
    return payloads.app_retention(read_input(spark, data_dir, "api_responses")).drop(
        "response_id"
    )


def load_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily, weekly and monthly active users per app and country."""
    return fetched.load_active_users(Workspace.temporary(spark, data_dir)).drop(
        "response_id"
    )


def load_app_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load store ratings per app, country and date."""
    return fetched.load_app_ratings(Workspace.temporary(spark, data_dir)).drop(
        "response_id"
    )


def load_ad_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad activity per app, country, date and network."""
    return fetched.load_ad_activity(Workspace.temporary(spark, data_dir)).drop(
        "response_id"
    )


def load_public_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the public top-grossing chart for each country and day, from either feed format."""
    return fetched.load_public_charts(Workspace.temporary(spark, data_dir)).drop(
        "response_id"
    )


def load_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's chart responses and return the resulting chart ranks."""
    return _with_loaded_flag(
        fetched.load_top_charts(Workspace.temporary(spark, data_dir))
    )


def load_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store and genre responses and return the resulting market totals."""
    return _with_loaded_flag(
        fetched.load_market_totals(Workspace.temporary(spark, data_dir))
    )


def load_app_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata responses and return the resulting listings."""
    return _with_loaded_flag(
        fetched.load_app_metadata(Workspace.temporary(spark, data_dir))
    )


def coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range to fetch that the bulk files do not cover; empty if there is no gap."""
    return coverage.find_coverage_gap(
        read_input(spark, data_dir, "app_estimates"), TODAY
    )


def gap_fill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the coverage gap and return its estimates, labelled as inserted, updated or kept."""
    workspace = Workspace.temporary(spark, data_dir)
    gap = fetched.fill_gap(workspace, TODAY)
    in_gap = gap.holds("period_date") if gap else F.lit(False)
    prior_keys = (
        workspace.input("app_estimates").filter(in_gap).select(*ESTIMATE_KEY).distinct()
    )
    outcome = (
        F.when(F.isnull("response_id"), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    filled = workspace.read_between("app_estimates", *gap or (TODAY, TODAY)).filter(
        in_gap
    )
    return filled.join(
        prior_keys.withColumn("existed", F.lit(True)), ESTIMATE_KEY, "left"
    ).select(*ESTIMATE_COLUMNS, outcome.alias("outcome"))


def backfill_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending yearly usage and retention requests for the mapped apps."""
    return fetched.get_pending_backfill_requests(
        Workspace.temporary(spark, data_dir), TODAY
    )


def _with_loaded_flag(merged: DataFrame) -> DataFrame:
    return merged.withColumn("is_loaded", F.isnotnull("response_id")).drop(
        "response_id"
    )
