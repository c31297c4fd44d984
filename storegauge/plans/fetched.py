"""Idempotent jobs that merge landed API responses into the stored tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.operators.coverage import (
    build_backfill_worklist,
    bulk_coverage,
    find_coverage_gap,
)
from storegauge.operators.listings import LISTING_KEY, own_listings
from storegauge.operators.rules import FETCHED_COUNTRIES
from storegauge.plans.workspace import Workspace
from storegauge.sources import payloads
from storegauge.sources.responses import RejectionTracker
from storegauge.storage.exports import make_timestamped_path, write_csv

log = logging.getLogger(__name__)

HISTORY_START = date(2019, 1, 1)


class FeedSpec(NamedTuple):
    """The endpoints that feed a table, and the function that normalizes their responses.

    If ``snapshot`` is set, a response overwrites the entire slice identified by those columns.
    """

    endpoints: tuple[str, ...]
    normalize: Callable[[DataFrame], DataFrame]
    snapshot: tuple[str, ...] | None = None


FEEDS = {
    "app_estimates": FeedSpec(("sales",), payloads.sales_estimates),
    "app_listings": FeedSpec(("app_metadata",), payloads.app_listings),
    "market_totals": FeedSpec(("store_totals", "genre_totals"), payloads.market_totals),
    "chart_ranks": FeedSpec(("top_charts",), payloads.chart_ranks),
    "public_charts": FeedSpec(
        ("public_charts",), payloads.public_charts, ("country", "chart_date")
    ),
    "active_users": FeedSpec(("active_users",), payloads.active_users),
    "app_retention": FeedSpec(("retention",), payloads.app_retention),
    "app_ratings": FeedSpec(("ratings",), payloads.app_ratings),
    "ad_activity": FeedSpec(("ad_intel",), payloads.ad_activity),
}

# Tables to gap-fill, mapped to the date column that determines whether a row is in the gap.
_GAP_FILL_DATE_COLUMNS = {
    "app_estimates": "period_date",
    "market_totals": "period_date",
    "active_users": "period_date",
    "app_retention": "cohort_date",
}


class CoverageGap(NamedTuple):
    """The inclusive date range that the bulk files do not cover."""

    start: date
    end: date

    def holds(self, name: str) -> Column:
        return F.col(name).between(self.start, self.end)


def merge_responses(
    workspace: Workspace,
    responses: DataFrame,
    *tables: str,
    wanted: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    append: bool = False,
) -> dict[str, int]:
    """Merge responses into the given tables concurrently, and log rejected responses.

    ``wanted`` optionally filters the rows for each table. The latest response takes precedence,
    regardless of arrival order. With ``append``, which suits frequent small loads, keyed rows are
    appended without rewriting existing data. Returns the number of records read for each table.
    """

    def merge_table(name: str) -> int:
        feed, table = FEEDS[name], workspace.adopt(name)
        rejections = RejectionTracker(responses, *feed.endpoints)
        df = wanted(name, feed.normalize(rejections.responses))
        if feed.snapshot:
            table.replace_slices(df, feed.snapshot, newest_by="response_id")
        elif append:
            table.append(df, newest_by="response_id")
        else:
            table.upsert(df, newest_by="response_id")
        return rejections.report()

    tasks = (partial(merge_table, name) for name in tables)
    return dict(zip(tables, run_concurrently(workspace.spark, *tasks)))


def load_top_charts(workspace: Workspace) -> DataFrame:
    """Upsert the vendor's chart ranks. Apps missing from a newer list keep their rank."""
    return _read_table(workspace, "chart_ranks")


def load_public_charts(workspace: Workspace) -> DataFrame:
    """Overwrite the public chart for each country and date with a valid response; keep the rest."""
    return _read_table(workspace, "public_charts")


def load_market_totals(workspace: Workspace) -> DataFrame:
    """Upsert store and genre totals."""
    return _read_table(workspace, "market_totals")


def load_app_metadata(workspace: Workspace) -> DataFrame:
    """Upsert listings from app store metadata, overwriting all columns of matching rows."""
    return _read_table(workspace, "app_listings")


def load_retention(workspace: Workspace) -> DataFrame:
    """Upsert retention cohorts."""
    return _read_table(workspace, "app_retention")


def load_active_users(workspace: Workspace) -> DataFrame:
    """Upsert daily, weekly and monthly active users."""
    return _read_table(workspace, "active_users")


def load_app_ratings(workspace: Workspace) -> DataFrame:
    """Upsert store ratings."""
    return _read_table(workspace, "app_ratings")


def load_ad_activity(workspace: Workspace) -> DataFrame:
    """Upsert ad activity per app and network."""
    return _read_table(workspace, "ad_activity")


def fill_gap(
    workspace: Workspace,
    today: date,
    countries: Sequence[str] = FETCHED_COUNTRIES,
    loaded_later: Collection[str] = (),
) -> CoverageGap | None:
    """Merge API data for the months after the bulk files end. Returns that gap, if any.

    Estimates are merged only for the publisher's own apps; totals, active users and retention are
    merged for everything fetched. Tables in ``loaded_later`` are skipped, since a later load of all
    responses fills their gap.
    """
    # API rows overwrite the bulk rows of the last month. Persist its date as a watermark, or a
    # rerun could treat the previous month as the last one and widen the gap.
    coverage_table = workspace.table("bulk_coverage")
    estimates_table = workspace.table("app_estimates")
    estimates = (
        estimates_table.read()
        if estimates_table.is_loaded()
        else workspace.input("app_estimates")
    )
    coverage = bulk_coverage(
        coverage_table.read().unionByName(bulk_coverage(estimates))
    )
    gap_row = find_coverage_gap(coverage, today).first()
    if gap_row is None:
        log.info("The bulk files cover every month up to %s; nothing to fill", today)
        return None
    gap = CoverageGap(*gap_row)
    log.info("Filling the gap from %s to %s", *gap)
    coverage_table.replace(coverage, verify=False)

    publisher_listings = own_listings(
        workspace.read("app_listings"), workspace.read("company_games")
    )

    def filter_to_gap(name: str, df: DataFrame) -> DataFrame:
        if name == "app_estimates":
            df = df.filter(F.col("country").isin(*countries)).filter(
                "granularity = 'monthly'"
            )
            df = df.join(publisher_listings, LISTING_KEY, "left_semi")
        return df.filter(gap.holds(_GAP_FILL_DATE_COLUMNS[name]))

    tables = (name for name in _GAP_FILL_DATE_COLUMNS if name not in loaded_later)
    merge_responses(
        workspace, workspace.input("api_responses"), *tables, wanted=filter_to_gap
    )
    return gap


def get_pending_backfill_requests(workspace: Workspace, today: date) -> DataFrame:
    """Return the pending usage and retention requests to backfill history through last month."""
    return build_backfill_worklist(
        workspace.read("app_listings"),
        workspace.read("company_games"),
        workspace.input("api_responses"),
        start=HISTORY_START,
        end=today.replace(day=1) - timedelta(days=1),
    )


def export_backfill_requests(workspace: Workspace, today: date, output_dir: str) -> str:
    """Write the pending backfill requests as CSV to a new folder and return the folder path."""
    folder = make_timestamped_path(output_dir, "backfill_requests")
    write_csv(get_pending_backfill_requests(workspace, today), folder)
    log.info("Wrote the open requests to %s", folder)
    return folder


def _read_table(workspace: Workspace, name: str) -> DataFrame:
    merge_responses(workspace, workspace.input("api_responses"), name, append=True)
    return workspace.table(name).read()
