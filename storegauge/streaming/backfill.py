"""Backfill of usage and retention history, and the analytics run that depends on it."""

import logging
from collections import Counter
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from storegauge.plans.analytics import run_core_analytics
from storegauge.plans.fetched import merge_responses
from storegauge.plans.workspace import Workspace
from storegauge.streaming.landing import LandingZone
from storegauge.streaming.progress import ProgressTracker

log = logging.getLogger(__name__)

_TABLES = ("active_users", "app_retention")


class BackfillIncomplete(RuntimeError):
    """Raised when analytics are run before the backfill has processed all landed responses."""


def run_backfill(
    workspace: Workspace,
    landing: LandingZone,
    reset: bool = False,
    run_id: str | None = None,
) -> str:
    """Upsert newly landed active-user and retention responses, then write a completion marker.

    ``reset`` discards the checkpoint and reprocesses all landed responses. The tables are not
    cleared, since upserts are idempotent. Returns the ``run_id`` recorded in the marker, which is
    generated unless the caller, such as a scheduler, supplies one.
    """
    run_id = run_id or uuid4().hex
    record_counts = Counter()

    def process_batch(responses_df: DataFrame, batch_no: int) -> None:
        record_counts.update(
            merge_responses(workspace, responses_df, *_TABLES, append=True)
        )
        log.info(
            "After batch %d this run has read these records: %s",
            batch_no,
            dict(record_counts),
        )

    for table_name in _TABLES:
        workspace.adopt(table_name)
    progress = _get_progress_tracker(workspace, landing)
    inventory = landing.inventory(workspace.spark)
    progress.begin(reset)
    progress.note(completed=None)
    progress.drain(landing.stream(workspace.spark, "api_responses"), process_batch)
    progress.note(completed={"run_id": run_id} | inventory)
    log.info("Backfill %s complete after %d landed files", run_id, inventory["files"])
    return run_id


def is_backfill_complete(
    workspace: Workspace, landing: LandingZone, run_id: str
) -> bool:
    """Return whether this run is the latest and completed against the current files and tables."""
    marker = (_get_progress_tracker(workspace, landing).current() or {}).get(
        "completed"
    )
    return marker is not None and marker == {"run_id": run_id} | landing.inventory(
        workspace.spark
    )


def run_analytics_after_backfill(
    workspace: Workspace, landing: LandingZone, report_month: date, run_id: str
) -> DataFrame:
    """Run the core analytics on the backfilled tables, or raise if the given run is incomplete."""
    if not is_backfill_complete(workspace, landing, run_id):
        raise BackfillIncomplete(
            f"Run the backfill {run_id} to its end before the models"
        )
    return run_core_analytics(workspace, report_month)


def _get_progress_tracker(
    workspace: Workspace, landing: LandingZone
) -> ProgressTracker:
    return ProgressTracker(workspace, "backfill", landing, _TABLES)
