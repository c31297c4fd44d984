"""Incremental ingestion of API responses from the landing zone."""

from collections.abc import Sequence

from storegauge.plans.fetched import FEEDS, merge_responses
from storegauge.plans.workspace import Workspace
from storegauge.streaming.landing import LandingZone
from storegauge.streaming.progress import ProgressTracker


def follow_responses(
    workspace: Workspace,
    landing: LandingZone,
    tables: Sequence[str] = tuple(FEEDS),
    reset: bool = False,
) -> None:
    """Merge newly landed responses into their tables. Each set of tables has its own checkpoint.

    Rows store their ``response_id``, so a late or duplicate response never overwrites a newer one.
    """
    for table_name in tables:
        workspace.adopt(table_name)
    progress = ProgressTracker(workspace, "responses", landing, tables)
    progress.begin(reset)
    progress.drain(
        landing.stream(workspace.spark, "api_responses"),
        lambda responses_df, _batch_no: merge_responses(
            workspace, responses_df, *tables, append=True
        ),
    )
