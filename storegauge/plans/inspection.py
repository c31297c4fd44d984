"""Validate and preview a delivery before it is loaded. These jobs do not modify any table."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from storegauge.concurrency import run_concurrently
from storegauge.plans.workspace import Workspace
from storegauge.sources import validation, vendor_dumps
from storegauge.storage.exports import make_timestamped_path, write_csv
from storegauge.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)

PREVIEW_LINES = 20


def validate_delivery(
    workspace: Workspace,
    output_dir: str,
    preview: str | None = None,
    preview_lines: int = PREVIEW_LINES,
) -> DataFrame:
    """Validate every delivered line, and quarantine those that the load jobs would reject.

    Exports the per-file report (``files``), the rejected lines with their reasons (``quarantine``)
    and sample lines from each file (``samples``) as CSV to a new folder. If ``preview`` names a
    dump file, its first lines are exported too; the counts still cover the whole delivery. Returns
    the per-file report.
    """
    delivery = workspace.delivery
    folder = make_timestamped_path(output_dir, "delivery_check")
    sort_cols = ["kind", "file_id", "line_no"]
    with materialized(validation.checked_lines(delivery), "checked-lines") as lines:
        report = materialize(validation.file_report(delivery, lines), "file-report")
        exports = {
            "files": report.orderBy("kind", "file_id"),
            "quarantine": validation.get_rejected_lines(lines).orderBy(*sort_cols),
            "samples": validation.sample_lines(lines).orderBy(*sort_cols),
        }
        if preview:
            exports["preview"] = preview_dump(workspace, preview, preview_lines)
        write_tasks = (
            partial(write_csv, df, f"{folder}/{name}") for name, df in exports.items()
        )
        run_concurrently(workspace.spark, *write_tasks)
    status_counts = dict(sorted(report.groupBy("status").count().collect()))
    log.info("Files by status: %s. The details are in %s", status_counts, folder)
    return report


def preview_dump(
    workspace: Workspace, file_name: str, preview_lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first lines of a dump file, split into fields."""
    return vendor_dumps.preview(workspace.delivery, file_name, preview_lines)
