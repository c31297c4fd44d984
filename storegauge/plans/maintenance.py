"""Store initialization and maintenance jobs."""

import logging

from pyspark.sql import DataFrame

from storegauge.concurrency import run_concurrently
from storegauge.functions.frames import union_by_name
from storegauge.operators import quality
from storegauge.plans.workspace import Workspace
from storegauge.storage.schemas import TABLES

log = logging.getLogger(__name__)


def initialize_store(workspace: Workspace) -> dict[str, list[str]]:
    """Create missing tables and add newly declared columns to existing ones, preserving their data.

    Returns the columns added per table, or an empty dict if the store is up to date.
    """
    tasks = (workspace.table(name).create_or_migrate for name in TABLES)
    added_cols = {
        name: cols
        for name, cols in zip(TABLES, run_concurrently(workspace.spark, *tasks))
        if cols
    }
    log.info("Created or extended %d of %d tables", len(added_cols), len(TABLES))
    return added_cols


def store_status(workspace: Workspace) -> DataFrame:
    """Return the row count of every declared table in the store."""
    return quality.table_status({name: workspace.table(name).read() for name in TABLES})


def store_key_violations(workspace: Workspace) -> DataFrame:
    """Return the duplicate keys in each table of the store. The result should be empty."""
    return union_by_name(
        quality.key_violations(name, workspace.table(name).read(), spec.key)
        for name, spec in TABLES.items()
    ).filter("row_count > 1")


def store_null_values(workspace: Workspace) -> DataFrame:
    """Return rows with a null in a required column, such as rows that predate that column."""
    return union_by_name(
        quality.null_values(name, workspace.table(name).read(), spec.key, spec.required)
        for name, spec in TABLES.items()
        if spec.required
    )


def compact_store(workspace: Workspace) -> list[str]:
    """Compact all appended batches into their tables, so they need not be merged on read.

    Returns the names of the compacted tables. Schedule it for a time when no load is running.
    """
    rewritten = run_concurrently(
        workspace.spark, *(workspace.table(name).compact for name in TABLES)
    )
    return [name for name, parts in zip(TABLES, rewritten) if parts]


def superseded_folders(workspace: Workspace) -> list[str]:
    """List folders that no table references any more. They can be deleted while no job runs."""
    return [
        folder
        for name in TABLES
        for folder in workspace.table(name).superseded_folders()
    ]
