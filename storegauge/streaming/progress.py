"""Checkpoint tracking for streaming jobs, scoped to their source and target tables."""

import json
from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from storegauge.plans.workspace import Workspace
from storegauge.storage.location import VersionLog, Location
from storegauge.streaming.landing import LandingZone


class ProgressTracker:
    """Track a job's progress merging a landing directory into one generation of its tables.

    Each directory is tracked separately. Truncating or replacing a table discards the merged data,
    so the checkpoint is invalidated and the next run reprocesses every landed file.
    """

    def __init__(
        self,
        workspace: Workspace,
        job: str,
        landing: LandingZone,
        tables: Sequence[str],
    ):
        self._tables = [workspace.table(name) for name in sorted(tables)]
        source_path = Location(workspace.spark, landing.folder).qualified()
        progress_key = json.dumps([source_path, sorted(tables)])
        progress_root = Location(workspace.spark, workspace.store_dir) / "progress"
        self._folder = (
            progress_root / job / sha256(progress_key.encode()).hexdigest()[:32]
        )
        self._notes = VersionLog(self._folder / "notes")

    def current(self) -> dict | None:
        """Return the latest progress record, or None if it is missing or stale."""
        record = self._notes.latest()
        return (
            record if record and record["generations"] == self._generations() else None
        )

    def begin(self, reset: bool) -> None:
        """Start a new checkpoint if ``reset`` is set or there is no valid one to resume from."""
        if reset or not self.current():
            for table in self._tables:
                table.create_or_migrate()
            initial_record = {
                "checkpoint": uuid4().hex,
                "generations": self._generations(),
            }
            self._notes.add(initial_record, after=self._notes.latest())

    def note(self, **updates) -> None:
        """Append a new version of the progress record with ``updates`` merged in."""
        latest = self._notes.latest()
        self._notes.add(latest | updates, after=latest)

    def drain(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Process all pending micro-batches. An interrupted batch is retried on the next run."""
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option(
                "checkpointLocation",
                (self._folder / self._notes.latest()["checkpoint"]).path,
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _generations(self) -> list[str | None]:
        return [table.generation() for table in self._tables]
