"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from storegauge.storage.location import Location

_scratch_folders: dict[str, str] = {}
_scratch_folders_lock = Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_scratch_locations: ContextVar[list[Location]] = ContextVar("written_in_step")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the process exits."""
    with _scratch_folders_lock:
        scratch_root = _get_scratch_root(spark)
        if scratch_root not in _scratch_folders:
            folder = Location(spark, scratch_root) / f"storegauge-{uuid4().hex}"
            atexit.register(_remove_scratch_folder, *folder.hadoop())
            _scratch_folders[scratch_root] = folder.path
        return f"{_scratch_folders[scratch_root]}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike caching or
    checkpointing, it also gives downstream plans accurate size statistics and column pruning.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    _step_scratch_locations.get([]).append(Location(rows.sparkSession, path))
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read again."""
    for df in dfs:
        _remove_scratch_folder(
            *Location(df.sparkSession, _materialized_paths.pop(df)).hadoop()
        )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files after the block, as long-running streams need."""
    materialized_df = materialize(rows, purpose)
    try:
        yield materialized_df
    finally:
        discard(materialized_df)


def run_with_scratch_cleanup(step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step and delete the intermediate results it materialized in this thread.

    The step must return a DataFrame from ``materialize``, whose files are retained. If the step
    fails, everything it materialized is deleted.
    """
    locations, result_path = [], None
    parent_locations = _step_scratch_locations.get([])
    token = _step_scratch_locations.set(locations)
    try:
        result = step()
        result_path = _materialized_paths[result]
        return result
    finally:
        _step_scratch_locations.reset(token)
        for folder in locations:
            if folder.path == result_path:
                parent_locations.append(folder)
            else:
                _remove_scratch_folder(*folder.hadoop())


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _remove_scratch_folder(file_system, path) -> None:
    with suppress(Py4JError, ConnectionError):
        file_system.delete(path, True)
