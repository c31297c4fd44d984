"""Helpers for running this package's Python code on Arrow batches inside Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from io import BytesIO
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import storegauge
from storegauge.storage.location import Location
from storegauge.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = WeakSet()
_stage_caches = []


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless already configured.

    Spark defaults to 64 MB per batch, and an executor holds several copies of a batch per core.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    _ship_library(spark)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this library with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(_wrap_for_worker(function), schema)


def make_batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that passes whole Arrow arrays to ``function``."""
    prepare_workers(spark)
    return F.arrow_udf(_wrap_for_worker(function), returns)


def make_scalar_udf(
    spark: SparkSession, function: Callable[..., Any], returns: str
) -> Callable[..., Column]:
    """Create a UDF for expensive per-row work, converting only one row to Python at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            function(*(scalar.as_py() for scalar in row)) for row in zip(*arrays)
        )
        return pa.array(results, arrow_type)

    return make_batch_udf(spark, apply, returns)


def batch_by_weight(
    items: Iterable, limit: int, weight_fn: Callable[[Any], int] = len
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def stage_cache(factory: Callable, size: int = 1) -> Callable:
    """Memoize ``factory`` across a worker's tasks, clearing the cache when the stage changes."""
    _stage_caches.append(lru_cache(size)(factory))
    return _stage_caches[-1]


def _wrap_for_worker(function: Callable) -> Callable:
    def run(*args):
        _enter_stage(TaskContext.get().stageId())
        return function(*args)

    return run


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    """Release memory held from earlier stages. Runs once each time a worker's stage changes.

    Spark reuses Python workers, so memory retained by one operator would add to the next one's
    peak. Arrow is switched to the system allocator so it and numpy reuse each other's freed memory.
    """
    for cache in _stage_caches:
        if cache.cache_info().currsize:
            cache.cache_clear()
            gc.collect()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed."""
    package_dir = Path(storegauge.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    archive = BytesIO()
    with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    target = Location(spark, new_scratch_path(spark, "library") + ".zip")
    target.create(archive.getvalue())
    spark.sparkContext.addPyFile(target.qualified())
    _contexts_with_library.add(spark.sparkContext)
