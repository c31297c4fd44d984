"""A keyed Parquet table with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, each
write goes to a new folder, then commits a manifest to ``_versions`` listing the table's folders.
Readers see the previous snapshot until that commit, and DataFrames read earlier stay valid.
Large tables are partitioned by month or hash bucket, and only affected partitions are rewritten.

A daily batch may touch every bucket, so it can be appended instead, which writes only the batch.
These pending batches are merged on read until compaction applies them to the table's partitions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storegauge.functions.frames import (
    latest_per_key,
    repartition_for_join,
    get_shuffle_partitions,
)
from storegauge.storage.location import VersionLog, Location
from storegauge.storage.scratch import materialized

PARTITION_COLUMN = "part"
SINGLE_PARTITION = "all"
PENDING = "pending"

# Check the size of pending batches at this interval, and compact once they reach this fraction of
# the size of the affected partitions. This bounds the write amplification from compaction.
_COMPACTION_CHECK_INTERVAL = 8
_COMPACTION_THRESHOLD_RATIO = 0.25

# Maps each partition name to its data folders.
PartitionFolders = dict[str, list[str]]


class KeyViolation(ValueError):
    """Raised when rows have duplicate keys or nulls in required columns."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    ``columns`` is Spark DDL, with ``not null`` on required columns. ``partition_date`` names a
    required date column in the key, used to partition the table by month. Alternatively,
    ``bucket_column`` names a key column to hash into buckets. The bucket count is the session's
    number of shuffle partitions at the time of the last full write.
    """

    layer: str
    name: str
    columns: str
    key: tuple[str, ...]
    partition_date: str | None = None
    bucket_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split()[:2] for column in self.columns.split(","))

    @property
    def required(self) -> list[str]:
        return [
            column.split()[0]
            for column in self.columns.split(",")
            if "not null" in column
        ]

    @property
    def stamp(self) -> str:
        """The name of the write timestamp column."""
        return "computed_at" if self.layer == "analytics" else "loaded_at"


class Table:
    """A table in the store. Supports a single writer and any number of concurrent readers.

    Incoming rows are aligned to the schema by column name: undeclared columns are dropped and
    missing ones are set to null. Partitions are named ``YYYY-MM``, by bucket number, or ``all``.
    """

    def __init__(self, spark: SparkSession, store_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Location(spark, store_dir) / spec.layer / spec.name
        self._versions = VersionLog(self.folder / "_versions")

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def is_loaded(self) -> bool:
        """Return whether the table has been loaded, even with zero rows, not merely created."""
        version = self._versions.latest()
        return version is not None and version["folders"] is not None

    def generation(self) -> str | None:
        """Return a token that changes when the table is cleared or replaced, but not on a merge."""
        return (self._versions.latest() or {}).get("generation")

    def read(
        self, partitions: Collection[str] | None = None, stamped: bool = False
    ) -> DataFrame:
        """Read the current snapshot of all or some partitions, optionally with write timestamps."""
        df = self._rows(self._versions.latest(), partitions)
        return df if stamped else df.drop(self.spec.stamp)

    def create_or_migrate(self) -> list[str]:
        """Create an empty table or add newly declared columns. Return the added column names.

        No data is rewritten: new columns are read as null from existing files.
        """
        version = self._versions.latest()
        new_columns = [
            name for name in self.spec.types if name not in self._stored_types(version)
        ]
        self._publish(
            version,
            version["folders"] if version else None,
            **_get_append_state(version),
        )
        return new_columns

    def clear(self) -> None:
        """Truncate the table."""
        self._publish(self._versions.latest(), {}, anew=True)

    def replace(
        self, df: DataFrame, verify: bool = True, gathered: bool = False
    ) -> None:
        """Overwrite the table. Disable ``verify`` to avoid a shuffle if keys are known to be
        unique. Nulls in required columns are always rejected, as they are counted during the write.

        Set ``gathered`` to skip the rebalance when each task already holds few table partitions.
        """
        version = self._versions.latest()
        self._publish(
            version, self._write(self._aligned(df), None, verify, gathered), anew=True
        )

    def replace_parts(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite only the given partitions, emptying any for which ``df`` has no rows."""
        version = self._compacted()
        in_partitions = F.expr(self._part_by(version)).isin(*partitions)
        new_folders = self._write(
            self._aligned(df).filter(in_partitions), version, verify=True
        )
        self._publish(
            version, _get_partition_folders(version, without=partitions) | new_folders
        )

    def upsert(self, df: DataFrame, newest_by: str | None = None) -> list[str]:
        """Replace whole rows with matching keys and insert the rest. Return rewritten partitions.

        With ``newest_by``, a stored row is retained if its value in that column is greater than
        the incoming one, so out-of-order and duplicate deliveries do not affect the result.
        """
        return self.replace_slices(df, self.spec.key, newest_by)

    def append(self, df: DataFrame, newest_by: str | None = None) -> list[str]:
        """Perform a merge-on-read ``upsert``, whose cost scales with the batch, not the table.

        Stored rows are neither read nor rewritten. An empty batch is a no-op, as is a replay of the
        last batch by a restarted stream. The ``newest_by`` column must not contain nulls. Returns
        the batch's partitions even on a replay, since downstream work may have been interrupted.
        """
        version = self._versions.latest()
        pending = _get_append_state(version)["pending"]
        if not _get_partition_folders(version) or any(
            batch["newest_by"] != newest_by for batch in pending
        ):
            return self.upsert(df, newest_by)
        folder = f"{uuid4().hex}/{PARTITION_COLUMN}={PENDING}"
        digest = self._write_batch(df, folder, version["number"], newest_by)
        if digest is None:
            return []
        partitions = self._verify(self._scan({PENDING: [folder]}), version)
        if digest == version.get("last_batch"):
            return partitions
        pending = [
            *pending,
            {"folder": folder, "parts": partitions, "newest_by": newest_by},
        ]
        self._publish(
            version, _get_partition_folders(version), pending=pending, last_batch=digest
        )
        if (
            len(pending) % _COMPACTION_CHECK_INTERVAL == 0
            and self._is_worth_compacting()
        ):
            self.compact()
        return partitions

    def compact(self) -> list[str]:
        """Merge pending batches into the affected partitions and return those partitions."""
        version = self._versions.latest()
        if partitions := _get_changed_partitions(version):
            new_folders = self._write(
                self._rows(version, partitions), version, verify=False
            )
            self._publish(
                version,
                _get_partition_folders(version) | new_folders,
                last_batch=version["last_batch"],
            )
        return sorted(partitions)

    def replace_slices(
        self, df: DataFrame, slice_key: Sequence[str], newest_by: str | None = None
    ) -> list[str]:
        """Like ``upsert``, but replace whole groups of rows by ``slice_key``, such as one chart.

        A slice must not span partitions. Incoming rows are materialized first, so they are computed
        only once and Spark has the size statistics to decide whether to broadcast them in the join.
        """
        version = self._compacted()
        if not _get_partition_folders(version):
            new_folders = self._write(self._aligned(df), version, verify=True)
        else:
            with materialized(self._aligned(df), self.spec.name) as incoming_df:
                partitions = self._verify(incoming_df, version)
                if not partitions:
                    return []
                merged_df = self._merged(
                    self._rows(version, partitions), incoming_df, slice_key, newest_by
                )
                new_folders = self._write(merged_df, version, verify=False)
        self._publish(version, _get_partition_folders(version) | new_folders)
        return sorted(new_folders)

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose keys are not in the table. No data is rewritten."""
        version = self._versions.latest()
        with materialized(self._aligned(df), self.spec.name) as incoming_df:
            stored_df = self._rows(version, self._verify(incoming_df, version))
            stored_df = self._joinable(stored_df, incoming_df, self.spec.key).alias(
                "stored"
            )
            new_df = incoming_df.alias("incoming").join(
                stored_df, self._same(self.spec.key), "left_anti"
            )
            new_folders = self._write(new_df, version, verify=False)
        existing_folders = _get_partition_folders(version)
        updated_folders = {
            partition: existing_folders.get(partition, []) + folders
            for partition, folders in new_folders.items()
        }
        self._publish(
            version, existing_folders | updated_folders, **_get_append_state(version)
        )
        return self._scan(new_folders).drop(self.spec.stamp)

    def superseded_folders(self) -> list[str]:
        """List data folders the table no longer references, for a retention policy to expire."""
        version = self._versions.latest()
        referenced = {
            name for names in _get_partition_folders(version).values() for name in names
        }
        referenced |= {
            batch["folder"] for batch in _get_append_state(version)["pending"]
        }
        return [
            f"{self.folder.path}/{write_id}/{partition_dir}"
            for write_id in self.folder.names()
            for partition_dir in (self.folder / write_id).names()
            if partition_dir.startswith(f"{PARTITION_COLUMN}=")
            and f"{write_id}/{partition_dir}" not in referenced
        ]

    def _compacted(self) -> dict | None:
        """Compact any pending batches and return the latest version."""
        version = self._versions.latest()
        if not _get_changed_partitions(version):
            return version
        self.compact()
        return self._versions.latest()

    def _is_worth_compacting(self) -> bool:
        version = self._versions.latest()
        batch_folders = [batch["folder"] for batch in version["pending"]]
        folders = _get_partition_folders(version)
        stored_folders = [
            name
            for partition in _get_changed_partitions(version)
            for name in folders.get(partition, [])
        ]
        batch_bytes, stored_bytes = (
            sum((self.folder / name).size() for name in names)
            for names in (batch_folders, stored_folders)
        )
        return batch_bytes >= _COMPACTION_THRESHOLD_RATIO * stored_bytes

    def _aligned(self, df: DataFrame) -> DataFrame:
        input_columns = {name: f"`{name}`" for name in df.columns}
        columns = [
            f"CAST({input_columns.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.types.items()
        ]
        return df.selectExpr(*columns, f"current_timestamp() AS {self.spec.stamp}")

    def _part_by(self, version: dict | None) -> str:
        """Return the SQL partition expression. The layout is fixed until the next full write."""
        date_column = self.spec.partition_date
        bucket_column = self.spec.bucket_column
        if partitions := list(_get_partition_folders(version)):
            # Older manifests do not record the layout, so infer it from the partition names.
            inferred_expr = f"left(string(`{date_column}`), {len(partitions[0])})"
            return version.get(
                "part_by",
                (
                    f"'{SINGLE_PARTITION}'"
                    if partitions == [SINGLE_PARTITION]
                    else inferred_expr
                ),
            )
        if bucket_column:
            return f"string(pmod(xxhash64(`{bucket_column}`), {get_shuffle_partitions(self.spark)}))"
        return (
            f"left(string(`{date_column}`), 7)"
            if date_column
            else f"'{SINGLE_PARTITION}'"
        )

    def _count_incomplete(self) -> Column:
        null_condition = " OR ".join(
            ["false", *(f"`{name}` IS NULL" for name in self.spec.required)]
        )
        return F.expr(f"count_if({null_condition}) AS _incomplete")

    def _same(self, key: Sequence[str]) -> Column:
        """Build a null-safe join condition on ``key`` between ``stored`` and ``incoming``."""
        operators = {name: "=" if name in self.spec.required else "<=>" for name in key}
        return F.expr(
            " AND ".join(
                f"stored.`{c}` {op} incoming.`{c}`" for c, op in operators.items()
            )
        )

    def _joinable(
        self, stored_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Repartition the stored rows so that a join can sort them without spilling.

        Slice keys and nullable keys are left to Spark: slices may be few and large, and a null-safe
        join shuffles on a different expression.
        """
        if set(key) == set(self.spec.key) <= set(self.spec.required):
            return repartition_for_join(stored_df, incoming_df, key)
        return stored_df

    def _merged(
        self,
        stored_df: DataFrame,
        incoming_df: DataFrame,
        key: Sequence[str],
        newest_by: str | None,
    ) -> DataFrame:
        def select_keys(df: DataFrame) -> DataFrame:
            keys_df = df.select(*key, *([newest_by] if newest_by else []))
            return keys_df if set(key) == set(self.spec.key) else keys_df.distinct()

        def drop_replaced(is_replaced: Column) -> DataFrame:
            """Use a left join and filter, as Spark would push an anti join below the shuffle."""
            flagged_df = select_keys(incoming_df).withColumn("_replaces", F.lit(True))
            joined_df = self._joinable(stored_df, incoming_df, key).join(
                flagged_df, is_replaced, "left"
            )
            return joined_df.filter("_replaces IS NULL").select("stored.*")

        stored_df, incoming_df, keys_match = (
            stored_df.alias("stored"),
            incoming_df.alias("incoming"),
            self._same(key),
        )
        if not newest_by:
            return drop_replaced(keys_match).unionByName(incoming_df)
        is_late = F.expr(f"(stored.`{newest_by}` > incoming.`{newest_by}`) IS TRUE")
        # Data usually arrives in order, in which case no stored rows pass this filter.
        newer_stored_df = stored_df.filter(
            F.col(newest_by) > incoming_df.agg(F.min(newest_by)).scalar()
        )
        return drop_replaced(keys_match & ~is_late).unionByName(
            incoming_df.join(
                select_keys(newer_stored_df), keys_match & is_late, "left_anti"
            )
        )

    def _verify(self, df: DataFrame, version: dict | None) -> list[str]:
        """Validate key uniqueness and not-null constraints, and return the rows' partitions."""
        duplicate_count, incomplete_count, partitions = (
            df.groupBy(*self.spec.key)
            .agg(F.count("*").alias("_rows"), self._count_incomplete())
            .selectExpr(
                "count_if(_rows > 1)",
                "sum(_incomplete)",
                f"collect_set({self._part_by(version)})",
            )
            .first()
        )
        if duplicate_count:
            raise KeyViolation(
                f"{self.spec.name}: {duplicate_count} keys {self.spec.key} repeat"
            )
        self._refuse_incomplete(incomplete_count)
        return sorted(partitions)

    def _refuse_incomplete(self, count: int | None) -> None:
        if count:
            raise KeyViolation(
                f"{self.spec.name}: {count} rows lack one of {self.spec.required}"
            )

    def _write(
        self, df: DataFrame, version: dict | None, verify: bool, gathered: bool = False
    ) -> PartitionFolders:
        """Write rows to a new, uncommitted folder using the version's partition layout."""
        write_id = uuid4().hex
        observation = Observation()
        partition_expr = self._part_by(version)
        if partition_expr == f"'{SINGLE_PARTITION}'":
            writer = df.observe(observation, self._count_incomplete()).write
            writer.parquet(
                (self.folder / write_id / f"{PARTITION_COLUMN}={SINGLE_PARTITION}").path
            )
        else:
            partitioned_df = df.withColumn(PARTITION_COLUMN, F.expr(partition_expr))
            if not gathered:
                # Rebalance to avoid small files while splitting partitions too large for one task.
                partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
            writer = partitioned_df.observe(observation, self._count_incomplete()).write
            writer.partitionBy(PARTITION_COLUMN).parquet((self.folder / write_id).path)
        self._refuse_incomplete(observation.get["_incomplete"])
        new_folders = {
            name.removeprefix(f"{PARTITION_COLUMN}="): [f"{write_id}/{name}"]
            for name in (self.folder / write_id).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        }
        if verify:
            self._verify(self._scan(new_folders), version)
        return new_folders

    def _write_batch(
        self, df: DataFrame, folder: str, batch_number: int, newest_by: str | None
    ) -> str | None:
        """Write an uncommitted batch and return a digest of its rows, or None if it is empty."""
        hash_inputs = ", ".join(
            f"`{name}`, `{name}` IS NULL" for name in self.spec.types
        )
        digest = F.expr(
            f"string(sum(CAST(xxhash64({hash_inputs}) AS decimal(28)))) AS digest"
        )
        null_order_count = F.count_if(F.isnull(newest_by or "_batch")).alias(
            "unordered"
        )
        batch_df = self._aligned(df).withColumn("_batch", F.lit(batch_number))
        observation = Observation()
        batch_df.observe(observation, digest, null_order_count).write.parquet(
            (self.folder / folder).path
        )
        if observation.get["unordered"]:
            raise KeyViolation(
                f"{self.spec.name}: {observation.get['unordered']} rows lack {newest_by}"
            )
        return observation.get["digest"]

    def _publish(
        self,
        previous: dict | None,
        folders: PartitionFolders | None,
        anew: bool = False,
        pending: Sequence[dict] = (),
        last_batch: str | None = None,
    ) -> None:
        base_version = None if anew else previous
        version = {
            "columns": self._stored_types(previous) | self.spec.types,
            "generation": (base_version or {}).get("generation") or uuid4().hex,
            "part_by": self._part_by(base_version) if folders else None,
            "folders": folders,
            "pending": list(pending),
            "last_batch": last_batch,
        }
        if previous is None or previous | version != previous:
            self._versions.add(version, after=previous)

    def _stored_types(self, version: dict | None) -> dict[str, str]:
        stored_types = version["columns"] if version else {}
        retyped_columns = [
            name
            for name, data_type in self.spec.types.items()
            if stored_types.get(name, data_type) != data_type
        ]
        if retyped_columns:
            raise TypeError(
                f"{self.spec.name}: columns can be added but not retyped: {retyped_columns}"
            )
        return stored_types

    def _rows(
        self, version: dict | None, partitions: Collection[str] | None
    ) -> DataFrame:
        """Read all or some partitions. Only those affected by pending batches require a join."""
        folders, changed_partitions = _get_partition_folders(
            version
        ), _get_changed_partitions(version)
        if partitions is not None:
            folders, changed_partitions = {
                p: folders[p] for p in folders if p in partitions
            }, changed_partitions & set(partitions)
        unchanged_df = self._scan(
            {p: folders[p] for p in folders if p not in changed_partitions}
        )
        if not changed_partitions:
            return unchanged_df
        batches = [
            batch
            for batch in version["pending"]
            if changed_partitions.intersection(batch["parts"])
        ]
        changes_df = self._scan(
            {PENDING: [batch["folder"] for batch in batches]}, "_batch int"
        )
        if partitions is not None:
            changes_df = changes_df.filter(
                F.expr(self._part_by(version)).isin(*changed_partitions)
            )
        key = self.spec.key
        newest_by = batches[0]["newest_by"]
        if len(batches) > 1:
            changes_df = latest_per_key(
                changes_df, key, *filter(None, [newest_by, "_batch"])
            )
        stored_df = self._scan(
            {p: folders[p] for p in folders if p in changed_partitions}
        )
        merged_df = self._merged(
            stored_df, changes_df.select(*stored_df.columns), key, newest_by
        )
        return unchanged_df.unionByName(merged_df)

    def _scan(self, folders: PartitionFolders, *extra_columns: str) -> DataFrame:
        paths = [
            f"{self.folder.path}/{name}" for names in folders.values() for name in names
        ]
        if not paths:
            return self._aligned(self.spark.range(0).limit(0))
        schema = ", ".join(
            [self.spec.columns, f"{self.spec.stamp} timestamp", *extra_columns]
        )
        return self.spark.read.schema(schema).parquet(*paths)


def _get_partition_folders(
    version: dict | None, without: Collection[str] = ()
) -> PartitionFolders:
    folders = (version and version["folders"]) or {}
    return {
        partition: names
        for partition, names in folders.items()
        if partition not in without
    }


def _get_append_state(version: dict | None) -> dict:
    """Return a version's ``pending`` batches, oldest first, and its ``last_batch`` digest."""
    version = version or {}
    return {
        "pending": version.get("pending", []),
        "last_batch": version.get("last_batch"),
    }


def _get_changed_partitions(version: dict | None) -> set[str]:
    return {
        partition
        for batch in _get_append_state(version)["pending"]
        for partition in batch["parts"]
    }
