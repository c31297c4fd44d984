"""A distributed index of live digests. Each bucket stores a cuckoo filter and its keys."""

from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.functions.frames import get_shuffle_partitions
from storegauge.llm.cuckoo import CuckooFilter
from storegauge.llm.rows import materialize_and_cleanup
from storegauge.llm.tasks import Batches, map_batches, prepare_workers
from storegauge.storage.location import Location

_SCHEMA = """bucket long, filter binary, digests array<binary>, counts array<long>,
    hits array<binary>"""
_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "filter": pa.binary(),
        "digests": pa.list_(pa.binary()),
        "counts": pa.list_(pa.int64()),
        "hits": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of live digests and their reference counts. Updates return a new index.

    Methods take rows with a binary ``digest`` of at least ten bytes, plus ``copies`` if they update
    counts. Membership tests use only the filters. The stored keys are used to detect when a
    digest's last copy is deleted and to rebuild an overflowing filter at twice the size. They are
    also rehashed into more buckets when the average bucket would exceed ``keys_per_bucket``.
    """

    buckets: DataFrame
    bucket_count: int
    keys_per_bucket: int

    @classmethod
    def empty(cls, spark: SparkSession, keys_per_bucket: int = 30_000) -> "DigestIndex":
        empty_buckets = spark.createDataFrame(_ARROW_SCHEMA.empty_table())
        return cls(empty_buckets, get_shuffle_partitions(spark), keys_per_bucket)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        metadata = Location(spark, f"{path}/index.json").read_json()
        return cls(spark.read.schema(_SCHEMA).parquet(f"{path}/buckets"), **metadata)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.buckets.write.parquet(f"{path}/buckets")
        metadata = {
            "bucket_count": self.bucket_count,
            "keys_per_bucket": self.keys_per_bucket,
        }
        Location(self.buckets.sparkSession, f"{path}/index.json").create_json(metadata)

    def insert(self, digests: DataFrame) -> "DigestIndex":
        incoming = digests.select("digest", "copies")
        required_buckets = ceil(
            self.live().union(incoming).count() / self.keys_per_bucket
        )
        if required_buckets <= self.bucket_count:
            return self._changed_by(incoming)
        resized = DigestIndex(
            self.buckets.limit(0), 2 * required_buckets, self.keys_per_bucket
        )
        return resized._changed_by(self.live().union(incoming))

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Decrement counts, removing digests that reach zero. Unknown digests are ignored."""
        return self._changed_by(digests.selectExpr("digest", "-copies AS copies"))

    def hits(self, digests: DataFrame) -> DataFrame:
        """Return the distinct digests that may be live. Reads only the filters, not the keys."""
        prepare_workers(digests.sparkSession)
        probes = (
            digests.select("digest").distinct().withColumn("bucket", self._bucket())
        )
        filters = self.buckets.select("bucket", "filter")
        cogrouped = probes.groupBy("bucket").cogroup(filters.groupBy("bucket"))
        return cogrouped.applyInArrow(_probe_bucket, "digest binary")

    def hits_on_insert(self) -> DataFrame:
        """Return the digests reported as already present when a copy was last inserted."""
        return self.buckets.select(F.explode("hits").alias("digest"))

    def live(self) -> DataFrame:
        """Return each stored ``digest`` with its number of ``copies``."""
        pairs = F.inline(F.arrays_zip("digests", "counts")).alias("digest", "copies")
        return self.buckets.select(pairs)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("digest"), self.bucket_count)

    def _changed_by(self, changes: DataFrame) -> "DigestIndex":
        partial_sums = map_batches(
            changes, _sum_within_partition, "digest binary, copies long"
        )
        by_bucket = partial_sums.withColumn("bucket", self._bucket()).groupBy("bucket")
        updated = by_bucket.cogroup(self.buckets.groupBy("bucket")).applyInArrow(
            lambda incoming, stored: _update_bucket(CuckooFilter, incoming, stored),
            _SCHEMA,
        )
        return DigestIndex(
            materialize_and_cleanup(updated, "digest-index"),
            self.bucket_count,
            self.keys_per_bucket,
        )


def _sum_within_partition(batches: Batches) -> Batches:
    """Pre-aggregate copies so that each task shuffles one row per digest, however frequent."""
    if batch_list := list(batches):
        grouped = pa.Table.from_batches(batch_list).group_by(
            "digest", use_threads=False
        )
        table = grouped.aggregate([("copies", "sum")]).rename_columns(
            {"copies_sum": "copies"}
        )
        yield from table.select(["digest", "copies"]).to_batches()


def _update_bucket(
    filter_type: type[CuckooFilter], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    cuckoo_filter = filter_type.holding([])
    counts = {}
    hits = set()
    for bucket in stored.to_pylist():
        cuckoo_filter = filter_type(bucket["filter"])
        counts = dict(zip(bucket["digests"], bucket["counts"]))
    changes = changes.sort_by("digest")
    for digest, delta in zip(
        changes["digest"].to_pylist(), changes["copies"].to_pylist()
    ):
        previous_count = counts.pop(digest, 0)
        if previous_count + delta > 0:
            counts[digest] = previous_count + delta
        if delta > 0:
            was_in_filter = digest in cuckoo_filter
            if not previous_count and not cuckoo_filter.add(digest):
                cuckoo_filter = filter_type.holding(counts, 2 * cuckoo_filter.nests)
            if was_in_filter or (delta > 1 and digest in cuckoo_filter):
                hits.add(digest)
        elif previous_count and digest not in counts:
            cuckoo_filter.remove(digest)
    bucket = {
        "bucket": (stored or changes)["bucket"][0].as_py(),
        "filter": bytes(cuckoo_filter),
        "digests": list(counts),
        "counts": list(counts.values()),
        "hits": sorted(hits),
    }
    return pa.Table.from_pylist([bucket], _ARROW_SCHEMA)


def _probe_bucket(asked: pa.Table, stored: pa.Table) -> pa.Table:
    filters = map(CuckooFilter, stored["filter"].to_pylist())
    digests = asked["digest"].to_pylist()
    hits = [
        digest
        for cuckoo_filter in filters
        for digest in digests
        if digest in cuckoo_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.binary())})
