"""Deterministically shuffle a corpus into shards using a Feistel permutation of its row numbers."""

from dataclasses import dataclass
from hashlib import sha512

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_null_safe
from storegauge.llm.rows import (
    count_copies,
    explode_copies,
    temp_column_name,
    materialize_and_cleanup,
    with_prefix_sum,
)
from storegauge.llm.tasks import make_batch_udf


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible pseudo-random permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes all integers of an even bit width. Results of ``size`` or more are
    permuted again until they are in range (cycle walking), which averages under four iterations.
    """

    size: int
    seed: int = 0

    def places(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions.

        With n shards, position p is slot ``p // n`` of shard ``p % n``.
        """
        return self._walk(row_numbers, self._round_keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(sha512(str(self.seed).encode()).digest(), "<u8")

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        numbers = np.asarray(numbers).astype(np.uint64)
        if (numbers >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are shuffled")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = 2**half_bits - 1
        pending = np.arange(len(numbers))
        while len(pending):
            left = numbers[pending] >> half_bits
            right = numbers[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (
                    _splitmix64_finalize(right ^ key) & half_mask
                )
            numbers[pending] = right << half_bits | left
            pending = pending[numbers[pending] >= self.size]
        return numbers.astype(np.int64)


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Shard row counts differ by at most one. Rows are numbered by ``doc_id``, so the result depends
    on the rows and the seed, but not on how they are stored or partitioned.

    Every row gets a unique position, regardless of its text. Rows with a null or duplicate id are
    numbered last, ordered by id and then by a digest of all their columns. See the package docs
    for empty tables and column name collisions.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, row_count = _assign_row_numbers(documents.drop("shard", "slot"))
    permutation = FeistelPermutation(row_count, seed)
    position_udf = make_batch_udf(
        documents.sparkSession,
        lambda numbers: pa.array(permutation.places(numbers)),
        "long",
    )
    position_col = temp_column_name("place")
    return (
        numbered.select("row.*", position_udf("number").alias(position_col))
        .withColumn("shard", F.expr(f"int({position_col} % {num_shards})"))
        .withColumn("slot", F.expr(f"{position_col} div {num_shards}"))
        .drop(position_col)
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with files in ``slot`` order."""
    sharded = assign_shards(documents, num_shards, seed)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_row_numbers(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with a 0-based ``number``, and the total row count.

    Only the id column is read to compute the count and to number the rows with a unique id.
    """
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    id_counts = materialize_and_cleanup(count_copies(rows.select("doc_id")), "ids")
    is_unique = F.col("doc_id").isNotNull() & (F.col("copies") == 1)
    row_count, unique_id_count = id_counts.agg(
        F.zeroifnull(F.sum("copies")), F.count_if(is_unique)
    ).first()
    ranks = with_prefix_sum(id_counts.filter(is_unique), ["doc_id"], "copies")
    numbered = rows.join(ranks, "doc_id").select("row", F.col("before").alias("number"))
    if row_count == unique_id_count:
        return numbered, row_count
    non_unique_groups = (
        join_null_safe(
            rows, id_counts.filter(~is_unique).select("doc_id"), ["doc_id"], "left_semi"
        )
        .groupBy("doc_id", F.sha2(F.to_json("row"), 256).alias("digest"))
        .agg(F.any_value("row").alias("row"), F.count("*").alias("copies"))
    )
    order = [F.asc_nulls_last("doc_id"), "digest"]
    non_unique_rows = materialize_and_cleanup(
        explode_copies(with_prefix_sum(non_unique_groups, order, "copies")),
        "rows-sharing-ids",
    )
    return (
        numbered.union(
            non_unique_rows.selectExpr("row", f"{unique_id_count} + before + copy")
        ),
        row_count,
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
