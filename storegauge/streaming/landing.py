"""The landing directory that a streaming job reads from."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.sources.inputs import INPUT_SCHEMAS


@dataclass(frozen=True)
class LandingZone:
    """A directory of Parquet files that are written atomically and never modified."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a stream, using the input table's declared schema."""
        return (
            spark.readStream.schema(INPUT_SCHEMAS[table])
            .option("maxFilesPerTrigger", self.files_per_batch)
            # By default Spark skips files that are a week older than the newest it has seen.
            .option("maxFileAge", "36500d")
            .parquet(str(self.folder))
        )

    def inventory(self, spark: SparkSession) -> dict[str, int]:
        """Return the count of ``files`` and a ``digest`` of their paths, sizes and mtimes."""
        files_df = spark.read.format("binaryFile").load(str(self.folder))
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
        return files_df.selectExpr("count(*) AS files", digest_expr).first().asDict()

    def replay(
        self, log_df: DataFrame, arrival_col: str, num_batches: int = 3
    ) -> Iterator[int]:
        """Write a stored log in batches ordered by ``arrival_col``, yielding after each batch.

        This backfills a new streaming job with history that predates the landing directory.
        """
        timestamped_df = log_df.withColumn(
            "_arrived", F.unix_seconds(F.col(arrival_col).cast("timestamp"))
        )
        probabilities = [i / num_batches for i in range(1, num_batches)]
        bounds = timestamped_df.approxQuantile("_arrived", probabilities, 0.01)
        starts = [float("-inf"), *bounds]
        ends = [*bounds, float("inf")]
        for batch_number, (start, end) in enumerate(zip(starts, ends), start=1):
            batch_df = timestamped_df.filter(
                (F.col("_arrived") > start) & (F.col("_arrived") <= end)
            )
            batch_df.drop("_arrived").write.mode("append").parquet(str(self.folder))
            yield batch_number
