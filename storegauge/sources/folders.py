"""Readers for deliveries stored as plain files in a folder, with one subfolder per file kind."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storegauge.functions.ranking import top_rows
from storegauge.sources.splits import FILE_KEY, read_leading_bytes
from storegauge.storage.location import Location
from storegauge.storage.scratch import materialize

_SCHEME_AND_HOST_PATTERN = r"\A[^:]*:(//[^/]*)?"
# With no delimiter or quoting, the CSV reader returns plain lines and can skip each file's header.
_LINE_READER_OPTIONS = {
    "schema": "value string",
    "header": True,
    "sep": "\1no\2sep",
    "quote": "",
}


@dataclass(frozen=True)
class DeliveryFolder:
    """Files at ``<path>/<kind>/<file name>``. Within a kind, name order defines delivery order.

    A file name may include subfolders, as in ``estimates/2026/march.txt``.
    """

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Return ``landed_files`` rows. Selecting ``file_bytes`` reads each file in full."""
        files = self._scan("binaryFile")
        by_name = Window.partitionBy("kind").orderBy("file_name")
        ids = files.select(
            *FILE_KEY, F.row_number().over(by_name).cast("bigint").alias("file_id")
        )
        return files.join(ids, FILE_KEY).selectExpr(
            "file_id",
            *FILE_KEY,
            "modificationTime AS landed_at",
            "content AS file_bytes",
        )

    def lines(self, kind: str, layout: Mapping[str, Column]) -> DataFrame:
        """Like ``lines.split_file_lines``, but read UTF-8 files of any size in input splits.

        ``file_id`` and ``line_no`` are not numeric here, but sort in the same order. The headers
        are materialized first, so that Spark knows their size and avoids shuffling the lines.
        """
        line_order = F.struct("split_start", F.monotonically_increasing_id())
        headers = (
            self._scan("text")
            .filter((F.col("kind") == kind) & (F.col("split_start") == 0))
            .withColumn("line_no", line_order)
            .groupBy(*FILE_KEY)
            .agg(F.make_valid_utf8(F.min_by("value", "line_no")).alias("header"))
            .withColumns(dict(layout))
        )
        return (
            self._scan("csv", **_LINE_READER_OPTIONS)
            .filter(F.col("kind") == kind)
            .withColumns(
                {
                    "file_id": F.col("file_name"),
                    "line_no": line_order,
                    "line": F.col("value"),
                }
            )
            .join(materialize(headers, "headers"), FILE_KEY)
            .select("file_id", *FILE_KEY, *layout, "line_no", "line")
        )

    def numbered_lines(
        self,
        kind: str,
        layout: Mapping[str, Column],
        decode: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the same rows as ``lines.split_file_lines``, for files of any size.

        ``decode`` is one of the line readers in ``splits``.
        """
        lines = decode(self._pieces(F.col("kind") == kind))
        headers = lines.filter("line_no = 1").selectExpr(*FILE_KEY, "line AS header")
        headers = headers.join(list_files(self), FILE_KEY).withColumns(dict(layout))
        return (
            lines.filter("line_no > 1")
            .join(materialize(headers, "headers"), FILE_KEY)
            .select("file_id", *FILE_KEY, *layout, "line_no", "line")
        )

    def beginning(self, file_name: str, num_lines: int) -> DataFrame:
        """Like ``files``, but return a UTF-8 file's first lines, parsing only its first split."""
        chunks = self._pieces(
            (F.col("file_name") == file_name) & (F.col("split_start") == 0)
        )
        return read_leading_bytes(chunks, num_lines).join(list_files(self), FILE_KEY)

    def openings(self, num_chunks: int) -> DataFrame:
        """Read the leading bytes of every file, limited to its first split."""
        return read_leading_bytes(self._pieces(F.col("split_start") == 0), num_chunks)

    def longer_openings(self, files: DataFrame, num_chunks: int) -> DataFrame:
        """Read the leading bytes of the given files, across as many splits as needed."""
        prefixes = read_leading_bytes(
            self._pieces(F.lit(True)).join(files, FILE_KEY, "left_semi"), num_chunks
        )
        return prefixes.withColumn(
            "is_whole", F.col("is_whole") | (F.col("pieces") < num_chunks)
        )

    def _pieces(self, condition: Column) -> DataFrame:
        chunks = self._scan("text", lineSep="\n").filter(condition)
        return chunks.withColumn("place", F.monotonically_increasing_id())

    def _scan(self, file_format: str, **options) -> DataFrame:
        files = self.spark.read.load(
            self.path, file_format, recursiveFileLookup=True, **options
        )
        root = re.sub(
            _SCHEME_AND_HOST_PATTERN, "", Location(self.spark, self.path).qualified()
        )
        path_pattern = (
            rf"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{root.count('/')}}}/([^/]+)/(.+)"
        )
        file_uri = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        return files.select(
            "*",
            F.url_decode(F.regexp_extract(file_uri, path_pattern, 2)).alias("kind"),
            F.url_decode(F.regexp_extract(file_uri, path_pattern, 3)).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            "_metadata.file_size",
        )


# Delivered files, given as either ``landed_files`` rows or the folder that contains them.
Delivery = DataFrame | DeliveryFolder


def list_files(delivery: Delivery) -> DataFrame:
    """Return each file's ``file_id``, ``kind`` and ``file_name``. Spark omits zero-byte files."""
    files = delivery.files() if isinstance(delivery, DeliveryFolder) else delivery
    return files.select("file_id", *FILE_KEY)
