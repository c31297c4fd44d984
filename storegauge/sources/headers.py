"""Read the column names of delivered files of any kind and size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, union_by_name
from storegauge.sources import mapping_files, vendor_dumps
from storegauge.sources.folders import Delivery, DeliveryFolder, list_files
from storegauge.sources.lines import (
    PLAIN_LINE_PATTERN,
    extract_first_line,
    decode_utf8,
    decode_utf16,
)
from storegauge.sources.splits import FILE_KEY
from storegauge.storage.scratch import materialize

_EXPORT_KINDS = ("performance", "changelog")
# Number of pieces to read from each file on the first pass, and the multiplier for each later pass.
_FIRST_PIECES, _GROWTH = 4, 15


def read_file_headers(delivery: Delivery) -> DataFrame:
    """Return each file's ``column_names`` as its loader parses them; empty if no header is known.

    For files in a folder, only a prefix long enough to contain the header is decoded.
    """
    if isinstance(delivery, DeliveryFolder):
        headers_df = list_files(delivery).join(
            _read_folder_headers(delivery), FILE_KEY, "left"
        )
    else:
        headers_df = computed_once(delivery, header=_extract_header(_decode_text()))
    column_names = (
        F.when(F.coalesce("header", F.lit("")) == "", F.array())
        .when(F.col("kind").isin(*vendor_dumps.FIELDS), vendor_dumps.column_names())
        .when(F.col("kind").isin(*_EXPORT_KINDS), F.split("header", "\t"))
        .otherwise(mapping_files.cells("header"))
    )
    return headers_df.select("file_id", "kind", column_names.alias("column_names"))


def _read_folder_headers(folder: DeliveryFolder) -> DataFrame:
    """Read a prefix of each file, retrying with longer prefixes where the header is incomplete."""
    num_pieces = _FIRST_PIECES
    attempts = [_detect_headers(folder.openings(num_pieces))]
    while not (incomplete_df := attempts[-1].filter("NOT has_ended")).isEmpty():
        num_pieces *= _GROWTH
        attempts.append(
            _detect_headers(folder.longer_openings(incomplete_df, num_pieces))
        )
    return union_by_name(attempts).filter("has_ended")


def _detect_headers(prefixes_df: DataFrame) -> DataFrame:
    """Extract the ``header`` from each file prefix; ``has_ended`` marks those known to be complete."""
    text = F.col("text")
    has_ended = (
        F.when(F.col("is_whole") | text.isNull(), True)
        .when(
            F.col("kind") == "mapping",
            text.rlike(rf"\A{mapping_files.CLOSED_RECORD}\n"),
        )
        .otherwise(text.contains("\n"))
    )
    headers_df = computed_once(prefixes_df, text=_decode_text()).select(
        *FILE_KEY, _extract_header(text).alias("header"), has_ended.alias("has_ended")
    )
    return materialize(headers_df, "headers")


def _decode_text() -> Column:
    is_utf8 = F.col("kind").isin(*vendor_dumps.FIELDS, "mapping")
    return F.when(is_utf8, decode_utf8()).when(
        F.col("kind").isin(*_EXPORT_KINDS), decode_utf16()
    )


def _extract_header(text: Column) -> Column:
    first_record, first_line = (
        extract_first_line(text, pattern)
        for pattern in (mapping_files.RECORD, PLAIN_LINE_PATTERN)
    )
    return F.when(F.col("kind") == "mapping", first_record).otherwise(first_line)
