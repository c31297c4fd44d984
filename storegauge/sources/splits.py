"""Number the lines of arbitrarily large files, which Spark reads in parallel as byte ranges.

Spark's text reader breaks a file into *pieces* at every 0A byte and assigns each piece to exactly
one input *split*. In UTF-8 a piece is a line. In UTF-16 that byte also occurs in characters such
as U+4E0A, and only its file offset distinguishes the two cases. Split sizes are therefore computed
first, then piece offsets, and pieces not separated by a real line ending are merged back together.

Input rows have ``FILE_KEY``, ``file_size``, ``split_start``, a sequential ``place`` within the
split, and the piece as ``value``. Output lines have ``FILE_KEY``, a 1-based ``line_no`` and ``line``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once
from storegauge.functions.ranking import top_rows
from storegauge.sources.lines import decode_utf16
from storegauge.storage.scratch import materialize

FILE_KEY = ["kind", "file_name"]

_SPLIT_KEY = [*FILE_KEY, "split_start"]


def utf8_lines(pieces: DataFrame) -> DataFrame:
    """Return the numbered lines of UTF-8 files. Invalid bytes become replacement characters."""
    pieces = materialize(pieces, "pieces")
    splits_df = pieces.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.min("place").alias("first")
    )
    line_offset = _sum_preceding(F.col("lines"), _file_window()) - F.col("first") + 1
    line_offsets_df = materialize(
        splits_df.select(*_SPLIT_KEY, line_offset.alias("shift")), "split-lines"
    )
    return pieces.join(line_offsets_df, _SPLIT_KEY).select(
        *FILE_KEY,
        (F.col("place") + F.col("shift")).alias("line_no"),
        _strip_line_ending(F.make_valid_utf8("value")).alias("line"),
    )


def utf16_lines(pieces: DataFrame) -> DataFrame:
    """Return the numbered lines of UTF-16 files in either byte order, matching a whole-file decode."""
    indexed_df = materialize(_with_line_ends(pieces), "pieces")
    splits_df = indexed_df.groupBy(*_SPLIT_KEY).agg(F.sum("line_ends").alias("lines"))
    line_offset = _sum_preceding(F.col("lines"), _file_window()) + 1
    line_offsets_df = materialize(
        splits_df.select(*_SPLIT_KEY, line_offset.alias("shift")), "split-lines"
    )
    concat_pieces_sql = (
        "binary(array_join(sort_array(collect_list(struct(offset, value))).value, ''))"
    )
    # A little-endian line starts with the second byte of the previous line ending.
    add_bom_sql = """CASE
        WHEN line_no = 1 THEN bytes
        WHEN is_little_endian THEN concat(x'FFFE', substring(bytes, 2))
        ELSE concat(x'FEFF', bytes) END"""
    return (
        indexed_df.join(line_offsets_df, _SPLIT_KEY)
        .groupBy(
            *FILE_KEY, "is_little_endian", F.expr("line_in_split + shift AS line_no")
        )
        .agg(F.expr(concat_pieces_sql).alias("bytes"))
        .withColumn("file_bytes", F.expr(add_bom_sql))
        .transform(computed_once, line=_strip_line_ending(decode_utf16()))
        .select(*FILE_KEY, "line_no", "line")
    )


def read_leading_bytes(pieces: DataFrame, count: int) -> DataFrame:
    """Return each file's first ``count`` pieces as ``file_bytes``, and the number of ``pieces`` read.

    ``is_whole`` is true if those bytes cover the entire file. Each task applies the limit
    before the shuffle, so the rest of the file is never shuffled.
    """
    concat_pieces_sql = r"concat(array_join(sort_array(collect_list(struct(number, value))).value, '\n'), '\n')"
    return (
        top_rows(pieces, FILE_KEY, ["split_start", "place"], count, "number")
        .groupBy(*FILE_KEY, "file_size")
        .agg(
            F.expr(f"binary({concat_pieces_sql}) AS bytes"),
            F.count("*").alias("pieces"),
        )
        .selectExpr(
            *FILE_KEY,
            "left(bytes, int(least(file_size, length(bytes)))) AS file_bytes",
            "pieces",
            "length(bytes) >= file_size AS is_whole",
        )
    )


def _with_line_ends(pieces: DataFrame) -> DataFrame:
    """Restore each piece's delimiter byte, and add its ``offset`` and line index within the split.

    A line ending is the code unit 0A 00 or 00 0A at an even offset. The reader breaks inside that
    unit, so the zero byte starts a piece in a little-endian file and ends one in a big-endian file.
    """
    piece_size = F.octet_length("value") + 1
    splits_df = pieces.groupBy(*_SPLIT_KEY).agg(
        F.sum(piece_size).alias("bytes"),
        F.expr("min_by(left(binary(value), 2) = x'FFFE', place) AS has_mark"),
    )
    split_offsets_df = splits_df.select(
        *_SPLIT_KEY,
        _sum_preceding(F.col("bytes"), _file_window()).alias("origin"),
        F.first("has_mark").over(_file_window()).alias("is_little_endian"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    starts_line_sql = (
        "is_little_endian AND offset % 2 = 1 AND left(binary(value), 1) = x'00'"
    )
    ends_line_sql = (
        "NOT is_little_endian AND cut % 2 = 1 AND substring(binary(value), -1) = x'00'"
    )
    return (
        pieces.join(materialize(split_offsets_df, "split-origins"), _SPLIT_KEY)
        .withColumn(
            "offset", F.col("origin") + _sum_preceding(piece_size, split_window)
        )
        .withColumn("cut", F.col("offset") + F.octet_length("value"))
        .withColumn("line_ends", F.expr(f"int({starts_line_sql} OR {ends_line_sql})"))
        .withColumn("ends_before", _sum_preceding(F.col("line_ends"), split_window))
        .selectExpr(
            *_SPLIT_KEY,
            "is_little_endian",
            "offset",
            r"if(cut = file_size, value, concat(value, '\n')) AS value",
            "line_ends",
            f"ends_before + int({starts_line_sql}) AS line_in_split",
        )
    )


def _file_window() -> WindowSpec:
    """Return a window over each file's splits in order. Expects one row per split."""
    return Window.partitionBy(*FILE_KEY).orderBy("split_start")


def _sum_preceding(column: Column, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - column


def _strip_line_ending(line: Column) -> Column:
    return F.regexp_replace(line, r"\r?\n\z|\r\z", "")
