"""Split delivered files into numbered lines with metadata from each file's header."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, repartition_full_width
from storegauge.functions.text import null_if_empty

LINES_PER_BLOCK = 2000
PLAIN_LINE_PATTERN = r"[^\n]*+"
FILE_ORDER = ("file_id", "line_no")

_FILE_COLUMNS = ("file_id", "kind", "file_name")


class RequiredField(NamedTuple):
    """A field that a loader requires on some or all lines: its ``position`` in the header, its raw
    ``cell`` and its parsed ``value``."""

    position: Column
    cell: Column
    value: Column
    applies: Column | bool = True


def decode_utf8() -> Column:
    """Decode a file as UTF-8, dropping the BOM. Invalid bytes become replacement characters."""
    content_sql = (
        "if(left(file_bytes, 3) = x'EFBBBF', substring(file_bytes, 4), file_bytes)"
    )
    return F.expr(f"make_valid_utf8(string({content_sql}))")


def decode_utf16() -> Column:
    """Decode a file as UTF-16 in the byte order given by its BOM, dropping any odd trailing byte.

    Spark's decoder fails on unpaired surrogates, so those first become replacement characters.
    """
    raw = F.expr(
        "decode(left(file_bytes, int(length(file_bytes) div 2 * 2)), 'ISO-8859-1')"
    )

    def replace_unpaired_surrogates(unit_template: str, replacement: str) -> Column:
        non_surrogate, high, low = map(
            unit_template.format, (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]")
        )
        return F.regexp_replace(
            raw, rf"(?s)\G((?:{non_surrogate}|{high}{low})*+)..", f"$1{replacement}"
        )

    is_little_endian = F.expr("left(file_bytes, 2) = x'FFFE'")
    sanitized = F.when(
        is_little_endian, replace_unpaired_surrogates(".{}", "\xfd\xff")
    ).otherwise(replace_unpaired_surrogates("{}.", "\xff\xfd"))
    return F.decode(F.encode(sanitized, "ISO-8859-1"), "UTF-16")


def extract_first_line(text: Column, line: str) -> Column:
    """Match the ``line`` regex at the start of ``text`` and strip any trailing carriage return."""
    return F.regexp_replace(F.regexp_extract(text, rf"\A{line}", 0), r"\r\z", "")


def split_file_lines(
    files_df: DataFrame,
    text: Column,
    header_columns: Mapping[str, Column],
    line: str = PLAIN_LINE_PATTERN,
) -> DataFrame:
    """Return one row per line after the header, with the file's columns, ``line_no`` and ``line``.

    ``header_columns`` adds columns derived from the file's ``header``, such as field positions.
    ``line`` is a regex for one line without its terminator. File sizes are heavily skewed, so
    files are split into blocks of lines, which are repartitioned before any cell is parsed.
    """
    block_pattern = F.lit(rf"(?:{line}\n){{1,{LINES_PER_BLOCK}}}+")
    blocks_df = (
        files_df.select(*_FILE_COLUMNS, F.concat(text, F.lit("\n")).alias("text"))
        .withColumn("header", extract_first_line(F.col("text"), line))
        .select(
            *_FILE_COLUMNS,
            "header",
            F.posexplode(F.regexp_extract_all("text", block_pattern, 0)).alias(
                "block_no", "block"
            ),
        )
    )
    unix_text = F.replace("block", F.lit("\r\n"), F.lit("\n"))
    lines = F.regexp_extract_all(unix_text, F.lit(rf"({line})\n"), 1)
    line_no = F.col("block_no") * LINES_PER_BLOCK + F.col("offset") + 1
    return (
        repartition_full_width(blocks_df, "file_id", "block_no")
        .withColumns(dict(header_columns))
        .select(
            *_FILE_COLUMNS,
            *header_columns,
            "block_no",
            F.posexplode(lines).alias("offset", "line"),
        )
        .select(*_FILE_COLUMNS, *header_columns, line_no.alias("line_no"), "line")
        .filter("line_no > 1")
    )


def find_field_positions(column_names: Column, fields: tuple[str, ...]) -> Column:
    """Return the first zero-based index of each field in ``column_names``, or -1 if absent."""
    field_names = F.split(F.lit("\n".join(fields)), "\n")
    return F.transform(
        field_names,
        lambda field: (F.array_position(column_names, field) - 1).cast("int"),
    )


def cell_at(position: Column | int) -> Column:
    """Return ``cells[position]``, or null if it is empty or missing from the line or header."""
    return null_if_empty(F.get("cells", position))


def classify_lines(
    lines_df: DataFrame,
    required_fields: Mapping[str, RequiredField],
    key_columns: Sequence[Column],
    is_skipped: Column,
    is_malformed: Column | bool = False,
) -> DataFrame:
    """Return each line with its load ``key``, ``missing`` values and validation status (``fate``).

    The status is the first match among ``malformed``, ``incomplete``, ``skipped`` and ``usable``.
    """

    def check_required_field(name: str, field: RequiredField) -> Column:
        problem = (
            F.when(field.position < 0, "no_column")
            .when(field.cell.isNull(), "blank")
            .otherwise("invalid")
        )
        violation = F.struct(F.lit(name).alias("column_name"), problem.alias("problem"))
        return F.when(field.value.isNull() & field.applies, violation)

    missing = F.array_compact(
        F.array(*map(check_required_field, required_fields, required_fields.values()))
    )
    status = (
        F.when(F.lit(is_malformed), "malformed")
        .when(F.size("missing") > 0, "incomplete")
        .when(is_skipped, "skipped")
        .otherwise("usable")
    )
    return computed_once(lines_df, missing=missing).select(
        *_FILE_COLUMNS,
        "line_no",
        "line",
        F.array(*(column.cast("string") for column in key_columns)).alias("key"),
        "missing",
        status.alias("fate"),
    )
