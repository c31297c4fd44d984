"""Parsers for the publisher's UTF-16 TSV exports: performance sheets and taxonomy changelogs.

The loaders accept ``landed_files`` rows, or a folder whose files they read in splits. Cells are not
trimmed, and empty cells become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, latest_per_key
from storegauge.functions.text import to_date, to_number
from storegauge.sources.folders import Delivery, DeliveryFolder
from storegauge.sources.lines import (
    FILE_ORDER,
    RequiredField,
    cell_at,
    split_file_lines,
    classify_lines,
    find_field_positions,
    decode_utf16,
)
from storegauge.sources.splits import utf16_lines
from storegauge.storage.schemas import LAUNCH_MONTHS

# The label that identifies revenue lines, found in a performance sheet's unnamed fourth column.
REVENUE_METRIC = "Game Revenue (5)"
METRIC_POSITION = 3
LAUNCH_KEY = ["product_code", "market", "ob_date"]

# Region suffixes to strip from product codes when extracting the product name.
REGION_SUFFIXES = ("VN", "ID", "TH", "PH", "SM", "MY", "TW", "Glob", "Global")

# Maps changelog header substrings to field names. The first match takes precedence.
CHANGELOG_HEADERS = {
    "Unified ID": "unified_id",
    "Unified Name": "unified_name",
    "Class (From": "class_from",
    "Class (To": "class_to",
    "Genre (From": "genre_from",
    "Genre (To": "genre_to",
    "Sub-genre (From": "subgenre_from",
    "Subgenre (From": "subgenre_from",
    "Sub-genre (To": "subgenre_to",
    "Subgenre (To": "subgenre_to",
}
CHANGELOG_FIELDS = tuple(dict.fromkeys(CHANGELOG_HEADERS.values()))


def parse_performance_lines(files: Delivery) -> DataFrame:
    """Parse sheet lines that have a product code. ``amounts`` holds the total, then each month."""
    amounts = F.transform("amount_positions", cell_at).alias("amounts")
    product_lines = _parse_raw_performance_lines(files).filter(
        "trim(product_code) != ''"
    )
    return product_lines.select(*FILE_ORDER, *LAUNCH_KEY, "metric", amounts)


def parse_changelog_lines(files: Delivery) -> DataFrame:
    """Parse non-blank changelog lines into one column per field, normalizing header variants."""
    source = F.col("file_name").alias("changelog_source")
    return _parse_raw_changelog_lines(files).select(
        *FILE_ORDER, source, *CHANGELOG_FIELDS
    )


def checked_performance_lines(files: Delivery) -> DataFrame:
    """Validate non-blank sheet lines with ``classify_lines``, using ``launch_revenue`` rules."""
    is_revenue = F.col("metric").eqNullSafe(REVENUE_METRIC)
    product = F.when(F.trim("product_code") != "", F.col("product_code"))
    market = F.col("market")
    required_fields = {
        "product_code": RequiredField(F.get("label_positions", 0), product, product),
        "market": RequiredField(
            F.get("label_positions", 1), market, market, applies=is_revenue
        ),
    }
    return classify_lines(
        _parse_raw_performance_lines(files),
        required_fields,
        [*map(F.col, LAUNCH_KEY)],
        is_skipped=~is_revenue,
    )


def checked_changelog_lines(files: Delivery) -> DataFrame:
    """Validate non-blank changelog lines with ``classify_lines``, using ``taxonomy_changes`` rules."""
    unified_id = F.col("unified_id")
    position = F.get("positions", CHANGELOG_FIELDS.index("unified_id"))
    required_fields = {"unified_id": RequiredField(position, unified_id, unified_id)}
    return classify_lines(
        _parse_raw_changelog_lines(files),
        required_fields,
        [F.col("file_id"), unified_id],
        is_skipped=F.lit(False),
    )


def build_game_registry(files: Delivery, primary_countries: DataFrame) -> DataFrame:
    """Return one row per product and market, with a cleaned name and the market's primary country.

    ``game_id`` is a hash of the product code and market, so it is stable across imports.
    """
    games = parse_performance_lines(files).select("product_code", "market").distinct()
    return games.join(primary_countries, "market", "left").select(
        F.xxhash64("product_code", "market").alias("game_id"),
        "product_code",
        "market",
        _extract_product_name(F.col("product_code")).alias("product_name"),
        F.coalesce("primary_country", F.lit("")).alias("primary_country"),
    )


def launch_revenue(files: Delivery) -> DataFrame:
    """Return the latest record per launch, with gross revenue in USD in ``m0`` to ``m36``.

    A missing total defaults to the sum of the monthly amounts.
    """
    lines = parse_performance_lines(files).filter(F.col("metric") == REVENUE_METRIC)
    total = "coalesce(amounts[0], aggregate(amounts, 0d, (sum, usd) -> sum + coalesce(usd, 0d)))"
    return (
        latest_per_key(lines.dropna(subset="market"), LAUNCH_KEY, *FILE_ORDER)
        .withColumn("amounts", F.transform("amounts", _parse_amount))
        .selectExpr(
            *LAUNCH_KEY,
            f"{total} AS grand_total",
            *(
                f"amounts[{index}] AS {name}"
                for index, name in enumerate(LAUNCH_MONTHS, start=1)
            ),
        )
    )


def taxonomy_changes(files: Delivery) -> DataFrame:
    """Deduplicate changelogs to the last line per file and app, labelled with the source file."""
    lines = parse_changelog_lines(files).dropna(subset="unified_id")
    return latest_per_key(lines, ["file_id", "unified_id"], "line_no").drop(
        "line_no", "copies"
    )


def _parse_raw_performance_lines(files: Delivery) -> DataFrame:
    header_names = F.split("header", "\t")
    amount_headers = ("Grand Total", *(month.upper() for month in LAUNCH_MONTHS))
    layout = {
        "label_positions": find_field_positions(
            header_names, ("Product", "Market", "Ob Date")
        ),
        "amount_positions": find_field_positions(header_names, amount_headers),
    }
    product, market, launch_date = (
        cell_at(F.get("label_positions", index)) for index in range(3)
    )
    return _parse_tsv_lines(files, "performance", layout).withColumns(
        {
            "product_code": product,
            "market": market,
            "ob_date": to_date(launch_date),
            "metric": cell_at(METRIC_POSITION),
        }
    )


def _parse_raw_changelog_lines(files: Delivery) -> DataFrame:
    fields = F.transform(F.split("header", "\t"), _resolve_changelog_field)
    layout = {"positions": find_field_positions(fields, CHANGELOG_FIELDS)}
    cells = {
        name: cell_at(F.get("positions", i)) for i, name in enumerate(CHANGELOG_FIELDS)
    }
    return _parse_tsv_lines(files, "changelog", layout).withColumns(cells)


def _parse_tsv_lines(
    files: Delivery, kind: str, layout: dict[str, Column]
) -> DataFrame:
    """Split lines into a ``cells`` array, dropping lines whose cells are all empty."""
    if isinstance(files, DeliveryFolder):
        lines = files.numbered_lines(kind, layout, utf16_lines)
    else:
        lines = split_file_lines(
            files.filter(F.col("kind") == kind), decode_utf16(), layout
        )
    return computed_once(
        lines.filter(F.col("line").rlike(r"[^\t]")), cells=F.split("line", "\t")
    )


def _resolve_changelog_field(header: Column) -> Column:
    return F.coalesce(
        *(
            F.when(header.contains(text), field)
            for text, field in CHANGELOG_HEADERS.items()
        )
    )


def _extract_product_name(product_code: Column) -> Column:
    """``K01 : Moon Harbor-TH`` is Moon Harbor. A code without such a prefix is its own name."""
    title = F.regexp_extract(product_code, r"(?s)\A[\p{L}\p{N}_]+ *:(.+)", 1)
    name = F.trim(
        F.regexp_replace(F.trim(title), rf"-(?:{'|'.join(REGION_SUFFIXES)})\z", "")
    )
    return F.when(title != "", name).otherwise(product_code)


def _parse_amount(cell: Column) -> Column:
    return to_number(F.trim(F.translate(cell, "$,", "")))
