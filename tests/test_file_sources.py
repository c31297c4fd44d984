"""Tests for parsing landed files. All test data, including malformed input, is synthetic."""

from datetime import date

import pytest

from storegauge.sources import company_exports
from tests.helpers import (
    make_landed_file,
    given,
    month,
    collect_sorted_rows,
    sample_rules,
    with_default_settings,
)

ESTIMATES_TEXT = """\
| app_id | country | os      | month      | downloads | revenue |
|--------|---------|---------|------------|-----------|---------|
| a1     | SG      | ios     | 2025-01-01 | 10        | 5.00    |
| a1     | SG      | ios     | 2025-01-15 | 12.7      | 19.99   |
| a2     | MY      | android | 2025-01    | many      |         |
| a3     | MY      | android | January    | 1         | 1       |
| a4     | VN      | ios     | 2025-01-01 | 1         | 1       | x | y |
| a5     | VN      | ios     | 2025-13-01 | 1         | 1       |
|        | VN      | ios     | 2025-01-01 | 1         | 1       |
| a6     | VN      | ios     | 2025-01-01 | -3.9      | 0.125   |
| a7     | VN      | ios     | 2025-01-01 | NaN       | 1.015
"""
SHEET_HEADER = "Product\tMarket\tOb Date\t\tGrand Total\tM0\tM1\tM2\tM3\r\n"


@pytest.fixture(scope="module")
def spark(spark):
    return with_default_settings(spark)


def files(spark, *rows):
    return given(spark, "landed_files", *rows)


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
def test_unpaired_surrogate_decodes_to_one_replacement_character(spark, encoding):
    text = "\N{BYTE ORDER MARK}Unified ID\r\na\ud83db\r\nØ\udc09🐉\r\nc\ud83d"
    malformed_file = {
        "kind": "changelog",
        "file_bytes": text.encode(encoding, "surrogatepass"),
    }
    changes_df = company_exports.taxonomy_changes(files(spark, malformed_file))
    assert collect_sorted_rows(changes_df, "unified_id") == [
        ("a\ufffdb",),
        ("c\ufffd",),
        ("Ø\ufffd🐉",),
    ]


def test_strips_code_prefix_and_region_suffix_from_product_names(spark):
    expected_names = {
        "K01 : Moon Harbor-TH": "Moon Harbor",
        "Đ7:Star: Reborn -Global ": "Star: Reborn",
        "K02 : Twice-VN-VN": "Twice-VN",
        "K03 : Lower-th": "Lower-th",
        "Moon-TH": "Moon-TH",
        "#4 : Odd-VN": "#4 : Odd-VN",
    }
    lines = (
        "".join(f"{code}\tStraits\r\n" for code in [*expected_names, "  "])
        + "Moon-TH\t\r\n"
    )
    files_df = files(spark, make_landed_file("performance", SHEET_HEADER + lines))
    games_df = company_exports.build_game_registry(
        files_df, sample_rules(spark).primary_countries
    )
    assert set(
        collect_sorted_rows(games_df, "product_code", "product_name", "primary_country")
    ) == {
        ("Moon-TH", "Moon-TH", ""),
        *((code, name, "SG") for code, name in expected_names.items()),
    }


def test_parses_currency_cells_and_derives_missing_total(spark):
    lines = (
        "K\tVietnam\tTBD\tGame Revenue (5)\t$9\t$9\r\n"
        "K\tVietnam\t\tGame Revenue (5)\tn/a\t $1,250 \t-\toops\t$0.50\r\n"
        "K\tVietnam\t\tPayers (3)\t7\t7\r\n"
        "K\t\t\tGame Revenue (5)\t7\t7\r\n"
        "K\tVietnam\t2025-01-01\tGame Revenue (5)\t$5\t-$2\r\n"
    )
    revenue_df = company_exports.launch_revenue(
        files(spark, make_landed_file("performance", SHEET_HEADER + lines))
    )
    assert collect_sorted_rows(
        revenue_df, "ob_date", "grand_total", "m0", "m1", "m2", "m3", "m36"
    ) == [
        (None, 1250.5, 1250.0, None, None, 0.5, None),
        (month(1), 5.0, -2.0, None, None, None, None),
    ]


def test_changelog_headers_are_matched_by_substring(spark):
    text = (
        "Note\t Unified ID \tSubgenre (To)\tSub-genre (From)\tgenre (From)\r\n"
        "x\tu1\tA\tB\tC\r\n"
        "x\t\tD"
    )
    big_endian_file = {
        "kind": "changelog",
        "file_bytes": f"\N{BYTE ORDER MARK}{text}".encode("utf-16-be"),
    }
    changes_df = company_exports.taxonomy_changes(
        files(spark, big_endian_file, make_landed_file("changelog", ""))
    )
    columns = (
        "unified_id",
        "subgenre_from",
        "subgenre_to",
        "genre_from",
        "changelog_source",
    )
    assert collect_sorted_rows(changes_df, *columns) == [
        ("u1", "B", "A", None, "delivery.txt")
    ]
