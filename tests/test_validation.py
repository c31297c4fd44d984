"""Tests for delivery and table validation. The invalid files and responses are synthetic."""

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storegauge.functions.json_fields import MAX_NESTING_DEPTH, MAX_FIELD_NAME_LENGTH
from storegauge.functions.sampling import bottom_k_sample
from storegauge.plans import inspection
from storegauge.plans.workspace import Workspace
from storegauge.sources import responses
from tests.helpers import (
    make_landed_file,
    given,
    make_response,
    collect_sorted_rows,
    create_workspace,
)

ESTIMATES_TEXT = """| app_id | country | os  | month   |
| ------ | ------- | --- | ------- |
| a      | VN      | ios | 2025-01 |

| a      | VN      | ios | 2025-01-31 |
| b      |         | ios | 2025-13 |
| c      | VN      | ios | 2025-01 | one too many |
| d      | VN      | ios | 2025-01 |
"""
SHEET_LINES = [
    "Product\tMarket\tOb Date\t\tM0",
    "P1\tVietnam\tsoon\tGame Revenue (5)\t1",
    "P1\tVietnam\t\tGame Revenue (5)\t2",
    "P1\t\t\tInstalls\t3",
    "P2\t\t\tGame Revenue (5)\t4",
    "\t\t\t\t",
    "  \tVietnam\t\tInstalls\t5",
]
DELIVERED_FILES = [
    make_landed_file("estimates", ESTIMATES_TEXT, file_name="1.txt"),
    make_landed_file(
        "estimates", "month|os|country|app_id\n2025-01|ios|VN|d", file_name="2.txt"
    ),
    make_landed_file("variants", "app_id|country\na|VN", file_name="3.txt"),
    make_landed_file("catalog", "unified_app_id|name\n", file_name="4.txt"),
    make_landed_file("performance", "\r\n".join(SHEET_LINES), file_name="5.txt"),
    make_landed_file("changelog", "Unified ID\r\nu1\r\nu1", file_name="6.txt"),
    make_landed_file(
        "changelog", "App Unified ID\tNote\r\nu1\r\n\tlost", file_name="7.txt"
    ),
    make_landed_file("mapping", "product_code\nP1", file_name="8.txt"),
]


def read_sheet(output_dir, name: str) -> list[dict]:
    files = sorted(output_dir.glob(f"delivery_check_*/{name}/*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.mark.parametrize("held_in", ["table", "folder"])
def test_validation_report_accounts_for_every_line(spark, tmp_path, held_in):
    if held_in == "table":
        workspace = create_workspace(spark, tmp_path, landed_files=DELIVERED_FILES)
    else:
        workspace = Workspace(spark, tmp_path, tmp_path / "store")
        for file in DELIVERED_FILES:
            path = tmp_path / "landed_files" / file["kind"] / file["file_name"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])
    reports_dir = tmp_path / "reports"
    report_df = inspection.validate_delivery(
        workspace, reports_dir, preview="1.txt", preview_lines=3
    )

    assert collect_sorted_rows(report_df.drop("file_id", "kind")) == [
        ("1.txt", 6, 1, 1, 1, 2, 1, "has_rejects"),
        ("2.txt", 1, 0, 0, 0, 0, 1, "clean"),
        ("3.txt", 1, 0, 1, 0, 0, 0, "has_rejects"),
        ("4.txt", 0, 0, 0, 0, 0, 0, "empty"),
        ("5.txt", 5, 0, 2, 1, 1, 1, "has_rejects"),
        ("6.txt", 2, 0, 0, 0, 1, 1, "clean"),
        ("7.txt", 2, 0, 1, 0, 0, 1, "has_rejects"),
    ]
    rejected_rows = {
        (row["file_name"], row["line_no"]): row
        for row in read_sheet(reports_dir, "quarantine")
    }
    assert {line_key: row["reason"] for line_key, row in rejected_rows.items()} == {
        ("1.txt", "6"): "country: blank; month: invalid",
        ("1.txt", "7"): "more cells than the header",
        ("3.txt", "2"): "os: no_column",
        ("5.txt", "5"): "market: blank",
        ("5.txt", "7"): "product_code: blank",
        ("7.txt", "3"): "unified_id: blank",
    }
    assert rejected_rows["5.txt", "7"]["line"] == SHEET_LINES[6]
    sample_counts = Counter(
        row["file_name"] for row in read_sheet(reports_dir, "samples")
    )
    assert sample_counts == {
        "1.txt": 5,
        "2.txt": 1,
        "3.txt": 1,
        "5.txt": 5,
        "6.txt": 2,
        "7.txt": 2,
    }
    preview_rows = [
        (row["line_no"], row["line_status"])
        for row in read_sheet(reports_dir, "preview")
    ]
    assert preview_rows == [("2", "rule"), ("3", "data")]
    assert len(read_sheet(reports_dir, "files")) == 7
    assert not (tmp_path / "store").exists()


def test_bottom_k_sample_is_uniform_mergeable_and_independent_of_partitioning(spark):
    lines_df = spark.range(20_000).selectExpr(
        "least(id % 100, 66) AS file", "id AS line"
    )

    def sample(df):
        return bottom_k_sample(df, ["file"], ["line"], 5)

    baseline_sample = collect_sorted_rows(sample(lines_df))
    assert Counter(file for file, *_ in baseline_sample) == dict.fromkeys(range(67), 5)
    assert sum(line < 10_000 for _, line, _ in baseline_sample) == pytest.approx(
        len(baseline_sample) / 2, rel=0.2
    )
    assert (
        collect_sorted_rows(
            sample(lines_df.repartition(5).sortWithinPartitions(F.desc("line")))
        )
        == baseline_sample
    )
    partial_samples_df = sample(lines_df.filter("line < 7000")).union(
        sample(lines_df.filter("line >= 7000"))
    )
    assert collect_sorted_rows(sample(partial_samples_df)) == baseline_sample
    assert (
        "5, Partial" in sample(lines_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_bodies_exceeding_parser_limits_are_rejected_as_over_limit(spark):
    def make_nested_json(depth):
        return '[{"app_id": "a", "x": ' + "[" * (depth - 2) + "]" * (depth - 2) + "}]"

    bodies = [
        make_nested_json(MAX_NESTING_DEPTH),
        make_nested_json(MAX_NESTING_DEPTH + 1),
        [{"app_id": "a", "n" * MAX_FIELD_NAME_LENGTH: 1}],
        [{"app_id": "a", "n" * (MAX_FIELD_NAME_LENGTH + 1): 1}],
        '[{"app_id": "' + "[" * 2 * MAX_FIELD_NAME_LENGTH + '", "cut off',
    ]
    responses_df = given(
        spark, "api_responses", *(make_response("sales", body) for body in bodies)
    )
    assert collect_sorted_rows(
        responses.records(responses_df), "response_id", "app_id"
    ) == [(1, "a"), (3, "a")]
    assert collect_sorted_rows(
        responses.get_rejected_responses(responses_df), "response_id", "problem"
    ) == [
        (2, "over_limit"),
        (4, "over_limit"),
        (5, "malformed"),
    ]
