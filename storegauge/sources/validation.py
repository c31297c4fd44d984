"""Dry-run validation: report how the loaders would handle each delivered line."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.functions.frames import union_by_name
from storegauge.functions.sampling import bottom_k_sample
from storegauge.sources import company_exports, vendor_dumps
from storegauge.sources.folders import Delivery, list_files

_VALIDATORS_BY_KIND = {
    **{
        kind: partial(vendor_dumps.checked_lines, kind=kind)
        for kind in vendor_dumps.FIELDS
    },
    "performance": company_exports.checked_performance_lines,
    "changelog": company_exports.checked_changelog_lines,
}
_FILE_COLUMNS = ["file_id", "kind"]
_NOT_LOADED_STATUSES = ("malformed", "incomplete", "skipped")


def checked_lines(delivery: Delivery) -> DataFrame:
    """Validate every non-blank data line in all dumps and exports; see ``lines.classify_lines``."""
    spark = list_files(delivery).sparkSession
    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(validator, delivery)
                for validator in _VALIDATORS_BY_KIND.values()
            ),
        )
    )


def find_missing_required_values(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and missing or invalid required column, with the ``problem``."""
    return lines_df.select("file_id", "line_no", "kind", F.inline("missing")).select(
        "file_id", "line_no", "column_name", "kind", "problem"
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed and incomplete lines with a ``reason``, so the sender can correct them."""
    missing_summary_sql = "array_join(transform(missing, m -> concat(m.column_name, ': ', m.problem)), '; ')"
    reason_sql = f"if(fate = 'malformed', 'more cells than the header', {missing_summary_sql}) AS reason"
    rejected_df = lines_df.filter("fate IN ('malformed', 'incomplete')")
    return rejected_df.selectExpr(
        *_FILE_COLUMNS, "file_name", "line_no", reason_sql, "line"
    )


def sample_lines(lines_df: DataFrame, count: int = 5) -> DataFrame:
    """Return a deterministic sample of up to ``count`` lines from across each file."""
    selected_df = lines_df.select(*_FILE_COLUMNS, "file_name", "line_no", "line")
    return bottom_k_sample(selected_df, _FILE_COLUMNS, ["line_no", "line"], count)


def file_report(delivery: Delivery, lines_df: DataFrame) -> DataFrame:
    """Return line counts by validation outcome and an overall ``status`` for each dump and export.

    Among usable lines that share a key, one from the latest file is loadable; the rest are superseded.
    This takes a single aggregation, so a skewed key covering a third of the lines adds no cost.
    """
    count_exprs = (
        f"count_if(fate = '{line_status}') AS {line_status}_lines"
        for line_status in (*_NOT_LOADED_STATUSES, "usable")
    )
    status_counts_df = lines_df.groupBy(*_FILE_COLUMNS).agg(
        F.count("*").alias("line_count"), *map(F.expr, count_exprs)
    )
    loadable_counts_df = (
        lines_df.filter("fate = 'usable'")
        .groupBy("kind", "key")
        .agg(F.max("file_id").alias("file_id"))
        .groupBy(*_FILE_COLUMNS)
        .agg(F.count("*").alias("loadable_lines"))
    )
    file_status_sql = """CASE
        WHEN line_count = 0 THEN 'empty'
        WHEN malformed_lines + incomplete_lines > 0 THEN 'has_rejects'
        ELSE 'clean' END AS status"""
    return (
        list_files(delivery)
        .filter(F.col("kind").isin(*_VALIDATORS_BY_KIND))
        .join(status_counts_df, _FILE_COLUMNS, "left")
        .join(loadable_counts_df, _FILE_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *_FILE_COLUMNS,
            "file_name",
            "line_count",
            *(f"{line_status}_lines" for line_status in _NOT_LOADED_STATUSES),
            "usable_lines - loadable_lines AS superseded_lines",
            "loadable_lines",
            file_status_sql,
        )
    )
