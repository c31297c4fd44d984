"""Export the management report as eight sorted, rounded and labelled CSV sheets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.operators import quality, reports
from storegauge.operators.rules import HOME_COUNTRIES
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.storage.exports import read_csv, make_timestamped_path, write_csv

log = logging.getLogger(__name__)

# Models that the report depends on.
REPORTED_MODELS = (
    "game_scorecard",
    "market_share",
    "genre_scorecard",
    "genre_concentration",
    "forecast_calibrated",
    "portfolio_summary",
    "ltv_from_rpd",
)


@dataclass(frozen=True)
class ColumnFormat:
    """Display format for a column: header, decimal places and optional conversion to percent."""

    header: str
    decimals: int | None = None
    as_percent: bool = False

    def sql(self, column: str) -> str:
        value_expr = f"{column} * 100" if self.as_percent else column
        if self.decimals is None:
            return value_expr
        # Casting to decimal rounds half up and avoids scientific notation in the output.
        return f"try_cast({value_expr} AS decimal(38, {self.decimals}))"


COLUMN_FORMATS = {
    "product_name": ColumnFormat("Game"),
    "market": ColumnFormat("Market"),
    "genre": ColumnFormat("Genre"),
    "category": ColumnFormat("Category"),
    "country": ColumnFormat("Country"),
    "month": ColumnFormat("Month"),
    "period": ColumnFormat("Months since launch"),
    "months_since_launch": ColumnFormat("Months since launch"),
    "opportunity": ColumnFormat("Opportunity"),
    "high_months": ColumnFormat("High-opportunity months"),
    "avg_gross_usd": ColumnFormat("Mean monthly gross (USD)", 0),
    "avg_share_pct": ColumnFormat("Mean category share (%)", 2),
    "avg_hhi": ColumnFormat("Mean HHI", 4),
    "avg_growth_pct": ColumnFormat("Mean category growth (%)", 1),
    "top_concentration": ColumnFormat("Highest concentration"),
    "gross_usd": ColumnFormat("Gross revenue (USD)", 0),
    "iap_usd": ColumnFormat("Store revenue (USD)", 0),
    "revenue_trend_3m": ColumnFormat("Revenue growth (%)", 1, as_percent=True),
    "share_pct": ColumnFormat("Category share (%)", 2),
    "store_share_pct": ColumnFormat("Store share (%)", 4),
    "trend_3m_pp": ColumnFormat("Share trend (points)", 2),
    "portfolio_rank": ColumnFormat("Rank in portfolio"),
    "category_usd": ColumnFormat("Category revenue (USD)", 0),
    "genre_tam_usd": ColumnFormat("Category revenue (USD)", 0),
    "tam_usd": ColumnFormat("Revenue of all apps (USD)", 0),
    "revenue_share": ColumnFormat("Share of all apps (%)", 2, as_percent=True),
    "tam_growth_3m": ColumnFormat("Category growth (%)", 1, as_percent=True),
    "hhi_top10": ColumnFormat("HHI of top ten", 4),
    "concentration_tier": ColumnFormat("Concentration"),
    "app_count": ColumnFormat("Earning apps"),
    "top1_app_name": ColumnFormat("Leader"),
    "top1_share_pct": ColumnFormat("Leader's share (%)", 1),
    "top5_share_pct": ColumnFormat("Top five share (%)", 1),
    "top10_share_pct": ColumnFormat("Top ten share (%)", 1),
    "ltv_30": ColumnFormat("30-day value (USD)", 4),
    "ltv_90": ColumnFormat("90-day value (USD)", 4),
    "d1_retention": ColumnFormat("Early retention (%)", 1),
    "d30_retention": ColumnFormat("30-day retention (%)", 1),
    "forecast_mid_usd": ColumnFormat("Forecast (USD)", 0),
    "revenue_mid_usd": ColumnFormat("Forecast (USD)", 0),
    "revenue_low_usd": ColumnFormat("Low forecast (USD)", 0),
    "revenue_high_usd": ColumnFormat("High forecast (USD)", 0),
    "calibration_factor": ColumnFormat("Calibration", 4),
    "game_count": ColumnFormat("Games"),
    "portfolio_share_pct": ColumnFormat("Joint category share (%)", 2),
    "top_game_name": ColumnFormat("Top game"),
    "top_game_share_pct": ColumnFormat("Top game's share (%)", 2),
    "games": ColumnFormat("Games"),
    "mapped_games": ColumnFormat("Mapped games"),
    "mapped_pct": ColumnFormat("Mapped (%)", 1),
    "share_rows": ColumnFormat("Game months"),
    "rows_with_share": ColumnFormat("With a share"),
    "rows_without_denominator": ColumnFormat("Without category revenue"),
    "nulled_shares": ColumnFormat("Share withheld"),
    "latest_revenue_date": ColumnFormat("Latest estimate with revenue"),
    "concentration_rows": ColumnFormat("Concentration rows"),
    "game_scorecard_rows": ColumnFormat("Game scorecard rows"),
    "forecast_rows": ColumnFormat("Forecast rows"),
    "ltv_rows": ColumnFormat("Lifetime value rows"),
}


@dataclass(frozen=True)
class SheetSpec:
    """A report sheet. ``columns`` and ``order`` list model columns; ``-name`` sorts descending."""

    model: str
    columns: str
    order: str
    control: str
    recent_months: int | None = None
    home_only: bool = False

    def rows(
        self, models: Models, countries: Sequence[str] = HOME_COUNTRIES
    ) -> DataFrame:
        """Return the sheet's unrounded rows. The latest month is computed across all countries."""
        df = models[self.model]
        if self.recent_months is not None:
            df = reports.recent_months(df, self.recent_months)
        return df.filter(F.col("country").isin(*countries)) if self.home_only else df

    def shown(self, df: DataFrame) -> DataFrame:
        """Sort and format the rows for display, keeping the model's column names."""
        sort_exprs = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.order.split()
        ]
        select_exprs = (
            f"{COLUMN_FORMATS[name].sql(name)} AS {name}"
            for name in self.columns.split()
        )
        return df.orderBy(*sort_exprs).selectExpr(*select_exprs)


SHEETS = {
    "executive": SheetSpec(
        "executive_summary",
        """product_name market genre high_months avg_gross_usd avg_share_pct avg_hhi
        top_concentration avg_growth_pct""",
        order="-avg_gross_usd product_name market genre",
        control="high_months",
    ),
    "games": SheetSpec(
        "game_scorecard",
        """product_name genre market month gross_usd iap_usd share_pct portfolio_rank category_usd
        tam_growth_3m hhi_top10 concentration_tier trend_3m_pp revenue_trend_3m
        months_since_launch forecast_mid_usd opportunity""",
        order="-month -gross_usd product_code market",
        control="portfolio_rank",
        recent_months=6,
    ),
    "market_share": SheetSpec(
        "market_share",
        """product_name genre market month gross_usd iap_usd share_pct store_share_pct
        portfolio_rank trend_3m_pp""",
        order="-month -gross_usd product_code market",
        control="portfolio_rank",
    ),
    "genres": SheetSpec(
        "genre_scorecard",
        """category country month tam_usd genre_tam_usd revenue_share tam_growth_3m hhi_top10
        concentration_tier ltv_30 ltv_90 d1_retention d30_retention opportunity""",
        order="country category -month",
        control="genre_tam_usd",
        recent_months=12,
        home_only=True,
    ),
    "concentration": SheetSpec(
        "genre_concentration",
        """category country month genre_tam_usd app_count top1_share_pct top5_share_pct
        top10_share_pct hhi_top10 concentration_tier top1_app_name""",
        order="country category -month",
        control="app_count",
        recent_months=6,
        home_only=True,
    ),
    "forecast": SheetSpec(
        "forecast_calibrated",
        "genre market period revenue_mid_usd revenue_low_usd revenue_high_usd calibration_factor",
        order="genre market period",
        control="revenue_mid_usd",
    ),
    "portfolio": SheetSpec(
        "portfolio_summary",
        """genre market month game_count gross_usd iap_usd category_usd portfolio_share_pct
        top_game_name top_game_share_pct trend_3m_pp""",
        order="genre market -month",
        control="game_count",
    ),
    "data_quality": SheetSpec(
        "data_quality",
        """games mapped_games mapped_pct share_rows rows_with_share rows_without_denominator
        nulled_shares latest_revenue_date concentration_rows game_scorecard_rows forecast_rows
        ltv_rows""",
        order="games",
        control="games",
    ),
}


def write_stored_report(workspace: Workspace, output_dir: str) -> DataFrame:
    """Write the report from model tables stored by previous runs."""
    return write_report_pack(Models(workspace).use_stored(*REPORTED_MODELS), output_dir)


def write_report_pack(
    models: Models, output_dir: str, countries: Sequence[str] = HOME_COUNTRIES
) -> DataFrame:
    """Write all sheets to a new timestamped directory under ``output_dir``.

    Returns each sheet's row count, read back from its files, and its unrounded control total.
    """
    spark = models.workspace.spark
    report_dir = make_timestamped_path(output_dir, "market_report")
    sheet_dfs = {name: sheet.rows(models, countries) for name, sheet in SHEETS.items()}

    def write_sheet(sheet_number: int, name: str) -> DataFrame:
        formatted_df = SHEETS[name].shown(sheet_dfs[name])
        labelled_df = formatted_df.toDF(
            *(COLUMN_FORMATS[column].header for column in formatted_df.columns)
        )
        write_csv(labelled_df, f"{report_dir}/{sheet_number}_{name}")
        return read_csv(
            spark, f"{report_dir}/{sheet_number}_{name}", labelled_df.schema
        )

    written_dfs = run_concurrently(
        spark, *(partial(write_sheet, *args) for args in enumerate(SHEETS, start=1))
    )
    log.info("Wrote the report to %s", report_dir)
    counts_df = quality.table_totals(dict(zip(SHEETS, written_dfs))).drop(
        "control_total"
    )
    totals_df = quality.table_totals(
        sheet_dfs, {name: sheet.control for name, sheet in SHEETS.items()}
    )
    return counts_df.join(totals_df.drop("row_count"), "table_name").select(
        F.col("table_name").alias("sheet_name"),
        F.array_position(F.lit(list(SHEETS)), F.col("table_name"))
        .cast("int")
        .alias("sheet_no"),
        "row_count",
        "control_total",
    )
