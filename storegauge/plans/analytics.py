"""The model runs. Each stores a set of tables and returns their sizes and control totals.

Every table is replaced in one step, so a stopped run can simply be started again.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.operators import forecasts, quality
from storegauge.plans import registry
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace

log = logging.getLogger(__name__)

# The tables of each run, and the column whose sum tells one run's result from another's.
CORE_TABLES = {
    "benchmark_accuracy": "actual_usd",
    "rpd_model": "revenue_usd",
    "rpd_benchmark": "best_estimate_usd",
    "cohort_retention": "retention_pct",
    "ltv_from_active_users": "ltv_usd",
    "genre_scorecard_month": "genre_tam_usd",
}
CALIBRATION_TABLES = {
    "mapping_name_mismatches": "chart_rank",
    "iap_sensitivity": "implied_iap_pct",
    "benchmark_accuracy": "actual_usd",
    "high_variance_games": "months",
    "rpd_model": "revenue_usd",
    "rpd_benchmark": "best_estimate_usd",
    "download_triangulation": "best_estimate_usd",
    "calibration_weighted": "calibration_factor",
    "composite_benchmark": "composite_mid_usd",
}
MARKET_TABLES = {
    "market_share": "share_pct",
    "portfolio_summary": "iap_usd",
    "genre_concentration": "hhi_top10",
}
OPPORTUNITY_TABLES = {
    "ltv_from_rpd": "ltv_usd",
    "genre_scorecard": "genre_tam_usd",
    "forecast_calibrated": "revenue_mid_usd",
    "game_scorecard": "forecast_mid_usd",
}

# What is written on the way to the composite, and to the scorecards: results that several models
# read, and small ones whose measured size spares a large table its shuffle.
COMPOSITE_STEPS = (
    "own_estimates",
    "benchmark_accuracy",
    "own_grossing_rank",
    "rpd_model",
    "subgenre_rpd",
    "calibration_weighted",
    "rank_implied_revenue",
)
SCORECARD_STEPS = (
    *COMPOSITE_STEPS,
    "monthly_estimates",
    "app_category",
    "calendar_revenue",
    "cohort_retention",
    "category_standings",
    "genre_concentration",
    "market_share",
    "ltv_from_rpd",
    "forecast_calibrated",
)


def run_core_analytics(workspace: Workspace, report_month: date) -> DataFrame:
    """Clear false mappings, then store accuracy, RPD, retention, value and a month's scorecard."""
    registry.clear_denied_mappings(workspace)
    shared = ("monthly_estimates", "own_estimates")
    models = (
        Models(workspace, report_month).store(*CORE_TABLES, keep=shared).discard_kept()
    )
    return _compute_control_totals(models, CORE_TABLES)


def run_calibrated_analytics(
    workspace: Workspace, scorecard_month: date | None = None
) -> DataFrame:
    """Curate genres and cutoffs, then store the calibration, market and opportunity tables.

    Cutoffs are found from a first benchmark; the stored one is built with them in place. With
    ``scorecard_month`` the category scorecard is stored for that month, and its other months stay.
    """
    registry.assign_genres(workspace)
    unaffected = (
        "monthly_estimates",
        "own_estimates",
        "app_category",
        "cohort_retention",
    )
    first = Models(workspace).keep(*unaffected, "revenue_collapse_cutoffs")
    registry.cut_off_collapsed_games(workspace, first)

    tables = CALIBRATION_TABLES | MARKET_TABLES | OPPORTUNITY_TABLES
    models = Models(workspace).use(**{name: first[name] for name in unaffected})
    if scorecard_month is None:
        models.store(*tables, keep=SCORECARD_STEPS)
    else:
        scorecard = "genre_scorecard"
        models.store(*tables.keys() - {scorecard}, keep=(*SCORECARD_STEPS, scorecard))
        one_month = models[scorecard].filter(F.col("month") == scorecard_month)
        workspace.table(scorecard).replace_slices(one_month, ["month"])
        models.use_stored(scorecard)
    first.discard_kept()
    models.discard_kept()
    _log_opportunities(models)
    return _compute_control_totals(models, tables)


def run_market_analytics(workspace: Workspace) -> DataFrame:
    """Store market share, the portfolio summary and concentration. Returns totals by month."""
    shared = (
        "monthly_estimates",
        "app_category",
        "calendar_revenue",
        "category_standings",
    )
    models = Models(workspace).store(*MARKET_TABLES, keep=shared).discard_kept()
    return quality.monthly_totals(
        {name: models[name] for name in MARKET_TABLES}, MARKET_TABLES
    )


def run_opportunity_models(workspace: Workspace) -> DataFrame:
    """Store lifetime value, both scorecards and the launch forecast."""
    models = (
        Models(workspace)
        .store(*OPPORTUNITY_TABLES, keep=SCORECARD_STEPS)
        .discard_kept()
    )
    _log_opportunities(models)
    return _compute_control_totals(models, OPPORTUNITY_TABLES)


def run_mean_forecast(
    workspace: Workspace,
    months_ahead: int = 12,
    genre: str | None = None,
    os: str | None = None,
    forecast_month: date | None = None,
) -> DataFrame:
    """Store the mean launch curves, labelled with the launch that they are drawn for.

    The labels change no figure. Forecasts under other labels stay, and so do those of countries
    that now have none.
    """
    labels = {
        "genre": F.lit(genre),
        "os": F.lit(os),
        "forecast_month": F.lit(forecast_month),
    }
    curves = forecasts.forecast_mean_curve(
        workspace.read("launch_revenue"),
        workspace.read("company_games"),
        workspace.rules,
        months_ahead,
    )
    table = workspace.table("forecast_mean_curve")
    table.replace_slices(curves.withColumns(labels), ["country", *labels])
    return table.read()


def _compute_control_totals(models: Models, controls: Mapping[str, str]) -> DataFrame:
    return quality.table_totals({name: models[name] for name in controls}, controls)


def _log_opportunities(models: Models) -> None:
    grades = dict.fromkeys(["genre_scorecard", "game_scorecard"], "opportunity")
    tally = quality.grade_distribution({name: models[name] for name in grades}, grades)
    for row in sorted(tally.collect(), key=str):
        log.info("%s: %d rows are %s", row.model_name, row.row_count, row.grade)
