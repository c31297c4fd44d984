"""Command-line interface: ``python -m storegauge JOB --input DIR --store DIR``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from storegauge.plans import (
    accuracy_review,
    ad_hoc,
    analytics,
    auto_mapping,
    fetched,
    imports,
    inspection,
    maintenance,
    rebuild,
    refresh,
    registry,
    report_pack,
)
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.session import build_session
from storegauge.storage.exports import make_timestamped_path, write_csv
from storegauge.streaming import backfill, category_totals, chart_careers, ingest
from storegauge.streaming.landing import LandingZone

MAX_DISPLAY_ROWS = 50

# Job name -> (function that takes the workspace, options passed to it as keyword arguments).
JOBS: dict[str, tuple[Callable[..., Any], tuple[str, ...]]] = {
    "init": (maintenance.initialize_store, ()),
    "status": (maintenance.store_status, ()),
    "check-keys": (maintenance.store_key_violations, ()),
    "check-required": (maintenance.store_null_values, ()),
    "compact": (maintenance.compact_store, ()),
    "list-superseded": (maintenance.superseded_folders, ()),
    "validate": (
        inspection.validate_delivery,
        ("output_dir", "preview", "preview_lines"),
    ),
    "preview-dump": (inspection.preview_dump, ("file_name", "preview_lines")),
    "import-dumps": (imports.import_vendor_dumps, ()),
    "import-exports": (imports.import_company_exports, ()),
    "compact-estimates": (imports.compact_estimate_log, ()),
    "add-estimates": (imports.insert_missing_estimates, ()),
    "replace-latest-month": (imports.replace_latest_month, ()),
    "fill-gap": (fetched.fill_gap, ("today",)),
    "load-charts": (fetched.load_top_charts, ()),
    "load-public-charts": (fetched.load_public_charts, ()),
    "load-totals": (fetched.load_market_totals, ()),
    "load-metadata": (fetched.load_app_metadata, ()),
    "load-users": (fetched.load_active_users, ()),
    "load-retention": (fetched.load_retention, ()),
    "load-ratings": (fetched.load_app_ratings, ()),
    "load-ads": (fetched.load_ad_activity, ()),
    "match-names": (auto_mapping.match_names, ()),
    "auto-map": (auto_mapping.auto_map_games, ("output_dir",)),
    "mapping-template": (registry.export_mapping_template, ("output_dir",)),
    "apply-mapping": (registry.apply_mapping, ()),
    "clear-denied": (registry.clear_denied_mappings, ()),
    "apply-settings": (registry.apply_game_settings, ()),
    "assign-genres": (registry.assign_genres, ("dry_run",)),
    "cut-off-collapsed": (registry.cut_off_collapsed_games, ()),
    "core": (analytics.run_core_analytics, ("report_month",)),
    "calibrated": (analytics.run_calibrated_analytics, ("scorecard_month",)),
    "market": (analytics.run_market_analytics, ()),
    "opportunity": (analytics.run_opportunity_models, ()),
    "mean-forecast": (
        analytics.run_mean_forecast,
        ("months_ahead", "genre", "os", "forecast_month"),
    ),
    "report": (report_pack.write_stored_report, ("output_dir",)),
    "export": (ad_hoc.export_model, ("model", "report_month", "output_dir", "where")),
    "sql": (ad_hoc.run_sql, ("statement",)),
    "rebuild": (rebuild.full_rebuild, ("today", "report_month", "stages")),
    "refresh": (refresh.monthly_refresh, ("output_dir", "scorecard_month")),
    "review-accuracy": (
        accuracy_review.run_accuracy_review,
        ("output_dir", "product_name"),
    ),
    "follow-responses": (ingest.follow_responses, ("landing", "tables", "reset")),
    "follow-estimates": (category_totals.track_category_revenue, ("landing", "reset")),
    "follow-charts": (chart_careers.track_chart_careers, ("landing", "reset")),
    "backfill-requests": (fetched.export_backfill_requests, ("today", "output_dir")),
    "backfill": (backfill.run_backfill, ("landing", "reset", "run_id")),
    "core-after-backfill": (
        backfill.run_analytics_after_backfill,
        ("landing", "report_month", "run_id"),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    today = date.today()
    option_specs = {
        "today": {"type": date.fromisoformat, "default": today, "help": "YYYY-MM-DD"},
        "report_month": {
            "type": _month,
            "default": today.replace(day=1),
            "help": "YYYY-MM",
        },
        "scorecard_month": {
            "type": _month,
            "help": "store only this month's category scorecard",
        },
        "product_name": {"help": "drill down into this game alone"},
        "where": {"default": "true", "help": "a SQL condition on the rows"},
        "months_ahead": {"type": int, "default": 12},
        "genre": {"help": "label the forecast with this genre"},
        "os": {"help": "label the forecast with this store"},
        "forecast_month": {
            "type": _month,
            "help": "label the forecast with this launch month",
        },
        "file_name": {"required": True},
        "preview": {
            "help": "also write the first lines of the dump with this file name"
        },
        "preview_lines": {"type": int, "default": inspection.PREVIEW_LINES},
        "output_dir": {
            "required": True,
            "help": "where to create the time-stamped folder",
        },
        "landing": {
            "type": LandingZone,
            "required": True,
            "help": "folder of landing Parquet files",
        },
        "tables": {
            "nargs": "+",
            "choices": list(fetched.FEEDS),
            "default": list(fetched.FEEDS),
        },
        "stages": {"nargs": "+", "choices": rebuild.STAGES, "default": rebuild.STAGES},
        "model": {"required": True, "choices": Models.names()},
        "statement": {"required": True},
        "dry_run": {
            "action": "store_true",
            "help": "only return the result; change no table",
        },
        "reset": {"action": "store_true", "help": "forget the progress and start over"},
        "run_id": {
            "help": "the name of a backfill run, by which the models wait for it"
        },
    }
    parser = argparse.ArgumentParser(
        prog="storegauge", description="App-store market analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, (job, option_names) in JOBS.items():
        summary = job.__doc__.split(".")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        for option in option_names:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **option_specs[option]
            )
        if (
            "output_dir" not in option_names
            and get_type_hints(job)["return"] is DataFrame
        ):
            subparser.add_argument(
                "--output-dir", help="write the whole result here, as CSV"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storegauge").setLevel(logging.INFO)
    job, option_names = JOBS[args.job]
    workspace = Workspace(build_session(), args.input, args.store)
    result = job(
        workspace, **{option: getattr(args, option) for option in option_names}
    )
    if (
        isinstance(result, DataFrame)
        and "output_dir" not in option_names
        and args.output_dir
    ):
        output_path = make_timestamped_path(args.output_dir, args.job)
        write_csv(result, output_path)
        print(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
        if "output_dir" not in option_names:
            print(
                f"A preview of at most {MAX_DISPLAY_ROWS} rows. --output-dir writes the whole result."
            )
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, str):
        print(result)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
