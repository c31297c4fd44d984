"""Measure how much each type of correction moves the benchmark toward its accuracy targets."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.functions.frames import union_by_name
from storegauge.operators import accuracy, actuals, curation, diagnostics, iap_rates
from storegauge.operators.rules import MarketRules
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.sources.mapping_files import product_mappings
from storegauge.storage.exports import make_timestamped_path, write_csv
from storegauge.storage.scratch import materialize

log = logging.getLogger(__name__)


def run_accuracy_review(
    workspace: Workspace, output_dir: str, product_name: str | None = None
) -> DataFrame:
    """Correct mappings, denials, settings, genres, cutoffs and rates in order, measuring each step.

    The results are a proposal, written to ``reviewed_games``, ``reviewed_rules`` and
    ``reviewed_accuracy``. The input tables are not modified, so the job is idempotent. The rate
    changes, the remaining high-variance games and a drill-down of all games (or only
    ``product_name``) are exported to a new folder. Returns the accuracy summary after each stage.
    """
    rules = workspace.rules
    launch_revenue = workspace.read("launch_revenue")
    games_by_stage = _build_curation_stages(workspace)
    # Every app mapped in any stage comes from the baseline or the mapping files.
    mapped_apps = union_by_name(
        games_by_stage[stage].select("unified_app_id")
        for stage in ("baseline", "mappings")
    )
    models = (
        Models(workspace).use(company_games=mapped_apps).keep("own_market_estimates")
    )
    estimates = models.own_market_estimates

    def build_benchmark(
        games: DataFrame, market_rules: MarketRules = rules
    ) -> DataFrame:
        revenue = actuals.calendar_revenue(launch_revenue, games, market_rules)
        return accuracy.benchmark_accuracy(revenue, estimates)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        workspace.table(name).replace(df)
        return workspace.table(name).read()

    benchmarks = {stage: build_benchmark(df) for stage, df in games_by_stage.items()}
    cutoffs = diagnostics.revenue_collapse_cutoffs(
        benchmarks["genres"], games_by_stage["genres"]
    )
    final_games = write_and_reload(
        "reviewed_games", curation.apply_cutoffs(games_by_stage["genres"], cutoffs)
    )
    benchmarks["cutoffs"] = build_benchmark(final_games)

    revenue = actuals.calendar_revenue(launch_revenue, final_games, rules)
    sensitivity = iap_rates.iap_sensitivity(
        accuracy.rate_observations(revenue, estimates)
    )
    rate_changes = materialize(iap_rates.rate_changes(sensitivity), "rate-changes")
    final_rules = MarketRules(
        write_and_reload("reviewed_rules", rules.with_rates(rate_changes))
    )
    final_benchmark = benchmarks["rates"] = write_and_reload(
        "reviewed_accuracy", build_benchmark(final_games, final_rules)
    )

    drilldown_input = (
        final_benchmark
        if product_name is None
        else final_benchmark.filter(F.col("product_name") == product_name)
    )
    exports = {
        "rate_changes": rate_changes,
        "high_variance_games": diagnostics.high_variance_games(final_benchmark),
        "game_drilldown": diagnostics.game_drilldown(
            drilldown_input, models.source("app_listings")
        ),
    }
    folder = make_timestamped_path(output_dir, "accuracy_review")
    write_tasks = (
        partial(write_csv, df, f"{folder}/{name}") for name, df in exports.items()
    )
    materialize_stages = partial(
        materialize, accuracy.union_benchmark_stages(benchmarks), "stages"
    )
    stages, *_ = run_concurrently(workspace.spark, materialize_stages, *write_tasks)
    log.info(
        "Changed %d rates. They and the remaining outliers are in %s",
        rate_changes.count(),
        folder,
    )
    return accuracy.summarize_target_progress(stages, list(benchmarks))


def _build_curation_stages(workspace: Workspace) -> dict[str, DataFrame]:
    """Return the games at baseline and after each curation step that needs no benchmark."""
    edits = workspace.input("game_edits")
    mappings = product_mappings(workspace.input("landed_files"))
    transforms = {
        "mappings": partial(curation.apply_mapping, mappings=mappings),
        "denials": partial(curation.clear_denied_mappings, edits=edits),
        "settings": partial(curation.apply_game_settings, edits=edits),
        "genres": partial(curation.assign_genres, rules=workspace.rules),
    }
    games = workspace.read("company_games")
    games_by_stage = {"baseline": games}
    for stage, transform in transforms.items():
        games_by_stage[stage] = games = materialize(
            transform(games).select(*games.columns), stage
        )
    return games_by_stage
