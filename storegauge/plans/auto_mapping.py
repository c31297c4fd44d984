"""Map games to the vendor's apps by name, where the match is safe without analyst review."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.functions.frames import union_by_name
from storegauge.operators import name_matching
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.mapping import get_unmapped_games
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.storage.exports import make_timestamped_path, write_csv
from storegauge.storage.scratch import discard, materialize

log = logging.getLogger(__name__)

_TIERS = ("Accurate", "Acceptable", "Unreliable", "Unknown")


def match_names(workspace: Workspace) -> DataFrame:
    """Rank the vendor's apps for every product name, and log recall against known mappings."""
    models = Models(workspace)
    recall = name_matching.compute_match_recall(
        models.source("company_games"), models.name_matches
    )
    log.info(
        "Of %d mapped products, %.1f%% have their app ranked first and %.1f%% among their matches",
        *recall.fillna(0).first(),
    )
    return models.name_matches


def auto_map_games(workspace: Workspace, output_dir: str) -> DataFrame:
    """Map each unmapped game to its best name match, if it passes the name and revenue checks.

    Writes the registry and the benchmark with the new mappings; existing mappings never change. The
    games that need analyst review (``review``) and the before/after counts of mapped games and
    accuracy tiers (``summary``) are exported as CSV to a new folder. Returns the outcome for every
    previously unmapped game.

    The estimates are read only once: a game's benchmark depends only on its own mapping, so both
    the old and new benchmarks can be filtered from a trial run with every candidate applied. The
    registry is written last, so an interrupted run restarts from the same games.
    """
    games = workspace.read("company_games")
    unmapped = get_unmapped_games(games)
    matches = name_matching.name_matches(
        unmapped, workspace.read("app_listings"), count=2
    )
    proposals = materialize(
        name_matching.with_candidates(unmapped, matches), "proposals"
    )
    models = Models(workspace).use(
        company_games=_apply_proposed_mappings(games, proposals)
    )
    trial_benchmark = models.keep("benchmark_accuracy").benchmark_accuracy
    decisions = name_matching.mapping_decisions(
        proposals, trial_benchmark, workspace.input("game_edits")
    )
    decisions = materialize(decisions, "mapping-decisions")

    new_games = _apply_proposed_mappings(games, decisions.filter("outcome = 'mapped'"))
    old_benchmark = trial_benchmark.join(decisions, GAME_KEY, "left_anti")
    new_benchmark = trial_benchmark.join(
        decisions.filter("outcome != 'mapped'"), GAME_KEY, "left_anti"
    )
    stages = [
        _summarize_stage("before", games, old_benchmark),
        _summarize_stage("after", new_games, new_benchmark),
    ]
    summary = materialize(union_by_name(stages), "mapping-summary")
    needs_review = decisions.filter(
        F.col("outcome").isin(*name_matching.REVIEW_STATUSES)
    )
    folder = make_timestamped_path(output_dir, "auto_mapping")
    run_concurrently(
        workspace.spark,
        partial(
            write_csv, needs_review.orderBy("outcome", *GAME_KEY), f"{folder}/review"
        ),
        partial(write_csv, summary.orderBy(F.desc("stage")), f"{folder}/summary"),
        partial(workspace.table("benchmark_accuracy").replace, new_benchmark),
    )
    workspace.table("company_games").replace(new_games)
    for stage in sorted(summary.collect(), reverse=True):
        log.info("Automatic mapping: %s", stage.asDict())
    models.discard_kept()
    discard(matches, proposals, summary)
    return decisions


def _apply_proposed_mappings(games: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the registry with ``unified_app_id`` set to the proposed candidate, if any."""
    return (
        games.join(proposals.select("game_id", "candidate_id"), "game_id", "left")
        .withColumn("unified_app_id", F.coalesce("candidate_id", "unified_app_id"))
        .drop("candidate_id")
    )


def _summarize_stage(stage: str, games: DataFrame, benchmark: DataFrame) -> DataFrame:
    combined = games.select("game_id", "unified_app_id").unionByName(
        benchmark.select("accuracy_tier"), allowMissingColumns=True
    )
    return combined.selectExpr(
        f"'{stage}' AS stage",
        "count(game_id) AS games",
        "count_if(unified_app_id != '') AS mapped_games",
        *(
            f"count_if(accuracy_tier = '{tier}') AS {tier.lower()}_months"
            for tier in _TIERS
        ),
    )
