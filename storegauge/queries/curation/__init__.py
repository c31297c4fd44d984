"""Queries that map the publisher's games to vendor apps and maintain the game registry."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.operators import mapping
from storegauge.plans import auto_mapping, registry
from storegauge.plans.workspace import Workspace
from storegauge.queries.context import build_models
from storegauge.storage.scratch import new_scratch_path

_GAME_COLUMNS = ("game_id", "product_name", "market")


def mapping_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five candidate vendor apps per unmapped product, matched on name tokens."""
    return build_models(spark, data_dir).mapping_candidates


def name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vendor apps per product by name similarity, based on rare trigrams."""
    return auto_mapping.match_names(Workspace.temporary(spark, data_dir))


def name_match_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recall of name matching against the analysts' mappings, per market."""
    return build_models(spark, data_dir).name_match_recall


def auto_map_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map games that match one app on name and revenue, and return each pending game's outcome."""
    workspace = Workspace.temporary(spark, data_dir)
    decisions = auto_mapping.auto_map_games(
        workspace, new_scratch_path(spark, "exports")
    )
    return decisions.drop("product_name", "candidate_name")


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark's coverage of each market, by game count and by revenue."""
    return build_models(spark, data_dir).mapping_coverage


def mapping_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unmapped products as a CSV template, and return its rows."""
    workspace = Workspace.temporary(spark, data_dir)
    registry.export_mapping_template(workspace, new_scratch_path(spark, "exports"))
    return mapping.mapping_template(workspace.read("company_games"))


def clear_denied_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear mappings confirmed as incorrect and return every game's resulting mapping."""
    games = registry.clear_denied_mappings(Workspace.temporary(spark, data_dir))
    return games.select(*_GAME_COLUMNS, "unified_app_id", "is_cleared")


def apply_game_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analysts' edits and return every game's cutoff and rate override."""
    games = registry.apply_game_settings(Workspace.temporary(spark, data_dir))
    return games.select(
        *_GAME_COLUMNS, "benchmark_valid_to", "iap_pct_override", "is_edited"
    )


def unmatched_game_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysts' edits that have no effect because they match no game."""
    return build_models(spark, data_dir).unmatched_game_edits


def assign_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing genres from name patterns and return every game's genre."""
    games = registry.assign_genres(Workspace.temporary(spark, data_dir))
    return games.select(*_GAME_COLUMNS, "genre", "outcome", "rule_id")


def mapping_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose mapped app appears in the public charts under an unrelated name."""
    return build_models(spark, data_dir).mapping_name_mismatches


def game_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmarked month with the mapped app's name, to spot bad mappings and months."""
    return build_models(spark, data_dir, "benchmark_accuracy").game_drilldown


def high_variance_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose typical estimation error exceeds 60%."""
    return build_models(spark, data_dir, "benchmark_accuracy").high_variance_games


def revenue_collapse_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each game's actual revenue collapsed, with its stored benchmark cutoff."""
    return registry.cut_off_collapsed_games(Workspace.temporary(spark, data_dir))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each game's revenue history into stable levels and flag sustained collapses."""
    return build_models(spark, data_dir).revenue_level_shifts


def app_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of unified app ids connected by shared store ids."""
    return build_models(spark, data_dir).app_identity_clusters
