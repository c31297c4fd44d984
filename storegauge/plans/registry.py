"""Jobs that maintain the stored game registry. Update jobs return the result for each game."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.concurrency import run_concurrently
from storegauge.operators import curation, mapping
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.storage.exports import make_timestamped_path, write_csv

log = logging.getLogger(__name__)


def export_mapping_template(workspace: Workspace, output_dir: str) -> str:
    """Export unmapped products as CSV, sorted by name, to a new directory and return its path."""
    export_dir = make_timestamped_path(output_dir, "mapping_template")
    template_df = mapping.mapping_template(workspace.read("company_games"))
    write_csv(
        template_df.orderBy(F.asc_nulls_last("product_name"), "product_code"),
        export_dir,
    )
    log.info("Wrote the mapping template to %s", export_dir)
    return export_dir


def clear_denied_mappings(workspace: Workspace) -> DataFrame:
    """Remove the mappings that analysts have confirmed are incorrect."""
    games_df = workspace.read("company_games")
    edits_df = workspace.input("game_edits")
    return _save_games(workspace, curation.clear_denied_mappings(games_df, edits_df))


def apply_game_settings(workspace: Workspace) -> DataFrame:
    """Apply analysts' cutoffs and rate overrides, and log a warning for unmatched edits."""
    games_df = workspace.read("company_games")
    edits_df = workspace.input("game_edits")
    unmatched_df = curation.find_unmatched_edits(games_df, edits_df).filter(
        F.col("kind").isin(*curation.EDIT_COLUMNS_BY_KIND)
    )
    updated_df, unmatched_count = run_concurrently(
        workspace.spark,
        lambda: _save_games(
            workspace, curation.apply_game_settings(games_df, edits_df)
        ),
        unmatched_df.count,
    )
    if unmatched_count:
        log.warning(
            "%d edits match no game; the model unmatched_game_edits lists them",
            unmatched_count,
        )
    return updated_df


def assign_genres(workspace: Workspace, dry_run: bool = False) -> DataFrame:
    """Fill in missing genres from the name patterns. A dry run writes nothing."""
    updated_df = curation.assign_genres(
        workspace.read("company_games"), workspace.rules
    )
    return updated_df if dry_run else _save_games(workspace, updated_df)


def cut_off_collapsed_games(
    workspace: Workspace, models: Models | None = None
) -> DataFrame:
    """Set a benchmark cutoff for games whose revenue collapsed, and return the benchmarked games.

    Pass ``models`` built from the current registry to reuse their results.
    """
    models = (models or Models(workspace)).keep("revenue_collapse_cutoffs")
    cutoffs_df = models.revenue_collapse_cutoffs
    _save_games(
        workspace, curation.apply_cutoffs(models.source("company_games"), cutoffs_df)
    )
    return cutoffs_df


def _save_games(workspace: Workspace, games_df: DataFrame) -> DataFrame:
    workspace.table("company_games").replace(games_df)
    return games_df
