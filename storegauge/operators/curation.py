"""Game registry updates. Each update returns all games, most with a change-status column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.functions.substrings import join_on_substring
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.rules import MarketRules

# Maps each edit kind that changes a setting to (source column in edits, target column in games).
EDIT_COLUMNS_BY_KIND = {
    "cutoff": ("valid_to", "benchmark_valid_to"),
    "override": ("iap_pct", "iap_pct_override"),
}
_EDIT_JOIN_KEY = ["product_name", "market"]


def apply_mapping(games: DataFrame, mappings: DataFrame) -> DataFrame:
    """Update each mapped product's app ID in all markets; ``is_changed`` flags modified rows."""
    incoming_mappings = mappings.selectExpr(
        "product_code", "unified_app_id AS mapped_to"
    )
    resolved_app_id = F.coalesce("mapped_to", "unified_app_id")
    is_changed = ~resolved_app_id.eqNullSafe(F.col("unified_app_id"))
    return (
        games.join(incoming_mappings, "product_code", "left")
        .withColumns({"unified_app_id": resolved_app_id, "is_changed": is_changed})
        .drop("mapped_to")
    )


def get_denied_product_names(edits: DataFrame) -> DataFrame:
    """Return each ``product_name`` whose match an analyst rejected, with a ``denied`` flag."""
    return (
        edits.filter("kind = 'deny'")
        .selectExpr("product_name", "true AS denied")
        .distinct()
    )


def clear_denied_mappings(games: DataFrame, edits: DataFrame) -> DataFrame:
    """Unmap denied products in every market; ``is_cleared`` flags mappings that were removed."""
    return (
        join_hot_keys(games, get_denied_product_names(edits), ["product_name"], "left")
        .withColumns(
            {
                "unified_app_id": F.when(F.isnull("denied"), F.col("unified_app_id")),
                "is_cleared": F.isnotnull("denied") & F.isnotnull("unified_app_id"),
            }
        )
        .drop("denied")
    )


def apply_game_settings(games: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each game's latest cutoff and override edit. A null value clears the setting."""
    latest_edit_aggs, updates = [], {}
    for kind, (source_col, target_col) in EDIT_COLUMNS_BY_KIND.items():
        edit_id = F.when(F.col("kind") == kind, F.col("edit_id"))
        latest_edit_aggs += [
            F.max(edit_id).alias(f"{kind}_id"),
            F.max_by(source_col, edit_id).alias(source_col),
        ]
        updates[target_col] = F.nvl2(f"{kind}_id", source_col, target_col)
    is_edited = F.coalesce(*(f"{kind}_id" for kind in EDIT_COLUMNS_BY_KIND)).isNotNull()
    return (
        join_hot_keys(
            games,
            edits.groupBy(*_EDIT_JOIN_KEY).agg(*latest_edit_aggs),
            _EDIT_JOIN_KEY,
            "left",
        )
        .withColumns(updates)
        .select(*games.columns, is_edited.alias("is_edited"))
    )


def find_unmatched_edits(games: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct edits that match no game, usually because of a misspelled name."""

    def find_unmatched(kinds: list[str], join_key: list[str]) -> DataFrame:
        filtered_edits = edits.filter(F.col("kind").isin(kinds)).select(
            "edit_id", "kind", *_EDIT_JOIN_KEY
        )
        return join_hot_keys(
            filtered_edits, games.select(*join_key).distinct(), join_key, "left_anti"
        )

    unmatched_denials = find_unmatched(["deny"], ["product_name"])
    return (
        find_unmatched(list(EDIT_COLUMNS_BY_KIND), _EDIT_JOIN_KEY)
        .unionByName(unmatched_denials)
        .distinct()
    )


def assign_genres(games: DataFrame, rules: MarketRules) -> DataFrame:
    """Fill null genres using the first rule whose pattern is a substring of the product name.

    ``outcome`` is ``kept``, ``assigned`` or ``unmatched``, and ``rule_id`` is the rule applied.
    """
    games_without_genre = games.filter("genre IS NULL").select(
        "game_id", F.lower("product_name").alias("name")
    )
    suggestions = (
        join_on_substring(games_without_genre, "name", rules.genre_patterns, "pattern")
        .groupBy("game_id")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.min_by("suggested_genre", "rule_id").alias("suggested_genre"),
        )
    )
    outcome = (
        F.when(F.isnotnull("genre"), "kept")
        .when(F.isnotnull("rule_id"), "assigned")
        .otherwise("unmatched")
    )
    return (
        games.join(suggestions, "game_id", "left")
        .withColumns(
            {"genre": F.coalesce("genre", "suggested_genre"), "outcome": outcome}
        )
        .drop("suggested_genre")
    )


def apply_cutoffs(games: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Apply the new cutoffs detected by ``diagnostics.revenue_collapse_cutoffs``."""
    new_cutoffs = cutoffs.filter("is_new_cutoff").selectExpr(
        *GAME_KEY, "benchmark_valid_to AS new_cutoff"
    )
    return (
        games.join(new_cutoffs, GAME_KEY, "left")
        .withColumn(
            "benchmark_valid_to", F.coalesce("benchmark_valid_to", "new_cutoff")
        )
        .drop("new_cutoff")
    )
