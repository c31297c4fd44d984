"""Resolve app attributes: category, sub-genre, unified id and best chart rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import (
    join_hot_keys,
    latest_per_key,
    partitioned_to_fit,
)
from storegauge.functions.text import is_non_empty
from storegauge.operators.rules import MarketRules

LISTING_KEY = ["app_id", "country", "os"]
APP_MARKET_MONTH = ["unified_app_id", "market", "month"]
TAXONOMY_LEVELS = ("class", "genre", "subgenre")

# Placeholder values the vendor uses for a missing category.
MISSING_CATEGORY_VALUES = ("", "NaN", "0")


def app_category(listings: DataFrame) -> DataFrame:
    """Return one category, name and unified id per store app, even if its listings conflict.

    Values come from the app's first categorized listing, ordered by country and then store.
    Aggregating strings makes Spark sort, so large inputs are repartitioned by app first to bound
    the sort size per task. Each column is aggregated separately, so unused columns are pruned
    before the shuffle.
    """
    sort_key = F.struct("country", "os")
    return (
        listings.filter(~F.col("category_id").isin(*MISSING_CATEGORY_VALUES))
        .transform(partitioned_to_fit, "app_id")
        .groupBy("app_id")
        .agg(
            F.min_by("category_id", sort_key).alias("category"),
            F.min_by("app_name", sort_key).alias("app_name"),
            F.min_by("unified_app_id", sort_key).alias("unified_app_id"),
        )
    )


def current_catalog(entries: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each unified app."""
    valid_entries = entries.dropna(subset="unified_app_id")
    return latest_per_key(valid_entries, ["unified_app_id"], "entry_id").drop(
        "entry_id", "copies"
    )


def sub_genres(catalog: DataFrame) -> DataFrame:
    """Return ``unified_app_id`` and ``sub_genre`` for current catalog apps with a sub-genre."""
    return catalog.filter("trim(sub_genre) != ''").select("unified_app_id", "sub_genre")


def with_sub_genre(
    df: DataFrame, sub_genres: DataFrame, by_app: bool = False
) -> DataFrame:
    """Add the ``sub_genre`` of each row's unified app, or null if it has none.

    Set ``by_app`` if ``df`` is already partitioned by app, to avoid shuffling it again.
    """
    if by_app:
        return df.join(sub_genres, "unified_app_id", "left")
    return join_hot_keys(df, sub_genres, ["unified_app_id"], "left")


def count_taxonomy_shifts(changes: DataFrame) -> DataFrame:
    """Count the apps the vendor reclassified from one class, genre or sub-genre to another."""
    stack_args = ", ".join(
        f"'{level}', {level}_from, {level}_to" for level in TAXONOMY_LEVELS
    )
    unpivot_sql = (
        f"stack({len(TAXONOMY_LEVELS)}, {stack_args}) AS (level, moved_from, moved_to)"
    )
    return (
        changes.selectExpr("unified_id", unpivot_sql)
        .filter("moved_from != moved_to")
        .groupBy("level", "moved_from", "moved_to")
        .agg(F.count_distinct("unified_id").alias("apps"))
    )


def unified_listings(listings: DataFrame) -> DataFrame:
    """Return the key and ``unified_app_id`` of every listing that has a unified id."""
    return listings.filter(is_non_empty("unified_app_id")).select(
        *LISTING_KEY, "unified_app_id"
    )


def filter_to_own_apps(df: DataFrame, games: DataFrame) -> DataFrame:
    """Filter to unified apps that at least one of the publisher's games is mapped to."""
    mapped_ids = (
        games.filter(is_non_empty("unified_app_id")).select("unified_app_id").distinct()
    )
    return join_hot_keys(df, mapped_ids, ["unified_app_id"], "left_semi")


def own_listings(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Return the key and unified id of every listing of the publisher's mapped apps."""
    return filter_to_own_apps(unified_listings(listings), games)


def get_grossing_ranks(charts: DataFrame) -> DataFrame:
    """Return ranked top-grossing entries with their month, matching any store's chart name."""
    grossing = charts.filter(
        "contains(chart_type, 'grossing') AND chart_rank IS NOT NULL"
    )
    return grossing.selectExpr(
        *LISTING_KEY, "trunc(chart_date, 'month') AS month", "chart_rank"
    )


def best_grossing_rank(
    charts: DataFrame, listings: DataFrame, rules: MarketRules
) -> DataFrame:
    """Return each unified app's best top-grossing rank per market and month."""
    return (
        get_grossing_ranks(charts)
        .join(rules.countries, "country")
        .join(unified_listings(listings), LISTING_KEY)
        .groupBy(*APP_MARKET_MONTH)
        .agg(
            F.min("chart_rank").alias("best_rank"), F.count("*").alias("chart_entries")
        )
    )
