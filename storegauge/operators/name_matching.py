"""Fuzzy-match products to apps by name and decide which matches are safe to store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, repartition_full_width
from storegauge.functions.measures import percent_of
from storegauge.functions.ranking import top_rows
from storegauge.functions.similarity import (
    cosine_join,
    encode_trigram,
    build_weighted_sets,
    with_trigrams,
)
from storegauge.functions.text import is_non_empty
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.curation import get_denied_product_names
from storegauge.storage.scratch import discard, materialize

REVIEW_STATUSES = ("uncertain", "implausible", "unmatched")

_MATCH_KEY = ["product_name", "unified_app_id"]


def name_matches(
    games: DataFrame, listings: DataFrame, count: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return the ``count`` most similar apps per product name, subject to ``min_similarity``.

    ``similarity`` is the cosine similarity of the names' trigrams, weighted by inverse document
    frequency (IDF) over app names, so case, word order, typos and common words have little effect.
    An app is scored by its best-matching name, and ties go to the lowest id. ``is_current`` is true
    if a game with this name is already mapped to the app. The result is materialized to scratch
    storage.

    Each distinct name is compared once. When apps share a name, only the first ``count`` can appear
    in any result, so even a name shared by a third of all apps adds no work.
    """
    apps = listings.filter(is_non_empty("unified_app_id")).select(
        "unified_app_id", "app_name"
    )
    apps = apps.dropna().distinct()
    names = materialize(_index_names(games, apps), "names")
    vectors = materialize(_build_weighted_trigrams(names), "name-vectors")
    top_apps_by_name = top_rows(
        apps, ["app_name"], ["unified_app_id"], count, "place"
    ).join(names.selectExpr("id", "name AS app_name"), "app_name")
    app_vectors = materialize(
        vectors.selectExpr(
            "id", "transform(entries, e -> struct(e.feature)) AS entries", "norm"
        )
        .join(top_apps_by_name, "id")
        .selectExpr("app_name AS id", "unified_app_id", "entries", "norm"),
        "app-vectors",
    )
    top_matches = cosine_join(
        vectors.filter("is_product"),
        app_vectors,
        min_similarity,
        count,
        owner="unified_app_id",
    ).selectExpr(
        "probe",
        "rank AS match_rank",
        "owner AS unified_app_id",
        "target AS app_name",
        "cosine AS similarity",
    )
    current_mappings = games.select(
        *_MATCH_KEY, F.lit(True).alias("is_current")
    ).distinct()
    matches = (
        top_matches.join(
            names.selectExpr("id AS probe", "name AS product_name"), "probe"
        )
        .join(current_mappings, _MATCH_KEY, "left")
        .fillna({"is_current": False})
    )
    output_cols = (
        "product_name",
        "match_rank",
        "unified_app_id",
        "app_name",
        "similarity",
        "is_current",
    )
    matches = materialize(matches.select(*output_cols), "name-matches")
    discard(names, vectors, app_vectors)
    return matches


def compute_match_recall(
    games: DataFrame, matches: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute how often a product's mapped app ranks first (recall@1) or is matched (recall@k).

    ``group_cols`` lists columns of ``games`` to group the results by.
    """
    mapped_games = games.filter(is_non_empty("unified_app_id")).dropna(
        subset="product_name"
    )
    return (
        join_hot_keys(
            mapped_games, matches.select(*_MATCH_KEY, "match_rank"), _MATCH_KEY, "left"
        )
        .groupBy(*group_cols, "product_name")
        .agg(F.min("match_rank").alias("match_rank"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("mapped_products"),
            percent_of(F.expr("count_if(match_rank = 1)"), F.count("*")).alias(
                "first_pct"
            ),
            percent_of(F.count("match_rank"), F.count("*")).alias("listed_pct"),
        )
    )


def with_candidates(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each game's best match as ``candidate_id``, with ``is_tied`` flagging a tie for first."""
    rank1_filter, rank2_filter = (
        f"FILTER (WHERE match_rank = {rank})" for rank in (1, 2)
    )
    candidates = matches.groupBy("product_name").agg(
        F.expr(f"max(unified_app_id) {rank1_filter} AS candidate_id"),
        F.expr(f"max(app_name) {rank1_filter} AS candidate_name"),
        F.max("similarity").alias("similarity"),
        F.expr(f"max(similarity) {rank2_filter} <=> max(similarity) AS is_tied"),
    )
    return join_hot_keys(games, candidates, ["product_name"], "left")


def mapping_decisions(
    proposals: DataFrame,
    trial_benchmark: DataFrame,
    edits: DataFrame,
    safe_similarity: float = 0.8,
    implausible_pct: float = 60,
) -> DataFrame:
    """Assign an ``outcome`` to each game from ``with_candidates``, using its trial benchmark.

    Outcomes, in order of precedence:

    - ``denied``: analysts have denied the product name.
    - ``unmatched``: the game has no candidate.
    - ``uncertain``: the best match is tied or its similarity is below ``safe_similarity``.
    - ``implausible``: the median error against actual revenue exceeds ``implausible_pct`` and no
      month is accurate.
    - ``mapped``: the match is safe to store.
    """
    accuracy_stats = trial_benchmark.groupBy(*GAME_KEY).agg(
        F.count("*").alias("months"),
        F.expr("count_if(accuracy_tier = 'Accurate') AS accurate_months"),
        F.median(F.abs("variance_pct")).alias("median_abs_variance_pct"),
    )
    has_high_error = F.col("median_abs_variance_pct") > implausible_pct
    outcome = (
        F.when(F.col("denied"), "denied")
        .when(F.isnull("candidate_id"), "unmatched")
        .when((F.col("similarity") < safe_similarity) | F.col("is_tied"), "uncertain")
        .when(has_high_error & (F.col("accurate_months") == 0), "implausible")
        .otherwise("mapped")
    )
    return (
        join_hot_keys(
            proposals, get_denied_product_names(edits), ["product_name"], "left"
        )
        .join(accuracy_stats, GAME_KEY, "left")
        .fillna({"months": 0, "accurate_months": 0})
        .select(
            "game_id",
            *GAME_KEY,
            "product_name",
            "candidate_id",
            "candidate_name",
            "similarity",
            "months",
            "accurate_months",
            "median_abs_variance_pct",
            outcome.alias("outcome"),
        )
    )


def _index_names(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Return each distinct product or app name with an ``id``, ``trigrams`` and ``apps`` count."""
    products = games.selectExpr("product_name AS name", "true AS is_product").dropna()
    names = (
        products.union(apps.selectExpr("app_name", "false"))
        .groupBy("name")
        .agg(
            F.expr("any(is_product) AS is_product"),
            F.expr("count_if(NOT is_product) AS apps"),
        )
    )
    return with_trigrams(repartition_full_width(names), "name").withColumn(
        "id", F.monotonically_increasing_id()
    )


def _build_weighted_trigrams(names: DataFrame) -> DataFrame:
    features = names.select(
        "id", "is_product", "apps", F.explode("trigrams").alias("feature")
    )
    features = features.withColumn("feature", encode_trigram("feature"))
    total_apps = names.agg(F.sum("apps")).scalar()
    idf_weights = (
        features.groupBy("feature")
        .agg(F.sum("apps").alias("bearers"))
        .select(
            "feature",
            (1 + F.ln((total_apps + 1) / (F.col("bearers") + 1))).alias("weight"),
        )
    )
    return build_weighted_sets(
        join_hot_keys(features, idf_weights, ["feature"]), "is_product", "apps"
    )
