"""Tests for skewed joins where a third of the rows share a key and broadcasting is disabled."""

from contextlib import ExitStack

import pytest

from storegauge.functions.ranking import with_dense_rank
from storegauge.operators import (
    accuracy,
    curation,
    diagnostics,
    estimates,
    identity,
    listings,
    mapping,
)
from storegauge.storage.scratch import materialize
from tests.helpers import session_setting

# Scale Spark's thresholds down to the size of the test tables.
SMALL_CLUSTER_CONF = {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

ESTIMATE_VALUE_COLUMNS = ("load_id", "downloads", "revenue_cents")
JOIN_CASES = {
    "own listings": lambda df: listings.own_listings(df, df),
    "sub-genres": lambda df: listings.with_sub_genre(
        listings.unified_listings(df), listings.sub_genres(listings.current_catalog(df))
    ),
    "denials": lambda df: curation.clear_denied_mappings(df, df),
    "settings": lambda df: curation.apply_game_settings(
        df.drop("valid_to", "iap_pct"), df
    ),
    "unmatched edits": lambda df: curation.find_unmatched_edits(
        df.filter("edit_id % 3 = 1"), df
    ),
    "candidates": lambda df: mapping.mapping_candidates(
        df.selectExpr("product_code", "product_name", "'' AS unified_app_id"), df
    ),
    "rate observations": lambda df: accuracy.rate_observations(
        df.drop("estimate_usd"), df.dropDuplicates(listings.APP_MARKET_MONTH)
    ),
    "tied ranks": lambda df: with_dense_rank(
        df.selectExpr("app_id", "genre", "double(unified_app_id) AS usd"),
        ["genre"],
        "usd",
        "rank",
    ),
    "own estimates": lambda df: estimates.own_estimates(
        df.selectExpr(
            "unified_app_id AS app_id",
            "country",
            "os",
            "month AS period_date",
            "'monthly' AS granularity",
            "kind AS origin",
            *(
                f"xxhash64(app_id, '{name}') AS {name}"
                for name in ESTIMATE_VALUE_COLUMNS
            ),
        ),
        df.selectExpr(
            "unified_app_id AS app_id", "country", "os", "unified_app_id"
        ).distinct(),
    ),
    "drilldown": lambda df: diagnostics.game_drilldown(df.drop("app_name"), df),
    "clusters": lambda df: identity.build_identity_clusters(
        df.selectExpr(
            "unified_app_id AS app_id", "app_id AS unified_app_id", "country", "os"
        )
    ),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame usable as any input table. Every third row shares a unified ID and name."""
    columns_by_expr = {
        "string(if(id % 3 = 0, 10000, 10000 + id))": "unified_app_id product_name app_name",
        "sha2(string(id), 512)": "app_id product_code",
        "id": "entry_id edit_id",
        "'deny'": "kind",
        "'any'": "country os market genre sub_genre publisher_name accuracy_tier",
        "DATE '2025-01-01'": "month valid_to benchmark_valid_to",
        "1d": "iap_pct iap_pct_override configured_rate",
        "2d": "gross_usd estimate_usd actual_usd variance_pct",
    }
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        *(
            f"{expr} AS {name}"
            for expr, names in columns_by_expr.items()
            for name in names.split()
        )
    )
    return materialize(skewed_df, "hot-keys")


@pytest.mark.parametrize("name", JOIN_CASES)
def test_aqe_splits_skewed_join_partitions(spark, rows, name):
    with ExitStack() as stack:
        for key, value in SMALL_CLUSTER_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        result_df = JOIN_CASES[name](rows)
        result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    # The drilldown has two skewed joins: one on the unified ID and one on the name.
    assert plan.count("skew=true") >= (2 if name == "drilldown" else 1)
