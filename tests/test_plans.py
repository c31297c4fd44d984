"""Tests for the physical plan properties that let the jobs scale to very large tables."""

import re

import pytest

from storegauge.queries import benchmarks, estimates, market, value
from storegauge.queries.context import build_models
from storegauge.storage.table import Table
from tests.helpers import session_setting


def get_executed_plan(df) -> str:
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "2000"):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_concentration_prunes_scan_and_limits_before_shuffle(spark, folder):
    plan = get_executed_plan(market.genre_concentration(spark, folder))
    assert "EqualTo(granularity,monthly)" in plan
    assert "origin" not in plan and "loaded_at" not in plan
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        benchmarks.benchmark_accuracy,
        benchmarks.iap_sensitivity,
        estimates.market_estimates,
        market.market_share,
    ],
)
def test_broadcast_join_filters_estimates_before_deduplication(spark, folder, query):
    pushdown_pattern = (
        r"partial_max_by\(.*load_id.*\n(.*Project.*\n)?.*BroadcastHashJoin "
    )
    assert re.search(pushdown_pattern, get_executed_plan(query(spark, folder)))


@pytest.mark.parametrize(
    ("query", "joins"), [(estimates.rpd_model, 1), (value.cohort_retention, 2)]
)
def test_estimates_are_scanned_once_and_joined_before_aggregation_without_broadcast(
    spark, folder, query, joins
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(query(spark, folder))
    plan_above_scan, _ = plan.split("app_estimates.parquet")
    assert plan.count("Join ") == joins
    assert "Aggregate" not in plan_above_scan[plan_above_scan.rindex("Join ") :]


def test_model_unique_by_construction_skips_uniqueness_check(
    spark, folder, monkeypatch
):
    monkeypatch.delattr(Table, "_verify")
    models = build_models(spark, folder).store("download_triangulation")
    assert not models.download_triangulation.isEmpty()
