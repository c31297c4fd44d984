"""Tests that large tables are repartitioned according to their size without changing results."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from storegauge.functions.ranking import contenders, top_rows
from storegauge.operators import (
    concentration,
    coverage,
    estimates,
    histories,
    listings,
    retention,
    triangulation,
)
from storegauge.operators.rpd import rpd_model
from storegauge.plans.analytics import COMPOSITE_STEPS, SCORECARD_STEPS
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.queries import market, reporting
from storegauge.storage.scratch import materialize
from tests.helpers import (
    SAMPLE_RULES,
    assert_same_rows,
    given,
    month,
    collect_sorted_rows,
    session_setting,
    create_workspace,
)


@pytest.fixture(scope="module")
def log(spark):
    """Return a load log for 200 apps with restatements and refunds. One app has every third row."""
    loads_df = spark.range(0, 9000, 1, 2).selectExpr(
        "id AS load_id",
        "string(if(id % 3 = 0, 0, pmod(hash(id, 1), 200))) AS app_id",
        "if(hash(id, 2) > 0, 'VN', 'TH') AS country",
        "if(hash(id, 3) > 0, 'ios', 'android') AS os",
        "make_date(2025, 1 + pmod(hash(id, 4), 12), 1) AS period_date",
        "'monthly' AS granularity",
        "bigint(pmod(hash(id, 5), 900)) AS downloads",
        "bigint(pmod(hash(id, 6), 90000) - 9000) AS revenue_cents",
        "'file' AS origin",
    )
    return materialize(loads_df, "log")


@pytest.fixture(scope="module")
def apps(log):
    listings_df = log.filter("app_id != '7'").selectExpr(
        *listings.LISTING_KEY,
        "string(int(app_id) div 2) AS unified_app_id",
        "app_id AS app_name",
        "string(int(app_id) % 4) AS category_id",
    )
    return materialize(listings_df.distinct(), "listings")


def build_monthly_estimates(log):
    return estimates.monthly_estimates(estimates.current_estimates(log))


def get_shuffle_widths_at_scale(spark, build) -> dict[str, int]:
    """Return the maximum partition count per shuffle key, with Spark's size limits scaled down.

    Also assert that the result matches the one produced under the default limits.
    """
    expected = [tuple(row) for row in build().collect()]
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        df = build()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert_same_rows([tuple(row) for row in df.collect()], expected)
    assert expected
    matches = re.findall(
        r"hashpartitioning\((.*), (\d+)\),", re.sub(r"#\d+L?", "", plan)
    )
    return dict(sorted((key, int(num_partitions)) for key, num_partitions in matches))


def get_shuffle_row_counts(spark, build) -> list[int]:
    """Return the rows written by each shuffle, largest first, with auto-broadcast disabled."""
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        df = build()
        assert df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(row_counts, reverse=True)


def test_own_estimates_filters_out_other_apps_before_shuffling(spark, log, apps):
    own_listings_df = materialize(apps.filter("app_id IN ('3', '4', '5')"), "own")
    own_listings_df = listings.unified_listings(own_listings_df)
    get_shuffle_widths_at_scale(
        spark, lambda: estimates.own_estimates(log, own_listings_df)
    )
    row_counts = get_shuffle_row_counts(
        spark, lambda: estimates.own_estimates(log, own_listings_df)
    )
    assert row_counts[0] == log.filter("app_id IN ('3', '4', '5')").count()


def test_compaction_partitions_scale_with_log_size(spark, log):
    shuffles = get_shuffle_widths_at_scale(spark, lambda: build_monthly_estimates(log))
    assert list(shuffles) == ["app_id, country, os"]
    assert shuffles["app_id, country, os"] > 16


def test_merge_partitions_scale_with_stored_table_size(spark, log, tmp_path):
    table = Workspace(spark, tmp_path / "input", tmp_path / "store").table(
        "app_estimates"
    )
    table.replace(
        estimates.current_estimates(log.filter("load_id < 8000")), verify=False
    )
    table.append(estimates.current_estimates(log.filter("load_id >= 8000")))
    shuffles = get_shuffle_widths_at_scale(spark, table.read)
    assert shuffles[", ".join(estimates.ESTIMATE_KEY)] > 16
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        assert (
            "Repartition"
            not in table.read()._jdf.queryExecution().optimizedPlan().toString()
        )
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            plan = table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Repartition")


def test_log_is_compacted_and_partitioned_by_month_in_one_shuffle(
    spark, log, tmp_path, monkeypatch
):
    log.write.parquet(str(tmp_path / "input" / "app_estimates.parquet"))
    workspace = Workspace(spark, tmp_path / "input", tmp_path / "store")
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        stored_df = workspace.adopt("app_estimates").read()
    (plan,) = plans
    (num_partitions,) = map(
        int, re.findall(r"rangepartitioning\(period_date.*, (\d+)\),", plan)
    )
    assert "REBALANCE" not in plan and "hashpartitioning(app_id" not in plan
    assert num_partitions > 16 and len(stored_df.inputFiles()) < num_partitions + 12
    expected_df = estimates.current_estimates(log)
    assert sorted(stored_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_cohort_retention_deduplicates_loads_without_extra_shuffle(spark, log, apps):
    horizon_exprs = [
        f"25d AS {name}" for pair in retention.PERIOD_HORIZONS.values() for name in pair
    ]
    cohorts_df = log.selectExpr(
        "app_id", "os", "period_date AS cohort_date", *horizon_exprs
    )
    cohorts_df = materialize(cohorts_df.distinct(), "cohorts")
    shuffles = get_shuffle_widths_at_scale(
        spark,
        lambda: retention.cohort_retention(
            cohorts_df, listings.app_category(apps), log
        ),
    )
    assert shuffles["app_id, cohort_date"] > 16
    assert not any("retention" in key for key in shuffles)


def test_sorted_estimates_are_preaggregated_before_cohort_join(spark, log, apps):
    shifted_date_expr = "date_add(add_months(period_date, int(load_id % 2) * -64), int(load_id % 3 = 1) * 9)"
    estimates_df = log.selectExpr(
        "app_id", "os", "country", f"{shifted_date_expr} AS period_date"
    )
    estimates_df = materialize(estimates_df.orderBy("app_id"), "dated")
    horizon_columns = [
        name for pair in retention.PERIOD_HORIZONS.values() for name in pair
    ]
    horizon_exprs = [f"double(int(app_id) % 50) AS {name}" for name in horizon_columns]
    cohorts_df = estimates_df.filter("country = 'VN' AND int(app_id) < 40").selectExpr(
        "app_id", "os", "period_date AS cohort_date", *horizon_exprs
    )
    filtered_cohorts_df = materialize(
        cohorts_df.filter("app_id != '0' OR month(cohort_date) = 1"), "cohorts"
    )
    input_dfs = filtered_cohorts_df, listings.app_category(apps), estimates_df
    expected = retention.cohort_retention(*input_dfs).collect()
    assert_same_rows(retention.cohort_retention(*input_dfs, True).collect(), expected)
    row_counts = get_shuffle_row_counts(
        spark, lambda: retention.cohort_retention(*input_dfs, True)
    )
    assert row_counts[0] < estimates_df.count() / 4


def test_category_revenue_partitions_scale_with_estimates_size(spark, log, apps):
    shuffles = get_shuffle_widths_at_scale(
        spark,
        lambda: estimates.category_revenue(
            build_monthly_estimates(log), listings.app_category(apps)
        ),
    )
    assert shuffles["app_id"] > 16


def test_coverage_partitions_scale_with_log_size(spark, log, apps):
    shuffles = get_shuffle_widths_at_scale(
        spark,
        lambda: coverage.summarize_estimate_coverage(
            log, apps, listings.app_category(apps)
        ),
    )
    assert all(
        num_partitions > 16
        for key, num_partitions in shuffles.items()
        if "app_id" in key
    )


def test_download_totals_join_actuals_without_extra_shuffle(spark, log, apps):
    unified_df = materialize(
        estimates.unified_estimates(build_monthly_estimates(log), apps), "unified"
    )
    benchmark_df = unified_df.filter("os = 'ios'").selectExpr(
        "*",
        "country AS market",
        "app_id AS product_code",
        "double(downloads) AS actual_usd",
    )

    def build():
        signals_df = triangulation.aggregate_downloads(unified_df).selectExpr(
            "*", "nullif(country, 'TH') AS market", "downloads * 2d AS synth_usd"
        )
        return triangulation.download_triangulation(signals_df, benchmark_df)

    shuffles = get_shuffle_widths_at_scale(spark, build)
    assert list(shuffles) == ["unified_app_id, month"]
    assert shuffles["unified_app_id, month"] > 8


def test_rpd_model_uses_one_shuffle_that_scales_with_input_size(spark, log, apps):
    unified_df = materialize(
        estimates.unified_estimates(build_monthly_estimates(log), apps), "unified"
    )
    shuffles = get_shuffle_widths_at_scale(spark, lambda: rpd_model(unified_df))
    assert list(shuffles) == ["unified_app_id, country, os"]
    assert shuffles["unified_app_id, country, os"] > 8


def test_shuffle_keys_colocate_all_months_of_an_app(spark, log, apps, tmp_path):
    unified_df = materialize(
        estimates.unified_estimates(build_monthly_estimates(log), apps), "unified"
    )
    models = Models(create_workspace(spark, tmp_path, rule_sets=SAMPLE_RULES))
    shuffles = get_shuffle_widths_at_scale(
        spark, lambda: estimates.market_estimates(unified_df, models.rules)
    )
    assert list(shuffles) == ["unified_app_id, market"]
    assert shuffles["unified_app_id, market"] > 8

    def build_signals():
        return (
            Models(models.workspace).use(own_estimates=unified_df).own_download_signals
        )

    shuffles = get_shuffle_widths_at_scale(spark, build_signals)
    assert shuffles["unified_app_id"] > 8
    assert not any("month" in key or "coalesce(unified" in key for key in shuffles)


def test_revenue_flow_partitions_scale_with_estimates_size(spark, log, apps):
    shuffles = get_shuffle_widths_at_scale(
        spark,
        lambda: histories.revenue_flows(
            build_monthly_estimates(log), listings.app_category(apps)
        ),
    )
    assert all(
        num_partitions > 16
        for key, num_partitions in shuffles.items()
        if "app_id" in key
    )


def test_concentration_partitions_scale_with_estimates_size(spark, log, apps):
    categories_df = listings.app_category(apps)
    shuffles = get_shuffle_widths_at_scale(
        spark,
        lambda: concentration.genre_concentration(
            build_monthly_estimates(log), categories_df
        ),
    )
    assert all(
        num_partitions > 16
        for key, num_partitions in shuffles.items()
        if "app_id" in key
    )


def test_category_totals_and_top_apps_reuse_one_estimates_shuffle(spark, log, apps):
    monthly_df = materialize(build_monthly_estimates(log), "monthly")
    categories_df = listings.app_category(apps)
    row_counts = get_shuffle_row_counts(
        spark, lambda: concentration.category_standings(monthly_df, categories_df)
    )
    assert row_counts.count(monthly_df.count()) == 1
    common_columns = (
        *estimates.CATEGORY_MONTH,
        "net_usd",
        "genre_tam_usd",
        "app_count",
    )
    standings_df = concentration.category_standings(monthly_df, categories_df).select(
        *common_columns
    )
    expected_df = estimates.category_revenue(monthly_df, categories_df).select(
        *common_columns
    )
    assert sorted(standings_df.collect()) == sorted(expected_df.collect())


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return a workspace of 4,000 apps in two categories and both stores. One spikes in March."""
    input_dir = tmp_path_factory.mktemp("crowded")
    listings_df = spark.range(0, 8000, 1, 2).selectExpr(
        "string(id div 2) AS app_id",
        "'VN' AS country",
        "if(id % 2 = 0, 'ios', 'android') AS os",
        "concat('App ', id div 2) AS app_name",
        "if(id % 4 < 2, 'Puzzle', 'Racing') AS category_id",
    )
    loads_df = listings_df.selectExpr("*", "explode(array(2, 3)) AS m").selectExpr(
        "xxhash64(app_id, os, m) AS load_id",
        *listings.LISTING_KEY,
        "make_date(2025, m, 1) AS period_date",
        "'monthly' AS granularity",
        "1L AS downloads",
        "if(app_id = '7' AND m = 3, 90000000L, pmod(hash(app_id, os, m), 9000)) AS revenue_cents",
        "'file' AS origin",
    )
    listings_df.write.parquet(str(input_dir / "app_listings.parquet"))
    loads_df.write.parquet(str(input_dir / "app_estimates.parquet"))
    given(spark, "rule_sets", *SAMPLE_RULES).write.parquet(
        str(input_dir / "rule_sets.parquet")
    )
    return Workspace(spark, input_dir, input_dir / "store")


def get_plan_nodes_at_scale(spark, build, task_bytes: str) -> list:
    """Run the query with `task_bytes` as the maximum partition size and return its plan nodes."""
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        df = build()
        assert df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def ranked_rows(spark, build, task_bytes: str) -> int:
    """Return how many rows the partial WindowGroupLimit emits for ranking across all tasks."""
    nodes = get_plan_nodes_at_scale(spark, build, task_bytes)
    limit_nodes = (node for node in nodes if node.nodeName() == "WindowGroupLimit")
    (partial_limit,) = (
        node for node in limit_nodes if node.mode().toString() == "Partial"
    )
    return partial_limit.metrics().apply("numOutputRows").value()


def test_ranked_row_count_is_independent_of_task_count(spark, crowded):
    count_ranked_rows = partial(
        ranked_rows, spark, lambda: Models(crowded).genre_concentration
    )
    assert count_ranked_rows("128k") == count_ranked_rows("512k") < 240


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def test_breakout_alerts_prune_apps_before_ranking(spark, crowded, written):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "128k"):
        alerts_df = market.breakout_alerts(spark, crowded.input_dir)
    assert collect_sorted_rows(
        alerts_df, "category", "month", "top1_app_name", "is_new_leader"
    ) == [("Racing", month(3), "App 7", True)]
    assert ranked_rows(spark, written.pop, "128k") < 240


def test_concentration_report_counts_all_apps_but_prunes_before_ranking(
    spark, crowded, written
):
    expected = reporting.report_concentration(spark, crowded.input_dir).collect()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "128k"):
        report_df = reporting.report_concentration(spark, crowded.input_dir)
    assert report_df.collect() == expected
    assert [row.app_count for row in expected] == [2000] * 4
    assert ranked_rows(spark, written.pop, "128k") < 240


@pytest.mark.parametrize(
    "kept", [(), ("app_category",), ("app_category", "category_standings")]
)
def test_top_app_name_lookup_keeps_app_table_off_hash_join_build_side(
    spark, crowded, kept
):
    models = Models(crowded).keep(*kept)

    def build():
        return concentration.compute_concentration(
            models.category_standings, models.app_category
        )

    get_shuffle_widths_at_scale(spark, build)
    name_join, *_ = (
        node
        for node in get_plan_nodes_at_scale(spark, build, "64k")
        if "Join" in node.nodeName()
    )
    assert name_join.nodeName() == "ShuffledHashJoin"
    assert "app_name" not in name_join.buildPlan().schema().toDDL()


def test_category_join_uses_shuffled_hash_join_with_smaller_partitions(spark, crowded):
    shuffles = get_shuffle_widths_at_scale(
        spark, lambda: Models(crowded).category_revenue
    )
    assert shuffles["app_id"] >= 2 * shuffles["app_id, country, os"] - 1
    nodes = get_plan_nodes_at_scale(
        spark, lambda: Models(crowded).category_revenue, "512k"
    )
    assert [node.nodeName() for node in nodes if "Join" in node.nodeName()] == [
        "ShuffledHashJoin"
    ]


def test_category_join_partitions_scale_with_build_side_larger_than_estimates(
    spark, log
):
    monthly_df = materialize(
        build_monthly_estimates(log).filter("month(month) < 7").coalesce(1), "monthly"
    )
    generated_df = spark.range(0, 9000, 1, 1).selectExpr(
        "string(id) app_id", "md5(string(id)) category"
    )
    categories_df = materialize(generated_df, "categories")
    shuffles = get_shuffle_widths_at_scale(
        spark, lambda: estimates.category_revenue(monthly_df, categories_df)
    )
    assert shuffles["app_id"] > 64


def make_conflicting_listings_df(spark, num_apps: int):
    """Build four conflicting listings per app. The first has no category and the second no name."""
    listings_df = spark.range(0, 4 * num_apps, 1, 2).selectExpr(
        "string(id div 4) AS app_id",
        "if(id % 4 < 2, 'TH', 'VN') AS country",
        "if(id % 2 = 0, 'android', 'ios') AS os",
        "if(id % 4 = 0, 'NaN', string(id % 4)) AS category_id",
        "if(id % 4 = 1, NULL, md5(string(id))) AS app_name",
        "string(id) AS unified_app_id",
    )
    return materialize(listings_df, "listings")


def test_app_category_rows_sorted_per_task_do_not_grow_with_input_size(spark):
    def get_listings_per_task(num_apps: int) -> float:
        build = partial(
            listings.app_category, make_conflicting_listings_df(spark, num_apps)
        )
        nodes = get_plan_nodes_at_scale(spark, build, "256k")
        sort_node = next(node for node in nodes if node.nodeName() == "Sort")
        return 4 * num_apps / sort_node.child().outputPartitioning().numPartitions()

    assert get_listings_per_task(8000) < 1.2 * get_listings_per_task(2000)


def test_repartitioned_app_category_takes_all_columns_from_one_listing(spark):
    listings_df = make_conflicting_listings_df(spark, 2000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "256k"):
        categories_df = listings.app_category(listings_df)
    expected = [(str(app_id), "1", None, str(4 * app_id + 1)) for app_id in range(2000)]
    assert sorted(map(tuple, categories_df.collect())) == sorted(expected)
    plan = (
        categories_df.select("app_id", "category")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "app_name" not in plan


def test_top_n_candidates_include_ties_small_groups_and_null_group(spark):
    scores_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id",
        "CASE WHEN id < 4 THEN 'few' WHEN id < 900 THEN 'tied' WHEN id < 2000 THEN 'many' END kind",
        "if(id BETWEEN 4 AND 899, 5, -pmod(hash(id), 700)) AS points",
    )
    scores_df = materialize(scores_df, "scores")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        candidates_df = contenders(scores_df, ["kind"], "points", 10, "id")
    row_counts = dict(candidates_df.groupBy("kind").count().collect())
    assert (row_counts["few"], row_counts["tied"]) == (4, 896)
    assert row_counts["many"] < 100 and row_counts[None] < 100
    get_top_10 = partial(
        top_rows,
        group=["kind"],
        order=[-scores_df.points, "id"],
        count=10,
        name="place",
    )
    assert set(get_top_10(candidates_df).collect()) == set(
        get_top_10(scores_df).collect()
    )


@pytest.mark.parametrize("last_month", [0, 11, 12])
def test_freshness_check_shuffles_only_loads_after_last_revenue_month(
    spark, log, last_month
):
    monthly_df = materialize(
        build_monthly_estimates(log).filter(f"month(month) <= {last_month}"), "monthly"
    )
    daily_df = materialize(log.replace("monthly", "daily", "granularity"), "daily")

    def build_latest_date():
        candidates_df = estimates.get_latest_revenue_candidates(
            estimates.current_estimates(daily_df), monthly_df
        )
        return candidates_df.filter("revenue_cents > 0").selectExpr("max(period_date)")

    assert build_latest_date().first()[0] == month(12)
    newer_row_count = daily_df.filter(f"month(period_date) > {last_month}").count()
    assert get_shuffle_row_counts(spark, build_latest_date)[0] <= max(
        newer_row_count, 100
    )


def test_category_app_count_avoids_extra_per_app_shuffle(spark, log, apps):
    monthly_df = materialize(build_monthly_estimates(log), "monthly")
    categories_df = listings.app_category(apps)
    for build in (concentration.genre_concentration, estimates.category_revenue):
        shuffles = get_shuffle_widths_at_scale(
            spark, partial(build, monthly_df, categories_df)
        )
        assert set(shuffles) == {"app_id", "category, country, month"}


def test_materialized_estimates_are_sorted_by_listing_within_files(
    spark, log, tmp_path
):
    models = Models(create_workspace(spark, tmp_path, rule_sets=SAMPLE_RULES))
    models.use(app_estimates=estimates.current_estimates(log)).keep("monthly_estimates")
    for path in models.monthly_estimates.inputFiles():
        rows = spark.read.parquet(path).collect()
        assert rows == sorted(rows)


@pytest.fixture
def two_charting_apps(spark, tmp_path):
    """Return models for two apps with revenue and chart ranks. The publisher owns the first."""
    estimate_fields = {
        "period_date": month(1),
        "downloads": 10,
        "revenue_cents": 10_000,
    }
    chart_fields = {
        "chart_date": month(1),
        "chart_type": "topgrossing",
        "chart_rank": 3,
    }
    listing_keys = [{"app_id": app_id, "country": "VN", "os": "ios"} for app_id in "ab"]
    workspace = create_workspace(
        spark,
        tmp_path,
        company_games=[{"product_code": "P", "unified_app_id": "a"}],
        launch_revenue=[{"product_code": "P", "ob_date": month(1), "m0": 2000}],
        app_listings=[key | {"unified_app_id": key["app_id"]} for key in listing_keys],
        app_estimates=[key | estimate_fields for key in listing_keys],
        chart_ranks=[key | chart_fields for key in listing_keys],
        rule_sets=SAMPLE_RULES,
    )
    return Models(workspace)


def test_benchmarks_rank_only_mapped_apps(two_charting_apps):
    assert [
        row.unified_app_id for row in two_charting_apps.own_grossing_rank.collect()
    ] == ["a"]
    assert [
        row.best_rank for row in two_charting_apps.rank_implied_revenue.collect()
    ] == [3]


def test_rpd_model_is_materialized_for_downstream_reuse(two_charting_apps):
    rpd_df = two_charting_apps.keep(*COMPOSITE_STEPS).rpd_model
    assert "Window" not in rpd_df._jdf.queryExecution().optimizedPlan().toString()
    assert [row.lifetime_rpd_usd for row in rpd_df.collect()] == [10]


def test_market_share_and_concentration_read_materialized_standings(two_charting_apps):
    assert "category_standings" in SCORECARD_STEPS
    models = two_charting_apps.keep("category_standings")
    for df in (models.market_share, models.genre_concentration):
        assert not any("app_estimates" in path for path in df.inputFiles())
