"""Tests for streaming jobs with late, duplicate and malformed input, and for crash recovery."""

import logging
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from storegauge.storage.table import Table
from storegauge.streaming import backfill
from storegauge.streaming.category_totals import track_category_revenue
from storegauge.streaming.chart_careers import track_chart_careers
from storegauge.streaming.ingest import follow_responses
from storegauge.streaming.landing import LandingZone
from tests.helpers import (
    month,
    make_response,
    collect_sorted_rows,
    create_workspace,
    write_input,
)


@pytest.fixture
def landing(tmp_path):
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def land(tmp_path):
    file_counter = count()

    def write_landing_file(table, *rows, folder="landing"):
        write_input(tmp_path / folder / f"{next(file_counter)}.parquet", table, rows)

    return write_landing_file


def run_with_crash_before_checkpoint(job, *job_args):
    """Run a job, forcing it to fail after the batch is written but before the checkpoint commit."""

    def inject_failure(write_method):
        def write_then_raise(table, *args, **kwargs):
            write_method(table, *args, **kwargs)
            raise RuntimeError("stopped for the test")

        return write_then_raise

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", inject_failure(Table.upsert))
        patch.setattr(Table, "append", inject_failure(Table.append))
        job(*job_args)


def record(**metrics):
    return {"app_id": "a", "country": "VN", "date": "2020-01-01"} | metrics


def test_sales_ingestion_handles_late_duplicate_and_malformed_responses(
    spark, tmp_path, landing, land
):
    existing_rows = [
        {"app_id": app_id, "period_date": month(1, 2020), "downloads": 1}
        for app_id in "ab"
    ]
    workspace = create_workspace(spark, tmp_path, app_estimates=existing_rows)
    latest_response = make_response("sales", [record(units=9)], response_id=9)
    land("api_responses", latest_response)
    run_with_crash_before_checkpoint(
        follow_responses, workspace, landing, ["app_estimates"]
    )
    # The truncated response body is synthetic.
    land(
        "api_responses",
        make_response("sales", '[{"app_id"', response_id=10),
        latest_response,
    )
    land("api_responses", make_response("sales", [record(units=5)], response_id=5))
    follow_responses(workspace, landing, ["app_estimates"])
    assert collect_sorted_rows(
        workspace.read("app_estimates"), "app_id", "downloads", "origin"
    ) == [
        ("a", 9, "api"),
        ("b", 1, "file"),
    ]


def test_late_chart_does_not_overwrite_newer_chart_for_same_day(
    spark, tmp_path, landing, land
):
    workspace = create_workspace(spark, tmp_path)

    def make_chart(response_id, country, *app_ids):
        feed = {"feed": {"results": [{"id": app_id} for app_id in app_ids]}}
        return make_response(
            "public_charts", feed, country=country, response_id=response_id
        )

    land(
        "api_responses",
        make_chart(5, "vn", "a", "b"),
        make_chart(6, "sg", "c", "d"),
        make_chart(7, "th", "e"),
    )
    follow_responses(workspace, landing, ["public_charts"])
    land(
        "api_responses",
        make_chart(4, "vn", "late"),
        make_chart(8, "sg", "new"),
        make_chart(9, "th"),
    )
    follow_responses(workspace, landing, ["public_charts"])
    stored_rows = collect_sorted_rows(
        workspace.read("public_charts"), "country", "app_id"
    )
    assert stored_rows == [("SG", "new"), ("TH", "e"), ("VN", "a"), ("VN", "b")]


def test_restatement_retracts_previous_revenue(spark, tmp_path, landing, land):
    listings = [{"app_id": app_id, "category_id": "RPG"} for app_id in "ab"]
    workspace = create_workspace(spark, tmp_path, app_listings=listings)

    def make_estimate(load_id, app_id, revenue_cents):
        return {
            "load_id": load_id,
            "app_id": app_id,
            "period_date": month(1),
            "revenue_cents": revenue_cents,
        }

    def run_and_collect_totals():
        track_category_revenue(workspace, landing)
        return collect_sorted_rows(
            workspace.read("live_category_revenue"), "revenue_cents", "row_count"
        )

    land(
        "app_estimates",
        make_estimate(2, "a", 100),
        make_estimate(3, "b", 50),
        make_estimate(4, "unlisted", 7),
    )
    assert run_and_collect_totals() == [(150, 2)]
    initial_files = set(workspace.read("categorized_estimates").inputFiles())
    land("app_estimates", make_estimate(5, "a", None), make_estimate(1, "b", 999))
    run_with_crash_before_checkpoint(track_category_revenue, workspace, landing)
    assert run_and_collect_totals() == [(50, 2)]
    assert initial_files < set(workspace.read("categorized_estimates").inputFiles())


def test_chart_careers_are_idempotent_on_batch_replay(spark, tmp_path, landing, land):
    workspace = create_workspace(spark, tmp_path)

    def make_rank_rows(*month_rank_pairs):
        return [
            {"app_id": "a", "chart_date": month(n), "chart_rank": rank}
            for n, rank in month_rank_pairs
        ]

    land("chart_ranks", *make_rank_rows((3, 4), (4, 30), (5, None)))
    track_chart_careers(workspace, landing)
    land("chart_ranks", *make_rank_rows((1, 12), (2, 4)))
    run_with_crash_before_checkpoint(track_chart_careers, workspace, landing)
    track_chart_careers(workspace, landing)
    (chart_summary,) = collect_sorted_rows(workspace.read("chart_careers"))
    assert chart_summary[5:] == (month(1), month(4), 30, 4, month(2), 4, 2)


def test_backfill_resumes_and_blocks_analytics_until_complete(
    spark, tmp_path, landing, land, caplog
):
    workspace = create_workspace(spark, tmp_path)

    def run_and_count_batches(**options):
        caplog.clear()
        with caplog.at_level(logging.INFO, "storegauge"):
            backfill.run_backfill(workspace, landing, run_id="nightly", **options)
        assert backfill.is_backfill_complete(workspace, landing, "nightly")
        return caplog.text.count("After batch")

    land("api_responses", make_response("active_users", [record(mau=7)], response_id=2))
    assert not backfill.is_backfill_complete(workspace, landing, "nightly")
    assert run_and_count_batches() == 1

    land(
        "api_responses",
        make_response("active_users", [record(mau=1, dau=3)], response_id=1),
    )
    land("api_responses", make_response("retention", [record(d1=40)], response_id=3))
    assert not backfill.is_backfill_complete(workspace, landing, "nightly")
    run_with_crash_before_checkpoint(backfill.run_backfill, workspace, landing)
    with pytest.raises(backfill.BackfillIncomplete):
        backfill.run_analytics_after_backfill(workspace, landing, month(1), "nightly")

    for options, expected_batches in (({}, 2), ({}, 0), ({"reset": True}, 3)):
        assert run_and_count_batches(**options) == expected_batches
        active_users = collect_sorted_rows(
            workspace.read("active_users"), "time_period", "active_users"
        )
        assert active_users == [("day", 3), ("month", 7)]
        assert collect_sorted_rows(workspace.read("app_retention"), "retention_d1") == [
            (40.0,)
        ]


@pytest.mark.parametrize(
    ("job", "log", "row", "table"),
    [
        (
            partial(follow_responses, tables=["app_ratings"]),
            "api_responses",
            make_response("ratings", [record()]),
            "app_ratings",
        ),
        (
            track_category_revenue,
            "app_estimates",
            {"app_id": "a", "period_date": month(1)},
            "live_category_revenue",
        ),
        (
            track_chart_careers,
            "chart_ranks",
            {"app_id": "a", "chart_date": month(1), "chart_rank": 1},
            "chart_careers",
        ),
    ],
    ids=["responses", "estimates", "charts"],
)
def test_next_run_rebuilds_truncated_table(
    spark, tmp_path, landing, land, job, log, row, table
):
    workspace = create_workspace(
        spark, tmp_path, app_listings=[{"app_id": "a", "category_id": "RPG"}]
    )
    land(log, row)
    job(workspace, landing)
    (original_row,) = collect_sorted_rows(workspace.read(table))
    workspace.table(table).clear()
    for reset in (False, True):
        job(workspace, landing, reset=reset)
        assert collect_sorted_rows(workspace.read(table)) == [original_row]
