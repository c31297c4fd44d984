"""Tests for parsing raw API responses. All bodies, including the malformed ones, are synthetic."""

import json
import logging

import pytest

from storegauge.queries.statements import get_equivalent_sql
from storegauge.sources import payloads, responses
from storegauge.sources.inputs import read_input
from tests.helpers import (
    NOON,
    given,
    month,
    make_response,
    collect_sorted_rows,
    run_sql,
    with_default_settings,
)

DEFAULT_DIMENSIONS = {"country": "VN", "date": "2025-01-01"}


@pytest.fixture(scope="module")
def spark(spark):
    return with_default_settings(spark)


def make_api_responses(spark, *rows):
    return given(spark, "api_responses", *rows)


def test_extracts_records_from_every_envelope_format(spark):
    entry = {"id": {"attributes": {"im:id": "e"}}}
    records_df = responses.extract_response_records(
        make_api_responses(
            spark,
            make_response(
                "sales", [{"app_id": "", "id": None, "ai": 7}, None, "stray"]
            ),
            make_response("top_charts", {"ranking": ["a", "", 12]}),
            make_response("retention", {"data": [], "results": [{"id": "r"}]}),
            make_response("retention", {"app_id": "lone", "d1": 3}),
            make_response("public_charts", {"feed": {"results": [], "entry": [entry]}}),
            make_response("app_metadata", [{"app_id": "second", "id": "first"}]),
            make_response(
                "sales", {"data": [{"app_id": "not this endpoint's envelope"}]}
            ),
            make_response("top_charts", {"ranking": ["a", "", 12]}, response_id=2),
        )
    )
    assert collect_sorted_rows(records_df, "response_id", "record_no", "app_id") == [
        (1, 1, "7"),
        (1, 2, None),
        (1, 3, None),
        (2, 1, "a"),
        (2, 2, None),
        (2, 3, "12"),
        (3, 1, "r"),
        (4, 1, "lone"),
        (5, 1, "e"),
        (6, 1, "first"),
    ]
    json_rows = collect_sorted_rows(
        records_df.filter("response_id <= 2"), "response_id", "record_no", "record_json"
    )
    assert [json.loads(record_json) for _, _, record_json in json_rows][1:] == [
        None,
        "stray",
        "a",
        "",
        12,
    ]


def test_parses_record_dates(spark):
    records = [
        {"date": "2025-01-01T09:00:00Z"},
        {"date": "", "d": "2025-02-01"},
        {"d": "soon"},
        {},
    ]
    records_df = responses.extract_response_records(
        make_api_responses(spark, make_response("sales", records))
    )
    assert collect_sorted_rows(records_df, "record_no", "record_date") == [
        (1, month(1)),
        (2, month(2)),
        (3, None),
        (4, NOON.date()),
    ]


def test_sample_records_equal_sql_and_distinguish_dollars_from_cents(spark, data_root):
    folder = data_root / "sf0.01"
    columns = (
        "response_id, record_no, endpoint, app_id, country, record_date, r::VARCHAR"
    )
    _, expected = run_sql(
        folder, f"SELECT {columns} FROM ({get_equivalent_sql('landed_records')})"
    )
    actual = responses.extract_response_records(
        read_input(spark, str(folder), "api_responses")
    ).collect()

    def normalize_rows(rows):
        return sorted((*row[:-1], json.dumps(json.loads(row[-1]))) for row in rows)

    assert normalize_rows(actual) == normalize_rows(expected)


def test_invalid_responses_are_reported_and_yield_no_records(spark, caplog):
    valid_body = '[{"app_id": "a"}]'
    cases = [
        (make_response("sales", None, http_status=None), "timeout"),
        (make_response("sales", valid_body, http_status=503), "http_error"),
        (make_response("sales", ""), "empty_body"),
        (make_response("sales", valid_body[:-1]), "malformed"),
        (make_response("sales", "<html>gone</html>"), "malformed"),
        (make_response("sales", valid_body + " trailing"), "malformed"),
        (make_response("sales", valid_body + "]"), "malformed"),
        (make_response("sales", f"{valid_body},{valid_body}"), "malformed"),
        (make_response("sales", valid_body + ',["end"]]'), "malformed"),
        (make_response("sales", "[{1: 2}]"), "malformed"),
        (make_response("sales", "[{'app_id': 1}]"), "malformed"),
        (make_response("sales", '[{"units": 01}]'), "malformed"),
        (make_response("sales", '[{"units": NaN}]'), "malformed"),
        (make_response("retention", '{"app_id": "a"}}'), "malformed"),
        (make_response("sales", "[]"), "no_records"),
        (make_response("sales", "null"), "no_records"),
        (
            make_response("retention", {"data": "[1]", "results": {}, "app_id": ""}),
            "no_records",
        ),
    ]
    invalid_df = make_api_responses(spark, *(row for row, _ in cases))
    valid_df = make_api_responses(
        spark, make_response("sales", valid_body, response_id=99)
    )
    with caplog.at_level(logging.WARNING):
        assert responses.extract_response_records(invalid_df).isEmpty()
        assert (
            responses.extract_response_records(invalid_df.union(valid_df)).count() == 1
        )
    assert caplog.text.count("'malformed': 11") == 2
    problems = collect_sorted_rows(
        responses.get_rejected_responses(invalid_df), "response_id", "problem"
    )
    assert [problem for _, problem in problems] == [problem for _, problem in cases]


def test_rejected_response_retains_all_request_parameters(spark):
    request = {
        "country": "VN",
        "granularity": "daily",
        "chart_type": "free",
        "category_id": "7",
    }
    rejected_df = responses.get_rejected_responses(
        make_api_responses(spark, make_response("top_charts", "", **request))
    )
    assert collect_sorted_rows(rejected_df, *request) == [tuple(request.values())]


def test_parses_very_large_bodies(spark):
    def make_body(num_records, note_length):
        return [{"id": i, "note": "x" * note_length} for i in range(num_records)]

    large_responses = (
        make_response("app_metadata", make_body(1500, 100_000), country="VN"),
    )
    large_responses += (
        make_response("app_metadata", make_body(2, 21_000_000), country="SG"),
    )
    listings_df = payloads.app_listings(make_api_responses(spark, *large_responses))
    assert collect_sorted_rows(listings_df.groupBy("country").count()) == [
        ("SG", 2),
        ("VN", 1500),
    ]


def test_duplicate_json_keys_use_last_value_without_dropping_records(spark):
    body = """[{"id": "a", "cc": "VN", "units": 1, "units": 2, "extra": {"k": 1, "k": 2}},
        {"id": "b", "cc": "VN", "units": 3}]"""
    sales_df = payloads.sales_estimates(
        make_api_responses(spark, make_response("sales", body))
    )
    assert collect_sorted_rows(sales_df, "app_id", "downloads") == [("a", 2), ("b", 3)]


def test_json_values_round_trip_unchanged(spark):
    edge_cases = [
        "12|",
        "|",
        '"|a"',
        "a\\",
        '{"b": 1}',
        "true",
        "-",
        "é🐉\n",
        True,
        -1.5e-7,
        [1, "1"],
    ]
    elements = [*edge_cases, {'k"1|": 2': edge_cases, "|": {"5": None}, "id": "7|"}]
    records_df = responses.extract_response_records(
        make_api_responses(spark, make_response("sales", elements))
    )
    rows = collect_sorted_rows(records_df, "record_no", "record_json", "app_id")
    assert [json.loads(record_json) for _, record_json, _ in rows] == elements
    assert rows[-1][2] == "7|"


def test_parses_revenue_units_and_device_splits(spark):
    cases = [
        ('"revenue": 12, "units": 3.9', 3, 12),
        ('"revenue": 12.0, "units": "4"', 4, 1200),
        ('"revenue": "12", "units": 0, "downloads": 5', 5, 1200),
        ('"revenue": 19.99, "units": "many", "iu": 1, "au": "", "u": 2', 3, 1999),
        ('"revenue": -0.019, "units": true', 0, -1),
        ('"revenue": 0, "ir": 3, "ar": 4', 0, 7),
        ('"revenue": null, "revenue_cents": 250, "r": 9', 0, 250),
        ('"ir": 3, "ar": 1.5', 0, 153),
        ('"note": "no figures"', 0, 0),
        ('"revenue": 0.09999999999999999', 0, 9),
        ('"revenue": "0.29999999999999999"', 0, 29),
        (f'"revenue": -1.{"9" * 30}, "units": 2.{"9" * 60}', 2, -199),
        (f'"revenue": 0.{"0" * 50}1, "r": 5, "units": 0.0e3, "u": 6', 6, 0),
        ('"revenue": 1.2345E+2, "units": 2e3', 2000, 12345),
        ('"revenue": 9.999999999999999e-2, "units": 1e-999', 0, 9),
    ]
    records = (
        f'{{"app_id": {n}, "cc": "VN", {fields}}}'
        for n, (fields, _, _) in enumerate(cases)
    )
    sales_df = payloads.sales_estimates(
        make_api_responses(spark, make_response("sales", f"[{', '.join(records)}]"))
    )
    assert collect_sorted_rows(
        sales_df, "app_id", "downloads", "revenue_cents"
    ) == sorted(
        (str(n), downloads, cents) for n, (_, downloads, cents) in enumerate(cases)
    )


def test_later_record_without_user_count_does_not_overwrite_earlier_value(spark):
    users_df = payloads.active_users(
        make_api_responses(
            spark,
            make_response("active_users", [{"id": "a", "dau": 5, "wau": 6, "mau": 7}]),
            make_response(
                "active_users", [{"id": "a", "dau": 0, "wau": "9", "active_users": 8.8}]
            ),
        )
    )
    assert collect_sorted_rows(users_df, "country", "time_period", "active_users") == [
        ("", "day", 0),
        ("", "month", 8),
        ("", "week", 6),
    ]


def test_retention_preserves_zeros_and_uses_only_latest_record(spark):
    records = [
        {"id": "a", "d30": 9},
        {
            "id": "a",
            "est_retention_d1": 0,
            "day_1": 40,
            "day_7": "",
            "d7": 12.5,
            "month_3": 2,
        },
    ]
    retention_df = payloads.app_retention(
        make_api_responses(spark, make_response("retention", records))
    )
    retention_columns = (
        "retention_d1",
        "retention_d7",
        "retention_d30",
        "retention_m3",
    )
    assert collect_sorted_rows(retention_df, *retention_columns) == [
        (0.0, 12.5, None, 2.0)
    ]
    fractional_df = make_api_responses(
        spark, make_response("retention", [{"id": "a", "d1": 0.25}])
    )
    assert collect_sorted_rows(
        payloads.app_retention(fractional_df, scale=100), "retention_d1"
    ) == [(25.0,)]


def test_ratings_and_ads_keep_latest_record_per_key(spark):
    base_record = DEFAULT_DIMENSIONS | {"id": "a"}
    ratings = [
        base_record | {"rating_avg": 1, "ratings_count": 5},
        base_record | {"rating_avg": 4.5},
    ]
    ads = [
        base_record | {"network": "X", "ad_count": count, "impression_share": 0.5}
        for count in (1, 0)
    ]
    responses_df = make_api_responses(
        spark,
        make_response("ratings", ratings),
        make_response("ad_intel", [*ads, base_record, {"id": "b"}]),
    )
    assert collect_sorted_rows(
        payloads.app_ratings(responses_df), "rating_avg", "ratings_count"
    ) == [(4.5, None)]
    assert collect_sorted_rows(
        payloads.ad_activity(responses_df), "network", "ad_count", "impression_share"
    ) == [
        ("", None, None),
        ("X", 0, 0.5),
    ]


def test_store_and_genre_totals_use_different_category_field_precedence(spark):
    record = DEFAULT_DIMENSIONS | {
        "category": 91,
        "category_id": "RPG",
        "revenue": "5",
        "ir": 2,
        "units": 3,
        "na": 4,
    }
    uncategorized_record = DEFAULT_DIMENSIONS | {"category": 0, "ca": ""}
    totals_df = payloads.market_totals(
        make_api_responses(
            spark,
            make_response("store_totals", [record, uncategorized_record]),
            make_response("genre_totals", [record]),
        )
    )
    columns = (
        "kind",
        "category_id",
        "category_name",
        "revenue_cents",
        "downloads",
        "num_apps",
    )
    assert collect_sorted_rows(totals_df, *columns) == [
        ("genre", "RPG", "", 2, 3, 4),
        ("store", "91", None, 2, 3, None),
    ]


def test_empty_app_id_still_occupies_a_chart_rank(spark):
    chart_params = {"country": "VN", "chart_type": "topgrossing", "category_id": "1"}
    ranks_df = payloads.chart_ranks(
        make_api_responses(
            spark,
            make_response("top_charts", [{"id": "c"}, {"id": "old"}], **chart_params),
            make_response(
                "top_charts", {"ranking": ["a", "", "c", "a"]}, **chart_params
            ),
            make_response("top_charts", {"ranking": ["nowhere"]}),
        )
    )
    assert collect_sorted_rows(ranks_df, "app_id", "chart_rank") == [
        ("a", 1),
        ("c", 3),
        ("old", 2),
    ]


def test_latest_valid_feed_replaces_entire_public_chart(spark):
    entry = {"id": {"attributes": {"im:id": "b"}}, "im:name": {"label": "Moon"}}
    chart_df = payloads.public_charts(
        make_api_responses(
            spark,
            make_response(
                "public_charts", {"feed": {"results": [{"id": "a"}]}}, country="VN"
            ),
            make_response(
                "public_charts", {"feed": {"entry": [{}, entry, entry]}}, country="vn"
            ),
            make_response(
                "public_charts", {"feed": {"results": [{"id": ""}]}}, country="vn"
            ),
        )
    )
    columns = ("country", "app_id", "chart_rank", "app_name", "publisher_name")
    assert collect_sorted_rows(chart_df, *columns) == [("VN", "b", 2, "Moon", "")]
