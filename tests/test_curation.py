"""Tests for game-to-app mapping and registry curation, using hand-written cases."""

import random
from datetime import date

from storegauge.operators import curation, diagnostics, identity, mapping
from tests.helpers import make_df, given, month, collect_sorted_rows, sample_rules


def game(name, **columns):
    return {"product_code": f"K : {name}", "product_name": name} | columns


def test_mapping_candidates_match_substrings_and_are_ordered_by_name(spark):
    games_df = given(
        spark,
        "company_games",
        game("MOON of Aé-harbor"),
        game("Moon", unified_app_id="mapped"),
        game("Ox"),
        game(None),
    )
    app_names = [
        "Honeymoon Harbor",
        "Moonlight",
        "harbors",
        "Zed Moon",
        "Éclair moon",
        "Ox",
        None,
    ]
    listings_df = given(
        spark,
        "app_listings",
        *({"app_id": f"a{n}", "app_name": name} for n, name in enumerate(app_names)),
        {"app_id": "copy", "app_name": "Moonlight"},
        {"app_id": "known", "app_name": "Moonlight", "unified_app_id": "u1"},
    )
    candidates_df = mapping.mapping_candidates(games_df, listings_df)
    assert collect_sorted_rows(
        candidates_df, "candidate_no", "app_name", "unified_app_id"
    ) == [
        (1, "Honeymoon Harbor", None),
        (2, "Moonlight", "u1"),
        (3, "Moonlight", None),
        (4, "Zed Moon", None),
        (5, "harbors", None),
    ]


def test_name_matching_ignores_stop_words(spark):
    games_df = given(
        spark,
        "company_games",
        *(
            game(name, unified_app_id="u")
            for name in ("Moon Mobile", "The STAR", "Star:")
        ),
        game(None, unified_app_id="u", market=None),
    )
    listings_df = given(
        spark,
        "app_listings",
        *(
            {"app_id": "1", "country": country, "unified_app_id": "u"}
            for country in ("VN", "SG")
        ),
    )
    chart_df = make_df(
        spark,
        "app_id string, app_name string, chart_rank int, country string",
        [("1", "Star Mobile", 4, "TH")] * 2,
    )
    mismatches_df = mapping.mapping_name_mismatches(games_df, listings_df, chart_df)
    assert collect_sorted_rows(
        mismatches_df, "product_name", "market", "chart_rank"
    ) == [
        (None, None, 4),
        ("Moon Mobile", "Vietnam", 4),
        ("Star:", "Vietnam", 4),
    ]


def test_assign_genres_uses_first_matching_pattern(spark):
    games_df = given(
        spark,
        "company_games",
        game("Moon Harbor"),
        game("Tân Kiếm"),
        game("Tan Kiem"),
        game("Moon", genre=""),
        game(None),
    )
    assigned_df = curation.assign_genres(games_df, sample_rules(spark))
    assert collect_sorted_rows(assigned_df, "game_id", "genre", "outcome") == [
        (1, "RPG", "assigned"),
        (2, "Wuxia", "assigned"),
        (3, None, "unmatched"),
        (4, "", "kept"),
        (5, None, "unmatched"),
    ]


def test_latest_edit_sets_or_clears_game_setting(spark):
    settings = {"benchmark_valid_to": month(1), "iap_pct_override": 0.5}
    games_df = given(
        spark, "company_games", *(game(name, **settings) for name in "ABC")
    )
    edits_df = given(
        spark,
        "game_edits",
        {"kind": "cutoff", "product_name": "A", "valid_to": month(5)},
        {"kind": "cutoff", "product_name": "A", "valid_to": None},
        {"kind": "override", "product_name": "B", "iap_pct": 0.0},
        {"kind": "deny", "product_name": "C", "market": "Elsewhere"},
        {"kind": "override", "product_name": "C", "market": None},
        {"kind": "deny", "product_name": "c"},
    )
    edited_df = curation.apply_game_settings(games_df, edits_df)
    assert collect_sorted_rows(edited_df, "product_name", *settings, "is_edited") == [
        ("A", None, 0.5, True),
        ("B", month(1), 0.0, True),
        ("C", month(1), 0.5, False),
    ]
    assert collect_sorted_rows(
        curation.find_unmatched_edits(games_df, edits_df), "edit_id"
    ) == [(5,), (6,)]


def test_revenue_collapse_sets_cutoff_to_previous_month(spark):
    revenue_histories = {
        "new": [100, 100, 100, 10],
        "set": [100, 100, 100, 10],
        "edge": [100, 100, 20],
    }
    benchmark_df = make_df(
        spark,
        "product_code string, market string, month date, actual_usd double",
        [
            (code, "Vietnam", month(n), float(usd))
            for code, history in revenue_histories.items()
            for n, usd in enumerate(history, start=1)
        ],
    )
    games_df = given(
        spark,
        "company_games",
        {"product_code": "new"},
        {"product_code": "set", "benchmark_valid_to": date(2025, 9, 9)},
        {"product_code": "edge"},
    )
    cutoffs_df = diagnostics.revenue_collapse_cutoffs(benchmark_df, games_df)
    assert collect_sorted_rows(cutoffs_df.drop("market", "median_actual_usd")) == [
        ("edge", None, None, False),
        ("new", month(4), month(3), True),
        ("set", month(4), date(2025, 9, 9), False),
    ]


def test_identity_clusters_match_reference_connected_components(spark):
    rng = random.Random(5)
    edges = [
        (f"link{n}", f"chain{n + offset:03}") for n in range(300) for offset in (0, 1)
    ]
    edges += [("everywhere", f"star{n}") for n in range(200)]
    edges += [(f"a{rng.randrange(150)}", f"u{rng.randrange(150)}") for _ in range(170)]
    invalid_edges = [("", "u1"), ("", "chain000"), ("link0", ""), ("everywhere", None)]
    listings_df = given(
        spark,
        "app_listings",
        *(
            {"app_id": app_id, "unified_app_id": unified_id, "country": str(n)}
            for n, (app_id, unified_id) in enumerate(edges + invalid_edges)
        ),
    )
    expected = []
    unvisited = {unified_id for _, unified_id in edges}
    while unvisited:
        members, reachable = set(), {min(unvisited)}
        while reachable != members:
            members = reachable
            app_ids = {app_id for app_id, unified_id in edges if unified_id in members}
            reachable = {
                unified_id for app_id, unified_id in edges if app_id in app_ids
            }
        expected += [
            (member, min(members), len(members), len(app_ids)) for member in members
        ]
        unvisited -= members
    assert collect_sorted_rows(identity.build_identity_clusters(listings_df)) == sorted(
        expected
    )
