"""Tests for name matching against a brute-force reference, and for the game auto-mapping job."""

import csv
import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storegauge.functions.similarity import (
    cosine_join,
    encode_trigram,
    build_weighted_sets,
)
from storegauge.operators import name_matching
from storegauge.operators.name_matching import compute_match_recall, name_matches
from storegauge.plans.auto_mapping import auto_map_games
from storegauge.storage.scratch import materialize
from storegauge.storage.table import Table
from tests.helpers import (
    SAMPLE_RULES,
    assert_same_rows,
    given,
    month,
    collect_sorted_rows,
    create_workspace,
)


def trigrams(name: str) -> set[str]:
    normalized_chars = (
        c if re.match("[LM]|Nd", unicodedata.category(c)) else " " for c in name.lower()
    )
    return {
        f" {word} "[i : i + 3]
        for word in "".join(normalized_chars).split()
        for i in range(len(word))
    }


def brute_force_matches(
    products: set[str], targets: set[tuple[str, str]]
) -> list[tuple]:
    doc_freq = Counter(trigram for _, name in targets for trigram in trigrams(name))

    def squared_norm(terms: set[str]) -> float:
        return sum(
            (1 + math.log((len(targets) + 1) / (doc_freq[t] + 1))) ** 2 for t in terms
        )

    rows = []
    target_trigrams = {name: trigrams(name) for _, name in targets}
    for product in products:
        product_trigrams, best_by_app = trigrams(product), {}
        for app, name in targets:
            norms = (
                math.sqrt(
                    squared_norm(product_trigrams) * squared_norm(target_trigrams[name])
                )
                or 1
            )
            candidate = (
                -round(
                    squared_norm(product_trigrams & target_trigrams[name]) / norms, 9
                ),
                app,
                name,
            )
            best_by_app[app] = min(best_by_app.get(app, candidate), candidate)
        ranked = sorted(
            candidate for candidate in best_by_app.values() if candidate[0] <= -0.5
        )[:5]
        rows += [
            (product, rank, app, name, -score)
            for rank, (score, app, name) in enumerate(ranked, 1)
        ]
    return rows


def make_listing_rows(targets) -> list[dict]:
    return [
        {"app_id": f"s{i}", "unified_app_id": app, "app_name": name}
        for i, (app, name) in enumerate(targets)
    ]


def test_name_matches_equal_brute_force(spark):
    rng = random.Random(8)
    words = [
        "Moon",
        "moons",
        "HARBOR",
        "harbour",
        "Saga",
        "Kiếm",
        "三国",
        "𠮷野",
        "é",
        "2",
        "II",
    ]

    def random_name():
        return rng.choice([" ", ": ", "_"]).join(
            rng.choices(words, k=rng.randint(1, 4))
        )

    long_name = " ".join(f"w{i}" for i in range(600))
    targets = {(f"u{rng.randrange(90)}", random_name()) for _ in range(160)}
    targets |= {(f"v{i}", "Moon Saga") for i in range(80)}
    targets |= {("u1", ""), ("u2", "?!"), ("u3", long_name)}
    products = {random_name() for _ in range(60)} | {
        "saga MOON",
        "",
        "?!",
        "Unheard Of",
        long_name[9:],
    }
    listings = make_listing_rows(
        [*targets, *targets, ("", "Moon"), (None, "Moon"), ("u4", None)]
    )
    games = [
        {"product_code": "P", "product_name": name}
        for name in [*products, *products, None]
    ]
    matches_df = name_matches(
        given(spark, "company_games", *games), given(spark, "app_listings", *listings)
    )
    expected = brute_force_matches(products, targets)
    assert_same_rows(
        [tuple(row) for row in matches_df.drop("is_current").collect()], expected
    )
    assert len(expected) > 250


def test_trigram_encoding_is_unique_and_preserves_sort_order(spark):
    chars = " aé三\uffdc𠮷\U000e01ef"
    trigram_rows = [(a + b + c,) for a in chars for b in chars for c in chars]
    encoded_df = spark.createDataFrame(trigram_rows, "trigram string").select(
        "*", encode_trigram("trigram")
    )
    codes = [code for _, code in sorted(encoded_df.collect())]
    assert codes == sorted(set(codes)) and len(codes) == len(trigram_rows)


def test_cosine_join_target_entries_contain_only_trigram_codes(spark, monkeypatch):
    entry_dtypes = []

    def cosine_join_spy(probes, targets, *args, **kwargs):
        entry_dtypes.append(dict(targets.dtypes)["entries"])
        return cosine_join(probes, targets, *args, **kwargs)

    monkeypatch.setattr(name_matching, "cosine_join", cosine_join_spy)
    games_df = given(spark, "company_games", {"product_name": "Moon Harbor"})
    listings_df = given(
        spark, "app_listings", *make_listing_rows([("u1", "Harbor Moon")])
    )
    assert collect_sorted_rows(
        name_matches(games_df, listings_df), "unified_app_id", "similarity"
    ) == [("u1", 1)]
    assert entry_dtypes == ["array<struct<feature:bigint>>"]


def test_feature_shared_by_all_sets_does_not_cause_cross_join(spark):
    feature_array = F.expr("array(struct(string(id), 5d), struct('shared', 1d))")
    features_df = spark.range(30_000).select(
        "id", F.inline(feature_array).alias("feature", "weight")
    )
    sets_df = build_weighted_sets(features_df)
    pairs_df = cosine_join(sets_df, sets_df, 0.5)
    assert not re.search(
        "Cartesian|NestedLoop", pairs_df._jdf.queryExecution().toString()
    )
    assert collect_sorted_rows(pairs_df.groupBy(F.expr("probe = target")).count()) == [
        (True, 30_000)
    ]


@pytest.mark.parametrize("block_features", [150, 10_000])
def test_cosine_join_finds_top_owners_at_any_block_size_without_a_join(
    spark, block_features
):
    rng = random.Random(4)
    feature_sets = [set(rng.sample(range(9), rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (n, n % 11, f, 1.0 + f % 3)
        for n, features in enumerate(feature_sets)
        for f in features
    ]
    features_df = spark.createDataFrame(
        rows, "id int, app int, feature int, weight double"
    )
    sets_df = materialize(build_weighted_sets(features_df, "app"), "sets")
    pairs_df = cosine_join(sets_df, sets_df, 0.5, 3, "app", block_features)

    def squared_norm(features: set[int]) -> int:
        return sum((1 + feature % 3) ** 2 for feature in features)

    expected = []
    for probe_id, probe in enumerate(feature_sets):
        best_by_app = {}
        for target_id, target in enumerate(feature_sets):
            cosine = round(
                squared_norm(probe & target)
                / math.sqrt(squared_norm(probe) * squared_norm(target)),
                9,
            )
            candidate = (-cosine, target_id % 11, target_id)
            best_by_app[target_id % 11] = min(
                best_by_app.get(target_id % 11, candidate), candidate
            )
        ranked = sorted(
            candidate for candidate in best_by_app.values() if candidate[0] <= -0.5
        )[:3]
        expected += [
            (probe_id, rank, app, match_id, -score)
            for rank, (score, app, match_id) in enumerate(ranked, 1)
        ]
    assert collect_sorted_rows(pairs_df, "probe", "rank", "owner", "target") == [
        row[:4] for row in expected
    ]
    assert sorted(row.cosine for row in pairs_df.collect()) == sorted(
        row[4] for row in expected
    )
    assert "Join" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_no_matches_when_either_input_is_empty(spark):
    games_df = given(spark, "company_games", {"product_name": "Moon Harbor"})
    listings_df = given(
        spark, "app_listings", *make_listing_rows([("u1", "Moon Harbor")])
    )
    assert name_matches(games_df.limit(0), listings_df).isEmpty()
    assert name_matches(games_df, listings_df.limit(0)).isEmpty()


def test_recall_counts_each_mapped_product_once(spark):
    apps = [("u1", "Moon Harbor"), ("u2", "Moon Harbor 2"), ("u3", "Iron Tide")]
    mappings = [("Moon Harbor", "u1"), ("Moon Harbor", "u9"), ("moon harbor", "u2")]
    mappings += [
        ("Sky Farm", "u3"),
        ("Iron Tide", "u3"),
        ("Iron Tides", ""),
        (None, "u3"),
    ]
    rows = ({"product_name": name, "unified_app_id": app} for name, app in mappings)
    games_df = given(spark, "company_games", *rows)
    matches_df = name_matches(
        games_df, given(spark, "app_listings", *make_listing_rows(apps))
    )
    assert collect_sorted_rows(
        matches_df.filter("is_current"), "product_name", "match_rank"
    ) == [
        ("Iron Tide", 1),
        ("Moon Harbor", 1),
        ("moon harbor", 2),
    ]
    assert collect_sorted_rows(compute_match_recall(games_df, matches_df)) == [
        (4, 50, 75)
    ]


def test_auto_mapping_stores_only_confident_matches_and_can_rerun_after_failure(
    spark, tmp_path
):
    app_names = [
        "Moon Harbor",
        "Iron Tide",
        "Twin Peak",
        "Twin Peak",
        "Sky Farm Deluxe",
        "Red Fox",
    ]
    product_names = [
        "Moon Harbor",
        "Iron Tide",
        "Twin Peak",
        "Sky Farm",
        "Red Fox",
        "Unheard Of",
    ]
    games = [{"product_code": name, "product_name": name} for name in product_names]
    games += [
        games[1] | {"market": "Straits", "unified_app_id": ""},
        {"product_code": "Kept", "product_name": "Moon Harbor", "unified_app_id": "u1"},
    ]
    # Every app earns $100, which implies gross revenue of $2,000 at Vietnam's 5% rate.
    gross_usd = {"Moon Harbor": 2000, "Iron Tide": 200, "Red Fox": 2000, "Kept": 1600}
    workspace = create_workspace(
        spark,
        tmp_path,
        company_games=games,
        app_listings=make_listing_rows(
            (f"u{i}", app_name) for i, app_name in enumerate(app_names)
        ),
        app_estimates=[
            {"app_id": f"s{i}", "period_date": month(1), "revenue_cents": 10_000}
            for i in range(len(app_names))
        ],
        launch_revenue=[
            {"product_code": code, "ob_date": month(1), "m0": usd}
            for code, usd in gross_usd.items()
        ],
        game_edits=[{"kind": "deny", "product_name": "Red Fox"}],
        rule_sets=SAMPLE_RULES,
    )
    original_replace = Table.replace

    def fail_on_company_games(table, df):
        assert table.spec.name != "company_games", "stopped for the test"
        original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AssertionError, match="stopped"
    ):
        patch.setattr(Table, "replace", fail_on_company_games)
        auto_map_games(workspace, tmp_path / "stopped")
    decisions_df = auto_map_games(workspace, tmp_path / "exports")

    evidence_columns = (
        "game_id",
        "candidate_id",
        "months",
        "accurate_months",
        "median_abs_variance_pct",
    )
    assert collect_sorted_rows(decisions_df, *evidence_columns, "outcome") == [
        (1, "u0", 1, 1, 0, "mapped"),
        (2, "u1", 1, 0, 900, "implausible"),
        (3, "u2", 0, 0, None, "uncertain"),
        (4, "u4", 0, 0, None, "uncertain"),
        (5, "u5", 1, 1, 0, "denied"),
        (6, None, 0, 0, None, "unmatched"),
        (7, "u1", 0, 0, None, "mapped"),
    ]
    mapped_games_df = (
        workspace.table("company_games").read().dropna(subset="unified_app_id")
    )
    assert collect_sorted_rows(mapped_games_df, "game_id", "unified_app_id") == [
        (1, "u0"),
        (7, "u1"),
        (8, "u1"),
    ]
    assert collect_sorted_rows(
        workspace.read("benchmark_accuracy"), "product_code", "accuracy_tier"
    ) == [
        ("Kept", "Acceptable"),
        ("Moon Harbor", "Accurate"),
    ]

    def read_export(name):
        files = sorted((tmp_path / "exports").glob(f"*/{name}/*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    assert [row["game_id"] for row in read_export("review")] == ["2", "4", "3", "6"]
    assert [list(row.values()) for row in read_export("summary")] == [
        ["before", "8", "1", "0", "1", "0", "0"],
        ["after", "8", "3", "1", "1", "0", "0"],
    ]
