"""Tests for the shared DataFrame and column functions against brute-force reference results."""

import random
from collections import defaultdict
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from storegauge.functions.frames import (
    broadcast_if_small,
    join_null_safe,
    join_salted,
    latest_per_key,
)
from storegauge.functions.measures import (
    accuracy_tier,
    uncertainty_weighted_mean,
    percent_error,
)
from storegauge.functions.quantiles import Quantile, exact_quantiles, quartiles
from storegauge.functions.ranking import with_dense_rank
from storegauge.functions.substrings import join_on_substring
from storegauge.functions.text import parse_date_prefix, to_number
from tests.helpers import (
    assert_same_rows,
    make_df,
    month,
    collect_sorted_rows,
    session_setting,
)


@pytest.fixture(scope="module")
def awkward_values():
    """Return edge-case groups: many ties, mixed signs, and extreme, near-equal or single values."""
    rng = random.Random(7)
    return {
        "hot": [5.0] * 900 + [rng.lognormvariate(2, 2) for _ in range(2000)],
        "signed": [rng.uniform(-50, 50) for _ in range(500)] + [0.0, -0.0] * 20,
        "extreme": [-1e300, -1e-300, 5e-324, 1e-300, 3.0, 1e300],
        "close": [1 + step * 1e-7 for step in range(40)],
        "single": [4.5],
        None: [1.0, 2.0],
    }


def make_key_value_df(spark, values_by_key):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return make_df(spark, "key string, value double", rows).repartition(5)


def test_quantiles_match_numpy(spark, awkward_values):
    df = make_key_value_df(
        spark, awkward_values | {"single": [4.5, None], "only nulls": [None]}
    )
    result_df = exact_quantiles(df, ["key"], quartiles("value", "low", "mid", "high"))
    expected = [
        (key, len(values), *map(float, np.quantile(values, [0.25, 0.5, 0.75])))
        for key, values in awkward_values.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_weighted_quantiles_use_nearest_rank(spark):
    rng = random.Random(3)
    rows = [
        (size, rng.random(), rng.choice([1, 2]))
        for size in range(1, 60)
        for _ in range(size)
    ]
    rows += [(0, float(value), 1) for value in range(40)]
    expanded_values = defaultdict(list)
    for key, value, weight in rows:
        expanded_values[key] += [value] * weight
    probabilities = ("0.025", "0.975")
    quantile_specs = {
        f"q{n}": Quantile("value", float(p), interpolate=False)
        for n, p in enumerate(probabilities)
    }
    df = make_df(spark, "key int, value double, weight int", rows)
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[ceil(Fraction(p) * len(values)) - 1]
                for p in probabilities
            ),
        )
        for key, values in expanded_values.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], quantile_specs, weight="weight").collect(),
        expected,
    )


def test_quantiles_of_empty_input_return_zero_count_and_null(spark):
    empty_df = make_df(spark, "value double", [])
    assert collect_sorted_rows(
        exact_quantiles(empty_df, [], {"median": Quantile("value")})
    ) == [(0, None)]


def test_dense_rank_across_value_buckets(spark, awkward_values):
    ranked_df = with_dense_rank(
        make_key_value_df(spark, awkward_values), ["key"], "value", "place"
    )
    expected = []
    for key, values in awkward_values.items():
        ranks = {
            value: rank for rank, value in enumerate(sorted(set(values))[::-1], start=1)
        }
        expected += [(key, value, ranks[value]) for value in values]
    assert_same_rows(ranked_df.collect(), expected)


def test_substring_join_matches_nested_loop_join(spark):
    rng = random.Random(11)

    def make_random_strings(count, max_length):
        return {
            "".join(rng.choices("abế🐉.", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    texts = make_random_strings(80, 12) | {"", "a" * 3000 + "b"}
    terms = make_random_strings(40, 4) | {"a" * 2000 + "b"}
    joined_df = join_on_substring(
        make_df(spark, "text string", [(None,), *zip(texts)]),
        "text",
        make_df(spark, "term string", zip(terms)),
        "term",
    )
    assert set(collect_sorted_rows(joined_df)) == {
        (text, term) for text in texts for term in terms if term in text
    }


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, seq int, a int",
        [("k", 1, 5), ("k", 2, None), ("k", 2, None), (None, 1, 7)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], "seq")) == [
        (None, 1, 7, 1),
        ("k", 2, None, 3),
    ]


def test_null_safe_and_salted_joins(spark):
    left_df = make_df(
        spark, "key string, n int", [(None, 0), *(("hot", n) for n in range(1, 50))]
    )
    right_df = make_df(
        spark, "key string, label string", [(None, "none"), ("hot", "x"), ("hot", "y")]
    )
    inner_join_rows = collect_sorted_rows(left_df.join(right_df, "key"))
    assert (
        collect_sorted_rows(join_salted(left_df, right_df, ["key"], salt_by="n"))
        == inner_join_rows
    )
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"])) == [
        (None, 0, "none"),
        *inner_join_rows,
    ]


def test_salted_join_spreads_hot_key_proportionally_across_partitions(spark):
    left_df = spark.range(6000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id AS n")
    with session_setting(spark, "spark.sql.shuffle.partitions", "100"):
        joined_df = join_salted(
            left_df, make_df(spark, "key long", [(-1,)]), ["key"], salt_by="n"
        )
        partition_ids = set(joined_df.select(F.spark_partition_id()).collect())
    assert 30 < len(partition_ids) <= 50


def test_broadcast_hint_is_applied_only_to_small_tables(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_number_and_date_parsing_is_strict(spark):
    texts = [
        "-12.5",
        "NaN",
        "1d",
        "1,204.50",
        "1e3",
        ".5",
        "7\n",
        "2025-02-01T09:00",
        "2025-02-30",
    ]
    parsed_df = make_df(
        spark, "text string", zip([*texts, "2025-2-1", "0000-01-01"])
    ).select(
        "text",
        to_number(F.col("text")).alias("n"),
        parse_date_prefix(F.col("text")).alias("d"),
    )
    assert collect_sorted_rows(parsed_df.dropna(how="all", subset=["n", "d"])) == [
        ("-12.5", -12.5, None),
        ("2025-02-01T09:00", None, month(2)),
    ]


def test_accuracy_tier_uses_rounded_percent_error(spark):
    cases = [
        (60.0, 100.0, "Unreliable"),
        (114.9, 100.0, "Accurate"),
        (114.96, 100.0, "Acceptable"),
        (139.9, 100.0, "Acceptable"),
        (140.0, 100.0, "Unreliable"),
        (150.0, 0.0, "Unknown"),
    ]
    df = make_df(spark, "estimate double, actual double", [case[:2] for case in cases])
    assert (
        collect_sorted_rows(
            df.select("*", accuracy_tier(percent_error("estimate", "actual")))
        )
        == cases
    )


def test_uncertainty_weighted_mean_ignores_nulls(spark):
    df = make_df(
        spark, "a double, b double", [(100.0, 190.0), (100.0, None), (None, None)]
    )
    assert collect_sorted_rows(
        df.select(uncertainty_weighted_mean(("a", 0.5), ("b", 0.4)))
    ) == [(None,), (100.0,), (150.0,)]
