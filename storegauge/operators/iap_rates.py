"""Evaluate and refit IAP rates, the share of gross revenue paid through the app stores."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_null_safe, latest_per_key, union_by_name
from storegauge.functions.measures import ACCURATE_BELOW_PCT, percent_error
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.diagnostics import BAD_MAPPING_ERROR_PCT
from storegauge.storage.scratch import discard, materialize

# Genre and market determine configured_rate; it is included only to retain it after grouping.
_RATE_GROUP = ["genre_key", "market", "configured_rate"]


def iap_sensitivity(
    observations: DataFrame,
    multipliers: Sequence[float] = (0.25, 0.5, 0.75, 1.0),
    tolerance: float = 0.2,
) -> DataFrame:
    """Compute the implied IAP rate and the lowest-error multiplier per genre and market.

    Expects the output of ``accuracy.rate_observations``. Ties go to the smaller multiplier.
    """
    trials = {
        f"loss_{index}": float(multiplier)
        for index, multiplier in enumerate(multipliers)
    }
    rate = F.col("configured_rate")
    medians = exact_quantiles(
        observations.withColumns(
            {loss: _abs_error_at_rate(rate * k) for loss, k in trials.items()}
        ),
        _RATE_GROUP,
        {"implied_iap_pct": Quantile("implied_rate")}
        | {loss: Quantile(loss) for loss in trials},
    )
    loss_structs = [
        F.expr(f"struct({loss} AS loss, {k}d AS k)") for loss, k in trials.items()
    ]
    return medians.withColumn("best", F.array_min(F.array(*loss_structs))).select(
        "genre_key",
        "market",
        "sample_size",
        rate.alias("current_iap_pct"),
        "implied_iap_pct",
        F.col("best.k").alias("best_multiplier"),
        (rate * F.col("best.k")).alias("optimal_iap_pct"),
        F.col("best.loss").alias("median_abs_variance_pct"),
        (F.abs(F.col("implied_iap_pct") - rate) > rate * tolerance).alias(
            "needs_update"
        ),
    )


def rate_changes(sensitivity: DataFrame, min_sample: int = 2) -> DataFrame:
    """Return ``old_rate`` and ``new_rate`` for each genre and market that needs a rate update."""
    should_update = f"needs_update AND genre_key != '' AND sample_size >= {min_sample}"
    return sensitivity.filter(should_update).selectExpr(
        "genre_key",
        "market",
        "current_iap_pct AS old_rate",
        "implied_iap_pct AS new_rate",
    )


def refit_rates_until_stable(
    observations: DataFrame, max_error_pct: float = BAD_MAPPING_ERROR_PCT
) -> DataFrame:
    """Iteratively refit rates and drop likely mismapped games until no more are dropped.

    Returns each game with the iteration that dropped it, if any, and its final rate and median
    error. Each iteration refits only groups that lost a game, since the others would not change.
    """
    results, to_discard = [], []
    for iteration in count(1):
        observations = materialize(observations, "rate-observations")
        discard(*to_discard)
        to_discard = [observations]
        result = materialize(
            _fit_rates_and_flag_games(observations, max_error_pct), "rate-verdicts"
        )
        results.append(result.withColumn("pass_no", F.lit(iteration)))
        dropped = result.filter("drops")
        if dropped.isEmpty():
            break
        observations = join_null_safe(
            observations,
            dropped.select(*_RATE_GROUP).distinct(),
            _RATE_GROUP,
            "left_semi",
        ).join(dropped.select(*GAME_KEY), GAME_KEY, "left_anti")
    discard(*to_discard)
    return latest_per_key(union_by_name(results), GAME_KEY, "pass_no").selectExpr(
        *GAME_KEY,
        "genre_key",
        "if(drops, pass_no, NULL) AS dropped_round",
        "fitted_rate",
        "median_error_pct",
    )


def _abs_error_at_rate(rate: Column) -> Column:
    return F.abs(percent_error("estimate_usd", F.col("gross_usd") * rate))


def _fit_rates_and_flag_games(
    observations: DataFrame, max_error_pct: float
) -> DataFrame:
    """Fit each group's rate, then flag games with a high median error and no accurate month."""
    rates = exact_quantiles(
        observations, _RATE_GROUP, {"median_rate": Quantile("implied_rate")}
    ).selectExpr(
        *_RATE_GROUP, "if(sample_size > 1, median_rate, configured_rate) AS fitted_rate"
    )
    error = _abs_error_at_rate(F.col("fitted_rate"))
    # The month that defines the median rate has zero error, so remove floating-point noise.
    error = F.when(error < 1e-9, 0.0).otherwise(error)
    is_outlier = (F.col("median_error_pct") > max_error_pct) & (
        F.col("least_error") >= ACCURATE_BELOW_PCT
    )
    return (
        join_null_safe(observations, rates, _RATE_GROUP)
        .groupBy("product_code", *_RATE_GROUP, "fitted_rate")
        .agg(
            F.median(error).alias("median_error_pct"), F.min(error).alias("least_error")
        )
        .withColumn("drops", is_outlier)
    )
