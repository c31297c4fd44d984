"""Fit revenue signal weights and cross-validate them on held-out games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.fitting import (
    solve_nonnegative_ridge,
    build_normal_equations,
    roll_up_normal_equations,
)
from storegauge.functions.measures import percent_error, positive_or_null
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import GAME_KEY
from storegauge.storage.scratch import materialize

# Maps each signal column of the composite estimate to its weight column.
SIGNAL_WEIGHTS = {
    "calibrated_usd": "revenue_weight",
    "download_usd": "downloads_weight",
    "rank_estimate_usd": "rank_weight",
}

_FIT_KEY = ["signals_used", "fold"]


def learn_signal_weights(
    composite: DataFrame,
    games: DataFrame,
    num_folds: int = 5,
    ridge_penalty: float = 0.001,
) -> DataFrame:
    """Cross-validate signal weights. For each signal set and ``fold`` of games, return the weights
    trained on the other folds and the median held-out error of the learned and fixed blends.

    Residuals are scaled by the larger of the actual and the fixed blend, so that neither large
    games nor incorrect mappings dominate the fit. The weights are null without training rows.

    All fits share a single aggregation over the rows. There is one fit per fold for each of at
    most eight signal sets, so the weights are small enough to broadcast.
    """
    signals = {name: F.zeroifnull(positive_or_null(name)) for name in SIGNAL_WEIGHTS}
    fold = F.pmod("game_id", F.lit(num_folds)).cast("int").alias("fold")
    samples = composite.filter("actual_usd > 0").join(
        games.select(*GAME_KEY, fold), GAME_KEY
    )
    samples = samples.withColumns(signals)

    scale = F.greatest("actual_usd", "composite_mid_usd")
    scaled = samples.withColumns(
        {name: F.col(name) / scale for name in (*signals, "actual_usd")}
    )
    other_folds = F.expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold))")
    fold_equations = build_normal_equations(
        scaled, _FIT_KEY, list(signals), "actual_usd"
    )
    train_equations = roll_up_normal_equations(
        fold_equations.withColumn("fold", other_folds), _FIT_KEY, len(signals)
    )
    fits = F.broadcast(
        materialize(
            solve_nonnegative_ridge(train_equations, ridge_penalty), "signal-weights"
        )
    )

    prediction = sum(
        F.col(name) * F.get("weights", i) for i, name in enumerate(signals)
    )
    errors = samples.join(fits, _FIT_KEY, "left").select(
        *_FIT_KEY,
        F.abs(percent_error(prediction, "actual_usd")).alias("learned"),
        F.abs(percent_error("composite_mid_usd", "actual_usd")).alias("fixed"),
    )
    medians = {
        "fixed_error_pct": Quantile("fixed"),
        "learned_error_pct": Quantile("learned"),
    }
    return (
        exact_quantiles(errors, _FIT_KEY, medians)
        .join(fits, _FIT_KEY, "left")
        .select(
            *_FIT_KEY,
            F.zeroifnull("samples").alias("train_rows"),
            F.col("sample_size").alias("test_rows"),
            *(
                F.get("weights", i).alias(name)
                for i, name in enumerate(SIGNAL_WEIGHTS.values())
            ),
            "learned_error_pct",
            "fixed_error_pct",
        )
    )
