"""Calibration factors that scale vendor estimates to actual store revenue, per genre and market."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, join_null_safe
from storegauge.functions.measures import percent_error
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.functions.sampling import poisson_bootstrap
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.listings import APP_MARKET_MONTH

GENRE_MARKET = ["genre", "market"]
MIN_SAMPLE = 2


def genre_or_unknown() -> Column:
    """Return the genre used for calibration, defaulting to ``Unknown`` when null."""
    return F.coalesce("genre", F.lit("Unknown"))


def calibration_median(benchmark: DataFrame) -> DataFrame:
    """Compute the median and mean actual-to-estimate ratio, including outliers."""
    ratios = _compute_ratios(benchmark)
    means = ratios.groupBy(*GENRE_MARKET).agg(F.avg("ratio").alias("mean_factor"))
    return (
        exact_quantiles(ratios, GENRE_MARKET, {"calibration_factor": Quantile("ratio")})
        .filter(F.col("sample_size") >= MIN_SAMPLE)
        .join(means, GENRE_MARKET)
        .select(*GENRE_MARKET, "calibration_factor", "mean_factor", "sample_size")
    )


def compute_weighted_ratios(
    benchmark: DataFrame,
    launch_months: int = 2,
    outlier_pct: float = 200,
    recent_months: int = 6,
) -> DataFrame:
    """Filter out launch months and outliers, then add the actual-to-estimate ``ratio`` and a
    ``weight`` of 2 for recent months and 1 otherwise."""
    filtered_ratios = _compute_ratios(benchmark).filter(
        (F.col("period") >= launch_months) & (F.abs("variance_pct") <= outlier_pct)
    )
    recency_cutoff = filtered_ratios.agg(
        F.add_months(F.max("month"), -recent_months)
    ).scalar()
    return filtered_ratios.withColumn(
        "weight", F.when(F.col("month") >= recency_cutoff, 2).otherwise(1)
    )


def calibration_weighted(
    benchmark: DataFrame,
    best_ranks: DataFrame,
    launch_months: int = 2,
    outlier_pct: float = 200,
    recent_months: int = 6,
) -> DataFrame:
    """Compute the weighted mean ratio and weighted 95% quantile interval per chart-rank bucket.

    Launch months and extreme outliers are excluded, and recent months have double weight. If there
    is no chart data, every row goes into a single ``all`` bucket.
    """
    group_cols = [*GENRE_MARKET, "rank_bucket"]
    ratios = compute_weighted_ratios(
        benchmark, launch_months, outlier_pct, recent_months
    )
    rank = F.col("best_rank")
    bucket = (
        F.when(rank <= 10, "top10")
        .when(rank <= 50, "top50")
        .when(rank <= 100, "top100")
        .when(best_ranks.exists(), "longtail")
        .otherwise("all")
    )
    ranked_ratios = join_hot_keys(ratios, best_ranks, APP_MARKET_MONTH, "left")
    ranked_ratios = ranked_ratios.withColumn("rank_bucket", bucket)
    factors = ranked_ratios.groupBy(*group_cols).agg(
        F.count("*").alias("sample_size"),
        F.expr("sum(ratio * weight) / sum(weight) AS calibration_factor"),
    )
    bounds = {
        "interval_low": Quantile("ratio", 0.025, interpolate=False),
        "interval_high": Quantile("ratio", 0.975, interpolate=False),
    }
    intervals = exact_quantiles(
        ranked_ratios, group_cols, bounds, weight="weight"
    ).drop("sample_size")
    return factors.filter(F.col("sample_size") >= MIN_SAMPLE).join(
        intervals, group_cols
    )


def calibration_uncertainty(
    ratios: DataFrame,
    prior_games: float = 5,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the uncertainty of the weighted mean ratio per genre and market.

    ``ratios`` is the output of ``compute_weighted_ratios``. ``shrunk_factor`` shrinks the mean
    toward the market-wide factor, which is weighted as ``prior_games`` additional games. The
    interval is a bootstrap percentile interval for that factor at the given ``confidence``. Whole
    games are resampled because errors are correlated across a game's months. Games are aggregated
    first, so the cost of resampling does not depend on history length.
    """
    game_totals = ratios.groupBy("genre", *GAME_KEY).agg(
        F.expr("sum(ratio * weight) AS total"), F.sum("weight").alias("weight")
    )
    market_window = Window.partitionBy("market", "resample")
    factors = {
        "raw_factor": F.try_divide("total", "weight"),
        "market_factor": F.try_divide(
            *(F.sum(c).over(market_window) for c in ("total", "weight"))
        ),
    }
    shrinkage_numerator = (
        F.col("games") * F.zeroifnull("raw_factor")
        + F.col("market_factor") * prior_games
    )
    resampled = (
        poisson_bootstrap(game_totals, GAME_KEY, resamples, seed)
        .groupBy(*GENRE_MARKET, "resample")
        .agg(
            F.sum("copies").alias("games"),
            F.expr("sum(copies * total) AS total"),
            F.expr("sum(copies * weight) AS weight"),
        )
        .withColumns(factors)
        .withColumn(
            "shrunk_factor", shrinkage_numerator / (F.col("games") + prior_games)
        )
    )
    observed_cols = ("games", *factors, "shrunk_factor")
    bootstrap_factor = F.when(F.col("resample") > 0, F.col("shrunk_factor"))
    tail_prob = (1 - confidence) / 2
    return resampled.groupBy(*GENRE_MARKET).agg(
        *(F.min_by(name, "resample").alias(name) for name in observed_cols),
        F.percentile(bootstrap_factor, tail_prob).alias("interval_low"),
        F.percentile(bootstrap_factor, 1 - tail_prob).alias("interval_high"),
    )


def evaluate_calibration_holdout(benchmark: DataFrame, test_from: date) -> DataFrame:
    """Fit median factors on the months before ``test_from`` and evaluate them on the rest."""
    ratios = _compute_ratios(benchmark)
    is_test = F.col("month") >= test_from
    train_medians = exact_quantiles(
        ratios.filter(~is_test), GENRE_MARKET, {"median": Quantile("ratio")}
    )
    factor = F.when(F.col("sample_size") >= MIN_SAMPLE, F.col("median")).otherwise(1.0)
    scored = join_null_safe(
        ratios.filter(is_test), train_medians, GENRE_MARKET, "left"
    ).select(
        *GENRE_MARKET,
        F.zeroifnull("sample_size").alias("train_rows"),
        factor.alias("calibration_factor"),
        F.abs("variance_pct").alias("raw"),
        F.abs(percent_error(F.col("estimate_usd") * factor, "actual_usd")).alias(
            "calibrated"
        ),
    )
    error_metrics = {
        "raw_error_pct": Quantile("raw"),
        "calibrated_error_pct": Quantile("calibrated"),
    }
    return exact_quantiles(
        scored, [*GENRE_MARKET, "train_rows", "calibration_factor"], error_metrics
    ).selectExpr(
        *GENRE_MARKET,
        "train_rows",
        "sample_size AS test_rows",
        "calibration_factor",
        *error_metrics,
    )


def _compute_ratios(benchmark: DataFrame) -> DataFrame:
    return benchmark.filter("actual_usd > 0").withColumns(
        {
            "genre": genre_or_unknown(),
            "ratio": F.col("actual_usd") / F.col("estimate_usd"),
        }
    )
