"""Forecast launch revenue and category market size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.measures import month_index, percent_error
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import GAME_KEY, build_launch_periods
from storegauge.operators.calibration import GENRE_MARKET
from storegauge.operators.rules import MarketRules


def forecast_mean_curve(
    launches: DataFrame,
    games: DataFrame,
    rules: MarketRules,
    months_ahead: int = 12,
    default_volatility: float = 0.3,
) -> DataFrame:
    """Forecast mean gross revenue per primary country and month since launch.

    The low and high bounds use the coefficient of variation of the launches' first full month.
    """
    own_launches = launches.join(games, GAME_KEY, "left_semi").join(
        rules.primary_countries, "market"
    )
    period_stats = (
        build_launch_periods(own_launches, max(months_ahead, 2))
        .groupBy(F.col("primary_country").alias("country"), "period")
        .agg(
            F.avg("gross_usd").alias("mid"),
            F.stddev_samp("gross_usd").alias("deviation"),
        )
    )
    country_window = Window.partitionBy("country")
    volatility = F.expr("max(if(period = 1, try_divide(deviation, mid), NULL))").over(
        country_window
    )
    return (
        period_stats.withColumns(
            {
                "volatility": F.coalesce(
                    F.nullifzero(volatility), F.lit(default_volatility)
                ),
                "launch_month_usd": F.expr("max(if(period = 0, mid, NULL))").over(
                    country_window
                ),
            }
        )
        .filter(F.isnotnull("launch_month_usd") & (F.col("period") < months_ahead))
        .selectExpr(
            "country",
            "period",
            "volatility",
            "mid AS revenue_mid_usd",
            "mid * greatest(0, 1 - volatility) AS revenue_low_usd",
            "mid * (1 + volatility) AS revenue_high_usd",
        )
    )


def forecast_calibrated(
    launches: DataFrame,
    games: DataFrame,
    composite: DataFrame,
    rules: MarketRules,
    num_periods: int = 25,
    band_limits: tuple[float, float] = (0.15, 0.6),
    sparse_band: float = 0.5,
) -> DataFrame:
    """Forecast store revenue per genre, market and month since launch.

    Each curve is the median over launches with positive revenue. It ends before the first month in
    which no launch had revenue, and requires revenue in the first full month. It is scaled by the
    mean ratio of composite to vendor estimates in the Accurate and Acceptable tiers.
    """
    genre_launches = join_launch_genres(launches, games)
    medians = exact_quantiles(
        build_launch_periods(genre_launches, num_periods).filter("gross_usd > 0"),
        [*GENRE_MARKET, "period"],
        {"median_usd": Quantile("gross_usd")},
    )
    position = F.row_number().over(Window.partitionBy(*GENRE_MARKET).orderBy("period"))
    curves = medians.withColumn("position", position).filter("period = position - 1")

    min_band, max_band = map(F.lit, band_limits)
    clamped_band = F.least(
        F.greatest(F.stddev_samp("m1") / F.avg("m1"), min_band), max_band
    )
    bands = (
        genre_launches.filter("m1 > 0")
        .groupBy(*GENRE_MARKET)
        .agg(
            F.when(F.count("*") > 1, clamped_band).otherwise(sparse_band).alias("band")
        )
    )
    calibration_factors = (
        composite.filter(F.col("accuracy_tier").isin("Accurate", "Acceptable"))
        .groupBy(*GENRE_MARKET)
        .agg(F.expr("avg(composite_mid_usd / estimate_usd) AS calibration_factor"))
    )
    forecast_month = launches.agg(F.add_months(F.max("ob_date"), 1)).scalar()
    return (
        curves.join(rules.with_configured_rate(bands), GENRE_MARKET)
        .join(calibration_factors, GENRE_MARKET, "left")
        .fillna({"calibration_factor": 1.0})
        .withColumn("forecast_month", forecast_month)
        .withColumn("mid", F.expr("median_usd * calibration_factor * configured_rate"))
        .selectExpr(
            *GENRE_MARKET,
            "period",
            "forecast_month",
            "calibration_factor",
            "band",
            "mid AS revenue_mid_usd",
            "mid * (1 - band) AS revenue_low_usd",
            "mid * (1 + band) AS revenue_high_usd",
        )
    )


def backtest_forecast(
    launches: DataFrame, games: DataFrame, test_from: date
) -> DataFrame:
    """Backtest the median launch curve fitted on data before ``test_from`` against later launches.

    Returns the median bias and absolute error per genre and market, over the test months that have
    positive revenue and are covered by the curve.
    """
    curve_key = [*GENRE_MARKET, "period"]
    periods = build_launch_periods(join_launch_genres(launches, games)).filter(
        "gross_usd > 0"
    )
    train_df = periods.filter(F.last_day(F.add_months("ob_date", "period")) < test_from)
    medians = exact_quantiles(
        train_df, curve_key, {"median_usd": Quantile("gross_usd")}
    )
    bias = percent_error("median_usd", "gross_usd")
    test_df = periods.filter(F.col("ob_date") >= test_from).join(medians, curve_key)
    return exact_quantiles(
        test_df.withColumns({"bias": bias, "error": F.abs(bias)}),
        GENRE_MARKET,
        {"median_bias_pct": Quantile("bias"), "median_error_pct": Quantile("error")},
    ).withColumnRenamed("sample_size", "test_months")


def forecast_market_size(
    category_revenue: DataFrame, report_month: date, min_points: int = 24
) -> DataFrame:
    """Forecast revenue per category and country for the twelve months after ``report_month``.

    Log revenue is fitted by least squares with a linear trend and an intercept per calendar month,
    so seasonal peaks are not mistaken for growth. With these fixed effects, the slope is computed
    from each point's deviation from its calendar month's means. A series must cover all twelve
    calendar months.
    """
    series_window = Window.partitionBy("category", "country")
    month_offset = month_index("month") - month_index(F.lit(report_month))
    log_usd = F.ln("genre_tam_usd")
    seasonal_stats = (
        category_revenue.filter(
            (F.col("genre_tam_usd") > 0) & (F.col("month") <= report_month)
        )
        .groupBy(
            "category",
            "country",
            (F.pmod(month_offset - 1, 12) + 1).alias("months_ahead"),
        )
        .agg(
            F.count("*").alias("points"),
            F.avg(month_offset).alias("mean_elapsed"),
            F.avg(log_usd).alias("mean_log"),
            F.regr_sxy(log_usd, month_offset).alias("covariation"),
            F.regr_sxx(log_usd, month_offset).alias("variation"),
        )
    )
    slope = F.try_divide(
        F.sum("covariation").over(series_window), F.sum("variation").over(series_window)
    )
    totals = {
        "points": F.sum("points").over(series_window),
        "seasons": F.count("*").over(series_window),
    }
    return (
        seasonal_stats.withColumns(totals | {"slope": slope})
        .filter((F.col("points") >= min_points) & (F.col("seasons") == 12))
        .withColumn("level", F.expr("mean_log - slope * mean_elapsed"))
        .select(
            "category",
            "country",
            F.add_months(F.lit(report_month), "months_ahead").alias("month"),
            "points",
            F.expr("exp(12 * slope) AS yearly_factor"),
            F.exp(F.col("level") - F.avg("level").over(series_window)).alias(
                "seasonal_index"
            ),
            F.expr("exp(level + slope * months_ahead) AS forecast_usd"),
        )
    )


def join_launch_genres(launches: DataFrame, games: DataFrame) -> DataFrame:
    """Add each game's genre to its launches, dropping those without a launch date or genre."""
    genres = games.select(*GAME_KEY, "genre").dropna(subset="genre")
    return launches.dropna(subset="ob_date").join(genres, GAME_KEY)
