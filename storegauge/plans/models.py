"""Model dependency graph, with lazy evaluation and optional materialization."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from datetime import date, timedelta
from functools import partial
from threading import Semaphore
from typing import Self

from pyspark.sql import DataFrame

from storegauge.concurrency import run_concurrently
from storegauge.functions.frames import repartition_for_join, prefilter_with_bloom
from storegauge.operators import (
    accuracy,
    actuals,
    advertising,
    audience,
    calibration,
    competitors,
    concentration,
    curation,
    curves,
    decline,
    diagnostics,
    estimates,
    forecasts,
    histories,
    iap_rates,
    identity,
    level_shifts,
    listings,
    mapping,
    name_matching,
    reclassification,
    reports,
    retention,
    rpd,
    scorecards,
    share,
    signal_weights,
    survival,
    triangulation,
)
from storegauge.plans.workspace import Workspace
from storegauge.sources.company_exports import taxonomy_changes
from storegauge.storage.scratch import discard, materialize

# High enough to keep a cluster busy, but capped because each write holds its broadcasts in memory.
CONCURRENT_WRITES = 6

# These models have unique keys only if the registry has no duplicate games. Every other stored
# model is grouped by its key or joins unique lookups to one of these, so checking it for
# duplicates would add an unnecessary shuffle.
_DUPLICATE_CHECK_MODELS = ("benchmark_accuracy", "market_share")

# Sorting by listing and month improves compression of the files and of downstream shuffles.
_MODEL_SORT_KEYS = {"monthly_estimates": (*listings.LISTING_KEY, "month")}


def model(build: Callable[["Models"], DataFrame]) -> property:
    """Turn a method into a cached property whose result is materialized on request."""
    return property(
        lambda models: models._frame(build.__name__, build), doc=build.__doc__
    )


class Models:
    """Expose each model in a workspace as a lazy DataFrame.

    By default, a model is a single query plan over the source tables. ``keep`` and ``store``
    materialize the named models, so downstream models read the written data.
    """

    def __init__(self, workspace: Workspace, report_month: date | None = None):
        self.workspace = workspace
        self.report_month = report_month or date.today().replace(day=1)
        self.rules = workspace.rules
        self._frames: dict[str, Future[DataFrame]] = {}
        self._writers: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self._written: set[str] = set()
        self._kept: list[DataFrame] = []
        self._write_slots = Semaphore(CONCURRENT_WRITES)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def names(cls) -> list[str]:
        return sorted(
            name for name, member in vars(cls).items() if isinstance(member, property)
        )

    def keep(self, *names: str) -> Self:
        """Materialize the named models in scratch storage for reuse by downstream models."""
        return self.store(keep=names)

    def store(self, *names: str, keep: Sequence[str] = ()) -> Self:
        """Write the named models to their tables, each as soon as its dependencies are written."""
        if self.workspace.table("app_estimates").is_loaded():
            self._written.add(
                "monthly_estimates"
            )  # Only filters that table; skip materializing
        writers = {
            name: partial(self._write_scratch, name)
            for name in set(keep) - self._written
        }
        writers |= {name: partial(self._write_table, name) for name in names}
        self._frames = {
            name: future for name, future in self._frames.items() if name not in writers
        }
        self._writers |= writers
        self._written.update(writers)
        run_concurrently(
            self.workspace.spark, *(partial(getattr, self, name) for name in writers)
        )
        return self

    def discard_kept(self) -> Self:
        """Delete the models' scratch data. Only models stored in tables remain readable."""
        while self._kept:
            discard(self._kept.pop())
        return self

    def use(self, **materialized_dfs: DataFrame) -> Self:
        """Register already materialized DataFrames as the named models."""
        for name, df in materialized_dfs.items():
            self._frames[name] = Future()
            self._frames[name].set_result(df)
        self._written.update(materialized_dfs)
        return self

    def use_stored(self, *names: str) -> Self:
        """Load the named models from tables written by a previous run."""
        tables = {name: self.workspace.table(name) for name in names}
        missing = [name for name, table in tables.items() if not table.is_loaded()]
        if missing:
            raise LookupError(
                f"No run has stored these models yet: {', '.join(missing)}"
            )
        return self.use(**{name: table.read() for name, table in tables.items()})

    def source(self, name: str) -> DataFrame:
        """Return a source table, read once so that all models see the same version."""
        return self._frame(name, lambda _: self.workspace.read(name))

    def _frame(self, name: str, build: Callable[["Models"], DataFrame]) -> DataFrame:
        """Build a model on first access. Other callers wait and share its result or exception."""
        future = Future()
        if self._frames.setdefault(name, future) is future:
            try:
                df = build(self)
                if name in self._writers:
                    with self._write_slots:
                        df = self._writers[name](df)
                future.set_result(df)
            except BaseException as exc:
                future.set_exception(exc)
        return self._frames[name].result()

    def _write_scratch(self, name: str, df: DataFrame) -> DataFrame:
        if name in _MODEL_SORT_KEYS:
            df = df.sortWithinPartitions(*_MODEL_SORT_KEYS[name])
        materialized_df = materialize(df, name)
        self._kept.append(materialized_df)
        return materialized_df

    def _write_table(self, name: str, df: DataFrame) -> DataFrame:
        table = self.workspace.table(name)
        if table.spec.partition_date == "report_month":
            months = [f"{self.report_month:%Y-%m}"]
            table.replace_parts(df, months)
            return table.read(months)
        table.replace(df, verify=name in _DUPLICATE_CHECK_MODELS)
        return table.read()

    # Vendor data

    @model
    def monthly_estimates(self) -> DataFrame:
        return estimates.monthly_estimates(self.source("app_estimates"))

    @model
    def app_category(self) -> DataFrame:
        return listings.app_category(self.source("app_listings"))

    @model
    def current_catalog(self) -> DataFrame:
        return listings.current_catalog(self.source("app_catalog"))

    @model
    def sub_genres(self) -> DataFrame:
        return listings.sub_genres(self.current_catalog)

    @model
    def unified_listings(self) -> DataFrame:
        return listings.unified_listings(self.source("app_listings"))

    @model
    def unified_estimates(self) -> DataFrame:
        return estimates.unified_estimates(
            self.monthly_estimates, self.unified_listings
        )

    @model
    def market_estimates(self) -> DataFrame:
        in_market_df = estimates.filter_to_market_countries(
            self.monthly_estimates, self.rules
        )
        unified_df = estimates.unified_estimates(in_market_df, self.unified_listings)
        return estimates.market_estimates(unified_df, self.rules)

    @model
    def category_revenue(self) -> DataFrame:
        return estimates.category_revenue(self.monthly_estimates, self.app_category)

    @model
    def best_grossing_rank(self) -> DataFrame:
        return listings.best_grossing_rank(
            self.source("chart_ranks"), self.source("app_listings"), self.rules
        )

    @model
    def app_identity_clusters(self) -> DataFrame:
        return identity.build_identity_clusters(self.source("app_listings"))

    @model
    def estimate_gaps(self) -> DataFrame:
        mapped_df = listings.own_listings(
            self.source("app_listings"), self.source("company_games")
        )
        return histories.estimate_gaps(self.monthly_estimates, mapped_df)

    # Publisher data

    @model
    def calendar_revenue(self) -> DataFrame:
        return actuals.calendar_revenue(
            self.source("launch_revenue"), self.source("company_games"), self.rules
        )

    @model
    def own_estimates(self) -> DataFrame:
        """Estimates for mapped listings. The listings are materialized first so that Spark knows
        how small they are and can filter estimates during the scan instead of shuffling them all.
        """
        mapped_df = listings.own_listings(
            self.source("app_listings"), self.source("company_games")
        )
        mapped_df = self._write_scratch("own_listings", mapped_df)
        log_df = (
            None
            if "monthly_estimates" in self._written
            else self.workspace.estimate_log()
        )
        if log_df is None:
            monthly_df = prefilter_with_bloom(
                self.monthly_estimates, mapped_df, "app_id"
            )
            monthly_df = repartition_for_join(
                monthly_df, mapped_df, listings.LISTING_KEY
            )
            return estimates.unified_estimates(monthly_df, mapped_df)
        return estimates.own_estimates(log_df, mapped_df)

    @model
    def own_market_estimates(self) -> DataFrame:
        return estimates.market_estimates(self.own_estimates, self.rules)

    @model
    def own_grossing_rank(self) -> DataFrame:
        """Best grossing ranks for mapped apps, the only apps that benchmarks look up."""
        mapped_df = listings.own_listings(
            self.source("app_listings"), self.source("company_games")
        )
        mapped_df = self._write_scratch("own_listings", mapped_df)
        return listings.best_grossing_rank(
            self.source("chart_ranks"), mapped_df, self.rules
        )

    @model
    def mapping_candidates(self) -> DataFrame:
        return mapping.mapping_candidates(
            self.source("company_games"), self.source("app_listings")
        )

    @model
    def name_matches(self) -> DataFrame:
        return name_matching.name_matches(
            self.source("company_games"), self.source("app_listings")
        )

    @model
    def name_match_recall(self) -> DataFrame:
        return name_matching.compute_match_recall(
            self.source("company_games"), self.name_matches, "market"
        )

    @model
    def mapping_coverage(self) -> DataFrame:
        return mapping.mapping_coverage(
            self.source("company_games"), self.calendar_revenue
        )

    @model
    def mapping_name_mismatches(self) -> DataFrame:
        return mapping.mapping_name_mismatches(
            self.source("company_games"),
            self.source("app_listings"),
            self.source("public_charts"),
        )

    @model
    def unmatched_game_edits(self) -> DataFrame:
        edits_df = self.workspace.input("game_edits")
        return curation.find_unmatched_edits(self.source("company_games"), edits_df)

    # Benchmarks and calibration

    @model
    def benchmark_accuracy(self) -> DataFrame:
        return accuracy.benchmark_accuracy(
            self.calendar_revenue, self.own_market_estimates
        )

    @model
    def rate_observations(self) -> DataFrame:
        return accuracy.rate_observations(
            self.calendar_revenue, self.own_market_estimates
        )

    @model
    def iap_sensitivity(self) -> DataFrame:
        return iap_rates.iap_sensitivity(self.rate_observations)

    @model
    def refitted_rates(self) -> DataFrame:
        return iap_rates.refit_rates_until_stable(self.rate_observations)

    @model
    def game_drilldown(self) -> DataFrame:
        return diagnostics.game_drilldown(
            self.benchmark_accuracy, self.source("app_listings")
        )

    @model
    def high_variance_games(self) -> DataFrame:
        return diagnostics.high_variance_games(self.benchmark_accuracy)

    @model
    def revenue_collapse_cutoffs(self) -> DataFrame:
        return diagnostics.revenue_collapse_cutoffs(
            self.benchmark_accuracy, self.source("company_games")
        )

    @model
    def revenue_level_shifts(self) -> DataFrame:
        return level_shifts.revenue_level_shifts(self.calendar_revenue)

    @model
    def calibration_median(self) -> DataFrame:
        return calibration.calibration_median(self.benchmark_accuracy)

    @model
    def calibration_weighted(self) -> DataFrame:
        return calibration.calibration_weighted(
            self.benchmark_accuracy, self.own_grossing_rank
        )

    @model
    def calibration_uncertainty(self) -> DataFrame:
        ratios_df = calibration.compute_weighted_ratios(self.benchmark_accuracy)
        return calibration.calibration_uncertainty(ratios_df)

    @model
    def rpd_model(self) -> DataFrame:
        return rpd.rpd_model(self.own_estimates)

    @model
    def rpd_distribution(self) -> DataFrame:
        return rpd.rpd_distribution(self.rpd_model)

    @model
    def approx_market_rpd(self) -> DataFrame:
        return rpd.approx_market_rpd(self.unified_estimates, self.sub_genres)

    @model
    def subgenre_rpd(self) -> DataFrame:
        return rpd.subgenre_rpd(self.rpd_model, self.sub_genres)

    @model
    def rpd_benchmark(self) -> DataFrame:
        return triangulation.rpd_benchmark(
            self.benchmark_accuracy,
            self.own_market_estimates,
            self.subgenre_rpd,
            self.sub_genres,
            self.rules,
        )

    @model
    def download_triangulation(self) -> DataFrame:
        """Sub-genres are joined to the listings first to avoid an extra shuffle of the estimates."""
        listings_df = listings.with_sub_genre(self.unified_listings, self.sub_genres)
        monthly_df = repartition_for_join(
            self.monthly_estimates, listings_df, listings.LISTING_KEY
        )
        unified_df = estimates.unified_estimates(monthly_df, listings_df)
        totals_df = triangulation.aggregate_downloads(unified_df, "sub_genre")
        signals_df = triangulation.compute_download_signals(
            totals_df, self.subgenre_rpd, self.rules
        )
        return triangulation.download_triangulation(signals_df, self.benchmark_accuracy)

    @model
    def own_download_signals(self) -> DataFrame:
        """Download signals for mapped apps. Reuses ``download_triangulation`` if materialized."""
        if "download_triangulation" in self._written:
            return listings.filter_to_own_apps(
                self.download_triangulation, self.source("company_games")
            )
        totals_df = triangulation.aggregate_downloads(self.own_estimates, by_app=True)
        totals_df = listings.with_sub_genre(totals_df, self.sub_genres, by_app=True)
        return triangulation.compute_download_signals(
            totals_df, self.subgenre_rpd, self.rules
        )

    @model
    def rank_implied_revenue(self) -> DataFrame:
        return triangulation.rank_implied_revenue(
            self.benchmark_accuracy, self.own_grossing_rank
        )

    @model
    def composite_benchmark(self) -> DataFrame:
        return triangulation.composite_benchmark(
            self.benchmark_accuracy,
            self.calibration_weighted,
            self.own_download_signals,
            self.rank_implied_revenue,
            self.rules,
        )

    @model
    def learned_signal_weights(self) -> DataFrame:
        games_df = self.source("company_games")
        return signal_weights.learn_signal_weights(self.composite_benchmark, games_df)

    # Competitors

    @model
    def competitor_estimates(self) -> DataFrame:
        return competitors.competitor_estimates(
            self.market_estimates, self.source("company_games"), self.current_catalog
        )

    @model
    def competitor_revenue(self) -> DataFrame:
        return competitors.competitor_revenue(
            self.competitor_estimates, self.calibration_median, self.rules
        )

    @model
    def rival_launches(self) -> DataFrame:
        return competitors.rival_launches(
            self.competitor_estimates,
            self.source("app_listings"),
            self.rules,
            self.report_month,
        )

    @model
    def own_launches(self) -> DataFrame:
        return competitors.own_launches(
            self.calendar_revenue,
            self.source("launch_revenue"),
            self.rules,
            self.report_month,
        )

    @model
    def launch_benchmark(self) -> DataFrame:
        return competitors.launch_benchmark(self.own_launches, self.rival_launches)

    # Retention, lifetime value and forecasts

    @model
    def cohort_retention(self) -> DataFrame:
        log_df = self.workspace.estimate_log()
        estimate_dates_df = self.source("app_estimates") if log_df is None else log_df
        is_sorted = log_df is not None and "monthly_estimates" in self._written
        if is_sorted:
            non_monthly_df = log_df.filter("granularity IS DISTINCT FROM 'monthly'")
            estimate_dates_df = non_monthly_df.select(
                "app_id", "country", "period_date"
            ).union(self.monthly_estimates.select("app_id", "country", "month"))
        return retention.cohort_retention(
            self.source("app_retention"),
            self.app_category,
            estimate_dates_df,
            is_sorted,
        )

    @model
    def retention_curve(self) -> DataFrame:
        return retention.retention_curve(self.cohort_retention)

    @model
    def ltv_from_active_users(self) -> DataFrame:
        return retention.ltv_from_active_users(
            self.monthly_estimates,
            self.source("active_users"),
            self.source("app_listings"),
            self.retention_curve,
        )

    @model
    def ltv_from_rpd(self) -> DataFrame:
        return retention.ltv_from_rpd(
            self.rpd_model, self.app_category, self.retention_curve
        )

    @model
    def projected_lifetime_value(self) -> DataFrame:
        return survival.project_lifetime_value(self.ltv_from_rpd)

    @model
    def launch_survival(self) -> DataFrame:
        """Launch survival as of the last complete month, the one before the report month."""
        previous_month_end = self.report_month.replace(day=1) - timedelta(days=1)
        return survival.launch_survival(
            self.source("launch_revenue"),
            self.source("company_games"),
            previous_month_end,
        )

    @model
    def forecast_calibrated(self) -> DataFrame:
        return forecasts.forecast_calibrated(
            self.source("launch_revenue"),
            self.source("company_games"),
            self.composite_benchmark,
            self.rules,
        )

    @model
    def forecast_market_size(self) -> DataFrame:
        return forecasts.forecast_market_size(self.category_revenue, self.report_month)

    @model
    def launch_decay_fit(self) -> DataFrame:
        return curves.launch_decay_fit(
            self.monthly_estimates, self.source("app_listings")
        )

    @model
    def rank_revenue_curve(self) -> DataFrame:
        return curves.rank_revenue_curve(
            self.monthly_estimates, self.source("chart_ranks")
        )

    @model
    def decline_risk(self) -> DataFrame:
        return decline.predict_revenue_decline(
            self.monthly_estimates, self.source("app_retention"), self.report_month
        )

    # Market structure and opportunity

    @model
    def category_standings(self) -> DataFrame:
        return concentration.category_standings(
            self.monthly_estimates, self.app_category
        )

    @model
    def genre_concentration(self) -> DataFrame:
        if "category_standings" in self._written:
            return concentration.compute_concentration(
                self.category_standings, self.app_category
            )
        return concentration.genre_concentration(
            self.monthly_estimates, self.app_category
        )

    @model
    def breakout_alerts(self) -> DataFrame:
        return concentration.breakout_alerts(self.genre_concentration)

    @model
    def expansion_markets(self) -> DataFrame:
        return concentration.expansion_markets(
            self.genre_concentration, self.calendar_revenue, self.rules
        )

    @model
    def revenue_flows(self) -> DataFrame:
        return histories.revenue_flows(self.monthly_estimates, self.app_category)

    @model
    def category_growth_bridge(self) -> DataFrame:
        return histories.category_growth_bridge(self.revenue_flows)

    @model
    def top_publishers(self) -> DataFrame:
        return concentration.top_publishers(
            self.monthly_estimates, self.source("app_listings")
        )

    @model
    def advertising_lift(self) -> DataFrame:
        return advertising.advertising_lift(
            self.monthly_estimates, self.app_category, self.source("ad_activity")
        )

    @model
    def audiences(self) -> DataFrame:
        active_users_df = self.source("active_users")
        return audience.audiences(
            active_users_df, self.monthly_estimates, self.app_category
        )

    @model
    def monetization_gap(self) -> DataFrame:
        return audience.monetization_gap(self.audiences)

    @model
    def restate_category_revenue(self) -> DataFrame:
        changes_df = taxonomy_changes(self.workspace.delivery)
        genre_history_df = reclassification.build_genre_histories(
            changes_df, self.workspace.input("landed_files")
        )
        return reclassification.restate_category_revenue(
            self.monthly_estimates, self.app_category, genre_history_df
        )

    @model
    def market_share(self) -> DataFrame:
        """Reuses ``category_standings`` if materialized, else aggregates market countries only."""
        if "category_standings" in self._written:
            category_revenue_df = self.category_standings
        else:
            in_market_df = estimates.filter_to_market_countries(
                self.monthly_estimates, self.rules
            )
            category_revenue_df = estimates.category_revenue(
                in_market_df, self.app_category
            )
        return share.market_share(
            self.calendar_revenue,
            category_revenue_df,
            self.source("market_totals"),
            self.rules,
        )

    @model
    def portfolio_summary(self) -> DataFrame:
        return share.portfolio_summary(self.market_share)

    @model
    def portfolio_rebalancing(self) -> DataFrame:
        return share.portfolio_rebalancing(self.market_share)

    @model
    def category_app_signals(self) -> DataFrame:
        return self._app_signals(self.monthly_estimates)

    @model
    def genre_scorecard_month(self) -> DataFrame:
        report_month_df = self.workspace.read_between(
            "app_estimates", self.report_month, self.report_month
        )
        return scorecards.genre_scorecard_month(
            self.source("market_totals"),
            self._app_signals(estimates.monthly_estimates(report_month_df)),
            self.ltv_from_active_users,
            self.retention_curve,
            self.report_month,
        )

    @model
    def genre_scorecard(self) -> DataFrame:
        return scorecards.genre_scorecard(
            self.genre_concentration,
            self.monthly_estimates,
            self.ltv_from_rpd,
            self.retention_curve,
        )

    @model
    def genre_growth(self) -> DataFrame:
        """Genre concentration and TAM growth. Reuses ``genre_scorecard`` if materialized."""
        if "genre_scorecard" in self._written:
            genres_df = self.genre_scorecard
        else:
            genres_df = concentration.with_tam_growth(self.genre_concentration)
        metric_columns = (
            "genre_tam_usd",
            "hhi_top10",
            "concentration_tier",
            "tam_growth_3m",
        )
        return genres_df.select(*estimates.CATEGORY_MONTH, *metric_columns)

    @model
    def game_grades(self) -> DataFrame:
        return scorecards.game_grades(self.market_share, self.genre_growth, self.rules)

    @model
    def game_scorecard(self) -> DataFrame:
        return scorecards.game_scorecard(
            self.game_grades,
            self.source("launch_revenue"),
            self.ltv_from_rpd,
            self.forecast_calibrated,
        )

    @model
    def launch_scoring(self) -> DataFrame:
        trailing_year_df = reports.recent_months(self.genre_scorecard, 11)
        return scorecards.launch_scoring(
            self.forecast_calibrated, trailing_year_df, self.rules
        )

    # Reporting

    @model
    def executive_summary(self) -> DataFrame:
        """Uses ``game_scorecard`` if materialized, else ``game_grades``, which needs no forecast."""
        is_materialized = "game_scorecard" in self._written
        return reports.executive_summary(
            self.game_scorecard if is_materialized else self.game_grades
        )

    @model
    def data_quality(self) -> DataFrame:
        revenue_candidates_df = estimates.get_latest_revenue_candidates(
            self.source("app_estimates"), self.monthly_estimates
        )
        return reports.data_quality(
            self.source("company_games"),
            self.market_share,
            revenue_candidates_df,
            {
                "concentration_rows": self.genre_concentration,
                "game_scorecard_rows": self.game_scorecard,
                "forecast_rows": self.forecast_calibrated,
                "ltv_rows": self.ltv_from_rpd,
            },
        )

    def _app_signals(self, monthly_df: DataFrame) -> DataFrame:
        return scorecards.category_app_signals(
            monthly_df,
            self.source("app_listings"),
            self.source("app_ratings"),
            self.source("ad_activity"),
        )
