"""Lookup tables for the publisher's geography and business rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import broadcast_if_small
from storegauge.functions.text import normalize_lookup_key

FALLBACK_IAP_RATE = 0.02

# The countries whose data is fetched monthly, and those where the publisher sells.
FETCHED_COUNTRIES = ("VN", "TH", "PH", "ID", "SG", "MY")
HOME_COUNTRIES = (*FETCHED_COUNTRIES, "TW", "HK")


@dataclass(frozen=True)
class MarketRules:
    """Typed views of a ``rule_sets`` table.

    A *market* is the publisher's sales region of one or two countries. A *genre* is the
    publisher's label and a *category* the vendor's. The *IAP rate* is the fraction of gross
    revenue paid through the app stores, which is the only revenue the vendor can observe.
    """

    rule_sets: DataFrame

    @property
    def countries(self) -> DataFrame:
        """Lookup from ``country`` to its ``market``."""
        return self._lookup("country", "term AS country", "market")

    @property
    def primary_countries(self) -> DataFrame:
        """Lookup from ``market`` to the ``primary_country`` that represents it."""
        return self._lookup("primary", "market", "maps_to AS primary_country")

    @property
    def context_countries(self) -> DataFrame:
        """Lookup from ``market`` to the ``country`` its games are benchmarked against."""
        return self._lookup("context", "market", "maps_to AS country")

    @property
    def genre_patterns(self) -> DataFrame:
        """Lower-case name ``pattern``, its ``suggested_genre`` and the ``rule_id``."""
        return self._of_kind(
            "pattern", "lower(term) AS pattern", "maps_to AS suggested_genre", "rule_id"
        )

    def with_category(self, games: DataFrame) -> DataFrame:
        """Add the vendor's ``category`` for each row's genre, or null if it is unmapped."""
        categories = self._lookup("category", "term AS _genre", "maps_to AS category")
        keyed_games = games.withColumn("_genre", normalize_lookup_key("genre"))
        return keyed_games.join(categories, "_genre", "left").drop("_genre")

    def with_configured_rate(
        self, games: DataFrame, fallback: float = FALLBACK_IAP_RATE
    ) -> DataFrame:
        """Add ``configured_rate``: the genre rate, else the market default, else ``fallback``."""
        genre_rates = self._lookup("rate", "market", "term AS _genre", "rate AS _rate")
        default_rates = self._lookup("default_rate", "market", "rate AS _default")
        return (
            games.withColumn("_genre", normalize_lookup_key("genre"))
            .join(genre_rates, ["market", "_genre"], "left")
            .join(default_rates, "market", "left")
            .withColumn(
                "configured_rate", F.coalesce("_rate", "_default", F.lit(fallback))
            )
            .drop("_genre", "_rate", "_default")
        )

    def with_rates(self, changes: DataFrame) -> DataFrame:
        """Return the rule table with ``new_rate`` upserted for each ``genre_key`` and ``market``.

        Inserted rules have a null ``rule_id``, which only name patterns need.
        """
        rate_updates = changes.selectExpr(
            "'rate' AS kind", "market", "genre_key AS term", "new_rate"
        )
        return (
            self.rule_sets.join(rate_updates, ["kind", "market", "term"], "full")
            .withColumn("rate", F.coalesce("new_rate", "rate"))
            .fillna({"maps_to": ""})
            .select(*self.rule_sets.columns)
        )

    def _lookup(self, kind: str, *columns: str) -> DataFrame:
        """Return the rules of one ``kind``, broadcast if small.

        The join keys have low cardinality, so a shuffle join would be skewed.
        """
        return broadcast_if_small(self._of_kind(kind, *columns))

    def _of_kind(self, kind: str, *columns: str) -> DataFrame:
        return self.rule_sets.filter(f"kind = '{kind}'").selectExpr(*columns)
