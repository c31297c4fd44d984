"""Match the publisher's products to the vendor's apps and detect incorrect mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, join_salted
from storegauge.functions.measures import percent_of
from storegauge.functions.ranking import top_rows
from storegauge.functions.substrings import join_on_substring
from storegauge.functions.text import is_non_empty
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.listings import own_listings

# Words too common in game titles to indicate a name match.
STOP_WORDS = ("mobile", "game", "sea", "mini", "m", "the", "of", "a")

_PRODUCT_KEY = ["product_code", "product_name"]
_CANDIDATE_COLUMNS = ["app_name", "unified_app_id", "publisher_name"]


def get_unmapped_games(games: DataFrame) -> DataFrame:
    """Return games whose ``unified_app_id`` is null or empty."""
    return games.filter("coalesce(unified_app_id, '') = ''")


def get_unmapped_products(games: DataFrame) -> DataFrame:
    """Return the distinct products that are unmapped in at least one market."""
    return get_unmapped_games(games).select(*_PRODUCT_KEY).distinct()


def mapping_template(games: DataFrame) -> DataFrame:
    """Return unmapped products with a blank ``unified_app_id`` to be filled in manually."""
    return get_unmapped_products(games).withColumn("unified_app_id", F.lit(""))


def mapping_coverage(games: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the number of mapped games and their share of gross revenue per market."""
    game_revenue = actuals.groupBy(*GAME_KEY).agg(
        F.sum("gross_usd").alias("earned_usd")
    )
    is_mapped = F.coalesce(is_non_empty("unified_app_id"), F.lit(False))
    mapped_usd = F.zeroifnull(F.sum(F.when(is_mapped, F.col("earned_usd"))))
    return (
        games.join(game_revenue, GAME_KEY, "left")
        .groupBy("market")
        .agg(
            F.count("*").alias("games"),
            F.count_if(is_mapped).alias("mapped_games"),
            F.count_if(~is_mapped & F.isnotnull("earned_usd")).alias(
                "unmapped_earning_games"
            ),
            F.zeroifnull(F.sum("earned_usd")).alias("gross_usd"),
            percent_of(mapped_usd, F.sum("earned_usd")).alias("mapped_gross_pct"),
        )
    )


def mapping_candidates(
    games: DataFrame, listings: DataFrame, count: int = 5
) -> DataFrame:
    """Return up to ``count`` candidate apps for each unmapped product, ordered by app name.

    An app is a candidate if its name contains a token of the product name. A token is a run of
    three or more ASCII letters and digits, and may match inside a longer word.

    A product's top apps are a subset of its tokens' top apps, which in turn are a subset of the top
    apps of the words containing each token. Limiting to ``count`` at each step is therefore exact,
    and a very common word costs no more than a rare one.
    """
    sort_order = [F.asc_nulls_last(name) for name in _CANDIDATE_COLUMNS]
    product_tokens = (
        get_unmapped_products(games)
        .withColumn("token", F.explode(_extract_ascii_words(F.col("product_name"))))
        .withColumn("token", F.lower("token"))
    )
    app_words = (
        listings.select(*_CANDIDATE_COLUMNS)
        .distinct()
        .withColumn("word", F.explode(_extract_ascii_words(F.lower("app_name"))))
    )
    top_by_word = top_rows(app_words, ["word"], sort_order, count, "candidate_no")
    words = top_by_word.filter("candidate_no = 1").select("word")
    token_matches = join_on_substring(
        words, "word", product_tokens.select("token").distinct(), "token"
    )

    def get_top_candidates(matches: DataFrame, key: Sequence[str]) -> DataFrame:
        rank = F.dense_rank().over(Window.partitionBy(*key).orderBy(*sort_order))
        ranked = matches.select(*key, *_CANDIDATE_COLUMNS, rank.alias("candidate_no"))
        return ranked.filter(F.col("candidate_no") <= count).distinct()

    top_by_token = get_top_candidates(
        token_matches.join(top_by_word, "word"), ["token"]
    )
    return get_top_candidates(
        join_hot_keys(product_tokens, top_by_token, ["token"]), _PRODUCT_KEY
    ).select(
        *_PRODUCT_KEY, "candidate_no", "unified_app_id", "app_name", "publisher_name"
    )


def mapping_name_mismatches(
    games: DataFrame,
    listings: DataFrame,
    public_charts: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Find games whose product name shares no word with the chart name of their mapped iOS app.

    Each title's few markets and each app's chart positions are collected into arrays first, so a
    pair of names is compared only once and only mismatches are exploded. The join is salted by
    title to avoid skew when many titles are incorrectly mapped to the same app.
    """

    def tokenize(col_name: str) -> Column:
        tokens = F.split(F.lower(F.coalesce(col_name, F.lit(""))), r"(?U)\s+")
        return F.array_except(tokens, F.lit(["", *stop_words]))

    ios_apps = (
        own_listings(listings, games)
        .filter("os = 'ios'")
        .select("app_id", "unified_app_id")
    )
    chart_position = F.struct("chart_rank", F.col("country").alias("chart_country"))
    charted_apps = (
        public_charts.groupBy("app_id", F.col("app_name").alias("chart_name"))
        .agg(F.collect_set(chart_position).alias("places"))
        .join(ios_apps.distinct(), "app_id")
        .withColumn("chart_words", tokenize("chart_name"))
    )
    titles = (
        games.groupBy("product_name", "unified_app_id")
        .agg(F.collect_set(F.struct("market")).alias("markets"))
        .withColumn("own_words", tokenize("product_name"))
    )
    return (
        join_salted(titles, charted_apps, ["unified_app_id"], salt_by="product_name")
        .filter(~F.arrays_overlap("own_words", "chart_words"))
        .select("*", F.inline("markets"))
        .select(
            "product_name",
            "market",
            "unified_app_id",
            "app_id",
            "chart_name",
            F.inline("places"),
        )
    )


def _extract_ascii_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]{3,}"), 0))
