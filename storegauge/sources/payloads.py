"""Parse each endpoint's records into typed rows, resolving field aliases and units.

Every parser takes ``api_responses`` rows and deduplicates by key, keeping the last record of the
latest response. ``response_id`` is retained so that tables can reject late-arriving responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import latest_per_key
from storegauge.functions.json_fields import (
    FieldReader,
    as_text,
    as_plain_number,
    coalesce_fields,
    is_quoted,
    nonzero_integer,
    number,
    read_fields,
    get_text_field,
)
from storegauge.functions.text import (
    EXACT_DECIMAL_TYPE,
    null_if_empty,
    to_cents,
    to_date,
    to_exact,
)
from storegauge.sources.responses import RECORD_ORDER, records

# Field names per metric: aliases of the total, then the per-device fields that sum to it.
DOWNLOAD_FIELDS = (("units", "downloads"), ("iu", "au", "u"))
REVENUE_FIELDS = (("revenue", "revenue_cents"), ("ir", "ar", "r"))

# Field aliases for each active-user period and each retention horizon.
USER_FIELDS = {"day": ("dau",), "week": ("wau",), "month": ("mau", "active_users")}
RETENTION_FIELDS = {
    f"retention_{unit[0]}{n}": (
        f"est_retention_{unit[0]}{n}",
        f"{unit}_{n}",
        f"{unit[0]}{n}",
    )
    for unit, horizons in {"day": (1, 7, 30, 90), "month": (1, 3)}.items()
    for n in horizons
}

_LISTING_KEY = ("app_id", "country", "os")


def sales_estimates(responses: DataFrame) -> DataFrame:
    """Parse downloads and revenue. Integer revenue is in cents; decimal or quoted is in dollars."""
    sales_df = records(responses, "sales").withColumnRenamed(
        "record_date", "period_date"
    )
    downloads = _total_or_sum_of_parts(
        _parse_units, *DOWNLOAD_FIELDS, EXACT_DECIMAL_TYPE
    ).try_cast("bigint")
    latest_df = _get_latest_records(
        sales_df,
        [*_LISTING_KEY, "period_date", "granularity"],
        downloads=F.zeroifnull(downloads),
        revenue_cents=_total_or_sum_of_parts(_parse_cents, *REVENUE_FIELDS),
    )
    return latest_df.withColumn("origin", F.lit("api"))


def active_users(responses: DataFrame) -> DataFrame:
    """Unpivot daily, weekly and monthly active users. Nulls never overwrite earlier values."""
    period_structs = [
        F.struct(
            F.lit(period).alias("time_period"),
            coalesce_fields(number("bigint"), *aliases).alias("users"),
        )
        for period, aliases in USER_FIELDS.items()
    ]
    counts_df = records(responses, "active_users").select(
        *RECORD_ORDER,
        "app_id",
        _coalesce_to_empty(F.col("country")).alias("country"),
        "os",
        F.col("record_date").alias("period_date"),
        F.inline(F.array(*period_structs)),
    )
    key = [*_LISTING_KEY, "period_date", "time_period"]
    return _get_latest_records(
        counts_df.dropna(subset="users"), key, active_users=F.col("users")
    )


def app_retention(responses: DataFrame, scale: float = 1.0) -> DataFrame:
    """Parse six retention horizons per app and install month, in percent. Zero is a valid value.

    For responses that report fractions, pass a ``scale`` of 100.
    """
    cohorts_df = records(responses, "retention").withColumnRenamed(
        "record_date", "cohort_date"
    )
    retention_columns = {
        name: coalesce_fields(number(), *aliases) * scale
        for name, aliases in RETENTION_FIELDS.items()
    }
    return _get_latest_records(
        cohorts_df, ["app_id", "os", "cohort_date"], **retention_columns
    )


def market_totals(responses: DataFrame) -> DataFrame:
    """Parse the vendor's store-level and genre-level totals. Revenue is always in cents."""
    is_genre = F.col("endpoint") == "genre_totals"
    totals_df = records(responses, "store_totals", "genre_totals").withColumns(
        {
            "kind": F.when(is_genre, "genre").otherwise("store"),
            "category_id": F.when(
                is_genre, _first_category_code("category_id", "category", "ca")
            ).otherwise(_first_category_code("category", "category_id", "ca")),
            "period_date": F.col("record_date"),
        }
    )
    num_apps = coalesce_fields(nonzero_integer, "num_apps", "na").try_cast("int")
    return _get_latest_records(
        totals_df,
        ["kind", "category_id", "country", "os", "period_date", "granularity"],
        category_name=F.when(
            is_genre, _coalesce_to_empty(get_text_field("category_name"))
        ),
        revenue_cents=_total_or_sum_of_parts(nonzero_integer, *REVENUE_FIELDS),
        downloads=_total_or_sum_of_parts(nonzero_integer, *DOWNLOAD_FIELDS),
        num_apps=F.when(is_genre, num_apps),
    )


def app_listings(responses: DataFrame) -> DataFrame:
    """Parse each app's store metadata, taking the country from the request."""
    metadata_df = records(responses, "app_metadata").withColumn(
        "country", F.col("request_country")
    )
    return _get_latest_records(
        metadata_df,
        _LISTING_KEY,
        unified_app_id=get_text_field("unified_app_id"),
        app_name=get_text_field("name"),
        publisher_name=get_text_field("publisher_name"),
        publisher_id=_coalesce_to_empty(get_text_field("publisher_id")),
        category_id=_coalesce_to_empty(get_text_field("category_id")),
        release_date=to_date(get_text_field("release_date")),
        icon_url=get_text_field("icon_url"),
        price=coalesce_fields(number(), "price"),
        rating=coalesce_fields(number(), "rating"),
        ratings_count=coalesce_fields(number("bigint"), "ratings_count"),
    )


def app_ratings(responses: DataFrame) -> DataFrame:
    """Parse the average rating and rating count per app, country and date."""
    return _get_latest_records(
        records(responses, "ratings").withColumnRenamed("record_date", "period_date"),
        [*_LISTING_KEY, "period_date"],
        rating_avg=coalesce_fields(number(), "rating_avg"),
        ratings_count=coalesce_fields(number("bigint"), "ratings_count"),
    )


def ad_activity(responses: DataFrame) -> DataFrame:
    """Parse ad metrics per app, country, date and network. A missing network defaults to ``''``."""
    ads_df = records(responses, "ad_intel").withColumns(
        {
            "period_date": F.col("record_date"),
            "network": _coalesce_to_empty(get_text_field("network")),
        }
    )
    return _get_latest_records(
        ads_df,
        [*_LISTING_KEY, "period_date", "network"],
        ad_count=coalesce_fields(number("int"), "ad_count"),
        impression_share=coalesce_fields(number(), "impression_share"),
    )


def chart_ranks(responses: DataFrame) -> DataFrame:
    """Parse the vendor's charts. Rank is list position; an app listed twice keeps its best rank."""
    key = [*_LISTING_KEY, "chart_date", "chart_type", "category_id"]
    entries_df = records(responses, "top_charts").selectExpr(
        "app_id",
        "request_country AS country",
        "os",
        "request_date AS chart_date",
        "chart_type",
        "category_id",
        "record_no AS chart_rank",
        "response_id",
    )
    order_by = ("response_id", -F.col("chart_rank"))
    return latest_per_key(entries_df.dropna(subset=key), key, *order_by).drop("copies")


def public_charts(responses: DataFrame) -> DataFrame:
    """Parse the public top-grossing feed, keeping the latest usable response per country and day."""
    snapshot_key = ["country", "chart_date"]
    is_nested = F.col("envelope") == "feed.entry"
    app_name = F.when(is_nested, get_text_field("im:name.label")).otherwise(
        get_text_field("name")
    )
    publisher_name = F.when(is_nested, get_text_field("im:artist.label")).otherwise(
        get_text_field("artistName")
    )
    entries_df = (
        records(responses, "public_charts")
        .select(
            F.upper("request_country").alias("country"),
            F.col("request_date").alias("chart_date"),
            "app_id",
            F.lit("grossing").alias("chart_type"),
            F.col("record_no").alias("chart_rank"),
            _coalesce_to_empty(app_name).alias("app_name"),
            _coalesce_to_empty(publisher_name).alias("publisher_name"),
            "response_id",
        )
        .dropna(subset=["country", "app_id"])
    )
    deduplicated_df = latest_per_key(
        entries_df, [*snapshot_key, "app_id"], "response_id", -F.col("chart_rank")
    )
    latest_responses_df = deduplicated_df.groupBy(*snapshot_key).agg(
        F.max("response_id").alias("response_id")
    )
    return deduplicated_df.join(
        latest_responses_df, [*snapshot_key, "response_id"]
    ).select(*entries_df.columns)


def _get_latest_records(
    found: DataFrame, key: Sequence[str], **value_columns: Column
) -> DataFrame:
    """Select ``value_columns`` from the latest record per key, dropping rows with a null key column."""
    selected_df = found.dropna(subset=list(key)).select(
        *key,
        *(value.alias(name) for name, value in value_columns.items()),
        *RECORD_ORDER,
    )
    return latest_per_key(selected_df, key, *RECORD_ORDER).drop("record_no", "copies")


def _coalesce_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _total_or_sum_of_parts(
    reader: FieldReader,
    total_fields: Sequence[str],
    part_fields: Sequence[str],
    data_type: str = "bigint",
) -> Column:
    """Return the first non-null total, falling back to the sum of the non-null parts."""
    parts_sum = F.aggregate(
        read_fields(reader, *part_fields),
        F.lit(0).cast(data_type),
        lambda acc, part: F.try_add(acc, part).try_cast(data_type),
    )
    return F.coalesce(coalesce_fields(reader, *total_fields), parts_sum, F.lit(0))


def _parse_amount(value: Column, parser: FieldReader) -> Column:
    """Parse a number or numeric string. The vendor uses an unquoted zero to mean unset."""
    text = F.when(is_quoted(value), F.substr(value, F.lit(2))).when(
        value.rlike(r"\A[-0.]*+[1-9]"), as_plain_number(value)
    )
    return parser(text)


def _parse_units(value: Column) -> Column:
    return F.coalesce(nonzero_integer(value), _parse_amount(value, to_exact))


def _parse_cents(value: Column) -> Column:
    return F.coalesce(
        nonzero_integer(value), _parse_amount(value, to_cents).try_cast("bigint")
    )


def _first_category_code(*field_names: str) -> Column:
    """Return the first non-empty category code as a string. Numeric zero is treated as unset."""

    def parse_code(value: Column) -> Column:
        return F.when(~number()(value).eqNullSafe(0), null_if_empty(as_text(value)))

    return coalesce_fields(parse_code, *field_names)
