"""Schemas and readers for the tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.sources.folders import Delivery, DeliveryFolder
from storegauge.storage.exports import read_csv
from storegauge.storage.location import Location
from storegauge.storage.schemas import LAUNCH_MONTHS

INPUT_SCHEMAS = {
    "landed_files": """file_id bigint, kind string, file_name string, landed_at timestamp,
        file_bytes binary""",
    "api_responses": """response_id bigint, endpoint string, os string, country string,
        app_id string, request_date date, granularity string, chart_type string,
        category_id string, http_status int, fetched_at timestamp, body string""",
    "app_estimates": """load_id bigint, app_id string, country string, os string,
        period_date date, granularity string, downloads bigint, revenue_cents bigint,
        origin string, loaded_at timestamp""",
    "app_listings": """app_id string, country string, os string, unified_app_id string,
        app_name string, publisher_name string, publisher_id string, category_id string,
        release_date date, icon_url string, price double, rating double, ratings_count bigint""",
    "app_catalog": """entry_id bigint, unified_app_id string, app_name string, genre string,
        sub_genre string, theme string, art_style string""",
    "chart_ranks": """app_id string, country string, os string, chart_date date,
        chart_type string, category_id string, chart_rank int""",
    "app_retention": """app_id string, os string, cohort_date date, retention_d1 double,
        retention_d7 double, retention_d30 double, retention_d90 double, retention_m1 double,
        retention_m3 double""",
    "market_totals": """kind string, category_id string, category_name string, country string,
        os string, period_date date, granularity string, revenue_cents bigint, downloads bigint,
        num_apps int""",
    "company_games": """game_id bigint, product_code string, product_name string, market string,
        unified_app_id string, genre string, iap_pct_override double, benchmark_valid_to date""",
    "launch_revenue": "product_code string, market string, ob_date date, grand_total double, "
    + ", ".join(f"{month} double" for month in LAUNCH_MONTHS),
    "game_edits": """edit_id bigint, kind string, product_name string, market string,
        valid_to date, iap_pct double, edited_at timestamp""",
    "rule_sets": """rule_id bigint, kind string, market string, term string, maps_to string,
        rate double""",
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``, ``<name>.jsonl`` or ``<name>.csv``.

    ``landed_files`` may also be a folder of raw delivered files.
    """
    if name not in INPUT_SCHEMAS:
        raise FileNotFoundError(
            f"{name} is not an input table, so a job has to store it first"
        )
    schema = INPUT_SCHEMAS[name]
    path = f"{input_dir}/{name}"
    if Location(spark, f"{path}.parquet").exists():
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    if Location(spark, f"{path}.jsonl").exists():
        return spark.read.json(f"{path}.jsonl", schema, mode="FAILFAST")
    if Location(spark, f"{path}.csv").exists():
        return read_csv(spark, f"{path}.csv", schema)
    if name == "landed_files" and Location(spark, path).exists():
        return DeliveryFolder(spark, path).files()
    raise FileNotFoundError(f"{input_dir} holds no table {name}")


def read_delivery(spark: SparkSession, input_dir: str) -> Delivery:
    """Return the delivered files as a splittable folder if one exists, otherwise as a table."""
    folder = Location(spark, f"{input_dir}/landed_files")
    if folder.exists():
        return DeliveryFolder(spark, folder.path)
    return read_input(spark, input_dir, "landed_files")
