"""Category revenue under the vendor's point-in-time and current classifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.operators.estimates import CATEGORY_MONTH


def build_genre_histories(changes: DataFrame, files: DataFrame) -> DataFrame:
    """Return each reclassified app's ``first_genre`` and, in ``steps``, its month-end genre for
    each month with a change. A change takes effect on the UTC date on which its file landed.
    """
    effective_date = (
        "date_from_unix_date(int(floor(unix_seconds(landed_at) / 86400))) AS effective"
    )
    sort_key = F.struct("effective", "file_id")
    return (
        changes.dropna(subset=["genre_from", "genre_to"])
        .join(files.selectExpr("file_id", effective_date), "file_id")
        .groupBy("unified_id", F.trunc("effective", "month").alias("since"))
        .agg(
            F.min_by("genre_from", sort_key).alias("was"),
            F.max_by("genre_to", sort_key).alias("genre"),
        )
        .groupBy(F.col("unified_id").alias("unified_app_id"))
        .agg(
            F.min_by("was", "since").alias("first_genre"),
            F.sort_array(F.collect_list(F.struct("since", "genre"))).alias("steps"),
        )
    )


def restate_category_revenue(
    monthly_estimates: DataFrame, categories: DataFrame, histories: DataFrame
) -> DataFrame:
    """Compute original, restated and reclassified revenue per category, country and month.

    This separates real growth from the effect of reclassification. An app that was never
    reclassified keeps its category.
    """
    apps = join_hot_keys(categories, histories, ["unified_app_id"], "left")
    genre_as_of_month = (
        "try_element_at(filter(steps, step -> step.since <= month), -1).genre"
    )
    revenue_flows = (
        monthly_estimates.filter("revenue_cents > 0")
        .join(apps, "app_id")
        .groupBy(
            "country",
            "month",
            F.expr(f"coalesce({genre_as_of_month}, first_genre, category) AS was"),
            F.expr("coalesce(try_element_at(steps, -1).genre, category) AS now"),
        )
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    sum_conditions = {
        "then_cents": "is_then",
        "now_cents": "NOT is_then",
        "moved_out_cents": "is_then AND was != now",
        "moved_in_cents": "NOT is_then AND was != now",
    }
    return (
        revenue_flows.selectExpr(
            "*", "stack(2, was, true, now, false) AS (category, is_then)"
        )
        .groupBy(*CATEGORY_MONTH)
        .agg(
            *(
                F.expr(f"sum(if({condition}, cents, 0)) AS {name}")
                for name, condition in sum_conditions.items()
            )
        )
    )
