"""Reference dates and model setup shared by the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace

# Fixed dates keep query results deterministic for a given input. Jobs take these as arguments.
TODAY = date(2026, 4, 8)
REPORT_MONTH = date(2026, 1, 1)
HOLDOUT_FROM = date(2025, 1, 1)
SCORE_MONTH = date(2025, 6, 1)


def build_models(
    spark: SparkSession, data_dir: str, *names_to_materialize: str
) -> Models:
    """Build the models for an input directory, materializing the named ones up front."""
    return Models(Workspace.temporary(spark, data_dir), REPORT_MONTH).keep(
        *names_to_materialize
    )
