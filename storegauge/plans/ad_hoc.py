"""Ad hoc queries: export any model to CSV, or run Spark SQL against the stored tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.storage.exports import make_timestamped_path, write_csv
from storegauge.storage.schemas import TABLES

log = logging.getLogger(__name__)


def export_model(
    workspace: Workspace,
    model: str,
    report_month: date,
    output_dir: str,
    where: str = "true",
) -> str:
    """Compute one model, write it as CSV to a new folder and return the folder path.

    ``where`` is a SQL predicate that filters the model's rows, for example to one game or month.
    """
    folder = make_timestamped_path(output_dir, model)
    write_csv(Models(workspace, report_month)[model].filter(where), folder)
    log.info("Wrote %s to %s", model, folder)
    return folder


def run_sql(workspace: Workspace, statement: str) -> DataFrame:
    """Register each stored table as a temp view of the same name and run a Spark SQL statement."""
    for name in TABLES:
        workspace.table(name).read(stamped=True).createOrReplaceTempView(name)
    return workspace.spark.sql(statement)
