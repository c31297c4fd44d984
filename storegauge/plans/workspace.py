"""Table access for jobs, backed by an input directory and a writable store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.operators.estimates import current_estimates
from storegauge.operators.rules import MarketRules
from storegauge.sources import payloads
from storegauge.sources.folders import Delivery
from storegauge.sources.inputs import INPUT_SCHEMAS, read_delivery, read_input
from storegauge.storage.schemas import TABLES
from storegauge.storage.scratch import new_scratch_path
from storegauge.storage.table import Table

# Store tables that need conversion from the input format: name -> (input table, converter).
_INPUT_CONVERTERS = {
    "app_estimates": ("app_estimates", current_estimates),
    "active_users": ("api_responses", payloads.active_users),
    "app_ratings": ("api_responses", payloads.app_ratings),
    "ad_activity": ("api_responses", payloads.ad_activity),
    "public_charts": ("api_responses", payloads.public_charts),
}


class Workspace:
    """Read each table from the store if it has been loaded, falling back to the input directory.

    This lets the same jobs run on a store built from raw deliveries or directly on externally
    loaded tables. The input is never modified.
    """

    def __init__(self, spark: SparkSession, input_dir: str, store_dir: str):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.store_dir = str(store_dir)

    @classmethod
    def temporary(cls, spark: SparkSession, input_dir: str) -> "Workspace":
        """Create a workspace with an empty temporary store that lasts until the process exits."""
        return cls(spark, input_dir, new_scratch_path(spark, "store"))

    @property
    def rules(self) -> MarketRules:
        return MarketRules(self.input("rule_sets"))

    @property
    def delivery(self) -> Delivery:
        return read_delivery(self.spark, self.input_dir)

    def input(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.input_dir, name)

    def table(self, name: str) -> Table:
        """Return a handle to a store table, which may not exist yet."""
        return Table(self.spark, self.store_dir, TABLES[name])

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, one per key. Empty if only created, with no input data."""
        table = self.table(name)
        if table.is_loaded():
            return table.read()
        input_name, convert = _INPUT_CONVERTERS.get(name, (name, lambda df: df))
        try:
            return convert(self.input(input_name))
        except FileNotFoundError:
            if table.exists():
                return table.read()
            raise

    def read_between(self, name: str, start: date, end: date) -> DataFrame:
        """Read rows dated ``start`` to ``end`` inclusive, pruning other monthly partitions."""
        table = self.table(name)
        start_index, end_index = (day.year * 12 + day.month - 1 for day in (start, end))
        months = [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(start_index, end_index + 1)
        ]
        df = table.read(months) if table.is_loaded() else self.read(name)
        return df.filter(F.col(table.spec.partition_date).between(start, end))

    def estimate_log(self) -> DataFrame | None:
        """Return the raw estimate load log if ``read`` would deduplicate it, otherwise None."""
        try:
            return (
                None
                if self.table("app_estimates").is_loaded()
                else self.input("app_estimates")
            )
        except FileNotFoundError:
            return None

    def adopt(self, name: str) -> Table:
        """Return a store table for updating, first copying it from the input if needed."""
        table = self.table(name)
        if name == "app_estimates" and (log_df := self.estimate_log()) is not None:
            table.replace(
                current_estimates(log_df, by_date=True), verify=False, gathered=True
            )
        elif name in INPUT_SCHEMAS and not table.is_loaded():
            table.replace(self.read(name), verify=name not in _INPUT_CONVERTERS)
        return table
