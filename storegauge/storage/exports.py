"""Human-readable CSV exports: sorted, with a header row and spreadsheet-compatible quoting."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def make_timestamped_path(output_dir: str, name: str) -> str:
    """Return a timestamped folder path, so that an export never overwrites an earlier one."""
    return f"{str(output_dir).rstrip('/')}/{name}_{datetime.now(UTC):%Y%m%dT%H%M%S_%f}"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder. Reading them in name order preserves the input's sort order.

    Array, map and struct columns, which CSV does not support, are serialized as JSON.
    """
    nested_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    serialized_df = rows.withColumns(
        {name: F.to_json(f"`{name}`") for name in nested_columns}
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV in the export dialect, failing on a header mismatch or a malformed row."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder, schema)
