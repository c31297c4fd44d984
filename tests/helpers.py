"""Helpers for building test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storegauge.operators.rules import MarketRules
from storegauge.plans.workspace import Workspace
from storegauge.session import SETTINGS
from storegauge.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2026, 4, 1, 12, tzinfo=UTC)

# Default column values for test input rows. Other columns default to null.
_DEFAULTS = {
    "landed_files": {"file_name": "delivery.txt", "landed_at": NOON},
    "api_responses": {
        "os": "ios",
        "request_date": NOON.date(),
        "granularity": "monthly",
        "http_status": 200,
        "fetched_at": NOON,
    },
    "app_estimates": {
        "country": "VN",
        "os": "ios",
        "granularity": "monthly",
        "origin": "file",
        "loaded_at": NOON,
    },
    "app_listings": {"country": "VN", "os": "ios"},
    "chart_ranks": {
        "country": "VN",
        "os": "ios",
        "chart_type": "topgrossing",
        "category_id": "1",
    },
    "app_retention": {"os": "ios"},
    "company_games": {"market": "Vietnam"},
    "launch_revenue": {"market": "Vietnam"},
    "game_edits": {"market": "Vietnam", "edited_at": NOON},
    "rule_sets": {"market": "", "term": "", "maps_to": ""},
}


def month(number: int, year: int = 2025) -> date:
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(names, row, strict=True)) for row in rows])
    )


def model_rows(
    spark: SparkSession, names: str, rows: Iterable[Sequence], **constants
) -> DataFrame:
    """Create a model DataFrame with an inferred schema, adding ``constants`` to every row."""
    records = [constants | dict(zip(names.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def given(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create an input DataFrame from partial rows, with sequential IDs if the table has an ID."""
    return spark.createDataFrame(_build_input_table(table, rows))


def write_input(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_input_table(table, rows), path)


def create_input_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows to an input directory. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_input(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def create_workspace(
    spark: SparkSession, folder: Path, **tables: Iterable[dict]
) -> Workspace:
    """Create a workspace with the given input rows and an uninitialized store."""
    return Workspace(
        spark, create_input_folder(folder / "input", **tables), str(folder / "store")
    )


def make_landed_file(kind: str, text: str, **columns) -> dict:
    """Build a ``landed_files`` row, using the text encoding for the given file kind."""
    encoding = "utf-16" if kind in ("performance", "changelog") else "utf-8"
    return {
        "kind": kind,
        "file_bytes": text.encode(encoding) if text else b"",
    } | columns


def make_response(endpoint: str, body, **columns) -> dict:
    """Build an ``api_responses`` row, serializing the body as JSON unless it is a str or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"endpoint": endpoint, "body": text} | columns


SAMPLE_RULES = [
    {"kind": "country", "market": "Vietnam", "term": "VN"},
    {"kind": "country", "market": "Straits", "term": "SG"},
    {"kind": "country", "market": "Straits", "term": "MY"},
    {"kind": "primary", "market": "Vietnam", "maps_to": "VN"},
    {"kind": "primary", "market": "Straits", "maps_to": "SG"},
    {"kind": "context", "market": "Vietnam", "maps_to": "VN"},
    {"kind": "rate", "market": "Vietnam", "term": "rpg", "rate": 0.1},
    {"kind": "default_rate", "market": "Vietnam", "rate": 0.05},
    {"kind": "category", "term": "rpg", "maps_to": "RPG"},
    {"kind": "pattern", "term": "Moon", "maps_to": "RPG"},
    {"kind": "pattern", "term": "moon harbor", "maps_to": "Builder"},
    {"kind": "pattern", "term": "KIẾM", "maps_to": "Wuxia"},
]


def sample_rules(spark: SparkSession) -> MarketRules:
    return MarketRules(given(spark, "rule_sets", *SAMPLE_RULES))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def with_default_settings(spark: SparkSession) -> SparkSession:
    """Return a new session that uses Spark's defaults instead of the recommended settings."""
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(name)
    return session


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default all) as sorted tuples, with floats to 9 significant digits."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(map(_round_float, row)) for row in rows), key=_sort_key)


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an input directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that columns and rows match the query's in any order, with a 1e-9 float tolerance."""
    columns, expected = run_sql(data_dir, query)
    assert sorted(actual_df.columns) == sorted(columns)
    assert_same_rows(
        [tuple(row) for row in actual_df.select(*columns).collect()], expected
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_exact_first_sort_key),
        sorted(expected, key=_exact_first_sort_key),
    ):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def _build_input_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = INPUT_SCHEMAS[table]
    first_col, first_type = schema.split(",")[0].split()
    records = [
        ({first_col: row_id} if first_type == "bigint" else {})
        | _DEFAULTS.get(table, {})
        | row
        for row_id, row in enumerate(rows, start=1)
    ]
    return _to_arrow_table(schema, records)


def _round_float(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _sort_key(row: Iterable) -> list:
    return [
        (
            value is not None,
            _sort_key(value) if isinstance(value, list) else _round_float(value),
        )
        for value in row
    ]


def _exact_first_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding errors do not misalign matching rows."""
    return _sort_key(
        None if isinstance(value, float) else value for value in row
    ), _sort_key(row)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
