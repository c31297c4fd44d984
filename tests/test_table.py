"""Tests for table storage: upserts, schema migration and write atomicity."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from storegauge.storage import scratch
from storegauge.storage.location import VersionLog, Location
from storegauge.storage.schemas import TABLES
from storegauge.storage.table import KeyViolation, Table, TableSpec
from tests.helpers import (
    make_df,
    given,
    month,
    collect_sorted_rows,
    session_setting,
    create_workspace,
)

SALES_SCHEMA = "app string, day date, amount int, delivery bigint"
SALES_SPEC = TableSpec(
    "fact",
    "sales",
    "app string, day date not null, amount int, delivery bigint",
    key=("app", "day"),
    partition_date="day",
)
JANUARY, FEBRUARY = month(1), month(2)
INITIAL_ROWS = [("a", JANUARY, 1, 5), ("a", FEBRUARY, 2, 5), ("b", FEBRUARY, 3, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SALES_SPEC)
    table.replace(make_df(spark, SALES_SCHEMA, INITIAL_ROWS))
    return table


def test_upsert_replaces_whole_rows_and_skips_unaffected_partitions(spark, table):
    january_files = table.read(["2025-01"]).inputFiles()
    incoming_rows = [(None, FEBRUARY, 9, 1), ("a", FEBRUARY, None, 1)]
    for _ in range(2):
        assert table.upsert(make_df(spark, SALES_SCHEMA, incoming_rows)) == ["2025-02"]
        assert set(collect_sorted_rows(table.read())) == {
            INITIAL_ROWS[0],
            INITIAL_ROWS[2],
            *incoming_rows,
        }
    assert table.read(["2025-01"]).inputFiles() == january_files


def test_upsert_rewrites_only_affected_partition_or_bucket(spark, tmp_path):
    workspace = create_workspace(
        spark,
        tmp_path,
        chart_ranks=[{"app_id": "a", "chart_date": month(n)} for n in (1, 2, 3)],
        app_listings=[{"app_id": str(i)} for i in range(40)],
    )
    single_day_df = given(spark, "chart_ranks", {"app_id": "b", "chart_date": month(2)})
    assert workspace.adopt("chart_ranks").upsert(single_day_df) == ["2025-02"]
    february_df = workspace.read_between("chart_ranks", month(2), month(2))
    assert {Path(file).parent.name for file in february_df.inputFiles()} == {
        "part=2025-02"
    }

    listings_table = workspace.adopt("app_listings")
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        listings_table.upsert(
            given(spark, "app_listings", {"app_id": "7", "app_name": "Seven"})
        )
    assert (
        len(listings_table.superseded_folders())
        == 1
        < len(listings_table.read().inputFiles())
    )
    assert listings_table.read().count() == 40


def test_table_keeps_existing_partitioning_until_overwritten(spark, tmp_path):
    Table(spark, str(tmp_path), replace(SALES_SPEC, partition_date=None)).replace(
        make_df(spark, SALES_SCHEMA, INITIAL_ROWS)
    )
    table = Table(spark, str(tmp_path), SALES_SPEC)
    assert table.upsert(make_df(spark, SALES_SCHEMA, INITIAL_ROWS[:1])) == ["all"]
    table.replace(table.read())
    assert table.upsert(make_df(spark, SALES_SCHEMA, INITIAL_ROWS[:1])) == ["2025-01"]
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_not_null_is_enforced_when_key_check_is_disabled(spark, table):
    with pytest.raises(KeyViolation, match="1 rows lack"):
        table.replace(make_df(spark, SALES_SCHEMA, [("a", None, 1, 1)]), verify=False)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_late_arriving_rows_do_not_overwrite_newer_rows(spark, table):
    incoming_rows = [
        ("a", JANUARY, 10, 4),
        ("a", FEBRUARY, 20, 6),
        ("b", FEBRUARY, 30, 1),
    ]
    table.upsert(make_df(spark, SALES_SCHEMA, incoming_rows), newest_by="delivery")
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], *incoming_rows[1:]]


def test_insert_missing_only_appends(spark, table):
    initial_files = set(table.read().inputFiles())
    incoming_df = make_df(
        spark, SALES_SCHEMA, [("a", JANUARY, 10, 9), ("c", JANUARY, 4, 9)]
    )
    assert collect_sorted_rows(table.insert_missing(incoming_df)) == [
        ("c", JANUARY, 4, 9)
    ]
    assert collect_sorted_rows(table.insert_missing(incoming_df)) == []
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("c", JANUARY, 4, 9)]
    assert initial_files < set(table.read().inputFiles())


def test_replace_slices_deletes_keys_missing_from_input(spark, table):
    table.replace_slices(make_df(spark, SALES_SCHEMA, [("z", FEBRUARY, 7, 1)]), ["day"])
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], ("z", FEBRUARY, 7, 1)]


def test_replace_parts_with_empty_input_clears_partition(spark, table):
    table.replace_parts(make_df(spark, SALES_SCHEMA, []), ["2025-02"])
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0]]


def test_empty_batch_is_noop(spark, table):
    initial_files = table.read().inputFiles()
    empty_df = make_df(spark, SALES_SCHEMA, [])
    assert table.upsert(empty_df, newest_by="delivery") == []
    assert table.replace_slices(empty_df, ["day"]) == []
    assert table.read().inputFiles() == initial_files


@pytest.mark.parametrize(
    "bad", [[INITIAL_ROWS[0], INITIAL_ROWS[0]], [("a", None, 1, 1)]]
)
def test_rejects_rows_that_violate_constraints(spark, table, bad):
    for write_method in (table.replace, table.upsert, table.insert_missing):
        with pytest.raises(KeyViolation):
            write_method(make_df(spark, SALES_SCHEMA, bad))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("app") == "b", F.raise_error("stopped for the test")
    ).otherwise(0)
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(table.read().withColumn("amount", failing_expr))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_readers_keep_snapshot_and_superseded_folders_are_listed(spark, table):
    snapshot_df = table.read()
    table.upsert(make_df(spark, SALES_SCHEMA, [("a", JANUARY, 8, 8)]))
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=2025-01"
    ]


def test_migration_adds_columns_and_keeps_rows(spark, table, tmp_path):
    evolved_table = Table(
        spark,
        str(tmp_path),
        replace(SALES_SPEC, columns=f"{SALES_SPEC.columns}, note string"),
    )
    assert evolved_table.create_or_migrate() == ["note"]
    assert evolved_table.create_or_migrate() == []
    evolved_table.insert_missing(
        make_df(spark, "extra int, note string, day date", [(1, "new", JANUARY)])
    )
    assert collect_sorted_rows(evolved_table.read()) == [
        (None, JANUARY, None, None, "new"),
        *((*r, None) for r in INITIAL_ROWS),
    ]
    assert evolved_table.read(stamped=True).filter("loaded_at IS NULL").isEmpty()

    incompatible_spec = replace(
        SALES_SPEC, columns=SALES_SPEC.columns.replace("amount int", "amount string")
    )
    with pytest.raises(TypeError, match="amount"):
        Table(spark, str(tmp_path), incompatible_spec).create_or_migrate()


def test_second_concurrent_commit_fails(spark, tmp_path):
    version_log = VersionLog(Location(spark, str(tmp_path)))
    base_version = version_log.add({"writer": "first"}, after=None)
    version_log.add({"writer": "quick"}, after=base_version)
    with pytest.raises(FileExistsError):
        version_log.add({"writer": "slow"}, after=base_version)
    assert version_log.latest()["writer"] == "quick"


@pytest.mark.parametrize("spec", TABLES.values(), ids=TABLES)
def test_table_specs_are_consistent(spec):
    assert set(spec.key) <= set(spec.types)
    assert spec.partition_date is None or spec.partition_date in set(spec.key) & set(
        spec.required
    )
    assert spec.bucket_column is None or spec.bucket_column in spec.key


def test_staged_data_is_cleaned_up_on_exit(spark):
    with scratch.materialized(spark.range(3), "staged") as staged_df:
        staged_location = Location(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 3
    assert not staged_location.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "anything")
