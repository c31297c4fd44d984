"""Tests for cleaning up materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from storegauge.storage.scratch import discard, materialize, run_with_scratch_cleanup


@pytest.fixture
def folders():
    return {}


@pytest.fixture
def write(spark, folders):
    def materialize_single_row(purpose):
        df = materialize(spark.range(1, numPartitions=1), purpose)
        folders[purpose] = Path(urlparse(df.inputFiles()[0]).path).parent
        return df

    return materialize_single_row


def get_existing_folder_purposes(folders):
    return {purpose for purpose, folder in folders.items() if folder.exists()}


def test_cleanup_keeps_only_step_input_and_result(write, folders):
    input_df = write("given")

    def step():
        discard(write("freed"))
        inner_df = run_with_scratch_cleanup(lambda: write("inner"))
        assert inner_df.union(write("working")).union(input_df).count() == 3
        return write("result")

    assert run_with_scratch_cleanup(step).count() == 1
    assert get_existing_folder_purposes(folders) == {"given", "result"}


def test_cleanup_removes_all_intermediates_when_step_fails(write, folders):
    def failing_step():
        write("working")
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        run_with_scratch_cleanup(failing_step)
    assert not get_existing_folder_purposes(folders)
