"""Tests comparing models and loads with SQL on dirty (ties, nulls, hot keys) and empty tables."""

import pytest

from storegauge.operators.actuals import GAME_SETTINGS
from storegauge.plans.models import Models
from storegauge.queries import value
from storegauge.queries.context import build_models
from storegauge.queries.statements import get_equivalent_sql, has_equivalent_sql
from tests.helpers import assert_matches_sql, create_input_folder
from tests.rough_tables import write_dirty_copy

# The launch_survival SQL assumes a later report month than these models use.
MODELS_WITH_SQL = [
    name
    for name in Models.names()
    if has_equivalent_sql(name) and name != "launch_survival"
]


@pytest.fixture(scope="module", params=["rough", "empty"])
def folder(request, spark, data_root, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return create_input_folder(target_dir)
    return str(write_dirty_copy(data_root / "sf0.01", target_dir))


@pytest.fixture(scope="module")
def models(spark, folder):
    return build_models(spark, folder, *MODELS_WITH_SQL)


@pytest.mark.parametrize("name", MODELS_WITH_SQL)
def test_model_equals_sql(models, folder, name):
    model_df = models[name]
    passthrough_columns = {
        "calendar_revenue": GAME_SETTINGS,
        "genre_scorecard_month": ["report_month"],
    }
    assert_matches_sql(
        model_df.drop(*passthrough_columns.get(name, [])),
        folder,
        get_equivalent_sql(name),
    )


def test_launch_survival_equals_sql(spark, folder):
    survival_df = value.launch_survival(spark, folder)
    assert_matches_sql(survival_df, folder, get_equivalent_sql("launch_survival"))
