"""Every ready-made query against its SQL, on the sample tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal

import pytest

from storegauge import queries
from storegauge.operators.rules import HOME_COUNTRIES
from storegauge.plans.report_pack import SHEETS, COLUMN_FORMATS
from storegauge.queries import loading
from storegauge.queries.statements import get_equivalent_sql, has_equivalent_sql
from tests.helpers import assert_matches_sql, run_sql

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{found.name}")
    for found in pkgutil.iter_modules(queries.__path__)
    if found.ispkg
]
QUERIES = {
    name: function
    for area in QUERY_MODULES
    for name, function in inspect.getmembers(area, inspect.isfunction)
    if function.__module__ == area.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_equivalent_sql(name)]
DISPLAYED_SHEETS = [
    "games",
    "market_share",
    "genres",
    "concentration",
    "forecast",
    "portfolio",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Each selected query's comparison. A small query leaves cores idle, so several run at once."""

    def compare(name):
        # The smallest tables hold too few files and responses to show all their faults.
        size = "sf0.01" if QUERIES[name].__module__ == loading.__name__ else "sf0.001"
        result = QUERIES[name](spark, str(data_root / size))
        assert_matches_sql(result, data_root / size, get_equivalent_sql(name))

    selected = {item.name for item in request.session.items}
    wanted = [
        name
        for name in QUERIES_WITH_SQL
        if f"test_query_equals_sql[{name}]" in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in wanted}


@pytest.mark.parametrize("name", DISPLAYED_SHEETS)
def test_a_sheet_is_its_model_filtered_sorted_and_rounded(spark, data_root, name):
    sheet = SHEETS[name]
    folder = data_root / "sf0.001"
    order = (f"{c[1:]} DESC" if c.startswith("-") else c for c in sheet.order.split())
    recent = f"month >= (SELECT max(month) FROM model) - INTERVAL {sheet.recent_months} MONTH"
    columns, unrounded = run_sql(
        folder,
        f"""WITH model AS ({get_equivalent_sql(sheet.model)})
        SELECT {", ".join(sheet.columns.split())} FROM model
        WHERE {recent if sheet.recent_months else True}
          AND {f"country IN {HOME_COUNTRIES}" if sheet.home_only else True}
        ORDER BY {", ".join(order)}""",
    )

    def acceptable(column, value):
        """What may be shown. A value within float noise of a tie may go either way."""
        style = COLUMN_FORMATS[column]
        if value is None or style.decimals is None:
            return {value}
        step = Decimal(10) ** -style.decimals
        scaled = value * (100 if style.as_percent else 1)
        nudged = (Decimal(scaled * (1 + noise)) for noise in (-1e-12, 1e-12))
        return {float(near.quantize(step, ROUND_HALF_UP)) for near in nudged}

    found = QUERIES[f"report_{name}"](spark, str(folder)).collect()
    assert len(found) == len(unrounded) > 0
    for row, expected in zip(found, unrounded):
        assert all(
            row[c] in acceptable(c, value) for c, value in zip(columns, expected)
        ), row
