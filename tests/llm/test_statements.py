from collections import Counter

import duckdb
import pytest

from storegauge.llm import queries, statements
from tests.llm.corpus import bag


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.readmitted_documents, statements.READMITTED_DOCUMENTS_SQL),
    ],
    ids=["contamination", "exact duplicates", "readmitted documents"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        result = query(spark, str(data_dir))
        assert result.columns == expected.columns
        assert bag(result) == Counter(expected.fetchall())
