"""Helpers for building small test corpora."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """text_hash copies copy kept digest content fingerprint component component_id
    words n_words n_hit spans start end data row number before range shard slot score offending
    licenses length ids id size offset sequence_id weight stratum toxic a.b x`y""".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts, and null, negative and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "Ünïcödé ΣΟΦΌΣ 你好，世界 🙂 a\x00b"),
        (904, generate_random_text(904, 60_000)),
        (905, generate_random_text(905, 40)),
        (905, generate_random_text(905, 40)),
        (906, generate_random_text(906, 40)),
        (906, generate_random_text(907, 40)),
        (-(2**63), generate_random_text(908, 40)),
        (None, generate_random_text(909, 40)),
        (None, None),
    ]


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` (default all) as a multiset of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
