"""Deterministic hash-based sampling that is reproducible across reruns and partitionings."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import repartition_full_width
from storegauge.functions.ranking import top_rows

# CDF of Poisson(1) at 0, 1, 2, ..., up to the point where it rounds to 1.
_POISSON_CDF = list(accumulate(exp(-1) / factorial(count) for count in range(18)))


def bottom_k_sample(
    df: DataFrame,
    group: Sequence[str],
    id_columns: Sequence[str],
    count: int,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of ``count`` rows per group, numbered from 1 in ``sample_no``.

    Selects the rows with the lowest hash of ``id_columns``, which must uniquely identify a row
    within its group. Samples are therefore mergeable: sampling a union is equivalent to sampling
    the union of its parts' samples. Each task shuffles at most ``count`` rows per group, and an
    existing sample can be updated incrementally with new rows.
    """
    row_hash = F.md5(F.concat_ws(":", F.lit(seed), *id_columns))
    return top_rows(df, group, [row_hash, *id_columns], count, "sample_no")


def poisson_bootstrap(
    df: DataFrame, id_columns: Sequence[str], num_resamples: int, seed: int = 0
) -> DataFrame:
    """Replicate each row once per ``resample``, with its bootstrap weight in ``copies``.

    Weights are independent Poisson(1) draws, so each row can be processed on its own.
    Resample 0 is the original data, with a weight of 1 for every row.
    """
    draws = (
        repartition_full_width(
            df.withColumn("_unit", F.xxhash64(F.lit(seed), *id_columns))
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn(
            "_draw", F.shiftrightunsigned(F.xxhash64("_unit", "resample"), 11) / 2**53
        )
    )
    when_clauses = (
        f"WHEN _draw < {cdf}d THEN {count}" for count, cdf in enumerate(_POISSON_CDF)
    )
    copies = F.expr(
        f"CASE WHEN resample = 0 THEN 1 {' '.join(when_clauses)} ELSE {len(_POISSON_CDF)} END"
    )
    return draws.withColumn("copies", copies).drop("_unit", "_draw")
