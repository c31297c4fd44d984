"""Per-group fitting of small models using native Spark expressions, with no driver-side loop."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAUSS_JORDAN = """aggregate(sequence(0, size(system) - 1), system, (m, p) ->
    transform(m, (row, i) -> transform(row, (cell, j) ->
        if(i = p, cell / m[p][p], cell - row[p] * m[p][j] / m[p][p]))))"""


def minimize(
    objective: Callable[[Column], Column],
    low: float,
    high: float,
    grid_size: int = 33,
    num_refinements: int = 26,
) -> Column:
    """Minimize ``objective`` between two positive bounds.

    Returns a struct of the minimum (``value``) and the argmin (``at``). A log-spaced grid search
    locates the basin, then each refinement halves the bracket around the best point. The objective
    may return any orderable type, so calls can be nested to optimize several parameters.
    """
    step = (high / low) ** (1 / (grid_size - 1))
    factors_by_round = [[step**i for i in range(1, grid_size)]]
    factors_by_round += [
        [step ** -(0.5**n), step ** (0.5**n)] for n in range(1, num_refinements + 1)
    ]

    def evaluate(point: Column) -> Column:
        return F.struct(objective(point).alias("value"), point.alias("at"))

    def update_best(best: Column, factors: Column) -> Column:
        def scale_and_clamp(factor: Column) -> Column:
            return F.least(F.greatest(best["at"] * factor, F.lit(low)), F.lit(high))

        return F.least(
            best,
            F.array_min(F.transform(F.transform(factors, scale_and_clamp), evaluate)),
        )

    schedule_sql = _array_sql(
        [
            _array_sql([f"{factor}d" for factor in factors])
            for factors in factors_by_round
        ]
    )
    return F.aggregate(F.expr(schedule_sql), evaluate(F.lit(float(low))), update_best)


def build_normal_equations(
    df: DataFrame, group: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Compute each group's sufficient statistics for least squares: ``samples`` and ``moments``.

    ``moments`` is the augmented matrix [X'X | X'y], with one row per feature.
    """
    columns = [*features, target]
    moments = _build_moment_matrix(
        len(features), lambda i, j: f"sum(`{columns[i]}` * `{columns[j]}`)"
    )
    return df.groupBy(*group).agg(F.count("*").alias("samples"), moments)


def roll_up_normal_equations(
    equations: DataFrame, group: Sequence[str], num_features: int
) -> DataFrame:
    """Aggregate normal equations to coarser groups without rescanning the source rows."""
    moments = _build_moment_matrix(num_features, lambda i, j: f"sum(moments[{i}][{j}])")
    return equations.groupBy(*group).agg(F.sum("samples").alias("samples"), moments)


def solve_nonnegative_ridge(equations: DataFrame, l2_penalty: float) -> DataFrame:
    """Replace ``moments`` with the non-negative ``weights`` that minimize the mean squared error
    plus ``l2_penalty`` times their squared L2 norm. A positive penalty makes the solution unique.

    The optimum is the unconstrained solution for some subset of the features, with the other
    weights at 0. All subsets are enumerated, which is exact but only suits a handful of features.
    """
    system_sql = f"""transform(moments, (row, i) -> transform(row, (moment, j) -> if(
        getbit(subset, i) = 1, moment + if(i = j, samples * {l2_penalty}d, 0), double(i = j))))"""
    explained_ss_sql = """aggregate(
        zip_with(weights, moments, (weight, row) -> weight * row[size(moments)]),
        0d, (total, part) -> total + part)"""
    return (
        equations.selectExpr(
            "*", "explode(sequence(0, shiftleft(1, size(moments)) - 1)) AS subset"
        )
        .withColumn("system", F.expr(system_sql))
        .withColumn(
            "weights", F.expr(f"transform({_GAUSS_JORDAN}, row -> row[size(system)])")
        )
        .filter("array_min(weights) >= 0")
        .groupBy(*(name for name in equations.columns if name != "moments"))
        .agg(
            F.max_by("weights", F.expr(f"struct({explained_ss_sql}, -subset)")).alias(
                "weights"
            )
        )
    )


def _build_moment_matrix(
    num_features: int, cell_sql: Callable[[int, int], str]
) -> Column:
    rows = [
        _array_sql([cell_sql(i, j) for j in range(num_features + 1)])
        for i in range(num_features)
    ]
    return F.expr(_array_sql(rows)).alias("moments")


def _array_sql(elements: Sequence[str]) -> str:
    return f"array({', '.join(elements)})"
