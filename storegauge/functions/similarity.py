"""Exact similarity join of weighted sets, comparing only pairs that share a rare feature.

Prefix filtering (Bayardo, Ma and Srikant, 2007): a set's frequent, low-weight features cannot reach
the threshold on their own, so they generate no candidates. With a feature space as small as
trigrams, the candidate count still grows with the product of both sides. Candidates are therefore
never materialized as rows: Spark partitions the sets into tiles of bounded size, and each task
scores its own candidates and returns only the matches.
"""

from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions import tile_search
from storegauge.functions.frames import computed_once
from storegauge.functions.ranking import top_rows

# Pickle the search module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(tile_search)

_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def with_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add the distinct ``trigrams`` of a text's lowercased words, space-padded on both sides."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0)
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    trigram_sql = (
        "if(sign = ' ', NULL, concat(get(_signs, i - 1), sign, get(_signs, i + 1)))"
    )
    trigrams = F.expr(
        f"array_distinct(array_compact(transform(_signs, (sign, i) -> {trigram_sql})))"
    )
    chars_df = computed_once(df, _signs=F.split(padded, ""))
    return chars_df.withColumn("trigrams", trigrams).drop("_signs")


def encode_trigram(trigram_col: str) -> Column:
    """Pack a trigram's three code points into a bigint: same sort order, half the space."""
    first, second, third = (
        F.ascii(F.substring(trigram_col, pos, 1)).cast("bigint") for pos in (1, 2, 3)
    )
    return F.shiftleft(first, 42) + F.shiftleft(second, 21) + third


def build_weighted_sets(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate ``id``, ``feature`` and ``weight`` rows into one row per id, for ``cosine_join``.

    A feature must have the same weight in every set. ``extra_cols`` are passed through and must be
    functionally dependent on the id.
    """
    weight_window = Window.partitionBy("id").orderBy("weight", "feature")
    squared_weight = F.col("weight") ** 2
    entries = F.collect_list(
        F.struct("mass_left", "feature", squared_weight.alias("mass"))
    )
    return (
        features.withColumn("mass_left", F.sum(squared_weight).over(weight_window))
        .groupBy("id", *extra_cols)
        .agg(
            F.sort_array(entries).alias("entries"),
            F.sqrt(F.max("mass_left")).alias("norm"),
        )
    )


def cosine_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    count: int | None = None,
    owner: str = "id",
    features_per_block: int = 2_500_000,
) -> DataFrame:
    """Return the ``probe`` and ``target`` ids of all pairs with ``cosine`` at least ``threshold``.

    The threshold must be positive, and cosines are rounded to nine decimals. If ``count`` is set,
    matches are grouped by the target column ``owner``, and each probe keeps its top ``count``
    owners, each represented by its best target and numbered in ``rank``. Ties are broken by lowest
    owner and target.

    Both sides are split into blocks of at most roughly ``features_per_block`` features, and each
    task holds one block from each side. The inputs are read twice, as they are counted first.
    """

    def count_blocks(sets: DataFrame) -> int:
        return ceil(
            (sets.agg(F.sum(F.size("entries"))).first()[0] or 1) / features_per_block
        )

    spark = probes.sparkSession
    grid_cols = count_blocks(targets)
    grid_rows = max(
        count_blocks(probes), spark.sparkContext.defaultParallelism // grid_cols
    )
    row_start_sql = f"pmod(hash(id), {grid_rows}) * {grid_cols}"
    col_index_sql = f"pmod(hash(id, `{owner}`), {grid_cols})"
    tiled_probes = probes.selectExpr(
        f"explode(sequence({row_start_sql}, {row_start_sql} + {grid_cols - 1})) AS tile",
        "id AS probe",
        "entries.feature AS features",
        "entries.mass AS masses",
    )
    tiled_targets = targets.selectExpr(
        f"explode(sequence({col_index_sql}, {grid_rows * grid_cols - 1}, {grid_cols})) AS tile",
        "id AS target",
        f"`{owner}` AS owner",
        "entries.feature AS features",
        "norm",
    )
    tiles = tiled_probes.unionByName(tiled_targets, allowMissingColumns=True)
    pairs = tiles.repartitionById(grid_rows * grid_cols, "tile").mapInArrow(
        partial(tile_search.search_tile, threshold=threshold, count=count),
        tiles.selectExpr("probe", "target", "owner", "norm AS cosine").schema,
    )
    if count is None:
        return pairs
    best_per_owner = pairs.groupBy("probe", "owner").agg(
        F.expr("min(struct(-cosine, target)).target AS target"),
        F.max("cosine").alias("cosine"),
    )
    return top_rows(
        best_per_owner, ["probe"], [F.desc("cosine"), "owner"], count, "rank"
    )
