"""Map a document's hits to benchmark items without exploding to a row per document and item.

All items of a benchmark may start with the same instruction, and many documents may quote it. Each
passage is therefore mapped to its *item set*, identified by a short key that passages with the same
items share. Each union of item sets is expanded once, regardless of how many documents hit it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, join_hot_keys
from storegauge.llm.rows import materialize_and_cleanup
from storegauge.storage.scratch import discard

# Builds named summary columns from a sorted array of item ids.
ItemSummarizer = Callable[[Column], Mapping[str, Column]]


def item_sets(passages_df: DataFrame) -> DataFrame:
    """Compute each passage's ``item_set`` key from distinct (``passage``, ``item_id``) rows.

    The key is the set's size, so that larger sets sort later, followed by two sums of 64-bit hashes.
    """
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, item_id) AS decimal(28))) FILTER (WHERE item_id IS NOT NULL)"
        for seed in (1, 2)
    )
    key_expr = f"concat_ws(':', lpad(hex(count(item_id)), 16, '0'), {', '.join(hash_sums)}) AS item_set"
    return passages_df.groupBy("passage").agg(F.expr(key_expr))


def empty_item_array() -> Column:
    return F.array().cast("array<string>")


def with_item_summary(
    hits_df: DataFrame, members_df: DataFrame, summarize: ItemSummarizer
) -> DataFrame:
    """Replace each row's sorted ``item_sets`` with summary columns for their union.

    ``members_df`` holds distinct (``item_set``, ``item_id``) pairs. A union is represented as its
    largest set (``widest``) plus the ``extra`` ids from the other sets. These differences are
    computed once per pair of sets, so single-item sets are subsumed by the set of their shared
    instruction.
    """
    keyed_hits_df = hits_df.withColumns(
        {
            "mix": F.sha2(F.array_join("item_sets", " "), 256),
            "widest": F.array_max("item_sets"),
        }
    )
    combinations_df = keyed_hits_df.select(
        "mix", "widest", F.explode("item_sets").alias("item_set")
    ).distinct()
    differences_df = (
        combinations_df.filter("item_set != widest")
        .select("widest", "item_set")
        .distinct()
        .transform(join_hot_keys, members_df, ["item_set"])
        .join(
            members_df.withColumnRenamed("item_set", "widest"),
            ["widest", "item_id"],
            "left_anti",
        )
        .groupBy("widest", "item_set")
        .agg(F.collect_list("item_id").alias("added"))
    )
    unions_df = materialize_and_cleanup(
        join_hot_keys(combinations_df, differences_df, ["widest", "item_set"], "left")
        .groupBy("mix", "widest")
        .agg(
            F.expr("sort_array(array_distinct(flatten(collect_list(added)))) AS extra")
        ),
        "item-unions",
    )
    item_lists_df = members_df.groupBy(F.col("item_set").alias("widest")).agg(
        F.sort_array(F.collect_list("item_id")).alias("listed")
    )
    item_ids = F.sort_array(F.concat(F.coalesce("listed", empty_item_array()), "extra"))
    summary_columns = summarize(F.col("item_ids"))
    summaries_df = materialize_and_cleanup(
        join_hot_keys(
            unions_df.select("widest", "extra").distinct(),
            item_lists_df,
            ["widest"],
            "left",
        )
        .transform(computed_once, item_ids=item_ids)
        .select(
            _union_key(),
            *(column.alias(name) for name, column in summary_columns.items()),
        ),
        "item-descriptions",
    )
    result_df = materialize_and_cleanup(
        join_hot_keys(keyed_hits_df, unions_df.select("mix", _union_key()), ["mix"])
        .transform(join_hot_keys, summaries_df, ["union"])
        .drop("item_sets", "mix", "widest", "union"),
        "described-hits",
    )
    discard(unions_df, summaries_df)
    return result_df


def _union_key() -> Column:
    return F.sha2(F.to_json(F.struct("widest", "extra")), 256).alias("union")
