"""Spelling variant clustering: map each rare word to a frequent word at edit distance 1.

A single edit removes at most one letter and adds at most one, so it changes the word's
letter-count vector by an L1 distance of at most 2. Words of each length are indexed in a k-d tree
of these vectors. The top levels are Spark partitions, each with a ``WordTree`` below it. A word
probes the trees for its own length and for one less, only in partitions reachable by one edit.
"""

from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, repartition_full_width
from storegauge.llm.letter_tree import WordTree, letter_count_vectors
from storegauge.llm.rows import materialize_and_cleanup, text_or_empty
from storegauge.llm.tasks import Batches, make_batch_udf, map_batches
from storegauge.storage.scratch import discard

# ASCII letters and the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"

_TREE_KEY = ["length", "cell", "part"]
# Role of a word routed to a tree: indexed member, same-cell probe or cross-cell probe.
_MEMBER, _INSIDER, _OUTSIDER = range(3)
_PROBES_PER_BATCH = 2000
_PAIR_SCHEMA = "word string, n long, other string, other_n long, role int"


def extract_word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per match of ``pattern``, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate output rows.
    Other columns are ignored.
    """
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    letters_per_tree: int = 500_000,
) -> DataFrame:
    """Map each word to its preferred spelling.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its occurrence count, and ``n_near`` is its number of neighbours at edit
    distance 1 (one code point inserted, deleted or substituted). ``form`` is the most frequent
    neighbour, with ties going to the lowest in code-point order, provided its count ``form_n`` is
    at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of
    ``form`` links, or the word itself if it has no ``form``.

    Null words, empty words and other columns are ignored. Words are compared in full regardless of
    length. Empty input produces no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize_and_cleanup(
        word_counts.filter(F.col("n") >= min_count), "vocabulary"
    )
    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = (
        find_one_edit_pairs(vocabulary, letters_per_tree)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-other_n, other)).other AS form"),
            F.max("other_n").alias("form_n"),
        )
    )
    has_form = F.col("form_n") >= F.col("n") * ratio
    variants = vocabulary.join(neighbours, "word", "left").select(
        "word",
        F.when(has_form, F.col("form")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
    variants = materialize_and_cleanup(variants, "spelling-forms")
    discard(vocabulary)
    return variants.join(_resolve_roots(variants), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, letters_per_tree: int = 500_000) -> DataFrame:
    """Find each unordered pair at edit distance 1 among the distinct ``words`` (``word``, ``n``).

    Returns ``word``, ``n``, ``other`` and ``other_n``. Each task holds one tree of about
    ``letters_per_tree`` code points in memory at a time and streams the probes against it. The
    tree size only controls partitioning and does not affect the result.
    """
    vector_prefix_udf = make_batch_udf(
        words.sparkSession,
        lambda batch: pa.array(letter_count_vectors(batch).view("<i8")[:, 0]),
        "long",
    )
    word_vectors = words.select(
        "word",
        "n",
        F.length("word").alias("length"),
        vector_prefix_udf("word").alias("vector"),
    )
    routed_df = repartition_full_width(
        _route_words_to_trees(word_vectors, letters_per_tree), *_TREE_KEY
    )
    sorted_df = routed_df.sortWithinPartitions(*_TREE_KEY, "role", "vector").drop(
        "vector"
    )
    pairs = map_batches(sorted_df, _search_trees, _PAIR_SCHEMA)
    return pairs.filter(f"role = {_OUTSIDER} OR word < other").drop("role")


def _route_words_to_trees(word_vectors: DataFrame, letters_per_tree: int) -> DataFrame:
    """Emit one row, tagged with a ``role``, for each tree a word is indexed in or must probe.

    Cells that remain oversized after splitting (e.g. many anagrams) are hashed into several parts.
    Both lookup tables have under one row per ``letters_per_tree`` letters, so they are broadcast.
    """
    splits = F.broadcast(
        materialize_and_cleanup(
            _compute_top_level_splits(word_vectors, letters_per_tree), "tree-splits"
        )
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.join(splits, "length", "left").withColumns(
            {
                "cell": F.expr("vector & zeroifnull(mask)"),
                "splits": F.coalesce("splits", F.array()),
            }
        )

    members = assign_cells(word_vectors)
    oversized_cells = (
        members.groupBy("length", "cell")
        .agg(
            F.expr(f"least(count(*), ceil(sum(length) / {letters_per_tree})) AS parts")
        )
        .filter("parts > 1")
    )
    clearable_bits_expr = "filter(splits, split -> vector & split != 0)"
    settable_bits_expr = "filter(splits, split -> vector & split = 0 AND shorter = 0)"
    probes = (
        word_vectors.withColumn("shorter", F.explode(F.lit([0, 1])))
        .withColumn("length", F.col("length") - F.col("shorter"))
        .transform(assign_cells)
        .withColumn("lost", F.expr(f"explode(array_append({clearable_bits_expr}, 0L))"))
        .withColumn(
            "gained", F.expr(f"explode(array_append({settable_bits_expr}, 0L))")
        )
        # Reachability between cells of the same length is symmetric, so probe in one direction only.
        .filter("shorter = 1 OR lost <= gained")
        .withColumn("cell", F.expr("cell ^ lost ^ gained"))
        .withColumn(
            "role",
            F.expr(f"if(shorter = 0 AND lost = gained, {_INSIDER}, {_OUTSIDER})"),
        )
    )
    parts_expr = f"if(role = {_MEMBER}, array(pmod(xxhash64(word), parts)), sequence(0L, parts - 1))"
    return (
        members.withColumn("role", F.lit(_MEMBER))
        .unionByName(probes.drop("shorter", "lost", "gained"))
        .join(F.broadcast(oversized_cells), ["length", "cell"], "left")
        .fillna({"parts": 1})
        .withColumn("part", F.explode(F.expr(parts_expr)))
        .select(*_TREE_KEY, "role", "vector", "word", "n")
    )


def _compute_top_level_splits(
    word_vectors: DataFrame, letters_per_tree: int
) -> DataFrame:
    """For each word length that needs several trees, pick the vector bits that split it most evenly."""
    bit_counts_expr = ", ".join(f"sum(getbit(vector, {bit}))" for bit in range(64))
    imbalance_expr = (
        "(n, bit) -> struct(abs(2 * n - words) AS off, shiftleft(1L, bit) AS split)"
    )
    depth_expr = f"int(ceil(log2(least(words, words * length / {letters_per_tree}))))"
    splits_expr = (
        f"slice(array_sort(transform(above, {imbalance_expr})).split, 1, {depth_expr})"
    )
    return (
        word_vectors.groupBy("length")
        .agg(F.count("*").alias("words"), F.expr(f"array({bit_counts_expr}) AS above"))
        .filter(F.col("words") * F.col("length") > letters_per_tree)
        .selectExpr("length", f"{splits_expr} AS splits")
        .withColumn(
            "mask", F.expr("aggregate(splits, 0L, (mask, split) -> mask | split)")
        )
    )


def _search_trees(batches: Batches) -> Batches:
    """Build and probe each tree. Input must be sorted by tree key, with members before probes."""
    for _, tree_batches in groupby(
        _split_by_tree_and_role(batches),
        key=lambda batch: [batch[name][0] for name in _TREE_KEY],
    ):
        member_batches, members, tree = [], None, None
        for batch in tree_batches:
            if batch["role"][0].as_py() == _MEMBER:
                member_batches.append(batch)
            elif member_batches:
                if tree is None:
                    members = pa.concat_batches(member_batches)
                    tree = WordTree(members["word"])
                yield from _probe_tree(tree, members, batch)


def _split_by_tree_and_role(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        keys = np.stack([batch[name].to_numpy() for name in (*_TREE_KEY, "role")])
        boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch[start:end]


def _probe_tree(
    tree: WordTree, members: pa.RecordBatch, batch: pa.RecordBatch
) -> Batches:
    for probes in _batch_by_length(batch):
        probe_indices, member_indices = tree.one_edit_from(probes["word"])
        left = probes.take(probe_indices)
        right = members.take(member_indices)
        yield pa.record_batch(
            [left["word"], left["n"], right["word"], right["n"], left["role"]],
            names=["word", "n", "other", "other_n", "role"],
        )


def _batch_by_length(batch: pa.RecordBatch) -> Batches:
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    for length in np.unique(lengths):
        same_length = batch.filter(lengths == length)
        for start in range(0, len(same_length), _PROBES_PER_BATCH):
            yield same_length[start : start + _PROBES_PER_BATCH]


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``, using pointer doubling."""
    edges = variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    roots, checkpoints = edges, []
    while True:
        next_roots = join_hot_keys(
            roots, roots.toDF("root", "next"), ["root"], "left"
        ).selectExpr(
            "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
        )
        next_roots = materialize_and_cleanup(next_roots, "spelling-roots")
        discard(*checkpoints)
        roots = next_roots.drop("moved")
        checkpoints = [next_roots]
        if next_roots.filter("moved").isEmpty():
            return roots
