"""Benchmark contamination detection, using a prefix-filtered set join in built-in Spark functions.

A *window* is a sequence of consecutive words in a benchmark item, represented as its set of
shingles. A document can contain a window only if it contains all of those shingles, so with the
shingles ordered rarest first by corpus frequency, the prefix filter needs only the first one.
Documents are joined on that prefix alone. Length and position filters then prune most candidates,
and the rest are verified against the window word for word.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, join_hot_keys, union_by_name
from storegauge.llm.item_sets import (
    ItemSummarizer,
    item_sets,
    empty_item_array,
    with_item_summary,
)
from storegauge.llm.rows import (
    ROW_KEY,
    join_to_documents,
    total_span_length,
    select_with_row_key,
    filter_documents_by_key,
    materialize_and_cleanup,
    spans_or_empty,
    text_or_empty,
    with_merged_spans,
)
from storegauge.storage.scratch import discard

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

# Adjacent windows share most shingles, so they are assigned to passes in chunks of this size.
_WINDOWS_PER_CHUNK = 1000


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: float = 5,
    shingle_words: int = 3,
    words_per_pass: int = 4_000_000,
    describe: ItemSummarizer = lambda item_ids: {"item_ids": item_ids},
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are compared with A-Z lowercased. An item shorter than ``window_words`` is one window.
    Adds ``n_words``; ``hit_spans``, the half-open word ranges covered by matching windows;
    ``n_hit``, their total length; ``item_ids``, as sorted strings; and ``contaminated``, which is
    true if at least one word and at least ``threshold_pct`` percent of the words match. If the id
    lists may be long, ``describe`` can replace them with other columns. It is evaluated once per
    distinct list.

    The corpus is never shuffled. Instead, the benchmark is broadcast as fixed-width hashes, split
    into passes of about ``words_per_pass`` rows each.

    A document with null or empty text has no words and is clean; an item with such text has no
    windows. An item with a null id still matches but is not listed. Duplicate items count once,
    and duplicate documents each get the same result. With an empty benchmark, every document is
    clean. See the package docstring for column name collisions.
    """
    hits = _find_hits(
        documents, benchmark, window_words, shingle_words, words_per_pass, describe
    )
    with_word_counts = documents.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )
    return (
        join_to_documents(with_word_counts, hits.drop("n_words"))
        .withColumn("hit_spans", spans_or_empty("hit_spans"))
        .withColumn("n_hit", F.zeroifnull("n_hit"))
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in describe(empty_item_array()).items()
            }
        )
        .withColumn("contaminated", _is_contaminated(threshold_pct))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: float = 5,
    shingle_words: int = 3,
    words_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return the documents that ``contamination`` does not flag, with their original columns."""
    hits = _find_hits(documents, benchmark, window_words, shingle_words, words_per_pass)
    return filter_documents_by_key(
        documents, hits.filter(_is_contaminated(threshold_pct)), "left_anti"
    )


def _is_contaminated(threshold_pct: float) -> Column:
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * threshold_pct
    )


def _words() -> Column:
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _find_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    words_per_pass: int,
    describe: ItemSummarizer | None = None,
) -> DataFrame:
    """Return one keyed row per matching document, with an item summary if ``describe`` is set."""
    windows = materialize_and_cleanup(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        "benchmark-windows",
    )
    total_words, widths = windows.agg(
        F.zeroifnull(F.expr("sum(if(first = 1, size(words), 1))")),
        F.collect_set("width"),
    ).first()
    num_passes = max(1, ceil(total_words / words_per_pass))
    corpus = _with_shingles(
        computed_once(select_with_row_key(documents, "text"), words=_words())
        .drop("text")
        .withColumn("width", F.explode(F.lit(sorted(widths) or [shingle_words])))
    )
    candidates = [
        materialize_and_cleanup(
            _candidates(corpus, windows.filter(F.pmod("lot", num_passes) == pass_no)),
            "candidates",
        )
        for pass_no in range(num_passes)
    ]
    passages = windows.select(
        "item_id", F.array_join("words", " ").alias("passage")
    ).distinct()
    passage_item_sets = materialize_and_cleanup(item_sets(passages), "item-sets")
    per_document = (
        join_hot_keys(union_by_name(candidates), passage_item_sets, ["passage"])
        .groupBy(*ROW_KEY, "n_words")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("found"),
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
        )
    )
    merged = with_merged_spans(per_document, F.col("found.start"), F.col("found.end"))
    with_hit_counts = merged.select(
        *ROW_KEY,
        "n_words",
        F.col("spans").alias("hit_spans"),
        total_span_length("spans").alias("n_hit"),
        *(["item_sets"] if describe else []),
    )
    hits = spans = materialize_and_cleanup(with_hit_counts, "benchmark-hits")
    if describe:
        members = join_hot_keys(
            passages.dropna(), passage_item_sets, ["passage"]
        ).select("item_set", "item_id")
        members = materialize_and_cleanup(members.distinct(), "item-set-members")
        hits = with_item_summary(spans, members, describe)
        discard(spans, members)
    discard(windows, passage_item_sets, *candidates)
    return hits


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each window's ``words``, shingle ``width`` and ``lot``, a hash that picks its pass."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    return (
        computed_once(items, words=_words(), item_hash=F.xxhash64("item_id", "text"))
        .filter(F.size("words") > 0)
        .withColumn(
            "first",
            F.expr(
                f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"
            ),
        )
        .selectExpr(
            "item_id",
            "first",
            f"slice(words, first, {window_words}) AS words",
            f"least(size(words), {window_words}, {shingle_words}) AS width",
            f"xxhash64(item_hash, first div {_WINDOWS_PER_CHUNK}) AS lot",
        )
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``position``, hashing the ``width`` words from there."""
    hashed = computed_once(
        df.filter(F.size("words") >= F.col("width")),
        hashes=F.transform("words", lambda word: F.xxhash64(word)),
    )
    return hashed.withColumn(
        "position", F.expr("explode(sequence(0, size(hashes) - width))")
    ).withColumn("shingle", F.expr("xxhash64(slice(hashes, position + 1, width))"))


def _candidates(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the corpus passages that match a window's prefix, length and hash."""
    window_shingles = _with_shingles(windows).select(
        F.xxhash64("hashes").alias("window_hash"),
        F.size("hashes").alias("length"),
        "shingle",
        F.col("position").alias("offset"),
    )
    frequencies = (
        corpus.join(
            F.broadcast(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .groupBy("shingle")
        .count()
    )
    frequency_sort_key = F.struct(F.zeroifnull("count"), "shingle", "offset")
    prefixes = materialize_and_cleanup(
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window_hash", "length")
        .agg(F.min(frequency_sort_key).alias("prefix"))
        .select("window_hash", "length", "prefix.shingle", "prefix.offset"),
        "window-prefixes",
    )
    in_bounds = "length <= size(words) AND start >= 0 AND start + length <= size(words)"
    return (
        corpus.join(F.broadcast(prefixes), "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(
            f"if({in_bounds}, xxhash64(slice(hashes, start + 1, length)) = window_hash, false)"
        )
        .selectExpr(
            *ROW_KEY,
            "bigint(size(words)) AS n_words",
            "start",
            "start + length AS end",
            "array_join(slice(words, start + 1, length), ' ') AS passage",
        )
    )
