"""Predefined queries that apply each corpus operator to a directory of tables.

The queries report on every row, replacing the texts and ids returned by the operators with digests.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.functions.frames import get_shuffle_partitions
from storegauge.llm import (
    alignment,
    exact_dedup,
    packing,
    token_store,
    toxicity,
    url_filter,
)
from storegauge.llm.decontamination import contamination
from storegauge.llm.digest_index import DigestIndex
from storegauge.llm.licenses import scan_licenses
from storegauge.llm.rows import total_span_length, temp_column_name, text_or_empty
from storegauge.llm.secret_scan import scan_secrets
from storegauge.llm.sharding import assign_shards
from storegauge.llm.simhash import find_near_duplicates
from storegauge.llm.substring_dedup import remove_duplicate_substrings
from storegauge.llm.tokenizing import Encoding
from storegauge.llm.vocabularies import Vocabulary
from storegauge.storage.scratch import new_scratch_path

NUM_SHARDS = 8
SEQUENCE_LENGTH = 1024

# Each rule is a (host, path, verdict) tuple.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Words that mark a page as adult, gambling, pharmacy or advertising spam.
BLOCKLIST_WORDS = [
    *("adult", "porn", "xxx", "escort"),
    *("casino", "bets", "betting", "poker", "jackpot"),
    *("pills", "viagra"),
    *("ads", "spam", "phishing", "malware", "warez"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and the items matched."""

    def summarize_item_ids(item_ids: Column) -> dict[str, Column]:
        return {
            "n_items": F.size(item_ids).cast("long"),
            "items_sha256": F.sha2(F.array_join(item_ids, ","), 256),
        }

    documents, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(
        documents, benchmark_items, describe=summarize_item_ids
    ).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their strictest terms and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_terms",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in eight shuffled shards whose row counts differ by at most one."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(digests, NUM_SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates (ignoring whitespace) is kept."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def readmitted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass deduplication again after the toxic ones are deleted.

    Inserts all documents into a digest index, deletes those labeled toxic, then re-ingests all of
    them to simulate a second crawl. A document is readmitted if the index has no live copy of it.
    """
    documents = read_table(spark, data_dir, "documents")
    toxic_labels = read_table(spark, data_dir, "labels").filter("toxic = 1")
    digests = exact_dedup.digests(documents)
    index = DigestIndex.empty(spark).insert(digests)
    index = index.delete(digests.join(toxic_labels, "doc_id", "left_semi"))
    table = temp_column_name("content")
    path = new_scratch_path(spark, "content")
    exact_dedup.append_content(
        documents, table, get_shuffle_partitions(spark), path=path
    )
    try:
        readmitted = exact_dedup.drop_indexed_duplicates(
            documents, index, spark.table(table)
        )
    finally:
        spark.sql(f"DROP TABLE {table}")
    return readmitted.select(
        "doc_id", F.length(text_or_empty()).cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout set's labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids to a new token store, then read them back and checksum them."""
    path = new_scratch_path(spark, "token-store")
    encoding = _load_encoding(tokenizer_dir, "word_bpe_49k.json", end_id=1)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, encoding)
    return _with_ids_checksum(token_store.read_tokens(spark, path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by ``URL_RULES``, falling back to a model fit on the pages."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_pages(pages, rules, BLOCKLIST_WORDS).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        F.array_join("tokens", " ").alias("tokens"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position after packing into 1,024-token training sequences."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_chunks(_with_ids_checksum(chunks), SEQUENCE_LENGTH)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed and kept bytes after 100-byte substring deduplication.

    A substring is removed only if it has an earlier occurrence.
    """
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""
    byte_vocab = Vocabulary.from_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    piece_vocab = Vocabulary.from_file(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"), byte_vocab, piece_vocab
    )
    digest = F.when(
        F.col("n_groups") > 0, F.sha2(alignment.format_alignment_groups(spark), 256)
    ).otherwise("")
    scored = alignment.score_link_agreement(
        aligned.withColumn("groups_sha256", digest), alignment.link_counts(aligned)
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout set. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(documents, labels.filter(~is_held_out()))


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    encoding = _load_encoding(tokenizer_dir, "byte_bpe_50k.json", end_id=2)
    return packing.chunk_documents(documents, encoding, SEQUENCE_LENGTH)


def _load_encoding(tokenizer_dir: str | None, file_name: str, end_id: int) -> Encoding:
    return Encoding.from_file(_tokenizer_path(tokenizer_dir, file_name), end_id)


def _tokenizer_path(tokenizer_dir: str | None, file_name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _with_ids_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
