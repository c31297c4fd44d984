"""On-disk token id storage: one zstandard frame per document, with a shared trained dictionary.

The dictionary lets even short documents compress well individually, which allows random access by
document. A store is a directory containing:

- ``dictionary.zdict``;
- ``blocks/``: Parquet rows in ascending ``doc_id`` order. Each holds a few hundred kilobytes of
  consecutive frames, their offset index, their ``doc_id`` range and the dictionary hash;
- ``parts/``: the starting token offset of each block file;
- ``manifest.json``: the dictionary and tokenizer hashes and the token id dtype. It is written
  last, so its presence marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.functions.frames import repartition_full_width
from storegauge.llm.rows import (
    select_with_row_key,
    sample_texts,
    prefix_sum,
    text_or_empty,
)
from storegauge.llm.tasks import Batches, make_batch_udf, batch_by_weight, map_batches
from storegauge.llm.tokenizing import ID_TYPE, Encoding, valid_utf8_text
from storegauge.storage.location import Location
from storegauge.storage.scratch import discard

_BLOCK_SCHEMA = """part int, first_id long, last_id long, n_tokens long, dictionary_sha256 string,
    index array<struct<doc_id:long,start:long,offset:long,size:long>>, frames binary"""
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_tokens": pa.int64(),
        "dictionary_sha256": pa.string(),
        "index": pa.list_(
            pa.struct(dict.fromkeys(["doc_id", "start", "offset", "size"], pa.int64()))
        ),
        "frames": pa.binary(),
    }
)
# Frames are already compressed. One Parquet page per block lets readers skip unneeded blocks.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.row.count.limit": "1",
}


@dataclass(frozen=True)
class _Codec:
    dictionary: bytes
    id_type: str

    @property
    def digest(self) -> str:
        return sha256(self.dictionary).hexdigest()

    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_tokens(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    dictionary_bytes: int = 110_000,
    sample_bytes: int = 6_000_000,
    level: int = 3,
    block_bytes: int = 256_000,
    slice_bytes: int = 4000,
) -> None:
    """Tokenize every document and write a new store at ``path``, in ascending ``doc_id`` order.

    The dictionary is trained on the token ids of at most ``sample_bytes`` of text, sampled in
    slices of ``slice_bytes`` from across the corpus. It is empty only if the corpus has fewer than
    ten distinct slices or under 10 kB of token ids. Token ids are stored in two bytes if the
    vocabulary fits, otherwise four.

    A null or empty text is stored as just the end token. Duplicate rows are all stored, null
    ``doc_id`` values sort last, other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    id_type = "<u2" if encoding.encoder().highest_id < 2**16 else "<u4"
    samples = _sample_token_ids(documents, encoding, id_type, sample_bytes, slice_bytes)
    codec = _Codec(_train_dictionary(samples, dictionary_bytes, level), id_type)
    store_dir = Location(spark, path)
    (store_dir / "dictionary.zdict").create(codec.dictionary)

    # Use the input partition id as the last sort key so identical rows can span range partitions.
    keyed_df = select_with_row_key(
        documents, text=valid_utf8_text(), origin=F.spark_partition_id()
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    compress = partial(
        _compress_blocks,
        encoding=encoding,
        codec=codec,
        level=level,
        block_bytes=block_bytes,
    )
    map_batches(sorted_df, compress, _BLOCK_SCHEMA).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(f"{path}/blocks")

    parts = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts.withColumn("before", prefix_sum("n_tokens", ["part"])).write.parquet(
        f"{path}/parts"
    )
    (store_dir / "manifest.json").create_json(
        {
            "dictionary_sha256": codec.digest,
            "tokenizer_sha256": encoding.digest,
            "end_id": encoding.end_id,
            "id_type": id_type,
        }
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or only ``doc_ids``, decompressing just the matching frames.

    Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). Fails on a dictionary mismatch or a corrupt
    frame.
    """
    store_dir = Location(spark, path)
    manifest = (store_dir / "manifest.json").read_json()
    codec = _Codec((store_dir / "dictionary.zdict").read_bytes(), manifest["id_type"])
    if codec.digest != manifest["dictionary_sha256"]:
        raise ValueError(
            f"{path} was written with another dictionary than it now holds"
        )
    blocks = _read_blocks(spark, path)
    if doc_ids is not None:
        range_predicates = (
            F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
            for doc_id in doc_ids
        )
        blocks = blocks.filter(reduce(or_, range_predicates, F.lit(False)))
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    return map_batches(
        blocks.join(F.broadcast(parts), "part"),
        partial(_decompress_blocks, codec=codec, doc_ids=doc_ids and set(doc_ids)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _sample_token_ids(
    documents: DataFrame,
    encoding: Encoding,
    id_type: str,
    sample_bytes: int,
    slice_bytes: int,
) -> list[bytes]:
    slices = (
        documents.select("doc_id", text_or_empty().cast("binary").alias("data"))
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(data), 1), {slice_bytes})) AS start",
        )
        .selectExpr("doc_id", f"string(substring(data, start, {slice_bytes})) AS text")
    )
    slice_sizes = select_with_row_key(
        slices, n_bytes=F.octet_length("text"), stratum=F.lit(0)
    )
    sample = sample_texts(slices, slice_sizes, sample_bytes)

    def serialize(texts: pa.Array) -> pa.Array:
        id_arrays = encoding.encoder().encode(texts)
        return pa.array(
            [ids.astype(id_type).tobytes() for ids in id_arrays], pa.binary()
        )

    serialize_udf = make_batch_udf(documents.sparkSession, serialize, "binary")
    rows = (
        repartition_full_width(sample)
        .select(F.xxhash64("text"), serialize_udf(valid_utf8_text()))
        .collect()
    )
    discard(sample)
    return [bytes(ids) for _, ids in sorted(rows)]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    size = min(size, sum(map(len, samples)) // 10)
    if size < 1000 or len(samples) < 10:
        return b""
    return zstandard.train_dictionary(size, samples, k=200, d=8, level=level).as_bytes()


def _compress_blocks(
    batches: Batches, encoding: Encoding, codec: _Codec, level: int, block_bytes: int
) -> Batches:
    header = {
        "part": TaskContext.get().partitionId(),
        "dictionary_sha256": codec.digest,
    }
    token_offset = 0
    compressed_docs = _frames(batches, encoding, codec, level)
    for block_docs in batch_by_weight(
        compressed_docs, block_bytes, lambda doc: len(doc[2])
    ):
        doc_ids, token_counts, frames = zip(*block_docs)
        index, byte_offset = [], 0
        for doc_id, n_tokens, frame in block_docs:
            index.append(
                {
                    "doc_id": doc_id,
                    "start": token_offset,
                    "offset": byte_offset,
                    "size": len(frame),
                }
            )
            token_offset = token_offset + n_tokens
            byte_offset = byte_offset + len(frame)
        block = header | {
            "first_id": doc_ids[0],
            "last_id": max(
                (doc_id for doc_id in doc_ids if doc_id is not None), default=None
            ),
            "n_tokens": sum(token_counts),
            "index": index,
            "frames": b"".join(frames),
        }
        yield pa.RecordBatch.from_pylist([block], _BLOCK_ARROW_SCHEMA)


def _frames(
    batches: Batches, encoding: Encoding, codec: _Codec, level: int
) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield each document's id, token count and compressed frame."""
    encoder = encoding.encoder()
    compressor = zstandard.ZstdCompressor(level, codec.shared(), write_checksum=True)
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield doc_id, len(ids), compressor.compress(
                ids.astype(codec.id_type).tobytes()
            )


def _decompress_blocks(
    batches: Batches, codec: _Codec, doc_ids: set[int] | None
) -> Batches:
    decompressor = zstandard.ZstdDecompressor(codec.shared())
    digest = codec.digest
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        if block["dictionary_sha256"] != digest:
            raise ValueError(
                "A block was written with another dictionary than its store holds"
            )
        records = []
        for entry in block["index"]:
            if doc_ids is None or entry["doc_id"] in doc_ids:
                frame = block["frames"][
                    entry["offset"] : entry["offset"] + entry["size"]
                ]
                ids = np.frombuffer(decompressor.decompress(frame), codec.id_type)
                records.append(
                    {
                        "doc_id": entry["doc_id"],
                        "start": block["before"] + entry["start"],
                        "n_tokens": len(ids),
                        "ids": ids.astype(ID_TYPE).tobytes(),
                    }
                )
        yield pa.RecordBatch.from_pylist(records, schema)
