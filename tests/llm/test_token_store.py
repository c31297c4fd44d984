import os
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from storegauge.llm import queries
from storegauge.llm.token_store import read_tokens, write_tokens
from storegauge.llm.tokenizing import Encoding
from tests.helpers import session_setting
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))

    def encode(text, end_id=1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, end_id], "<u4").tobytes()

    return encode


@pytest.fixture(scope="module")
def sample(data_root):
    return sorted(
        read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )


@pytest.fixture(scope="module")
def expected(sample, ids_of):
    encoded_docs = [ids_of(text) for _, text in sample]
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    return [
        (row[0], start, len(ids) // 4, ids)
        for row, start, ids in zip(sample, starts, encoded_docs)
    ]


@pytest.fixture(scope="module")
def store(spark, sample, tokenizer_file, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    documents = make_documents(spark, reversed(sample))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_tokens(
            documents,
            str(path),
            Encoding.from_file(tokenizer_file, 1),
            block_bytes=5000,
        )
    return path


def test_round_trip_of_all_or_selected_documents(spark, store, expected):
    assert bag(read_tokens(spark, str(store))) == Counter(expected)
    subset = [expected[3], expected[150]]
    assert bag(
        read_tokens(spark, str(store), [-1, *(row[0] for row in subset)])
    ) == Counter(subset)
    assert not read_tokens(spark, str(store), []).collect()


def test_files_are_sorted_by_id_and_dictionary_improves_short_document_compression(
    store, expected
):
    files = sorted((store / "blocks").glob("*.parquet"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    entries = [entry for block in blocks for entry in block["index"]]
    assert len(blocks) > len(files) > 1
    assert [entry["doc_id"] for entry in entries] == [row[0] for row in expected]
    short_docs = [
        (entry, row[3]) for entry, row in zip(entries, expected) if row[2] < 500
    ]
    compressed_without_dict = (
        zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2"))
        for _, ids in short_docs
    )
    assert sum(entry["size"] for entry, _ in short_docs) < 0.95 * sum(
        map(len, compressed_without_dict)
    )


def test_trains_dictionary_when_all_documents_are_long(
    spark, sample, tokenizer_file, ids_of, tmp_path
):
    rows = [
        (doc_id, " é ".join(text for _, text in sample[doc_id::3]))
        for doc_id in range(3)
    ]
    assert min(len(text) for _, text in rows) > 50_000
    write_tokens(
        make_documents(spark, rows),
        str(tmp_path),
        Encoding.from_file(tokenizer_file, 1),
    )
    assert (tmp_path / "dictionary.zdict").stat().st_size > 10_000
    stored = bag(read_tokens(spark, str(tmp_path)), "doc_id", "ids")
    assert stored == Counter((doc_id, ids_of(text)) for doc_id, text in rows)


def test_rejects_mismatched_dictionary_and_store_overwrite(
    spark, store, tokenizer_file, tmp_path
):
    store_copy = shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    # Deliberately corrupt the dictionary for the test.
    (store_copy / "dictionary.zdict").write_bytes(b"something else")
    with pytest.raises(ValueError, match="another dictionary"):
        read_tokens(spark, str(store_copy))
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents(spark, []), str(store), Encoding.from_file(tokenizer_file, 1)
        )


def test_query_returns_checksums_of_stored_tokens(spark, data_root, expected):
    result = queries.stored_token_ids(spark, str(data_root / "sf0.001"))
    assert bag(result) == Counter((*row[:3], zlib.crc32(row[3])) for row in expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_token_ids_above_uint16(
    spark, tmp_path, tokenizer_file, ids_of, rows
):
    documents = with_clashing_columns(make_documents(spark, rows))
    write_tokens(
        documents, str(tmp_path / "store"), Encoding.from_file(tokenizer_file, 70_000)
    )
    stored_rows = read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    expected_tokens = Counter((doc_id, ids_of(text, 70_000)) for doc_id, text in rows)
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == expected_tokens
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert all(row.doc_id is None for row in stored_rows[-2:])
