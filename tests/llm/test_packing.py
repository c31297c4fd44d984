import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from storegauge.llm import packing, queries
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )

    def chunk_documents(rows):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            )
            starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
            for chunk_index, (start, chunk) in enumerate(
                zip(starts, np.split(ids, starts[1:]))
            ):
                yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()

    return chunk_documents


def sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that it has no gaps, overlaps or overflow."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return end_offsets


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pack_lengths(spark, lengths, capacity):
    chunks_df = make_df(spark, "length long", [(length,) for length in lengths])
    return packing.pack_chunks(chunks_df, capacity).collect()


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    lengths_by_sequence = defaultdict(set)
    for row in pack_lengths(spark, [75, 70, 60, 29, 28, 25], 100):
        lengths_by_sequence[row.sequence_id].add(row.length)
    assert sorted(map(sorted, lengths_by_sequence.values())) == [
        [25, 75],
        [28, 60],
        [29, 70],
    ]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 200), (1, 6)])
def test_sequence_count_is_close_to_sequential_best_fit_decreasing(
    spark, shortest, longest
):
    rng = random.Random(1)
    lengths = [rng.randint(shortest, longest) for _ in range(2000)] + [
        longest // 3
    ] * 1000
    packed_rows = pack_lengths(spark, lengths, 200)
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    assert (
        len(sequence_lengths(packed_rows, 200))
        <= 1.002 * best_fit_decreasing(lengths, 200) + 1
    )


def test_query_splits_only_long_documents_and_preserves_all_tokens(
    spark, data_root, pieces_of
):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    packed_rows = queries.packed_pieces(spark, str(data_root / "sf0.001")).collect()
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in pieces_of(rows)]
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    baseline_count = best_fit_decreasing([chunk[3] for chunk in expected], 1024)
    assert len(sequence_lengths(packed_rows, 1024)) <= baseline_count + 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark, pieces_of):
    documents_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    packed_df = packing.pack_chunks(queries.build_training_chunks(documents_df), 1024)
    actual = Counter()
    for row in packing.build_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual.update(zip(row.doc_ids, map(bytes, chunks)))
    assert actual == Counter(
        (chunk[0], chunk[4]) for chunk in pieces_of(make_edge_case_rows())
    )


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(spark):
    packed_rows = pack_lengths(spark, [None, 0, -1, 11, 10], 10)
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        -1,
        11,
    }
    assert not packing.pack_chunks(
        queries.build_training_chunks(make_documents(spark, [])), 1024
    ).collect()


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.choice([3, 4, 6, 7])) for doc_id in range(300)]
    schema = "doc_id long, piece int, length long"
    input_dfs = make_df(spark, schema, rows), make_df(
        spark, schema, rows[::-1]
    ).repartition(5)
    first, second = (
        sorted(packing.pack_chunks(chunks_df, 10).collect()) for chunks_df in input_dfs
    )
    assert first == second
