"""Test token alignment against both tokenizer libraries and a brute-force byte range comparison."""

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storegauge.llm import alignment, queries
from storegauge.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <s> </s>",
    "  two  spaces  ",
    " ",
    "end ",
    "not\u2581kept",
    "<0x41> 0;",
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def vocabularies() -> list[Vocabulary]:
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [Vocabulary.from_file(tokenizer_path(name)) for name in names]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    alphabet = sorted(ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable_bytes + sorted(set(range(256)) - set(printable_bytes)))
    )
    return (
        tokenizer_a,
        char_to_byte,
        SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model")),
    )


def reference_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Align byte by byte and return both token counts, the groups and the linked token ID pairs."""
    tokenizer_a, char_to_byte, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, [], []
    byte_to_token = (
        [idx for idx, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token))]
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
    )
    shared_ends = set(a_ends) & set(b_ends)
    a_groups, b_groups = (
        "".join(
            f"{token_id}{' ' if end in shared_ends else ','}"
            for token_id, end in zip(ids, ends)
        ).split()
        for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
    )
    return len(a_ids), len(b_ids), list(map("|".join, zip(a_groups, b_groups))), links


def reference_rows(rows) -> list[tuple]:
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(doc_id, n_a, n_b, len(groups), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(groups),
        )
        for doc_id, n_a, n_b, groups, links in aligned
    ]


def test_coalesces_intervals_at_shared_boundaries():
    steps, starts = alignment.coalesce_intervals(
        np.array([2, 3, 1, 4]), np.array([3, 2, 1, 1, 3])
    )
    assert steps.tolist() == [3, 1, 2, 3, 3, 2]
    assert starts.tolist() == [0, 2, 3, 5, 6, 7]


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = Counter(
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in reference_rows(
            read_sample_rows(data_dir, "documents", "doc_id", "text")
        )
    )
    assert bag(queries.token_alignments(spark, str(data_dir))) == expected


@pytest.mark.parametrize("broadcast_pairs", [0, 200, 1_000_000])
def test_edge_case_scores_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    rows = [*make_edge_case_rows(), *enumerate(EDGE_CASE_TEXTS)]
    documents_df = with_clashing_columns(make_documents(spark, rows), "steps", "n_a")
    aligned_df = alignment.align_tokens(documents_df, *vocabularies())
    formatted_df = aligned_df.withColumn(
        "groups", alignment.format_alignment_groups(spark)
    )
    scored_df = alignment.score_link_agreement(
        with_clashing_columns(formatted_df, "n_best", "pair", "documents"),
        alignment.link_counts(aligned_df),
        broadcast_pairs,
    )
    assert bag(scored_df, *COLUMNS, "groups") == Counter(reference_rows(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "\u2581")]])
def test_tables_without_tokens(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.token_alignments(spark, str(tmp_path))
    assert result_df.columns == [*COLUMNS, "groups_sha256"]
    assert bag(result_df) == Counter(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )


FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", "the", "ing", ".", "é", "▁", "🙂", *EDGE_CASE_TEXTS]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(min_size=1), min_size=1).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer_a, _, tokenizer_b = libraries()
    prefixed_texts = pa.array([f" {text}".encode() for text in texts])
    a_ids, b_ids = (
        [
            np.frombuffer(ids, "<u4").tolist()
            for ids in vocab.speller().encode(prefixed_texts).to_pylist()
        ]
        for vocab in vocabularies()
    )
    assert a_ids == [
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert b_ids == [tokenizer_b.encode(text) for text in texts]
