import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storegauge.llm import queries
from storegauge.llm.substring_dedup import remove_duplicate_substrings
from storegauge.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    generate_random_text,
    read_sample_rows,
    with_clashing_columns,
)


def brute_force_dedup(rows, window):
    """Return the document ID, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removed_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return [(row[0], *results[row]) for row in rows]


def outcome(result):
    rows = result.select("doc_id", "removed_spans", "kept_bytes").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected = []
    for text in texts:
        base_offset = len(expected)
        expected += [
            base_offset + offset
            for _, offset in sorted(
                (text[offset:], offset) for offset in range(len(text))
            )
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    assert build_suffix_arrays(data, sizes).tolist() == expected


@pytest.mark.parametrize(("window", "segments_per_array"), [(2, 32), (12, 2), (30, 32)])
def test_dedup_of_repetitive_texts_matches_brute_force(
    spark, window, segments_per_array
):
    rng = random.Random(window)
    fragments = [
        "a",
        "b",
        "é",
        "ab" * 20,
        "a" * 45,
        *(generate_random_text(seed, 5) for seed in range(6)),
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(120)
    ]
    rng.shuffle(rows)
    result = remove_duplicate_substrings(
        make_documents(spark, rows), window, segments_per_array
    )
    assert outcome(result) == Counter(brute_force_dedup(rows, window))


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = generate_random_text(1, 20)[:100]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage[:99]}]"),
        (3, f"({passage})"),
        (6, "z" * 101),
    ]
    rows += [(4, passage[:50]), (5, passage[50:])]
    result = {
        doc_id: spans
        for doc_id, spans, _ in outcome(
            remove_duplicate_substrings(make_documents(spark, rows))
        )
    }
    assert result == {1: (), 2: (), 3: ((1, 101),), 4: (), 5: (), 6: ((1, 101),)}


def test_query_matches_brute_force(spark, data_root):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = Counter()
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 100):
        n_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ] += 1
    assert bag(queries.repeated_passages(spark, str(data_root / "sf0.001"))) == expected


def test_edge_case_rows_and_passage_shared_by_many_documents(spark):
    rows = [
        (
            doc_id,
            f"{generate_random_text(doc_id, 20)} {generate_random_text(-1, 13)} {generate_random_text(doc_id + 5000, 20)}",
        )
        for doc_id in range(2, 300)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, generate_random_text(905, 30)),
        (950, "-" * 300_000),
        (951, generate_random_text(904, 30_000)),
    ]
    documents = with_clashing_columns(
        make_documents(spark, rows), "removed_spans", "kept_bytes"
    )
    assert outcome(remove_duplicate_substrings(documents)) == Counter(
        brute_force_dedup(rows, 100)
    )


def test_empty_table(spark):
    assert not remove_duplicate_substrings(make_documents(spark, [])).collect()
