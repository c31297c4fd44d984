"""Test spelling variant detection against a brute-force search. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storegauge.llm.letter_tree import KDTree, WordTree, letter_count_vectors
from storegauge.llm.spelling import (
    find_one_edit_pairs,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    if len(longer) - len(shorter) != 1:
        return False
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_variants(counts: dict[str, int]) -> Counter:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return Counter(
        (
            word,
            preferred_forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms[word]),
        )
        for word, n in counts.items()
    )


def make_word_occurrences_df(spark, counts: dict[str, int]):
    return make_df(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    )


def test_resolves_preferred_forms_with_ties_and_chains(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "colon": 12,
        "colin": 24,
        "collin": 48,
        "dolor": 12,
    }
    counts |= {"below": 5, "elbow": 50, "rare": 90, "colors": 2, "table": 5, "cable": 9}
    assert bag(
        find_spelling_variants(make_word_occurrences_df(spark, counts))
    ) == Counter(
        [
            ("colour", "color", "collin", 3, 1, 6),
            ("color", "colon", "collin", 6, 3, 12),
            ("colon", "colin", "collin", 12, 2, 24),
            ("colin", "collin", "collin", 24, 2, 48),
            ("collin", None, "collin", 48, 1, None),
            ("dolor", None, "dolor", 12, 1, None),
            ("below", None, "below", 5, 0, None),
            ("elbow", None, "elbow", 50, 0, None),
            ("table", None, "table", 5, 1, None),
            ("cable", None, "cable", 9, 1, None),
        ]
    )


@pytest.mark.parametrize("letters_per_tree", [150, 500_000])
def test_variants_match_brute_force_for_any_tree_size(spark, letters_per_tree):
    rng = random.Random(5)
    # "i" and "é" share a dimension, and a third of the words are anagrams of each other.
    words = {"".join(rng.choices("abcdié", k=rng.randint(5, 7))) for _ in range(720)}
    words |= {"".join(letters) for letters in permutations("aabcdi")}
    counts = {word: rng.choice([3, 3, 4, 7, 15, 31]) for word in sorted(words)}
    result = find_spelling_variants(
        make_word_occurrences_df(spark, counts), letters_per_tree=letters_per_tree
    )
    assert bag(result) == brute_force_variants(counts)


def test_edge_case_rows(spark):
    long_word = "ab" * 4000
    rows = (
        make_edge_case_rows() + [(1, "Straße STRASSE Straße, ÉCOLE école Strase")] * 3
    )
    rows += [(None, f"{long_word} {long_word}c-{long_word}")] * 3
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens
    )
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    documents = with_clashing_columns(make_documents(spark, rows), "word", "n")
    occurrences_df = with_clashing_columns(
        extract_word_occurrences(documents), "n", "form", "root"
    )
    assert bag(
        find_spelling_variants(occurrences_df, letters_per_tree=5000)
    ) == brute_force_variants(counts)


def test_input_without_words_returns_no_rows(spark):
    result = find_spelling_variants(
        make_df(spark, "word string", [(None,), ("",)] * 3), min_length=0
    )
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.isEmpty()
    assert find_spelling_variants(
        extract_word_occurrences(make_documents(spark, []))
    ).isEmpty()


def test_one_edit_pairs_are_unique_and_avoid_cross_join(spark):
    words_df = make_df(
        spark, "word string, n long", [("a", 1), ("b", 2), ("ab", 3), ("aab", 4)]
    )
    pairs_df = find_one_edit_pairs(words_df)
    expected = [("a", "b"), ("ab", "a"), ("ab", "b"), ("aab", "ab")]
    assert bag(pairs_df, "word", "other") == Counter(expected)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(pairs_df))


def test_kd_tree_range_search_matches_brute_force():
    rng = random.Random(2)
    words = sorted(
        {"".join(sorted(rng.choices("abcdefghij", k=4))) for _ in range(400)}
    )
    vectors = letter_count_vectors(pa.array(words))
    counts = np.array(
        [[word.count(letter) for letter in "abcdefghij"] for word in words]
    )
    distances = np.abs(counts[:, None] - counts[None]).sum(axis=2)
    matches = KDTree(vectors).within(vectors, lost=1, gained=1)
    assert sorted(zip(*matches)) == sorted(zip(*np.nonzero(distances <= 2)))


@settings(deadline=None)
@given(st.data(), st.integers(1, 7), st.integers(0, 1))
def test_word_tree_one_edit_search_matches_brute_force(data, length, length_diff):
    def draw_words(size):
        word_strategy = st.text("aAb上🙂", min_size=size, max_size=size)
        return data.draw(st.lists(word_strategy, min_size=1, max_size=30, unique=True))

    words = draw_words(length)
    probes = draw_words(length + length_diff)
    matches = WordTree(pa.array(words)).one_edit_from(pa.array(probes))
    assert sorted((probes[p], words[w]) for p, w in zip(*matches)) == sorted(
        (probe, word)
        for probe in probes
        for word in words
        if is_within_one_edit(probe, word)
    )
