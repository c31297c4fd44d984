import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from storegauge.llm import queries
from storegauge.llm.decontamination import contamination, drop_contaminated
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    generate_random_text,
    with_clashing_columns,
)


def make_benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def report(result_df):
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    return Counter((*row[:3], tuple(row.item_ids), row.contaminated) for row in rows)


@pytest.mark.parametrize("words_per_pass", [4_000_000, 60])
def test_hits_match_brute_force(spark, words_per_pass):
    rng = random.Random(1)
    vocabulary = ["a", "A", "b", "é", "É", "7"]
    separators = [" ", ", ", "_", "\n", "'"]

    def make_text(num_words):
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [(item_id, make_text(rng.randint(2, 9))) for item_id in range(30)]
    rows = [(doc_id, make_text(rng.randint(0, 40))) for doc_id in range(150)]
    result_df = contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        5,
        words_per_pass=words_per_pass,
    )
    assert report(result_df) == Counter(
        (doc_id, *brute_force_overlap(text, items, 5)) for doc_id, text in rows
    )


def test_contamination_requires_five_percent_overlap_and_a_13_gram_match(spark):
    item_words = generate_random_text(0, 20).split()
    rows = [
        (
            1,
            f"{generate_random_text(1, 100)} {' '.join(item_words[2:15]).upper()} {generate_random_text(2, 147)}",
        ),
        (
            2,
            f"{generate_random_text(1, 100)} {' '.join(item_words[2:15])} {generate_random_text(2, 148)}",
        ),
        (3, " ".join(item_words[:12])),
        (4, " ".join(reversed(item_words))),
    ]
    documents_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, [(7, " ".join(item_words))])
    results_by_id = {
        row.doc_id: row for row in contamination(documents_df, benchmark_df).collect()
    }
    assert [results_by_id[doc_id].n_hit for doc_id in (1, 2, 3, 4)] == [13, 13, 0, 0]
    assert [tuple(span) for span in results_by_id[1].hit_spans] == [(100, 113)]
    assert bag(drop_contaminated(documents_df, benchmark_df)) == Counter(rows[1:])


def test_shared_prefix_does_not_cause_join_explosion(spark, tmp_path):
    count = 20_000
    texts_df = spark.range(count).selectExpr(
        "id", f"concat('{generate_random_text(0, 13)} ', id) AS text"
    )
    benchmark_df = texts_df.toDF("item_id", "text").union(
        make_benchmark(spark, [(-1, "7")])
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts_df.toDF("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))

    def hash_item_ids(item_ids):
        return sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    result_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert bag(result_df, "n_hit", "n_items", "items_sha256") == {
        (14, count, hash_item_ids(range(count))): count - 1,
        (14, count + 1, hash_item_ids(range(-1, count))): 1,
    }
    assert drop_contaminated(texts_df.toDF("doc_id", "text"), benchmark_df).isEmpty()


def test_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (10, generate_random_text(905, 15)),
        (10, generate_random_text(905, 15)),
        (9, generate_random_text(905, 1)),
        (None, generate_random_text(909, 20)),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, generate_random_text(907, 40)),
        (4, " ".join(generate_random_text(904, 60_000).split()[-13:])),
    ]
    documents_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    benchmark_df = with_clashing_columns(make_benchmark(spark, items))
    expected = Counter(
        (doc_id, *brute_force_overlap(text, items, 13))
        for doc_id, text in make_edge_case_rows()
    )
    assert report(contamination(documents_df, benchmark_df)) == expected
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert clean_df.count() == len(make_edge_case_rows()) - 4


def test_empty_tables(spark):
    documents_df = make_documents(spark, [(1, "one two")])
    benchmark_df = make_benchmark(spark, [(1, "one two")])
    assert report(contamination(documents_df, make_benchmark(spark, []))) == {
        (1, 2, 0, (), False): 1
    }
    assert not contamination(make_documents(spark, []), benchmark_df).collect()
