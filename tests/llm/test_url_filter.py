import math
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from storegauge.llm import queries, url_filter
from tests.helpers import make_df
from tests.llm.corpus import bag, with_clashing_columns

WORD_COUNTS = {
    "free": 50,
    "casino": 9,
    "bonus": 7,
    "on": 90,
    "us": 40,
    "news": 30,
    "new": 60,
    "a": 99,
}


def tokenize_test_urls(spark, urls):
    pages_df = make_df(spark, "page_id long, url string", [(None, url) for url in urls])
    pages_df = with_clashing_columns(
        pages_df, "host", "path", "tokens", "rule", "verdict", "domain"
    )
    return url_filter.tokenize_urls(
        pages_df, make_df(spark, "word string, count long", WORD_COUNTS.items())
    )


def make_rules_df(spark, rules):
    return make_df(spark, "host string, path string, verdict string", rules)


def train_model(spark, examples):
    examples = make_df(spark, "tokens array<string>, blocked boolean", examples)
    return url_filter.train_url_model(examples, smoothing=1)


@pytest.mark.parametrize(
    "name", ["freecasinobonus", "newsonus", "xqfreez", "a", "zzzz"]
)
def test_viterbi_finds_maximum_likelihood_segmentation(name):
    def likelihood(words):
        return math.prod(
            WORD_COUNTS.get(word, 10.0 ** -len(word)) / 1001 for word in words
        )

    split_points = (
        points
        for n in range(len(name))
        for points in combinations(range(1, len(name)), n)
    )
    segmentations = (
        [name[start:end] for start, end in pairwise([0, *points, len(name)])]
        for points in split_points
    )
    result = url_filter.segment(name, WORD_COUNTS, 1000)
    assert "".join(result) == name
    assert likelihood(result) / max(map(likelihood, segmentations)) == pytest.approx(1)


def get_host_tokens(spark, hosts, word_counts):
    pages_df = make_df(spark, "url string", [(f"http://{host}/",) for host in hosts])
    tokenized_df = url_filter.tokenize_urls(
        pages_df, make_df(spark, "word string, count long", word_counts.items())
    )
    return dict(tokenized_df.select("host", "tokens").collect())


def test_host_segmentation_finds_vocabulary_words_of_any_length(spark):
    compound = "donaudampfschifffahrtsgesellschaft"
    longest_word = "news" * 15 + "ona"
    word_counts = WORD_COUNTS | {
        compound: 3,
        "donau": 5,
        "gesellschaft": 5,
        longest_word: 1,
    }
    expected = {
        f"free{compound}news": ["free", compound, "news"],
        longest_word: [longest_word],
    }
    assert get_host_tokens(spark, expected, word_counts) == expected


def test_host_segmentation_keeps_words_intact_at_any_offset(spark):
    long_text = "news" * 15 + "casino" + "x" * 5000 + "bonus"
    (row,) = tokenize_test_urls(spark, [f"http://{long_text}/{long_text}"]).collect()
    assert row.tokens == [*["news"] * 15, "casino", "x" * 5000, "bonus", long_text]


def test_unseen_concatenated_hosts_are_classified_from_similar_pages(spark):
    # The hosts and pages are synthetic. No host contains the blocklisted word.
    spam_words = ["lucky", "spin", "royal", "gold", "wheel"]
    benign_words = ["city", "garden", "book", "news"]
    rng = random.Random(1)
    rows = []
    examples = []
    held_out = {}
    for words, is_spam in ((spam_words, True), (benign_words, False)):
        for index, host_words in enumerate(permutations([*words, "best"], 3)):
            url, tokens = f"http://{''.join(host_words)}.net/", [*host_words, "net"]
            text = " ".join(
                rng.choices([*spam_words, *benign_words, "best"], k=30)
                + ["Casino"] * is_spam
            )
            rows.append((url, f"<p class='casino'>{text}</p>" if index % 3 else None))
            if index % 3:
                examples.append((tokens, is_spam))
            else:
                held_out[url] = (tokens, is_spam)

    def joint_score(tokens, label):
        token_counts = Counter(
            token for doc, doc_label in examples if doc_label == label for token in doc
        )
        vocab_size = len({token for doc, _ in examples for token in doc})
        likelihoods = (
            (token_counts[token] + 0.1) / (token_counts.total() + 0.1 * vocab_size)
            for token in tokens
        )
        return sum(doc_label == label for _, doc_label in examples) * math.prod(
            likelihoods
        )

    pages_df = make_df(spark, "url string, html string", [*rows, rows[0], (None, None)])
    pages_df = with_clashing_columns(pages_df, "text", "blocked", "tokens", "verdict")
    classified_rows = url_filter.classify_pages(
        pages_df, make_rules_df(spark, []), ["casino"]
    ).collect()
    assert len(classified_rows) == len(rows) + 2 and {
        row.blocked for row in classified_rows
    } == {"mine"}
    for row in (row for row in classified_rows if row.url in held_out):
        tokens, is_spam = held_out[row.url]
        assert (row.tokens, row.verdict) == (tokens, "block" if is_spam else "allow")
        expected = joint_score(tokens, True) / (
            joint_score(tokens, True) + joint_score(tokens, False)
        )
        assert row.block_probability == pytest.approx(expected)


def test_total_word_count_includes_long_words(spark):
    # The two-word split outscores the rarer compound only if 10 * 10 exceeds the total count.
    word_counts = {"sun": 10, "day": 10, "sunday": 1, "z" * 25: 1000}
    assert get_host_tokens(spark, ["sunday"], word_counts) == {"sunday": ["sunday"]}


def test_empty_vocabulary_preserves_all_characters(spark):
    assert "".join(get_host_tokens(spark, ["freenews"], {})["freenews"]) == "freenews"


def test_naive_bayes_scores_host_and_path_tokens(spark):
    examples = [
        (["casino", "bonus"], True),
        (["news", "free"], False),
        (["news"], False),
        (["x"], None),
    ]
    urls = ["http://FreeCasinoBonus/", "http://news/Bonus-1?casino", "http://zz/"]
    classified_df = url_filter.classify_urls(
        tokenize_test_urls(spark, urls),
        make_rules_df(spark, []),
        train_model(spark, examples),
    )
    rows_by_url = {row.url: row for row in classified_df.collect()}
    assert [rows_by_url[url].tokens for url in urls] == [
        ["free", "casino", "bonus"],
        ["news", "bonus"],
        ["zz"],
    ]
    # The prior odds are 1/2. A token's likelihood ratio is (blocked + 1) / 6 over (allowed + 1) / 7.
    odds = [1 / 2 * 7 / 12 * 7 / 3 * 7 / 3, 1 / 2 * 7 / 18 * 7 / 3, 1 / 2]
    assert [rows_by_url[url].block_probability for url in urls] == pytest.approx(
        [x / (1 + x) for x in odds]
    )
    assert [rows_by_url[url].verdict for url in urls] == ["block", "allow", "allow"]


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(spark):
    long_host = "ab." * 3000 + "c" * 500 + ".org"
    cases = [
        (
            "https://M.Example.ORG/es/1#/x",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12?a=/b",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://casino.org?next=/", "casino.org", "", None, "block"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    model = train_model(
        spark, [(["casino"] * 9, True), (["news"] * 9, False), (["free"], False)]
    )
    rules = make_rules_df(
        spark, [*queries.URL_RULES, (None, "/", "block"), ("org", "/", None)]
    )
    classified_df = url_filter.classify_urls(
        tokenize_test_urls(spark, [case[0] for case in cases]), rules, model
    )
    assert bag(classified_df, "url", "host", "path", "rule", "verdict") == Counter(
        cases
    )


def test_url_verdicts_model_blocks_only_spam_hosts(spark, data_root):
    spam_hosts = (
        "adult-x",
        "spam-farm",
        "cheap-pills",
        "ads-track",
        "casino-win",
        "free-bets",
    )
    rows = queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    model_verdict_counts = Counter(
        (any(name in row.host for name in spam_hosts), row.verdict)
        for row in rows
        if not row.rule
    )
    assert len(rows) == 250
    assert set(model_verdict_counts) == {(True, "block"), (False, "allow")}


def test_handles_empty_inputs(spark):
    untrained_model = train_model(spark, [])
    empty_rules_df = make_rules_df(spark, [])
    classified_df = url_filter.classify_urls(
        tokenize_test_urls(spark, ["http://casino/"]), empty_rules_df, untrained_model
    )
    assert bag(classified_df, "block_probability", "verdict") == {(0, "allow"): 1}
    assert not url_filter.classify_urls(
        tokenize_test_urls(spark, []), empty_rules_df, untrained_model
    ).collect()
    empty_pages_df = make_df(spark, "url string, html string", [])
    assert not url_filter.classify_pages(
        empty_pages_df, empty_rules_df, ["casino"]
    ).collect()
