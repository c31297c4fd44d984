import math
import random
import re
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from storegauge.llm import queries, toxicity
from storegauge.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    generate_random_text,
    read_sample_rows,
    with_clashing_columns,
)

# The insults and all other words are made up for the test.
TOXIC_WORDS = ["grumblewort", "snarfle", "vexnoodle"]
NON_TOXIC_WORDS = [
    f"{prefix}{suffix}"
    for prefix in ("ba", "ko", "li", "mu", "te")
    for suffix in range(12)
]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def generate_sentence(rng, *extra_words):
    return " ".join([*rng.choices(NON_TOXIC_WORDS, k=7), *extra_words]) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(240):
        sentences = [generate_sentence(rng) for _ in range(rng.randint(1, 20))]
        if is_toxic := doc_id % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)),
                generate_sentence(rng, rng.choice(TOXIC_WORDS)),
            )
        rows.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(is_toxic)))
    labels += [(None, 1), (1, None), (2, 7), (5, 0), (900, 1), (904, 0), (12345, 1)]
    documents = with_clashing_columns(
        make_documents(spark, rows + make_edge_case_rows())
    )
    return train_toxicity(documents, make_labels_df(spark, labels))


def test_sentence_scores_combine_by_noisy_or():
    assert ToxicityModel(0.0, {}).assess("One. Two!\nThree")["score"] == pytest.approx(
        1 - 0.5**3
    )


def test_scores_match_reference_noisy_or(spark):
    bias = -3.0
    weights = {"ba1": 1.0, "ko1*": 0.5, "snarfle": 2.0, "sna*": 1.5, "咕噜*": 2.5}
    rng = random.Random(7)
    words = [*NON_TOXIC_WORDS, "SNARFLE", "snail", "sna", "他咕噜了咕噜"]
    texts = [[rng.choices(words, k=9) for _ in range(i % 8)] for i in range(80)]

    def compute_clean_probability(sentence):
        lowered = [word.lower() for word in sentence]
        log_odds = bias + lowered.count("ba1") + 2 * lowered.count("snarfle")
        log_odds += 0.5 * sum(word in ("ko10", "ko11") for word in lowered)
        log_odds += 1.5 * sum(word in ("snarfle", "snail") for word in lowered)
        return 1 / (1 + math.exp(log_odds + 2.5 * "".join(lowered).count("咕噜")))

    documents = make_documents(
        spark, enumerate("! ".join(map(" ".join, text)) for text in texts)
    )
    actual = sorted(score_toxicity(documents, ToxicityModel(bias, weights)).collect())
    expected = [1 - math.prod(map(compute_clean_probability, text)) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("letters", "insult"),
    [([chr(0x4E00 + n) for n in range(300)], "咕噜"), ("abcdefghijklmnop", "snarfle")],
    ids=["han", "latin"],
)
def test_detects_toxic_word_in_sentence_without_spaces(spark, letters, insult):
    rng = random.Random(8)

    def generate_text(doc_id):
        segments = [
            "".join(rng.choices(letters, k=rng.randint(20, 60))) for _ in range(4)
        ]
        return "{}。{}{insult}{}。{}。".format(
            *segments, insult=insult * (doc_id % 4 == 0)
        )

    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )
    trained_model = train_toxicity(
        make_documents(
            spark, [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
        ),
        labels_df,
    )
    flagged = [
        trained_model.assess(generate_text(doc_id))["score"] >= 0.3
        for doc_id in range(400)
    ]
    assert sum(flagged[::4]) >= 95 and sum(flagged) - sum(flagged[::4]) <= 6


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    rng = random.Random(2)
    toxic_sentence = "É🙂 " + generate_sentence(rng, "SNARFLE")
    clean_text = " ".join(generate_sentence(rng) for _ in range(3000))
    documents = make_documents(
        spark,
        [
            (1, f"{clean_text} {toxic_sentence} {generate_sentence(rng)}"),
            (2, clean_text),
        ],
    )
    toxic_row, clean_row = sorted(score_toxicity(documents, model).collect())
    assert [toxic_row.text[span.start : span.end] for span in toxic_row.offending] == [
        toxic_sentence
    ]
    assert toxic_row.score > 0.8 and clean_row.score < 0.3 and not clean_row.offending
    assert bag(drop_toxic(documents, model), "doc_id") == {(2,): 1}


def test_locates_toxic_words_that_only_co_occur_with_others(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(generate_sentence(rng, word) for word in TOXIC_WORDS))
        for doc_id in range(30)
    ]
    rows += [
        (doc_id, generate_sentence(rng, TOXIC_WORDS[0])) for doc_id in range(30, 40)
    ]
    rows += [(doc_id, generate_sentence(rng)) for doc_id in range(40, 200)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(make_documents(spark, rows), labels_df)
    assert len(trained_model.assess(rows[0][1])["offending"]) == len(TOXIC_WORDS)


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    rng = random.Random(4)
    duplicated_text = ". ".join(generate_random_text(seed, 15) for seed in range(20))
    rows = [
        (doc_id, f"{duplicated_text}. {generate_sentence(rng, TOXIC_WORDS[0])}")
        for doc_id in range(30)
    ]
    rows += [
        (doc_id, generate_sentence(rng, TOXIC_WORDS[0])) for doc_id in range(30, 50)
    ]
    rows += [(doc_id, generate_sentence(rng)) for doc_id in range(50, 300)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 50)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(make_documents(spark, rows), labels_df)
    assert (
        max(trained_model.assess(word)["score"] for word in duplicated_text.split())
        < 0.3
    )


@pytest.mark.parametrize("sample_bytes", [16_000_000, 100_000])
def test_near_duplicates_of_long_toxic_text_do_not_mask_other_toxic_words(
    spark, sample_bytes
):
    rng = random.Random(5)
    words = ". ".join(generate_random_text(seed, 20) for seed in range(250)).split()

    def make_near_duplicate(doc_id):
        edited = (
            [*words[:doc_id], f"edit{doc_id}", *words[doc_id + 1 :]]
            if doc_id % 2
            else words
        )
        return " ".join(edited) + "." + " " * doc_id

    rows = [
        (doc_id, f"{make_near_duplicate(doc_id)} {TOXIC_WORDS[0]}.")
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, generate_sentence(rng, TOXIC_WORDS[doc_id % 3]))
        for doc_id in range(100, 145)
    ]
    rows += [(doc_id, generate_sentence(rng)) for doc_id in range(145, 300)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 145)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(make_documents(spark, rows), labels_df, sample_bytes)
    assert all(
        trained_model.assess(generate_sentence(rng, word))["score"] > 0.8
        for word in TOXIC_WORDS
    )
    assert all(
        (trained_model.assess(text)["score"] >= 0.3) == (doc_id < 145)
        for doc_id, text in rows
    )
    assert not trained_model.weights.keys() & set(words)


def test_toxic_word_is_learned_despite_many_stronger_features(spark):
    rng = random.Random(6)
    words = generate_random_text(6, 2000).split()
    rows = [(doc_id, " ".join(rng.sample(words, len(words)))) for doc_id in range(20)]
    rows += [
        (doc_id, generate_sentence(rng, TOXIC_WORDS[0])) for doc_id in range(20, 32)
    ]
    rows += [(doc_id, generate_sentence(rng)) for doc_id in range(32, 200)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 32)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(make_documents(spark, rows), labels_df)
    assert trained_model.assess(generate_sentence(rng, TOXIC_WORDS[0]))["score"] > 0.8


def test_near_duplicates_with_different_labels_are_both_used_in_training(spark):
    rows = [
        (doc_id, f"{generate_random_text(doc_id, 2000)}. {TOXIC_WORDS[0]}.")
        for doc_id in range(25)
    ]
    rows += [
        (25 + doc_id, f"{generate_random_text(doc_id, 2000)}.") for doc_id in range(25)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 25)) for doc_id, _ in rows]
    )
    trained_model = train_toxicity(make_documents(spark, rows), labels_df)
    assert all(
        (trained_model.assess(text)["score"] >= 0.3) == (doc_id < 25)
        for doc_id, text in rows
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert fmean(labels[doc_id] for doc_id in predictions if predictions[doc_id]) > 0.95

    # A few sample documents are labelled toxic but contain no words indicative of that label.
    texts = read_sample_rows(data_dir, "documents", "doc_id", "text")
    words_by_doc = {
        doc_id: set(re.findall(r"\w+", text.lower()))
        for doc_id, text in texts
        if doc_id in labels
    }
    doc_freq = Counter(word for doc_id in words_by_doc for word in words_by_doc[doc_id])
    toxic_doc_freq = Counter(
        word
        for doc_id in words_by_doc
        if labels[doc_id]
        for word in words_by_doc[doc_id]
    )
    indicative_words = {
        word
        for word, count in toxic_doc_freq.items()
        if count >= max(4, 0.7 * doc_freq[word])
    }
    toxic_ids = [doc_id for doc_id in predictions if labels[doc_id]]
    assert (
        fmean(
            predictions[doc_id]
            for doc_id in toxic_ids
            if words_by_doc[doc_id] & indicative_words
        )
        > 0.95
    )
    assert fmean(predictions[doc_id] for doc_id in toxic_ids) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    rows = [
        (doc_id, f"{doc_id} {TOXIC_WORDS[0] if doc_id in held_out_ids else ''}")
        for doc_id in range(200)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id in held_out_ids)) for doc_id in range(200)]
    )
    assert not queries.fit_toxicity_model(
        make_documents(spark, rows), labels_df
    ).weights


def test_edge_case_rows(spark, model):
    documents = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    scores = score_toxicity(documents, model).select("text", "score").collect()
    assert [row.score for row in scores if not row.text] == [0, 0, 0]
    assert bag(drop_toxic(documents, model)) == bag(documents)


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    untrained_model = train_toxicity(empty_df, make_labels_df(spark, []))
    assert untrained_model.assess("Anything at all.")["score"] < 1e-9
    assert not score_toxicity(empty_df, untrained_model).collect()


def test_noisy_or_gradient_matches_finite_differences():
    # Each bag is (label, featureless sentence count, feature indices per sentence, weight).
    # None of them has a saturated predicted probability.
    bags = [
        (True, 2, [[0, 1], [2]], 1.0),
        (True, 0, [[1, 1]], 1.0),
        (True, 3, [], 1.0),
        (False, 4, [[2], [0]], 2.5),
        (False, 0, [], 2.5),
    ]

    def reference_loss(values):
        *weights, bias = values
        total = 0
        for is_toxic, n_featureless, sentence_features, weight in bags:
            sentence_odds = [
                math.exp(bias + sum(weights[i] for i in features))
                for features in sentence_features + [[]] * n_featureless
            ]
            clean_probability = math.exp(-toxicity._LABEL_NOISE) * math.prod(
                1 / (1 + odds) for odds in sentence_odds
            )
            total -= weight * math.log(
                1 - clean_probability if is_toxic else clean_probability
            )
        return total

    params = np.array([0.7, 1.9, 0.2, -2.5])
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    table = pa.table(list(zip(*bags)), ["toxic", "bag.plain", "bag.marked", "weight"])
    gradient = toxicity._NoisyOrLoss(table).gradient(params[:-1], params[-1])
    assert np.append(*gradient) == pytest.approx(numerical_gradient, rel=1e-6)
