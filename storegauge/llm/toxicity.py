"""Toxicity detection by multiple-instance learning: score sentences using document-level labels.

A logistic model over words and word stems gives each sentence a probability of being toxic. A
document is toxic if any sentence is, so its score is the noisy-OR of those probabilities. Fitting
that score to the document labels trains the sentence model, which then locates offending sentences.

For character runs without visible word boundaries, stems are extracted at every position.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, repartition_full_width
from storegauge.llm.components import connected_components
from storegauge.llm.rows import (
    ROW_KEY,
    select_with_row_key,
    temp_column_name,
    sample_texts,
    filter_documents_by_key,
    materialize_and_cleanup,
    text_or_empty,
)
from storegauge.llm.simhash import fingerprint, find_hamming_edges
from storegauge.llm.tasks import make_scalar_udf
from storegauge.storage.scratch import discard

THRESHOLD = 0.3

_SENTENCE = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
_WORD = re.compile(r"\w+")
# Thai, Lao, Tibetan, Myanmar, Khmer, kana, Han and Hangul: no word spacing, or very short words.
_UNSEGMENTED_SCRIPT = re.compile(
    r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF\uAC00-\uD7AF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\U00020000-\U0003FFFF]"
)
# Longer character runs are treated as multiple words, regardless of script.
_MAX_WORD_LENGTH = 40
_STEM_LENGTHS = range(3, 9)
_DENSE_STEM_LENGTHS = range(1, 5)
_WORD_CACHE_SIZE = 340_000
_NEAR_DUPLICATE_RADIUS = 3
# Critical values of the likelihood-ratio test (G-test) at p = 0.005 and p = 1e-7.
_LEAST_EVIDENCE, _CLEAR_EVIDENCE = 7.88, 28.4
# Hazards: the baseline for false toxic labels, the saturation cap, and the zero-gradient margin.
_LABEL_NOISE = 0.005
_EXPLAINED = 7.0
_MARGIN = 50.0
_WEIGHT_DECAY = 0.001
_NON_TOXIC_LOGIT = -40.0
_ASSESSMENT_SCHEMA = (
    "struct<score:double,offending:array<struct<start:int,end:int,score:double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Models sentence log-odds as ``bias`` plus the ``weights`` of words and stems (``stem*``)."""

    bias: float
    weights: dict[str, float]

    def __reduce__(self):
        """Exclude the word cache when pickling."""
        return ToxicityModel, (self.bias, self.weights)

    def assess(self, text: str, threshold: float = THRESHOLD) -> dict:
        """Return the document ``score`` and the ``offending`` sentences at or above the threshold."""
        sentences = list(_SENTENCE.finditer(text))
        get_weight = self._word_weights.__getitem__
        log_odds = [
            sum(map(get_weight, _WORD.findall(match[0].lower()))) for match in sentences
        ]
        hazards = np.logaddexp(0, self.bias + np.array(log_odds))
        scores = -np.expm1(-hazards)
        offending = [
            {
                "start": sentences[i].start(),
                "end": sentences[i].end(),
                "score": scores[i],
            }
            for i in np.flatnonzero(scores >= threshold)
        ]
        return {"score": abs(np.expm1(-hazards.sum())), "offending": offending}

    @cached_property
    def _word_weights(self) -> "_WordWeights":
        return _WordWeights(self.weights)


class _WordWeights(dict):
    """Maps a word to the sum of its feature weights, caching a bounded number of short words."""

    def __init__(self, weights: dict[str, float]):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        weight = sum(
            self._weights.get(feature, 0) for feature in _extract_features(word)
        )
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_WORD_LENGTH:
            self[word] = weight
        return weight


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 16_000_000,
    l1_penalty: float = 1.5,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a model to the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Near-duplicates with the same label are deduplicated, so a heavily copied text neither dominates
    the sample nor makes its ordinary words look predictive. Training uses a deterministic sample of
    at most ``sample_bytes`` of whole texts per label, reweighted to the true class proportions.

    Spark selects all words and stems associated with toxic documents. Marginally significant
    features get an L1 penalty of up to ``l1_penalty``. Highly significant ones get none; otherwise
    an insult that always co-occurs with others would shrink to zero and its sentences be missed.

    Labels with a null id or any other value are ignored, and conflicting labels resolve to toxic.
    If no feature is significant, as with no labels or a single class, every text scores near 0.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("stratum"))
    )
    labelled = materialize_and_cleanup(
        _fingerprint_labelled_documents(documents, doc_labels), "labelled-fingerprints"
    )
    raw_sample = sample_texts(documents, _drop_near_duplicates(labelled), sample_bytes)
    discard(labelled)
    utf8_sample = raw_sample.withColumn("text", F.make_valid_utf8("text"))
    sample = repartition_full_width(utf8_sample.withColumnRenamed("stratum", "toxic"))
    features = _select_features(sample)
    feature_ids = {feature: i for i, feature in enumerate(features)}
    bag_udf = make_scalar_udf(
        documents.sparkSession,
        partial(_build_sentence_bag, numbers=feature_ids),
        "struct<plain:int,marked:array<array<int>>>",
    )
    bags = sample.withColumns(
        {"bag": bag_udf("text"), "order": F.xxhash64("text", "toxic")}
    )
    examples = bags.drop("text").toArrow().sort_by("order").flatten()
    discard(raw_sample)
    if not features:
        return ToxicityModel(_NON_TOXIC_LOGIT, {})
    bias, weights = _fit_noisy_or(
        examples, np.array(list(features.values())), l1_penalty, steps
    )
    return ToxicityModel(
        bias, {name: value for name, value in zip(features, weights) if value}
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each document's ``score`` from 0 to 1, and its ``offending`` sentences.

    Offending sentences score at least ``threshold`` and are given as half-open code point ranges.
    Scores depend only on the text, so duplicate rows score the same. Null or empty text has no
    sentences and scores 0. See the package docstring for empty inputs and column name conflicts.
    """
    assessment_col = temp_column_name("assessment")
    assessed = _with_assessment(
        documents.drop("score", "offending"), model, threshold, assessment_col
    )
    return assessed.select("*", f"{assessment_col}.*").drop(assessment_col)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input schema."""
    assessment_col = temp_column_name("assessment")
    assessed = _with_assessment(documents, model, threshold, assessment_col)
    return assessed.filter(F.col(assessment_col)["score"] < threshold).drop(
        assessment_col
    )


def _with_assessment(
    documents: DataFrame, model: ToxicityModel, threshold: float, name: str
) -> DataFrame:
    assess = partial(model.assess, threshold=threshold)
    assess_udf = make_scalar_udf(documents.sparkSession, assess, _ASSESSMENT_SCHEMA)
    return documents.withColumn(name, assess_udf(F.make_valid_utf8(text_or_empty())))


def _fingerprint_labelled_documents(
    documents: DataFrame, doc_labels: DataFrame
) -> DataFrame:
    """Return the row key, ``n_bytes``, ``fingerprint`` and ``stratum`` of labelled documents."""
    fingerprint_udf = make_scalar_udf(
        documents.sparkSession, _fingerprint_words, "long"
    )
    fingerprints = select_with_row_key(
        filter_documents_by_key(
            documents,
            select_with_row_key(documents).join(doc_labels, "doc_id"),
            "left_semi",
        ),
        n_bytes=F.octet_length(text_or_empty()),
        fingerprint=fingerprint_udf(F.make_valid_utf8(text_or_empty())),
    )
    return fingerprints.distinct().join(doc_labels, "doc_id")


def _fingerprint_words(text: str) -> int:
    return fingerprint(" ".join(_WORD.findall(text.lower())).encode())


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Keep the row with the shortest text per label and cluster of near-duplicate fingerprints."""
    edges = find_hamming_edges(labelled, _NEAR_DUPLICATE_RADIUS)
    components = connected_components(edges).toDF("fingerprint", "component")
    return (
        join_hot_keys(labelled, components, ["fingerprint"], "left")
        .groupBy("stratum", F.coalesce("component", "fingerprint"))
        .agg(F.min(F.struct("n_bytes", *ROW_KEY)).alias("shortest"))
        .select("stratum", "shortest.*")
    )


def _extract_features(word: str) -> Iterable[str]:
    if len(word) <= _MAX_WORD_LENGTH and not _UNSEGMENTED_SCRIPT.search(word):
        return [
            word,
            *(word[:length] + "*" for length in _STEM_LENGTHS if length < len(word)),
        ]
    return (
        word[start : start + length] + "*"
        for start in range(len(word))
        for length in (
            _DENSE_STEM_LENGTHS
            if _UNSEGMENTED_SCRIPT.match(word, start)
            else _STEM_LENGTHS
        )
        if start + length <= len(word)
    )


def _distinct_features(text: str) -> Collection[str]:
    return {
        feature
        for word in set(_WORD.findall(text.lower()))
        for feature in _extract_features(word)
    }


def _select_features(sample: DataFrame) -> dict[str, float]:
    """Map each feature significantly associated with toxic documents to its G-test statistic."""
    toxic_count, total_count = sample.agg(F.count_if("toxic"), F.count("*")).first()
    if toxic_count in (0, total_count):
        return {}
    features_udf = make_scalar_udf(
        sample.sparkSession, _distinct_features, "array<string>"
    )
    g_statistic_sql = """2 * (hot * ln(hot / expected)
        + zeroifnull((seen - hot) * ln((seen - hot) / (seen - expected)))) AS evidence"""
    significant_features = (
        sample.select("toxic", F.explode_outer(features_udf("text")).alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("hot"), F.count("*").alias("seen"))
        .withColumn("expected", F.col("seen") * (toxic_count / total_count))
        .filter("feature IS NOT NULL AND hot > expected")
        .selectExpr("feature", g_statistic_sql)
        .filter(F.col("evidence") >= _LEAST_EVIDENCE)
    )
    # Safe to collect: the sample size bounds the feature count. Sort for a reproducible fit.
    return dict(sorted(significant_features.collect()))


def _build_sentence_bag(text: str, numbers: dict[str, int]) -> dict:
    """Return feature ids per sentence (``marked``) and the count of sentences with none (``plain``)."""
    sentences = [
        [
            numbers[feature]
            for word in _WORD.findall(sentence.lower())
            for feature in _extract_features(word)
            if feature in numbers
        ]
        for sentence in _SENTENCE.findall(text)
    ]
    with_features = [sentence for sentence in sentences if sentence]
    return {"plain": len(sentences) - len(with_features), "marked": with_features}


class _NoisyOrLoss:
    """Negative log-likelihood of the labels of weighted bags of sentences.

    A sentence's hazard is ``-log(1 - p)``. Under noisy-OR, hazards sum over a document. A toxic
    document keeps a small gradient on its uncertain sentences until its total hazard reaches a
    margin, so that all of its insults are learned.
    """

    def __init__(self, bags: pa.Table):
        columns = (bags[name].to_numpy() for name in ("toxic", "bag.plain", "weight"))
        self._toxic, self._plain, sample_weights = columns
        self._importance = sample_weights / sample_weights.min()
        sentence_features = bags["bag.marked"].combine_chunks()
        self._bag_of = sentence_features.value_parent_indices().to_numpy()
        self._sentence_of = (
            sentence_features.flatten().value_parent_indices().to_numpy()
        )
        self._feature_of = (
            sentence_features.flatten(recursive=True).to_numpy().astype(np.intp)
        )

    def base_rate(self) -> float:
        """Return the weighted ratio of toxic documents to sentences."""
        sentence_count = (
            self._importance @ self._plain + self._importance[self._bag_of].sum()
        )
        return self._importance @ self._toxic / sentence_count

    def gradient(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        """Return the gradient of the loss with respect to the weights and the bias."""
        hazards = np.logaddexp(
            0, bias + np.bincount(self._sentence_of, weights[self._feature_of])
        )
        base_hazard = np.logaddexp(0, bias)
        bag_hazards = np.bincount(
            self._bag_of, hazards.clip(max=_EXPLAINED), len(self._toxic)
        )
        bag_hazards += self._plain * base_hazard + _LABEL_NOISE
        toxic_grad = (bag_hazards < _MARGIN) / np.expm1(
            bag_hazards.clip(max=_EXPLAINED)
        )
        bag_grad = self._importance * np.where(self._toxic, -toxic_grad, 1)
        sentence_grad = bag_grad[self._bag_of] * -np.expm1(-hazards)
        sentence_grad[(hazards > _EXPLAINED) & (sentence_grad < 0)] = 0
        weight_grad = np.bincount(
            self._feature_of, sentence_grad[self._sentence_of], len(weights)
        )
        return weight_grad, sentence_grad.sum() + bag_grad @ self._plain * -np.expm1(
            -base_hazard
        )


def _fit_noisy_or(
    bags: pa.Table, g_statistics: np.ndarray, l1_penalty: float, steps: int
) -> tuple[float, list[float]]:
    """Minimise the regularised loss with Adam, constraining weights to be non-negative.

    Without weight decay, every word of a heavily duplicated toxic text would be learned as toxic.
    """
    loss = _NoisyOrLoss(bags)
    penalties = l1_penalty * (1 - g_statistics / _CLEAR_EVIDENCE).clip(0)
    params = np.append(np.zeros(len(g_statistics)), np.log(loss.base_rate()))
    weights = params[:-1]
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        weight_grad, bias_grad = loss.gradient(weights, params[-1])
        gradient = np.append(
            weight_grad + penalties + _WEIGHT_DECAY * weights, bias_grad
        )
        moment1 += 0.3 * (gradient - moment1)
        moment2 += 0.2 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.7**step) / (np.sqrt(moment2 / (1 - 0.8**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / steps) * direction
        weights.clip(0, out=weights)
    return float(params[-1]), weights.tolist()
