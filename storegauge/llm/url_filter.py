"""Filter URLs with explicit rules, falling back to naive Bayes over URL tokens.

Hostnames often concatenate words, as in ``freecasinobonus``. They are segmented with the Viterbi
algorithm, using a unigram model built from any text. Its vocabulary and the classifier's weights
both grow with the data, so they are joined as DataFrames rather than collected or truncated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.llm.rows import temp_column_name, materialize_and_cleanup
from storegauge.llm.tasks import make_scalar_udf
from storegauge.storage.scratch import discard

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = r"\p{L}+"
# Maximum length of the prefix used as the join key for candidate words, so longer words still match.
_LOOKUP_KEY_LENGTH = 16


@dataclass(frozen=True)
class UrlModel:
    """Models blocking log-odds as ``prior`` plus the ``weight`` of each ``token`` in ``weights``."""

    prior: float
    weights: DataFrame


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    unwanted_words: Sequence[str],
    min_mentions: int = 1,
) -> DataFrame:
    """Run ``classify_urls`` on an unlabelled crawl (``url``, ``html``), dropping ``html``.

    The page text provides both the vocabulary for hostname segmentation and the training labels: a
    page is unwanted if it mentions ``unwanted_words`` at least ``min_mentions`` times. The model
    learns which URL tokens predict such pages, and classifies by URL alone.

    Pages with null html, such as those not yet fetched, are classified but excluded from training.
    Duplicate rows are each counted and classified, added columns overwrite existing ones of the
    same name, and empty input returns no rows.
    """
    visible_text = F.regexp_replace("html", "<[^<>]*>", " ")
    label_col = temp_column_name("label")
    blocklist = [word.lower() for word in unwanted_words]
    mentions = F.filter(_extract_words(visible_text), lambda word: word.isin(blocklist))
    labelled = pages.withColumn(label_col, F.array_size(mentions) >= min_mentions).drop(
        "html"
    )
    counts = word_counts(pages.select(visible_text.alias("text")))
    urls = materialize_and_cleanup(tokenize_urls(labelled, counts), "url-tokens")
    model = train_url_model(urls.select("tokens", F.col(label_col).alias("blocked")))
    return classify_urls(urls.drop(label_col), rules, model)


def word_counts(texts: DataFrame) -> DataFrame:
    """Build the unigram model: the ``count`` of each lowercased ``word`` in the ``text`` column."""
    return (
        texts.select(F.explode(_extract_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split a name into its most likely words. Unknown words get a tenfold penalty per letter."""
    log_total = log(total + 1)
    word_lengths = set(map(len, counts))
    best, best_unknown = [(0.0, 0)], (-inf, 0)
    for end in range(1, len(name) + 1):
        log_prob, start = max(best_unknown, (best[-1][0], end - 1))
        best_unknown = (log_prob - log(10), start)
        known_candidates = (
            (best[end - length][0] + log(count), end - length)
            for length in word_lengths
            if length <= end and (count := counts.get(name[end - length : end]))
        )
        log_prob, start = max([best_unknown, *known_candidates])
        best.append((log_prob - log_total, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize_urls(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens`` (host words, then path words) for each ``url``.

    The host follows the first ``://`` and has A-Z lowercased. The path ends before ``?`` or ``#``.
    A null URL, or one without ``://``, has an empty host and path and no tokens. Duplicate rows are
    preserved, and added columns overwrite existing ones of the same name.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    host_words = _segment_hosts(parsed.select("host").distinct(), counts)
    return _with_lookup_value(parsed, "host", host_words, "tokens").withColumn(
        "tokens", F.concat(F.coalesce("tokens", F.array()), _extract_words("path"))
    )


def train_url_model(examples: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Train multinomial naive Bayes on all rows, using ``tokens`` and the boolean ``blocked``.

    Rows with a null label are ignored. Unless both classes are present, the returned model blocks
    nothing.
    """
    labelled = examples.filter(F.isnotnull("blocked"))
    label_aggs = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    tokens = labelled.select("blocked", F.explode("tokens").alias("token"))
    counts = materialize_and_cleanup(
        tokens.groupBy("token").agg(*label_aggs), "url-token-counts"
    )
    blocked_urls, allowed_urls = labelled.agg(*label_aggs).first()
    blocked_tokens, allowed_tokens, vocab_size = counts.agg(
        F.sum("bad"), F.sum("good"), F.count("*")
    ).first()
    if not (blocked_tokens and allowed_tokens):
        return UrlModel(
            float("-inf"), counts.select("token", F.lit(0.0).alias("weight"))
        )
    scale = (allowed_tokens + smoothing * vocab_size) / (
        blocked_tokens + smoothing * vocab_size
    )
    weight = F.log((F.col("bad") + smoothing) / (F.col("good") + smoothing) * scale)
    return UrlModel(
        log(blocked_urls / allowed_urls), counts.select("token", weight.alias("weight"))
    )


def classify_urls(
    tokenized: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``block_probability``, the winning ``rule`` if any, and the ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match wins, with ties broken by the longer host and then
    in favour of ``block``. Rules containing a null are ignored. If no rule matches, the verdict is
    ``block`` when the model's probability exceeds ``threshold``, and ``allow`` otherwise. Unknown
    tokens have no weight, so a URL without known tokens gets the prior. Duplicate rows each get a
    verdict.
    """
    scores = (
        tokenized.select("tokens")
        .distinct()
        .select(_token_bag_key().alias("bag"), F.explode("tokens").alias("token"))
        .join(model.weights, "token")
        .groupBy("bag")
        # Decimal sums are order-independent, so a task retry cannot change a verdict.
        .agg(F.sum(F.col("weight").cast("decimal(18,12)")).cast("double"))
    )
    log_odds = F.zeroifnull("block_probability") + model.prior
    scored = _with_lookup_value(
        tokenized, _token_bag_key(), scores, "block_probability"
    ).withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
    with_rules = _with_lookup_value(
        scored, "host", _match_rules_to_hosts(tokenized, rules), "rule"
    )
    matching_rules = F.filter("rule", lambda rule: F.startswith("path", rule["path"]))
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return with_rules.withColumn("rule", F.array_max(matching_rules)).withColumns(
        {
            "verdict": F.coalesce("rule.verdict", model_verdict),
            "rule": F.concat("rule.domain", "rule.path"),
        }
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), 0)


def _token_bag_key() -> Column:
    return F.unhex(F.sha2(F.array_join("tokens", " "), 256))


def _with_lookup_value(
    df: DataFrame, join_key: Column | str, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join a two-column (key, value) lookup on ``join_key``, adding the value as ``name``."""
    key_col = temp_column_name("key")
    keyed_df = df.withColumn(
        key_col, F.col(join_key) if isinstance(join_key, str) else join_key
    ).drop(name)
    return join_hot_keys(keyed_df, lookup.toDF(key_col, name), [key_col], "left").drop(
        key_col
    )


def _segment_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """Split hosts into words. Each distinct name is segmented once, using its substrings' counts."""
    counts = materialize_and_cleanup(counts, "word-counts")
    (total,) = counts.agg(F.zeroifnull(F.sum("count"))).first()
    # Hosts can be very long, so store each one only on the row of its first name.
    names = materialize_and_cleanup(
        hosts.withColumn("host_key", F.sha2("host", 256))
        .select("*", F.posexplode(_extract_words("host")).alias("place", "name"))
        .withColumn("host", F.expr("if(place = 0, host, NULL)"))
        .withColumn("name_key", F.unhex(F.sha2("name", 256))),
        "host-names",
    )
    substrings_sql = f"""array_distinct(flatten(transform(sequence(1, length(name)), start ->
        transform(sequence(1, least({_LOOKUP_KEY_LENGTH}, length(name) - start + 1)),
            letters -> substring(name, start, letters)))))"""
    segment_udf = make_scalar_udf(
        hosts.sparkSession,
        lambda name, known_counts: segment(name, dict(known_counts or ()), total),
        "array<string>",
    )
    distinct_names = names.select("name_key", "name").distinct()
    candidate_counts = (
        distinct_names.select(
            "name_key", F.explode(F.expr(substrings_sql)).alias("head")
        )
        .join(
            counts.withColumn("head", F.substring("word", 1, _LOOKUP_KEY_LENGTH)),
            "head",
        )
        .groupBy("name_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known")
        )
    )
    segmented_names = distinct_names.join(candidate_counts, "name_key", "left").select(
        "name_key", segment_udf("name", "known").alias("words")
    )
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    )
    host_words = materialize_and_cleanup(
        join_hot_keys(names, segmented_names, ["name_key"])
        .groupBy("host_key")
        .agg(F.max("host").alias("host"), ordered_words.alias("words"))
        .drop("host_key"),
        "host-words",
    )
    discard(counts, names)
    return host_words


def _match_rules_to_hosts(tokenized: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    rules = rules.selectExpr("host AS domain", "path", "verdict").dropna().distinct()
    (max_depth,) = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    domains_sql = (
        f"transform(sequence(1, {max_depth or 1}), n -> substring_index(host, '.', -n))"
    )
    ranked_rule = F.struct(
        F.length(F.concat("domain", "path")), F.length("domain"), *rules.columns
    )
    return (
        tokenized.select("host")
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(F.expr(domains_sql))))
        .join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_list(ranked_rule))
    )
