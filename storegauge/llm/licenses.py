"""Rule-based licence detection, using only built-in Spark functions and no shuffle.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. Ordered rules then consume runs of those identifiers. This detects a notice
regardless of line wrapping or comment syntax, and ignores text that only mentions a licence.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once
from storegauge.llm.license_rules import (
    LICENSE_KEYWORDS,
    REWRITES,
    RULES,
    SENTENCE_PATTERNS,
    TERMS_BY_STRICTNESS,
    UNRECOGNISED,
    LicenseRule,
)
from storegauge.llm.rows import temp_column_name, text_or_empty

# Matches terminal punctuation (except in abbreviations), or a blank or comment-marker-only line.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)(?<!\binc\.)\s|\n[ \t\r*#/;-]*\n"
_NON_WORD = r"[^a-z0-9.]+|(?<![0-9])\.|\.(?![0-9])"
_UNKNOWN_SENTENCE_ID = "?"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add the distinct ``licenses`` declared anywhere in each text, in order of appearance.

    Also adds ``license_sentences``, the identifiers of all known sentences, and ``license_terms``,
    the licences' strictest category in ``TERMS_BY_STRICTNESS``. The category is ``unknown`` for an
    unrecognised licence or when known sentences match no rule, and ``none`` when there are no known
    sentences, as in a null or empty text. Negated grants are ignored. "All rights reserved"
    directly before a known licence is treated as part of its copyright line and is not reported.

    Each row is classified from its text alone. See the package docstring for how empty tables and
    column name conflicts are handled.
    """
    sentence_ids_col = temp_column_name("sequence")
    matches_col = temp_column_name("verdicts")
    sentence_ids_df = computed_once(
        documents, **{sentence_ids_col: _extract_sentence_ids(text_or_empty())}
    )
    matches_df = computed_once(
        sentence_ids_df, **{matches_col: _apply_rules(F.col(sentence_ids_col))}
    )
    known_ids = F.array_remove(sentence_ids_col, _UNKNOWN_SENTENCE_ID)
    max_strictness = F.array_max(
        F.regexp_extract_all(matches_col, F.lit(r"\|(\d+)>")).cast("array<int>")
    )
    return matches_df.withColumns(
        {
            "licenses": F.array_distinct(
                F.regexp_extract_all(matches_col, F.lit(r"<([^|]+)\|"))
            ),
            "license_terms": F.coalesce(
                F.get(F.lit(TERMS_BY_STRICTNESS), max_strictness),
                F.when(F.size(known_ids) > 0, "unknown").otherwise("none"),
            ),
            "license_sentences": known_ids,
        }
    ).drop(sentence_ids_col, matches_col)


def _extract_sentence_ids(text: Column) -> Column:
    """Return the text's sentence identifiers, or an empty array if it has no licence keyword."""
    candidate_texts = F.filter(F.array(F.lower(text)), _has_license_keyword)
    fragments = F.flatten(
        F.transform(
            candidate_texts, lambda candidate: F.split(candidate, _SENTENCE_END)
        )
    )
    # Drop list numbers and comment markers between licence clauses, as they are not sentences.
    sentences = F.filter(fragments, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    normalised = F.transform(
        sentences,
        lambda raw: F.when(_has_license_keyword(raw), _normalise_sentence(raw)),
    )
    return F.flatten(F.transform(normalised, _classify_sentence))


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in REWRITES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    words = F.regexp_replace(sentence, _NON_WORD, " ")
    return F.trim(F.regexp_replace(words, " +", " "))


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers a sentence matches. There may be several, such as for two licences."""
    matches = []
    for name, pattern in SENTENCE_PATTERNS.items():
        pattern = rf"\b{pattern}\b"
        identifier = F.lit(name)
        if re.compile(pattern).groups:
            version = F.regexp_replace(
                F.regexp_extract(sentence, pattern, 1), r"^(\d)$", "$1.0"
            )
            identifier = F.concat(identifier, F.regexp_replace(version, "^(?=.)", "-"))
        position = F.regexp_instr(sentence, F.lit(pattern))
        entry = F.struct(position.alias("place"), identifier.alias("identifier"))
        matches.append(F.when(sentence.rlike(pattern), entry))
    ordered_ids = F.sort_array(F.array_compact(F.array(*matches)))["identifier"]
    joined_ids = F.when(sentence.isNotNull(), F.array_join(ordered_ids, " ")).otherwise(
        ""
    )
    filtered_ids = F.regexp_replace(joined_ids, f"{UNRECOGNISED} | {UNRECOGNISED}", "")
    return F.split(F.regexp_replace(filtered_ids, "^$", _UNKNOWN_SENTENCE_ID), " ")


def _apply_rules(sentence_ids: Column) -> Column:
    """Join the identifiers into a string, replacing each rule match with ``<licence|strictness>``."""

    def apply_rule(sequence: Column, rule: LicenseRule) -> Column:
        first, *rest = rule.sentences.split()
        pattern = " ".join([rf"(?: reserved)? {first}((?:-[0-9.]+)?)", *rest]) + "(?= )"
        replacement = (
            f" <{rule.license.format(v='$1')}|{TERMS_BY_STRICTNESS.index(rule.terms)}>"
        )
        return F.regexp_replace(sequence, pattern, replacement)

    joined_ids = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    return reduce(apply_rule, RULES, F.regexp_replace(joined_ids, r"\?[ ?]* ", "? "))
