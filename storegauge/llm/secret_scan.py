"""Detect leaked credentials by linking their parts.

A credential is a secret plus the identifier it belongs to or the endpoint it grants access to.
Strong parts are distinctive enough to report on their own. Weak parts, such as a short password,
a random-looking token, a username or a host, are too common for that. An interval join links each
secret to the nearest complementary parts in its scope, and a weak part is reported only if linked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.llm.credential_parts import (
    ENDPOINT,
    IDENTIFIER,
    KINDS,
    SECRET,
    STRONG_KINDS,
    find_parts,
)
from storegauge.llm.rows import (
    ROW_KEY,
    join_to_documents,
    select_with_row_key,
    materialize_and_cleanup,
    text_or_empty,
)
from storegauge.llm.tasks import make_scalar_udf
from storegauge.storage.scratch import discard

_SPAN_SCHEMA = "struct<kind:string,start:int,end:int>"
_CREDENTIAL_SCHEMA = f"struct<{SECRET}:{_SPAN_SCHEMA},{IDENTIFIER}:{_SPAN_SCHEMA},{ENDPOINT}:{_SPAN_SCHEMA}>"


def scan_secrets(documents: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add each document's ``secret_spans`` and the ``credentials`` formed by linking them.

    A span has a ``kind`` and a half-open range of code points. The range covers a value without
    its label, except that an ``assign`` span starts at its keyword. ``secret_spans`` contains all
    strong parts and all parts of credentials, deduplicated and sorted by start offset, then in
    ``KINDS`` order. See ``link_credentials`` for ``max_distance``.

    Null or empty texts yield empty arrays, long texts are never truncated, and duplicate rows get
    the same result. See the package docs for empty tables and column name collisions.
    """
    parts = materialize_and_cleanup(credential_parts(documents), "credential-parts")
    roles = [SECRET, IDENTIFIER, ENDPOINT]
    linked_spans = link_credentials(parts, max_distance).select(
        *ROW_KEY,
        F.struct(*roles).alias("credential"),
        F.explode(F.array(*roles)).alias("span"),
    )
    strong_spans = parts.filter(F.col("kind").isin(STRONG_KINDS)).select(
        *ROW_KEY, _span().alias("span")
    )
    per_document = (
        linked_spans.unionByName(strong_spans, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            _sort_by_position(F.collect_set("span")).alias("secret_spans"),
            _sort_by_position(F.collect_set("credential"), SECRET).alias("credentials"),
        )
    )
    findings = materialize_and_cleanup(per_document, "secrets")
    discard(parts)
    return join_to_documents(documents, findings).withColumns(
        {
            "secret_spans": F.coalesce(
                "secret_spans", F.array().cast(f"array<{_SPAN_SCHEMA}>")
            ),
            "credentials": F.coalesce(
                "credentials", F.array().cast(f"array<{_CREDENTIAL_SCHEMA}>")
            ),
        }
    )


def credential_parts(documents: DataFrame) -> DataFrame:
    """Return one keyed row per candidate part, with ``kind``, ``start``, ``end`` and ``scope``.

    A scope ends at a blank line, a section header, a document separator or a code fence.
    """
    find_parts_udf = make_scalar_udf(
        documents.sparkSession,
        find_parts,
        "array<struct<kind:string,start:int,end:int,scope:int>>",
    )
    extracted = select_with_row_key(
        documents, parts=find_parts_udf(F.make_valid_utf8(text_or_empty()))
    )
    return (
        extracted.select(*ROW_KEY, F.inline_outer("parts"))
        .dropna(subset="kind")
        .distinct()
    )


def link_credentials(parts: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return one keyed row per ``secret`` that is linked to an ``identifier`` or an ``endpoint``.

    Each secret is linked to the nearest identifier and endpoint in its scope that are at most
    ``max_distance`` code points away, with ties going to the earlier one. At least one part of a
    linked pair must be explicit, so a checksum next to a URL is not reported as a credential.
    Parts are joined on bins of ``max_distance`` code points, which bounds the join fan-out
    regardless of how many parts a document contains.
    """
    if max_distance < 1:
        raise ValueError("The reach must be at least one code point")

    def assign_bins(roles: list[str], span_col: str, bins_sql: str) -> DataFrame:
        explicit_kinds = [kind for kind in KINDS if KINDS[kind].explicit]
        return parts.filter(F.col("kind").isin(_kinds_for_roles(*roles))).select(
            F.struct(*ROW_KEY, "scope").alias("place"),
            F.expr(f"explode(array_distinct(array({bins_sql})))").alias("bin"),
            _span().alias(span_col),
            F.col("kind").isin(explicit_kinds).alias(f"{span_col}_is_explicit"),
        )

    def pick_nearest(role: str) -> Column:
        sort_key = F.struct("gap", "partner.start", "partner")
        role_sort_key = F.when(
            F.col("partner.kind").isin(_kinds_for_roles(role)), sort_key
        )
        return F.min(role_sort_key)["partner"].alias(role)

    start_bin = f"start div {max_distance}"
    end_bin = f"`end` div {max_distance}"
    secrets = assign_bins(
        [SECRET], SECRET, f"{start_bin} - 1, {start_bin}, {end_bin}, {end_bin} + 1"
    )
    candidates = assign_bins(
        [IDENTIFIER, ENDPOINT], "partner", f"{start_bin}, {end_bin}"
    )
    gap_sql = "greatest(partner.start - secret.end, secret.start - partner.end)"
    return (
        secrets.join(candidates, ["place", "bin"])
        .withColumn("gap", F.expr(gap_sql))
        .filter(
            f"gap BETWEEN 0 AND {max_distance} AND (secret_is_explicit OR partner_is_explicit)"
        )
        .groupBy("place", SECRET)
        .agg(pick_nearest(IDENTIFIER), pick_nearest(ENDPOINT))
        .select("place.*", SECRET, IDENTIFIER, ENDPOINT)
    )


def _kinds_for_roles(*roles: str) -> list[str]:
    return [name for name, kind in KINDS.items() if kind.role in roles]


def _span() -> Column:
    return F.struct("kind", "start", "end")


def _sort_by_position(values: Column, span_field: str | None = None) -> Column:
    """Sort an array of spans, or an array of structs by the span in ``span_field``."""

    def with_sort_key(value: Column) -> Column:
        span = value[span_field] if span_field else value
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), value.alias("value")
        )

    return F.sort_array(F.transform(values, with_sort_key))["value"]
