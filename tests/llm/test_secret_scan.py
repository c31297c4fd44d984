"""Tests for secret scanning. Every credential, account and host in this file is fake."""

import random
import re
from collections import Counter

import pytest

from storegauge.llm import queries
from storegauge.llm.secret_scan import scan_secrets
from tests.llm.corpus import bag, make_documents

# Fake values formatted as an access key ID, a random token and a checksum.
ACCESS = "AKIA" + "TEST" * 4
TOKEN = "MadeUp0/Token1+ForThe2Tests"
CHECKSUM = "0123abcd" * 4

CASES = {
    f"{ACCESS} {TOKEN}": [("access", ACCESS), ("opaque", TOKEN)],
    TOKEN: [],
    f"{ACCESS}\n\n{TOKEN}": [("access", ACCESS)],
    f"[one]\n{ACCESS}\n[two]\n{TOKEN}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{TOKEN}": [("access", ACCESS), ("opaque", TOKEN)],
    f"{ACCESS}{' ' * 201}{TOKEN}": [("access", ACCESS)],
    "password: not-real": [],
    "user=ann host=db.example.org": [],
    "Server=db.example.org;User Id=ann;Pwd=not-real!": [
        ("host", "db.example.org"),
        ("account", "ann"),
        ("password", "not-real!"),
    ],
    "🙂 postgres://ann:not-real@db.example.org:5432/shop": [
        ("url_user", "ann"),
        ("url_password", "not-real"),
        ("url_host", "db.example.org:5432"),
    ],
    "ann@example.org 192.0.2.7 API_KEY = 'not-a-real-key'": [
        ("email", "ann@example.org"),
        ("address", "192.0.2.7"),
        ("assign", "API_KEY = 'not-a-real-key"),
    ],
    f"commit {CHECKSUM} by ann@example.org at https://example.org": [("hex", CHECKSUM)],
    "user=ann password=${PASSWORD}": [],
    f"token={CHECKSUM}": [("assign", f"token={CHECKSUM}"), ("hex", CHECKSUM)],
    f"token={ACCESS}": [("assign", f"token={ACCESS}"), ("access", ACCESS)],
    "token=secret: not-a-real-key": [],
    "to\u212aen=not-a-real-key": [],
}


def reference_base_spans(text: str | None) -> list[str]:
    assignment_prefix = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = [
        ("assign", assignment_prefix + "([A-Za-z0-9+/_.=-]+)", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def generate_mixed_texts(count: int) -> list[str]:
    rng = random.Random(3)
    fragments = [
        *CASES,
        "token=",
        "AKIA",
        "abc123",
        " ",
        " ",
        "\n",
        "\n\n",
        "é" * 30,
        " x " * 9,
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def test_weak_matches_are_reported_only_near_complementary_matches(spark):
    rows = scan_secrets(make_documents(spark, enumerate(CASES))).collect()
    assert {
        row.text: [
            (span.kind, row.text[span.start : span.end]) for span in row.secret_spans
        ]
        for row in rows
    } == CASES


def test_each_secret_is_grouped_with_nearest_account_and_host(spark):
    text = "user=ann pwd=not-real\nhost=example.org\nuser=bob pwd=made-up"
    (row,) = scan_secrets(make_documents(spark, [(1, text)])).collect()
    assert [
        [text[span.start : span.end] for span in credential]
        for credential in row.credentials
    ] == [
        ["not-real", "ann", "example.org"],
        ["made-up", "bob", "example.org"],
    ]


def test_dense_credentials_and_long_repeats_scan_in_linear_time(spark):
    credential_dump = "user=ann pwd=not-real\n" * 5000
    repetitive_text = "pwd=not-real " + " ".join(
        fragment * 200_000 for fragment in ("x", "1.", "://", "pwd ", "\n ")
    )
    result = scan_secrets(
        make_documents(spark, [(1, credential_dump), (2, repetitive_text)])
    )
    sizes_df = result.selectExpr("doc_id", "size(secret_spans)", "size(credentials)")
    assert bag(sizes_df) == Counter([(1, 10_000, 5000), (2, 0, 0)])


def test_empty_table(spark):
    result = scan_secrets(make_documents(spark, []))
    assert result.columns == ["doc_id", "text", "secret_spans", "credentials"]
    assert result.isEmpty()
