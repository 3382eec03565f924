"""Tests for secret scanning, using Python's re module as the reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.samples import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table
from tillhouse.llm.secret_scan import (
    SecretRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)

RANDOM_KEY = "q7Zp2Lx9VtB4mKw8Rj3NcYd6Hs"
ACCESS_KEY = "AKIA" + "Z9" * 8
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", _ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, rules=SecretRules()) -> list[list[tuple]]:
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(
            scan_secrets(make_documents_df(spark, enumerate(texts)), rules)
        )
    ]


def test_patterns_match_leftmost_with_code_point_offsets(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "ToKen",
        "api_key",
        "paſſword",
        "abc",
        "0f" * 6,
        ACCESS_KEY[:-1],
        *"=: \"'7🎁\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    texts += [
        "token=token = abcdefg",
        "secret: abcdef 🎁" * 3000,
        *(text for _, text in edge_case_rows()),
    ]
    expected = list(map(plain_spans, texts))
    assert collect_spans(spark, texts, SecretRules(classes=())) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("window", [1, 8, 20])
def test_sliding_window_entropy_matches_brute_force(spark, window):
    def entropy(text: str) -> float:
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(text).values()
        )

    rng = random.Random(window)
    texts = [
        "".join(rng.choices(string.ascii_letters[: rng.randint(1, 52)], k=window + n))
        for n in range(60)
    ]
    actual = (
        make_df(spark, zip(texts), "text string")
        .select("text", max_window_entropy(col("text"), window))
        .collect()
    )
    for text, max_entropy in actual:
        windows = (text[i : i + window] for i in range(len(text) - window + 1))
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_scan_flags_random_strings_unless_allowlisted_or_already_matched(spark):
    embedded_key = "x1" * 30 + RANDOM_KEY + "y2" * 30
    hex_digits = "9f3c71e0b85d26a4c0e97b13"
    non_secrets = [
        "x1" * 30,
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown_fox/jumps-2025-lazy",
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1f9a2e84",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert collect_spans(
        spark,
        [
            f"é {RANDOM_KEY}.",
            embedded_key,
            hex_digits,
            hex_digits.upper(),
            *non_secrets,
        ],
    ) == [
        [("entropy_base64", 2, 28)],
        [("entropy_base64", 0, len(embedded_key))],
        [("hex", 0, 24)],
        [("entropy_hex", 0, 24)],
        *[[]] * len(non_secrets),
    ]
    assert all(
        collect_spans(
            spark,
            [non_secrets[1], non_secrets[2], non_secrets[4]],
            SecretRules(allow_list=()),
        )
    )


def test_scans_very_long_token_in_full(spark):
    long_token = "Word-" * 10_000 + RANDOM_KEY
    assert collect_spans(spark, [long_token, long_token[:-26]]) == [
        [("entropy_base64", 0, len(long_token))],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    text_with_secrets = (
        f"\ufeff🎁 token = '{'0f' * 12}' and\ufeff{ACCESS_KEY}\ufeff {RANDOM_KEY}"
    )
    redacted_df = redact_secrets(
        make_documents_df(
            spark, [*edge_case_rows(), (70, text_with_secrets), (71, ACCESS_KEY)]
        ),
        placeholder="#",
    )
    expected = [*edge_case_rows(), (70, "\ufeff🎁 #' and\ufeff#\ufeff #"), (71, "#")]
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        make_documents_df(spark, expected)
    )
    assert scan_secrets(redacted_df).filter("size(spans) > 0").count() == 0
    assert redact_secrets(make_documents_df(spark, [])).count() == 0


def test_redaction_does_not_truncate_text_with_invalid_utf8(spark):
    # Synthetic, deliberately invalid UTF-8: lead bytes without continuation bytes.
    corrupted = b"a\xff \xc3 \xf0 token=made-up-1 \xe2\x82 the end"
    docs_df = spark.createDataFrame([(corrupted,)], "text binary").selectExpr(
        "string(text) AS text"
    )
    expected = corrupted.decode(errors="replace").replace(
        "token=made-up-1", "[REDACTED]"
    )
    assert redact_secrets(docs_df).first().text == expected


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = plain_spans(text)
        counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    findings_df = queries.secret_findings(spark, sample_dir)
    doc_rows = collect_sorted_rows(read_table(spark, sample_dir), "doc_id", "text")
    assert collect_sorted_rows(findings_df.drop("spans")) == [
        build_expected_row(*row) for row in doc_rows
    ]
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
