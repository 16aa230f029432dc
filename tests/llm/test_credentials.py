"""Test credential scanning against a Python ``re`` reference. All credentials here are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

from linemill.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SCOPE_BREAK_REGEX,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# Fake credentials for testing.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123abcd" * 4
OPAQUE = "MadeUp/Key" * 4

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "secret",
        "user",
        "host",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
    ),
    *(
        "abc",
        "longer-value",
        "AKIA",
        "ABCDEF",
        "https://db.example/x",
        ACCESS,
        HEX,
        OPAQUE,
    ),
    *("\n", "\n\n", "\n[other]\n", "é", "😀", " pad" * 30, " token=", " user="),
]


def expected_strong_spans(text: str) -> set[tuple]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (f"(?ai){assignment_regex}", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }


def expected_linked_spans(text: str) -> set[tuple]:
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK_REGEX, text)]
    candidates = [
        (kind, match, sum(offset < match.start() for offset in scope_breaks))
        for kind in CREDENTIAL_PATTERNS
        for match in re.finditer(kind.pattern, text, re.ASCII)
    ]
    return {
        (kind.name, *match.span())
        for kind, match, scope in candidates
        for other_kind, other_match, other_scope in candidates
        if scope == other_scope
        and (kind.role == SECRET) != (other_kind.role == SECRET)
        and max(other_match.start() - match.end(), match.start() - other_match.end())
        <= 200
    }


def scan(spark, texts: list) -> list[list]:
    spans_by_id = dict(find_credentials(documents(spark, enumerate(texts))).collect())
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_spans_match_brute_force_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(400)]
    for text, spans in zip(
        texts + EDGE_CASE_TEXTS, scan(spark, texts + EDGE_CASE_TEXTS)
    ):
        strong_spans = expected_strong_spans(text or "")
        assert {(s.kind, s.start, s.end) for s in spans if s.strong} == strong_spans
        assert {
            (s.kind, s.start, s.end) for s in spans
        } == strong_spans | expected_linked_spans(text or "")
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        "password=abc": [],
        f"checksum {OPAQUE}": [],
        "user=ann host=db.example": [],
        "user=ann password=abc": ["account", "assign"],
        f"{ACCESS}\n{OPAQUE}": ["access", "opaque"],
        "user=ann\n\npassword=abc": [],
        "user=ann\n[other]\npassword=abc": [],
        f"user=ann{' ' * 200}password=abc": ["account", "assign"],
        f"user=ann{' ' * 201}password=abc": [],
    }
    assert [[s.kind for s in spans] for spans in scan(spark, list(cases))] == list(
        cases.values()
    )


def test_redaction_preserves_rows_and_surrounding_text(spark):
    line = "é user=ann password=abc https://db.example/x\n"
    redacted = "é user=[REDACTED] password=[REDACTED] https://db.example/x\n"
    cases = [
        (1, f'😀 token = "{HEX}" end', '😀 token = "[REDACTED]" end'),
        (1, f"{ACCESS}", "[REDACTED]"),
        (2, line * 3_000, redacted * 3_000),
        *[(None, line, redacted)] * 2,
        (3, "password=abc", "password=abc"),
        *((4, text, text) for text in EDGE_CASE_TEXTS),
    ]
    df = documents(spark, [case[:2] for case in cases])
    result = redact_credentials(df)
    assert result.columns == df.columns
    assert Counter(row[:2] for row in result.collect()) == Counter(
        case[::2] for case in cases
    )


def test_empty_input(spark):
    assert find_credentials(documents(spark, [])).collect() == []
