"""Regex rules that detect secrets directly, and patterns that find candidates for the model to classify."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

MODEL_KIND = "model"
CONTEXT_CHARS = 24


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Maps each secret kind to (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = (*RULES, MODEL_KIND)

# Candidate families: "value" matches assigned values and URL passwords; "token" matches long runs of key characters.
CANDIDATE_PATTERNS = {
    "value": re.compile(
        r"""[:=] {0,3}["']?(?!//)([!#-&*+./0-9?A-Z^_a-z~-][!#-&*+./0-9=?@A-Z^_a-z~-]{5,})"""
    ),
    "token": re.compile(r"([A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]{8,})*={0,2})"),
}


def rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, skipping secrets below the minimum length.

    Spans cover only the secret, unless ``whole_matches`` is set to include the variable name as well.
    """
    spans = []
    for kind, (pattern, min_length) in RULES.items():
        matches = (
            match
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )
        spans += [
            Span(kind, *match.span(0 if whole_matches else pattern.groups))
            for match in matches
        ]
    return sorted(spans, key=reading_order)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that could be a secret, with ``kind`` set to its candidate family."""
    for family, pattern in CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(family, *match.span(1))


def get_span_context(text: str, span: Span) -> tuple[str, str, str]:
    """Return the preceding context, the span's text and the following context."""
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    return (
        before,
        text[span.start : span.end],
        text[span.end : span.end + CONTEXT_CHARS],
    )


def reading_order(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])
