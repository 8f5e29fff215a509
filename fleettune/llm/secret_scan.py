"""Detect and redact credentials in text using regex patterns and entropy thresholds."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.llm.tasks import map_texts

PLACEHOLDER = "[SECRET]"

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """Regex-based detection rule.

    The secret is the last capture group, or the whole match if there are no groups, and must have at least
    ``min_length`` characters. The pattern must be valid in both Python and RE2, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class EntropyRule:
    """Entropy-based detection rule.

    Flags any run of ``window`` characters from the character class with at least ``min_bits`` of entropy per character.
    """

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex for candidates: runs of the character class that are at least one window long."""
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)
# About 98% of random windows meet these thresholds.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 20, 2.95),
    EntropyRule("entropy_base64", "A-Za-z0-9+/_-", 24, 3.9),
)
# Known high-entropy false positives, matched against the whole token that contains a candidate.
ALLOW_LIST = (
    # Public identifiers and checksums: UUIDs and integrity hashes.
    r".*[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(?:256|384|512)-.*",
    # Documentation placeholders and sequential letters or digits.
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
    # Numbers, words, camel-case names, and paths or slugs composed of them.
    r"(?:(?>[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]+)?+[0-9]*+(?:[/_+-]|$))++",
)

_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]+")
_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class ScanRules:
    """Secret scanner configuration. The allow-list suppresses only entropy-based findings, never pattern-based ones.

    With ``whole_matches``, a pattern-based finding spans the full regex match, including e.g. the name before a value.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[EntropyRule, ...] = ENTROPY_RULES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False


def with_secrets(documents: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` span of every secret in the full ``text``.

    Spans are in code points with an exclusive end, sorted by start and then by rule order. Entropy-based findings
    already covered by other findings are dropped. Rows are scanned independently, without a shuffle, so duplicate rows
    are preserved and ids may be null. Null or empty text has no spans. An existing ``secrets`` column is overwritten;
    all other columns are preserved.
    """
    spans = map_texts(
        documents.sparkSession,
        F.col("text"),
        partial(_find_secret_spans, rules=rules),
        _SPANS_DDL,
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame, rules: ScanRules = ScanRules(), placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping secrets first.

    All rows and other columns are preserved. Text without secrets, including null or empty text, is unchanged.
    """
    redact = partial(_redact_texts, rules=rules, placeholder=placeholder)
    redacted = map_texts(documents.sparkSession, F.col("text"), redact, "string")
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def find_secrets(text: str, rules: ScanRules = ScanRules()) -> list[Span]:
    """Return the secret spans in a single text, sorted by start offset."""
    spans = []
    for rule in rules.shapes:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= rule.min_length:
                spans.append(
                    (rule.kind, *match.span())
                    if rules.whole_matches
                    else (rule.kind, start, end)
                )
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in _find_high_entropy_spans(text, rules):
        if covered.find(0, start, end) >= 0:
            covered[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end))
    return sorted(spans, key=lambda span: span[1])


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over the candidate.

    For character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step changes only two
    counts, so the sum is updated in constant time.
    """
    count_terms = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts, total = Counter(), 0.0
    for position, char_in in enumerate(candidate):
        counts[char_in] += 1
        total += count_terms[counts[char_in]] - count_terms[counts[char_in] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window
            char_out = candidate[position - window + 1]
            total -= count_terms[counts[char_out]] - count_terms[counts[char_out] - 1]
            counts[char_out] -= 1


def _find_high_entropy_spans(text: str, rules: ScanRules) -> Iterator[Span]:
    min_window = min((rule.window for rule in rules.classes), default=math.inf)
    for token in _TOKEN_PATTERN.finditer(text):
        if len(token[0]) < min_window or any(
            re.fullmatch(pattern, token[0]) for pattern in rules.allow_list
        ):
            continue
        for rule in rules.classes:
            for candidate in re.compile(rule.pattern).finditer(text, *token.span()):
                entropies = enumerate(
                    window_entropies(candidate[0], rule.window), candidate.start()
                )
                windows = (
                    (offset, offset + rule.window)
                    for offset, entropy in entropies
                    if entropy >= rule.min_bits
                )
                yield from (
                    (rule.kind, start, end)
                    for start, end in _merge_overlapping_spans(windows)
                )


def _merge_overlapping_spans(spans: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _prefilter_texts(texts: pa.Array, rules: ScanRules) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` for texts that match any rule's regex. Only these are converted to Python strings."""
    combined_pattern = "|".join(
        f"(?:{rule.pattern})" for rule in (*rules.shapes, *rules.classes)
    )
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, combined_pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _find_secret_spans(texts: pa.Array, rules: ScanRules) -> pa.Array:
    spans_by_row = {
        row: find_secrets(text, rules) for row, text in _prefilter_texts(texts, rules)
    }
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
    )


def _redact_texts(texts: pa.Array, rules: ScanRules, placeholder: str) -> pa.Array:
    """Return the redacted texts, with null for texts without secrets to avoid sending them back to the JVM."""
    redacted = [None] * len(texts)
    for row, text in _prefilter_texts(texts, rules):
        if spans := _merge_overlapping_spans(
            (start, end) for _, start, end in find_secrets(text, rules)
        ):
            starts, ends = zip(*spans)
            redacted[row] = placeholder.join(
                text[end:start] for end, start in zip((0, *ends), (*starts, None))
            )
    return pa.array(redacted, pa.string())
