"""Detect and redact credentials using regexes and a character-level CNN that scores each candidate in context."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.char_cnn import CharCnn, Snippet, sigmoid
from ringside.llm.secret_examples import generate_synthetic_sentences
from ringside.llm.tasks import apply_string_udf

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "model"
PLACEHOLDER = "[SECRET]"
MIN_RECALL = 0.98
MAX_FINDINGS = 50_000

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_VALUE = re.compile(r"""[:=] *+["']?(?!//)([^\s"'`,;:@<>]{6,})""")
_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}+(?:==?(?![A-Za-z0-9\"']))?"
)
_PLAIN_WORD = re.compile(r"(?:[A-Z]+|[^\W\d_][^\W\dA-Z_]*)[.!?]*")
# Short names match only as a whole identifier segment, so `apiKey` and `db_pass_2` match but `monkey` does not.
_CREDENTIAL = re.compile(
    r"(?=[AaCcKkPpSsTt])(?:(?i:pass(?:word|wd|phrase|code)s?|pwd|secrets?|token|credentials?"
    r"|(?:api|access|auth|pass|private|secret)key)|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:pass|pw|key|auth))"
    r"""(?:(?:[_\d-]|(?<=[a-z])[A-Z])[\w-]{0,64}+)?["']?[ \t]*+[:=]++>?[ \t]*+"""
)
_WHOLE_VALUE = re.compile(
    r"""(["'`])((?:\\.|(?!\1).)*+)\1|["'`]?((?:(?![,;]["']|</|["'`](?!\w))\S)*+)"""
)
_URL_PASSWORD = re.compile(r"://[^\s:/]*+:([^\s/]+)@")
_CONTEXT_BEFORE, _CONTEXT_AFTER = 24, 8
_WINDOW = 160
_TRAINING_STEPS = 1500
_Z_ONE_SIDED_95 = 1.645


class Span(NamedTuple):
    """The kind and location of a match. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and review label."""

    before: str
    candidate: str
    after: str
    is_secret: bool


def find_pattern_spans(text: str, values_only: bool = False) -> list[Span]:
    """Return the leftmost matches of each kind: credential assignments (12+ characters), access keys and long hex.

    With `values_only`, assignment spans exclude the credential name.
    """
    assignments = _ASSIGN.finditer(text) if "=" in text or ":" in text else ()
    return [
        *(
            Span("assign", *m.span(2 if values_only else 0))
            for m in assignments
            if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        ),
        *(Span("access", *m.span()) for m in _ACCESS_KEY.finditer(text)),
        *(Span("hex", *m.span()) for m in _HEX.finditer(text)),
    ]


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the range of every URL password and every value assigned to a credential name, regardless of content."""
    if "=" not in text and ":" not in text:
        return
    yield from (m.span(1) for m in _URL_PASSWORD.finditer(text))
    max_end = 0
    for start, next_start in pairwise(
        [*(m.end() for m in _CREDENTIAL.finditer(text)), len(text)]
    ):
        # Stop a nested value at the start of the next one, so chained assignments are scanned in linear time.
        value = _WHOLE_VALUE.match(
            text, start, next_start if start < max_end else len(text)
        )
        max_end = max(max_end, value.end())
        yield (
            value.span(2)
            if value[1]
            else (value.start(3), value.start(3) + len(value[3].rstrip(".,;:")))
        )


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the ranges of all credential values, plus other values and long tokens that are not plain words."""
    ranges = [
        *(m.span(1) for m in _VALUE.finditer(text)),
        *(m.span() for m in _TOKEN.finditer(text)),
    ]
    trimmed = (
        (start, start + len(text[start:end].rstrip("."))) for start, end in ranges
    )
    non_words = (
        bounds for bounds in trimmed if not _PLAIN_WORD.fullmatch(text, *bounds)
    )
    return sorted(
        {
            (start, end)
            for start, end in (*_find_credential_values(text), *non_words)
            if start < end
        }
    )


def _extract_snippets(text: str, start: int, end: int) -> Iterator[Snippet]:
    """Yield a candidate with its context, splitting long candidates into windows that cover their full length."""
    before = text[max(start - _CONTEXT_BEFORE, 0) : start]
    after = text[end : end + _CONTEXT_AFTER]
    for offset in range(start, end, _WINDOW):
        yield before, text[
            max(min(offset, end - _WINDOW), start) : min(offset + _WINDOW, end)
        ], after


def _is_assigned(snippets: Iterable[Snippet]) -> np.ndarray:
    return np.array(
        [
            before.rstrip("\"'` \t").endswith((":", "=", "=>"))
            for before, _, _ in snippets
        ],
        bool,
    )


@dataclass(frozen=True)
class SecretScanner:
    """A CNN with its logit calibration (slope, intercept) and thresholds for bare and assigned candidates."""

    network: CharCnn
    calibration: tuple[float, float]
    bare_threshold: float
    assigned_threshold: float

    @classmethod
    def fit(
        cls, findings: Iterable[Finding], min_recall: float = MIN_RECALL
    ) -> SecretScanner:
        """Train on 75% of the candidates and hold out the rest to calibrate scores and select thresholds.

        Each threshold is 0.5, lowered as needed to reach `min_recall` on the held-out secrets.
        """
        splits = {True: [], False: []}
        for before, candidate, after, is_secret in findings:
            windows = _extract_snippets(
                before + candidate + after, len(before), len(before) + len(candidate)
            )
            splits[zlib.crc32(candidate.encode()) % 4 == 0] += [
                (snippet, is_secret) for snippet in windows
            ]
        if any(len({label for _, label in split}) < 2 for split in splits.values()):
            raise ValueError(
                "too few findings: both training and calibration need secrets and false alarms"
            )

        (x_train, y_train), (x_val, y_val) = (
            zip(*splits[is_val], strict=True) for is_val in (False, True)
        )
        network, y_val, is_assigned = CharCnn(), np.array(y_val), _is_assigned(x_val)
        network.fit(x_train, np.array(y_train), _TRAINING_STEPS)
        logits = network.logits(x_val)
        slope, intercept = _fit_platt_scaling(logits, y_val)
        scores = sigmoid(slope * logits + intercept)
        thresholds = (
            recall_threshold(scores[y_val & mask], min_recall)
            for mask in (~is_assigned, is_assigned)
        )
        return cls(network, (slope, intercept), *thresholds)

    @classmethod
    def fit_table(
        cls, df: DataFrame, min_recall: float = MIN_RECALL, max_rows: int = MAX_FINDINGS
    ) -> SecretScanner:
        """Run `fit` on up to `max_rows` rows of a DataFrame with the `Finding` columns, skipping unlabelled rows."""
        labelled_df = (
            df.select(*Finding._fields).filter("is_secret IS NOT NULL").fillna("")
        )
        return cls.fit(
            labelled_df.orderBy(F.xxhash64(*Finding._fields)).limit(max_rows).collect(),
            min_recall,
        )

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.network.logits(snippets) + intercept)

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return all `find_pattern_spans` matches, plus model detections not already covered by another span."""
        spans = find_pattern_spans(text, values_only)
        if pairs := [
            (bounds, snippet)
            for bounds in find_candidates(text)
            for snippet in _extract_snippets(text, *bounds)
        ]:
            ranges, snippets = zip(*pairs, strict=True)
            thresholds = np.where(
                _is_assigned(snippets), self.assigned_threshold, self.bare_threshold
            )
            detected = {
                ranges[i]
                for i in np.flatnonzero(self.probabilities(snippets) >= thresholds)
            }
            spans += (Span(MODEL_KIND, *bounds) for bounds in detected)
        deduplicated, max_end = [], 0
        for span in sorted(spans, key=lambda s: (s.start, -s.end)):
            if span.kind != MODEL_KIND or span.end > max_end:
                deduplicated.append(span)
            max_end = max(max_end, span.end)
        return sorted(
            deduplicated,
            key=lambda s: (s.start, (*PATTERN_KINDS, MODEL_KIND).index(s.kind)),
        )

    def redacted(self, text: str, placeholder: str = PLACEHOLDER) -> str:
        """Replace each group of overlapping spans in `text` with one placeholder, preserving credential names."""
        parts, max_end = [], 0
        for _, start, end in self.spans(text, values_only=True):
            if start >= max_end:
                parts += text[max_end:start], placeholder
            max_end = max(max_end, end)
        return "".join([*parts, text[max_end:]])


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of `labels` on `logits`, smoothing the targets to keep the coefficients finite."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(25):
        scores = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (scores - targets))
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(secret_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `min_recall` with about 95% confidence."""
    expected_misses = len(secret_scores) * (1 - min_recall)
    allowed_misses = max(
        math.floor(
            expected_misses - _Z_ONE_SIDED_95 * math.sqrt(expected_misses * min_recall)
        ),
        0,
    )
    return float(np.sort(secret_scores)[allowed_misses:].min(initial=0.5))


def generate_synthetic_findings(num_sentences: int, seed: int = 0) -> Iterator[Finding]:
    """Yield candidates from synthetic sentences, labelled by whether they overlap the injected secret."""
    for text, secret_start, secret_end in generate_synthetic_sentences(
        num_sentences, seed
    ):
        for start, end in find_candidates(text):
            yield Finding(
                text[:start],
                text[start:end],
                text[end:],
                max(start, secret_start) < min(end, secret_end),
            )


@cache
def starter_scanner() -> SecretScanner:
    """Return a deterministic scanner trained on synthetic findings, for use until reviewed findings are available."""
    return SecretScanner.fit(generate_synthetic_findings(30_000))


def find_secrets(
    df: DataFrame,
    scanner: SecretScanner,
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace `output_col` with the spans (`kind`, `start`, `end`) of each full text, sorted by start and kind.

    Null and empty texts produce an empty array. Returns one row per input row and does not shuffle.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    return df.withColumn(
        output_col, apply_string_udf(df, text_col, scanner.spans, spans_type)
    )


def redact_secrets(
    df: DataFrame,
    scanner: SecretScanner,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every secret that `find_secrets` detects with `placeholder`. Keeps all rows and preserves nulls."""
    redacted = apply_string_udf(
        df, text_col, lambda text: scanner.redacted(text, placeholder), "string"
    )
    return df.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted))
