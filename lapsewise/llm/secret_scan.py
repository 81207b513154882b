"""Detect and redact passwords, keys and tokens in text.

All rules are compiled into one minimal DFA, which reads each byte once. It scans in reverse, so its
state identifies the rules with a match starting at that byte. A small per-rule DFA then scans
forward from only those positions to find the end of the match. No backtracking or shuffle occurs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewise.llm.automata import SEPARATOR, Automaton
from lapsewise.llm.batches import to_list_array, flatten_binary_array
from lapsewise.llm.frames import to_struct_array, apply_text_udf, with_struct_fields

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_IS_WORD_BYTE = np.array([bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Rule:
    """A detection rule: a secret matches ``pattern``, directly after the optional prefix ``lead``.

    Matches are leftmost-longest and non-overlapping. Those with a secret shorter than
    ``min_length`` bytes are filtered out afterwards, which keeps the automaton far smaller than
    counted repetition would. With ``at_word_start``, a match cannot begin after an ASCII letter or
    digit. A span covers only the secret or, with ``with_lead``, the whole match.
    """

    kind: str
    pattern: str
    lead: str = ""
    min_length: int = 1
    at_word_start: bool = False
    with_lead: bool = False


# Values assigned to a sensitive name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Credentials recognizable by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule(
        "web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40, at_word_start=True
    ),
    Rule(
        "bearer",
        r"[\w.~+/-]+=*",
        lead="(?i:authorization: *(?:bearer|basic)) +",
        min_length=12,
    ),
    Rule("url_login", r"[\w.%+-]+:[^\s/@]+@", lead="[a-z]://"),
    Rule(
        "code_host_token",
        r"(?:gh[opsur]_|github_pat_|glpat-)[\w-]+",
        "",
        26,
        at_word_start=True,
    ),
    Rule(
        "chat_token",
        "xox[abprs]-[0-9]+-[A-Za-z0-9-]+",
        min_length=24,
        at_word_start=True,
    ),
    Rule("payment_key", "[rs]k_live_[A-Za-z0-9]+", min_length=24, at_word_start=True),
    Rule("cloud_api_key", r"AIza[\w-]+", min_length=39, at_word_start=True),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports cover the whole assignment, including the name, whereas redaction replaces only the value.
REPORT_RULES = (
    tuple(replace(rule, with_lead=True) for rule in BASE_RULES) + FORMAT_RULES
)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code point indices with an exclusive end. They exclude a rule's ``lead``
    prefix unless ``with_lead`` is set. Spans are sorted by start, then by rule order. Spans from
    different rules may overlap.

    Null or empty text has no spans, and long text is scanned in full. Duplicate rows get identical
    spans, and empty input gives empty output. Other columns are preserved, except that an existing
    ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(_get_scanner(tuple(rules)).spans, _SPANS_SCHEMA)
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret in ``text`` with a ``<kind>`` placeholder, and add ``secrets``.

    Overlapping spans are merged and use the first span's kind. Offsets in ``secrets`` refer to the
    original text. Null text becomes empty; other edge cases are handled as in ``scan_secrets``.
    """
    scanner = _get_scanner(tuple(rules))

    def redact(texts: pa.StringArray) -> pa.StructArray:
        spans = scanner.spans(texts)
        redacted = map(_redact_spans, texts.to_pylist(), spans.to_pylist())
        return to_struct_array(
            {"text": pa.array(redacted, pa.string()), "secrets": spans}
        )

    return with_struct_fields(
        docs, apply_text_udf(redact, f"text string, secrets {_SPANS_SCHEMA}")
    )


class Scanner:
    """A compiled set of rules. Its size depends only on the rules."""

    def __init__(self, rules: Sequence[Rule]):
        full_patterns = [f"(?:{rule.lead})(?:{rule.pattern})" for rule in rules]
        self.rules = rules
        self.starts = Automaton.compile(full_patterns, anywhere=True, backwards=True)
        if not rules or self.starts.accepts[0].any():
            raise ValueError("there must be a rule, and none may match an empty text")
        self._wholes = [Automaton.compile([pattern]) for pattern in full_patterns]
        self._leads = [Automaton.compile([rule.lead]) for rule in rules]
        self._secrets = [
            Automaton.compile([rule.pattern], backwards=True) for rule in rules
        ]

    def spans(self, texts: pa.StringArray) -> pa.ListArray:
        content, offsets = flatten_binary_array(texts)
        content = np.insert(content, offsets[:-1], SEPARATOR)
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        states = self.starts.states(content[::-1])
        hits = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))[::-1]
        match_starts = len(content) - 1 - hits
        rule_mask = self.starts.accepts[states[hits]]

        matches = sorted(
            (start, rule_index, end)
            for rule_index in np.flatnonzero(rule_mask.any(axis=0))
            for start, end in self._follow(
                rule_index, content, match_starts[rule_mask[:, rule_index]]
            )
        )
        starts, rule_indices, ends = np.array(matches, np.int64).reshape(-1, 3).T
        list_offsets = np.searchsorted(starts, text_starts)
        continuation_offsets = np.flatnonzero(content & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base_offsets = np.repeat(
            to_code_point_offsets(text_starts[:-1]), np.diff(list_offsets)
        )
        spans = {
            "kind": pa.array([rule.kind for rule in self.rules]).take(rule_indices),
            "start": to_code_point_offsets(starts) - base_offsets,
            "end": to_code_point_offsets(ends) - base_offsets,
        }
        return to_list_array(to_struct_array(spans), list_offsets)

    def _follow(
        self, rule_index: int, content: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte ranges of one rule's secrets, given all of its match start offsets."""
        rule = self.rules[rule_index]
        data = memoryview(content)
        if rule.at_word_start:
            starts = starts[~_IS_WORD_BYTE[content[starts - 1]]]
        index = 0
        while index < len(starts):
            start = int(starts[index])
            match = data[
                start : start
                + max(self._wholes[rule_index].match_lengths(data[start:]))
            ]
            end, length = start + len(match), len(match)
            if rule.lead:
                prefix_lengths = set(self._leads[rule_index].match_lengths(match))
                secret_lengths = self._secrets[rule_index].match_lengths(match[::-1])
                length = next(
                    n for n in secret_lengths if len(match) - n in prefix_lengths
                )
            if length >= rule.min_length:
                yield (start if rule.with_lead else end - length), end
            index = starts.searchsorted(end)


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _redact_spans(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
