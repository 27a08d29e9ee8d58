"""Detect credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex runs only where one of
its keywords starts, and formats with a checksum are then validated. No shuffle is required.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.llm.arrays import slice_text_batches
from shelfpulse.llm.corpus import select_texts

_BASE62 = digits + ascii_uppercase + ascii_lowercase


class Rule(NamedTuple):
    """A detection rule whose ``pattern`` is tried wherever one of its lowercase ``keywords`` starts.

    A format without keywords sets ``run`` instead: a character set and the minimum number of
    consecutive characters that triggers a match attempt. Non-ASCII characters are replaced with
    question marks before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    run: tuple[str, int] | None = None


def has_crc32(match: re.Match) -> bool:
    """Return whether group 2 is the base62-encoded CRC-32 of group 1."""
    checksum = sum(
        _BASE62.index(digit) * 62**position
        for position, digit in enumerate(match[2][::-1])
    )
    return checksum == zlib.crc32(match[1].encode())


def passes_luhn(match: re.Match) -> bool:
    """Return whether the digits of group 1 end in a valid Luhn check digit."""
    digit_values = [int(digit) for digit in reversed(match[1]) if digit in digits]
    return (
        sum(digit_values[::2]) + sum(sum(divmod(2 * n, 10)) for n in digit_values[1::2])
    ) % 10 == 0


def passes_mod_97(match: re.Match) -> bool:
    """Return whether group 1 has valid IBAN check digits."""
    return (
        int("".join(str(int(char, 36)) for char in match[1][4:] + match[1][:4])) % 97
        == 1
    )


# Secrets detected by format alone: assigned values, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Rule("hex", (), r"[0-9a-f]+", run=("0123456789abcdef", 24)),
)

# The base rules plus formats with a checksum or BEGIN/END delimiters.
RULES = (
    *BASE_RULES,
    Rule(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        has_crc32,
    ),
    Rule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)[a-z _.:=#]{0,16}(?P<secret>\d(?:[ -]?\d){12,18})\b",
        passes_luhn,
    ),
    Rule(
        "iban",
        ("iban",),
        r"(?i:iban)[ :=]{1,4}(?P<secret>[A-Z]{2}\d\d[A-Z\d]{11,30})\b",
        passes_mod_97,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,16})PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \1PRIVATE KEY-----",
    ),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, as spans with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, and the end is exclusive. A span covers the whole
    match, or the pattern's ``secret`` group if it has one. Matches of the same kind are leftmost
    and non-overlapping, and a match that fails validation still consumes its characters. Different
    kinds may overlap. Spans are sorted by start, then by rule order. If ``mask`` is given, a
    ``text`` column is appended in which the mask replaces each span, merging overlapping ones.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null or empty
    text has no secrets.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    schema = "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            findings = [scanner.spans(text) for text in texts]
            columns = {
                "doc_id": batch["doc_id"],
                "secrets": pa.array(findings, pa.list_(span_type)),
            }
            if mask is not None:
                columns["text"] = [
                    _mask_spans(text, spans, mask)
                    for text, spans in zip(texts, findings)
                ]
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(
        scan_batches, schema if mask is None else f"{schema}, text string"
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        self.runs = []
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                keyword_rules = [
                    *self.keywords.get(keyword, []),
                    (rule_index, len(keyword)),
                ]
                self.keywords.add_word(keyword, keyword_rules)
            if rule.run:
                charset, min_length = rule.run
                translation_table = bytes(chr(code) in charset for code in range(256))
                self.runs.append((rule_index, translation_table, b"\1" * min_length))
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Encode one byte per code point, so offsets are preserved and lowercasing only affects A-Z.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text, findings = ascii_bytes.decode(), []
        for rule_index, starts in self._hits(ascii_bytes, ascii_text).items():
            pattern, last_end = self.patterns[rule_index], 0
            for start in sorted(starts):
                if start >= last_end and (match := pattern.match(ascii_text, start)):
                    last_end = match.end()
                    if self.rules[rule_index].is_valid(match):
                        secret_start, end = match.span(
                            pattern.groupindex.get("secret", 0)
                        )
                        findings.append((secret_start, rule_index, end))
        return [
            (self.rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(findings)
        ]

    def _hits(self, ascii_bytes: bytes, ascii_text: str) -> dict[int, list[int]]:
        """Return the candidate match start offsets, keyed by rule index."""
        hits = defaultdict(list)
        for end_index, keyword_rules in (
            self.keywords.iter(ascii_text.lower()) if len(self.keywords) else ()
        ):
            for rule_index, length in keyword_rules:
                hits[rule_index].append(end_index + 1 - length)
        for rule_index, translation_table, min_run in self.runs:
            char_flags = ascii_bytes.translate(translation_table) + b"\0"
            end = 0
            while (start := char_flags.find(min_run, end)) >= 0:
                hits[rule_index].append(start)
                end = char_flags.find(b"\0", start)
        return hits


def _mask_spans(text: str, spans: Iterable[tuple[str, int, int]], mask: str) -> str:
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]
