"""Test secret scanning against reference regexes. All credentials are fake test data."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from shelfpulse.llm import jobs
from shelfpulse.llm.secret_scan import BASE_RULES, scan_secrets
from tests.comparing import sorted_rows
from tests.llm.samples import make_corpus, edge_case_rows, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def collect_spans(df):
    return [(row.doc_id, tuple(map(tuple, row.secrets))) for row in df.collect()]


def test_prefilter_has_no_false_negatives(spark):
    fragments = (
        "token ToKen to\u212aen ſecret passwd password api_key APIKEY AKIA akia".split()
    )
    fragments += [*"==:\"'xİ😀  \n", "ABCDEFGH", "0123456789ab", "abc"]
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(1000)
    ] + edge_case_rows()
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert Counter(
        collect_spans(scan_secrets(make_corpus(spark, rows), BASE_RULES))
    ) == Counter(expected)


def test_detects_only_values_with_valid_checksum_and_format(spark):
    body = "MadeUpForTheTest" + "x" * 14
    base62 = digits + ascii_uppercase + ascii_lowercase
    checksum = zlib.crc32(body.encode())
    token = f"ghp_{body}" + "".join(
        base62[checksum // 62**power % 62] for power in range(5, -1, -1)
    )
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    valid = [
        f"é {token}.",
        "Card no. 4111 1111 1111 1111",
        "IBAN: GB82WEST12345698765432",
        key,
    ]
    invalid = [
        token.replace("Up", "up"),
        valid[1][:-1] + "2",
        valid[2][:-1] + "3",
        key[:-9],
    ]
    spans_by_id = dict(
        collect_spans(
            scan_secrets(make_corpus(spark, list(enumerate(valid + invalid))))
        )
    )
    assert [spans_by_id[n] for n in range(8)] == [
        (("checked_token", 2, 42),),
        (("card", 9, 28),),
        (("iban", 6, 28),),
        (("private_key", 0, len(key)),),
        *[()] * 4,
    ]


def test_overlapping_secrets_are_masked_together(spark):
    rows = [
        (1, f"😀 token = {'ab' * 16} and AKIA{'Z' * 16}!"),
        (2, None),
        (3, "token=short"),
    ]
    masked_df = scan_secrets(make_corpus(spark, rows), mask="#").select(
        "doc_id", "text"
    )
    assert sorted_rows(masked_df) == [(1, "😀 # and #!"), (2, ""), (3, "token=short")]


def test_secret_findings_job_counts_and_hashes_base_rule_spans(spark, sample_dir):
    findings = {
        row[0]: row[1:] for row in sorted_rows(jobs.secret_findings(spark, sample_dir))
    }
    for doc_id, text in read_table_rows(sample_dir):
        spans = [":".join(map(str, span)) for span in brute_force(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        *base_summary, reported_spans = findings.pop(doc_id)
        assert base_summary == [*counts, sha256(",".join(spans).encode()).hexdigest()]
        assert set(spans) <= set(reported_spans.split(","))
    assert not findings
