"""All credentials in these tests are synthetic."""

import random
import re

from pyspark.sql import functions as F

from shelfcast.llm.secret_scans import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_prose,
)
from tests.rows import collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "=",
    ": ",
    " = ",
    '"',
    "'",
    " ",
    "\n",
    "😀",
]
FRAGMENTS += ["AKIA", "ABCDEF", "123456", "abcdef0123456789", "é", "x", "secret=", "-"]


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def count_scanned_pairs(ledger: SecretLedger) -> int:
    return ledger.entries().agg(F.sum(F.size("rules"))).first()[0]


def test_base_findings_match_reference(cluster, output):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 200_000,
        "é token=12345678 " * 20_000,
        *["AKIA" + "B" * 12] * 300,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    findings_df = SecretLedger(output, BASE_RULES).scan(documents(cluster, rows))
    assert collect_sorted(findings_df, "doc_id", "spans") == sort_rows(
        (doc_id, plain_spans(text)) for doc_id, text in rows
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, output):
    rules = [SecretRule("pin", "pin [0-9]{4}"), SecretRule("code", "code [a-z]+")]
    initial_rows = [(1, "pin 1234"), (2, "pin 1234"), (3, "pin 12 code abc")]
    ledger = SecretLedger(output, rules)
    ledger.scan(documents(spark, initial_rows))
    assert count_scanned_pairs(ledger) == 2 * 2

    updated_docs = documents(spark, [*initial_rows, (4, "pin 1234"), (1, "fixed")])
    ledger.scan(updated_docs)
    ledger.scan(updated_docs)
    assert count_scanned_pairs(ledger) == 3 * 2

    revised_ledger = SecretLedger(output, [SecretRule("pin", "pin [0-9]{2}"), rules[1]])
    assert collect_sorted(
        revised_ledger.scan(updated_docs, ["doc_id", "source"]), "doc_id", "spans"
    ) == [
        (1, []),
        (1, [(0, 6, "pin")]),
        (2, [(0, 6, "pin")]),
        (3, [(0, 6, "pin"), (7, 15, "code")]),
        (4, [(0, 6, "pin")]),
    ]
    assert count_scanned_pairs(revised_ledger) == 3 * 2 + 3


def test_ledger_deduplicates_texts_within_and_across_scans(cluster, output):
    ledger = SecretLedger(output, [SecretRule("pin", "pin [0-9]+")])
    initial_rows = [(n, f"pin {n}") for n in range(10)]
    ledger.scan(documents(cluster, initial_rows))
    new_rows = [(n, f"pin {n}") for n in range(10, 300)]
    rows = [
        *initial_rows,
        *new_rows,
        *new_rows[:20],
        *((-n, text) for n, text in new_rows[10:40]),
    ]
    findings_df = ledger.scan(documents(cluster, rows))
    assert collect_sorted(findings_df, "doc_id", "spans") == sort_rows(
        (doc_id, [(0, len(text), "pin")]) for doc_id, text in rows
    )
    assert count_scanned_pairs(ledger) == 300


def test_redacts_all_secret_types_and_preserves_clean_rows(spark, output):
    secrets = [
        f'token = "{"ab12" * 10}',
        "AKIA" + "X" * 16,
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 12,
        ".".join(["eyJ" + "x" * 9] * 3),
    ]
    clean_rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200), "token: short"])
    )
    secret_rows = [(20, " 😀 ".join(secrets))] * 2 + [
        (None, f"Bearer {'x' * 20}, db://me:pw@host")
    ]
    redacted_rows = [(20, " 😀 ".join(["[REDACTED]"] * len(secrets)))] * 2
    redacted_rows.append((None, "Bearer [REDACTED], db://[REDACTED]@host"))
    docs = documents(spark, clean_rows + secret_rows)
    assert check_passthrough_and_collect(
        SecretLedger(output).redact(docs), docs
    ) == sort_rows(clean_rows + redacted_rows)


def test_handles_empty_input(no_documents, output):
    assert SecretLedger(output).scan(no_documents).isEmpty()
