"""Test secret spans against a Python regex reference, and incremental scans using the ledger.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest

from shelfspark.llm import queries
from shelfspark.llm.secret_scan import BASE_RULES, BlobLedger, Rule, scan_secrets
from tests.helpers import make_df
from tests.llm.corpus import documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_reference_scan(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "Token",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "ABCDEFGH", "0123456789ab", "00000000", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(300)]
    texts += [
        None,
        "",
        "token:token: abcdefg",
        f"{generate_text(1, 100_000)} passwd=made-up",
    ]
    texts += [f"é{'0f' * 12} " * 5000]
    rows = [*enumerate(texts), (None, texts[1]), (2, texts[2]), (999, texts[2])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings = queries.secret_findings(spark, str(tmp_path)).collect()
    assert Counter(findings) == Counter(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )


def test_detects_secrets_beyond_base_rules(spark, ledger):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://someone:made-up@",
    }
    docs_df = make_df(
        spark, "kind string, text string", [(k, f"é {v} é") for k, v in texts.items()]
    )
    findings = scan_secrets(docs_df, ledger, keys=["kind"]).collect()
    assert {row.kind: row.spans for row in findings} == {
        kind: [(kind, 2, 2 + len(text))] for kind, text in texts.items()
    }


def test_only_unseen_blobs_and_rules_are_scanned(spark, ledger):
    secret_text = "secret=made-up"
    clean_text = "nothing here"
    pin_text = "PIN 1234"
    history = [
        ("a.py", 1, secret_text),
        ("a.py", 2, clean_text),
        ("copy.py", 2, secret_text),
    ]

    def scan(rows: list[tuple], rules: list[Rule]) -> tuple[dict, list[int]]:
        versions_df = make_df(spark, "path string, commit int, text string", rows)
        findings = scan_secrets(
            versions_df, ledger, ["path", "commit"], rules
        ).collect()
        rule_counts = sorted(len(row.rule_versions) for row in ledger.read().collect())
        return {
            (row.path, row.commit): row.spans for row in findings if row.spans
        }, rule_counts

    expected = {("a.py", 1): [("assign", 0, 14)], ("copy.py", 2): [("assign", 0, 14)]}
    assert scan(history, BASE_RULES) == (expected, [3, 3])
    assert scan(history, BASE_RULES) == (expected, [3, 3])

    history += [("moved.py", 3, secret_text), ("a.py", 3, pin_text)]
    expected["moved.py", 3] = [("assign", 0, 14)]
    expected_with_pin = expected | {("a.py", 3): [("pin", 0, 8)]}
    assert scan(history, [*BASE_RULES, Rule("pin", r"PIN \d{4}")]) == (
        expected_with_pin,
        [1, 1, 3, 3, 4],
    )
    stricter_rules = [*BASE_RULES, Rule("pin", r"PIN \d{6}")]
    assert scan(history, stricter_rules) == (expected, [1, 1, 1, 1, 1, 3, 3, 4])


def test_duplicate_ledger_entries_do_not_change_findings(spark, ledger):
    docs_df = documents(spark, [(1, "secret=made-up")])
    expected = scan_secrets(docs_df, ledger).collect()
    ledger.append(ledger.read())
    assert scan_secrets(docs_df, ledger).collect() == expected


def test_empty_input(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).collect() == []
