import re
from dataclasses import replace

from pyspark.sql import functions as F

from rowferry.llm.queries import build_secret_report
from rowferry.llm.secret_ledger import SecretLedger
from rowferry.llm.secret_rules import DEFAULT_RULES, PROVIDER_RULES, SecretRule
from tests.llm.support import sha256, with_edge_case_rows
from tests.support import to_multiset

# All credentials in this file are synthetic test data.
HEX = "0123456789abcdef" * 2
TEXTS = [
    f"😀 API_KEY' : '{HEX}' é Password=hunter22 AKIA{'X' * 16} AKIA{'X' * 15}",
    f"secret=token:abcdefgh {HEX[:23]} paſſword=abcdefg apikey={HEX}",
]
SECRET_SAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
    "aws_session": "ASIA" + "X" * 16,
    "azure_storage": f"AccountKey={'X' * 86}==",
    "google_api": "AIza" + "X" * 35,
    "github": "ghp_" + "X" * 36,
    "github_fine_grained": "github_pat_" + "X" * 82,
    "gitlab": "glpat-" + "X" * 20,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 24,
    "sendgrid": f"SG.{'X' * 22}.{'X' * 43}",
    "npm": "npm_" + "X" * 36,
    "jwt": f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9}",
    "bearer": "Bearer " + "X" * 20,
    "url_login": "https://me:pw@example.org",
}


def build_expected_report(doc_id, text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_chars) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return doc_id, *counts, sha256(serialized)


def count_scanned_pairs(ledger):
    return ledger.entries().select(F.explode("rule_versions")).count()


def collect_finding_kinds_by_path(findings_df):
    return {
        tuple(row.path): [finding.kind for finding in row.findings]
        for row in findings_df.collect()
    }


def test_report_matches_reference_regexes(spark, corpus, with_documents):
    rows = with_edge_case_rows([*TEXTS, *corpus.values(), f"é token={HEX} " * 10_000])
    report_df = build_secret_report(spark, with_documents(rows))
    assert to_multiset(report_df.drop("spans")) == to_multiset(
        build_expected_report(*row) for row in rows
    )


def test_each_provider_rule_detects_its_secret_type(spark, documents, work):
    findings_df = SecretLedger(spark, f"{work}/ledger").scan(
        documents(enumerate(SECRET_SAMPLES.values()))
    )
    assert collect_finding_kinds_by_path(findings_df) == {
        (n,): [rule.kind] for n, rule in enumerate(PROVIDER_RULES)
    }


def test_incremental_scan_processes_only_new_blob_rule_pairs(
    spark, frame, work, either_join
):
    pin_rule = SecretRule("pin", "pin[0-9]+")
    code_rule = SecretRule("code", "code[0-9]+")
    history = [
        ("a", 1, "pin1"),
        ("a", 2, "pin1 code22"),
        ("b", 1, "pin1"),
        ("c", 1, "clean"),
    ]

    def scan(rules, rows):
        ledger = SecretLedger(spark, f"{work}/ledger", rules)
        findings_df = ledger.scan(
            frame("file string, commit int, text string", rows), ["file", "commit"]
        )
        return collect_finding_kinds_by_path(findings_df), count_scanned_pairs(ledger)

    expected = {
        ("a", 1): ["pin"],
        ("a", 2): ["pin", "code"],
        ("b", 1): ["pin"],
        ("c", 1): [],
    }
    assert scan([pin_rule, code_rule], history) == (expected, 6)
    history_with_move = [*history, ("moved", 3, "pin1")]
    assert scan([pin_rule, code_rule], history_with_move) == (
        expected | {("moved", 3): ["pin"]},
        6,
    )
    stricter_rules = [pin_rule, replace(code_rule, min_chars=7)]
    expected |= {("a", 2): ["pin"], ("a", 3): ["code"]}
    assert scan(stricter_rules, [*history, ("a", 3, "code333")]) == (
        expected,
        6 + 3 + 2,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, documents, work, no_broadcast
):
    ledger = SecretLedger(spark, f"{work}/ledger", DEFAULT_RULES * 2)
    redactions = {
        f'😀 token = "{HEX}" é {HEX}': '😀 [REDACTED]" é [REDACTED]',
        f"AKIA{'X' * 16}{HEX[10:]}00 end": "[REDACTED][REDACTED] end",
        f"é token={HEX} " * 10_000: "é [REDACTED] " * 10_000,
    }
    rows = with_edge_case_rows(redactions)
    redacted_df = ledger.redact(documents(rows))
    assert to_multiset(redacted_df) == to_multiset(
        documents((doc_id, redactions.get(text, text)) for doc_id, text in rows)
    )
    assert redacted_df.columns == documents([]).columns
