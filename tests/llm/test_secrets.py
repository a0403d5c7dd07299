import random
import re

from pyspark.sql.functions import explode

from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tillbook.llm.secrets import BASE_RULES, SecretRule, read_ledger, scan_secrets

# All credentials in this file are fake test data.
ACCESS_KEY = "AKIA" + "TEST0000" * 2
HEX = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_secret_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(result):
    return [
        [tuple(finding) for finding in doc_findings]
        for doc_findings in collect_by_id(result, "findings")
    ]


def count_scanned_pairs(spark, ledger_path):
    return read_ledger(spark, ledger_path).select("blob", explode("versions")).count()


def test_matches_brute_force_without_python_udfs(spark):
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:-1], HEX, HEX[:23]]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["token: token: abcdefgh", f"{HEX} " * 20_000, texts[0]]
    result = scan_secrets(create_documents_df(spark, texts), rules=BASE_RULES)
    assert findings(result) == [brute_force_secret_spans(text) for text in texts]
    assert "Python" not in get_physical_plan(result)


def test_detects_private_keys_tokens_and_url_credentials(spark):
    texts = [
        f"-----BEGIN RSA PRIVATE KEY-----\n{'Q' * 64}\n-----END RSA PRIVATE KEY-----",
        f"eyJ{'x' * 12}.eyJ{'y' * 12}.{'z' * 20}",
        "ghp_" + "X" * 36,
        "https://someone:not-real@example.com",
        "https://example.com:8080/a@b and a password policy",
    ]
    result = scan_secrets(create_documents_df(spark, texts))
    kinds = [[kind for kind, _, _ in doc_findings] for doc_findings in findings(result)]
    assert kinds == [
        ["private_key"],
        ["web_token"],
        ["service_token"],
        ["url_login"],
        [],
    ]


def test_matches_full_span_of_url_credentials_and_jwts_of_any_length(spark):
    def make_jwt(header_length, payload_length):
        return f"eyJ{'x' * header_length}.eyJ{'y' * payload_length}.{'z' * 20}"

    cases = [
        ("url_login", "https", f"://__token__:{'p' * 200}@"),
        ("url_login", "https", f"://{'u' * 200}:{'p' * 100_000}@"),
        ("url_login", "://u:" * 200_000, "://someone:not-real@"),
        ("web_token", "", make_jwt(2000, 12)),
        ("web_token", "Bearer ", make_jwt(12, 100_000)),
        ("web_token", "Bearer%20", make_jwt(2000, 12)),
        ("web_token", "eyJ" * 300_000 + " ", make_jwt(12, 12)),
    ]
    result = scan_secrets(
        create_documents_df(
            spark, [f"{prefix}{secret} end" for _, prefix, secret in cases]
        )
    )
    assert findings(result) == [
        [(kind, len(prefix), len(prefix + secret))] for kind, prefix, secret in cases
    ]


def test_incremental_scan_only_processes_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    secret_text = f"key {ACCESS_KEY}"
    history_df = create_documents_df(
        spark,
        [secret_text, secret_text, "clean"],
        path=["a", "b", "a"],
        commit=[1, 1, 2],
    )
    initial_findings = findings(scan_secrets(history_df, ledger_path, BASE_RULES))
    assert initial_findings == [[("access", 4, 24)], [("access", 4, 24)], []]
    assert (
        findings(scan_secrets(history_df, ledger_path, BASE_RULES)) == initial_findings
    )
    assert count_scanned_pairs(spark, ledger_path) == 2 * 3

    updated_rules = (BASE_RULES[0], SecretRule("access", "key|clean"), BASE_RULES[2])
    updated_df = create_documents_df(spark, [secret_text, "clean", HEX])
    expected = [[("access", 0, 3)], [("access", 0, 5)], [("hex", 0, 32)]]
    assert findings(scan_secrets(updated_df, ledger_path, updated_rules)) == expected
    assert count_scanned_pairs(spark, ledger_path) == 2 * 3 + 2 + 3
