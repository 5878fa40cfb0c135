"""All credentials in these tests are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_random_text,
    stored,
    table,
)
from txlens.llm import queries
from txlens.llm.secret_scan import REDACTED, train_secret_scanner
from txlens.llm.starter_findings import generate_synthetic_findings

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return train_secret_scanner(generate_synthetic_findings(spark))


def test_query_redacts_sample_tokens_without_false_positives(spark, medium_dir):
    expected = {}
    for doc_id, text in stored(medium_dir, "documents", "doc_id", "text"):
        redacted_text, n_secrets = re.subn(
            r'(?i)(?<=token = ")[0-9a-f]{40}', REDACTED, text
        )
        expected[doc_id] = (
            n_secrets,
            hashlib.sha256(redacted_text.encode()).hexdigest(),
        )
    result_df = queries.secret_scan(spark, medium_dir)
    assert {
        row.doc_id: (row.n_secrets, row.redacted_sha256) for row in result_df.collect()
    } == expected
    assert any(n_secrets for n_secrets, _ in expected.values())
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_distinguishes_held_out_secrets_from_false_positives(spark, scanner):
    cases = {}
    for n in range(40):
        hex_string = generate_random_string(n, 40, "0123456789abcdef")
        cases |= {
            f"export SERVICE_TOKEN={hex_string}": True,
            f"use ghp_{generate_random_string(n, 36)} here": True,
            f"mysql://me:{generate_random_string(n, 14)}@db": True,
            f"fixed in commit {hex_string}": False,
            f"sha1: {hex_string}": False,
            f"{n} api_key = 'your_api_key_goes_here'": False,
            f"{n} new DefaultSessionManagerConfig()": False,
        }
    rows = scanner.scan(
        create_documents_df(spark, [(0, text, None, "web") for text in cases])
    ).collect()
    assert all(len(row.findings) == 1 for row in rows)
    assert sum(row.findings[0].secret == cases[row.text] for row in rows) >= 0.97 * len(
        cases
    )


def test_random_forest_learns_from_training_labels(spark):
    rows = [
        (
            generate_random_string(n, 30),
            None,
            None,
            "tests/a.py" if n % 2 else "src/a.py",
            not n % 2,
        )
        for n in range(200)
    ]
    labelled_df = table(
        spark,
        FINDINGS_SCHEMA,
        [*rows, rows[0], (None, "", "", "", True), ("x", "", "", "", None)],
    )
    docs = create_documents_df(
        spark,
        [
            (0, generate_random_string(999, 30), None, path)
            for path in ("src/b.py", "tests/b.py")
        ],
    )
    assert [
        row.findings[0].secret
        for row in train_secret_scanner(labelled_df).scan(docs).collect()
    ] == [True, False]
    with pytest.raises(ValueError, match="both secrets and false positives"):
        train_secret_scanner(labelled_df.where("is_secret"))


def test_handles_edge_cases(spark, scanner):
    secret = generate_random_string(1, 32)
    line = f'😀 é password: "{secret}" and commit {generate_random_string(2, 40, "0123456789abcdef")}\n'
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{generate_random_string(3, 64)}\n{generate_random_string(4, 64)}\n-----END RSA PRIVATE KEY-----"
    texts = [
        None,
        "",
        line,
        line,
        f"{generate_random_text(1, 30_000)} {line * 1000}",
        f"{private_key}\nThanks",
    ]
    docs = create_documents_df(spark, [(None, text, None, None) for text in texts])
    docs = docs.withColumns(
        {"x": lit(1), "redacted": lit(2), "path": lit(3), "row": lit(4)}
    )
    for row in scanner.scan(docs).collect()[:-1]:
        detected_secrets = [
            row.text[finding.start : finding.start + finding.length]
            for finding in row.findings
            if finding.secret
        ]
        assert detected_secrets == [secret] * (row.text or "").count(secret)
    redacted_df = scanner.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        text and text.replace(secret, REDACTED).replace(private_key, REDACTED)
        for text in texts
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert scanner.redact(docs.limit(0)).collect() == []
