"""Test secret detection offsets, ownership-based classification and redaction.

All credentials in this module are fake test values.
"""

import hashlib
import random
import re

from adcadence.llm.jobs import document_secrets
from adcadence.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.corpus import make_corpus_df, read_sample_rows, write_corpus
from tests.support import get_final_plan, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "Q7MADEUP4TEST2KEY"
FAKE_HEX_SECRET = "4f9c2d7a1b8e6c3d5a0f9e7b"
FAKE_VENDOR_TOKEN = "ghp_" + "madeUp4TheTest0nly9z"

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_REFERENCE_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def reference_scan(doc_id: int, text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            _REFERENCE_RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    serialized_spans = ",".join(span[2] for span in sorted(spans))
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_findings_match_reference_scan(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "ab12",
        "😀é",
        "\n",
        " ",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        f"é {FAKE_HEX_SECRET} " * 20_000,
        "a" * 500_000,
    ]
    docs = [(-index, text) for index, text in enumerate(texts, 1)]
    docs += [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        docs[0],
        (-1, FAKE_HEX_SECRET),
    ]
    result_df = document_secrets(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sorted(
        reference_scan(*doc) for doc in docs
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_ownership_separates_examples_from_leaks(spark):
    shared_token = FAKE_VENDOR_TOKEN.replace("9z", "8y")
    docs = [
        (doc_id, f"{FAKE_ACCESS_KEY} {shared_token}", None, f"owner{doc_id}")
        for doc_id in range(3)
    ]
    docs += [
        (doc_id, f"{FAKE_HEX_SECRET} {FAKE_VENDOR_TOKEN}", None, "one")
        for doc_id in range(10, 14)
    ]
    docs += [
        (20, "password: changeme1", None, None),
        (None, "db://me:hunter22@host", None, "one"),
    ]
    scanned_df = scan_secrets(
        make_corpus_df(spark, "documents", docs), OwnershipConfig(max_repositories=2)
    )
    findings_by_id = {
        row.doc_id: [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in row.findings
        ]
        for row in scanned_df.collect()
    }
    assert findings_by_id[0] == [("access", 3, 3, "example")]
    assert findings_by_id[10] == [("hex", 4, 1, "live"), ("vendor", 4, 1, "live")]
    assert findings_by_id[20] == [("assign", 1, 0, "weak")]
    assert findings_by_id[None] == [("url", 0, 1, "live")]


def test_redacts_only_secret_values(spark):
    rows = [(1, f'é😀 token = "{FAKE_HEX_SECRET}.x" and {FAKE_VENDOR_TOKEN}')] * 2 + [
        (2, "clean"),
        (3, None),
        (None, FAKE_HEX_SECRET),
    ]
    docs_df = make_corpus_df(spark, "documents", rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        *[(1, 'é😀 token = "<SECRET>" and <SECRET>')] * 2,
        (2, "clean"),
        (3, None),
        (None, "<SECRET>"),
    ]


def test_keep_examples_leaves_example_secrets_unredacted(spark):
    docs = [
        (doc_id, FAKE_ACCESS_KEY, None, f"owner{doc_id}") for doc_id in range(3)
    ] + [(3, FAKE_HEX_SECRET, None, "a")]
    redacted_df = redact_secrets(
        make_corpus_df(spark, "documents", docs), keep_examples=True, mask="*"
    )
    assert collect_sorted_rows(redacted_df, "text") == [
        ("*",),
        (FAKE_ACCESS_KEY,),
        (FAKE_ACCESS_KEY,),
        (FAKE_ACCESS_KEY,),
    ]
