"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
from collections import Counter

from shardtide.llm import queries
from shardtide.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, create_documents_df

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 20),
    ("hex", "[0-9a-f]+", 24),
]


def brute_force_secret_scan(text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    digest = hashlib.sha256(
        ",".join(span for *_, span in findings).encode()
    ).hexdigest()
    return counts[0], counts[1], counts[2], digest


def test_base_spans_match_python_reference(spark, folder):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "ab",
    ]
    fragments += ["MADEUP0123", "0123456789abcdef"]
    rows = [(n, "".join(rng.choices(fragments, k=120))) for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[7],
        (None, rows[8][1]),
        (9, rows[10][1]),
        (300, "secret:token:abcdefg"),
    ]
    rows += [(301, "token=madeup1 " * 5000)]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result_df = queries.secret_scan(spark, folder)
    actual = collect_multiset(
        result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == Counter((row[0], *brute_force_secret_scan(row[1])) for row in rows)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_madeUpInAManual0042"
    private_token = "ghp_madeUpAndPrivate0042"
    rows = [
        *(
            (n, f"token = m4de-up-copied {example_token}", f"owner{n}")
            for n in range(2)
        ),
        (2, f"token = m4de-up-copied {example_token}", None),
        *((n, f"token = m4de-up-own {private_token}", "solo") for n in range(3, 8)),
        (8, "password: m4de-up-forked", "origin"),
        (9, "password: m4de-up-forked", "fork"),
        (10, "password: changeme1", "solo"),
        (11, "db://app:m4de-up-login@host", "solo"),
        (12, "nothing to see", "solo"),
    ]
    findings_by_doc = dict(
        scan_secrets(create_documents_df(spark, rows), "doc_id", "source").collect()
    )
    summary = {
        doc_id: [
            (f.kind, f.verdict, f.n_repositories, f.n_owners)
            for f in findings_by_doc[doc_id]
        ]
        for doc_id in (0, 3, 8, 10, 11, 12)
    }
    assert summary == {
        0: [("assign", "example", 3, 3)],
        3: [("assign", "live", 5, 1), ("vendor", "live", 5, 1)],
        8: [("assign", "shared", 2, 2)],
        10: [("assign", "placeholder", 1, 1)],
        11: [("url_password", "live", 1, 1)],
        12: [],
    }
    assert [rows[3][1][f.value_start : f.end] for f in findings_by_doc[3]] == [
        "m4de-up-own",
        private_token,
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, []), "doc_id", "source").isEmpty()
