"""Test secret detection by pattern and by assignment target. All credentials here are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

from connrate.llm.jobs import secret_findings
from connrate.llm.secret_scan import with_secrets
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import get_test_data_dir, collect_tuples

KEY_BLOCK = "-----BEGIN MADE UP KEY-----\n  bWFkZSB1cA9+\n  Zm9yIGEgdGVzdA==\n  -----END KEY-----"

# Pairs of input text and the literals the scanner must report.
CASES = [
    ('seed = "qT7!vLp2xw"\nalias = seed\nconnect(db_password=alias)', ["qT7!vLp2xw"]),
    ("const a = 'Zx81'; let b = a + `Qm55pp`; this.apiKey = b;", ["Zx81", "Qm55pp"]),
    ('PART=k9Hn2wq7\nexport AUTH_TOKEN="v1-${PART}"', ["k9Hn2wq7", "v1-"]),
    ('{"user": "jo8Kqa7s", "client_secret": "a\\"B9 "  }', []),
    ('{"user": "jo8Kqa7s", "client_secret": "a\\"B9xk2"}', ['a\\"B9xk2']),
    ("é😀 db:\n  passphrase: T0p$ecretZ\n  host: db7.local", ["T0p$ecretZ"]),
    ('signing_key: str = "m4Kd93js"\npwd := "r7Tq11zz"', ["m4Kd93js", "r7Tq11zz"]),
    (
        '<Password>u8Ne44kk</Password>\n#define API_KEY "c3Pq00aa"',
        ["u8Ne44kk", "c3Pq00aa"],
    ),
    (
        "env:\n- name: DB_PASSWORD\n  value: h4Tt62vv\n- name: HOST\n  value: db7Local",
        ["h4Tt62vv"],
    ),
    ('<add key="ApiKey" value="e1Yy05nn"/>', ["e1Yy05nn"]),
    ('[{"name": "AUTH_TOKEN", "value": "g8Uu13ss"}]', ["g8Uu13ss"]),
    ("ENV DB_PASSWORD p3Ww90dd\nENV API_KEY=b6Oo27ff", ["p3Ww90dd", "b6Oo27ff"]),
    ('k = "t9Ii48gg"; source.setPassword(k); source.setUser("jo8Kqa7s")', ["t9Ii48gg"]),
    ("define('DB_PASSWORD', 'y2Aa71hh');", ["y2Aa71hh"]),
    ('found = os.getenv("API_KEY", "d5Ss36jj")', ["d5Ss36jj"]),
    (
        'login("jo", password="f7Dd84ll"); set_up(token="z0Ff59qq")',
        ["f7Dd84ll", "z0Ff59qq"],
    ),
    (f'private_key = """{KEY_BLOCK}"""\npublic_key = """{KEY_BLOCK}"""', [KEY_BLOCK]),
    (
        f"private_key: |\n  {KEY_BLOCK}\nrun: |\n  TOKEN=v4Gg22rr",
        [KEY_BLOCK, "v4Gg22rr"],
    ),
    ('x = "j5Rr81mm"\nx = read()\npassword = x', []),
    ('x = "j5Rr81mm"\npassword = x\ntoken = x', ["j5Rr81mm"]),
    ('password = "changeme123"\nsecret = os.environ["S3"]\ntoken = user_input', []),
    (
        'token_url = "https://a.test/9"\ntokenizer = "Word49k"\nif password == "k2Lm99xx":',
        [],
    ),
    ("The secret: nobody knows it's there, and that's that.", []),
    ('s = "a"\n' + "s = s + s\n" * 200 + 'password = "w2Ee73bb"', ["w2Ee73bb"]),
    (make_text(1, 100_000) + ' secret = "n6Vv20cc"', ["n6Vv20cc"]),
    ("a=" * 50_000 + "(", []),
    ("", []),
    (None, []),
]


def find_known_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_reports_literals_assigned_to_sensitive_names(spark):
    edge_cases = [
        "TOKEN=1234567 token:token=12345678",
        "AKIA" + "Z" * 11 + " AKIA" + "7" * 32,
        "f" * 31,
    ]
    cases = [*CASES, CASES[0], *((text, None) for text in edge_cases)]
    scanned_df = with_secrets(documents(spark, [(None, text) for text, _ in cases]))
    for (text, expected), row in zip(
        cases, scanned_df.select("secrets").collect(), strict=True
    ):
        literals = [
            text[span.start : span.end]
            for span in row.secrets
            if span.kind == "literal"
        ]
        assert expected is None or literals == expected, text[:80]
        pattern_spans = [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind != "literal"
        ]
        assert pattern_spans == find_known_secret_spans(text or "")
    assert_extra_columns_preserved(scanned_df, "secrets")


def test_empty_input_returns_no_findings(spark):
    assert with_secrets(documents(spark, [])).collect() == []


def test_job_matches_regex_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    rows = secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any("literal" in row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_known_secret_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
