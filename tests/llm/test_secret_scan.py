"""The secret scanner against plain regular expressions. All credentials here are made up for the tests."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from plantaudit.llm.queries import secrets
from plantaudit.llm.secret_scan import BASE_RULES, SERVICE_RULES, Rule, Scanner, find_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
PLAIN = [("assign", ASSIGN, lambda m: len(m[2]) >= 8),
         ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
         ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
PIECES = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "==", "abcdefgh", "AKIA",
          "AKIA", "A1B2C3D4E5", "0123456789", "abcdef0123456789", "deadbeef", "é", "漢", "\n", "x", "-", "token=", "ſecret", "K"]


def expected(text):
    found = [(m.start(), k, m.end()) for k, (_, rule, right) in enumerate(PLAIN) for m in rule.finditer(text) if right(m)]
    return [(PLAIN[k][0], start, end) for start, k, end in sorted(found)]


def test_base_rules_equal_regular_expressions():
    rng = random.Random(1)
    scanner = Scanner(BASE_RULES + SERVICE_RULES)
    names = {r.kind for r in BASE_RULES}
    for _ in range(5000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(25)))
        found = [(s["kind"], s["start"], s["end"]) for s in scanner.describe(text.encode()) if s["kind"] in names]
        assert found == expected(text), text


def test_service_tokens():
    texts = {"private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab3/" * 20, "code_host": "ghp_" + "a1B2" * 9,
             "chat_bot": "xoxb-1234567890-abc", "map_service": "AIza" + "x" * 35, "web_token": "eyJhb.eyJzd." + "q" * 16}
    scanner = Scanner(SERVICE_RULES)
    for kind, text in texts.items():
        assert scanner.describe(f"é {text} ".encode()) == [{"kind": kind, "start": 2, "end": 2 + len(text)}]
        assert scanner.describe(text[:-20].encode()) == []


def test_patterns_with_groups_and_repeats():
    scanner = Scanner([Rule("x", "(ab|a)(c*|d)e{2}[0-3]?", "[xy]", 2)])
    for text in ["abccee2xy", "aeexyx", "adeexx", "abdee0xx"]:
        assert [(s["start"], s["end"]) for s in scanner.describe(text.encode())] == [(0, len(text))]
    assert scanner.describe(b"abcdee2xy") == scanner.describe(b"aeex") == scanner.describe(b"") == scanner.describe(None) == []


def test_find_secrets_in_a_table(spark):
    rows = [(1, "password = hunter2hunter2"), (2, None), (3, ""), (4, "漢字 " * 50_000 + "token=abcdefgh"), (1, "password = hunter2hunter2")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", find_secrets(F.col("text")).alias("found"))
    spans = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.found]) for r in found.collect())
    assert spans == [(1, [("assign", 0, 25)])] * 2 + [(2, []), (3, []), (4, [("assign", 150_000, 150_014)])]


def test_digest_of_base_spans(spark, tmp_path):
    texts = ["token: abcdefgh, AKIA" + "Z9" * 6 + " " + "0a" * 16, "secret=" + "f" * 40 + " ghp_" + "x" * 36, "nothing", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in secrets(spark, str(tmp_path)).collect():
        base = expected(texts[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for k, *_ in base) for kind, *_ in PLAIN]
        written = ",".join(f"{k}:{start}:{end}" for k, start, end in base)
        assert row.base_sha256 == sha256(written.encode()).hexdigest()
        assert row.spans == written + (",code_host:48:88" if row.doc_id == 1 else "")
