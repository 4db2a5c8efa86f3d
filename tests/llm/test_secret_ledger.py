"""Secret scans against Python's regular expressions, and what the ledger spares.

All credentials are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.llm.secret_ledger import LEDGER, RULES, Rule, scan_versions

HEX = "0123456789abcdef" * 2
TEXTS = [None, "", f"token = {HEX}", f'\U0001F600é API_KEY : "abc" secret:hunter22-long password=short1 x', "token:secret:abcdefghi secret==abcdefg",
         f"AKIA{'Z' * 12} AKIA{'Z' * 11} xAKIAAKIA{'Q' * 9}, {HEX[1:]} {HEX}{HEX}g{HEX}", f"token = {HEX}",
         "-----BEGIN RSA PRIVATE KEY----- https://user:pass@host/ ghp_" + "aZ" * 18, "PassWd='Aa+/_.=-x'\ntoken=" + "9" * 8,
         f"日本 secret = {HEX} " * 3000, "eyJ" * 20_000, "tokentoken" * 5000 + "=abcdefgh"]


def by_python(text):
    """The three base rules, matched one after the other."""
    text, spans = text or "", []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        spans += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 8 else []
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        spans += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def versions(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], "doc_id long, text string, blob string")


def spans(found):
    return {row.doc_id: [tuple(span) for span in row.spans] for row in found.collect()}


def test_matches_python(spark, tmp_path):
    found = spans(scan_versions(versions(spark, TEXTS), f"{tmp_path}/ledger"))
    assert {i: [s for s in row if s[1] in ("assign", "access", "hex")] for i, row in found.items()} == dict(enumerate(map(by_python, TEXTS)))
    assert [kind for _, kind, _ in found[7]] == ["private_key", "login", "hosting"]


def test_each_rule_version_scans_a_text_once(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    rows = lambda: spark.read.schema(LEDGER).parquet(ledger)
    scan_versions(versions(spark, TEXTS), ledger)
    assert rows().count() == len({text or "" for text in TEXTS})
    more = [*TEXTS, "token=freshfresh"]
    again = spans(scan_versions(versions(spark, more, 100), ledger))
    assert rows().count() == len({text or "" for text in more})
    assert again[102] == by_python(TEXTS[2]) and again[100 + len(TEXTS)] == [(0, "assign", 16)]

    longer = RULES | {"hex": Rule(2, r"(?<![0-9a-f])[0-9a-f]{64,}")}
    changed = spans(scan_versions(versions(spark, more), ledger, longer))
    assert changed[2] == [(0, "assign", 40)] and [s[1] for s in changed[5]] == ["access", "access", "hex"]
    assert rows().where(F.array_contains("rules", "hex 2")).select(F.size("rules")).distinct().collect() == [(1,)]
    # The former rules still find what they found.
    assert spans(scan_versions(versions(spark, more), ledger))[2] == by_python(TEXTS[2])


def test_empty_table(spark, tmp_path):
    assert scan_versions(versions(spark, []), f"{tmp_path}/ledger").collect() == []
