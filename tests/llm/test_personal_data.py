"""All addresses, numbers and credentials here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from mendspark.llm import personal_data
from mendspark.llm.personal_data import KINDS
from tests.llm.conftest import SCHEMA, rows_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def found_in(text):
    return [(k, m.start(), m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text or "") if passes(kind, m[0])]


def test_rule_matches_equal_a_plain_search(spark):
    draw = random.Random(3)
    pieces = ["a@b.co", "x.y%z@mail-1.example.org", "@", ".", "1.2.3.4", "300.1.1.1", "0010.2.3.4.5.6.7.8", "+49 (30) 123-4567", "+1",
              "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", " ", "-", "é漢", "_", "7", "word", "a@b.c_d@e.f", "\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 25))) for _ in range(400)]
    texts.append("ann@example.org " * 700)  # more matches than one block of running totals holds
    got = personal_data.with_spans(spark.createDataFrame(rows_of(texts), SCHEMA)).select("doc_id", F.concat(*(
        F.transform(f"base_{kind}", lambda s: F.struct(F.lit(KINDS.index(kind)), s.start, s.end)) for kind in PATTERNS)).alias("s"))
    assert {r.doc_id: [tuple(s) for s in r.s] for r in got.collect()} == {k: found_in(t) for k, t in enumerate(texts, 1)}


def test_learned_spans_add_what_rules_miss(spark):
    texts = [f"Call +1 (212) 555-{1000 + k} or write to user{k}@example.org now" for k in range(60)]
    texts += [f"password={k:02d}ab34cd56ef78ab90" for k in range(40)]
    texts += ["an extraordinarylongwordwithoutdigits stands here"] * 40
    texts += ["Call +1 (212) 555-0199 4111 1111 1111 1112 4 today", "nothing personal in this line"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert not rows[141].base and texts[140][5:22] in {texts[140][s.start:s.end] for s in rows[141].spans}
    assert any(KINDS[s.kind] == "key" for s in rows[70].spans)
    assert not rows[110].spans and not rows[142].spans
    assert all(set(r.base) <= set(r.spans) for r in rows.values())


def test_any_value_of_a_credential_is_found(spark):
    cases = [('password = "Summer2024!" # old', "Summer2024!"), ("passwd: hunter", "hunter"), ("{'api_key': 'it is \\'me\\''}", "it is \\'me\\'"),
             ("SECRET=sk-ab.c/d+e== next", "sk-ab.c/d+e=="), ("token=0123456789abcdef0123", "0123456789abcdef0123"), ("the password is safe", None)]
    rows = personal_data.find_personal_data(spark.createDataFrame(rows_of([text for text, _ in cases]), SCHEMA)).collect()
    for row in rows:
        text, value = cases[row.doc_id - 1]
        assert [(KINDS[s.kind], text[s.start:s.end]) for s in row.spans] == ([("key", value)] if value else [])


def test_what_only_looks_like_a_secret_stays(spark):
    """Made-up settings, program lines and sentences, with what has to go from each."""
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    cases = [(f"commit {digest} fixes the build", None), ("if (token == NULL) return;", None), ("The secret: practice every day.", None),
             ("password:            tr0ub4dor", "tr0ub4dor"), ("api_key\t\t=\tqwertz", "qwertz"), (f"token = {digest}", digest)] * 30
    found = personal_data.find_personal_data(spark.createDataFrame(rows_of([text for text, _ in cases]), SCHEMA)).collect()
    got = [(cases[r.doc_id - 1], [cases[r.doc_id - 1][0][s.start:s.end] for s in r.spans]) for r in found]
    assert all(spans == ([value] if value else []) for (_, value), spans in got)


def test_redaction_replaces_spans(spark):
    df = spark.createDataFrame([("Mail ann@example.org or call!", [(0, 5, 20), (3, 10, 20), (1, 24, 28)])],
                               "text string, spans array<struct<kind:int,start:int,end:int>>")
    assert df.select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0] == "Mail <email> or <ip>!"


def test_odd_rows(odd_documents, no_documents):
    rows = personal_data.find_personal_data(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r.spans for r in rows)
    assert personal_data.find_personal_data(no_documents).count() == 0
