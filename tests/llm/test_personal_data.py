"""Spans of personal data against plain regular expressions. All addresses,
numbers and keys here are made up for the tests."""

from __future__ import annotations

import re

from gamelake.llm.personal_data import find_personal_data, redact
from tests.llm.rows import ODD_TEXTS, documents

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def spans(spark, texts):
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in r.spans] for r in rows]


def test_emails_as_by_the_plain_pattern(spark):
    texts = [
        "é a@b.c_d@e.f, x@@y.com a@b@c.d",
        "a@b.c-@d.e.f 😀 .@x.y",
        "%+a.b@c..d e@f.g.",
        "a@b" + ".c" * 5_000,
        "a" * 30_000 + " b@c.d",
        "@a.b@c.d@",
    ]
    plain = [[("email", *m.span()) for m in re.finditer(EMAIL, t)] for t in texts]
    assert [[s for s in found if s[0] == "email"] for found in spans(spark, texts)] == plain


def test_checksums_and_ranges_confirm(spark):
    found = spans(
        spark,
        [
            "4111 1111 1111 1111 and 4111 1111 1111 1112",
            "255.1.1.1 256.1.1.1 1.2.3.4.5.6.7.8 000255.0.0.1",
            "+1 (741) 555-3069 or +12",
            "GB82 WEST 1234 5698 7654 32 but not GB82 WEST 1234 5698 7654 33",
        ],
    )
    assert found[0] == [("card", 0, 19)]
    assert found[1] == [("ip", 0, 9), ("ip", 20, 27), ("ip", 28, 35), ("ip", 36, 48)]
    assert found[2] == [("phone", 0, 17)]
    assert found[3] == [("iban", 0, 27)]


def test_context_decides_where_the_pattern_is_weak(spark):
    found = spans(spark, ["ssn 123-45-6789", "part 123-45-6789", 'token = "0a1b2c3d4e5f6a7b8c9d"', "0a1b2c3d4e5f6a7b8c9d"])
    assert found == [[("ssn", 4, 15)], [], [("secret", 9, 29)], []]


def test_context_reaches_across_other_matches(spark):
    # Keys and numbers made up for the test.
    key, other = "0a1b2c3d4e5f6a7b8c9d", "9d8c7b6a5f4e3d2c1b0a"
    named, far = f"AWS_SECRET_ACCESS_KEY={key}", "123-45-6789 " * 8
    found = spans(spark, [named, f"token {key} {other}", "ssn 123-45-6789, 123-45-6780", far + "is ssn", f"{key} {'-' * 20}token"])
    assert found[0] == [("secret", 22, 42)]
    assert found[1] == [("secret", 6, 26), ("secret", 27, 47)]
    assert found[2] == [("ssn", 4, 15), ("ssn", 17, 28)]
    assert found[3] == [("ssn", 72, 83), ("ssn", 84, 95)]
    assert found[4] == []


def test_odd_texts_have_no_spans(spark):
    assert spans(spark, ODD_TEXTS) == [[] for _ in ODD_TEXTS]
    assert spans(spark, []) == []


def test_redaction_keeps_the_rest(spark):
    docs = documents(spark, ["é to a.b@c.de, 10.0.0.1!", None, "", "nothing", "call +1 (741) 555-3069"])
    rows = redact(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["é to <EMAIL>, <IP>!", None, "", "nothing", "call <PHONE>"]
    assert redact(docs).columns == docs.columns and rows[0].labels == "kept"
