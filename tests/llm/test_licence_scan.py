"""Licence notices against a word-by-word search."""

from __future__ import annotations

import re

from gamelake.llm.licence_scan import NAMES, WORD, scan_licences
from tests.llm.rows import ODD_TEXTS, documents

MIT_START = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"


def test_every_place_of_a_name(spark):
    texts = [
        *ODD_TEXTS,
        "MIT License. mit-license; the mit mit license license",
        "Apache\nLicense GNU general public license général public license",
        "license mit",
        "mit license " * 3_000,
        "MITé License",
    ]
    rows = scan_licences(documents(spark, texts), NAMES).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        places = {(n.label, i) for n in NAMES for i in range(len(words)) if words[i : i + len(n.words)] == n.words}
        assert row.n_words == len(words)
        assert {(n.label, n.start) for n in row.notices} == places
        assert all(n.share == 1 for n in row.notices)


def test_texts_of_licences_with_small_changes(spark):
    texts = [MIT_START, MIT_START.replace("any person", "a person"), MIT_START.replace("hereby", "not"), MIT_START[:50]]
    rows = scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[n.label for n in r.notices] for r in rows] == [["mit"], ["mit"], [], []]
    assert rows[0].notices[0].share == 1 > rows[1].notices[0].share


def test_no_documents(spark):
    assert scan_licences(documents(spark, [])).collect() == []
