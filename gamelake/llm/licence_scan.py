"""Licence notices in texts, found through a positional index of rare words.

Every notice begins with a key phrase. How rare the words of the key phrases
are is counted over the whole corpus. A text's places of the two rarest words
of each phrase are turned into possible starts of the notice, and only starts
on which both agree are compared word by word. All steps are SQL functions on
the text's array of words, so no rows are shuffled but the word counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.texts import keyed_texts

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Digits, a-z and whatever is not ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Share of a notice's words that must stand in their place.
LEAST_SHARE = 0.8


class Notice(NamedTuple):
    """A licence's name or the start of its text. `key` must stand in full;
    of key and rest together, LEAST_SHARE must stand in place."""

    label: str
    key: str
    rest: str = ""

    @property
    def words(self) -> list[str]:
        return f"{self.key} {self.rest}".split()


#: Names of licences; each place counts.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))

#: Further names, and texts by which licences are known without their names.
TEXTS = (
    Notice("mit", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    Notice("bsd", "bsd license"),
    Notice("isc", "permission to use copy modify and or distribute", "this software for any purpose"),
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("unlicense", "free and unencumbered software", "released into the public domain"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
)


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lowered."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def rarity(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency over all rows of `words` for each word of
    the notices' key phrases. Only these counts come to the driver."""
    known = sorted({w for n in notices for w in n.key.split()})
    found = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(known)))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    total = max(counts.values(), default=0) + 1
    return {w: math.log(total / (1 + counts.get(w, 0))) for w in known}


def places(notice: Notice, idf: dict[str, float]) -> Column:
    """Where a notice stands in `words`, given `hits`, the places of the index
    words: an array of (label, key, start, share)."""
    key, whole = notice.key.split(), notice.words
    rare = sorted(range(len(key)), key=lambda i: (-idf[key[i]], i))[:2]

    def starts(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h.word == key[i]), lambda h: h.place - i)

    def match(start: Column) -> Column:
        stands = F.zip_with(F.slice("words", start + 1, len(whole)), F.array(*map(F.lit, whole)), lambda a, b: a == b)
        share = F.size(F.filter(stands, lambda same: same)) / len(whole)
        full = F.slice("words", start + 1, len(key)) == F.array(*map(F.lit, key))
        return F.struct(
            F.lit(notice.label).alias("label"),
            F.lit(notice.key).alias("key"),
            start.cast("long").alias("start"),
            F.when(full, share).otherwise(0.0).alias("share"),
        )

    agreed = F.filter(F.array_intersect(*map(starts, rare)), lambda start: start >= 0)
    return F.filter(F.transform(agreed, match), lambda m: m.share >= LEAST_SHARE)


def scan_licences(
    docs: DataFrame, notices: tuple[Notice, ...] = NAMES + TEXTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence notices of every text, one row for each row of `docs`: doc_id,
    n_words and notices, an array of (label, key, start, share) with the place
    of the first word, from 0, and the share of the notice's words in place.

    A null or empty text has no words. Each notice needs at least two words.
    """
    words = keyed_texts(docs, id_col, text_col).select("doc_id", words_of(F.col("text")).alias("words"))
    idf = rarity(words, notices)
    rare = {w for n in notices for w in sorted(n.key.split(), key=lambda w: -idf[w])[:2]}
    hit = F.transform("words", lambda w, i: F.when(w.isin(sorted(rare)), F.struct(w.alias("word"), i.alias("place"))))
    hits = words.withColumn("hits", F.filter(hit, lambda h: h.isNotNull()))
    found = F.when(F.size("hits") > 0, F.concat(*(places(n, idf) for n in notices)))
    empty = F.array().cast("array<struct<label:string,key:string,start:bigint,share:double>>")
    return hits.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(found, empty).alias("notices"))
