"""Personal data in texts: patterns propose, checksums and context decide.

A regular expression for each kind proposes spans. Checks such as Luhn and
mod-97 confirm them, and words nearby raise the score of kinds that a pattern
alone can't tell from other text. Patterns take time in proportion to the
text, however long a run of fitting characters is. A text cut at the matches of
a pattern gives the gaps between them, and so their places, with SQL functions
alone.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.texts import keyed_texts

LEAST_SCORE = 0.5
#: Characters before and behind a span in which context words count.
BEFORE, BEHIND = 40, 20

#: A number of at most 255.
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))


def passes_mod_97(match: Column) -> Column:
    """The account number with its first four characters moved behind, letters
    read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    rest = F.aggregate(
        turned,
        F.lit(0),
        lambda r, c: F.when(c == "", r)
        .when(c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97)
        .otherwise((r * 100 + F.ascii(c) - 55) % 97),
    )
    return F.length(plain).between(15, 34) & (rest == 1)


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


class Kind(NamedTuple):
    """A kind of personal data. `score` is what a confirmed match has by
    itself; a context word nearby adds half a point."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 0.9
    context: str = ""
    needs: str = "[0-9]"  # texts without it have no match


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        context="mail|contact",
        needs="@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$"),
        context="ip|address|host|server",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn, context="card|visa|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), context="phone|call|tel"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod_97,
        context="iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        score=0.3,
        context="ssn|social security",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
        lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"),
        score=0.2,
        context="token|secret|password|passwd|api.?key|access.?key",
    ),
)


def cut(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The text between the matches of a kind, and the matches."""
    some = text.rlike(kind.needs)
    none = F.array().cast("array<string>")
    return (
        F.when(some, F.split(text, kind.pattern, -1)).otherwise(F.array(text)),
        F.when(some, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none),
    )


def around(gaps: Column, found: Column, i: Column) -> Column:
    """The BEFORE characters ahead of match i and the BEHIND after it, with a
    line end between. They may reach across other matches. Each match has a
    character at least, so as many matches as characters are enough."""
    first = F.greatest(i - (BEFORE - 1), F.lit(0))
    join = lambda parts: F.array_join(parts, "")
    ahead = F.zip_with(
        F.slice(gaps, first + 1, i - first + 1),
        F.slice(found, first + 1, i - first),
        lambda gap, match: F.right(F.concat(gap, F.coalesce(match, F.lit(""))), F.lit(BEFORE)),
    )
    after = F.zip_with(
        F.slice(gaps, i + 2, F.lit(BEHIND)),
        F.slice(found, i + 2, F.lit(BEHIND)),
        lambda gap, match: F.left(F.concat(F.coalesce(gap, F.lit("")), F.coalesce(match, F.lit(""))), F.lit(BEHIND)),
    )
    return F.concat(F.right(join(ahead), F.lit(BEFORE)), F.lit("\n"), F.left(join(after), F.lit(BEHIND)))


def scores(kind: Kind) -> Column:
    """Score of every match of a kind; 0 if its check fails."""
    gaps, found = F.col(f"gaps_{kind.name}"), F.col(f"found_{kind.name}")

    def score(match: Column, i: Column) -> Column:
        near = around(gaps, found, i).rlike(f"(?i){kind.context}")
        total = F.when(near, kind.score + 0.5).otherwise(kind.score)
        return F.when(kind.valid(match), F.least(F.lit(1.0), total)).otherwise(0.0)

    return F.transform(found, score)


def spans(kind: Kind) -> Column:
    """The confirmed matches of a kind with their places in the text."""
    gaps, found, score = (f"{x}_{kind.name}" for x in ("gaps", "found", "score"))
    sizes = F.transform(
        found,
        lambda m, i: F.struct(
            F.length(F.get(gaps, i)).cast("long").alias("gap"),
            F.length(m).cast("long").alias("size"),
            F.get(score, i).alias("score"),
        ),
    )

    def add(so_far: Column, m: Column) -> Column:
        start = so_far.place + m.gap
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + m.size).alias("end"), m.score.alias("score"))
        more = F.concat(so_far.spans, F.array(span)).cast(SPANS)
        return F.struct(
            (start + m.size).alias("place"), F.when(m.score >= LEAST_SCORE, more).otherwise(so_far.spans).alias("spans")
        )

    start = F.struct(F.lit(0).cast("long").alias("place"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(sizes, start, add, lambda so_far: so_far.spans)


def with_matches(docs: DataFrame, kind: Kind) -> DataFrame:
    """Adds the gaps, matches and scores of a kind in column text."""
    gaps, found = cut(F.col("text"), kind)
    docs = docs.withColumns({f"gaps_{kind.name}": gaps, f"found_{kind.name}": found})
    return docs.withColumn(f"score_{kind.name}", scores(kind))


def find_personal_data(
    docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of personal data in every text, one row for each row of `docs`:
    doc_id and spans, an array of (kind, start, end, score) in the order of
    `kinds` and then of the text. Places count code points, the end exclusive.

    Matches of one kind don't overlap, those of different kinds may. A match
    that fails its check is dropped and not searched again. A null or empty
    text has no spans.
    """
    found = keyed_texts(docs, id_col, text_col)
    for kind in kinds:
        found = with_matches(found, kind)
    return found.select("doc_id", F.concat(*map(spans, kinds)).alias("spans"))


def without(text: Column, spans: Column) -> Column:
    """The text with the kind's name, as in <EMAIL>, in place of each span.
    Spans that overlap are taken out together, under the name of the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def cut_out(so_far: Column, s: Column) -> Column:
        kept = F.substr(text, (so_far.place + 1).cast("int"), (s.start - so_far.place).cast("int"))
        name = F.concat(F.lit("<"), F.upper(s.kind), F.lit(">"))
        parts = F.when(s.start >= so_far.place, F.concat(so_far.parts, F.array(kept, name))).otherwise(so_far.parts)
        return F.struct(F.greatest(so_far.place, s.end).alias("place"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done.parts, ""), F.substr(text, (done.place + 1).cast("int")))
    return F.aggregate(ordered, start, cut_out, rest)


def redact(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, text_col: str = "text") -> DataFrame:
    """`docs` with personal data in its texts replaced by the kind's name.
    All other columns, and null texts, stay as they are."""
    columns = docs.columns
    found = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    for kind in kinds:
        found = with_matches(found, kind)
    found = found.select("row", "text", F.concat(*map(spans, kinds)).alias("spans"))
    clean = F.when(F.size("spans") > 0, without(F.col("text"), F.col("spans"))).otherwise(F.col("row")[text_col])
    return found.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns))
