"""Personal data in texts: regular expressions propose spans, checksums confirm them and
nearby words adjust their score.

A :class:`Kind` has a pattern, an optional check of the matched string, a score and
context words.  A match counts when its score, raised by a context word within
``reach`` characters before it, is at least 0.5.  All patterns run in linear time: where a
plain pattern would start again at every character of a long run, a look-behind allows a
start only where the run begins or the last match ended (``\\G``), which finds the same
matches.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: str | None = None
    context_score: float = 0.5
    reach: int = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return F.rlike(match, F.lit(rf"^{part}(?:\.{part}){{3}}$"))


def luhn(match: Column) -> Column:
    """Whether the digits of a string pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod-97 check: with its first four
    characters moved to the end and letters read as 10 to 35, the remainder is 1."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    step = lambda rest, c: F.when(F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise(
        (rest * 10 + F.ascii(c) - 48) % 97
    )
    return F.aggregate(moved, F.lit(0), step) == 1


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets)
#: Whole runs of digits with single blanks or dashes between them, of 12 to 19 digits.
CARD = Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", luhn)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _between(9, 15))
IBAN = Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+\b", mod_97)
SECRET = Kind(
    "secret",
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+(?![A-Za-z0-9])",
    score=0.2,
    context=r"(?i)(?:password|passwd|secret|token|api.?key)[\x20\"':=]{1,6}$",
)
ACCESS_KEY = Kind("access_key", r"\bAKIA[A-Z0-9]{16}\b")
NATIONAL_ID = Kind(
    "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3, context=r"(?i)\b(?:ssn|social security)\b"
)
LOCAL_PHONE = Kind(
    "local_phone",
    r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    score=0.3,
    context=r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
)
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
ALL_KINDS = (*BASE_KINDS, IBAN, SECRET, ACCESS_KEY, NATIONAL_ID, LOCAL_PHONE)


def _running(lengths: Column, block: int = 128) -> Column:
    """The sum of all earlier elements, for each element.  Sums are built within blocks
    and then over blocks, so long arrays don't copy themselves at every step."""
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    grow = lambda a: F.aggregate(
        a, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x))
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int")), lambda b: F.slice(lengths, b * block + 1, block)
    )
    return F.flatten(
        F.zip_with(
            blocks,
            F.slice(grow(F.transform(blocks, total)), 1, F.size(blocks)),
            lambda part, before: F.transform(F.slice(grow(part), 1, F.size(part)), lambda x: x + before),
        )
    )


def _spans(kind: Kind, rank: int, text: str, found: str, gaps: str) -> Column:
    """The confirmed matches as (start, rank, kind, end), in code points."""
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
    spans = F.zip_with(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), _running(lengths).alias("before")),
        F.col(found),
        lambda at, match: F.struct(
            (at["before"] + F.length(at["gap"])).alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            (at["before"] + F.length(at["gap"]) + F.length(match)).alias("end"),
            match.alias("match"),
        ),
    )
    if kind.check:
        spans = F.filter(spans, lambda s: kind.check(s["match"]))
    if kind.context:
        before = lambda s: F.substring(
            F.col(text), F.greatest(s["start"] - kind.reach, F.lit(0)) + 1, F.least(s["start"], F.lit(kind.reach))
        )
        score = lambda s: kind.score + F.when(F.rlike(before(s), F.lit(kind.context)), kind.context_score).otherwise(0.0)
        spans = F.filter(spans, lambda s: score(s) >= 0.5)
    elif kind.score < 0.5:
        raise ValueError(f"{kind.name} can never reach a score of 0.5")
    return F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))


SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_personal_data(
    docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = ALL_KINDS, spans_col: str = "spans"
) -> DataFrame:
    """``docs`` with ``spans_col``: an array of (start, rank, kind, end) sorted by start
    and then by the order of ``kinds``; offsets count code points, ``end`` is exclusive.

    Matches of one kind never overlap; those of different kinds may.  A null or empty text
    has no spans.  Columns starting with ``_pd_`` are used in between.
    """
    out = docs.withColumn("_pd_text", F.coalesce(F.col(text_col), F.lit("")))
    out = out.withColumns({f"_pd_found{i}": F.regexp_extract_all("_pd_text", F.lit(k.pattern), F.lit(0)) for i, k in enumerate(kinds)})
    # Only texts with a match are split into the stretches between matches.
    out = out.withColumns(
        {f"_pd_gaps{i}": F.when(F.size(f"_pd_found{i}") > 0, F.split("_pd_text", k.pattern)) for i, k in enumerate(kinds)}
    )
    each = [
        F.when(F.size(f"_pd_found{i}") > 0, _spans(k, i, "_pd_text", f"_pd_found{i}", f"_pd_gaps{i}"))
        .otherwise(F.array())
        .cast(SPAN)
        for i, k in enumerate(kinds)
    ]
    return out.withColumn(spans_col, F.sort_array(F.concat(*each))).drop(
        "_pd_text", *(f"_pd_{what}{i}" for i in range(len(kinds)) for what in ("found", "gaps"))
    )


def count_of(kind: str, spans: Column) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """``docs`` with each span of ``text_col`` replaced by its kind in angle brackets.

    Overlapping spans become one mask, named for the first.  Null texts stay null; texts
    without personal data and all other columns are untouched.
    """
    spans, text = "_pd_spans", F.col(text_col)
    piece = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.struct(
            F.concat(
                done["parts"],
                F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))),
            ).alias("parts"),
            s["end"].alias("at"),
        ),
    ).otherwise(F.struct(done["parts"].alias("parts"), F.greatest(done["at"], s["end"]).alias("at")))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    masked = F.aggregate(
        spans, start, piece, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    )
    return (
        find_personal_data(docs, text_col, kinds, spans)
        .withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text))
        .select(*docs.columns)
    )
