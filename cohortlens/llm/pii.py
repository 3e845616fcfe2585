"""Find personal data in text.

Regular expressions propose spans.  Numbers must pass their check: Luhn for
payment cards, the remainder modulo 97 for bank accounts.  The words around a
span raise the score of kinds that a pattern alone can't tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import carried, named, text_or_empty, using

LOCAL_PART = r"[A-Za-z0-9._%+-]"

#: Countries by the length of their bank account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Each country's numbers at their full length, so that a word or number behind one is not taken in."""
    kinds = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        end = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{end}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


#: Patterns by kind, in the order of the result.  Possessive repeats and the look behind a run's start
#: keep the search linear in the text; they match what the plain greedy patterns match.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL_PART})|\G){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _iban_pattern(),
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Score of a confirmed span without any word that speaks for it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4}
#: Words that speak for a kind when they stand near.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "address|host|server|login",
    "card": "card|visa|payment|credit",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|insurance number",
}
CONTEXT_WIDTH, CONTEXT_SCORE = 50, 0.3
#: Characters of the pieces that a text is cut into for its context.
PIECE = 1024
#: Places whose sum is built at a time.
BLOCK = 512

IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """From the right, every second digit counts double (its digits summed); the sum must end in 0."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod_97(value: Column) -> Column:
    """The first four characters go to the end, letters count as 10 to 35; the number modulo 97 must be 1."""
    plain = F.translate(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    )
    return rest == 1


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span holds up."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(value)
    return F.lit(True)


def running_totals(numbers: Column) -> Column:
    """The sums of an array up to each of its places.

    Appending copies an array, so the sums are built in blocks, which keeps the
    work in proportion to the array.
    """

    def plain(part: Column) -> Column:
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.array_append(done, last(done) + x))

    def joined(parts: Column) -> Column:
        ends = plain(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        shifted = lambda e: F.flatten(F.transform(
            parts, lambda p, i: F.transform(p, lambda x: x + F.coalesce(F.get(e, i - 1), F.lit(0)))
        ))
        return using(ends, shifted)

    def blocks(known: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(known), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: plain(F.slice(known, at, BLOCK)))

    return using(using(numbers, blocks), joined)


def _proposed(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern with their places, as array<struct<start, end, value>>."""
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(found: Column) -> Column:
        # What lies between the matches gives their places.
        gaps = F.split(text, PATTERNS[kind], -1)
        lengths = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.length(gap) + F.length(value))
        return using(running_totals(lengths), lambda ends: F.transform(found, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
        )))

    return using(matches, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _part(pieces: Column, start: Column, length: Column) -> Column:
    """A short part of a text that was cut into pieces: a search from the text's start would take long."""
    piece = F.floor(start / PIECE).cast("int")
    here = F.concat(F.coalesce(F.get(pieces, piece), F.lit("")), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
    return F.substring(here, start - piece * PIECE + 1, length)


def _scored(text: Column, pieces: Column, kind: str) -> Column:
    """Confirmed spans of a kind; words near a span raise its score."""

    def score(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_WIDTH, F.lit(0))
        before, after = _part(pieces, begin, span["start"] - begin), _part(pieces, span["end"], F.lit(CONTEXT_WIDTH))
        near = F.lower(F.concat(before, span["value"], after))
        bonus = F.when(near.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.least(F.lit(SCORES[kind]) + bonus, F.lit(1.0)).alias("score"),
        )

    return F.transform(F.filter(_proposed(text, kind), lambda span: _confirmed(kind, span["value"])), score)


def find_personal_data(df: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: array<struct<kind, start, end, score>>, by kind and then by place.

    Places count code points from 0, ends are exclusive.  Spans of one kind don't
    overlap; those of different kinds may.  Null and empty texts have none; long
    texts take time in proportion to their length and spans.  An input column
    called personal_data is replaced.
    """
    body = text_or_empty(text)
    pieces = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    found = using(pieces, lambda p: F.concat(*[_scored(body, p, kind) for kind in PATTERNS]))
    spans = F.filter(found, lambda span: span["score"] >= least_score)
    return df.select(*[named(c) for c in carried(df, "personal_data")], spans.alias("personal_data"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
