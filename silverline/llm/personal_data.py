"""Personal data and credentials in texts: patterns propose spans, check digits and nearby words decide on them.

All of it is DataFrame expressions over one row at a time; nothing is shuffled. Spans count code points from 0, the end
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import let
from silverline.plans.tables import table

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
NEARBY = 40  # code points before a span in which context words count
_CHUNK = 1000  # code points of a text that are looked up together
_BLOCK = 256  # list entries that are added up together
THRESHOLD = 0.5

# Java patterns. Possessive quantifiers and the starting points (?<!...)|\G keep long runs of digits or letters linear;
# they match exactly what the plain forms match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of an account number by country, in groups of equal length: a number ends there, whatever word follows it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+().-]|[0-9+]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-]?[0-9]{4}(?![0-9-])"
SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"

# Words that raise a span's score when they stand shortly before it, by kind.
CONTEXT = {
    "iban": r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b",
    "national_id": r"(?i)\b(?:ssn|social security|national id|identity|ausweis)\b",
    "local_phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
    "secret": r"(?i)(?:password|passwd|secret|token|api[_ -]?key|access[_ -]?key|credential)s?\W{0,6}$",
}


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _small_parts(hit: Column) -> Column:
    """Whether every dotted part is at most 255, whatever its leading zeros."""
    return F.forall(F.split(hit, r"\."), lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (F.char_length(p) < 3) | (
        (F.char_length(p) == 3) & (p <= "255"))))


def _luhn(hit: Column) -> Column:
    """Whether 16 to 19 digits pass the Luhn check."""
    def passes(digits: Column) -> Column:
        doubled = lambda i: F.substr(digits, i, F.lit(1)).cast("int") * 2
        place = lambda i: F.when((F.char_length(digits) - i) % 2 == 0, F.substr(digits, i, F.lit(1)).cast("int")) \
            .otherwise(doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
        return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda total, i: total + place(i)) % 10 == 0
    return let(_digits(hit), lambda d: F.when(F.char_length(d).between(16, 19), passes(d)).otherwise(False))


def _mod_97(hit: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: its digits, country last and letters as 10 to 35, leave 1."""
    def remainder(code: Column) -> Column:
        turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
        step = lambda rest, c: F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97)
        return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, F.ascii(c))))
    return remainder(F.regexp_replace(hit, " ", "")) == 1


# Kind, pattern, validator, and score without and with a context word. The first four always stand at 1.
BASE: list[tuple[str, str, Callable[[Column], Column] | None, float, float]] = [
    ("email", EMAIL, None, 1.0, 1.0),
    ("ip", IP, _small_parts, 1.0, 1.0),
    ("card", CARD, _luhn, 1.0, 1.0),
    ("phone", PHONE, lambda hit: F.char_length(_digits(hit)).between(8, 15), 1.0, 1.0),
]
ADDED: list[tuple[str, str, Callable[[Column], Column] | None, float, float]] = [
    ("iban", IBAN, _mod_97, 0.8, 1.0),
    ("national_id", NATIONAL_ID, None, 0.5, 0.9),
    ("local_phone", LOCAL_PHONE, None, 0.4, 0.8),
    # Long mixed strings are mostly harmless; a cloud access key shows by its prefix, others by the word before them.
    ("secret", SECRET, lambda hit: hit.rlike("[0-9]"), 0.2, 0.9),
]
_KEY_PREFIX = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$"


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of a list of whole numbers, what ``add`` makes of 0 and all those before it.

    Lists grow by copying, so that one long list would take time with the square of its length; blocks keep copies short.
    """
    def inside(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("total"), F.lit(None).cast("array<int>").alias("out"))
        step = lambda s, v: F.struct(add(s["total"], v).alias("total"), F.coalesce(F.concat(s["out"], F.array(s["total"])), F.array(s["total"])).alias("out"))
        return F.coalesce(F.aggregate(block, start, step, lambda s: s["out"]), F.array().cast("array<int>"))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), add))
        return F.flatten(F.zip_with(blocks, inside(totals, F.lit(0)), inside))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    return let(values, lambda v: let(F.transform(starts, lambda at: F.slice(v, at, _BLOCK)), joined))


def _chunks(text: Column) -> Column:
    """The text in pieces, because finding a place in a text takes as long as the text before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))


def _stretch(chunks: Column, begin: Column, end: Column) -> Column:
    """The text from ``begin`` up to ``end``."""
    first = F.floor(begin / _CHUNK).cast("int")
    several = F.slice(chunks, first + 1, F.floor(end / _CHUNK).cast("int") - first + 1)
    return F.substr(F.array_join(several, ""), begin - first * _CHUNK + 1, end - begin)


def _found(text: Column, kind: str, pattern: str, valid, alone: float, near: float) -> Column:
    """The spans of one kind. The parts between matches give the positions, so each text is scanned whole."""
    def spans(parts: Column) -> Column:
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pairs = F.arrays_zip(F.slice(parts, F.lit(1), F.size(parts) - 1).alias("gap"), hits.alias("hit"))
        steps = F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["hit"]))
        placed = F.zip_with(pairs, _running(steps, lambda a, b: a + b), lambda p, at: let(at + F.char_length(p["gap"]), lambda begin: F.struct(
            p["hit"].alias("hit"), begin.alias("start"), (begin + F.char_length(p["hit"])).alias("end"))))
        checked = F.filter(placed, lambda s: valid(s["hit"])) if valid else placed
        found = lambda score: F.transform(checked, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score(s).alias("score")))
        if alone == near:
            return found(lambda s: F.lit(alone))

        def score(chunks: Column, s: Column) -> Column:
            hinted = _stretch(chunks, F.greatest(s["start"] - NEARBY, F.lit(0)), s["start"]).rlike(CONTEXT[kind])
            if kind == "secret":
                hinted = hinted | s["hit"].rlike(_KEY_PREFIX)
            return F.when(hinted, near).otherwise(alone)

        return let(_chunks(text), lambda chunks: found(lambda s: score(chunks, s)))

    none = F.array().cast(SPANS)
    return let(F.split(text, pattern, -1), lambda parts: F.when(F.size(parts) > 1, spans(parts)).otherwise(none))


def personal_spans(text: Column) -> Column:
    """All spans of a text as an array of ``kind, start, end, score``, by kind, then start. A null text has none.

    Spans of different kinds may overlap. Those of the first four kinds always stand; the others need ``THRESHOLD``.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.concat(*(_found(text, *kind) for kind in BASE),
                     F.filter(F.concat(*(_found(text, *kind) for kind in ADDED)), lambda s: s["score"] >= THRESHOLD))
    # Every kind needs a digit or an @.
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(SPANS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans of ``text``, for every row.

    A null or empty text has no spans. Repeated rows get equal ones; an empty table gives no rows. Other columns are ignored.
    """
    return docs.select("doc_id", personal_spans(F.col("text")).alias("found"))


def redacted(text: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one. Null stays null."""
    def merged(spans: Column) -> Column:
        ranked = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

        def joined(ranked: Column) -> Column:
            reached = _running(F.transform(ranked, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
            heads = F.filter(F.zip_with(ranked, reached, lambda s, before: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), before.alias("before"))),
                             lambda s: s["start"] >= s["before"])
            last = F.array_max(F.transform(ranked, lambda s: s["end"]))
            return let(heads, lambda h: F.transform(h, lambda s, i: F.struct(
                s["start"].alias("start"), F.coalesce(F.get(h, i + 1)["before"], last).alias("end"), s["kind"].alias("kind"))))

        return let(ranked, joined)

    def rebuilt(chunks: Column, spans: Column) -> Column:
        before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        pieces = F.transform(spans, lambda s, i: F.concat(_stretch(chunks, before(i), s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.concat(F.array_join(pieces, ""), F.substr(text, F.get(spans, F.size(spans) - 1)["end"] + 1))

    return let(personal_spans(text), lambda found: F.when(F.size(found) > 0, let(
        _chunks(text), lambda chunks: let(merged(found), lambda spans: rebuilt(chunks, spans)))).otherwise(text))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts per kind, the spans, and a digest of the four base kinds."""
    kinds = [kind for kind, *_ in BASE]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, kinds),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))
