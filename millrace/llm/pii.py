"""Personal data: patterns propose spans, checks confirm them, context words adjust the score.

Every detector has a pattern, a check (digit counts, the Luhn sum, the mod-97
remainder) and a score.  Words such as "iban" or "phone" shortly before a match
raise the score; spans below ``MIN_SCORE`` are dropped.  The base detectors
score high enough to stay without context.  Matches of one detector never
overlap; those of different detectors may.

Offsets count code points and the end is exclusive.  A null text counts as
empty and has no spans.  Each input row gives one output row, repeated rows
included.  All work is done by SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SCORE = 0.6
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Detector:
    """``base`` detectors have fixed patterns whose confirmed matches always stay."""

    kind: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    base: bool = False


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits' sum, with every second one from the right doubled, ends in 0."""
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: F.ascii(d) - 48)
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod_97(text: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, letters read as 10 to 35."""
    plain = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.split(turned, ""), F.lit(0),
                       lambda left, c: (left * F.when(F.ascii(c) >= 65, 100).otherwise(10) + value(c)) % 97)
    return rest == 1


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(least, most)


# A match can only begin where its first run of characters begins, or where the
# last match ended; saying so keeps long runs from being tried at every place.
_EMAIL_NAME = "A-Za-z0-9._%+-"
DETECTORS = [
    Detector("email", rf"(?:(?<![{_EMAIL_NAME}])|\G)[{_EMAIL_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda text: F.lit(True), 0.9, "mail|contact", base=True),
    Detector("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
             lambda text: text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
             0.7, "address|host|server", base=True),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++",
             lambda text: F.when(_digit_count(14, 19)(text), passes_luhn(text)).otherwise(False),
             0.8, "card|visa|credit", base=True),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(10, 15), 0.7, "phone|call|mobile", base=True),
    Detector("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", passes_mod_97, 0.8, "iban|account|konto"),
    Detector("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", lambda text: ~text.rlike("^(?:000|666|9)|-00-|0000$"),
             0.4, "ssn|social security|national id|identity"),
    Detector("local_phone", r"(?<![+0-9])\(?[0-9]{3,5}\)?[\x20-][0-9]{3,4}[\x20-]?[0-9]{3,4}\b",
             _digit_count(9, 11), 0.3, "phone|telephone|mobile|fax|telefon"),
]

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def spans_of(text: Column, detector: Detector, rank: int) -> Column:
    """The detector's confirmed spans in ``text``, in order.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the offsets.  ``recent`` holds the last characters before
    each place, earlier matches included.
    """
    matches = F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, detector.pattern, -1).alias("before"), matches.alias("found"))
    start = F.lit(0).cast("int")
    none = F.array().cast(f"array<{SPAN}>")
    last = lambda part: F.right(part, F.lit(CONTEXT_CHARS))

    def add(state: Column, pair: Column) -> Column:
        begin = state["end"] + F.length(pair["before"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        recent = last(F.concat(state["recent"], last(pair["before"])))
        near = F.lower(recent).rlike(detector.context)
        score = F.least(F.lit(1.0), detector.score + F.when(near, CONTEXT_BONUS).otherwise(0.0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(detector.kind).alias("kind"), score.alias("score"))
        stays = pair["found"].isNotNull() & detector.confirmed(pair["found"]) & (score >= MIN_SCORE)
        return F.struct(end.alias("end"), last(F.concat(recent, F.coalesce(pair["found"], F.lit("")))).alias("recent"),
                        F.when(stays, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(start.alias("end"), F.lit("").alias("recent"), none.alias("spans"))
    folded = F.aggregate(pairs, nothing, add, lambda state: state["spans"])
    return F.when(text.rlike(detector.pattern), folded).otherwise(none)


def find_personal_data(documents: DataFrame, detectors: list[Detector] | None = None) -> DataFrame:
    """``doc_id, spans``: all spans of each text by start, then by the detectors' order."""
    chosen = DETECTORS if detectors is None else detectors
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = [spans_of(F.col("text"), detector, rank) for rank, detector in enumerate(chosen)]
    return text.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each base kind, and all spans as text, for every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = [detector.kind for detector in DETECTORS if detector.base]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
