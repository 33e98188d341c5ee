"""URL filter: host and path rules first, then a ratio of two character language models.

Rules name a host (with all its subdomains) and a path beginning; the longest
fitting rule decides.  URLs that no rule fits are judged by how much more
likely their characters are among accepted URLs than among rejected ones, per
character.  Both models are variable-order Markov models: the chance of a
character after up to three others is smoothed with its chance after fewer.
They count all URLs that rules decide, except a fifth that sets the threshold
between the two kinds.

A null URL, or one without ``://``, has an empty host and path and is judged as
empty text.  Repeated rows stay repeated.  With URLs of one kind only, or none,
the threshold is zero.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import run_dir

ALPHABET = string.ascii_lowercase + string.digits + "./-_"
START, END, OTHER = "^", "$", "?"
GRAM = 4
SMOOTHING = 4.0
CALIBRATION_FOLDS = 5
# every gram is over the alphabet and three marks, so there are at most 43 ** 4 (3.4 million) of them


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path without query and fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``size, rule, verdict``; null if none does."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(len(rule.host + rule.path)).alias("size"),
                            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` with the rules' verdicts only."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                        F.col("found.verdict").alias("verdict"))


def grams(judged: DataFrame) -> DataFrame:
    """One row per character of host and path, and one for the end: ``gram`` ends in that character."""
    text = F.regexp_replace(F.lower(F.concat("host", "path")), "[^a-z0-9./_-]", OTHER)
    padded = F.concat(F.lit(START * (GRAM - 1)), text, F.lit(END))
    return (judged.withColumn("padded", padded)
            .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("padded") - (GRAM - 1))))
            .withColumn("gram", F.substr("padded", "place", F.lit(GRAM))).drop("padded"))


def _calibrates() -> Column:
    return F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_FOLDS)) == 0


def gram_ratios(judged: DataFrame, folder: str) -> DataFrame:
    """``gram, ratio``: log chance of the last character among accepted URLs minus that among rejected ones.

    Counts cover all URLs; those without a verdict add their grams with no
    weight, so that every gram to be scored has a row.
    """
    counted = lambda verdict: F.sum(((F.col("verdict") == verdict) & ~_calibrates()).cast("long"))
    counts = grams(judged).groupBy("gram").agg(F.coalesce(counted("allow"), F.lit(0)).alias("allow"),
                                               F.coalesce(counted("block"), F.lit(0)).alias("block"))
    counts.write.parquet(f"{folder}/counts")
    counts = judged.sparkSession.read.parquet(f"{folder}/counts")
    totals = counts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()

    def chance(kind: str) -> Column:
        last = F.substr("gram", F.lit(GRAM), F.lit(1))
        among = lambda *keys: F.sum(kind).over(Window.partitionBy(*keys))
        uniform = F.lit(1 / (len(ALPHABET) + 3))
        value = (among(last) + SMOOTHING * uniform) / ((totals[kind] or 0) + SMOOTHING)
        for before in range(1, GRAM):
            context = F.substr("gram", F.lit(GRAM - before), F.lit(before))
            value = (among(context, last) + SMOOTHING * value) / (among(context) + SMOOTHING)
        return value

    return counts.select("gram", (F.log(chance("allow")) - F.log(chance("block"))).alias("ratio"))


def scored(judged: DataFrame, ratios: DataFrame) -> DataFrame:
    """The judged rows with ``score``: the mean ratio over a URL's characters."""
    keys = ["page_id", "host", "path", "rule", "verdict"]
    # the alphabet bounds the broadcast side
    means = (grams(judged).join(F.broadcast(ratios), "gram").groupBy(*keys)
             .agg(F.avg("ratio").alias("score"), F.sum((F.col("place") == 1).cast("int")).alias("copies")))
    return means.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")


def threshold(known: DataFrame) -> float:
    """The score as far from the accepted URLs' mean as from the rejected ones', in their own deviations."""
    found = {row["verdict"]: row for row in known.groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if not {"allow", "block"} <= found.keys():
        return 0.0
    allow, block = found["allow"], found["block"]
    spread = allow["spread"] + block["spread"]
    return (allow["mean"] * block["spread"] + block["mean"] * allow["spread"]) / spread if spread else \
        (allow["mean"] + block["mean"]) / 2


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page's ``host, path, rule, verdict, score``; score is null where a rule decides."""
    folder = run_dir(pages.sparkSession, "url-models")
    judged = with_rules(pages, rules)
    gram_ratios(judged, folder).write.parquet(f"{folder}/ratios")
    ratios = pages.sparkSession.read.parquet(f"{folder}/ratios")
    limit = threshold(scored(judged.where("verdict is not null").where(_calibrates()), ratios))
    open_ones = scored(judged.where("verdict is null"), ratios)
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return (judged.where("verdict is not null").withColumn("score", F.lit(None).cast("double"))
            .unionByName(open_ones.withColumn("verdict", by_model)))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
