"""What single client addresses do: visits, and errors over all web logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.text import to_int, with_once
from millrace.functions.times import seconds
from millrace.operators.weblog import beacon_tokens, valid_hits

PAUSE_SECONDS = 30 * 60


def visit_hits(lines: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Hits per address, second and page, with their number ``n``, their ``visit`` and the page before in it.

    A hit more than ``pause`` seconds after the address's last one starts another
    visit.  Equal hits are counted first, so repeated lines don't reach the
    ordering.  Hits without a readable time are left out.
    """
    hits = (valid_hits(lines).where(F.col("ts").isNotNull()).groupBy("remote_addr", "ts", "page")
            .agg(F.count(F.lit(1)).alias("n")).withColumn("at", seconds(F.col("ts"))))
    order = Window.partitionBy("remote_addr").orderBy("at", "page")
    starts = F.coalesce((F.col("at") - F.lag("at").over(order) > pause).cast("int"), F.lit(0))
    before = F.when(F.col("starts") == 0, F.lag("page").over(order))
    return hits.withColumn("starts", starts).select(
        "remote_addr", "ts", "page", "n", F.sum("starts").over(order).alias("visit"), before.alias("came_from"))


def sessions(lines: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Visits of each address, with length, entry page and exit page."""
    place = F.struct("ts", "page")
    return visit_hits(lines, pause).groupBy("remote_addr", "visit").agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.sum("n").alias("hits"),
        F.count_distinct("page").alias("pages"), F.min(place)["page"].alias("entry_page"),
        F.max(place)["page"].alias("exit_page")).drop("visit")


def _requests(lines: DataFrame, complete: Column) -> DataFrame:
    """Address and status of the lines that are requests."""
    tokens = with_once(lines, "_t", beacon_tokens())
    address, status = F.regexp_replace(F.get("_t", F.lit(0)), '^"|"$', ""), to_int(F.get("_t", F.lit(8)))
    return tokens.where(complete).select(address.alias("remote_addr"), status.alias("status")).where("status is not null")


def error_profile(beacon_lines: DataFrame, combined_lines: DataFrame) -> DataFrame:
    """Per address its requests in each kind of log, and all those with a status of 400 or more."""
    beacon = _requests(beacon_lines, F.size("_t") == 10).withColumn("beacon", F.lit(1))
    combined = _requests(combined_lines, F.size("_t") >= 9).withColumn("beacon", F.lit(0))
    return beacon.unionByName(combined).groupBy("remote_addr").agg(
        F.sum("beacon").alias("beacon_requests"), F.sum(1 - F.col("beacon")).alias("combined_requests"),
        F.count_if(F.col("status") >= 400).alias("errors"))
