"""Standard combined access logs (``addr - user [time] "GET path HTTP/1.1" status bytes "ref" "agent"``).

A line is split on single spaces after trailing spaces are removed.  It is a hit when it has at least 13 tokens
and token 8 is an integer: address 0, user 1, time 3 (without ``[``), page 6,
status 8, bytes 9, referrer 10 and the first two agent tokens 11 and 12.
Quotes are kept.  Hits with status below 400 are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import referrer_domain, rtrim_spaces, to_int, to_long, with_once
from millrace.functions.times import hour_key, parse_log_time


def parse_combined_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Hits of combined log lines; lines that are not hits are left out."""
    staged = with_once(lines, "_t", F.split(rtrim_spaces(F.col(line_col)), " "))
    t = F.col("_t")

    def tok(i):
        return F.get(t, i)

    status = to_int(tok(8))
    return (staged
            .where((F.size(t) >= 13) & status.isNotNull())
            .select(tok(0).alias("remote_addr"),
                    tok(1).alias("remote_user"),
                    parse_log_time(F.substr(tok(3), F.lit(2))).alias("ts"),
                    tok(6).alias("page"),
                    status.alias("status"),
                    to_long(tok(9)).alias("body_bytes"),
                    tok(10).alias("referrer"),
                    F.concat_ws(" ", tok(11), tok(12)).alias("agent"),
                    (status < 400).alias("valid")))


def _valid(lines: DataFrame) -> DataFrame:
    return parse_combined_log(lines).where("valid")


def page_views(lines: DataFrame) -> DataFrame:
    return _valid(lines).groupBy("page").agg(F.count(F.lit(1)).alias("n"))


def hourly_views(lines: DataFrame) -> DataFrame:
    return (_valid(lines).where(F.col("ts").isNotNull())
            .groupBy(hour_key(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("n")))


def agent_views(lines: DataFrame) -> DataFrame:
    return _valid(lines).groupBy("agent").agg(F.count(F.lit(1)).alias("n"))


def distinct_ips(lines: DataFrame) -> DataFrame:
    return _valid(lines).groupBy("page").agg(F.count_distinct("remote_addr").alias("n"))


def referrer_domain_views(lines: DataFrame) -> DataFrame:
    return (_valid(lines).groupBy(referrer_domain(F.col("referrer")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("n")))
