"""How many client addresses are active, from stored summaries of each hour.

A summary is a HyperLogLog sketch of fixed size.  Sketches of several hours
merge into one that counts each address once, so days and weeks are estimated
without reading the lines again.  Late lines give further sketches for their own
hour, and lines that come twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.weblog import valid_hits

# 2**13 slots: a relative standard error of about 1.2%.
LG_SLOTS = 13


def hourly_summaries(lines: DataFrame) -> DataFrame:
    """``day, hour, addresses``: a sketch of the addresses with valid hits in each hour of line time."""
    hits = valid_hits(lines).where("ts is not null")
    return hits.groupBy(F.date_format("ts", "yyyy-MM-dd").alias("day"), F.hour("ts").alias("hour")).agg(
        F.hll_sketch_agg("remote_addr", LG_SLOTS).alias("addresses"))


def add_summaries(lines: DataFrame, path: str) -> None:
    """Add the lines to the summaries stored under ``path``."""
    hourly_summaries(lines).write.mode("append").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("hour int, addresses binary, day string").parquet(path)


def active_addresses(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``day, daily, weekly``: addresses active on each day, and on it or the ``days - 1`` days before.

    Days without hits have no row.
    """
    daily = summaries.groupBy("day").agg(F.hll_union_agg("addresses").alias("addresses"))
    counted = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda later: F.date_add("day", later).cast("string"))
    reach = daily.select("day", "addresses", F.explode(counted).alias("until"))
    own = F.max(F.when(F.col("day") == F.col("until"), F.hll_sketch_estimate("addresses")))
    return reach.groupBy("until").agg(own.alias("daily"), F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("weekly")).where(
        "daily is not null").select(F.col("until").alias("day"), "daily", "weekly")
