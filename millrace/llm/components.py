"""Connected components of an undirected graph by alternating large-star and small-star.

Each step links every node to the least node it knows, until the links form
stars.  Minima are found by grouping, which combines links before they are
shuffled, and are joined back in a way that leaves the links of a node with very
many links where they are.  Every step's links are written to the shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.hotkeys import join_by_key
from millrace.session import run_dir


def _large_star(links: DataFrame, count: int) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("n"))
    # a node's smaller neighbours need no new link
    return join_by_key(around.where("near > node"), least, ["node"], 2 * count).select(
        F.col("near").alias("high"), F.least("node", "least").alias("low"))


def _small_star(links: DataFrame, count: int) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
    moved = join_by_key(links, least.where("n > 1"), ["high"], count).where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable, for every node that has a link to another.

    ``links`` has two columns of ids in any order; rows with a null or a link
    of a node to itself say nothing and are left out.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{name}`") for name in links.columns)
    state = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    before, step = None, 0
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return state.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before, step = now, step + 1
        # written, because the next star reads these links several times
        _large_star(state, now[0]).write.parquet(f"{folder}/{step}-large")
        state = _small_star(spark.read.parquet(f"{folder}/{step}-large"), now[0])
