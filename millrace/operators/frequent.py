"""Frequent values with exact counts, without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_frequent(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the rows, with exact counts."""
    candidates = (df.stat.freqItems([col], support=share / 2)
                    .select(F.explode(f"{col}_freqItems").alias(col), F.lit(True).alias("_cand")))
    grouped = (df.join(F.broadcast(candidates), col, "left")
                 .groupBy(F.when(F.col("_cand"), F.col(col)).alias(col))
                 .agg(F.count(F.lit(1)).alias("n")))
    # the few candidates and one row for all other values fit in one window
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (grouped.withColumn("_total", total).where(F.col(col).isNotNull())
                   .where(F.col("n") >= F.col("_total") * F.lit(share))
                   .select(col, "n"))
