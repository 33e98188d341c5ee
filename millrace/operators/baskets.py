"""Sets of items that lead users to a further item."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_USERS, LEAST_PERCENT = 5, 1


def association_rules(ratings: DataFrame) -> DataFrame:
    """``items, also_item, users, confidence, lift`` for all sets that enough users have with a further item.

    Enough are ``LEAST_USERS`` users and ``LEAST_PERCENT`` percent of them.  Frequent
    sets are found by parallel FP-growth over the users' items.
    """
    items = ratings.where("pref is not null").groupBy("user_id").agg(F.collect_set("item_id").alias("items"))
    users = items.count()
    least = max(LEAST_USERS, -(-users * LEAST_PERCENT // 100))
    # half a user less keeps rounding from asking for one more
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, users)), minConfidence=0.0).fit(items)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("users")).where(F.col("users") >= least)
    whole = sets.where(F.size("items") > 1).select("users", "items", F.explode("items").alias("also_item"))
    rules = whole.select(F.array_remove("items", F.col("also_item")).alias("items"), "also_item", "users")
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("also_item"), F.col("users").alias("also_users"))
    confidence = F.col("users") / F.col("set_users")
    return rules.join(sets.withColumnRenamed("users", "set_users"), "items").join(single, "also_item").select(
        "items", "also_item", "users", confidence.alias("confidence"),
        (confidence / (F.col("also_users") / F.lit(users))).alias("lift"))
