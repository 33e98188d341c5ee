"""A taste model for ratings: global mean, item and user biases, plus ALS factors.

Prediction for a (user, item) pair is ``mu + b_item + b_user + u . v``, where
the biases are shrunk averages of residuals (computed with grouped
aggregations) and the factors ``u``, ``v`` come from Spark ML's alternating
least squares fitted to what the biases leave unexplained.  Spark ML takes
32-bit ids only, so users and items are numbered first, and the numbers are
kept with the biases.  Unknown users or
items fall back to the terms that exist.  Predictions are clipped to the
rating scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fs import exists
from millrace.operators.ordering import number_in_order


def labelled_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs with a preference; the label is the highest one."""
    return (ratings.where(F.col("pref").isNotNull())
                   .groupBy("user_id", "item_id").agg(F.max("pref").alias("label")))


@dataclass
class TasteModel:
    mu: float
    item_bias: DataFrame
    user_bias: DataFrame
    factors: ALSModel | None
    low: float = 0.5
    high: float = 5.0

    @classmethod
    def fit(cls, train: DataFrame, rank: int = 8, reg: float = 0.1, iterations: int = 12,
            item_shrink: float = 5.0, user_shrink: float = 5.0, seed: int = 7) -> "TasteModel":
        """Fit on ``(user_id, item_id, label)`` rows; without rows, there are no factors."""
        mu = train.agg(F.avg("label")).first()[0] or 0.0
        item_bias = (train.groupBy("item_id")
                          .agg((F.sum(F.col("label") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(item_shrink)))
                               .alias("b_item")))
        with_item = train.join(item_bias, "item_id", "left")
        user_bias = (with_item.groupBy("user_id")
                              .agg((F.sum(F.col("label") - F.lit(mu) - F.col("b_item"))
                                    / (F.count(F.lit(1)) + F.lit(user_shrink))).alias("b_user")))
        item_bias, user_bias = number_in_order(item_bias, "item_id", "item"), number_in_order(user_bias, "user_id", "user")
        resid = (with_item.join(user_bias, "user_id", "left")
                          .join(item_bias.select("item_id", "item"), "item_id")
                          .select(F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"),
                                  (F.col("label") - F.lit(mu) - F.col("b_item") - F.col("b_user")).alias("resid")))
        als = ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="user", itemCol="item",
                  ratingCol="resid", coldStartStrategy="nan", seed=seed, nonnegative=False)
        return cls(mu, item_bias, user_bias, None if resid.isEmpty() else als.fit(resid))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to ``(user_id, item_id, ...)`` rows."""
        scored = (pairs.join(self.item_bias, "item_id", "left")
                       .join(self.user_bias, "user_id", "left"))
        if self.factors is not None:
            known = {name: F.coalesce(F.col(name), F.lit(-1)).cast("int") for name in ("user", "item")}
            scored = self.factors.transform(scored.withColumns(known))
            f = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
            scored = scored.withColumn("_f", f).drop("prediction", "user", "item")
        else:
            scored = scored.withColumn("_f", F.lit(0.0)).drop("user", "item")
        raw = (F.lit(self.mu) + F.coalesce(F.col("b_item"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
               + F.coalesce(F.col("_f"), F.lit(0.0)))
        return (scored.withColumn("prediction", F.least(F.greatest(raw, F.lit(self.low)), F.lit(self.high)))
                      .drop("b_item", "b_user", "_f"))

    def save(self, path: str) -> None:
        """Store biases, factors and the mean under ``path``."""
        spark = self.item_bias.sparkSession
        spark.createDataFrame([(self.mu, self.low, self.high)], "mu double, low double, high double") \
             .write.mode("overwrite").parquet(f"{path}/scalars")
        self.item_bias.write.mode("overwrite").parquet(f"{path}/item_bias")
        self.user_bias.write.mode("overwrite").parquet(f"{path}/user_bias")
        if self.factors is not None:
            self.factors.write().overwrite().save(f"{path}/factors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        s = spark.read.parquet(f"{path}/scalars").first()
        return cls(s["mu"], spark.read.parquet(f"{path}/item_bias"), spark.read.parquet(f"{path}/user_bias"),
                   ALSModel.load(f"{path}/factors") if exists(spark, f"{path}/factors") else None, s["low"], s["high"])


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return scored.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).first()[0]


def item_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test pairs scored with their item's mean training label (global mean for new items)."""
    mu = train.agg(F.avg("label")).first()[0]
    means = train.groupBy("item_id").agg(F.avg("label").alias("_m"))
    return test.join(means, "item_id", "left").withColumn("prediction", F.coalesce(F.col("_m"), F.lit(mu))) \
               .drop("_m")
