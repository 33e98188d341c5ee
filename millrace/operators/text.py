"""Token frequencies over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.text import WORD_SEPARATORS
from millrace.operators.frequent import exact_frequent
from millrace.session import shuffle_partitions


def tokens(df: DataFrame, col: str) -> DataFrame:
    """One row per word of ``col`` (split on space, tab, newline, CR, form feed).

    The text is split and exploded first and empty pieces (from leading or
    trailing separators) are dropped afterwards, which keeps the whole step
    in generated code.
    """
    return (df.select(F.explode(F.split(F.col(col), WORD_SEPARATORS)).alias("word"))
              .where(F.col("word") != F.lit("")))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """``(word, n)`` for every distinct word; case and Unicode kept as they are."""
    return tokens(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(df: DataFrame, col: str, share: float) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with exact counts.

    One pass of Spark's frequent-items summary with half the share gives at
    most ``2 / share`` candidates (a bound set by the parameter), which are
    broadcast and counted exactly in a second pass that also yields the total.
    """
    return exact_frequent(tokens(df, col), "word", share)


def keywords(documents: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each document apart from the others with the same ``group``.

    A word scores its occurrences times ``ln(documents / documents with the word)``.
    Words that all documents of the group hold score nothing and are left out.
    """
    key = F.struct(group)  # a struct is never null, so documents without a group are one
    # texts are shuffled before they are cut, because they are much smaller than rows of single words
    texts = documents.select("doc_id", key.alias("_group"), "text").repartition(
        shuffle_partitions(documents.sparkSession), "_group", "doc_id")
    words = texts.select("doc_id", "_group", F.explode(F.split("text", WORD_SEPARATORS)).alias("word"))
    counts = words.where("word <> ''").groupBy("_group", "doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    holding = counts.groupBy("_group", "word").agg(F.count(F.lit(1)).alias("docs"))
    spoken = documents.where(F.col("text").rlike("[^ \\t\\n\\r\\f]"))
    sizes = spoken.groupBy(key.alias("_group")).agg(F.count_distinct("doc_id").alias("all"))
    scored = counts.join(holding.join(sizes, "_group"), ["_group", "word"]).where("docs < all").withColumn(
        "score", F.round(F.col("n") * F.ln(F.col("all") / F.col("docs")), 9)).where("score > 0")
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "doc_id", "position", "word", "n", "docs", "score")
