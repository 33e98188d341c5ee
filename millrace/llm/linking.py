"""Groups of alike items: compare items that share a bucket until no pair could change the groups.

Comparing everyone with everyone in a bucket grows with the square of its size,
so the bucket's most central item meets all others first.  In copies of one
original this links nearly all of them.  Small buckets that still hold several
groups then pair items of different groups.  In crowded ones, the items outside
the largest group are looked up among all others; that is done in blocks of
bounded size, and only pairs that look alike leave a block.  Pairs inside one
group cannot change it and are never compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.llm.components import components

CROWD = 32
BLOCK_WEIGHT = 1 << 18


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Each bucket's most central item, the one with the most company in all its buckets, with every other one."""
    central = buckets.groupBy("id").agg(F.sum("crowd").alias("central"))
    order = Window.partitionBy("key").orderBy(F.desc("central"), "id")
    ranked = buckets.select("key", "id").join(central, "id").withColumn("place", F.row_number().over(order))
    hubs = ranked.where("place = 1").select("key", F.col("id").alias("a"))
    return buckets.select("key", F.col("id").alias("b")).join(hubs, "key").where("a <> b").select("a", "b")


def _open_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """``key, id, crowd, group, outside, blocks`` of buckets that hold several groups.

    ``outside`` marks items that are not in the bucket's largest group, and
    ``blocks`` is the number of blocks that the bucket needs.
    """
    grouped = buckets.join(links.toDF("id", "found"), "id", "left").select(
        "key", "id", "crowd", "weight", F.coalesce("found", "id").alias("group"))
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("size"), F.sum("weight").alias("weight"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("weight").alias("total"))
    rows = grouped.join(largest, "key").where(F.col("largest.size") < F.col("crowd"))
    return rows.select("key", "id", "crowd", "group", (F.col("group") != F.col("largest.group")).alias("outside"),
                       F.ceil(F.col("total") / BLOCK_WEIGHT).alias("blocks"))


def _few_pairs(rows: DataFrame, contents: DataFrame, near: Callable[[Column, Column], Column] | None) -> DataFrame:
    """Pairs from different groups in buckets of at most ``CROWD`` items; only ``near`` ones, if that is given."""
    few = rows.where(F.col("crowd") <= CROWD)
    few = few.join(contents, "id") if near else few.withColumn("content", F.lit(None))
    side = lambda name: few.select("key", F.col("id").alias(name), F.col("group").alias(f"group_{name}"),
                                   F.col("content").alias(f"content_{name}"))
    apart = F.expr("a < b and group_a <> group_b")
    wanted = apart & near(F.col("content_a"), F.col("content_b")) if near else apart
    return side("a").join(side("b"), "key").where(wanted).select("a", "b")


def _crowded_pairs(rows: DataFrame, contents: DataFrame, alike: Callable[[pa.Array, pa.Array], np.ndarray]) -> DataFrame:
    """Pairs of an outside item and one of another group, in larger buckets, whose contents look alike."""
    whole = rows.where(F.col("crowd") > CROWD).join(contents, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    fields = ("id", "group", "content")

    def blocks(part: DataFrame, side: str) -> DataFrame:
        return part.groupBy("key", "block").agg(F.collect_list(F.struct(*fields)).alias("items")).select(
            "key", *(F.col(f"items.{name}").alias(f"{name}_{side}") for name in fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.zeros((0, 2), np.int64)]
            for columns in zip(*(batch.column(f"{name}_{side}") for side in "ab" for name in fields)):
                ids, groups, items, other_ids, other_groups, others = (column.values for column in columns)
                apart = groups.to_numpy()[:, None] != other_groups.to_numpy()[None, :]
                one, other = np.nonzero(apart & alike(items, others))
                found = np.column_stack([ids.to_numpy()[one], other_ids.to_numpy()[other]])
                pairs.append(np.sort(found, axis=1))
            found = np.unique(np.concatenate(pairs), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    met = blocks(whole.where("outside"), "a").join(blocks(whole, "b"), "key").drop("key")
    return met.mapInArrow(run, "a long, b long")


def linked_groups(buckets: DataFrame, contents: DataFrame, folder: str, confirm: Callable[[DataFrame], DataFrame],
                  alike: Callable[[pa.Array, pa.Array], np.ndarray],
                  near: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``id, component`` of every item linked with another; the component is its least id.

    ``buckets`` has ``id, key, crowd, weight``: the number of items with that
    key, and the item's share of a block of ``BLOCK_WEIGHT``.  ``contents`` has
    ``id, content``.  ``alike`` compares two arrays of contents and returns a
    matrix, ``near`` may do the same for two columns; ``confirm`` keeps the pairs ``a, b`` that are alike indeed.
    Intermediate tables are written below ``folder``.
    """
    spark = buckets.sparkSession
    links = components(confirm(_hub_pairs(buckets).distinct()))
    _open_buckets(buckets, links).write.parquet(f"{folder}/open")
    rows = spark.read.parquet(f"{folder}/open")
    more = confirm(_few_pairs(rows, contents, near).unionAll(_crowded_pairs(rows, contents, alike)).distinct())
    return components(links.toDF("a", "b").unionAll(more)).toDF("id", "component")
