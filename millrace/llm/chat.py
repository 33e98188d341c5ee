"""Chat formatting: keep the longest snapshot of each logged conversation and render it.

Loggers often store a conversation again after every turn, so that shorter
copies are beginnings of longer ones.  Each turn gets a rolling hash of the
conversation up to it.  A conversation whose last hash is found inside a longer
one is dropped by an anti-join; of equal conversations the least id stays.

Turns are ordered by number, then by a hash of role and text.  An exact repeat
of a turn counts once.  A null turn number comes first, a null role is written
as ``unknown`` and a null text as an empty one; rows without a conversation id
belong to no conversation and are left out.

Long conversations are hashed in blocks and rendered in parts of at most
``PART_TURNS`` turns, so none has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import run_dir

BLOCK_TURNS = 1000
PART_TURNS = 1000
HASHES = ("hash_a", "hash_b")


def _carried(blocks: DataFrame, value: Column, name: str) -> DataFrame:
    """Per block, ``value`` aggregated over the conversation's earlier blocks."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("conv_id", "block", F.coalesce(value.over(earlier), F.lit(0).cast("long")).alias(name))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their ``place`` (from 1) in the conversation."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)).alias("block"),
        F.xxhash64(role, text).alias("said"), F.xxhash64(text, role, F.lit(1)).alias("also"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "said", "also")
    repeat = (F.lag("turn").over(inside).eqNullSafe(F.col("turn")) & (F.lag("said").over(inside) == F.col("said"))
              & (F.lag("also").over(inside) == F.col("also")))
    fresh = rows.withColumn("fresh", F.coalesce(~repeat, F.lit(True))).where("fresh").drop("fresh")
    placed = fresh.withColumn("inner", F.row_number().over(inside))
    sizes = fresh.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    before = _carried(sizes, F.sum("size"), "before")
    return placed.join(before, ["conv_id", "block"]).withColumn("place", F.col("inner") + F.col("before")).drop(
        "inner", "before")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, place`` with two hashes of the conversation up to that place."""
    marks = turns.select("conv_id", "block", "place", F.xxhash64("place", "said", "also").alias("hash_a"),
                         F.xxhash64("also", "place", "said").alias("hash_b"))
    totals = marks.groupBy("conv_id", "block").agg(*(F.bit_xor(name).alias(name) for name in HASHES))
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    out = marks.select("conv_id", "block", "place", *(F.bit_xor(name).over(so_far).alias(name) for name in HASHES))
    for name in HASHES:
        out = out.join(_carried(totals, F.bit_xor(name), "earlier"), ["conv_id", "block"]).withColumn(
            name, F.col(name).bitwiseXOR(F.col("earlier"))).drop("earlier")
    return out.drop("block")


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Ids of the conversations that are no beginning or later copy of another one."""
    last = hashes.groupBy("conv_id").agg(F.max(F.struct("place", *HASHES)).alias("last"))
    ends = last.groupBy("last").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "last.*")
    sizes = last.select("conv_id", F.col("last.place").alias("size"))
    inner = hashes.join(sizes, "conv_id").where("place < size").select("place", *HASHES).distinct()
    return ends.join(inner, ["place", *HASHES], "left_anti").select("conv_id")


def rendered(role: Column, text: Column) -> Column:
    """One turn between start and end marks."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, chat``: maximal conversations, in parts of bounded length."""
    folder = run_dir(conversations.sparkSession, "chats")
    numbered_turns(conversations).write.parquet(f"{folder}/turns")
    turns = conversations.sparkSession.read.parquet(f"{folder}/turns")
    prefix_hashes(turns).write.parquet(f"{folder}/hashes")
    kept = maximal_conversations(conversations.sparkSession.read.parquet(f"{folder}/hashes"))
    part = F.floor((F.col("place") - 1) / PART_TURNS).alias("part")
    lines = turns.join(kept, "conv_id", "left_semi").select(
        "conv_id", part, F.struct("place", rendered(F.col("role"), F.col("text")).alias("line")).alias("turn"))
    return lines.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("chat"))


def chat_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse and render all logged conversations."""
    return format_chats(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
