"""Near-duplicate vectors: an exact join of all pairs of one label with a high enough cosine.

Of unit vectors, a least cosine is a greatest distance, so this is a range join
in a metric space:

1. Equal vectors are joined as one.
2. Some vectors, spread by hash, serve as pivots.  Each vector belongs to the
   cell of its nearest pivot.  By the triangle inequality, a partner can lie in
   another cell only if the vector is near enough to the border between both
   pivots; such a vector is also copied to that cell, if its number is lower.
3. Each cell is joined on its own.  Large cells are cut into blocks, and each
   pair of blocks is a task of bounded size.

A pair of blocks returns the number of partners of each vector and one link of
each vector into its group, so a group of thousands of alike vectors doesn't
give millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.hotkeys import join_by_key
from millrace.llm.vectors import comparable, matrix, one_per_id
from millrace.session import run_dir

MOST_PIVOTS = 4096
BLOCK = 1 << 14
TILE = 1024
ROUNDING = 1e-9


@dataclass
class Pivots:
    """The pivots of one label and vector length: unit vectors, and the distances between them."""

    units: np.ndarray

    def __post_init__(self):
        gaps = np.sqrt(np.maximum(2 - 2 * self.units @ self.units.T, 0))
        self.gaps = np.where(gaps > 0, gaps, np.inf)

    def cells(self, units: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's cell, and as two arrays the vectors and the lower cells that they are copied to."""
        near = units @ self.units.T
        home = near.argmax(axis=1)
        border = (near[np.arange(len(near)), home][:, None] - near) / self.gaps[home]
        lower = np.arange(near.shape[1]) < home[:, None]
        return home, *np.nonzero(lower & (border <= radius + ROUNDING))


def scaled_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors with components of at most one: divided by powers of two, which loses no digit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length one."""
    scaled = scaled_rows(vectors)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def spread_pivots(units: np.ndarray, gap: float) -> np.ndarray:
    """The vectors in order, without those nearer than ``gap`` to one that is kept."""
    kept = []
    for number, unit in enumerate(units):
        if not kept or (2 - 2 * units[kept] @ unit).min() > gap * gap:
            kept.append(number)
    return units[kept]


def _pivots(distinct: DataFrame, total: int, radius: float) -> dict[tuple[int, int], Pivots]:
    """Pivots by label and length; about a quarter of the root of the number of vectors, ``MOST_PIVOTS`` at most."""
    wanted = max(1, min(MOST_PIVOTS, isqrt(total) // 4))
    chosen = distinct.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // wanted))) == 0).select("label", "size", "id", "vector")
    groups = {}
    for row in chosen.orderBy("label", "size", "id").collect():
        groups.setdefault((row["label"], row["size"]), []).append(row["vector"])
    return {key: Pivots(spread_pivots(unit_rows(np.array(rows, np.float64)), 2 * radius)) for key, rows in groups.items()}


def _placed(distinct: DataFrame, pivots: dict[tuple[int, int], Pivots], radius: float) -> DataFrame:
    """The vectors with ``cells``: their own cell first, then those that they are copied to."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, size = batch.column("label").to_numpy(), batch.column("size").to_numpy()
            for key in set(zip(label.tolist(), size.tolist())):
                part = batch.take(pa.array(np.flatnonzero((label == key[0]) & (size == key[1]))))
                home, vector, cell = np.zeros(part.num_rows, np.int64), *np.zeros((2, 0), np.int64)
                if key in shared.value:
                    home, vector, cell = shared.value[key].cells(unit_rows(matrix(part.column("vector"), key[1])), radius)
                owner = np.concatenate([np.arange(len(home)), vector])
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(home)))]).astype(np.int32)
                cells = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([home, cell])[order].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], [*part.schema.names, "cells"])

    return distinct.select("id", "label", "size", "copies", "vector").mapInArrow(
        run, "id long, label long, size int, copies long, vector array<double>, cells array<int>")


class Groups:
    """Groups of numbered items that grow by links; each is named by its least number."""

    def __init__(self, count: int):
        self.names = np.arange(count)

    def link(self, one: np.ndarray, other: np.ndarray) -> None:
        while True:
            a, b = self.names[one], self.names[other]
            apart = a != b
            if not apart.any():
                return
            np.minimum.at(self.names, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (self.names != self.names[self.names]).any():
                self.names = self.names[self.names]


def cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``one`` with the same row of ``other``."""
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)
    return dot(one, other) / np.sqrt(dot(one, one) * dot(other, other))


def joined_block(vectors: np.ndarray, copies: np.ndarray, split: int | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The number of partners and the group of each vector.

    Vectors before ``split`` are compared with those from there on; without it,
    all are compared with all.  A vector that stands for several equal ones
    counts as often as they occur.
    """
    scaled, units = scaled_rows(vectors), unit_rows(vectors)
    partners, groups = np.zeros(len(units), np.int64), Groups(len(units))
    weights = copies.astype(np.float64)
    for top in range(0, len(units) if split is None else split, TILE):
        rows = slice(top, min(top + TILE, len(units) if split is None else split))
        for left in range(top if split is None else split, len(units), TILE):
            columns = slice(left, left + TILE)
            found = units[rows] @ units[columns].T
            linked = found >= least - ROUNDING
            if left == top:
                linked = np.triu(linked, 1)
            if not linked.any():
                continue
            a, b = np.nonzero(linked & (found < least + ROUNDING))
            linked[a, b] = cosines(scaled[rows][a], scaled[columns][b]) >= least
            partners[rows] += (linked @ weights[columns]).astype(np.int64)
            partners[columns] += (weights[rows] @ linked).astype(np.int64)
            while True:  # link each row to one partner outside its group, until there is none
                linked &= groups.names[rows][:, None] != groups.names[columns][None, :]
                row = np.flatnonzero(linked.any(axis=1))
                if not len(row):
                    break
                groups.link(top + row, left + linked[row].argmax(axis=1))
    return partners, groups.names


def _joined(placed: DataFrame, folder: str, least: float) -> DataFrame:
    """``id, partners, other``: how many vectors each one is linked with in a pair of blocks, and one of its group."""
    spark, cell = placed.sparkSession, ["label", "size", "cell"]
    spread = placed.select("id", "label", "size", "copies", "vector", F.posexplode("cells").alias("copy", "cell"))
    own = F.count(F.when(F.col("copy") == 0, 1))
    counts = spread.groupBy(*cell).agg(F.ceil(own / BLOCK).alias("own"), F.ceil((F.count("*") - own) / BLOCK).alias("guests"),
                                       F.count("*").alias("members"))
    counts.where("own > 0 and members > 1").drop("members").write.parquet(f"{folder}/cells")
    number = F.expr("if(copy = 0, pmod(xxhash64(id), own), own + pmod(xxhash64(id), greatest(guests, 1)))")
    # a block of own vectors meets all blocks of its cell, a block of guests only those of own vectors
    meets = F.expr("transform(sequence(0L, own + if(copy = 0, guests, 0) - 1), x -> struct(least(x, block) as a, greatest(x, block) as b))")
    dealt = spread.join(spark.read.parquet(f"{folder}/cells"), cell).withColumn("block", number).withColumn("pair", F.explode(meets))

    def run(table: pa.Table) -> pa.Table:
        block, a, b = table.column("block").to_numpy(), table.column("a")[0].as_py(), table.column("b")[0].as_py()
        order = np.argsort(block, kind="stable")
        split = None if a == b else int((block == a).sum())
        table = table.take(pa.array(order))
        ids = table.column("id").to_numpy()
        vectors = matrix(table.column("vector"), table.column("size")[0].as_py())
        partners, group = joined_block(vectors, table.column("copies").to_numpy(), split, least)
        linked = partners > 0
        return pa.table([ids[linked], partners[linked], ids[group][linked]], ["id", "partners", "other"])

    return dealt.select(*cell, "pair.a", "pair.b", "block", "id", "copies", "vector").groupBy(*cell, "a", "b").applyInArrow(
        run, "id long, partners long, other long")


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for each id: its links, and the least id that links lead to.

    ``vectors`` has ``vec_id, label, embedding``.  Vectors of equal label and
    length are linked if their cosine is at least ``least``.  Those that are
    null, zero or not finite, or have no label, are linked with nothing.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near-vectors")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = comparable() & F.exists("embedding", lambda x: x != 0)
    # two hashes tell equal vectors from others
    hashes = [F.when(usable, F.xxhash64(F.lit(seed), "label", "embedding")).alias(name) for seed, name in enumerate(["h1", "h2"])]
    rows = kept(one_per_id(vectors).select("vec_id", F.col("label").cast("long"), *hashes,
                                           F.col("embedding").cast("array<double>").alias("vector")), "rows")
    known = rows.where("h1 is not null")
    distinct = kept(known.groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn(
        "size", F.size("vector")), "distinct")
    radius = (2 - 2 * least) ** 0.5
    placed = kept(_placed(distinct, _pivots(distinct, distinct.count(), radius), radius), "placed")
    found = kept(_joined(placed, folder, least), "found")

    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    each = distinct.select("h1", "h2", "id", "copies").join(partners, "id", "left").select(
        "h1", "h2", "id", "copies", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    counted = kept(join_by_key(known.select("vec_id", "h1", "h2"), each, ["h1", "h2"], known.count(), "copies"), "counted")
    groups = components(found.select("id", "other").unionAll(counted.select("vec_id", "id")))
    return (rows.select("vec_id").join(counted.select("vec_id", "n_links"), "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the vector with the least id of each group is kept."""
    found = near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
