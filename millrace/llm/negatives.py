"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's positives.

Vectors are scaled to integers, so that scores are exact.  A block of anchors
meets a block of rows as a matrix product in a residue number system: the
product is taken modulo several small primes, each in single precision, where
all sums stay below 2**23 and so are exact, and the signed scores are put
together again by the Chinese remainder theorem.  Each pair of blocks keeps only
its best rows for every anchor; a window over these picks the final ones.

Two rounds are needed, since the scores of an anchor's positives bound those of
its negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.llm.vectors import comparable, matrix, one_per_id
from millrace.session import run_dir

ANCHOR_BLOCK, ROW_BLOCK = 1 << 15, 1 << 16
TILE_ANCHORS, TILE_ROWS = 256, 8192
EXACT = 1 << 23
INNER = 1024
LARGEST_SQUARE = 1 << 56


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to take, and the share of the positive's score that a negative may have."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


class Residues:
    """Exact products of integer matrices whose scores are at most ``largest`` in size."""

    def __init__(self, width: int, largest: int):
        self.inner = max(1, min(width, INNER))
        # residues lie between -half and half, and ``inner`` products of two of them stay exact
        half = isqrt((EXACT - 1) // self.inner)
        self.primes, product, candidate = [], 1, 2 * half + 1
        while not self.primes or product <= 2 * largest:
            if all(candidate % small for small in range(3, isqrt(candidate) + 1, 2)):
                self.primes.append(candidate)
                product *= candidate
            candidate -= 2

    @staticmethod
    def _reduced(values: np.ndarray, prime: int) -> np.ndarray:
        """Whole numbers below 2**23 modulo an odd prime, centred on zero."""
        for _ in range(2):  # the first quotient may be off by one
            values = values - np.rint(values * np.float32(1 / prime)) * np.float32(prime)
        return values

    def split(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The matrix modulo each prime."""
        return [((numbers + prime // 2) % prime - prime // 2).astype(np.float32) for prime in self.primes]

    def scores(self, one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
        """The inner product of each row of ``one`` with each row of ``other``, both split."""
        digits, total, weight = [], 0, 1
        for prime, a, b in zip(self.primes, one, other):
            rest = np.zeros((len(a), len(b)), np.float32)
            for start in range(0, a.shape[1], self.inner):
                part = self._reduced(a[:, start:start + self.inner] @ b[:, start:start + self.inner].T, prime)
                rest = self._reduced(rest + part, prime)
            # the score is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)), with digits centred on zero
            for earlier, digit in zip(self.primes, digits):
                inverse = pow(earlier, -1, prime)
                inverse -= prime if inverse > prime // 2 else 0
                rest = self._reduced(self._reduced(rest - digit, prime) * np.float32(inverse), prime)
            digits.append(rest)
            total = total + rest.astype(np.int64) * weight
            weight *= prime
        return total


def _first(k: int, *order: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` entries for each value of the first array, in the order of all arrays."""
    at = np.lexsort(order[::-1])
    group = order[0][at]
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(at) else np.zeros(0, np.int64)
    place = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
    return at[place < k]


def best_scores(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row; of equal ones, the first columns."""
    edge = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -LARGEST_SQUARE)
    row, column = np.nonzero(scores >= edge[:, None])
    kept = _first(k, row, -scores[row, column], column)
    return row[kept], column[kept]


def best_within(scores: np.ndarray, allowed: np.ndarray, owner: np.ndarray, least: np.ndarray, most: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each range of scores, the first ``k`` allowed columns with a score in it.

    ``owner`` is the row that a range belongs to.  Returns the range and the column.
    """
    low, high = np.full(len(scores), LARGEST_SQUARE), np.full(len(scores), -LARGEST_SQUARE)
    np.minimum.at(low, owner, least)
    np.maximum.at(high, owner, most)
    row, column = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
    value = scores[row, column]
    order = np.lexsort((column, -value, row))
    row, column, value = row[order], column[order], value[order]
    steps, place = np.unique(np.concatenate([-value, -most]), return_inverse=True)
    begin = np.searchsorted(row * len(steps) + place[:len(row)], owner * len(steps) + place[len(row):])
    at = begin[:, None] + np.arange(k)
    inside = at < len(row)
    safe = np.where(inside, at, 0)
    if len(row):
        inside &= (row[safe] == owner[:, None]) & (value[safe] >= least[:, None])
    chosen, _ = np.nonzero(inside)
    return chosen, column[at[inside]]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, parts, square``: components times ``scale``, rounded down, and their sum of squares.

    Rows without a label or with a vector that is null or not finite are left
    out, and so are vectors so long that scores would not fit 64 bits.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * F.lit(float(scale))) < float(1 << 28))
    whole = one_per_id(vectors).where(comparable()).where(fits).select("vec_id", F.col("label").cast("long"), parts.alias("parts"))
    square = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: F.try_add(total, x * x))
    return whole.withColumn("square", square).where(F.col("square") < LARGEST_SQUARE)


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], work, schema: str) -> DataFrame:
    """Apply ``work`` to every pair of a block of anchors and a block of rows."""
    def dealt(table: DataFrame, mine: int, others: int, mine_first: bool) -> DataFrame:
        block, other = F.pmod(F.xxhash64("vec_id"), F.lit(mine)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        table = table.withColumn("block", block.cast("int")).withColumn("other", other)
        return table.withColumnsRenamed({"block": "a", "other": "b"} if mine_first else {"block": "b", "other": "a"})

    one = dealt(anchors, blocks[0], blocks[1], True).groupBy("a", "b")
    return one.cogroup(dealt(rows, blocks[1], blocks[0], False).groupBy("a", "b")).applyInArrow(work, schema)


def _tiles(count: int, size: int) -> list[slice]:
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]


def hard_negatives(vectors: DataFrame, anchor: Column, rules: Mining = Mining()) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchor`` selects.

    ``vectors`` has ``vec_id, label, embedding``.  An anchor's positives are the
    rows of its own label with the highest scores.  Negatives are the rows of
    other labels with the highest scores within the allowed share of the
    positive's.  Of equal scores, smaller ids come first.  Shorter vectors count
    as filled up with zeros.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "negatives")
    whole_vectors(vectors, rules.scale).write.parquet(f"{folder}/rows")
    # read once for each side, so that Spark can tell their columns apart
    rows, anchors = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/rows").where(anchor)
    known = rows.agg(F.count("*").alias("rows"), F.count(F.when(anchor, 1)).alias("anchors"), F.max("square").alias("largest"),
                     F.max(F.size("parts")).alias("width")).first()
    width = known["width"] or 0
    residues = Residues(width, known["largest"] or 0)
    blocks = (-(-known["anchors"] // ANCHOR_BLOCK) or 1,
              max(-(-known["rows"] // ROW_BLOCK), 2 * spark.sparkContext.defaultParallelism))

    def numbers(table: pa.Table) -> np.ndarray:
        lists = table.column("parts").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        if (sizes == width).all():
            return matrix(lists, width).astype(np.int64)
        out = np.zeros((len(lists), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return out

    def find_positives(one: pa.Table, other: pa.Table) -> pa.Table:
        one, other = one.sort_by([("label", "ascending")]), other.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        ids, others = one.column("vec_id").to_numpy(), other.column("vec_id").to_numpy()
        label, labels = one.column("label").to_numpy(), other.column("label").to_numpy()
        a, b = numbers(one), numbers(other)
        found = [np.zeros((0, 3), np.int64)]
        for value in np.unique(label):
            mine, theirs = np.flatnonzero(label == value), slice(*np.searchsorted(labels, [value, value + 1]))
            near, near_ids = b[theirs], others[theirs]
            for columns in _tiles(len(near), TILE_ROWS):
                split = residues.split(near[columns])
                for part in _tiles(len(mine), TILE_ANCHORS):
                    here = mine[part]
                    scores = residues.scores(residues.split(a[here]), split)
                    itself = ids[here][:, None] == near_ids[columns][None, :]
                    scores[itself] = -LARGEST_SQUARE
                    row, column = best_scores(scores, rules.positives)
                    real = ~itself[row, column]
                    row, column = row[real], column[real]
                    found.append(np.column_stack([ids[here][row], near_ids[columns][column], scores[row, column]]))
        found = np.concatenate(found)
        found = found[_first(rules.positives, found[:, 0], -found[:, 2], found[:, 1])]
        return pa.table(list(found.T), ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(one: pa.Table, other: pa.Table) -> pa.Table:
        other = other.sort_by("vec_id")
        others, labels = other.column("vec_id").to_numpy(), other.column("label").to_numpy()
        ids, label, a, b = one.column("vec_id").to_numpy(), one.column("label").to_numpy(), numbers(one), numbers(other)
        positives = one.column("positives").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(positives.offsets.to_numpy()))
        positive, score = (positives.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
        least, most = -((-rules.least_percent * score) // 100), (rules.most_percent * score) // 100
        found = [np.zeros((0, 5), np.int64)]
        for columns in _tiles(len(others), TILE_ROWS):
            split = residues.split(b[columns])
            for part in _tiles(len(ids), TILE_ANCHORS):
                scores = residues.scores(residues.split(a[part]), split)
                ranges = slice(*np.searchsorted(owner, [part.start, part.stop]))
                chosen, column = best_within(scores, label[part][:, None] != labels[columns][None, :], owner[ranges] - part.start,
                                             least[ranges], most[ranges], rules.negatives)
                which = chosen + ranges.start
                found.append(np.column_stack([which, others[columns][column], scores[owner[which] - part.start, column],
                                              positive[which], score[which]]))
        found = np.concatenate(found)
        found = found[_first(rules.negatives, found[:, 0], -found[:, 2], found[:, 1])]
        return pa.table([ids[owner[found[:, 0]]], found[:, 3], found[:, 1], found[:, 4], found[:, 2]],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def placed(table: DataFrame, k: int, keys: list[str], score: str, row: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = _meet(anchors, rows, blocks, find_positives, "anchor_id long, positive_id long, positive_score long")
    placed(first, rules.positives, ["anchor_id"], "positive_score", "positive_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).write.parquet(f"{folder}/positives")
    asking = anchors.join(spark.read.parquet(f"{folder}/positives"), "vec_id")
    second = _meet(asking, rows, blocks, find_negatives, "anchor_id long, positive_id long, negative_id long, "
                                                         "positive_score long, negative_score long")
    return placed(second, rules.negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
