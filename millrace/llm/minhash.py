"""Near-duplicate documents: MinHash bands find candidates, signatures and full sets confirm them.

A document is the set of its distinct word shingles.  Many universal hash
functions give each set a signature of minima; sets that agree on a whole band
of minima share a bucket.  Documents are linked if the sets' intersection makes
up enough of their union, and each connected component is one group.

Equal sets are handled once.  ``linking`` decides which pairs of a bucket are
compared.

Texts without words (null, empty, blank) have an empty set, are linked with
nothing and form their own groups.  Each input row gives one output row; rows
that repeat an id are one document, alike to whatever any of them is alike to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.linking import linked_groups
from millrace.llm.words import filled, mixed, slices, split_words, word_hashes
from millrace.session import run_dir

BANDS, ROWS = 32, 4
SPREAD = 4.0


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words, alike when ``100 * intersection >= percent * union``."""

    words: int = 5
    percent: int = 80

    @property
    def least_agreement(self) -> float:
        """Equal minima that alike sets have, but for a chance of about one in 30,000."""
        share, count = self.percent / 100, BANDS * ROWS
        return count * share - SPREAD * (count * share * (1 - share)) ** 0.5


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    found = split_words(filled(texts))
    hashes, starts = word_hashes(found.values, fold_case=True), found.starts
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    with np.errstate(over="ignore"):
        for step in range(words):
            rolled = mixed(rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[step:step + len(rolled)])
    out = []
    for start, end in zip(starts, starts[1:]):
        if end - start >= words:
            out.append(np.unique(rolled[start:end - words + 1]))
        elif end > start:
            whole = blake2b(hashes[start:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


_HASHES = mixed(np.arange(2 * BANDS * ROWS) + 7).astype(np.uint32).reshape(2, -1, 1)
_FACTORS, _OFFSETS = _HASHES[0] | np.uint32(1), _HASHES[1]


def signature(members: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, out = (members >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    with np.errstate(over="ignore"):
        for start in range(0, len(low), 2048):
            out = np.minimum(out, (low[start:start + 2048] * _FACTORS + _OFFSETS).min(axis=1))
    return out


def describe(documents: DataFrame, like: Likeness) -> DataFrame:
    """Per document: set size, a digest of the set, a key for each band, and a byte of each minimum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), like.words)
            minima = np.stack([signature(one) for one in sets])
            keys = np.zeros((len(sets), BANDS), np.uint64)
            with np.errstate(over="ignore"):
                for row in range(ROWS):
                    keys = mixed(keys + minima[:, row::ROWS])
                keys = mixed(keys + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                             pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "size": np.array([len(one) for one in sets], np.int64),
                "same": [blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None for one in sets],
                "bands": bands, "sketch": [row.tobytes() for row in minima.astype(np.uint8)]})

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size long, same binary, bands array<long>, sketch binary")


def sets_of(documents: DataFrame, like: Likeness) -> DataFrame:
    """``id, members``: the full set of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), like.words)
            at = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "members": pa.ListArray.from_arrays(
                at, pa.array(np.concatenate(sets).view(np.int64)))})

    return documents.select("id", "text").mapInArrow(run, "id long, members array<long>")


def _with_both(pairs: DataFrame, details: DataFrame, column: str) -> DataFrame:
    """The pairs ``a, b`` with a column of each side."""
    side = lambda name: details.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def confirm(pairs: DataFrame, documents: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a, b`` that are alike: first by signatures, then by full sets."""
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(f"sketch_{side}").to_pylist()), np.uint8)
                          .reshape(-1, BANDS * ROWS) for side in "ab")
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(axis=1) >= like.least_agreement))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("members_a"), batch.column("members_b")):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                common = len(one) + len(other) - len(np.unique(np.concatenate([one, other])))
                keep.append(100 * common >= like.percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    close = _with_both(pairs, documents, "sketch").mapInArrow(promising, "a long, b long")
    return _with_both(close, sets, "members").mapInArrow(alike, "a long, b long")


def alike_sets(one: pa.Array, other: pa.Array, like: Likeness) -> np.ndarray:
    """Which sets of ``one`` are alike to which of ``other``, as a matrix.

    Each shingle of a set is looked up in a sorted list of the other side's
    shingles, which says in which sets it occurs.
    """
    sizes = pc.list_value_length(other).to_numpy(zero_copy_only=False).astype(np.int64)
    flat, owner = other.flatten().to_numpy(), np.repeat(np.arange(len(other)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    out = np.zeros((len(one), len(other)), bool)
    for row, members in enumerate(one):
        mine = np.sort(members.values.to_numpy())
        first, last = np.searchsorted(flat, mine), np.searchsorted(flat, mine, "right")
        count = last - first
        found = owner[np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)]
        common = np.bincount(found, minlength=len(other))
        out[row] = 100 * common >= like.percent * (len(mine) + sizes - common)
    return out


def near_duplicates(documents: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document; the id is the component's least."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "near-duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = kept(describe(documents, like), "described")
    # equal sets have equal bands and sketches
    distinct = kept(described.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")).where("id is not null"), "distinct")
    keys = distinct.select("id", F.col("size").alias("weight"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    buckets = kept(keys.join(shared, "key"), "buckets")
    wanted = buckets.select("id").distinct()
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = kept(sets_of(texts, like), "sets")
    groups = linked_groups(buckets, sets.withColumnRenamed("members", "content"), folder,
                           lambda pairs: confirm(pairs, distinct, sets, like),
                           lambda one, other: alike_sets(one, other, like))
    reached = distinct.select("same", "id").join(groups, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    return described.select("doc_id", F.col("size").alias("n_shingles"), "same").join(reached, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by shingles of three words and 85 percent overlap."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), Likeness(3, 85))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
