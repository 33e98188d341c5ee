"""Benchmark decontamination: find benchmark items, or near copies of them, inside longer texts.

Every window of a text gets a SimHash fingerprint of its words.  Items are indexed
by blocks of the fingerprints of their first and last words, in window lengths
close to the items' own, together with all values one bit away.  That finds every
window within ``RADIUS`` bits.  Copies with changes that stand together can differ
in more bits, so longer items are also indexed by short windows all along: an
alike copy changes so few places that it keeps one of these whole.  The item-sized
window there is then compared by five-word shingles, each weighted by its letters.

Words are in lower case without ASCII punctuation; words without anything else
are passed over.  Items of fewer than five words have no shingle; they are found
where all their words stand in a row.  Items without words are found nowhere, and
neither is anything in null or blank texts.  An item found more than once in a
text is reported at its best place, at the first of equals.  Repeated rows are
reported once for each row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.simhash import feature_bits
from millrace.llm.words import byte_view, filled, slices, split_words, word_hashes

SHINGLE, SIMILARITY = 5, 0.8
BITS, BLOCKS = 64, 4
RADIUS = 2 * BLOCKS - 1
# each is a power of two or a sum of two, so that window sums take one more addition
LENGTHS = [5, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192]
# a change costs five shingles, and one shingle in nine may change: of 45 words at least 20 in a row stay, and more of longer items
PART_WORDS, PART_STEP = 12, 8
INDEX_ITEMS = 20_000
SLICE = 1 << 19
PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
MATCH_SCHEMA = "doc_id long, item_id long, start int, end int, similarity double"
RAW_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_DROPPED = np.zeros(256, bool)
_DROPPED[list(PUNCTUATION)] = True


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normal forms of all words that have one, and the text of each."""
    lowered = pc.utf8_lower(filled(texts))
    raw, bounds = byte_view(lowered)
    stays = ~_DROPPED[raw]
    ends = np.concatenate([[0], np.cumsum(stays)])[bounds].astype(np.int32)
    words = split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends),
                                                                         pa.py_buffer(raw[stays])]))
    return words.values, words.owner


def window_marks(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the fingerprint of the window that starts at each word.

    Sums over 1, 2, 4 ... words are built by doubling; every length is one of
    them or the sum of two.
    """
    sums = {1: np.unpackbits(feature_bits(hashes, BITS).reshape(-1)).reshape(-1, BITS)}
    size = 1
    while 2 * size <= min(max(lengths), len(hashes)):
        sums[2 * size] = sums[size][:-size] + sums[size][size:]
        size *= 2
    for length in lengths:
        if length > len(hashes):
            continue
        large = 1 << (length.bit_length() - 1)
        count = len(hashes) - length + 1
        total = sums[large][:count]
        if length > large:
            total = total + sums[length - large][large:large + count]
        yield length, np.packbits((total > length // 2).reshape(-1)).view(np.uint64)


@dataclass
class Shelf:
    """Fingerprints for one window length, with the item and the window's offset in it.

    With ``nearby``, block values one bit away are indexed too, which finds all
    fingerprints within ``RADIUS`` bits; without, those within ``BLOCKS - 1``.
    """

    length: int
    nearby: bool
    marks: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        parts = self.marks.view(np.uint16).reshape(-1, BLOCKS)
        near = np.concatenate([[0], 1 << np.arange(16 if self.nearby else 0)]).astype(np.uint16)
        self.order, self.bounds = [], []
        for block in range(BLOCKS):
            values = (parts[:, block, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            self.order.append((order // len(near)).astype(np.int64))
            self.bounds.append(np.searchsorted(values[order], np.arange((1 << 16) + 1)))

    def close(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``marks`` and fingerprints here that differ in few enough bits."""
        parts, found = marks.view(np.uint16).reshape(-1, BLOCKS), []
        radius = RADIUS if self.nearby else BLOCKS - 1
        for block in range(BLOCKS):
            filled_in = np.diff(self.bounds[block]) > 0
            places = np.flatnonzero(filled_in[parts[:, block]])
            first = self.bounds[block][parts[places, block]]
            count = self.bounds[block][parts[places, block].astype(np.int64) + 1] - first
            place = np.repeat(places, count)
            row = self.order[block][np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)]
            near = np.bitwise_count(marks[place] ^ self.marks[row]) <= radius
            found.append(np.column_stack([place[near], row[near]]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of the ``size`` words that start at each word."""
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    with np.errstate(over="ignore"):
        for step in range(size):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[step:step + len(rolled)]
    return rolled


def shingle_weights(words: list[str]) -> Counter:
    """Each shingle's occurrences times its letters."""
    weights: Counter = Counter()
    for at in range(len(words) - SHINGLE + 1):
        shingle = tuple(words[at:at + SHINGLE])
        weights[shingle] += sum(map(len, shingle))
    return weights


def similarity(one: Counter, other: Counter) -> float:
    """Common weight as a part of all weight."""
    common = sum((one & other).values())
    return common / max(1, sum(one.values()) + sum(other.values()) - common)


class ItemIndex:
    """Benchmark items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        words, owner = plain_words(pa.array([text for _, text in items], pa.string()))
        hashes, bounds = word_hashes(words), np.searchsorted(owner, np.arange(len(items) + 1))
        all_words = words.to_pylist()
        self.ids = [number for number, _ in items]
        self.words = [all_words[a:b] for a, b in zip(bounds, bounds[1:])]
        self.weights = [shingle_weights(one) for one in self.words]
        self.sizes = np.diff(bounds)
        rolled = shingle_hashes(hashes)
        self.shingles = np.unique(rolled[owner[:len(rolled)] == owner[SHINGLE - 1:]])
        self.short = {}
        for size in set(self.sizes.tolist()) & set(range(1, SHINGLE)):
            items = np.flatnonzero(self.sizes == size)
            self.short[size] = pd.DataFrame({"mark": shingle_hashes(hashes, size)[bounds[items]], "item": items})
        rows: dict[tuple[int, bool], list[tuple[np.uint64, int, int]]] = {}
        for item, (start, end) in enumerate(zip(bounds, bounds[1:])):
            size = int(end - start)
            if size < SHINGLE:
                continue
            length = max(known for known in LENGTHS if known <= size)
            windows = {(length, True): {0, size - length}}
            if size >= PART_WORDS + PART_STEP:
                windows[PART_WORDS, False] = {*range(0, size - PART_WORDS, PART_STEP), size - PART_WORDS}
            for kind, offsets in windows.items():
                marks = next(window_marks(hashes[start:end], [kind[0]]))[1]
                rows.setdefault(kind, []).extend((marks[offset], item, offset) for offset in sorted(offsets))
        self.shelves = [Shelf(*kind, *(np.array(column) for column in zip(*kept))) for kind, kept in sorted(rows.items())]

    def _sharing(self, rolled: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Numbers of the windows that hold any shingle of the benchmark; the others are like no item."""
        first = np.clip(start, 0, len(rolled))
        count = np.clip(start + self.sizes[item] - SHINGLE + 1, first, len(rolled)) - first
        window = np.repeat(np.arange(len(start)), count)
        held = rolled[np.arange(len(window)) + np.repeat(first - (np.cumsum(count) - count), count)]
        near = self.shingles[np.minimum(np.searchsorted(self.shingles, held), len(self.shingles) - 1)]
        return np.unique(window[near == held])

    def _whole(self, words: pa.Array, hashes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, start)`` of the first place of each item that is too short for shingles."""
        for size, items in self.short.items():
            rolled = shingle_hashes(hashes, size)
            at = np.flatnonzero((owner[:len(rolled)] == owner[size - 1:]) & np.isin(rolled, items["mark"]))
            places = pd.DataFrame({"text": owner[at], "mark": rolled[at], "start": at}).drop_duplicates(["text", "mark"])
            for text, item, start in places.merge(items, on="mark")[["text", "item", "start"]].itertuples(index=False):
                if words[start:start + size].to_pylist() == self.words[item]:
                    yield text, item, start

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """``(text, item, first word, word after the last, similarity)`` of the best place of each item.

        A window a word or two off has nearly the same fingerprint, so the
        places around a similar one are compared too.
        """
        if not self.shelves and not self.short:
            return []
        words, owner = plain_words(texts)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        hashes = word_hashes(words)
        for text, item, start in self._whole(words, hashes, owner):
            best[text, item] = (1.0, start, start + len(self.words[item]))
        rolled, waiting = shingle_hashes(hashes), set()
        for length, marks in window_marks(hashes, sorted({shelf.length for shelf in self.shelves})):
            for shelf in self.shelves:
                if shelf.length != length:
                    continue
                place, row = shelf.close(marks)
                item, start = shelf.items[row], place - shelf.offsets[row]
                chosen = self._sharing(rolled, start, item)
                waiting.update(zip(owner[place[chosen]].tolist(), item[chosen].tolist(), start[chosen].tolist()))
        tried = set()
        while waiting:
            further = set()
            for text, item, start in sorted(waiting):
                first, last = max(start, bounds[text]), min(start + len(self.words[item]), bounds[text + 1])
                alike = similarity(self.weights[item], shingle_weights(words[first:max(first, last)].to_pylist()))
                if alike >= SIMILARITY / 2:
                    further |= {(text, item, start - 1), (text, item, start + 1)}
                found = best.get((text, item), (0.0, 0, 0))
                if alike >= SIMILARITY and (alike, -first) > (found[0], -found[1]):
                    best[text, item] = (alike, first, last)
            tried |= waiting
            waiting = further - tried
        return [(text, item, start - bounds[text], end - bounds[text], alike)
                for (text, item), (alike, start, end) in sorted(best.items())]


def _character_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Code-point offsets of a range of normal words."""
    dropped = set(PUNCTUATION.decode())
    spans = [match.span() for match in RAW_WORD.finditer(text) if not dropped.issuperset(match.group())]
    return spans[start][0], spans[end - 1][1]


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items in sets of ``INDEX_ITEMS``; this bounds the index that a task holds at once."""
    part: list[tuple[int, str]] = []
    for item in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        part.append((item["item_id"], item["text"]))
        if len(part) == INDEX_ITEMS:
            yield ItemIndex(part)
            part = []
    yield ItemIndex(part)


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, similarity`` for each item found in each document."""
    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            for batch in slices(batches, limit=SLICE):
                ids, texts, rows = batch.column("doc_id"), batch.column("text"), []
                for text, item, first, last, alike in index.matches(texts):
                    start, end = _character_span(texts[text].as_py(), first, last)
                    rows.append((ids[text].as_py(), index.ids[item], start, end, alike))
                columns = list(zip(*rows)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "start", "end", "similarity"])

        return documents.select("doc_id", "text").mapInArrow(run, MATCH_SCHEMA)

    return reduce(DataFrame.unionAll, map(search, item_indexes(benchmark)))


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no item is found, with all their columns."""
    def clean(rows: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=SLICE):
                stays = np.ones(batch.num_rows, bool)
                stays[[match[0] for match in index.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(stays))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, item_indexes(benchmark), documents)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
