"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

A split pattern cuts each text into pieces; each distinct piece starts as
single bytes, and neighbours are merged in the order of a rank map until no
mergeable pair is left.  Each task encodes a piece once and reuses the result.
Decoding looks up each id's bytes and joins them.

A null text counts as empty and gives no ids.  Each input row gives one output
row, repeated rows included.  Texts are encoded whole; nothing is treated as a
special token.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.words import filled, slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# the split pattern published with the rank file
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 256
KEPT_CHUNKS = 400_000
NO_RANK = 1 << 40


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of ``<base64 bytes> <rank>``."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < NO_RANK:
        at = pairs.index(low)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], NO_RANK)
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_RANK)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, so that time stays near linear."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < size and (rank := ranks.get(piece[start:end[middle]])) is not None:
            heapq.heappush(waiting, (rank, start, end[middle]))

    for start in range(size):
        offer(start)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if middle == 0 or middle >= size or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        offer(start)
        if start:
            offer(before[start])
    out, start = [], 0
    while start < size:
        out.append(ranks[piece[start:end[start]]])
        start = end[start]
    return out


class _Chunks(dict):
    """Chunk text -> its number; a new chunk is encoded on first sight."""

    def __init__(self, add: Callable[[str], int]):
        super().__init__()
        self.add = add

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = self.add(chunk)
        return number


class Encoder:
    """Encodes many texts and remembers chunks: white space with the non-white run after it.

    No match of the split pattern crosses from a non-white to a white
    character, so chunks can be split by themselves.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.chunk, self.white_run = regex.compile(r"\s*\S+|\s+"), regex.compile(r"\s\s")
        self._forget()

    def _forget(self) -> None:
        self.ids: list[int] = []
        self.starts: list[int] = [0]
        self.plain = _Chunks(self._encode)
        self.spaced = _Chunks(lambda word: self._encode(" " + word))

    def _encode(self, chunk: str) -> int:
        for piece in self.split.findall(chunk):
            self.ids += merge(piece.encode(), self.ranks)
        self.starts.append(len(self.ids))
        return len(self.starts) - 2

    def _numbers(self, text: str) -> list[int]:
        if not text:
            return []
        if self.white_run.search(text):
            return list(map(self.plain.__getitem__, self.chunk.findall(text)))
        first, *rest = text.split(" ")
        numbers = list(map(self.spaced.__getitem__, rest))
        return [self.plain[first], *numbers] if first else numbers

    def encode(self, texts: list[str]) -> pa.ListArray:
        """A list of ids for each text."""
        if len(self.starts) > KEPT_CHUNKS:
            self._forget()
        each = [self._numbers(text) for text in texts]
        numbers = np.fromiter((n for one in each for n in one), np.int64)
        starts, ids = np.array(self.starts), np.array(self.ids, np.int32)
        sizes = starts[numbers + 1] - starts[numbers]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(starts[numbers] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        until = np.cumsum([0, *map(len, each)])
        bounds = np.concatenate([[0], ends])[until]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def _pieces(ranks: dict[bytes, int]) -> pa.Array:
    """Each id's bytes, at the id's place."""
    out: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        out[rank] = piece
    return pa.array(out, pa.binary())


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes of each list of ids."""
    flat = pieces.take(ids.flatten())
    ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else [0]
    lists = ids.offsets.to_numpy(zero_copy_only=False)
    bounds = np.asarray(ends, np.int32)[lists - lists[0]]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), flat.buffers()[2]])


def read_rank_file(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text.

    The rank map travels with the task, so its size is that of the file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_ranks(rank_file))
        for batch in slices(batches, limit=4 << 20):
            ids = encoder.encode(filled(batch.column("text")).to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that each row's ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(_ranks(rank_file))
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids,
                                              "decoded": join_pieces(ids, pieces)})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def digests(decoded: DataFrame) -> DataFrame:
    """Per row the number of ids and SHA-256 of the ids (little-endian, 32 bits each) and of the bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat, at = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy()
            at = at - at[0]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(at).astype(np.int64),
                "ids_sha256": [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(at, at[1:])],
                "decoded_sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column("decoded")]})

    return decoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document and return the digests of both results."""
    ranks = read_rank_file()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return digests(decode(encode(documents, ranks), ranks))
