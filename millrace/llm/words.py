"""Batch-wise text helpers for Arrow functions: bounded slices, words, lines.

Words are maximal runs of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice.

    Long texts would otherwise multiply a worker's memory; one text is never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts, "")


def flat_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a list array and the number of values in each list."""
    return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Words:
    """Words of several texts in order: ``owner`` is each word's text."""

    values: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])


def split_words(texts: pa.Array) -> Words:
    """All words of all texts, null counting as empty."""
    values, sizes = flat_lists(pc.ascii_split_whitespace(filled(texts)))
    real = pc.greater(pc.binary_length(values), 0)
    mask = real.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), sizes)[mask]
    return Words(values.filter(real), owner, np.bincount(owner, minlength=len(texts)))


def codes(values: pa.Array) -> np.ndarray:
    """A number for each value, equal for equal values of this array only."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (with the end)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def sums_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` in each range between neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers (the splitmix64 finaliser)."""
    x = np.asarray(values).astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(values: pa.Array, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of strings, equal in every process: each from all its bytes.

    The hash is a polynomial over the string's bytes modulo 2**64 with mixed
    byte values, finished by a mixing step with the length.  ``fold_case``
    treats A-Z as a-z.
    """
    raw, bounds = byte_view(values)
    if not len(values):
        return np.zeros(0, np.uint64)
    lengths = np.diff(bounds)
    out = np.zeros(len(values), np.uint64)
    table = mixed(np.arange(256) + 1)
    if fold_case:
        table[65:91] = table[97:123]
    order = np.argsort(-lengths, kind="stable")
    live = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    factor = np.uint64(0xD6E8FEB86659FD93)
    with np.errstate(over="ignore"):
        for step, count in enumerate(live):
            chosen = order[:count]
            out[chosen] = out[chosen] * factor + table[raw[bounds[chosen] + step]]
        return mixed(out + lengths.astype(np.uint64))
