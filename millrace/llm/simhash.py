"""SimHash fingerprints: alike sequences of features differ in few bits."""

from __future__ import annotations

import numpy as np

from millrace.llm.words import mixed

# features whose votes fit a byte, and features that are worked on together
PIECE, FEATURES = 255, 4096


def feature_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Random bits of each feature, packed into bytes."""
    seeds = np.arange(bits // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        return mixed(hashes[:, None] ^ mixed(seeds)[None, :]).view(np.uint8)


def fingerprints(hashes: np.ndarray, lengths: np.ndarray, bits: int) -> np.ndarray:
    """One fingerprint (packed bits) for each sequence of features; lengths are at least one.

    A bit is set if more than half of the features have it set.  Votes are summed
    in single bytes, eight at a time, over pieces too short to overflow them.
    """
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return np.zeros((0, bits // 8), np.uint8)
    pieces = -(-lengths // PIECE)
    first = np.cumsum(pieces) - pieces
    place = np.arange(pieces.sum()) - np.repeat(first, pieces)
    bounds = np.append(np.repeat(np.cumsum(lengths) - lengths, pieces) + PIECE * place, lengths.sum())
    votes, start = np.empty((len(place), bits), np.uint8), 0
    while start < len(place):
        end = int(np.searchsorted(bounds, bounds[start] + FEATURES, side="right")) - 1
        each = np.unpackbits(feature_bits(hashes[bounds[start]:bounds[end]], bits), axis=1).view(np.uint64)
        votes[start:end] = np.add.reduceat(each, bounds[start:end] - bounds[start], axis=0).view(np.uint8)
        start = end
    total = np.add.reduceat(votes, first, axis=0, dtype=np.int32)
    return np.packbits(2 * total > lengths[:, None], axis=1)
