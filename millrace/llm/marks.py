"""A bit table of fixed size that tells which hashes of a large table are worth a closer look.

Hashes that share a bit by chance are marked too, so a mark only ever saves
work: what it lets through is still compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB in all, sent to every task
MARK_WORDS = 1 << 20


def mark_table(hashes: DataFrame) -> np.ndarray:
    """The table in which every hash of the one column (long) of ``hashes`` is marked."""
    value = F.col(hashes.columns[0])
    marks = hashes.groupBy(F.pmod(F.shiftright(value, 6), F.lit(MARK_WORDS)).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(MARK_WORDS, np.int64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (64-bit integers) are marked."""
    return (table[(hashes >> 6) % MARK_WORDS] >> (hashes & 63)) & 1 == 1
