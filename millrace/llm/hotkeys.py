"""Joins with keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a key is frequent if it holds more than one in so many rows, so there are fewer frequent keys than this
SHARE = 1000


def join_by_key(rows: DataFrame, keyed: DataFrame, on: list[str], total: int, count: str = "n") -> DataFrame:
    """``rows`` with the columns of ``keyed``, which has one row for each key.

    ``keyed`` tells in the column ``count`` how many of the ``total`` rows have
    the key.  Rows with a frequent key stay where they are and the few frequent
    keys are sent to them; only the other rows are shuffled by key.
    """
    frequent = keyed.where(F.col(count) * SHARE > total)
    at_home = rows.join(F.broadcast(frequent), on)
    others = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti")
    return at_home.unionByName(others.join(keyed.where(F.col(count) * SHARE <= total), on))
