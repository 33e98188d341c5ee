"""Hard negatives against a plain search with Python's integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.negatives import Mining, Residues, hard_negatives


def expected(rows, every, rules):
    usable = [(i, label, [math.floor(rules.scale * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        others = sorted((-score(vector, v), i, other) for i, other, v in usable if i != anchor)
        for positive, positive_id, _ in [row for row in others if row[2] == label][:rules.positives]:
            inside = [(i, -s) for s, i, other in others if other != label
                      and rules.least_percent * -positive <= -100 * s <= rules.most_percent * -positive]
            out += [(anchor, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(inside[:rules.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,rules", [(1.0, Mining()), (0.02, Mining(3, 4, 10, 100)), (90000.0, Mining(2, 2, 60, 99))])
def test_same_as_plain_search(spark, size, rules):
    source = random.Random(4)
    rows = [(i, source.randrange(4), [source.gauss(0.3, 1) * size for _ in range(6)]) for i in range(300)]
    # odd rows: missing values, infinite components, equal vectors, a label of its own, an empty and a short vector
    rows += [(300, None, [1.0] * 6), (305, 1, None), (310, 1, [1.0, None] + [0.0] * 4), (315, 2, [float("nan")] * 6),
             (320, 2, [float("inf")] * 6), (325, 9, [size] * 6), (330, 3, []), (335, 3, [size, size])]
    rows += [(400 + i, i % 3, [size, 0.5 * size, 0.0, 0.0, -size, size]) for i in range(30)]
    table = spark.createDataFrame([(v, i, label, "x") for i, label, v in rows],
                                  "embedding array<double>, vec_id long, label int, block string")
    found = hard_negatives(table.union(table.limit(40)), F.col("vec_id") % 5 == 0, rules).collect()
    assert sorted(tuple(row) for row in found) == expected(rows, 5, rules) and len(found) > 50


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("width,size", [(1, 3), (64, 200), (64, 2 ** 24), (3000, 1000)])
def test_residue_products_are_exact(width, size):
    source = np.random.default_rng(width)
    one, other = (source.integers(-size, size + 1, (20, width)) for _ in range(2))
    one[0], other[0], other[1] = size, size, -size
    residues = Residues(width, width * size * size)
    assert (residues.scores(residues.split(one), residues.split(other)) == one @ other.T).all()
