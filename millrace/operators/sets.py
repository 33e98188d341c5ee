"""Set-style combinations of inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(inputs: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """All rows of several inputs as one bag, each tagged with its input's name.

    Columns are matched by name; a column missing from an input is null there.
    """
    if not inputs:
        raise ValueError("tagged_union needs at least one input")
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
