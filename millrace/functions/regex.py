"""Facts about regular-expression rules, as the engine that runs them sees them."""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


def count_groups(spark: SparkSession, pattern: str | None) -> int | None:
    """Number of capturing groups in a Java pattern, or None if it does not compile."""
    if pattern is None:
        return None
    try:
        return spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern).matcher("").groupCount()
    except IllegalArgumentException:
        return None
