"""Micro-batch sinks that can be replayed safely."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.fs import children, exists, files_below, remove
from millrace.operators.skew import PART, heavy_keys, split_rows
from millrace.session import shuffle_partitions


@dataclass(frozen=True)
class Run:
    """A folder with the rows of the batches ``first`` to ``last``, one row for each key."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run-{self.first}-{self.last}"


class UpsertSink:
    """A keyed result table kept up to date from micro-batches.

    Each batch is written as a small run of its own, so the bytes written follow
    the batch and not the table.  A new run is merged with the runs before it as
    long as these are no larger than what is merged already.  So a row is
    rewritten only when its run at least doubles, and few runs are left to read.

    With ``mode='replace'`` a key's row of the latest run counts (for ``update``
    output of a streaming aggregation); with ``mode='add'`` the ``values`` columns
    are summed.  A batch that is sent again after a stop is passed over if it is
    stored completely, and else written again.  Keys match null-safely.

    Merged runs stay for the length of one more batch, for readers that have
    already started, and are then removed if this sink wrote them itself.
    """

    def __init__(self, path: str, keys: list[str], mode: str = "replace", values: list[str] | None = None):
        self.path, self.keys, self.mode, self.values = path.rstrip("/"), keys, mode, values or []
        self.query = None  # the streaming query feeding this sink, once started
        self.schema = None  # of the table while no batch has brought any row
        self._written: set[Run] = set()
        self._merged: list[Run] = []

    def runs(self, spark: SparkSession) -> list[Run]:
        """The complete runs that make up the table, oldest first."""
        names = [re.fullmatch(r"run-(\d+)-(\d+)", name) for name in children(spark, self.path)]
        found = sorted((Run(int(name[1]), int(name[2])) for name in names if name), key=lambda run: (run.first, -run.last))
        out: list[Run] = []
        for run in found:
            if (not out or run.last > out[-1].last) and exists(spark, f"{self.path}/{run.name}/_SUCCESS"):
                out.append(run)
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for run in self._merged:
            remove(spark, f"{self.path}/{run.name}")
        self._merged = []
        runs = self.runs(spark)
        if runs and runs[-1].last >= batch_id:
            return
        self._write(batch, Run(batch_id, batch_id))
        self._compact(spark, [*runs, Run(batch_id, batch_id)])

    def _write(self, rows: DataFrame, run: Run) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{run.name}")
        self._written.add(run)

    def _compact(self, spark: SparkSession, runs: list[Run]) -> None:
        """Merge the newest runs, back to the first one that is larger than all after it."""
        size = lambda run: sum(file.length for file in files_below(spark, f"{self.path}/{run.name}"))
        start, total = len(runs) - 1, size(runs[-1])
        while start > 0 and (before := size(runs[start - 1])) <= total:
            start, total = start - 1, total + before
        if start < len(runs) - 1:
            self._write(self._table(spark, runs[start:]), Run(runs[start].first, runs[-1].last))
            self._merged = [run for run in runs[start:] if run in self._written]
            self._written.difference_update(self._merged)

    def _table(self, spark: SparkSession, runs: list[Run]) -> DataFrame:
        parts = [spark.read.parquet(f"{self.path}/{run.name}").withColumn("_run", F.lit(run.last)) for run in runs]
        rows = reduce(DataFrame.unionByName, parts)
        if self.mode == "add":
            return rows.groupBy(*self.keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in self.values])
        columns = parts[0].drop("_run").columns
        latest = F.max_by(F.struct(*[c for c in columns if c not in self.keys]), "_run").alias("_row")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*").select(*columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table; without rows while no batch is stored."""
        runs = self.runs(spark)
        return self._table(spark, runs) if runs else spark.createDataFrame([], self.schema)


class BatchPartitionSink:
    """Append each micro-batch's rows under ``<partitions>/batch=<id>``.

    The batch id is part of the partition path and written with dynamic
    partition overwrite, so replaying a batch rewrites exactly its own files
    and never writes a partition twice.  The rows of a partition are written by
    one task, or by several if it holds a large part of the batch.
    """

    def __init__(self, path: str, partition_by: list[str]):
        self.path, self.partition_by = path.rstrip("/"), partition_by
        self.query = None  # the streaming query feeding this sink, once started

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"_place": F.xxhash64(*self.partition_by), "_row": F.xxhash64(*batch.columns)})
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # the stream's state is updated once
        try:
            spread = split_rows(rows, heavy_keys(rows.select("_place"), "_place", rows.count()), "_place", "_row")
            (spread.repartition(shuffle_partitions(rows.sparkSession), "_place", PART).drop("_place", "_row", PART).withColumn("batch", F.lit(batch_id))
                   .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy(*self.partition_by, "batch").parquet(self.path))
        finally:
            rows.unpersist()
