"""Ledger jobs: typed rows, quarantine, monthly totals and profit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import table
from millrace.operators import ledger
from millrace.sources.text import scan_lines

# The month the single-month profit report covers unless told otherwise.
DEFAULT_MONTH = "2025-01"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ledger_lines").select("file_path", "line")


def ledger_rows(spark, data_dir):
    """Good ledger lines as typed rows."""
    return ledger.ledger_rows(_lines(spark, data_dir))


def bad_ledger_lines(spark, data_dir):
    """Ledger lines that cannot be read."""
    return ledger.bad_lines(_lines(spark, data_dir))


def monthly_ledger_totals(spark, data_dir):
    """Good lines and money total per ledger and month."""
    return ledger.ledger_totals(ledger.ledger_rows(_lines(spark, data_dir)))


def monthly_profit(spark, data_dir):
    """Sales minus purchases minus other costs, per month."""
    return ledger.monthly_profit(_lines(spark, data_dir))


def profit_for_month(spark, data_dir, month: str = DEFAULT_MONTH):
    """Totals and profit of one month."""
    return ledger.profit_for_month(_lines(spark, data_dir), month)


def run_monthly_profit(spark: SparkSession, paths: str | Iterable[str], out: str) -> DataFrame:
    """Read raw ledger files, quarantine bad lines, total each ledger, then combine.

    Writes ``bad/`` (bad lines with their file), ``totals/ledger=<name>/``
    (each ledger's monthly totals, computed independently) and ``profit/``
    once all three ledgers' totals exist.  Returns the profit rows.
    """
    parsed = ledger.parse_ledger(scan_lines(spark, paths)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("not good").select("file_path", "line").write.mode("overwrite").parquet(f"{out}/bad")
        rows = parsed.where("good").select("ledger", "id", "quantity", "price", "amount", "day")
        for name in ledger.TRADE_LEDGERS + [ledger.COST_LEDGER]:
            part = rows.where(rows.ledger == name)
            ledger.ledger_totals(part).write.mode("overwrite").parquet(f"{out}/totals/ledger={name}")
    finally:
        parsed.unpersist()
    totals = spark.read.schema("month string, rows bigint, total bigint, ledger string").parquet(f"{out}/totals")
    profit = ledger.combine_profit(totals)
    profit.write.mode("overwrite").parquet(f"{out}/profit")
    return spark.read.parquet(f"{out}/profit")
