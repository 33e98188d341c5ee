"""Raw ledger lines into typed rows, monthly totals and profit.

Ledger files are headerless and comma separated, under ``biz/<ledger>/``:
purchases and sales hold ``id,quantity,price,yyyy-MM-dd`` (price in cents),
other costs ``yyyy-MM-dd,amount``.  A trailing carriage return is dropped,
tabs separate like commas and trailing empty fields are dropped.  Lines that
do not read cleanly are quarantined, never guessed at.  Money is 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.paths import ledger_name
from millrace.functions.text import split_dropping_trailing, to_long

TRADE_LEDGERS = ["purchase", "sell"]
COST_LEDGER = "other"


def _real_date(c: Column) -> Column:
    return c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Every line with its ledger, a ``good`` flag and the typed fields of good lines."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    f = split_dropping_trailing(text, "[\\t,]")
    ledger = ledger_name(F.col("file_path"))
    n = F.size(f)
    q, p, ident = to_long(F.get(f, 1), "-?"), to_long(F.get(f, 2), "-?"), to_long(F.get(f, 0), "-?")
    amount = to_long(F.get(f, 1), "-?")
    trade_ok = (ledger.isin(TRADE_LEDGERS) & (n == 4) & ident.isNotNull() & q.isNotNull() & p.isNotNull()
                & _real_date(F.get(f, 3)))
    cost_ok = (ledger == F.lit(COST_LEDGER)) & (n == 2) & _real_date(F.get(f, 0)) & amount.isNotNull()
    good = F.coalesce(trade_ok | cost_ok, F.lit(False))
    is_trade = ledger.isin(TRADE_LEDGERS)
    return lines.select(
        "file_path", "line",
        ledger.alias("ledger"),
        good.alias("good"),
        F.when(good & is_trade, ident).alias("id"),
        F.when(good & is_trade, q).alias("quantity"),
        F.when(good & is_trade, p).alias("price"),
        F.when(good & ~is_trade, amount).alias("amount"),
        F.when(good, F.when(is_trade, F.get(f, 3)).otherwise(F.get(f, 0))).alias("day"))


def ledger_rows(lines: DataFrame) -> DataFrame:
    """Good lines as ``(ledger, id, quantity, price, amount, day)``."""
    return parse_ledger(lines).where("good").select("ledger", "id", "quantity", "price", "amount", "day")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read, exactly as stored, with their file."""
    return parse_ledger(lines).where(~F.col("good")).select("file_path", "line")


def money(rows: DataFrame) -> Column:
    """A good line's money; null, and so in no total, if quantity times price exceeds 64 bits."""
    return F.when(F.col("ledger") == F.lit(COST_LEDGER), F.col("amount")) \
            .otherwise(F.try_multiply("quantity", "price"))


def ledger_totals(rows: DataFrame) -> DataFrame:
    """``(ledger, month, rows, total)`` per ledger and month of good rows."""
    return (rows.withColumn("month", F.substr(F.col("day"), F.lit(1), F.lit(7)))
                .groupBy("ledger", "month")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum(money(rows)).cast("bigint").alias("total")))


def combine_profit(totals: DataFrame) -> DataFrame:
    """Per month: sales, purchases, other (0 when absent) and profit from ledger totals.

    A month without sales (or purchases) has null sales (or purchases) and a
    null profit.
    """
    def pick(name):
        return F.max(F.when(F.col("ledger") == F.lit(name), F.col("total")))

    per_month = totals.groupBy("month").agg(pick("sell").alias("sales"), pick("purchase").alias("purchases"),
                                            pick(COST_LEDGER).alias("_other"))
    return per_month.select("month", "sales", "purchases",
                            F.coalesce(F.col("_other"), F.lit(0)).cast("bigint").alias("other"),
                            (F.col("sales") - F.col("purchases") - F.coalesce(F.col("_other"), F.lit(0)))
                            .cast("bigint").alias("profit"))


def monthly_profit(lines: DataFrame) -> DataFrame:
    """Profit per month of raw ledger lines."""
    return combine_profit(ledger_totals(ledger_rows(lines)))


def profit_for_month(lines: DataFrame, month: str) -> DataFrame:
    """One row of totals and profit for lines whose date text starts with ``month``."""
    rows = ledger_rows(lines).where(F.col("day").startswith(F.lit(month)))

    def total(name):
        return F.sum(F.when(F.col("ledger") == F.lit(name), money(rows))).cast("bigint")

    agg = rows.agg(total("sell").alias("sales"), total("purchase").alias("purchases"),
                   F.coalesce(total(COST_LEDGER), F.lit(0).cast("bigint")).alias("other"))
    return agg.select(F.lit(month).alias("month"), "sales", "purchases", "other",
                      (F.col("sales") - F.col("purchases") - F.col("other")).alias("profit"))
