"""Server log ETL jobs: hourly routed records, daily merges and their reports."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.catalog import table
from millrace.fs import exists, write_file
from millrace.functions.regex import count_groups
from millrace.functions.text import trim_control
from millrace.operators import etl, players
from millrace.operators.parsers import Parser, marked_values, parse_lines
from millrace.session import run_dir
from millrace.sources.sinks import rebalance, write_text
from millrace.sources.text import scan_lines

ROUTE = ["file_hour", "log_date", "log_name"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[etl.Rule]]:
    lines = etl.label_server_lines(table(spark, data_dir, "server_lines").select("file_path", "line"))
    rules = etl.load_rules(table(spark, data_dir, "etl_rules"))
    return lines, rules


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, rules = _inputs(spark, data_dir)
    return etl.extract_records(lines, rules)


# --- named queries -----------------------------------------------------------

def server_records(spark, data_dir):
    """Extracted records before de-duplication, one per matched line."""
    return _records(spark, data_dir)


def hourly_server_log_etl(spark, data_dir):
    """De-duplicated records with their route (file hour, record date, log name)."""
    return etl.dedupe_hourly(_records(spark, data_dir))


def routed_record_lines(spark, data_dir):
    """The text line and route of every de-duplicated record."""
    return etl.record_lines(etl.dedupe_hourly(_records(spark, data_dir)))


def etl_line_counts(spark, data_dir):
    """Parsed lines per log name, before de-duplication."""
    return etl.line_counts(_records(spark, data_dir))


def etl_count_report(spark, data_dir):
    """Count report rows: log name padded to 70 characters, then its count."""
    return etl.count_report(etl.line_counts(_records(spark, data_dir)))


def unruled_server_lines(spark, data_dir):
    """Non-blank lines that give no record, per log name and reason."""
    lines, rules = _inputs(spark, data_dir)
    return etl.rejected_counts(etl.rejected_lines(lines, rules))


def etl_rule_coverage_hourly(spark, data_dir):
    """Share of non-blank server lines matched by their rule, per log name and file hour."""
    lines, rules = _inputs(spark, data_dir)
    return etl.rule_coverage(lines, rules)


def etl_rule_check(spark, data_dir):
    """Each rule's capturing groups, usability and governed line count."""
    lines = etl.label_server_lines(table(spark, data_dir, "server_lines").select("file_path", "line"))
    return etl.rule_check(table(spark, data_dir, "etl_rules"), lines)


def server_file_labels(spark, data_dir):
    """Per-file audit: path labels, lines and whether a usable rule applies."""
    lines, rules = _inputs(spark, data_dir)
    return etl.file_labels(lines, rules)


def daily_record_merge(spark, data_dir):
    """Hourly records merged into daily records."""
    return etl.merge_daily(_records(spark, data_dir))


def records_per_server_day(spark, data_dir):
    """Daily merged record counts per server and log."""
    return etl.records_per_server_day(_records(spark, data_dir))


def duplicate_server_records(spark, data_dir):
    """Per log: parsed, kept hourly and kept daily record counts."""
    return etl.duplicate_summary(_records(spark, data_dir))


def late_server_records(spark, data_dir):
    """Distinct records dated on another day than their file, counted."""
    return etl.late_records(_records(spark, data_dir))


# The rule group holding a chat message's text.
CHAT_LOG = "game.chat"
CHAT_MESSAGE_GROUP = 5


def chat_word_count(spark, data_dir):
    """Word frequencies in the messages of daily merged chat records."""
    daily = etl.merge_daily(_records(spark, data_dir))
    return etl.message_words(daily, CHAT_LOG, CHAT_MESSAGE_GROUP)


def marked_line_parser(line, log_name, file_day, file_hour):
    """Example user parser: ``<mark> <a>,<b>|<c>...`` into ``[mark, a, b, c, ...]``.

    The text after the mark is split on commas, pipes and tabs and a
    trailing semicolon is dropped.  Lines without a mark give None.
    """
    text = line.strip(" \t\r\n")
    if not text.startswith("s_ln=") or " " not in text:
        return None
    mark, rest = text.split(" ", 1)
    rest = rest.rstrip(";")
    return [mark, *re.split(r"[,|\t]", rest)]


def custom_parser_etl(spark, data_dir):
    """Hourly ETL with a Python line parser in place of the rules."""
    lines = etl.label_server_lines(table(spark, data_dir, "server_lines").select("file_path", "line"))
    return etl.dedupe_hourly(etl.apply_parser(lines, marked_line_parser))


def role_retention(spark, data_dir):
    """How many of each day's new player roles log in again on later days."""
    return players.role_retention(etl.merge_daily(_records(spark, data_dir)))


def cohort_revenue(spark, data_dir):
    """What each day's new player roles have paid by every later day."""
    return players.cohort_revenue(etl.merge_daily(_records(spark, data_dir)))


# Example of changed rules: richer logins and chats, and a rule for a log that has none.
PROPOSED_RULES = {
    "game.login": r"^(\S+) (.{19}),(\d+),(\d+),(\w+),(\d+)(;)$",
    "game.chat": r"^(\S+) (.{19})\t(\d+)\t(\w+)\t([^\t]*)(.*)$",
    "game.debug": r"^(DEBUG) (.{19}) (.*)()$",
}


def etl_rule_preview(spark, data_dir, proposed=None):
    """What changed rules would do to each log's records, before they go live.

    ``proposed`` maps log names to patterns, or is the path of a properties file.
    """
    lines, rules = _inputs(spark, data_dir)
    if isinstance(proposed, str):
        return etl.rule_preview(lines, rules, etl.properties_rules(spark, proposed))
    patterns = PROPOSED_RULES if proposed is None else proposed
    return etl.rule_preview(lines, rules, [etl.Rule(name, p, count_groups(spark, p)) for name, p in patterns.items()])


def server_revenue_daily(spark, data_dir):
    """Each game server's daily revenue per currency, every payment counted once."""
    return run_server_revenue(etl.merge_daily(_records(spark, data_dir)), run_dir(spark, "server-revenue"))


def run_player_profiles(daily: DataFrame, out: str) -> DataFrame:
    """Write the roles' activity of all logs as one table under ``out/activity``, and return the profiles made from it."""
    players.role_activity(daily).write.mode("overwrite").partitionBy("activity").parquet(f"{out}/activity")
    schema = "role string, server_id string, log_date string, level bigint, activity string"
    return players.role_profiles(daily.sparkSession.read.schema(schema).parquet(f"{out}/activity"))


def player_profiles(spark, data_dir):
    """One profile per player role from login, payment, chat and snapshot logs."""
    return run_player_profiles(etl.merge_daily(_records(spark, data_dir)), run_dir(spark, "player-profiles"))


def run_parser(lines: DataFrame, parser: Parser, out: str) -> DataFrame:
    """Parse lines with a user's ``parser(line, file_path)``, and return the lines that it fails on.

    The parser gets each line without spaces and control characters at its ends.
    Records go to ``out/kind=record`` as lists of texts, rejected lines to
    ``out/kind=rejected`` with file and error; both are written in one pass.
    """
    parsed = parse_lines(lines.withColumn("trimmed", trim_control(F.col("line"))), parser, ["trimmed", "file_path"])
    kind = F.when(F.col("error").isNotNull(), "rejected").when(F.col("record").isNotNull(), "record")
    (parsed.withColumn("kind", kind).where("kind is not null").drop("trimmed")
        .write.mode("overwrite").partitionBy("kind").parquet(out))
    schema = "file_path string, line string, error string, kind string"
    return lines.sparkSession.read.schema(schema).parquet(out).where("kind = 'rejected'").drop("kind")


def parser_rejected_lines(spark, data_dir):
    """Server log lines that a user's parser fails on, with file and error."""
    lines = table(spark, data_dir, "server_lines").select("file_path", "line")
    return run_parser(lines, marked_values, run_dir(spark, "parser"))


def run_server_revenue(daily: DataFrame, out: str) -> DataFrame:
    """Each server's daily revenue; payments whose amount is no decimal number go to ``out/unreadable``."""
    players.payments(daily).where("amount is null").drop("amount").write.mode("overwrite").parquet(f"{out}/unreadable")
    return players.server_revenue(daily)


# --- jobs over raw files -----------------------------------------------------

def run_hourly_etl(spark: SparkSession, paths: str | Iterable[str], out: str, rules: DataFrame,
                   reducers: int | None = None, parser=None) -> DataFrame:
    """Turn raw server log files into routed, de-duplicated record files.

    ``paths`` is a comma-separated list of paths or globs.  Records are
    written as text lines (fields joined by TAB, ``!``, mark) under
    ``records/file_hour=../log_date=../log_name=..``; a rerun replaces only the
    partitions it writes.  The per-log count report goes to ``counter/file``.
    ``reducers`` sets the number of output tasks.  With a ``parser`` in place of
    the rules, the lines that it fails on go to ``rejected`` with file and error.
    Returns the per-log counts.
    """
    lines = etl.label_server_lines(scan_lines(spark, paths))
    rule_list = etl.load_rules(rules)
    if parser:
        held = parse_lines(lines, parser, etl.PARSER_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
        records = etl.parsed_records(held)
    else:
        held = records = etl.extract_records(lines, rule_list).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if parser:
            held.where("error is not null").select("file_path", "line", "error").write.mode("overwrite").parquet(f"{out}/rejected")
        routed = etl.record_lines(etl.dedupe_hourly(records))
        if reducers:
            routed = routed.repartition(reducers, *ROUTE)
            routed.select(F.col("line").alias("value"), *ROUTE).write.mode("overwrite") \
                  .option("partitionOverwriteMode", "dynamic").partitionBy(*ROUTE).text(f"{out}/records")
        else:
            write_text(routed, f"{out}/records", F.col("line"), mode="overwrite", partition_by=ROUTE)
        counts = etl.line_counts(records).collect()
        counts = spark.createDataFrame(counts, "log_name string, n bigint")  # one row for each log
        write_count_report(counts, f"{out}/counter/file")
        return counts
    finally:
        held.unpersist()


def write_count_report(counts: DataFrame, path: str) -> None:
    """Write the header line, then one padded line per log name, to the file ``path``."""
    rows = etl.count_report(counts).orderBy("log_name").collect()
    write_file(counts.sparkSession, path, "".join(f"{line}\n" for line in [etl.REPORT_HEADER, *(r.report_line for r in rows)]))


def write_rejected(spark: SparkSession, lines: DataFrame, rules: list[etl.Rule], path: str) -> None:
    """Write rejected lines with their path and reason, partitioned by reason."""
    (etl.rejected_lines(lines, rules).write.mode("overwrite")
        .partitionBy("reason").parquet(path))


def run_daily_merge(spark: SparkSession, records: DataFrame, out: str) -> None:
    """Write daily records under ``log_date=../log_name=..``; re-merging a day replaces that day."""
    daily = etl.merge_daily(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one write per day replaces the day's folder with all its logs
        for row in daily.select("log_date").distinct().collect():
            day = daily.where(F.col("log_date").eqNullSafe(F.lit(row["log_date"]))).drop("log_date")
            (rebalance(day, ["log_name"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
                .partitionBy("log_name").parquet(f"{out}/log_date={row['log_date']}"))
    finally:
        daily.unpersist()


DAILY_SCHEMA = ("server_id string, mark string, fields array<string>, "
                "log_date string, log_name string")


def upsert_daily(spark: SparkSession, table_path: str, new_records: DataFrame) -> None:
    """Merge new records into the daily table keyed by (log_name, log_date, mark, fields).

    Keys already stored are left as they are; new keys are appended to
    their day's partition.  Only the stored days present in the batch are
    read (partition pruning on ``log_date``), and no existing file is
    rewritten, so other days are never touched.
    """
    batch = new_records.select("log_date", "log_name", "server_id", "mark", "fields") \
                       .dropDuplicates(etl.DAILY_KEY)
    if exists(spark, table_path):
        # The days of one delivery are few (bounded by the hours it covers),
        # so they become a literal filter that prunes stored partitions.
        days = [r["log_date"] for r in batch.select("log_date").distinct().collect()]
        stored = spark.read.schema(DAILY_SCHEMA).parquet(table_path).where(F.col("log_date").isin(days))
        batch = batch.join(stored.select(*etl.DAILY_KEY), etl.DAILY_KEY, "left_anti")
    (rebalance(batch, ["log_date", "log_name"])
          .write.mode("append").partitionBy("log_date", "log_name").parquet(table_path))


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily records table, partition columns kept as text."""
    return spark.read.schema(DAILY_SCHEMA).parquet(table_path) \
                .select("log_date", "log_name", "server_id", "mark", "fields")


def daily_records_upsert(spark, data_dir):
    """Merge each day's hourly files into a daily table, deliveries arriving latest day first.

    The merge keeps the first stored copy of a key, so the final table does
    not depend on the order or grouping of deliveries.
    """
    records = _records(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{run_dir(spark, 'daily_records_upsert')}/daily"
    days = sorted((r["file_day"] for r in records.select("file_day").distinct().collect()), reverse=True)
    try:
        for day in days:
            upsert_daily(spark, path, records.where(F.col("file_day") == day))
    finally:
        records.unpersist()
    return read_daily(spark, path) if days else etl.dedupe_hourly(records).drop("file_hour")
