"""Named streaming queries: each reads its table as a stream to the end and returns the final result."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.catalog import table
from millrace.operators import etl
from millrace.session import run_dir
from millrace.streaming import jobs


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _lines(spark, data_dir, name):
    # The streaming file source lists a folder or a glob; a one-item glob
    # selects the table's file without reading its neighbours.
    return jobs.stream_lines(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]")


def _rules(spark, data_dir):
    return etl.load_rules(table(spark, data_dir, "etl_rules"))


def streaming_page_views(spark, data_dir):
    """Running views per page over beacon lines read as a stream."""
    out, cp = _run(spark, "streaming_page_views")
    return jobs.page_views(_lines(spark, data_dir, "beacon_lines"), out, cp).read(spark).select("page", "n")


def streaming_hourly_views(spark, data_dir):
    """Hourly views over beacon lines read as a stream."""
    out, cp = _run(spark, "streaming_hourly_views")
    return jobs.hourly_views(_lines(spark, data_dir, "beacon_lines"), out, cp).read(spark) \
               .select("window_start", "n")


def streaming_daily_distinct_ips(spark, data_dir):
    """Distinct addresses per day of line time over beacon lines read as a stream."""
    out, cp = _run(spark, "streaming_daily_distinct_ips")
    return jobs.daily_distinct_ips(_lines(spark, data_dir, "beacon_lines"), out, cp).read(spark).select("day", "n")


def streaming_browser_hourly(spark, data_dir):
    """Browser counts per path day and hour, appended batch by batch."""
    out, cp = _run(spark, "streaming_browser_hourly")
    jobs.browser_hourly(_lines(spark, data_dir, "beacon_lines"), out, cp)
    return jobs.read_browser_hourly(spark, out).select("day", "hour", "browser", "n")


def streaming_etl_counts(spark, data_dir):
    """Parsed-line counts per log name over server lines read as a stream."""
    out, cp = _run(spark, "streaming_etl_counts")
    return jobs.etl_counts(_lines(spark, data_dir, "server_lines"), _rules(spark, data_dir), out, cp) \
               .read(spark).select("log_name", "n")


def streaming_record_dedup(spark, data_dir):
    """Each distinct server record once, from server lines read as a stream."""
    out, cp = _run(spark, "streaming_record_dedup")
    jobs.record_dedup(_lines(spark, data_dir, "server_lines"), _rules(spark, data_dir), out, cp)
    return spark.read.parquet(out).select("log_date", "log_name", "server_id", "mark", "fields")


def streaming_server_log_etl(spark, data_dir):
    """Incremental ETL of server lines read as a stream."""
    out, cp = _run(spark, "streaming_server_log_etl")
    jobs.server_log_etl(_lines(spark, data_dir, "server_lines"), _rules(spark, data_dir), out, cp)
    return jobs.read_server_log_etl(spark, out)


def streaming_monthly_profit(spark, data_dir):
    """Monthly profit over ledger lines read as a stream."""
    out, cp = _run(spark, "streaming_monthly_profit")
    return jobs.monthly_profit(_lines(spark, data_dir, "ledger_lines"), out, cp).read(spark) \
               .select("month", "sales", "purchases", "other", "profit")
