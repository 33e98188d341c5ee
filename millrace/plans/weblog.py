"""Web-log jobs: beacon traffic measures, written as text or partitioned tables."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.catalog import table
from millrace.fs import exists, files_below
from millrace.functions.paths import access_day
from millrace.operators import activity, combined, visitors, weblog
from millrace.session import run_dir
from millrace.sources.sinks import key_value_text, rebalance, write_ordered_text, write_text
from millrace.sources.text import scan_counts, scan_lines


def _beacon(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "beacon_lines").select("file_path", "line")


# --- named queries -----------------------------------------------------------

def beacon_hits(spark, data_dir):
    """Every beacon line parsed into a typed hit row with validity and path labels."""
    return weblog.parse_beacon_log(_beacon(spark, data_dir))


def beacon_page_views(spark, data_dir):
    """Valid hits per page."""
    return weblog.page_views(_beacon(spark, data_dir))


def beacon_client_views(spark, data_dir):
    """Valid hits per client operating system."""
    return weblog.client_views(_beacon(spark, data_dir))


def client_browser_views(spark, data_dir):
    """Valid hits per client type and browser."""
    return weblog.client_browser_views(_beacon(spark, data_dir))


def beacon_hourly_views(spark, data_dir):
    """Valid hits per clock hour of the line's own time."""
    return weblog.hourly_views(_beacon(spark, data_dir))


def beacon_browser_hourly(spark, data_dir):
    """Valid hits per browser, per day and hour folder."""
    return weblog.browser_hourly_views(_beacon(spark, data_dir))


def beacon_browser_daily(spark, data_dir):
    """Daily browser views, rolled up from hourly counts written as text and read back."""
    out = run_dir(spark, "beacon_browser_hourly")
    run_browser_hourly(spark, _beacon(spark, data_dir), out)
    return read_daily_browser_views(spark, out)


def distinct_ips_per_page(spark, data_dir):
    """Exact distinct addresses per page."""
    return weblog.distinct_ips(_beacon(spark, data_dir), "page")


def distinct_ips_per_hour(spark, data_dir):
    """Exact distinct addresses per clock hour."""
    return weblog.distinct_ips(_beacon(spark, data_dir), "hour")


def distinct_ips_total(spark, data_dir):
    """Exact distinct addresses over all valid hits."""
    return weblog.distinct_ips(_beacon(spark, data_dir))


def approx_distinct_ips_per_page(spark, data_dir):
    """Estimated distinct addresses per page."""
    return weblog.approx_distinct_ips(_beacon(spark, data_dir), "page")


def approx_distinct_ips_per_hour(spark, data_dir):
    """Estimated distinct addresses per clock hour."""
    return weblog.approx_distinct_ips(_beacon(spark, data_dir), "hour")


def approx_heavy_pages(spark, data_dir):
    """Pages with at least 1% of valid hits."""
    return weblog.heavy_pages(_beacon(spark, data_dir), 0.01)


def running_distinct_ips(spark, data_dir):
    """Distinct addresses with their byte-order position."""
    return weblog.running_distinct_ips(_beacon(spark, data_dir))


def ordered_page_views(spark, data_dir):
    """Page views with each page's byte-order position."""
    return weblog.ordered_page_views(_beacon(spark, data_dir))


def referrer_domain_views(spark, data_dir):
    """Valid hits per referring domain."""
    return weblog.referrer_domain_views(_beacon(spark, data_dir))


def referrer_domain_by_page(spark, data_dir):
    """Valid hits per landing page and referring domain."""
    return weblog.referrer_domain_views(_beacon(spark, data_dir), "page").select("page", "domain", "n")


def allowed_page_views(spark, data_dir):
    """Valid hits per allow-listed page (default prefix ``http://event.``)."""
    return weblog.allowed_page_views(_beacon(spark, data_dir))


def beacon_invalid_lines(spark, data_dir):
    """Failing lines per path day and reason."""
    return weblog.invalid_line_reasons(_beacon(spark, data_dir))


def late_beacon_lines(spark, data_dir):
    """Valid hits filed after their own hour, per path hour and line hour."""
    return weblog.late_hits(_beacon(spark, data_dir))


def daily_beacon_summary(spark, data_dir):
    """Lines, hits, distinct addresses and pages per path day."""
    return weblog.daily_summary(_beacon(spark, data_dir))


def top_pages_per_day(spark, data_dir):
    """The ten most viewed pages of each path day."""
    return weblog.top_pages_per_day(_beacon(spark, data_dir), 10)


def beacon_file_line_counts(spark, data_dir):
    """Per-file ingestion audit: labels, lines, empty lines, valid hits."""
    return weblog.file_line_counts(_beacon(spark, data_dir))


# --- jobs over raw files -------------------------------------------------------

def _lines(spark: SparkSession, source: DataFrame | str | Iterable[str]) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return scan_lines(spark, source)


def run_page_views(spark: SparkSession, source, out: str) -> None:
    """Write ``page<TAB>n`` lines; fails if ``out`` exists."""
    counts = weblog.page_views(_lines(spark, source))
    write_text(counts, out, key_value_text(F.col("page"), F.col("n")))


def run_client_views(spark: SparkSession, source, out: str) -> None:
    """Write ``client<TAB>n`` lines; fails if ``out`` exists."""
    counts = weblog.client_views(_lines(spark, source))
    write_text(counts, out, key_value_text(F.col("client_type"), F.col("n")))


def run_hourly_views(spark: SparkSession, source, out: str) -> None:
    """Write ``hour<TAB>n`` lines; fails if ``out`` exists."""
    counts = weblog.hourly_views(_lines(spark, source))
    write_text(counts, out, key_value_text(F.col("hour"), F.col("n")))


def run_ordered_page_views(spark: SparkSession, source, out: str) -> None:
    """Write ``page<TAB>n`` lines in page byte order as one ordered output."""
    counts = weblog.page_views(_lines(spark, source))
    write_ordered_text(counts, out, key_value_text(F.col("page"), F.col("n")), [F.col("page")])


def run_browser_hourly(spark: SparkSession, source, out: str) -> None:
    """Write ``browser<TAB>n`` text under ``day=<yy-MM-dd>/hour=<HH>`` folders.

    A rerun replaces only the day and hour partitions it produces.
    """
    counts = weblog.browser_hourly_views(_lines(spark, source))
    write_text(counts, out, key_value_text(F.col("browser"), F.col("n")), mode="overwrite",
               partition_by=["day", "hour"])


def read_daily_browser_views(spark: SparkSession, hourly_out: str) -> DataFrame:
    """Re-read hourly browser counts and sum them per day and browser.

    Lines without exactly two tab-separated fields, or with a count that is
    not an integer, are skipped.
    """
    counts = scan_counts(spark, hourly_out, key="browser",
                         schema="value string, day string, hour string")
    return weblog.daily_browser_views(counts).select("day", "browser", "n")


def run_browser_daily(spark: SparkSession, hourly_out: str, out: str) -> None:
    """Write ``browser<TAB>n`` text per ``day=`` folder from earlier hourly output."""
    daily = read_daily_browser_views(spark, hourly_out)
    write_text(daily, out, key_value_text(F.col("browser"), F.col("n")), mode="overwrite",
               partition_by=["day"])


def run_beacon_hits(spark: SparkSession, source, out: str) -> None:
    """Store parsed hits, invalid ones flagged, as Parquet partitioned by day and hour."""
    hits = rebalance(weblog.parse_beacon_log(_lines(spark, source)), ["day", "hour"])
    (hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "hour").parquet(out))


# --- combined access logs ------------------------------------------------------

def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "combined_lines").select("file_path", "line")


def combined_hits(spark, data_dir):
    """Combined log lines parsed into typed hits."""
    return combined.parse_combined_log(_combined(spark, data_dir))


def combined_page_views(spark, data_dir):
    """Valid combined-log hits per requested page."""
    return combined.page_views(_combined(spark, data_dir))


def combined_hourly_views(spark, data_dir):
    """Valid combined-log hits per clock hour."""
    return combined.hourly_views(_combined(spark, data_dir))


def combined_agent_views(spark, data_dir):
    """Valid combined-log hits per user agent (first two agent tokens)."""
    return combined.agent_views(_combined(spark, data_dir))


def combined_distinct_ips(spark, data_dir):
    """Distinct client addresses per page in combined logs."""
    return combined.distinct_ips(_combined(spark, data_dir))


def combined_referrer_domain_views(spark, data_dir):
    """Valid combined-log hits per referring domain."""
    return combined.referrer_domain_views(_combined(spark, data_dir))


def visitor_sessions(spark, data_dir):
    """Visits per client address, ended by pauses of more than 30 minutes."""
    return visitors.sessions(_beacon(spark, data_dir))


def active_addresses(spark, data_dir):
    """Addresses active each day and over the seven days up to it, estimated from stored hourly summaries."""
    path = run_dir(spark, "hourly-addresses")
    activity.add_summaries(_beacon(spark, data_dir), path)
    return activity.active_addresses(activity.read_summaries(spark, path))


def client_error_profile(spark, data_dir):
    """Requests and errors of every client address over both kinds of log."""
    return visitors.error_profile(_beacon(spark, data_dir), _combined(spark, data_dir))


# --- incremental ingest of hour folders --------------------------------------

INGEST_COLUMNS = ["file_path", "line", "valid", "day", "hour"]
MANIFEST_SCHEMA = "folder string, state string, batch bigint"


def folder_of(path_col):
    """The folder holding a file (the path without its last segment)."""
    return F.regexp_replace(path_col, "/[^/]*$", "")


def land_lines(lines: DataFrame, path: str) -> None:
    """Store lines by folder, so that a batch of folders reads only its own files."""
    rebalance(lines.withColumn("folder", folder_of(F.col("file_path"))), ["folder"]).write.partitionBy("folder").parquet(path)


def _load_hits(lines: DataFrame, table_path: str) -> None:
    """Parse whole folders of lines into the hits table, in place of the folders' earlier rows."""
    hits = weblog.parse_beacon_log(lines).select(*INGEST_COLUMNS, folder_of(F.col("file_path")).alias("folder"))
    (rebalance(hits, ["folder"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("folder").parquet(f"{table_path}/hits"))


def _record_folders(spark: SparkSession, table_path: str, folders: dict[str, str], batch_id: int) -> None:
    """Note in ``<table>/_manifest`` which folders are loaded, with the state of their files."""
    (spark.createDataFrame([(folder, state, batch_id) for folder, state in folders.items()], MANIFEST_SCHEMA)
          .coalesce(1).write.mode("append").parquet(f"{table_path}/_manifest"))


def _manifest(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The latest recorded state of each loaded folder (none for a new table)."""
    if not exists(spark, f"{table_path}/_manifest"):
        return {}
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_path}/_manifest")
    return {r["folder"]: r["state"] for r in rows.groupBy("folder").agg(F.max_by("state", "batch").alias("state")).collect()}


def ingest_beacon_folders(spark: SparkSession, lines: DataFrame, table_path: str, folders: list[str],
                          batch_id: int) -> None:
    """Load whole hour folders into the hits table, replacing any earlier load of them.

    The table has one partition per folder, written with dynamic partition
    overwrite, so a folder sent again replaces its own rows instead of adding
    to them, and no other folder's.  The folders are then
    recorded in ``<table>/_manifest`` with the batch id, which tells a
    restarted run what is already loaded.  Of lines stored by ``land_lines``,
    only the files of these folders are read.
    """
    folder = F.col("folder") if "folder" in lines.columns else folder_of(F.col("file_path"))
    _load_hits(lines.where(folder.isin(folders)), table_path)
    _record_folders(spark, table_path, dict.fromkeys(folders, ""), batch_id)


def ingest_beacon_files(spark: SparkSession, root: str, table_path: str) -> list[str]:
    """Load the folders below ``root`` whose log files are new or changed, and return their names.

    The manifest keeps the size and time of every loaded file, so a run lists all
    files but opens only those of folders that it has to load.
    """
    known, found = _manifest(spark, table_path), {}
    for file in sorted(files_below(spark, root)):
        found.setdefault(file.folder, []).append(f"{file.name}:{file.length}:{file.modified}")
    states = {folder: "\n".join(files) for folder, files in found.items()}
    changed = {folder: state for folder, state in states.items() if known.get(folder) != state}
    if changed:
        _load_hits(scan_lines(spark, list(changed), recursive=False), table_path)
        _record_folders(spark, table_path, changed, time.time_ns())
    return sorted(changed)


def loaded_folders(spark: SparkSession, table_path: str) -> set[str]:
    """Folders recorded as loaded (empty for a new table)."""
    return set(_manifest(spark, table_path))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The hits table; without rows if nothing is loaded yet."""
    schema = "file_path string, line string, valid boolean, day string, hour string"
    if not exists(spark, f"{table_path}/hits"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_path}/hits").select(*INGEST_COLUMNS)


def incremental_beacon_ingest(spark, data_dir, table_path=None):
    """Load the beacon hour folders two path days per batch, then send the first batch again.

    With the ``table_path`` of an earlier run, folders that it has loaded are passed over.
    """
    table_path = table_path or run_dir(spark, "incremental_beacon_ingest")
    landed = run_dir(spark, "landed-lines")
    land_lines(_beacon(spark, data_dir), landed)
    lines = spark.read.schema("file_path string, line string, folder string").parquet(landed)
    days = {}
    for row in lines.select("folder", access_day(F.col("file_path")).alias("day")).distinct().collect():
        days.setdefault(row["day"], []).append(row["folder"])
    order = sorted(days)
    batches = [sorted(folder for day in order[i:i + 2] for folder in days[day]) for i in range(0, len(order), 2)]
    done = loaded_folders(spark, table_path)
    for number, folders in enumerate([*batches, *batches[:1]]):
        resend = number == len(batches)
        todo = folders if resend else [f for f in folders if f not in done]
        if todo:
            ingest_beacon_folders(spark, lines, table_path, todo, number)
    return read_ingested(spark, table_path)


def referrer_domain_daily(spark, data_dir):
    """Valid beacon views per path day and referring domain."""
    return weblog.referrer_domain_views(_beacon(spark, data_dir), "day").select("day", "domain", "n")


def beacon_status_daily(spark, data_dir):
    """Beacon lines per path day and status code, errors included."""
    return weblog.status_daily(_beacon(spark, data_dir))


def new_returning_ips_daily(spark, data_dir):
    """Per path day, first-time and returning client addresses among valid hits."""
    return weblog.new_returning_ips_daily(_beacon(spark, data_dir))
