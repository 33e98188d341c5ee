"""Streaming jobs over log and ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.fs import exists
from millrace.functions.paths import access_path_hour
from millrace.functions.times import day_text, from_seconds, seconds
from millrace.operators import etl, ledger, weblog
from millrace.sources.text import LINES_SCHEMA
from millrace.streaming.sinks import BatchPartitionSink, UpsertSink



def stream_lines(spark: SparkSession, path: str, fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(file_path, line)`` rows.

    ``fmt='parquet'`` reads tables that already have those columns;
    ``fmt='text'`` reads raw text files and takes the path from the file
    metadata.  ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "text":
        df = reader.text(path)
        return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return reader.schema(LINES_SCHEMA).parquet(path)


def event_time(ntz: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as an event-time instant (wall clock read as UTC).

    Watermarks need instants; reading the wall clock as UTC keeps hour
    windows on wall-clock hour boundaries whatever the session time zone.
    """
    return F.timestamp_seconds(seconds(ntz))


def wall_clock(instant: Column) -> Column:
    """Back from ``event_time`` to the wall-clock ``timestamp_ntz``."""
    return from_seconds(F.unix_seconds(instant))


def _start(df: DataFrame, sink, checkpoint: str, mode: str, once: bool, handler=None):
    """Start ``df`` into ``sink``; with ``once`` process what is there and wait.

    The running query is kept on ``sink.query`` so a continuous run can be
    watched and stopped.  ``handler`` replaces the sink as the per-batch
    function when the batch needs reshaping first.
    """
    if isinstance(sink, UpsertSink) and sink.schema is None:
        sink.schema = df.schema
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler or sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    sink.query = writer.start()
    if once:
        sink.query.awaitTermination()
    return sink


def page_views(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> UpsertSink:
    """Running valid views per page."""
    counts = weblog.page_views(lines)
    return _start(counts, UpsertSink(out, ["page"]), checkpoint, "update", once)


def hourly_views(lines: DataFrame, out: str, checkpoint: str, late: str = "30 hours",
                 once: bool = True) -> UpsertSink:
    """Valid views per wall-clock hour of the line time; lines up to ``late`` behind still count."""
    hits = (weblog.valid_hits(lines).where(F.col("ts").isNotNull())
            .select(event_time(F.col("ts")).alias("et"))
            .withWatermark("et", late))
    counts = (hits.groupBy(F.window("et", "1 hour")).agg(F.count(F.lit(1)).alias("n"))
                  .select(wall_clock(F.col("window.start")).alias("window_start"), "n"))
    return _start(counts, UpsertSink(out, ["window_start"]), checkpoint, "update", once)


def daily_distinct_ips(lines: DataFrame, out: str, checkpoint: str, late: str = "54 hours",
                       once: bool = True) -> UpsertSink:
    """Exact distinct addresses per day of line time.

    Each (day, address) pair passes once through a de-duplication kept in
    the checkpoint for ``late`` past its first sighting; the sink adds the
    new pairs of each batch to the stored per-day counts.  Time is that of the
    folder a line arrives in.  A day's lines arrive from its first hour until
    30 hours after its last, so pairs are remembered for a day and 30 hours.
    """
    pairs = (weblog.valid_hits(lines).where(F.col("ts").isNotNull())
             .select(day_text(F.col("ts")).alias("day"), "remote_addr",
                     event_time(F.coalesce(access_path_hour(F.col("file_path")), F.col("ts"))).alias("et"))
             .withWatermark("et", late)
             .dropDuplicatesWithinWatermark(["day", "remote_addr"]))
    sink = UpsertSink(out, ["day"], mode="add", values=["n"])
    sink.schema = "day string, n bigint"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sink(batch.groupBy("day").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return _start(pairs, sink, checkpoint, "append", once, handler=add_batch)


def browser_hourly(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> BatchPartitionSink:
    """Append browser counts per path day and hour; each batch writes only its own files."""
    sink = BatchPartitionSink(out, ["day", "hour"])

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(weblog.browser_hourly_views(batch), batch_id)

    return _start(lines, sink, checkpoint, "append", once, handler=write)


def read_browser_hourly(spark: SparkSession, out: str) -> DataFrame:
    """Current counts from ``browser_hourly`` output, summed over batches."""
    df = spark.read.schema("browser string, n bigint, day string, hour string, batch bigint").parquet(out)
    return df.groupBy("day", "hour", "browser").agg(F.sum("n").cast("bigint").alias("n"))


def etl_counts(lines: DataFrame, rules: list[etl.Rule], out: str, checkpoint: str,
               once: bool = True) -> UpsertSink:
    """Running parsed-line counts per log name."""
    records = etl.extract_records(etl.label_server_lines(lines), rules)
    counts = etl.line_counts(records)
    return _start(counts, UpsertSink(out, ["log_name"]), checkpoint, "update", once)


def _record_time(records: DataFrame) -> DataFrame:
    """Event time of a record: its file's day plus the file's hour label.

    Where the hour cannot be read, the day's last hour stands in, and where the
    day cannot be read either, that of the record's date, so that such records
    are not taken for late ones.
    """
    def at(day: str, hour: Column) -> Column:
        text = F.concat(F.col(day), F.lit(" "), hour, F.lit(":00:00 +0000"))
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))

    last = F.lit("23")
    return records.withColumn("et", F.coalesce(at("file_day", F.col("file_hour")), at("file_day", last),
                                               at("log_date", last), F.timestamp_seconds(F.lit(0))))


def record_dedup(lines: DataFrame, rules: list[etl.Rule], out: str, checkpoint: str,
                 late: str = "48 hours", once: bool = True) -> StreamingQuery:
    """Output each distinct (log_name, log_date, mark, fields) once, remembering keys for ``late``."""
    records = _record_time(etl.extract_records(etl.label_server_lines(lines), rules))
    unique = (records.withWatermark("et", late)
                     .dropDuplicatesWithinWatermark(etl.DAILY_KEY)
                     .select("log_date", "log_name", "server_id", "mark", "fields"))
    writer = (unique.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return q


ROUTE = ["file_hour", "log_date", "log_name"]


def server_log_etl(lines: DataFrame, rules: list[etl.Rule], out: str, checkpoint: str,
                   late: str = "48 hours", once: bool = True) -> BatchPartitionSink:
    """Incremental hourly ETL: distinct records appended under file_hour/log_date/log_name.

    Duplicates are removed across micro-batches by a de-duplication whose
    keys are kept in the checkpoint for ``late`` of event time (file day and
    hour), which bounds the state while covering re-sent copies.  A log that
    makes up most of a batch is written by several tasks.
    """
    records = _record_time(etl.extract_records(etl.label_server_lines(lines), rules))
    unique = (records.withWatermark("et", late)
                     .dropDuplicatesWithinWatermark(etl.RECORD_KEY)
                     .select(*etl.RECORD_KEY))
    return _start(unique, BatchPartitionSink(out, ROUTE), checkpoint, "append", once)


def read_server_log_etl(spark: SparkSession, out: str) -> DataFrame:
    """All records written by ``server_log_etl``; without rows while there are none."""
    schema = "server_id string, mark string, fields array<string>, file_hour string, log_date string, log_name string, batch bigint"
    rows = spark.read.schema(schema).parquet(out) if exists(spark, out) else spark.createDataFrame([], schema)
    return rows.select(*etl.RECORD_KEY)


def monthly_profit(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> UpsertSink:
    """Monthly sales, purchases, other costs and profit, updated as ledger lines arrive."""
    rows = ledger.ledger_rows(lines).withColumn("month", F.substr(F.col("day"), F.lit(1), F.lit(7)))
    money = ledger.money(rows)

    def total(name):
        return F.sum(F.when(F.col("ledger") == F.lit(name), money)).cast("bigint")

    per_month = (rows.groupBy("month")
                     .agg(total("sell").alias("sales"), total("purchase").alias("purchases"),
                          F.coalesce(total(ledger.COST_LEDGER), F.lit(0).cast("bigint")).alias("other"))
                     .withColumn("profit", F.col("sales") - F.col("purchases") - F.col("other")))
    return _start(per_month, UpsertSink(out, ["month"]), checkpoint, "update", once)


__all__ = ["stream_lines", "page_views", "hourly_views", "daily_distinct_ips", "browser_hourly",
           "read_browser_hourly", "etl_counts", "record_dedup", "server_log_etl", "read_server_log_etl", "monthly_profit"]
