"""Beacon access-log parsing and the traffic measures computed from it.

A beacon line looks like (two double spaces, before ``"GET`` and the status)::

    "<addr>" [dd/MMM/yyyy:HH:mm:ss +0800]  "GET /px.gif?browserType=<b>&clientType=<c>&referrer=<r>&t=<ms> HTTP/1.0"  <status> "<page>"

After trailing spaces are removed the line is split on single spaces; a hit is
valid when there are exactly ten tokens and token 8 is an integer below 400.
Address (token 0) and page (token 9) keep their double quotes.  Token 5 is
split on ``&`` and its pieces 0, 1 and 2 give browser, client type and
referrer by position: the text after the first ``=``, or the whole piece.

Every measure below is a plain aggregation over the parsed hits, so Spark
combines partial counts on the map side before shuffling on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.paths import access_day, access_hour, access_path_hour
from millrace.functions.text import after_first, referrer_domain, rtrim_spaces, to_int, trim_control, with_once
from millrace.functions.times import hour_key, hour_start, hours_between, parse_log_time
from millrace.operators.frequent import exact_frequent
from millrace.operators.ordering import number_in_order, top_k

def beacon_tokens(line_col: str = "line"):
    """The line's tokens: split on single spaces after trailing spaces are removed."""
    return F.split(rtrim_spaces(F.col(line_col)), " ")


def parse_beacon_log(lines: DataFrame, line_col: str = "line", path_col: str = "file_path") -> DataFrame:
    """Parse ``(file_path, line)`` rows into hit rows, one per input row.

    Lines without ten tokens keep their path labels but have null fields and
    ``valid = false``; nothing is dropped here.
    """
    tokens = beacon_tokens(line_col)
    staged = with_once(lines, "_t", tokens).withColumn("_ten", F.size("_t") == 10)
    staged = staged.withColumn("_p", F.when(F.col("_ten"), F.split(F.rtrim(F.get(F.col("_t"), 5), F.lit("&")), "&")))
    return (staged
            .select(
                F.col(path_col).alias("file_path"),
                F.col(line_col).alias("line"),
                F.when(F.col("_ten"), F.get(F.col("_t"), 0)).alias("remote_addr"),
                F.when(F.col("_ten"), parse_log_time(F.substr(F.get(F.col("_t"), 1), F.lit(2)))).alias("ts"),
                F.when(F.col("_ten"), to_int(F.get(F.col("_t"), 8))).alias("status"),
                F.when(F.col("_ten"), F.get(F.col("_t"), 9)).alias("page"),
                after_first(F.get(F.col("_p"), 0)).alias("browser"),
                after_first(F.get(F.col("_p"), 1)).alias("client_type"),
                after_first(F.get(F.col("_p"), 2)).alias("referrer"),
                access_day(F.col(path_col)).alias("day"),
                access_hour(F.col(path_col)).alias("hour"),
                F.coalesce(F.col("_ten") & (to_int(F.get(F.col("_t"), 8)) < 400), F.lit(False)).alias("valid"),
            ))


def valid_hits(lines: DataFrame) -> DataFrame:
    """Parsed hits that pass validation."""
    return parse_beacon_log(lines).where("valid")


def count_by(hits: DataFrame, *keys: str) -> DataFrame:
    """Number of rows per key (a null key is its own group)."""
    return hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def page_views(lines: DataFrame) -> DataFrame:
    """Valid hits per page (page text exact, quotes kept)."""
    return count_by(valid_hits(lines).select("page"), "page")


def client_views(lines: DataFrame) -> DataFrame:
    """Valid hits per client operating system."""
    return count_by(valid_hits(lines).select("client_type"), "client_type")


def client_browser_views(lines: DataFrame) -> DataFrame:
    """Valid hits per (client type, browser) pair, nulls and blanks included."""
    return count_by(valid_hits(lines).select("client_type", "browser"), "client_type", "browser")


def hourly_views(lines: DataFrame) -> DataFrame:
    """Valid hits per ``yyyyMMddHH`` of the time written in the line.

    Hits whose time cannot be read are left out of this measure only.
    """
    return count_by(valid_hits(lines).where(F.col("ts").isNotNull())
                    .select(hour_key(F.col("ts")).alias("hour")), "hour")


def browser_hourly_views(lines: DataFrame) -> DataFrame:
    """Valid hits per browser for each day and hour folder the files sit in.

    Browsers that are blank after trimming control characters are dropped.
    """
    hits = valid_hits(lines).where(trim_control(F.col("browser")) != F.lit(""))
    return count_by(hits.select("day", "hour", "browser"), "day", "hour", "browser")


def daily_browser_views(hourly_counts: DataFrame) -> DataFrame:
    """Roll hourly ``(day, hour, browser, n)`` counts up to days."""
    return hourly_counts.groupBy("day", "browser").agg(F.sum("n").cast("bigint").alias("n"))


def distinct_ips(lines: DataFrame, *by: str) -> DataFrame:
    """Exact number of distinct addresses among valid hits, per key or overall."""
    hits = valid_hits(lines)
    if "hour" in by:
        hits = hits.where(F.col("ts").isNotNull()).withColumn("hour", hour_key(F.col("ts")))
    return hits.groupBy(*by).agg(F.count_distinct("remote_addr").alias("n"))


def approx_distinct_ips(lines: DataFrame, *by: str, lg_k: int = 13) -> DataFrame:
    """Estimated distinct addresses per key with a HyperLogLog sketch of ``2**lg_k`` slots.

    Uses Spark's DataSketches HLL aggregate: a key with few addresses keeps
    an exact list of their hashes (so small counts are exact), and a large
    one a fixed-size sketch (``lg_k = 13`` gives about 1.2% relative standard
    error in 4 KB), so memory per key is bounded whatever the traffic.
    Sketches from different tasks merge before the final estimate.
    """
    hits = valid_hits(lines)
    if "hour" in by:
        hits = hits.where(F.col("ts").isNotNull()).withColumn("hour", hour_key(F.col("ts")))
    return hits.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("remote_addr", lg_k)).alias("n"))


def running_distinct_ips(lines: DataFrame) -> DataFrame:
    """Each distinct valid address with its 1-based position in byte order.

    The largest position is the number of distinct addresses.  Numbering is
    done per range partition plus offsets, so it does not depend on how the
    input is split and never gathers all addresses in one task.
    """
    addrs = valid_hits(lines).select("remote_addr").distinct()
    return number_in_order(addrs, "remote_addr", "n").select("remote_addr", "n")


def ordered_page_views(lines: DataFrame) -> DataFrame:
    """Page views with each page's position when pages are sorted by their bytes."""
    return number_in_order(page_views(lines), "page", "position").select("position", "page", "n")


def referrer_domain_views(lines: DataFrame, *by: str) -> DataFrame:
    """Valid hits per referring domain (optionally also per other keys)."""
    hits = valid_hits(lines).withColumn("domain", referrer_domain(F.col("referrer")))
    return count_by(hits.select(*by, "domain"), *by, "domain")


def filter_pages(hits: DataFrame, pages: list[str], mode: str = "prefix") -> DataFrame:
    """Keep hits whose page, without surrounding quotes, is on an allow-list.

    ``mode='prefix'`` keeps pages starting with any listed text;
    ``mode='exact'`` needs an exact match.  Case matters.
    """
    bare = F.regexp_replace(F.col("page"), '^"|"$', "")
    if not pages:
        return hits.where(F.lit(False))
    if mode == "exact":
        return hits.where(bare.isin(list(pages)))
    cond = None
    for p in pages:
        c = bare.startswith(F.lit(p))
        cond = c if cond is None else (cond | c)
    return hits.where(cond)


DEFAULT_ALLOWED_PAGES = ["http://event."]


def allowed_page_views(lines: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Valid hits per page, for pages on the allow-list of prefixes."""
    allowed = filter_pages(valid_hits(lines), prefixes if prefixes is not None else DEFAULT_ALLOWED_PAGES)
    return count_by(allowed.select("page"), "page")


def invalid_line_reasons(lines: DataFrame) -> DataFrame:
    """Lines failing validation per path day and reason.

    Reasons: ``tokens`` (not ten tokens), ``status_text`` (token 8 not an
    integer), ``status_error`` (status 400 or more).
    """
    staged = with_once(lines, "_t", beacon_tokens())
    t = F.col("_t")
    status = to_int(F.get(t, 8))
    reason = (F.when(F.size(t) != 10, F.lit("tokens"))
               .when(status.isNull(), F.lit("status_text"))
               .when(status >= 400, F.lit("status_error")))
    labelled = staged.select(access_day(F.col("file_path")).alias("day"), reason.alias("reason"))
    return count_by(labelled.where(F.col("reason").isNotNull()), "day", "reason")


def late_hits(lines: DataFrame) -> DataFrame:
    """Valid hits filed in an hour folder later than their own time, with the delay."""
    hits = (valid_hits(lines)
            .where(F.col("ts").isNotNull())
            .select(access_path_hour(F.col("file_path")).alias("path_hour"), "ts")
            .where(F.col("ts") < F.col("path_hour"))
            .select("path_hour", hour_start(F.col("ts")).alias("line_hour")))
    return (count_by(hits, "path_hour", "line_hour")
            .withColumn("delay_hours", hours_between(F.col("line_hour"), F.col("path_hour")))
            .select("path_hour", "line_hour", "delay_hours", "n"))


def daily_summary(lines: DataFrame) -> DataFrame:
    """Per path day: lines, valid hits, distinct addresses and distinct pages."""
    hits = parse_beacon_log(lines).select("day", "valid", "remote_addr", "page")
    return (hits.groupBy("day")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if("valid").alias("hits"),
                     F.count_distinct(F.when(F.col("valid"), F.col("remote_addr"))).alias("addresses"),
                     F.count_distinct(F.when(F.col("valid"), F.col("page"))).alias("pages")))


def top_pages_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages per path day (ties by page bytes)."""
    counts = count_by(valid_hits(lines).select("day", "page"), "day", "page")
    ranked = top_k(counts, ["day"], [F.col("n").desc(), F.col("page").asc()], k)
    return ranked.select("day", "position", "page", "n")


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: path labels, lines, empty lines and valid hits."""
    hits = parse_beacon_log(lines)
    return (hits.groupBy("file_path")
                .agg(F.first("day").alias("day"), F.first("hour").alias("hour"),
                     F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("line") == F.lit("")).alias("empty"),
                     F.count_if("valid").alias("valid")))


def heavy_pages(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all valid hits.

    Candidates come from one pass of Spark's frequent-items sketch (a
    Misra-Gries summary per task, merged), run with half the share so that no
    heavy page is missed.  There are at most ``2 / share`` candidates, a
    bound fixed by the parameter, so they are broadcast; a second pass counts
    each candidate exactly and folds every other hit into one null group,
    which also gives the total.
    """
    hits = valid_hits(lines).select("page")
    return exact_frequent(hits, "page", share)


def status_daily(lines: DataFrame) -> DataFrame:
    """Lines with ten tokens and an integer status, per path day and status (errors included)."""
    hits = parse_beacon_log(lines).where(F.col("status").isNotNull())
    return count_by(hits.select("day", "status"), "day", "status")


def new_returning_ips_daily(lines: DataFrame) -> DataFrame:
    """Per path day: distinct valid addresses seen for the first time, and seen on an earlier day.

    Each address's days are gathered once (an address has at most one entry
    per day of data, so the set is bounded by the number of days), then each
    day counts the addresses whose first day it is and those that came back.
    """
    per_addr = (valid_hits(lines).groupBy("remote_addr")
                .agg(F.min("day").alias("_first"), F.collect_set("day").alias("_days")))
    visits = per_addr.select("_first", F.explode("_days").alias("day"))
    return (visits.groupBy("day")
                  .agg(F.count_if(F.col("day") == F.col("_first")).alias("new_addresses"),
                       F.count_if(F.col("day") > F.col("_first")).alias("returning_addresses")))
