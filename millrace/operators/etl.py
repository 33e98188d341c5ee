"""Rule-driven ETL of hourly server log files into de-duplicated records.

Files sit at ``.../<file_day>/<log name>.<group>.<HH>``.  Each log name has one
regular expression (Java syntax, first unanchored match).  Of its ``n``
capturing groups, group 1 is the record's unique mark, groups ``2..n-1`` are
the output fields and the last group is never output, so a usable rule has
at least three groups.  The server id (the mark after its last ``=``) is
inserted as the second field, and the record date is the first ten
characters of the first field when they form a ``yyyy-MM-dd`` date, else the
file's day.

The rules are configuration, one per log, and are read once on the driver.
Lines meet their rule in a broadcast join on the log name.  Lines of one file
lie together, so each task compiles a pattern once for a whole run of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.paths import server_file_day, server_file_hour, server_log_name
from millrace.functions.regex import count_groups
from millrace.functions.text import trim_control, with_once
from millrace.operators import text as text_ops
from millrace.operators.parsers import Parser, parse_lines

RECORD_KEY = ["file_hour", "log_date", "log_name", "server_id", "mark", "fields"]
DAILY_KEY = ["log_name", "log_date", "mark", "fields"]

# What follows the log name in a properties file of rules.
RULE_KEY = ".pattern.type"

# The header line that opens the count report.
REPORT_HEADER = "           contain         Analyze"


@dataclass(frozen=True)
class Rule:
    log_name: str
    pattern: str
    groups: int | None

    @property
    def usable(self) -> bool:
        return self.groups is not None and self.groups >= 3


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read ``(log_name, pattern)`` rules onto the driver, with their group counts."""
    rows = rules.select("log_name", "pattern").collect()
    return [Rule(r["log_name"], r["pattern"], count_groups(rules.sparkSession, r["pattern"])) for r in rows
            if r["log_name"] is not None and r["pattern"] is not None]


def usable_rules(rules: list[Rule]) -> list[Rule]:
    """Rules with at least three groups; the others can produce no record."""
    return [r for r in rules if r.usable]


def label_server_lines(lines: DataFrame) -> DataFrame:
    """Add ``file_day``, ``file_hour`` and ``log_name`` from each file path."""
    p = F.col("file_path")
    return lines.withColumns({"file_day": server_file_day(p), "file_hour": server_file_hour(p),
                              "log_name": server_log_name(p)})


def checked_rules(rules: DataFrame) -> DataFrame:
    """The rules with their capturing ``groups`` (null if the pattern does not compile) and ``usable``."""
    rows = rules.select("log_name", "pattern").collect()
    counted = [(r["log_name"], r["pattern"], count_groups(rules.sparkSession, r["pattern"])) for r in rows]
    return (rules.sparkSession.createDataFrame(counted, "log_name string, pattern string, groups int")
                 .withColumn("usable", F.coalesce(F.col("groups") >= 3, F.lit(False))))


def rule_check(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per rule: capturing groups, whether it is usable, and the lines it governs."""
    per_log = labelled.groupBy("log_name").agg(F.count(F.lit(1)).alias("lines"))
    return (checked_rules(rules).join(per_log, "log_name", "left")
                   .select("log_name", "groups", "usable",
                           F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def attach_rules(labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add each line's usable rule (``pattern``, ``groups``); logs without one get nulls.

    The rules already fit on the driver, so they are broadcast and the lines
    are never shuffled for the lookup.  The first rule of a log name counts.
    """
    first = {r.log_name: r for r in reversed(usable_rules(rules))}
    known = labelled.sparkSession.createDataFrame(
        [(name, r.pattern, r.groups) for name, r in first.items()], "log_name string, pattern string, groups int")
    return labelled.join(F.broadcast(known), "log_name", "left")


# on lines with their rule and trimmed text
MATCHED = "coalesce(regexp_instr(_text, pattern) > 0, false)"
GROUPS = "transform(sequence(1, groups - 1), k -> regexp_extract(_text, pattern, k))"


def extract_records(labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """One record per line that its log's rule matches, repeats kept.

    Columns: file_hour, log_date, log_name, server_id, mark, fields, file_day.
    Blank lines, lines of logs without a usable rule and unmatched lines
    give nothing.
    """
    text = trim_control(F.col("line"))
    trimmed = labelled.withColumn("_text", text).where(F.col("_text") != F.lit(""))
    return records_from_groups(with_once(attach_rules(trimmed, rules).where(MATCHED), "_g", F.expr(GROUPS)))


def records_from_groups(g: DataFrame) -> DataFrame:
    """Turn ``_g`` = [mark, field 1, ...] into the record columns."""
    mark = F.get(F.col("_g"), 0)
    first = F.get(F.col("_g"), 1)
    server_id = F.substring_index(mark, "=", -1)
    head = F.substr(first, F.lit(1), F.lit(10))
    is_date = head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    fields = F.concat(F.array(first, server_id), F.slice(F.col("_g"), 3, 1 << 30))
    return g.select("file_hour",
                    F.when(is_date, head).otherwise(F.col("file_day")).alias("log_date"),
                    "log_name",
                    server_id.alias("server_id"),
                    mark.alias("mark"),
                    fields.alias("fields"),
                    "file_day")


def _spoken(labelled: DataFrame) -> DataFrame:
    """Non-blank lines with their trimmed ``_text``."""
    return labelled.withColumn("_text", trim_control(F.col("line"))).where(F.col("_text") != F.lit(""))


def rule_coverage(labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per log name, file day and hour: non-blank lines, lines its rule matches, and the share."""
    return (attach_rules(_spoken(labelled), rules).select("log_name", "file_day", "file_hour", F.expr(MATCHED).alias("_m"))
            .groupBy("log_name", "file_day", "file_hour")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_m").alias("matched"))
            .withColumn("share", F.col("matched") / F.col("lines")))


def rejected_lines(labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Non-blank lines that give no record, with reason ``no_rule`` or ``no_match``."""
    reason = F.when(F.col("pattern").isNull(), F.lit("no_rule")).when(~F.expr(MATCHED), F.lit("no_match"))
    return (attach_rules(_spoken(labelled), rules).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("file_path", "log_name", "reason", "line"))


def rejected_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("log_name", "reason").agg(F.count(F.lit(1)).alias("n"))


def line_counts(records: DataFrame, exclude: str | None = None) -> DataFrame:
    """Records per log name before any de-duplication.

    With ``exclude``, records whose fields contain that text are not counted
    (a log name whose records are all excluded keeps a count of 0).
    """
    if exclude is None:
        return records.groupBy("log_name").agg(F.count(F.lit(1)).alias("n"))
    hit = F.exists(F.col("fields"), lambda f: F.contains(f, F.lit(exclude)))
    return records.groupBy("log_name").agg(F.count_if(~hit).alias("n"))


def count_report(counts: DataFrame) -> DataFrame:
    """Report lines: log name padded to 70 characters (never cut), then the count."""
    return counts.select("log_name", "n",
                         F.format_string("%-70s%d", F.col("log_name"), F.col("n")).alias("report_line"))


def dedupe_hourly(records: DataFrame) -> DataFrame:
    """One row per distinct (file_hour, log_date, log_name, server_id, mark, fields)."""
    return records.select(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def record_lines(records: DataFrame) -> DataFrame:
    """The route and text line of each record: fields joined by TAB, then ``!`` and the mark."""
    return records.select("file_hour", "log_date", "log_name",
                          F.concat(F.array_join(F.col("fields"), "\t"), F.lit("!"), F.col("mark")).alias("line"))


def merge_daily(records: DataFrame, keep_mark: bool = False) -> DataFrame:
    """Merge hourly records into days: one row per (log_name, log_date, mark, fields).

    Copies that differ only in the hour file they came from collapse; the
    mark and hour are dropped unless ``keep_mark``.
    """
    merged = records.select("log_date", "log_name", "server_id", "mark", "fields").dropDuplicates(DAILY_KEY)
    cols = ["log_date", "log_name", "server_id"] + (["mark"] if keep_mark else []) + ["fields"]
    return merged.select(*cols)


def records_per_server_day(records: DataFrame) -> DataFrame:
    daily = merge_daily(records, keep_mark=True)
    return daily.groupBy("log_date", "log_name", "server_id").agg(F.count(F.lit(1)).alias("n"))


def duplicate_summary(records: DataFrame) -> DataFrame:
    """Per log: records parsed, kept after hourly de-duplication, kept after daily merge.

    Computed as three stacked aggregations (hourly key, then daily key, then
    log), each combining partial results before its shuffle.
    """
    hourly = records.groupBy("log_name", "log_date", "mark", "fields", "file_hour") \
                    .agg(F.count(F.lit(1)).alias("_parsed"))
    daily = hourly.groupBy("log_name", "log_date", "mark", "fields") \
                  .agg(F.sum("_parsed").alias("_parsed"), F.count(F.lit(1)).alias("_hourly"))
    return daily.groupBy("log_name").agg(F.sum("_parsed").cast("bigint").alias("parsed"),
                                         F.sum("_hourly").cast("bigint").alias("hourly"),
                                         F.count(F.lit(1)).alias("daily"))


def late_records(records: DataFrame) -> DataFrame:
    """Distinct records whose own date differs from their file's day, counted."""
    distinct = records.dropDuplicates(RECORD_KEY + ["file_day"])
    return (distinct.where(F.col("log_date") != F.col("file_day"))
                    .groupBy("log_name", "file_day", "log_date").agg(F.count(F.lit(1)).alias("n")))


def file_labels(labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per file: path labels, line count and whether a usable rule applies."""
    usable = [r.log_name for r in usable_rules(rules)]
    per_file = labelled.groupBy("file_path", "file_day", "file_hour", "log_name") \
                       .agg(F.count(F.lit(1)).alias("lines"))
    ruled = F.col("log_name").isin(usable) if usable else F.lit(False)
    return per_file.select("file_path", "file_day", "file_hour", "log_name", "lines",
                           F.coalesce(ruled, F.lit(False)).alias("ruled"))


def message_words(daily: DataFrame, log_name: str, group: int) -> DataFrame:
    """Word counts of one rule group's text over daily merged records.

    Group ``k >= 3`` sits at field position ``k - 1`` because the server id
    is inserted second.
    """
    index = group - 2 if group == 2 else group - 1
    msgs = daily.where(F.col("log_name") == F.lit(log_name)).select(F.get(F.col("fields"), index).alias("m"))
    return text_ops.word_count(msgs, "m")


# --- user-supplied parsers -----------------------------------------------------

PARSER_INPUTS = ["line", "log_name", "file_day", "file_hour"]


def parsed_records(parsed: DataFrame) -> DataFrame:
    """Records from lines parsed to ``[mark, field, ...]``; lines without a mark and a field give none."""
    return records_from_groups(parsed.where(F.size("record") >= 2).withColumnRenamed("record", "_g"))


def apply_parser(labelled: DataFrame, parser: Parser) -> DataFrame:
    """Run a Python line parser in place of the rules.

    ``parser(line, log_name, file_day, file_hour)`` returns ``[mark, field,
    ...]`` (the mark and the output fields) or None.  Lines that it fails on give
    no record; ``parse_lines`` tells which ones.  The result has the same record
    columns as ``extract_records``.
    """
    return parsed_records(parse_lines(labelled, parser, PARSER_INPUTS))


def properties_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Rules from a properties file with keys ``<log name>.pattern.type``; other keys say nothing."""
    found = spark.sparkContext._jvm.java.util.Properties()
    for row in spark.read.text(path, wholetext=True).collect():  # one file, written by hand
        found.load(spark.sparkContext._jvm.java.io.StringReader(row["value"]))
    names = sorted(key.removesuffix(RULE_KEY) for key in found.stringPropertyNames() if key.endswith(RULE_KEY))
    return [Rule(name, pattern, count_groups(spark, pattern))
            for name in names for pattern in [found.getProperty(name + RULE_KEY)]]


def rule_preview(labelled: DataFrame, rules: list[Rule], proposed: list[Rule]) -> DataFrame:
    """Per log name, how many lines give a record under the rules now and with the proposed ones in place.

    A proposed rule replaces its log's rule or adds one.  ``changed`` lines give
    a record both times, but with another mark or other fields.
    """
    replaced = {rule.log_name for rule in proposed}
    later = [rule for rule in rules if rule.log_name not in replaced] + proposed
    lines = labelled.select("log_name", trim_control(F.col("line")).alias("_text"))
    for name, current in (("_old", rules), ("_new", later)):
        groups = F.expr(f"if(_text <> '' and {MATCHED}, {GROUPS}, null)")
        lines = with_once(attach_rules(lines, current), name, groups).drop("pattern", "groups")
    old, new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    counts = {"lines": F.col("_text") != "", "before": old, "after": new, "gained": new & ~old, "lost": old & ~new,
              "changed": old & new & (F.col("_old") != F.col("_new"))}
    return lines.groupBy("log_name").agg(*(F.count_if(found).alias(name) for name, found in counts.items()))
