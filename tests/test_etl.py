"""Server log ETL on small hand-made files."""

import datetime
import os
import re

import pytest

from millrace.catalog import table
from millrace.functions.regex import count_groups
from millrace.operators import etl
from millrace.plans import etl as etl_plans
from millrace.plans.etl import marked_line_parser

RULE = r"^(\S+) (.{19}),(\d+),(\w+)(;)$"
# An invented server log record.
LINE = "s_ln=7#srbip=192.0.2.9#srbgn=70301 2025-07-12 00:00:00,42,view;"


def _labelled(spark, rows):
    df = spark.createDataFrame(rows, "file_path string, line string")
    return etl.label_server_lines(df)


def _rules(spark, pairs):
    return etl.load_rules(spark.createDataFrame(pairs, "log_name string, pattern string"))


@pytest.mark.parametrize("pattern,groups", [
    (RULE, 5), (r"^(\S+) (alive)$", 2), (r"a\(b(?:c)(?<n>d)[(]", 1), ("(a", None), (r"(?<=x)(y)", 1),
    (r"(\Q(x)\E)(y)", 2), (r"(?<name>\p{L})(\h\R)", 2), (r"(\p{javaUpperCase})", 1), (r"(?P<a>x)", None), (None, None)])
def test_count_groups(spark, pattern, groups):
    assert count_groups(spark, pattern) == groups


def test_very_many_rules(spark):
    rules = _rules(spark, [(f"log{i}", rf"^(\S+) (x{i}),(\w)$") for i in range(12_000)])
    lines = _labelled(spark, [("l/2025-07-11/log11999.1.03", "m=1 x11999,z"), ("l/2025-07-11/log5.1.03", "m=1 x6,z")])
    assert [(r.log_name, r.fields) for r in etl.extract_records(lines, rules).collect()] == [("log11999", ["x11999", "1"])]


def test_labels_from_path(spark):
    r = _labelled(spark, [("logs/2025-07-11/app.login.11.03", "x")]).first()
    assert (r.file_day, r.file_hour, r.log_name) == ("2025-07-11", "03", "app.login")
    r = _labelled(spark, [("logs/2025-07-11/app.csv.1.03", "x")]).first()
    assert r.log_name == "app.csv"


def test_extract_and_route(spark):
    rules = _rules(spark, [("app.login", RULE)])
    lines = _labelled(spark, [("logs/2025-07-11/app.login.11.03", "  " + LINE + "\r"),
                              ("logs/2025-07-11/app.login.11.03", LINE),
                              ("logs/2025-07-11/app.login.11.04", LINE),
                              ("logs/2025-07-11/app.login.11.03", "   "),
                              ("logs/2025-07-11/app.login.11.03", "junk")])
    records = etl.extract_records(lines, rules)
    assert records.count() == 3
    routed = etl.record_lines(etl.dedupe_hourly(records)).collect()
    assert sorted(tuple(r) for r in routed) == [
        ("03", "2025-07-12", "app.login", "2025-07-12 00:00:00\t70301\t42\tview!s_ln=7#srbip=192.0.2.9#srbgn=70301"),
        ("04", "2025-07-12", "app.login", "2025-07-12 00:00:00\t70301\t42\tview!s_ln=7#srbip=192.0.2.9#srbgn=70301")]
    assert etl.merge_daily(records).count() == 1
    assert [tuple(r) for r in etl.line_counts(records).collect()] == [("app.login", 3)]
    summary = etl.duplicate_summary(records).first()
    assert (summary.parsed, summary.hourly, summary.daily) == (3, 2, 1)


def test_rejections_and_unusable_rules(spark):
    rules = _rules(spark, [("app.login", RULE), ("app.beat", r"^(\S+) (alive)$")])
    lines = _labelled(spark, [("l/2025-07-11/app.login.1.03", "junk"),
                              ("l/2025-07-11/app.beat.1.03", "s_ln=1 alive"),
                              ("l/2025-07-11/app.debug.1.03", "text"),
                              ("l/2025-07-11/app.debug.1.03", " ")])
    assert etl.extract_records(lines, rules).count() == 0
    got = sorted(tuple(r) for r in etl.rejected_counts(etl.rejected_lines(lines, rules)).collect())
    assert got == [("app.beat", "no_rule", 1), ("app.debug", "no_rule", 1), ("app.login", "no_match", 1)]


def test_no_date_uses_file_day_and_empty_optional_group(spark):
    rules = _rules(spark, [("app.snap", r"^(\S+) (\d+),(\d*),?(x?)(,?)$")])
    lines = _labelled(spark, [("l/2025-07-11/app.snap.1.03", "s_ln=3#srbgn=9 5084,,")])
    r = etl.extract_records(lines, rules).first()
    assert r.log_date == "2025-07-11" and r.fields == ["5084", "9", "", ""]


def test_count_report_padding(spark):
    counts = spark.createDataFrame([("a", 3), ("x" * 75, 12)], "log_name string, n bigint")
    got = {r.log_name: r.report_line for r in etl.count_report(counts).collect()}
    assert got["a"] == "a" + " " * 69 + "3" and got["x" * 75] == "x" * 75 + "12"


def test_python_parser(spark):
    lines = _labelled(spark, [("l/2025-07-11/app.login.1.03", LINE), ("l/2025-07-11/app.login.1.03", "bad")])

    def parser(line, log_name, day, hour):
        if line == "bad":
            raise ValueError("not a record")
        mark, rest = line.split(" ", 1)
        return [mark, rest.rstrip(";")]

    r = etl.apply_parser(lines, parser).collect()
    assert len(r) == 1 and r[0].fields == ["2025-07-12 00:00:00,42,view", "70301"]


def test_attach_rules(spark):
    rules = _rules(spark, [("app.login", RULE), ("app.beat", r"^(\S+) (alive)$")])
    lines = _labelled(spark, [("l/2025-07-11/app.login.1.03", "x"), ("l/2025-07-11/app.beat.1.03", "y"),
                              ("l/2025-07-11/app.debug.1.03", "z")])
    got = {r.log_name: (r.pattern, r.groups) for r in etl.attach_rules(lines, rules).collect()}
    assert got == {"app.login": (RULE, 5), "app.beat": (None, None), "app.debug": (None, None)}


def _parser_records_by_hand(labelled_rows):
    """The example parser's de-duplicated records, built row by row in Python."""
    out = set()
    for r in labelled_rows:
        g = marked_line_parser(r.line, r.log_name, r.file_day, r.file_hour)
        if not g or len(g) < 2:
            continue
        mark, first = g[0], g[1]
        server_id = mark.split("=")[-1]
        head = first[:10]
        try:
            is_date = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) is not None and bool(
                datetime.date.fromisoformat(head))
        except ValueError:
            is_date = False
        out.add((r.file_hour, head if is_date else r.file_day, r.log_name, server_id, mark,
                 tuple([first, server_id] + g[2:])))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_parser_etl_matches_row_by_row_build(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    labelled = etl.label_server_lines(table(spark, data_dir, "server_lines").select("file_path", "line"))
    want = _parser_records_by_hand(labelled.select("line", "log_name", "file_day", "file_hour").collect())
    got = [(r.file_hour, r.log_date, r.log_name, r.server_id, r.mark, tuple(r.fields))
           for r in etl_plans.custom_parser_etl(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert want
