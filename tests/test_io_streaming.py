"""File round trips, text layouts and streaming restarts."""

import os

import pytest
from millrace.plans import etl as etl_plans
from millrace.plans import weblog as weblog_plans
from millrace.operators.sets import tagged_union
from millrace.streaming import jobs

# Invented beacon lines for two hour folders.
LINE = ('"10.0.0.{a}" [02/Mar/2026:0{h}:10:00 +0800]  "GET /px.gif?browserType={b}&clientType=os&referrer=-&t=1 '
        'HTTP/1.0"  200 "http://event.example.net/p{a}"')


def _write_hour(root, hour, lines):
    folder = os.path.join(root, "logs", "26", "03", "02", f"0{hour}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "beacon-a.log"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_page_views_text_output_fails_if_present(spark, tmp_out):
    _write_hour(tmp_out, 1, [LINE.format(a=1, h=1, b="chrome")] * 3)
    out = f"{tmp_out}/pv"
    weblog_plans.run_page_views(spark, f"{tmp_out}/logs", out)
    assert [r.value for r in spark.read.text(out).collect()] == ['"http://event.example.net/p1"\t3']
    with pytest.raises(Exception):
        weblog_plans.run_page_views(spark, f"{tmp_out}/logs", out)


def test_browser_hourly_round_trip(spark, tmp_out):
    _write_hour(tmp_out, 1, [LINE.format(a=1, h=1, b="chrome"), LINE.format(a=2, h=1, b="Chrome")])
    _write_hour(tmp_out, 2, [LINE.format(a=1, h=2, b="chrome")])
    out = f"{tmp_out}/hourly"
    weblog_plans.run_browser_hourly(spark, f"{tmp_out}/logs", out)
    assert sorted(os.listdir(f"{out}/day=26-03-02")) == ["hour=01", "hour=02"]
    # A rerun over hour 2 alone replaces only that partition.
    weblog_plans.run_browser_hourly(spark, f"{tmp_out}/logs/26/03/02/02", out)
    daily = {(r.day, r.browser): r.n for r in weblog_plans.read_daily_browser_views(spark, out).collect()}
    assert daily == {("26-03-02", "chrome"): 2, ("26-03-02", "Chrome"): 1}


def test_hourly_etl_job(spark, tmp_out):
    folder = os.path.join(tmp_out, "srv", "2025-07-11")
    os.makedirs(folder)
    # An invented server log file.
    line = "s_ln=7#srbip=192.0.2.9#srbgn=70301 2025-07-12 00:00:00,42,view;"
    with open(os.path.join(folder, "app.login.11.03"), "w") as f:
        f.write(f"{line}\n{line}\njunk\n")
    rules = spark.createDataFrame([("app.login", r"^(\S+) (.{19}),(\d+),(\w+)(;)$")], "log_name string, pattern string")
    out = f"{tmp_out}/etl"
    etl_plans.run_hourly_etl(spark, f"{tmp_out}/srv/*/*", out, rules, reducers=2)
    written = spark.read.text(f"{out}/records/file_hour=03/log_date=2025-07-12/log_name=app.login").collect()
    assert [r.value for r in written] == ["2025-07-12 00:00:00\t70301\t42\tview!s_ln=7#srbip=192.0.2.9#srbgn=70301"]
    report = [r.value for r in spark.read.text(f"{out}/counter/file").collect()]
    assert report == ["           contain         Analyze", "app.login" + " " * 61 + "2"]


def test_stream_restart_counts_once(spark, tmp_out):
    src = f"{tmp_out}/in"
    _write_hour(src, 1, [LINE.format(a=1, h=1, b="chrome"), LINE.format(a=2, h=1, b="edge")])
    out, cp = f"{tmp_out}/out", f"{tmp_out}/cp"
    jobs.page_views(jobs.stream_lines(spark, f"{src}/logs/*/*/*/*", fmt="text"), out, cp)
    _write_hour(src, 2, [LINE.format(a=1, h=2, b="chrome")])
    sink = jobs.page_views(jobs.stream_lines(spark, f"{src}/logs/*/*/*/*", fmt="text"), out, cp)
    got = {r.page: r.n for r in sink.read(spark).collect()}
    assert got == {'"http://event.example.net/p1"': 2, '"http://event.example.net/p2"': 1}

    hourly = f"{tmp_out}/bh"
    jobs.browser_hourly(jobs.stream_lines(spark, f"{src}/logs/*/*/*/*", fmt="text", files_per_trigger=1),
                        hourly, f"{tmp_out}/cp2")
    got = {(r.hour, r.browser): r.n for r in jobs.read_browser_hourly(spark, hourly).collect()}
    assert got == {("01", "chrome"): 1, ("01", "edge"): 1, ("02", "chrome"): 1}


def test_tagged_union(spark):
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2, "q")], "x long, y string")
    got = sorted(tuple(r) for r in tagged_union({"a": a, "b": b}).select("x", "y", "source").collect())
    assert got == [(1, None, "a"), (2, "q", "b")]


def test_upsert_sink_replace_add_and_replay(spark, tmp_out):
    from millrace.streaming.sinks import UpsertSink

    def df(rows):
        return spark.createDataFrame(rows, "k string, n bigint")

    replace = UpsertSink(f"{tmp_out}/r", ["k"])
    add = UpsertSink(f"{tmp_out}/a", ["k"], mode="add", values=["n"])
    batches = [df([("a", 1), ("b", 2)]), df([("b", 5), (None, 7)]), df([("c", 1)]), df([("a", 2), (None, 1)])]
    for i, b in enumerate(batches):
        replace(b, i)
        add(b, i)
    replace(batches[3], 3)
    add(batches[3], 3)
    assert sorted((r.k or "", r.n) for r in replace.read(spark).collect()) == [("", 1), ("a", 2), ("b", 5), ("c", 1)]
    assert sorted((r.k or "", r.n) for r in add.read(spark).collect()) == [("", 8), ("a", 3), ("b", 7), ("c", 1)]


def test_etl_and_profit_streams_across_batches_and_restarts(spark, tmp_out):
    from millrace.operators import etl

    # Invented server log files: the same record appears in two files of one hour.
    rec = "s_ln=7#srbip=192.0.2.9#srbgn=70301 2025-07-12 00:00:00,42,view;"
    other = "s_ln=8#srbip=192.0.2.9#srbgn=11143 2025-07-12 00:10:00,43,view;"
    _write_text(f"{tmp_out}/srv/2025-07-12/app.login.11.01", f"{rec}\n{rec}\n")
    rules = etl.load_rules(spark.createDataFrame([("app.login", r"^(\S+) (.{19}),(\d+),(\w+)(;)$")],
                                                 "log_name string, pattern string"))
    out, cp = f"{tmp_out}/etl", f"{tmp_out}/etl_cp"
    src = f"{tmp_out}/srv/*"
    jobs.server_log_etl(jobs.stream_lines(spark, src, fmt="text", files_per_trigger=1), rules, out, cp)
    _write_text(f"{tmp_out}/srv/2025-07-12/app.login.12.01", f"{rec}\n{other}\n")
    jobs.server_log_etl(jobs.stream_lines(spark, src, fmt="text", files_per_trigger=1), rules, out, cp)
    got = sorted(r.mark for r in spark.read.parquet(out).collect())
    assert got == ["s_ln=7#srbip=192.0.2.9#srbgn=70301", "s_ln=8#srbip=192.0.2.9#srbgn=11143"]

    counts = jobs.etl_counts(jobs.stream_lines(spark, src, fmt="text", files_per_trigger=1), rules,
                             f"{tmp_out}/cnt", f"{tmp_out}/cnt_cp")
    assert [tuple(r) for r in counts.read(spark).collect()] == [("app.login", 4)]

    # Invented ledger files arriving one per batch.
    _write_text(f"{tmp_out}/biz/sell/s1.csv", "1,3,100,2013-01-05\n")
    _write_text(f"{tmp_out}/biz/purchase/p1.csv", "1,2,40,2013-01-02\n")
    _write_text(f"{tmp_out}/biz/other/o1.csv", "2013-01-31,20\n")
    sink = jobs.monthly_profit(jobs.stream_lines(spark, f"{tmp_out}/biz/*/*", fmt="text", files_per_trigger=1),
                               f"{tmp_out}/profit", f"{tmp_out}/profit_cp")
    assert [tuple(r) for r in sink.read(spark).select(*ledger_cols).collect()] == [("2013-01", 300, 80, 20, 200)]


ledger_cols = ["month", "sales", "purchases", "other", "profit"]


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_streams_without_a_valid_line_give_empty_tables(spark, tmp_out):
    lines = [("logs/26/03/02/16/beacon-a.log", "broken")]
    spark.createDataFrame(lines, "file_path string, line string").write.parquet(f"{tmp_out}/in")
    stream = jobs.stream_lines(spark, f"{tmp_out}/in")
    for number, job in enumerate((jobs.page_views, jobs.hourly_views, jobs.daily_distinct_ips, jobs.monthly_profit)):
        table = job(stream, f"{tmp_out}/out{number}", f"{tmp_out}/state{number}").read(spark)
        assert table.count() == 0 and table.columns


def test_late_addresses_count_for_their_own_day(spark, tmp_out):
    # made-up beacon lines, one file for each micro-batch; the last holds a line of the day before
    times = ["03/Mar/2026:16:59:59", "03/Mar/2026:16:30:00", "02/Mar/2026:10:00:05"]
    for number, time in enumerate(times):
        line = f'"192.0.2.{number}" [{time} +0800]  "GET /px.gif?browserType=b&clientType=c&referrer=-&t=1 HTTP/1.0"  200 "http://x/"'
        (spark.createDataFrame([(f"logs/26/03/03/16/beacon-{number}.log", line)], "file_path string, line string")
              .coalesce(1).write.mode("append").parquet(f"{tmp_out}/in"))
    stream = jobs.stream_lines(spark, f"{tmp_out}/in", files_per_trigger=1)
    table = jobs.daily_distinct_ips(stream, f"{tmp_out}/out", f"{tmp_out}/state").read(spark)
    assert sorted((r.day, r.n) for r in table.collect()) == [("2026-03-02", 1), ("2026-03-03", 2)]


def test_sink_writes_follow_the_batches_and_old_runs_go(spark, tmp_out):
    from millrace.fs import files_below
    from millrace.streaming.sinks import UpsertSink

    sink, written = UpsertSink(tmp_out, ["k"]), []
    os.makedirs(f"{tmp_out}/run-90-90")  # of a stopped writer: not complete, so no part of the table
    expected = {}
    for batch_id in range(12):
        rows = {k: batch_id for k in (range(20000) if batch_id == 0 else range(batch_id * 7, batch_id * 7 + 9))}
        expected |= rows
        before = {file for file in files_below(spark, tmp_out)}
        sink(spark.createDataFrame(list(rows.items()), "k long, n long"), batch_id)
        written.append(sum(file.length for file in set(files_below(spark, tmp_out)) - before))
        if batch_id == 5:  # another process goes on from here
            sink = UpsertSink(tmp_out, ["k"])
            sink(spark.createDataFrame([(1, 99)], "k long, n long"), 5)
    assert {r.k: r.n for r in sink.read(spark).collect()} == expected
    assert max(written[1:]) < written[0] / 2
    assert len(sink.runs(spark)) <= 5 and os.path.isdir(f"{tmp_out}/run-90-90")
    assert len(os.listdir(tmp_out)) < 14


def test_a_dominant_partition_is_written_by_several_tasks(spark, tmp_out):
    from millrace.streaming.sinks import BatchPartitionSink

    rows = spark.range(3000).selectExpr("if(id % 10 = 0, concat('small', id % 3), 'large') as log", "id")
    for _ in range(2):  # the second time as after a stop
        BatchPartitionSink(tmp_out, ["log"])(rows, 4)
    files = {log: [name for name in os.listdir(f"{tmp_out}/log={log}/batch=4") if name.endswith(".parquet")]
             for log in ("large", "small1")}
    assert len(files["large"]) > 1 and len(files["small1"]) == 1
    assert spark.read.parquet(tmp_out).count() == 3000
