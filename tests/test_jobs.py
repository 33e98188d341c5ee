"""Jobs that read raw files and write outputs: layouts, reruns and resumes."""

import os

import pytest

from millrace.operators import etl, ledger
from millrace.operators.factors import TasteModel
from millrace.plans import etl as etl_plans
from millrace.plans import graph as graph_plans
from millrace.plans import ledger as ledger_plans
from millrace.plans import weblog as weblog_plans
from millrace.session import run_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_monthly_profit_job(spark, tmp_out):
    # Invented ledger files, with a header line and a bad amount.
    _write(f"{tmp_out}/biz/sell/s.csv", "id,quantity,price,date\n1,3,100,2013-01-05\n2,1,50,2013-02-01\r\n")
    _write(f"{tmp_out}/biz/purchase/p.csv", "1,2,40,2013-01-02\n")
    _write(f"{tmp_out}/biz/other/o.csv", "2013-01-31,20\n2013-01-31,2.5\n")
    out = f"{tmp_out}/out"
    profit = {r.month: tuple(r)[1:] for r in ledger_plans.run_monthly_profit(spark, f"{tmp_out}/biz/*/*", out).collect()}
    assert profit == {"2013-01": (300, 80, 20, 200), "2013-02": (50, None, 0, None)}
    bad = sorted(r.line for r in spark.read.parquet(f"{out}/bad").collect())
    assert bad == ["2013-01-31,2.5", "id,quantity,price,date"]
    assert sorted(os.listdir(f"{out}/totals")) == ["ledger=other", "ledger=purchase", "ledger=sell"]


def test_pagerank_job_writes_and_resumes(spark, tmp_out):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long")
    state = run_dir(spark, "job_pr")
    first = {r.id: r.rank for r in graph_plans.run_pagerank(spark, links, state, steps=3).collect()}
    again = {r.id: r.rank for r in graph_plans.run_pagerank(spark, links, state, steps=3).collect()}
    assert first == again and abs(sum(first.values()) - 1) < 1e-12
    assert sorted(d for d in os.listdir(state.replace("file:", "")) if d.startswith("step=")) == \
        ["step=1", "step=2", "step=3"]
    graph_plans.write_ranks(graph_plans.run_pagerank(spark, links, state, steps=3), f"{tmp_out}/ranks")
    lines = [r.value.split(",") for r in spark.read.text(f"{tmp_out}/ranks").collect()]
    assert sorted(int(a) for a, _ in lines) == [1, 2, 3]


def test_daily_merge_replaces_a_day(spark, tmp_out):
    cols = "file_hour string, log_date string, log_name string, server_id string, mark string, fields array<string>"
    day1 = spark.createDataFrame([("03", "2025-07-12", "app", "9", "m=9", ["x", "9"]),
                                  ("03", "2025-07-12", "gone", "9", "m=9", ["w", "9"]),
                                  ("04", "2025-07-12", "app", "9", "m=9", ["x", "9"]),
                                  ("03", "2025-07-13", "app", "9", "n=9", ["y", "9"])], cols)
    out = f"{tmp_out}/daily"
    etl_plans.run_daily_merge(spark, day1, out)
    redo = spark.createDataFrame([("05", "2025-07-12", "app", "9", "k=9", ["z", "9"])], cols)
    etl_plans.run_daily_merge(spark, redo, out)
    got = sorted((r.log_date, tuple(r.fields)) for r in
                 spark.read.schema("server_id string, fields array<string>, log_date string, log_name string")
                 .parquet(out).collect())
    assert got == [("2025-07-12", ("z", "9")), ("2025-07-13", ("y", "9"))]


def test_upsert_keeps_first_copy_and_other_days(spark):
    cols = "file_hour string, log_date string, log_name string, server_id string, mark string, fields array<string>"
    path = run_dir(spark, "upsert") + "/daily"
    a = spark.createDataFrame([("03", "2025-07-12", "app", "9", "m=9", ["x", "9"]),
                               ("03", "2025-07-13", "app", "9", "n=9", ["y", "9"])], cols)
    b = spark.createDataFrame([("04", "2025-07-12", "app", "9", "m=9", ["x", "9"]),
                               ("04", "2025-07-12", "app", "9", "q=9", ["w", "9"])], cols)
    etl_plans.upsert_daily(spark, path, a)
    etl_plans.upsert_daily(spark, path, b)
    etl_plans.upsert_daily(spark, path, b)
    got = sorted((r.log_date, r.mark) for r in etl_plans.read_daily(spark, path).collect())
    assert got == [("2025-07-12", "m=9"), ("2025-07-12", "q=9"), ("2025-07-13", "n=9")]


def test_folder_ingest_replaces_resent_folders(spark):
    # Invented beacon lines in two hour folders.
    line = ('"10.0.0.1" [02/Mar/2026:01:10:00 +0800]  "GET /px.gif?browserType=c&clientType=os&referrer=-&t=1 '
            'HTTP/1.0"  200 "p"')
    lines = spark.createDataFrame([("logs/26/03/02/01/a.log", line), ("logs/26/03/02/02/a.log", line),
                                   ("logs/26/03/02/02/a.log", "junk")], "file_path string, line string")
    table_path = run_dir(spark, "ingest")
    weblog_plans.ingest_beacon_folders(spark, lines, table_path, ["logs/26/03/02/01"], 0)
    weblog_plans.ingest_beacon_folders(spark, lines, table_path, ["logs/26/03/02/02"], 1)
    weblog_plans.ingest_beacon_folders(spark, lines, table_path, ["logs/26/03/02/02"], 2)
    hits = weblog_plans.read_ingested(spark, table_path)
    assert hits.count() == 3 and hits.where("valid").count() == 2
    assert weblog_plans.loaded_folders(spark, table_path) == {"logs/26/03/02/01", "logs/26/03/02/02"}


def test_rejected_lines_written_with_reason(spark, tmp_out):
    lines = etl.label_server_lines(spark.createDataFrame(
        [("l/2025-07-11/app.login.1.03", "junk"), ("l/2025-07-11/app.debug.1.03", "text")],
        "file_path string, line string"))
    rules = etl.load_rules(spark.createDataFrame([("app.login", r"^(\S+) (.{19}),(\d+)(;)$")],
                                                 "log_name string, pattern string"))
    etl_plans.write_rejected(spark, lines, rules, f"{tmp_out}/rejected")
    got = sorted((r.reason, r.file_path) for r in spark.read.parquet(f"{tmp_out}/rejected").collect())
    assert got == [("no_match", "l/2025-07-11/app.login.1.03"), ("no_rule", "l/2025-07-11/app.debug.1.03")]


# Invented beacon lines for the writer tests.
_BEACON = ('"10.0.0.{a}" [02/Mar/2026:0{h}:10:00 +0800]  "GET /px.gif?browserType={b}&clientType=os{a}&referrer=-&t=1 '
           'HTTP/1.0"  200 "{p}"')


def _beacon_lines(spark):
    rows = [("logs/26/03/02/01/a.log", _BEACON.format(a=1, h=1, b="chrome", p="b")),
            ("logs/26/03/02/01/a.log", _BEACON.format(a=2, h=1, b="edge", p="a")),
            ("logs/26/03/02/02/a.log", _BEACON.format(a=1, h=2, b="chrome", p="é")),
            ("logs/26/03/02/02/a.log", _BEACON.format(a=3, h=2, b="chrome", p="B")),
            ("logs/26/03/02/02/a.log", "broken line")]
    return spark.createDataFrame(rows, "file_path string, line string")


def test_text_reports_and_ordered_output(spark, tmp_out):
    lines = _beacon_lines(spark)
    weblog_plans.run_client_views(spark, lines, f"{tmp_out}/clients")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/clients").collect()) == ["os1\t2", "os2\t1", "os3\t1"]
    weblog_plans.run_hourly_views(spark, lines, f"{tmp_out}/hours")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/hours").collect()) == ["2026030201\t2", "2026030202\t2"]
    weblog_plans.run_ordered_page_views(spark, lines, f"{tmp_out}/ordered")
    parts = sorted(f for f in os.listdir(f"{tmp_out}/ordered") if f.startswith("part-"))
    text = []
    for f in parts:
        with open(f"{tmp_out}/ordered/{f}", encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == ['"B"\t1', '"a"\t1', '"b"\t1', '"é"\t1']


def test_daily_browser_output_and_hits_table(spark, tmp_out):
    lines = _beacon_lines(spark)
    weblog_plans.run_browser_hourly(spark, lines, f"{tmp_out}/hourly")
    weblog_plans.run_browser_daily(spark, f"{tmp_out}/hourly", f"{tmp_out}/daily")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/daily/day=26-03-02").collect()) == ["chrome\t3", "edge\t1"]
    weblog_plans.run_beacon_hits(spark, lines, f"{tmp_out}/hits")
    hits = spark.read.schema("file_path string, line string, valid boolean, day string, hour string") \
                .parquet(f"{tmp_out}/hits")
    assert hits.count() == 5 and hits.where("not valid").count() == 1
    assert sorted(os.listdir(f"{tmp_out}/hits/day=26-03-02")) == ["hour=01", "hour=02"]


def test_folders_of_two_sites_do_not_replace_each_other(spark, tmp_out):
    # made-up beacon lines
    lines = spark.createDataFrame([(f"{site}/26/03/02/01/beacon-a.log", site) for site in ("siteA", "siteB")],
                                  "file_path string, line string")
    for number, site in enumerate(("siteA", "siteB", "siteA")):
        weblog_plans.ingest_beacon_folders(spark, lines, f"{tmp_out}/hits", [f"{site}/26/03/02/01"], number)
    found = weblog_plans.read_ingested(spark, f"{tmp_out}/hits").collect()
    assert sorted(r.line for r in found) == ["siteA", "siteB"]


def test_amounts_beyond_64_bits_are_good_lines_outside_the_totals(spark):
    lines = spark.createDataFrame([("biz/sell/a.csv", f"1,{2 ** 40},{2 ** 40},2025-01-02"), ("biz/sell/a.csv", "2,3,4,2025-01-02"),
                                   ("biz/purchase/a.csv", "2,1,5,2025-01-02")], "file_path string, line string")
    assert ledger.bad_lines(lines).count() == 0 and ledger.ledger_rows(lines).count() == 3
    assert {(r.ledger, r.rows, r.total) for r in ledger.ledger_totals(ledger.ledger_rows(lines)).collect()} == {
        ("sell", 2, 12), ("purchase", 1, 5)}
    assert [tuple(r) for r in ledger.monthly_profit(lines).collect()] == [("2025-01", 12, 5, 0, 7)]


def test_taste_model_takes_ids_beyond_32_bits(spark):
    train = spark.createDataFrame([(2 ** 40 + u, 2 ** 50 + i, float(1 + (u + i) % 4)) for u in range(12) for i in range(9)],
                                  "user_id long, item_id long, label double")
    asked = train.drop("label").unionAll(spark.createDataFrame([(5, 5)], "user_id long, item_id long"))
    found = TasteModel.fit(train, rank=2, iterations=2).predict(asked)
    assert set(found.columns) == {"user_id", "item_id", "prediction"}
    assert found.where("prediction between 0.5 and 5").count() == asked.count()


def _text_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_pagerank_from_files_starts_at_given_ranks(spark, tmp_out):
    _text_file(f"{tmp_out}/links", "l.csv", ["1,2", "2\t1", "2,3"])
    _text_file(f"{tmp_out}/ranks", "r.csv", ["1,4.0", "3,2", "9,0.5"])
    pages = spark.createDataFrame([(3,), (7,)], "id long")
    found = graph_plans.run_pagerank_files(spark, f"{tmp_out}/links", f"{tmp_out}/ranks", pages, f"{tmp_out}/out", steps=1)
    # by hand: nodes 1, 2, 3, 7, 9; nodes with links hold 4 + 1
    base = 0.15 / 5 * 5
    raw = {1: base + 0.85 * 0.5, 2: base + 0.85 * 4, 3: base + 0.85 * 0.5, 7: base, 9: base}
    assert {r.id: round(r.rank, 9) for r in found.collect()} == {k: round(v / sum(raw.values()), 9) for k, v in raw.items()}
    assert spark.read.text(f"{tmp_out}/out").count() == 5


def test_only_new_and_changed_log_folders_are_loaded(spark, tmp_out):
    root, table_path = f"{tmp_out}/logs", f"{tmp_out}/table"

    def write(hour, name, text):
        os.makedirs(f"{root}/26/03/02/{hour}", exist_ok=True)
        with open(f"{root}/26/03/02/{hour}/{name}", "w") as file:
            file.write(text)

    loaded = lambda: [name[-2:] for name in weblog_plans.ingest_beacon_files(spark, root, table_path)]
    lines = lambda: sorted((r.hour, r.line) for r in weblog_plans.read_ingested(spark, table_path).collect())
    assert loaded() == [] and lines() == []
    write("01", "a.log", "one\ntwo\n")
    write("02", "a.log", "three\n")
    assert loaded() == ["01", "02"] and loaded() == []
    write("02", "b.log", "four\n")
    write("03", "a.log", "five\n")
    assert loaded() == ["02", "03"]
    assert lines() == [("01", "one"), ("01", "two"), ("02", "four"), ("02", "three"), ("03", "five")]


def test_unreadable_payments_are_set_apart(spark, tmp_out):
    # made-up payment records
    rows = [("2026-03-02", "game.pay", "7", ["t", "7", "order", "role", amount, "EUR"]) for amount in ("1.50", "2", "n/a", "")]
    daily = spark.createDataFrame(rows, "log_date string, log_name string, server_id string, fields array<string>")
    revenue = etl_plans.run_server_revenue(daily, tmp_out).collect()
    assert [(r.payments, str(r.revenue)) for r in revenue] == [(2, "3.50")]
    assert sorted(r.amount_text for r in spark.read.parquet(f"{tmp_out}/unreadable").collect()) == ["", "n/a"]
