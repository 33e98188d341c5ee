"""Visits, client errors, role retention and revenue, against plain row-by-row counts."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from millrace.operators import visitors
from millrace.operators.weblog import valid_hits
from millrace.plans import etl, weblog


def _table(spark, path, name):
    return spark.read.parquet(f"{path}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions(spark, data_root, folder):
    path, hits = f"{data_root}/{folder}", defaultdict(list)
    for row in valid_hits(_table(spark, path, "beacon_lines")).where("ts is not null").collect():
        hits[row.remote_addr].append((row.ts, row.page.encode()))
    expected = set()
    for address, seen in hits.items():
        visit = []
        for hit in [*sorted(seen), (datetime.max, b"")]:
            if visit and hit[0] - visit[-1][0] > timedelta(minutes=30):
                expected.add((address, visit[0][0], visit[-1][0], len(visit), len({p for _, p in visit}),
                              visit[0][1].decode(), visit[-1][1].decode()))
                visit = []
            visit.append(hit)
    found = [tuple(r) for r in weblog.visitor_sessions(spark, path).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_a_pause_of_exactly_half_an_hour_goes_on(spark):
    # made-up beacon lines
    line = '"192.0.2.1" [02/Mar/2026:{} +0800]  "GET /px.gif?browserType=b&clientType=c&referrer=-&t=1 HTTP/1.0"  200 "/{}"'
    times = [("10:00:00", "b"), ("10:00:00", "a"), ("10:30:00", "c"), ("11:00:01", "d")]
    rows = spark.createDataFrame([("logs/26/03/02/10/x.log", line.format(*t)) for t in times], "file_path string, line string")
    found = sorted((r.hits, r.entry_page, r.exit_page) for r in visitors.sessions(rows).collect())
    assert found == [(1, '"/d"', '"/d"'), (3, '"/a"', '"/c"')]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_client_errors(spark, data_root, folder):
    path, expected = f"{data_root}/{folder}", defaultdict(lambda: [0, 0, 0])
    for place, name in enumerate(("beacon_lines", "combined_lines")):
        for row in _table(spark, path, name).collect():
            tokens = row.line.rstrip(" ").split(" ")
            if (len(tokens) == 10 if place == 0 else len(tokens) >= 9) and re.fullmatch(r"[+-]?\d+", tokens[8]):
                counts = expected[re.sub('^"|"$', "", tokens[0])]
                counts[place] += 1
                counts[2] += int(tokens[8]) >= 400
    found = {r[0]: list(r[1:]) for r in weblog.client_error_profile(spark, path).collect()}
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_and_revenue(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    records = etl.daily_record_merge(spark, path).collect()
    seen, paid = defaultdict(set), defaultdict(list)
    for row in records:
        if row.log_name == "game.login":
            seen[row.fields[2]].add(date.fromisoformat(row.log_date))
        if row.log_name == "game.pay" and re.fullmatch(r"[+-]?\d+(\.\d+)?", row.fields[4]):
            paid[row.log_date, row.server_id, row.fields[5]].append((row.fields[3], Decimal(row.fields[4])))
    cohorts = defaultdict(int)
    for days in seen.values():
        for day in days:
            cohorts[min(days), (day - min(days)).days] += 1
    expected = {(str(first), since): (n, cohorts[first, 0], n / cohorts[first, 0]) for (first, since), n in cohorts.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in etl.role_retention(spark, path).collect()} == expected
    revenue = {key: (len(rows), len({role for role, _ in rows}), sum(a for _, a in rows)) for key, rows in paid.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in etl.server_revenue_daily(spark, path).collect()} == revenue
