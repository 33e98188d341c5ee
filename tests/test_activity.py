"""Active addresses from stored summaries against exact counts."""

from collections import defaultdict
from datetime import timedelta

import pytest

from millrace.operators import activity
from millrace.operators.weblog import valid_hits
from millrace.plans import weblog
from millrace.session import run_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, data_root, folder):
    path, seen = f"{data_root}/{folder}", defaultdict(set)
    for row in valid_hits(spark.read.parquet(f"{path}/beacon_lines.parquet")).where("ts is not null").select(
            "ts", "remote_addr").distinct().collect():
        seen[row.ts.date()].add(row.remote_addr)
    found = {r.day: (r.daily, r.weekly) for r in weblog.active_addresses(spark, path).collect()}
    assert set(found) == {str(day) for day in seen}
    for day, addresses in seen.items():
        week = set().union(*(seen.get(day - timedelta(days=back), set()) for back in range(7)))
        for estimate, exact in zip(found[str(day)], (len(addresses), len(week))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_late_and_repeated_lines(spark):
    # made-up beacon lines
    line = '"{}" [{}/Mar/2026:10:00:00 +0800]  "GET /px.gif?browserType=b&clientType=c&referrer=-&t=1 HTTP/1.0"  200 "/p"'
    table = lambda *hits: spark.createDataFrame([("logs/26/03/02/10/x.log", line.format(*hit)) for hit in hits],
                                                "file_path string, line string")
    path = run_dir(spark, "summaries")
    activity.add_summaries(table(("a", "02"), ("b", "02"), ("b", "10")), path)
    activity.add_summaries(table(("a", "02"), ("c", "02"), ("a", "08")), path)
    found = activity.active_addresses(activity.read_summaries(spark, path)).collect()
    assert sorted(tuple(r) for r in found) == [("2026-03-02", 3, 3), ("2026-03-08", 1, 3), ("2026-03-10", 1, 2)]
