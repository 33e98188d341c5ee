"""Click depths and ranks by visits, against plain walks and steps."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from millrace.operators import graph as graph_ops
from millrace.operators.weblog import valid_hits
from millrace.plans import graph


def _depths(links, starts):
    out, pages = defaultdict(set), {page for link in links for page in link}
    for src, dst in links:
        out[src].add(dst)
    depth = {page: 0 for page in starts if page in pages}
    queue = list(depth)
    for page in queue:
        for after in out[page] - depth.keys():
            depth[after] = depth[page] + 1
            queue.append(after)
    return {page: depth.get(page) for page in pages}


@pytest.mark.parametrize("folder, starts", [("sf0.001", (1,)), ("odd", (1,)), ("odd", (7, 30, -5)), ("odd", (-5,))])
def test_click_depths(spark, data_root, folder, starts):
    links = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/links.parquet").select("src", "dst").collect()]
    found = graph.click_depth(spark, f"{data_root}/{folder}", starts).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.depth for r in found} == _depths(links, starts)


def test_long_paths_and_loops(spark, tmp_out):
    links = [(i, i + 1) for i in range(12)] + [(5, 0), (3, 3), (40, 41)]
    found = graph_ops.click_depths(spark.createDataFrame(links, "src long, dst long"), [0], f"{tmp_out}/depths")
    assert {r.id: r.depth for r in found.collect()} == _depths(links, [0])


def _ranks(hits):
    """Moves and ranks of ``(address, time, page)`` hits."""
    moves, visitors = Counter(), defaultdict(set)
    for address, at, page in hits:
        visitors[address].add((at, page.encode()))
    for seen in visitors.values():
        ordered = sorted(seen)
        for (before, one), (after, other) in zip(ordered, ordered[1:]):
            if one != other and after - before <= timedelta(minutes=30):
                moves[one.decode(), other.decode()] += 1
    pages, leaving = {page for _, _, page in hits}, Counter()
    for (one, _), n in moves.items():
        leaving[one] += n
    ranks = dict.fromkeys(pages, 1.0)
    for _ in range(10 if moves else 0):
        base = 0.15 / len(pages) * sum(ranks[page] for page in leaving)
        new = dict.fromkeys(pages, base)
        for (one, other), n in moves.items():
            new[other] += 0.85 * n / leaving[one] * ranks[one]
        ranks = new
    total, arrivals = sum(ranks.values()), Counter()
    for (_, other), n in moves.items():
        arrivals[other] += n
    return {page: (arrivals[page], pytest.approx(rank / total)) for page, rank in ranks.items()}, moves


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_by_visits(spark, data_root, tmp_out, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/beacon_lines.parquet").select("file_path", "line")
    hits = [(r.remote_addr, r.ts, r.page) for r in valid_hits(lines).where("ts is not null").collect()]
    expected, moves = _ranks(hits)
    found = graph.run_visit_ranks(lines.unionAll(lines.limit(50)), f"{tmp_out}/ranks")
    assert {r.page: (r.moves_in, r.rank) for r in found.collect()} == expected
    assert {tuple(r)[:2]: r.n for r in spark.read.parquet(f"{tmp_out}/ranks/moves").collect()} == moves


def test_pages_without_moves_rank_the_same(spark, tmp_out):
    # made-up beacon lines
    line = '"192.0.2.{}" [02/Mar/2026:10:00:00 +0800]  "GET /px.gif?browserType=b&clientType=c&referrer=-&t=1 HTTP/1.0"  200 "/{}"'
    rows = spark.createDataFrame([("logs/26/03/02/10/x.log", line.format(i, i)) for i in range(4)], "file_path string, line string")
    assert [(r.moves_in, r.rank) for r in graph.run_visit_ranks(rows, f"{tmp_out}/ranks").collect()] == [(0, 0.25)] * 4
