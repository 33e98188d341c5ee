"""PageRank and graph measures against small cases and a NumPy model."""

import numpy as np
import pytest

from millrace.operators import graph
from millrace.session import run_dir


def _links(spark, adjacency):
    return spark.createDataFrame([(s, d) for s, ds in adjacency.items() for d in ds], "src long, dst long")


def numpy_ranks(edges, steps, d=0.85, normalise=True):
    """Direct model of the rank step: weights over distinct links, out-degree with repeats."""
    ids = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    deg = {}
    for s, _ in edges:
        deg[s] = deg.get(s, 0) + 1
    w = np.zeros((n, n))
    for s, t in set(edges):
        w[index[t], index[s]] = 1.0 / deg[s]
    has_out = np.array([v in deg for v in ids])
    r = np.ones(n)
    for _ in range(steps):
        r = (1 - d) / n * r[has_out].sum() + d * w @ r
    return dict(zip(ids, r / r.sum() if normalise else r))


def _step_once(spark, links):
    g = graph.RankGraph(links)
    ones = g.initial()
    path = run_dir(spark, "test_step") + "/r"
    g.write_step(ones, g.stats(ones), path)
    return {r.id: r.rank for r in spark.read.parquet(path).collect()}


@pytest.mark.parametrize("adjacency,expected", [
    ({1: [2, 3, 4], 2: [3, 4], 3: [4], 4: [2]}, [0.15, 1.283333, 0.858333, 1.708333]),
    ({1: [2, 3], 2: [3]}, [0.1, 0.525, 1.375]),
    ({1: [2, 2, 3], 2: [1], 3: [1]}, [1.85, 0.433333, 0.433333]),
])
def test_one_step(spark, adjacency, expected):
    got = _step_once(spark, _links(spark, adjacency))
    assert [round(got[i], 6) for i in sorted(got)] == expected


def test_ten_steps_sample(spark):
    links = _links(spark, {1: [2, 3, 4], 2: [3, 4], 3: [4], 4: [2]})
    g = graph.RankGraph(links)
    ranks = graph.normalise(graph.run_steps(spark, g, 10, run_dir(spark, "test_pr")))
    got = {r.id: r.rank for r in ranks.collect()}
    assert [round(got[i], 6) for i in sorted(got)] == [0.0375, 0.373893, 0.206376, 0.382231]


def test_more_steps_on_an_invented_graph(spark):
    edges = [(i, (i * i + 3) % 40) for i in range(30)] + [(i, (7 * i + 1) % 40) for i in range(30)] + [(2, 7), (2, 7)]
    g = graph.RankGraph(spark.createDataFrame(edges, "src long, dst long"))
    got = {r.id: r.rank for r in graph.normalise(graph.run_steps(spark, g, 10, run_dir(spark, "invented"))).collect()}
    want = numpy_ranks(edges, 10)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_resume_from_kept_steps(spark):
    links = _links(spark, {1: [2, 3], 2: [3], 3: [1], 4: [1]})
    state = run_dir(spark, "resume")
    g = graph.RankGraph(links)
    graph.run_steps(spark, g, 4, state)
    resumed = {r.id: r.rank for r in graph.normalise(graph.run_steps(spark, g, 10, state)).collect()}
    want = numpy_ranks([(1, 2), (1, 3), (2, 3), (3, 1), (4, 1)], 10)
    assert all(abs(resumed[k] - want[k]) < 1e-12 for k in want)


def test_against_numpy_on_table(spark, data_root):
    links = spark.read.parquet(f"{data_root}/sf0.001/links.parquet")
    edges = [(r.src, r.dst) for r in links.collect()]
    g = graph.RankGraph(links)
    got = {r.id: r.rank for r in graph.normalise(graph.run_steps(spark, g, 10, run_dir(spark, "tbl"))).collect()}
    want = numpy_ranks(edges, 10)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12


def test_until_stable(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 2), (4, 3)]
    g = graph.RankGraph(spark.createDataFrame(edges, "src long, dst long"))
    ranks, steps = graph.run_until_stable(spark, g, run_dir(spark, "stable"), tol=1e-6, max_steps=200)
    got = {r.id: r.rank for r in ranks.collect()}
    want = numpy_ranks(edges, steps)
    assert steps < 200 and max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_degrees_and_dangling(spark):
    links = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (2, 3), (4, 3)], "src long, dst long")
    deg = {r.id: tuple(r)[1:] for r in graph.node_degrees(links).collect()}
    assert deg == {1: (2, 1, 0, 0), 2: (2, 2, 3, 2), 3: (0, 0, 2, 2), 4: (1, 1, 0, 0)}
    assert [tuple(r) for r in graph.dangling_pages(links).collect()] == [(3, 2)]
    w = {(r.src, r.dst): r.weight for r in graph.transition_weights(links).collect()}
    assert w == {(1, 2): 0.5, (2, 2): 0.5, (2, 3): 0.5, (4, 3): 1.0}


def test_top_ranked_order_and_ties(spark):
    ranks = spark.createDataFrame([(5, 0.2), (3, 0.5), (9, 0.2), (1, 0.1), (2, 0.5)], "id long, rank double")
    got = [tuple(r) for r in graph.top_ranked(ranks, 4).collect()]
    assert got == [(1, 2, 0.5), (2, 3, 0.5), (3, 5, 0.2), (4, 9, 0.2)]


@pytest.mark.parametrize("nodes", [graph.BROADCAST_NODES, 0])
def test_hub_pages_and_large_graphs(spark, monkeypatch, nodes):
    monkeypatch.setattr(graph, "BROADCAST_NODES", nodes)
    edges = [(1, i) for i in range(2, 90)] + [(i, 1) for i in range(2, 60)] + [(i, i + 1) for i in range(2, 50)]
    g = graph.RankGraph(spark.createDataFrame(edges, "src long, dst long"))
    got = {r.id: r.rank for r in graph.normalise(graph.run_steps(spark, g, 4, run_dir(spark, "hubs"))).collect()}
    want = numpy_ranks(edges, 4)
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert nodes or g.hubs.where("src = 1 and parts > 1").count() == 1


def test_no_links_give_no_ranks(spark):
    g = graph.RankGraph(spark.createDataFrame([], "src long, dst long"))
    assert graph.normalise(graph.run_steps(spark, g, 2, run_dir(spark, "none"))).isEmpty()
    assert graph.run_until_stable(spark, g, run_dir(spark, "none"))[0].isEmpty()
