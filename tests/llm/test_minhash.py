"""Groups of near duplicates against all pairs compared one by one; components against a simple search."""

import random
import re

import pytest

from millrace.llm.components import components
from millrace.llm.minhash import Likeness, near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or {tuple(words)}


def least_reachable(nodes, links):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def expected(rows, like):
    sets = [(i, shingles(t, like.words)) for i, t in rows]
    links = [(a, b) for n, (a, one) in enumerate(sets) for b, other in sets[:n]
             if one and other and 100 * len(one & other) >= like.percent * len(one | other)]
    return {i: (len(s), least_reachable([i for i, _ in rows], links)[i]) for i, s in sets}


def edited(source, words, edits):
    text = list(words)
    for _ in range(edits):
        text[source.randrange(len(text))] = f"new{source.randrange(10 ** 6)}"
    return " ".join(text)


@pytest.mark.parametrize("like", [Likeness(3, 85), Likeness(5, 80)])
def test_same_groups_as_all_pairs(spark, like):
    source = random.Random(like.words)
    word = lambda: f"w{source.randrange(3000)}"
    rows = [None, "", " \n ", "one", "One", "two words", "two  words", "Ünï one", "üNï one", "x " * 400, "x " * 90]
    for size, copies, edits in ((60, 5, 1), (100, 8, 4), (150, 90, 9), (150, 12, 0), (2500, 3, 40)):
        base = [word() for _ in range(size)]
        rows += [edited(source, base, source.randint(0, edits)) for _ in range(copies)]
    rows += [" ".join(word() for _ in range(source.randint(1, 80))) for _ in range(40)]
    source.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, id int, size int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, like).collect()}
    assert found == expected(rows, like)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (0, "A b c d e f")], "doc_id long, text string")
    assert sorted(r.component_id for r in near_duplicates(docs, Likeness()).collect()) == [0, 0, 0]
    assert near_duplicates(docs.limit(0), Likeness()).count() == 0


def test_components_of_chains_stars_and_noise(spark):
    source = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(source.randrange(200, 400), source.randrange(200, 400)) for _ in range(120)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert len(found) == len(nodes)
    assert {r.node: r.component for r in found} == least_reachable(nodes, [x for x in links if x[0] != x[1]])
