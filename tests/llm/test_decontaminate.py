"""Benchmark items in documents against a comparison of every item with every window."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import decontaminate as leaks


def plain(text):
    words = (re.sub(r"[!-/:-@\[-`{-~]", "", word) for word in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()))
    return [word for word in words if word]


@pytest.fixture(scope="module")
def made_up():
    source = random.Random(4)
    word = lambda: "".join(source.choice("abcdefghij") for _ in range(source.randint(1, 7)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 0, 4, 5, 7, 15, 20, 33, 59, 100, 250, 400])]
    filler = lambda n: " ".join(word() for _ in range(n))
    texts = [None, "", "  \n", filler(3000)]
    for _, text in items:
        words = text.split()
        late = words[:-1] + ["other"]
        texts += [text, f"{filler(30)} {text.upper()}. {filler(9)}", f"{filler(5)}\n({', '.join(words)}) - {text}",
                  f"{filler(40)} {' '.join(late)} {filler(3)}", f"{' '.join(words[:len(words) // 2])} {filler(50)}"]
    return items, list(enumerate(texts))


def test_finds_all_that_a_full_comparison_finds(spark, made_up):
    items, texts = made_up
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts], "doc_id long, text string, item_id long")
    bench = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    expected = {}
    for doc, text in texts:
        words = plain(text)
        for item, target in items:
            want = leaks.shingle_weights(plain(target))
            size = len(plain(target))
            near = [leaks.similarity(want, leaks.shingle_weights(words[at:at + size]))
                    for at in range(max(1, len(words) - size + 1))]
            if want and max(near) >= leaks.SIMILARITY:
                expected[doc, item] = max(near)
            if 0 < size < leaks.SHINGLE and any(words[at:at + size] == plain(target) for at in range(len(words))):
                expected[doc, item] = 1
    found = leaks.find_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)
    whole = {i: plain(t) for i, t in items}
    for row in found:
        if row.similarity == 1:
            assert plain(texts[row.doc_id][1][row.start:row.end]) == whole[row.item_id]
    clean = leaks.without_items(docs, bench)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in texts} - {doc for doc, _ in expected}
    assert clean.columns == docs.columns and leaks.find_items(docs, bench.limit(0)).count() == 0


def test_finds_copies_with_changed_passages():
    source = random.Random(6)
    filler = lambda n: ["".join(source.choice("abcdefghij") for _ in range(source.randint(1, 7))) for _ in range(n)]
    items = [filler(n) for n in [20, 48, 130, 200, 300]]
    index, texts, expected = leaks.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)]), [], {}
    for item, words in enumerate(items):
        want, size = leaks.shingle_weights(words), len(words)
        for run in {1, size // 24, size // 12}:
            for at in (0, size // 3, size - run):
                for new in (words[:at] + filler(run) + words[at + run:], words[:at] + filler(run) + words[at:],
                            words[:at] + words[at + run:]):
                    text = filler(30) + new + filler(40)
                    best = max(leaks.similarity(want, leaks.shingle_weights(text[start:start + size]))
                               for start in range(len(text) - size + 1))
                    if best >= leaks.SIMILARITY:
                        expected[len(texts), item] = best
                    texts.append(" ".join(text))
    found = {(text, item): alike for text, item, _, _, alike in index.matches(pa.array(texts))}
    assert len(expected) > 50 and found == pytest.approx(expected)


def test_all_fingerprints_within_the_radius_are_found():
    source = np.random.default_rng(2)
    marks = source.integers(0, 2 ** 63, 50).astype(np.uint64)
    wide, narrow = (leaks.Shelf(5, nearby, marks, np.arange(50), np.zeros(50, int)) for nearby in (True, False))
    flips = [sum(1 << int(bit) for bit in source.choice(64, count, replace=False)) for count in range(12)]
    asked = np.array([int(mark) ^ flip for mark in marks for flip in flips], np.uint64)
    for shelf, radius in ((wide, 7), (narrow, 3)):
        expected = {(i, j) for i, one in enumerate(asked) for j, other in enumerate(marks)
                    if int(one ^ other).bit_count() <= radius}
        assert set(zip(*(side.tolist() for side in shelf.close(asked)))) == expected
