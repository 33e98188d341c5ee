"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import pytest

from millrace.llm import phrases
from millrace.llm.phrases import Rules


def expected(rows, rules):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for size in range(1, rules.most_words + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= rules.least_count}
        inner = {}
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    part = phrase[i:i + size]
                    inner[part] = max(inner.get(part, 0), a)
        scored = []
        for phrase, a in often.items():
            if 100 * inner.get(phrase, 0) >= rules.same_percent * a:
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:rules.best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows(source):
    """Sentences of few words, so that many phrases repeat, with fixed expressions and odd characters among them."""
    words = ["a", "B", "the", "mill", "Été", "x\x01", "x", "\x00", "été", "river", "-", "日本"]
    fixed = ["in spite of the", "once upon a time there", "x \x00 x"]
    rows = [(None, "in spite of  the\tmill"), ("en", None), ("en", ""), ("fr", " \n.. "), (None, None), ("und", "a b a b")]
    for _ in range(400):
        text = "".join(source.choice([source.choice(words), source.choice(words), source.choice(fixed)])
                       + source.choice([" ", " ", " ", "  ", "\t", ".", ", ", "\r\n", "\x0b", "; "])
                       for _ in range(source.randrange(60)))
        rows.append((source.choice(["en", "en", "en", "fr", None]), text))
    return rows


@pytest.mark.parametrize("rules", [Rules(least_count=20), Rules(4, 5, 80, 50), Rules(2, 3, 100, 10)])
def test_same_phrases_as_plain_counting(spark, rules):
    rows = made_up_rows(random.Random(rules.least_count))
    docs = spark.createDataFrame([(lang, text, 1, "p") for lang, text in rows], "lang string, text string, n int, words string")
    found = sorted(tuple(row) for row in phrases.collocations(docs, rules).collect())
    assert found == expected(rows, rules) and len(found) > 10


def test_large_counts_stay_exact(spark):
    big = 4_000_000_000_000
    table = spark.createDataFrame([("en", ["a"], big), ("en", ["b"], big - 1), ("en", ["a", "b"], big - 3)],
                                  "lang string, words array<string>, n long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    row = phrases.scored_phrases(table, totals, Rules()).first()
    assert row.score == 1000 * (big - 3) * 9 * big // (big * (big - 1))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
