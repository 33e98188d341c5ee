"""Cohort revenue, rule previews, document keywords and item rules, against plain counts."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from millrace.operators import baskets
from millrace.operators import etl as etl_ops
from millrace.plans import etl, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cohort_revenue(spark, data_root, folder):
    path, seen, paid = f"{data_root}/{folder}", defaultdict(set), []
    for row in etl.daily_record_merge(spark, path).collect():
        day = date.fromisoformat(row.log_date)
        if row.log_name == "game.login":
            seen[row.fields[2]].add(day)
        if row.log_name == "game.pay" and re.fullmatch(r"[+-]?\d+(\.\d+)?", row.fields[4]):
            seen[row.fields[3]].add(day)
            paid.append((row.fields[3], day, row.fields[5], Decimal(row.fields[4])))
    first = {role: min(days) for role, days in seen.items()}
    sizes, expected = Counter(first.values()), {}
    for cohort, currency, day in {(first[role], currency, day) for role, day, currency, _ in paid}:
        so_far = [(role, amount) for role, at, kind, amount in paid if first[role] == cohort and kind == currency and at <= day]
        total = sum(amount for _, amount in so_far)
        expected[str(cohort), currency, (day - cohort).days] = (
            sizes[cohort], len({role for role, _ in so_far}), total, pytest.approx(float(total) / sizes[cohort]))
    found = etl.cohort_revenue(spark, path).collect()
    assert len(found) == len(expected) and {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_of_the_rules_in_use_and_of_changed_ones(spark, data_root, tmp_path, folder):
    path = f"{data_root}/{folder}"
    parsed = {r.log_name: r.n for r in etl.etl_line_counts(spark, path).collect()}
    same = etl.etl_rule_preview(spark, path, {}).collect()
    assert all(r.before == r.after == parsed.get(r.log_name, 0) and r.gained == r.lost == r.changed == 0 for r in same)
    found = etl.etl_rule_preview(spark, path).collect()
    assert all(r.after == r.before + r.gained - r.lost and r.before == parsed.get(r.log_name, 0) for r in found)
    assert {r.log_name for r in found if r.gained or r.lost or r.changed} <= set(etl.PROPOSED_RULES)
    file = tmp_path / "rules.properties"  # made-up settings beside the rules
    file.write_text("jobs=4\n" + "".join(f"{name}.pattern.type={pattern}\n".replace("\\", "\\\\")
                                         for name, pattern in etl.PROPOSED_RULES.items()))
    assert sorted(etl.etl_rule_preview(spark, path, str(file)).collect()) == sorted(found)


def test_preview_counts_each_kind_of_change(spark):
    # made-up lines and rules
    lines = ["k=1 a,1;", "k=2 b,22;", "k=3 -;", " ", "", "k=4 c,3; "]
    labelled = spark.createDataFrame([("x", line) for line in lines] + [("y", "k=5 a,1;"), ("z", " ")], "log_name string, line string")
    old = [etl_ops.Rule("x", r"(k=\d) (\w),(\d)(.*)", 4)]
    new = [etl_ops.Rule("x", r"(k=\d) ([\w-]),?(\d?)(;)", 4), etl_ops.Rule("y", r"(k=\d) (.*)(;)", 3)]
    found = {r[0]: tuple(r[1:]) for r in etl_ops.rule_preview(labelled, old, new).collect()}
    assert found == {"x": (4, 3, 3, 1, 1, 0), "y": (1, 0, 1, 1, 0, 0), "z": (0, 0, 0, 0, 0, 0)}
    longer = [etl_ops.Rule("x", r"(k=\d) (\w),(\d+)(.*)", 4)]
    assert [tuple(r)[1:] for r in etl_ops.rule_preview(labelled, old, longer).where("log_name = 'x'").collect()] == [(4, 3, 3, 0, 0, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_keywords(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    counts, langs = defaultdict(Counter), {}
    for row in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang", "text").collect():
        words = [word for word in re.split("[ \t\n\r\f]+", row.text or "") if word]
        if words:
            counts[row.doc_id].update(words)
            langs[row.doc_id] = row.lang
    sizes = Counter(langs.values())
    holding = Counter((langs[doc], word) for doc, words in counts.items() for word in words)
    expected = {}
    for doc, words in counts.items():
        lang = langs[doc]
        scored = [(-round(n * math.log(sizes[lang] / holding[lang, word]), 9), word.encode(), n) for word, n in words.items()
                  if holding[lang, word] < sizes[lang]]
        for position, (score, word, n) in enumerate(sorted(scored)[:10], 1):
            expected[doc, position] = (word.decode(), n, holding[lang, word.decode()], pytest.approx(-score))
    assert {tuple(r[:2]): tuple(r[2:]) for r in text.document_keywords(spark, path).collect()} == expected


def test_item_rules_of_all_sizes(spark):
    users = {user: {item for item in range(1, 8) if (user * item + user // item) % 3} for user in range(60)}
    rows = [(user, item, 1.0) for user, items in users.items() for item in items] * 2 + [(900, 1, None)]
    having = {s: sum(items.issuperset(s) for items in users.values()) for n in range(1, 8) for s in combinations(range(1, 8), n)}
    total, expected = sum(map(bool, users.values())), {}
    for items, count in having.items():
        for item in items if len(items) > 1 and count >= 5 else ():
            rest = tuple(i for i in items if i != item)
            expected[rest, item] = (count, pytest.approx(count / having[rest]), pytest.approx(count / having[rest] / (having[item,] / total)))
    found = baskets.association_rules(spark.createDataFrame(rows, "user_id long, item_id long, pref double")).collect()
    assert len(found) == len(expected) > 50 and {(tuple(r["items"]), r.also_item): tuple(r[2:]) for r in found} == expected
