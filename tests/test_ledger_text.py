"""Ledger parsing and profit, word counts."""

import re

from millrace.operators import ledger, text


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line string")


def test_profit_small_case(spark):
    lines = _lines(spark, [("biz/sell/s.csv", "1,3,100,2013-01-05"), ("biz/sell/s.csv", "2,1,50,2013-02-01\r"),
                           ("biz/purchase/p.csv", "1\t2,40,2013-01-02"), ("biz/other/o.csv", "2013-01-31,20"),
                           ("biz/other/o.csv", "date,amount"), ("biz/sell/s.csv", ""),
                           ("biz/sell/s.csv", "3,1,n/a,2013-01-09"), ("biz/sell/s.csv", "4,1,5,2013/01/09"),
                           ("biz/sell/s.csv", "5,1,5,2013-02-30")])
    got = {r.month: tuple(r)[1:] for r in ledger.monthly_profit(lines).collect()}
    assert got == {"2013-01": (300, 80, 20, 200), "2013-02": (50, None, 0, None)}
    assert ledger.bad_lines(lines).count() == 5
    one = ledger.profit_for_month(lines, "2013-03").first()
    assert (one.month, one.sales, one.purchases, one.other, one.profit) == ("2013-03", None, None, 0, None)


def test_large_products_stay_exact(spark):
    lines = _lines(spark, [("biz/sell/s.csv", "1,3000000,900000000,2025-01-05"), ("biz/sell/s.csv", "1,-2,5,2025-01-05")])
    tot = ledger.ledger_totals(ledger.ledger_rows(lines)).first()
    assert tot.total == 3000000 * 900000000 - 10 and tot.rows == 2


def test_word_count(spark):
    docs = spark.createDataFrame([("a b\tb\nc\r\fc c",), (None,), ("Ünï  a,\u000bb",)], "text string")
    got = {r.word: r.n for r in text.word_count(docs, "text").collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "Ünï": 1, "a,\u000bb": 1}


def test_frequent_words_exact_counts(spark):
    docs = spark.createDataFrame([("x " * 40 + "y " * 20 + " ".join(f"w{i}" for i in range(300)),)], "text string")
    got = {r.word: r.n for r in text.frequent_words(docs, "text", 0.05).collect()}
    assert got == {"x": 40, "y": 20}


def test_keywords_shuffle_texts_and_not_their_single_words(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "a b b"), (2, "en", "a c"), (3, None, "d")], "doc_id long, lang string, text string")
    found = text.keywords(docs, "lang")
    assert sorted((r.doc_id, r.word, r.n) for r in found.collect()) == [(1, "b", 2), (2, "c", 1)]
    found.explain()
    assert not re.search(r"Exchange hashpartitioning\(_group#\d+, doc_id#\d+L, word#", capsys.readouterr().out)
