"""Quality counts against a plain count, and decisions against held-out marks."""

import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from millrace.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
    covered = {i + k for i, window in enumerate(windows) if window in again for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_match_a_plain_count(spark, data_root):
    # made-up texts with repeated lines and windows, odd white space and symbols
    texts = [None, "", " \n\t", "a b\na b\n \n \na b", "x y z w v u t s r " * 3, "é#|<>\x0b\x1ca\x85b 🙂", "w " * 25,
             "one\r\none\r\n", " ".join(map(str, range(60))) + "\n" + " ".join(map(str, range(20, 40)))]
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    rows = [(-1 - i, t) for i, t in enumerate(texts)] + [tuple(r) for r in given]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    known = dict(rows)
    found = quality.judge(docs, None).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[1:7]) == plain_counts(known[row.doc_id]), known[row.doc_id]
        assert row.kept == (not row.base_failed)  # without a model every line is content


def test_held_out_decisions(spark, data_root):
    path = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality.fit_line_model(docs, labels.where(~held))
    result = {(r.quality, r.kept): r["count"] for r in quality.judge(docs, model).join(labels.where(held), "doc_id")
              .groupBy("quality", "kept").count().collect()}
    assert result[1, True] > 0.93 * (result[1, True] + result.get((1, False), 0))
    assert result[0, False] > 0.9 * (result[0, False] + result.get((0, True), 0))
    kept = quality.keep_good(docs.withColumn("content_share", F.lit(1)), model)
    assert kept.columns == [*docs.columns, "content_share"]
    assert kept.count() == quality.judge(docs, model).where("kept").count()


def test_content_inside_boilerplate_is_told_apart(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_line_model(docs, labels)
    good = [r.text.split("\n")[:6] for r in docs.join(labels, "doc_id").where("quality = 1 and lang = 'en'")
            .where(F.size(F.split("text", "\n")) >= 6).orderBy("doc_id").limit(20).collect()]
    # made-up menu and symbol lines around the text
    menu = ["Home | About | Shop | Contact | Help | Terms", "BUY NOW!! CLICK HERE!! BEST PRICES!! CALL TODAY!!",
            "win$$$ more### cash%%% each*** day&&& here### now$$$"] * 2
    found = quality.measure(pa.array(["\n".join([*menu, *lines, *menu]) for lines in good]))
    marks = quality.boilerplate_lines(found, model).astype(int)
    inside = [mark for row in range(len(good)) for mark in marks[found.lines == row][6:-6]]
    around = [mark for row in range(len(good)) for mark in [*marks[found.lines == row][:6], *marks[found.lines == row][-6:]]]
    assert sum(inside) < 0.1 * len(inside) and sum(around) > 0.9 * len(around)
    shares = quality.content_shares(found, model, len(good))
    assert ((shares > 0.1) & (shares < 1)).all()


def test_no_examples_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.fit_line_model(docs, labels) is None
    assert quality.judge(docs.limit(0), None).count() == 0


def test_memory_is_bounded_for_large_batches():
    # made-up texts, 7 MB in one batch
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{n % 97}" for n in range(at, at + 2500)) for at in range(750)]})
    run = quality.keep_good(SimpleNamespace(schema=None, mapInArrow=lambda run, schema: run), None)
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in run(iter([batch]))) == 0
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
