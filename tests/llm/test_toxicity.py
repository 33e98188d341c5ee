"""Toxicity scores on held-out documents, spans, and odd texts."""

from millrace.llm import toxicity


def test_held_out_accuracy_and_spans(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    rows = toxicity.document_toxicity(spark, path).join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert len(rows) == docs.count()
    known = [r for r in rows if r.held_out and r.toxic is not None]
    toxic = [r for r in known if r.toxic]
    assert sum(r.predicted for r in toxic) > 0.85 * len(toxic)
    assert sum(not r.predicted for r in known if not r.toxic) > 0.97 * (len(known) - len(toxic))
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert all(row.text[s.start:s.end].split() == [row.text[s.start:s.end]] for s in row.spans)


def test_odd_texts_and_missing_examples(spark):
    # made-up texts; "vile" marks the toxic ones, each time after another word
    texts = [f"some words and w{i} vile things" if i % 2 else f"some words and w{i} things" for i in range(80)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.fit_model(docs, labels)
    odd = [(0, None), (1, ""), (2, " \n "), (3, "so vile."), (4, "x" * 100000), (4, "vile " * 30000)]
    found = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [len(r.spans) for r in sorted(found, key=lambda r: (r.doc_id, len(r.spans)))] == [0, 0, 0, 1, 0, 30000]
    assert all((r.score > 0.5) == bool(r.spans) for r in found)
    assert toxicity.fit_model(docs, labels.where("toxic = 0")) is None
    assert toxicity.score(docs, None).where("score = 0").count() == 80
