"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXT_CHARS = 20_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label value 0 and 1: ``doc_id, text, label``.

    The choice follows a hash of the id, so it is the same on every run.  Only
    texts of up to ``SAMPLE_TEXT_CHARS`` characters serve as examples, which
    bounds the sample's size.  Rows without text or label are no examples.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    mixed = F.xxhash64("doc_id", F.lit(label))
    ids = [known.where(F.col("label") == value).orderBy(mixed, "doc_id").limit(per_class) for value in (0, 1)]
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_TEXT_CHARS))
    # per_class bounds the broadcast side
    return texts.join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id").select("doc_id", "text", "label")
