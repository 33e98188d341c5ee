"""Word frequency jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.catalog import table
from millrace.operators import text
from millrace.sources.sinks import key_value_text, write_text


def word_count(spark, data_dir):
    """Frequency of every token over all document texts."""
    return text.word_count(table(spark, data_dir, "documents").select("text"), "text")


def approx_top_words(spark, data_dir):
    """Tokens holding at least 0.1% of all tokens."""
    return text.frequent_words(table(spark, data_dir, "documents").select("text"), "text", 0.001)


def document_keywords(spark, data_dir):
    """The ten words that set each document apart from the others in its language."""
    return text.keywords(table(spark, data_dir, "documents").select("doc_id", "lang", "text"), "lang")


def run_word_count(spark, df, col: str, out: str) -> None:
    """Write ``word<TAB>n`` lines."""
    write_text(text.word_count(df, col), out, key_value_text(F.col("word"), F.col("n")), mode="overwrite")
