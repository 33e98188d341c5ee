"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, plus a thin
function of ``(spark, sf_dir)`` that applies it to a whole table.
"""
