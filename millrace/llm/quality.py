"""Quality rules: label each line as content or boilerplate, keep documents that are mostly content.

A linear-chain conditional random field reads a document's lines in order;
Viterbi decoding gives the jointly best labels.  The field is fitted on a
bounded sample of documents marked good or bad.  Only whole documents are marked,
so the lines get labels of their own first: a line takes its document's mark
unless it looks clearly like the lines of the other kind.  Plain counts (too few
words, too much repetition) reject a document before its lines are looked at.

Null, empty and blank texts have no words and are rejected.  Each input row
gives one output row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from millrace.llm import crf
from millrace.llm.sampling import labelled_sample
from millrace.llm.words import (byte_view, codes, filled, flat_lists, mixed, slices, split_words, sums_between,
                                word_hashes)

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_CLASS = 1500
# of the lines in a marked document, about three in four are taken to deserve its mark
MARK_ODDS = np.log(3)
LABEL_ROUNDS = 3
# describing words takes many times the memory of their text
SLICE = 1 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features and scores of neighbouring labels (1 is boilerplate)."""

    weights: np.ndarray
    moves: np.ndarray


@dataclass
class Measures:
    """Counts per document, features per line, and the documents' lines."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    lines: np.ndarray


def _byte_flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, np.uint8)
    flags[list(characters.encode())] = 1
    return flags


SYMBOL_BYTES = _byte_flags(SYMBOLS)
LINE_BYTES = [SYMBOL_BYTES, _byte_flags("!"), _byte_flags("0123456789"),
              _byte_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_flags(".,;:?")]


def repeated_words(hashes: np.ndarray, owner: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Marks words inside a window of ``width`` words that its text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    count = len(hashes) - width + 1
    if count > 0:
        windows = np.zeros(count, np.uint64)
        with np.errstate(over="ignore"):
            for step in range(width):
                windows = windows * np.uint64(0xD6E8FEB86659FD93) + hashes[step:step + count]
            windows ^= mixed(owner[:count])
        starts = np.flatnonzero(owner[:count] == owner[width - 1:])
        chosen = windows[starts]
        ordered = np.sort(chosen)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            near = again[np.minimum(np.searchsorted(again, chosen), len(again) - 1)]
            starts = starts[near == chosen]
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + width, -1)
    return np.cumsum(covered[:-1]) > 0


def measure(texts: pa.Array) -> Measures:
    """Count and describe whole texts and all their lines."""
    texts = filled(texts)
    lines, per_text = flat_lists(pc.split_pattern(texts, "\n"))
    line_owner = np.repeat(np.arange(len(texts)), per_text)
    words = split_words(lines)
    hashes, owner = word_hashes(words.values), line_owner[words.owner]
    repeated = repeated_words(hashes, owner)
    per_doc = lambda values, at: np.bincount(at, values, len(texts)).astype(np.int64)

    has_word = words.counts > 0
    spoken = np.flatnonzero(has_word)
    keys = pd.DataFrame({"text": line_owner[spoken], "line": codes(lines)[spoken]})
    again = np.zeros(len(lines), bool)
    again[spoken] = keys.duplicated().to_numpy()

    raw, bounds = byte_view(texts)
    characters = pc.utf8_length(words.values).to_numpy(zero_copy_only=False)
    counts = {"n_words": per_doc(words.counts, line_owner), "word_chars": per_doc(characters, owner),
              "n_symbols": sums_between(SYMBOL_BYTES[raw], bounds), "n_dup_lines": per_doc(again, line_owner),
              "n_repeat_words": per_doc(repeated, owner)}

    raw, bounds = byte_view(lines)
    size, count = np.maximum(1, np.diff(bounds)), np.maximum(1, words.counts)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    per_line = lambda values: np.bincount(words.owner, values, len(lines)) / count
    shares = [np.minimum(1, 5 * sums_between(flags[raw], bounds) / size) for flags in LINE_BYTES]
    features = np.column_stack([np.ones(len(lines)), *shares, per_line(same), per_line(repeated), again,
                                np.minimum(words.counts, 50) / 50, np.minimum(per_line(characters), 20) / 20])
    return Measures(counts, features[has_word], words.counts[has_word], line_owner[has_word])


def _chains(owner: np.ndarray) -> tuple[np.ndarray, crf.Chains]:
    """The texts that have lines, and their lines as sequences."""
    present, lengths = np.unique(owner, return_counts=True)
    return present, crf.Chains(lengths)


def boilerplate_lines(found: Measures, model: LineModel | None) -> np.ndarray:
    """1 for each boilerplate line and 0 for each content line, of the lines with a word."""
    if model is None or not len(found.lines):
        return np.zeros(len(found.lines), np.int8)
    return crf.viterbi(found.features @ model.weights, _chains(found.lines)[1], model.moves)


def content_shares(found: Measures, model: LineModel | None, texts: int) -> np.ndarray:
    """The share of each text's words that stand in content lines; 0 without words."""
    boilerplate = boilerplate_lines(found, model)
    total = np.bincount(found.lines, found.line_words, texts)
    return np.bincount(found.lines, found.line_words * (1 - boilerplate), texts) / np.maximum(1, total)


def verdicts(texts: pa.Array, model: LineModel | None) -> dict[str, np.ndarray]:
    """Counts, content share and decision for each text."""
    found = measure(texts)
    share = content_shares(found, model, len(texts))
    words, repeats = found.counts["n_words"], found.counts["n_repeat_words"]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return found.counts | {"base_failed": failed, "kept": ~failed & (share >= MIN_CONTENT_SHARE),
                           "content_share": share}


def line_labels(features: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Which lines are boilerplate, from the marks of the documents that they stand in.

    Lines are scored one by one, without their neighbours, and labelled again by
    their score and their document's mark.
    """
    labels, alone = bad, crf.Chains(np.ones(len(bad)))
    for _ in range(LABEL_ROUNDS):
        weights, _ = crf.fit(crf.Dense(features), alone, labels)
        labels = (features @ weights + np.where(bad, MARK_ODDS, -MARK_ODDS) > 0).astype(np.int64)
    return labels


def fit_line_model(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LineModel | None:
    """Fit the field on up to ``per_class`` good and as many bad documents.

    Executors describe the sampled lines; only their numbers reach the driver.
    Without examples of both kinds there is no model, and every line is content.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            found = measure(batch.column("text"))
            ids, marks = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("doc_id", "label"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids[found.lines], "label": marks[found.lines].astype(np.int32),
                "features": pa.array(list(found.features.astype(np.float32)), pa.list_(pa.float32()))})

    sample = labelled_sample(documents, labels, "quality", per_class)
    lines = sample.mapInArrow(describe, "doc_id long, label int, features array<float>").toPandas()
    if lines["label"].nunique() < 2:
        return None
    lines = lines.sort_values("doc_id", kind="stable")
    features = np.stack(lines["features"].to_numpy()).astype(np.float64)
    labels = line_labels(features, 1 - lines["label"].to_numpy())
    weights, moves = crf.fit(crf.Dense(features), _chains(lines["doc_id"].to_numpy())[1], labels)
    return LineModel(weights, moves)


def judge(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """One row per document with its counts, content share and decision."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | verdicts(batch.column("text"), model))

    return documents.select("doc_id", "text").mapInArrow(run, VERDICT_SCHEMA)


def keep_good(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """The documents that pass, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            yield batch.filter(pa.array(verdicts(batch.column("text"), model)["kept"]))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document, with a line model fitted on the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(documents, fit_line_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet")))
