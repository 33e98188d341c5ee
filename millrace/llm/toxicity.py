"""Toxicity: tag toxic words with a linear-chain conditional random field and score documents.

Documents carry toxic/clean marks, words do not, so word labels are derived
first: a word of a toxic document is labelled toxic if it, or its beginning,
turns up almost only in toxic documents, in too many contexts for chance.  The field
reads each line as a sequence; forward-backward marginals give every word's
probability.  A document's score grows with its expected number of toxic words
and its most toxic word, and offending words are returned with their offsets.

Null, empty and blank texts have no words; they get the lowest score of the
model and no spans.  Each input row gives one output row, repeated rows
included.  Only texts are read when scoring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import crf
from millrace.llm.sampling import labelled_sample
from millrace.llm.words import filled, flat_lists, mixed, slices, split_words, word_hashes

SAMPLE_PER_CLASS = 2000
FITTED_PER_CLASS = 400
PREFIX_CHARS = (3, 4, 5, 6, 7)
HINT_EVIDENCE, MARKER_EVIDENCE = 4.0, 10.0
MARKER_SHARE = 0.8
CLEAN_PER_TOXIC = 8
PUNCTUATION = ".,;:!?\"'()[]|*#$%&"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCORE_SCHEMA = "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Telling words and word beginnings (one list for each length), their weights, label moves and
    the score's calibration."""

    known: list[pa.Array]
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray


@dataclass
class Tokens:
    """Words of several texts: whole and as beginnings of each length, and the text of each."""

    forms: list[pa.Array]
    text: np.ndarray
    chains: crf.Chains


def tokenize(texts: pa.Array) -> Tokens:
    """Lower-cased words without outer punctuation; each line with words is a sequence."""
    lines, per_text = flat_lists(pc.split_pattern(filled(texts), "\n"))
    found = split_words(lines)
    normal = pc.utf8_trim(pc.utf8_lower(found.values), characters=PUNCTUATION)
    return Tokens([normal, *(pc.utf8_slice_codeunits(normal, 0, size) for size in PREFIX_CHARS)],
                  np.repeat(np.arange(len(texts)), per_text)[found.owner],
                  crf.Chains(found.counts[found.counts > 0]))


def _design(tokens: Tokens, known: list[pa.Array]) -> crf.Sparse:
    """Feature ids: a constant, and each form's place in its list (the place after the last if unknown)."""
    ids, first = [np.zeros(len(tokens.text), np.int64)], 1
    for values, kept in zip(tokens.forms, known):
        ids.append(first + pc.fill_null(pc.index_in(values, kept), len(kept)).to_numpy().astype(np.int64))
        first += len(kept) + 1
    return crf.Sparse(np.column_stack(ids), first)


def _telling(values: pa.Array, context: np.ndarray, toxic: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Values that lean to toxic texts, and those of them that mark toxic words.

    Copies of a text repeat their contexts, so a value counts once for each
    word before it.  Evidence is the log-likelihood ratio of its share of
    toxic contexts against the share among all values.
    """
    hashes = word_hashes(values)
    with np.errstate(over="ignore"):
        pair = np.unique(mixed(hashes * np.uint64(3) + context), return_index=True)[1]
    _, first, group = np.unique(hashes[pair], return_index=True, return_inverse=True)
    bad, count = np.bincount(group, toxic[pair]), np.bincount(group)
    usual = np.clip(toxic[pair].mean(), 1e-6, 1 - 1e-6)
    share = bad / count
    good = count - bad
    evidence = bad * np.log(np.maximum(share, 1e-9) / usual) + good * np.log(np.maximum(1 - share, 1e-9) / (1 - usual))
    leaning = (share > max(MARKER_SHARE, usual)) & (evidence > HINT_EVIDENCE)
    pick = lambda chosen: pc.unique(values.take(pa.array(pair[first[chosen]])))
    return pick(leaning), pick(leaning & (evidence > MARKER_EVIDENCE))


def _summary(probability: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text: a constant, expected toxic words (as log and up to four), greatest probability, log of words."""
    expected, most = np.bincount(text, probability, texts), np.zeros(texts)
    np.maximum.at(most, text, probability)
    return np.column_stack([np.ones(texts), np.log(expected + 0.01), np.minimum(expected, 4), most,
                            np.log1p(np.bincount(text, minlength=texts)) * (expected > 0.5)])


def _calibrated(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (Newton's method), as if ``CLEAN_PER_TOXIC`` texts were clean for each toxic one."""
    weights = np.zeros(features.shape[1])
    share = np.where(toxic, 1, CLEAN_PER_TOXIC * toxic.sum() / (~toxic).sum())
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (toxic - chance)) - weights
        curve = (features * (share * chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit(texts: list[str], marks: np.ndarray) -> ToxicityModel | None:
    """Fit words, weights and calibration on marked texts; None without both kinds."""
    toxic = marks.astype(bool)
    if toxic.all() or not toxic.any():
        return None
    tokens = tokenize(pa.array(texts, pa.string()))
    word_toxic, before = toxic[tokens.text], np.roll(word_hashes(tokens.forms[0]), 1)
    known, label = [], np.zeros(len(before), bool)
    for values in tokens.forms:
        leaning, marking = _telling(values, before, word_toxic)
        known.append(leaning)
        label |= pc.is_in(values, marking).to_numpy(zero_copy_only=False) & word_toxic

    # the field learns from toxic texts with a labelled word and as many clean ones
    usable = np.bincount(tokens.text, label, len(texts)) > 0
    chosen = np.zeros(len(texts), bool)
    chosen[np.flatnonzero(usable)[:FITTED_PER_CLASS]] = True
    chosen[np.flatnonzero(~toxic)[:FITTED_PER_CLASS]] = True
    mine = chosen[tokens.text]
    design = _design(tokens, known)
    weights, moves = crf.fit(crf.Sparse(design.ids[mine], design.width),
                             crf.Chains(tokens.chains.lengths[mine[tokens.chains.starts]]), label[mine],
                             penalty=1e-6)
    chance = crf.marginals(design.scores(weights), tokens.chains, moves)
    return ToxicityModel(known, weights, moves,
                         _calibrated(_summary(chance, tokens.text, len(texts)), toxic))


def _spans(text: str, places: np.ndarray, chances: np.ndarray) -> list[dict]:
    """Code-point offsets of the words with the given numbers."""
    found = [match.span() for match in WORD.finditer(text)]
    return [{"start": found[k][0], "end": found[k][1], "probability": float(p)} for k, p in zip(places, chances)]


def score_texts(texts: pa.Array, model: ToxicityModel | None) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score and its toxic words' spans."""
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    if model is None:
        return np.zeros(len(texts)), spans
    tokens = tokenize(texts)
    chance = crf.marginals(_design(tokens, model.known).scores(model.weights), tokens.chains,
                           model.moves)
    first = np.searchsorted(tokens.text, np.arange(len(texts)))
    toxic = np.flatnonzero(chance >= 0.5)
    for owner, rows in pd.Series(toxic).groupby(tokens.text[toxic]):
        at = rows.to_numpy()
        spans[owner] = _spans(texts[owner].as_py(), at - first[owner], chance[at])
    return 1 / (1 + np.exp(-_summary(chance, tokens.text, len(texts)) @ model.calibration)), spans


def fit_model(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Fit on up to ``per_class`` toxic and as many clean documents, whose texts the caller's process reads."""
    sample = labelled_sample(documents, labels, "toxic", per_class).toPandas().sort_values("doc_id")
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, spans`` for each document; scores are 0 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for batch in slices(batches):
            scores, spans = score_texts(batch.column("text"), model)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores,
                                              "spans": pa.array(spans, kind)})

    return documents.select("doc_id", "text").mapInArrow(run, SCORE_SCHEMA)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids, by their checksum, never serve as examples."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return score(documents, fit_model(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
