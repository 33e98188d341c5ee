"""Phrases whose words stand together more often than chance: collocations of each language.

Counts are kept as sorted streams instead of look-up tables:

1. Every word starts a run of up to ``most_words`` words of its piece of text.
   Runs sorted by their words bring all occurrences of a phrase together, as
   the beginnings of neighbouring runs, so one pass counts phrases of all lengths.
2. The frequent phrases are sorted by their words (prefix order) and by their
   words from the last to the first (suffix order).  In prefix order a phrase
   follows its own beginnings and precedes its extensions to the right; in suffix
   order the same holds for its ends and its extensions to the left.  One pass
   over each stream gives the counts of all parts and extensions.
3. Both streams are merged by phrase, which gives each cut its two parts.

A run ends early where no frequent phrase can go on: where a pair of words is
rare.  Frequent pairs are marked in a bit table of fixed size; pairs that share a
bit by chance make some runs longer than needed and change no count.

A null text has no words and a null language is ``und``.  Repeated rows count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.llm.marks import mark_table, marked
from millrace.llm.words import byte_view, filled, mixed, slices, word_hashes
from millrace.session import run_dir

# places over which the phrases that begin (or end) with one word are spread
PLACES = 32

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


@dataclass(frozen=True)
class Rules:
    """What a phrase is: its lengths in words, its least count, and how alike a longer phrase's count makes it redundant."""

    most_words: int = 5
    least_count: int = 100
    same_percent: int = 100
    best: int = 2000


@dataclass
class Tokens:
    """The words of a batch as numbers in ``names``, with each one's row and whether the next word continues its piece."""

    names: pa.Array
    code: np.ndarray
    row: np.ndarray
    goes_on: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Lower-case (A-Z) words between blanks, in pieces between punctuation marks and line ends."""
    raw, bounds = byte_view(pc.ascii_lower(filled(texts)))
    kind = _KIND[raw]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    ends = np.append(np.concatenate([[0], np.cumsum(inside)])[at], inside.sum()).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(raw[inside])])
    named = found.dictionary_encode()
    row, piece = np.searchsorted(bounds, at, "right") - 1, np.cumsum(kind == 2)[at]
    goes_on = np.zeros(len(at), bool)
    goes_on[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    return Tokens(named.dictionary, named.indices.to_numpy(zero_copy_only=False).astype(np.int64), row, goes_on)


def _pair_hashes(found: Tokens, langs: pa.Array) -> np.ndarray:
    """A hash of language, word and next word, for all words but the last."""
    word, lang = word_hashes(found.names)[found.code], word_hashes(langs)[found.row]
    with np.errstate(over="ignore"):
        return mixed(mixed(lang[:-1] + word[:-1]) * np.uint64(0xD6E8FEB86659FD93) + word[1:])


def frequent_pairs(documents: DataFrame, least_count: int) -> np.ndarray:
    """A bit table in which every pair of neighbouring words with ``least_count`` occurrences is marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = tokens(batch.column("text"))
            pairs, counts = np.unique(_pair_hashes(found, batch.column("lang"))[found.goes_on[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])

    often = documents.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return mark_table(often.where(F.col("n") >= least_count).select("pair"))


def word_runs(documents: DataFrame, most_words: int, marks: np.ndarray) -> DataFrame:
    """``lang, words, n``: the run that starts at each word, equal ones of a slice of texts counted together."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = batch.column("lang").dictionary_encode()
            found = tokens(batch.column("text"))
            if not len(found.code):
                continue
            pairs = _pair_hashes(found, batch.column("lang")).view(np.int64)
            goes_on = found.goes_on.copy()
            goes_on[:-1] &= marked(shared.value, pairs)
            lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[found.row]
            # rows of runs that are still growing, and a number for the words that each has so far
            at, key, size = np.arange(len(lang)), lang * len(found.names) + found.code, len(found.names) + 1
            for length in range(1, most_words + 1):
                more = goes_on[at + length - 1] if length < most_words else np.zeros(len(at), bool)
                _, one, counts = np.unique(key[~more], return_index=True, return_counts=True)
                start = at[~more][one]
                words = found.names.take(pa.array(found.code[start[:, None] + np.arange(length)].ravel()))
                lists = pa.ListArray.from_arrays(np.arange(len(start) + 1, dtype=np.int32) * length, words)
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[start])), lists, pa.array(counts)],
                                                 ["lang", "words", "n"])
                at = at[more]
                if not len(at):
                    break
                key = np.unique(key[more], return_inverse=True)[1] * size + found.code[at + length]

    return documents.mapInArrow(run, "lang string, words array<string>, n long")


def _padded(lists: pa.ListArray, width: int) -> np.ndarray:
    """Numbers for the words of each list, equal for equal words, with -1 after the last word."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.full((len(lists), width), -1, np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return out


def phrase_counts(runs: DataFrame, rules: Rules) -> DataFrame:
    """``lang, words, n`` of every phrase with ``least_count`` occurrences, from runs in the order of their words.

    Runs are dealt to tasks by their first two words.  A task that sees all of
    a rare phrase drops it; other counts are parts and are summed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang = batch.column("lang").dictionary_encode().indices.to_numpy(zero_copy_only=False)
            words, counts = _padded(batch.column("words"), rules.most_words), batch.column("n").to_numpy()
            new = np.append(True, lang[1:] != lang[:-1])
            for length in range(1, rules.most_words + 1):
                new[1:] |= words[1:, length - 1] != words[:-1, length - 1]
                start = np.flatnonzero(new)
                total = np.add.reduceat(counts, start)
                keep = words[start, length - 1] >= 0
                if length > 1:
                    inner = np.ones(len(start), bool)
                    inner[[0, -1]] = False
                    keep &= ~inner | (total >= rules.least_count)
                start, total = start[keep], total[keep]
                chosen = batch.take(pa.array(start))
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("lang"), pc.list_slice(chosen.column("words"), 0, length), pa.array(total)],
                    ["lang", "words", "n"])

    in_order = runs.repartition("lang", F.get("words", F.lit(0)), F.get("words", F.lit(1))).sortWithinPartitions("lang", "words")
    parts = in_order.mapInArrow(run, "lang string, words array<string>, n long")
    return parts.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= rules.least_count)


def _families(rows: Iterable[tuple]) -> Iterator[tuple]:
    """From ``(lang, words, n)`` in order: ``(lang, words, n, parts, longer)`` of phrases with two words or more.

    ``parts`` are the counts of the phrase's beginnings, shortest first, and
    ``longer`` is the greatest count among its extensions by one word.  Only the
    current phrase and its beginnings are kept.
    """
    open_phrases = []
    for lang, words, n in rows:
        while open_phrases and not (open_phrases[-1][0] == lang and words[:len(open_phrases[-1][1])] == open_phrases[-1][1]):
            yield tuple(open_phrases.pop())
        if open_phrases:
            open_phrases[-1][4] = max(open_phrases[-1][4], n)
        open_phrases.append([lang, words, n, [one[2] for one in open_phrases], 0])
    while open_phrases:
        yield tuple(open_phrases.pop())


def _in_order(phrases: DataFrame, words: Column) -> DataFrame:
    """``lang, words, n, parts, longer`` of each phrase of two or more words, for its words in the order given.

    The phrases with one first word are spread by their second word; the count
    of the first word alone goes to all these places.
    """
    ordered = phrases.select("lang", words.alias("words"), "n")
    place = F.when(F.size("words") > 1, F.array(F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(PLACES)))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.lit(PLACES - 1).cast("long")))
    dealt = ordered.withColumn("first", F.get("words", F.lit(0))).withColumn("place", F.explode(place))
    stream = dealt.repartition("lang", "first", "place").sortWithinPartitions("place", "lang", "words")
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64()),
                        ("parts", pa.list_(pa.int64())), ("longer", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for row in _families(rows):
            if len(row[1]) > 1:
                found.append(row)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return stream.select("lang", "words", "n").mapInArrow(
        run, "lang string, words array<string>, n long, parts array<long>, longer long")


def scored_phrases(phrases: DataFrame, totals: DataFrame, rules: Rules) -> DataFrame:
    """``lang, words, a, l, r, n, score`` of phrases that no longer one makes redundant.

    The score is ``1000 * a * n / (l * r)``, rounded down, at the cut into two
    parts where it is least; of equal scores, the first cut counts.
    """
    left = _in_order(phrases, F.col("words"))
    right = _in_order(phrases, F.reverse("words")).select(
        "lang", F.reverse("words").alias("words"), F.reverse("parts").alias("ends"), F.col("longer").alias("longer_left"))
    both = left.hint("merge").join(right, ["lang", "words"]).where(
        100 * F.greatest("longer", "longer_left") < rules.same_percent * F.col("n"))
    exact = lambda value: value.cast("decimal(19,0)")
    known = both.withColumnRenamed("n", "a").join(totals, "lang")
    cuts = F.transform(F.arrays_zip("parts", "ends"), lambda cut, at: F.struct(
        F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact(F.col("a")) * exact(F.col("n"))),
                        exact(cut["parts"]) * exact(cut["ends"])).alias("score"),
        at.alias("at"), cut["parts"].alias("l"), cut["ends"].alias("r")))
    return known.withColumn("cut", F.array_min(cuts)).select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words
    of the language.  Of equal scores the more frequent phrase comes first,
    then the one whose bytes come first.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = kept(word_runs(texts, rules.most_words, frequent_pairs(texts, rules.least_count)), "runs")
    totals = runs.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = kept(phrase_counts(runs, rules), "phrases")
    scored = scored_phrases(phrases, totals, rules).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
