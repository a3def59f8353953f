"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

Labels only tell toxic from harmless documents. Severity grades above 0 come from how many
different toxic words a labelled document has: one or two is mild, more is severe. The model
shares one weight per word across the ordered thresholds between grades,
P(grade > k) = sigmoid(weights of the document's words - threshold k), and reports the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, held_out, stored
from ordersight.llm.words import LONG_GROUP_BYTES, groups, letter_splitter, split_words
from ordersight.operators.joins import bounded_broadcast

#: labelled documents that the weights are fitted to, about
TRAINING_ROWS = 10_000
#: different toxic words from which a toxic document is severe
SEVERE = 3
GRADES = 3


class Severity(NamedTuple):
    """Weight of each known word (by sorted hash) and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


class TellingWords(NamedTuple):
    """Words (sorted hashes), the logarithm of how much likelier toxic documents have each, and whether it is a toxic word."""

    words: np.ndarray
    odds: np.ndarray
    toxic: np.ndarray


def distinct_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text (letters and digits, A-Z lower-cased), and their texts."""
    words = split_words(raw, offsets, letter_splitter())
    return words.hash, np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and toxic (0 or 1) of the labelled documents that may be learned from."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    return docs.where(~held_out()).join(bounded_broadcast(stored(known)), "doc_id").select("doc_id", "text", "toxic")


def word_counts(labelled: DataFrame) -> DataFrame:
    """In how many documents, and in how many toxic ones, each word occurs: word (hash), docs, toxic.

    Counts are summed up before they travel.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text", LONG_GROUP_BYTES):
                word, row = distinct_words(raw, offsets)
                distinct, which = np.unique(word, return_inverse=True)
                once = np.unique(which * rows.num_rows + row)
                which, toxic = once // rows.num_rows, rows.column(2).to_numpy()[once % rows.num_rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), pa.array(np.bincount(which, minlength=len(distinct)).astype(np.int64)),
                     pa.array(np.bincount(which, toxic, len(distinct)).astype(np.int64))], names=["word", "docs", "toxic"])

    counted = labelled.mapInArrow(count, "word long, docs long, toxic long")
    return counted.groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def telling_words(labelled: DataFrame, docs: int, toxic: int) -> TellingWords:
    """All words whose presence tells about the label, by chi-squared over all labelled documents.

    Toxic documents must use them at least three times as often as others; the test says nothing
    about words of fewer than three toxic documents.
    """
    share = toxic / docs
    off = F.col("toxic") - share * F.col("docs")
    strength = off * off / (F.col("docs") * share * (1 - share)) * docs / (docs - F.col("docs") + 1)
    harmless = F.col("docs") - F.col("toxic")
    likelier = lambda times: F.col("toxic") * (docs - toxic) > times * harmless * toxic
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((harmless + 0.5) / (docs - toxic + 1))
    found = (word_counts(labelled).where((F.col("toxic") >= 3) & (strength > 15) & likelier(3))
             .select("word", odds.alias("odds"), likelier(5).cast("int").alias("clear")).toArrow())
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return TellingWords(words[order], found["odds"].to_numpy()[order], found["clear"].to_numpy()[order])


def word_presence(labelled: DataFrame, words: np.ndarray) -> DataFrame:
    """toxic and has (places in ``words`` of those that occur) of each document."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                word, row = distinct_words(raw, offsets)
                known = np.isin(word, words)
                once = np.unique(row[known] * len(words) + np.searchsorted(words, word[known]))
                first = np.searchsorted(once // len(words), np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(2), pa.ListArray.from_arrays(first, pa.array((once % len(words)).astype(np.int32)))],
                                                 names=["toxic", "has"])

    return labelled.mapInArrow(look, "toxic int, has array<int>")


def _fit(row: np.ndarray, word: np.ndarray, words: int, grade: np.ndarray, rounds: int = 1500, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the likelihood of the cumulative links.

    Document ``row[i]`` has the word at place ``word[i]``.
    """
    by_row = lambda w: np.bincount(row, w[word], len(grade))
    by_word = lambda v: np.bincount(word, v[row], words) / len(grade)
    v = np.ones(words)
    for _ in range(30):
        v = by_word(by_row(v / max(np.linalg.norm(v), 1e-12)))
    step = min(1.0, 4 / max(np.linalg.norm(v), 1e-12))  # larger ones overshoot where documents share many words
    above = grade[:, None] > np.arange(GRADES - 1)
    w, gaps = np.zeros(words), np.array([1.0, 0.5])
    moved = [np.zeros_like(w), np.zeros_like(gaps)]
    for _ in range(rounds):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.maximum(gaps[1:], 0.05)]))
        off = above - 1 / (1 + np.exp(-np.clip(by_row(w)[:, None] - thresholds, -30, 30)))
        down = -off.mean(0)
        steps = step * (by_word(off.sum(1)) - ridge * w), np.array([down[k:].sum() for k in range(len(gaps))])
        for m, s in zip(moved, steps, strict=True):
            m *= 0.9
            m += s
        w, gaps = w + moved[0], gaps + 0.3 * moved[1]
    return w, np.cumsum(np.concatenate([gaps[:1], np.maximum(gaps[1:], 0.05)]))


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Severity:
    """Choose words over all labelled documents, then fit weights to about ``rows`` of them.

    Toxic and harmless documents are sampled apart, half of each if there are enough, and the
    thresholds are then moved to their true shares. Words that the sample lacks are weighted by
    their counts in all labelled documents, on the scale of the fitted weights.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). The held-out quarter is left
    out. If labels don't tell two classes apart, every document gets severity 0.
    """
    labelled = labelled_documents(documents(docs), labels)
    total = labelled.agg(F.count("*").alias("docs"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    harmless = total.docs - total.toxic
    known = telling_words(labelled, total.docs, total.toxic) if total.toxic and harmless else None
    if known is None or not len(known.words):
        return Severity(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 50.0))
    take = min(total.toxic, max(rows / 2, rows - harmless))
    share = F.when(F.col("toxic") == 1, take / total.toxic).otherwise(min(1.0, (rows - take) / harmless))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    sample = word_presence(labelled.where(chosen), known.words).collect()
    toxic = np.array([r.toxic for r in sample], np.int64)
    row = np.repeat(np.arange(len(sample)), [len(r.has) for r in sample])
    word = np.array([i for r in sample for i in r.has], np.int64)
    grade = toxic * (1 + (np.bincount(row, known.toxic[word], len(sample)) >= SEVERE))
    weights, thresholds = _fit(row, word, len(known.words), grade)
    seen = np.bincount(word, minlength=len(weights)) > 0
    if seen.any():
        weights[~seen] = known.odds[~seen] * max(0.0, weights[seen] @ known.odds[seen] / (known.odds[seen] @ known.odds[seen]))
    sampled = max(1, toxic.sum()) / max(1, (toxic == 0).sum())
    return Severity(known.words, weights, thresholds + np.log(sampled * harmless / total.toxic))


def score_toxicity(docs: DataFrame, model: Severity) -> DataFrame:
    """doc_id, score (chance of any toxicity) and severity (expected grade, 0 to 2) of every whole text.

    Null and empty texts have no words and score like harmless ones.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                word, row = distinct_words(raw, offsets)
                total = np.zeros(rows.num_rows)
                if len(model.words) and len(word):
                    at = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
                    known = model.words[at] == word
                    pairs = np.unique(row[known] * len(model.words) + at[known])
                    total = np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], rows.num_rows)
                above = 1 / (1 + np.exp(-np.clip(total[:, None] - model.thresholds, -30, 30)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(above[:, 0]), pa.array(above.sum(1))],
                                                 names=["doc_id", "score", "severity"])

    return documents(docs).select("doc_id", "text").mapInArrow(score, "doc_id long, score double, severity double")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of all documents, and whether each counts as toxic (more likely than not)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "severity", (F.col("score") >= 0.5).cast("int").alias("toxic"))
