"""Quality scores from boosted trees over document statistics.

Texts are read once, into a small table of counts. The trees are fitted to a bounded sample of
its labelled rows and score all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.boosted_trees import Forest, fit, predict
from ordersight.llm.statistics import COUNTS, text_statistics
from ordersight.llm.tables import documents, held_out, stored

#: labelled documents that the trees are fitted to, at most
TRAINING_ROWS = 20_000
#: score from which a document counts as good
GOOD = 0.7


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Length and shares that don't depend on it, a row for each document."""
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), chars / words, words / lines, c["n_symbols"] / words, c["n_bars"] / words,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_upper"] / chars,
        c["n_digits"] / chars, c["n_exclamations"] / words, c["n_stops"] / words, c["n_capitalised"] / words,
    ], 1)


def fit_quality(counted: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Fit trees to at most ``rows`` labelled documents, chosen by a hash of their id.

    ``counted`` has doc_id and COUNTS, ``labels`` doc_id and quality (0 or 1; others are ignored).
    Documents of the held-out quarter are never learned from. Without labels every document
    scores 1, as nothing speaks against it.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    sample = (counted.where(~held_out()).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .select("quality", *COUNTS).toPandas())
    if sample.empty:
        return Forest(50.0, np.zeros((0, 1), np.int32), np.zeros((0, 1)), np.zeros((0, 2)))
    return fit(features({c: sample[c].to_numpy() for c in COUNTS}), sample["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality score of every document: doc_id and score (0 to 1, higher is better).

    Only the text counts; null and empty texts are scored as texts without words.
    """
    counted = stored(text_statistics(documents(docs)))
    forest = fit_quality(counted, labels, training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(i + 1).to_numpy() for i, c in enumerate(COUNTS)})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(forest, x))], names=["doc_id", "score"])

    return counted.select("doc_id", *COUNTS).mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and class of all documents, and whether the trees could learn from them."""
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
