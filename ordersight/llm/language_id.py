"""Language identification in two steps: the family first, then the language within it.

Texts are profiles of hashed letter trigrams. Linear support vector machines separate the
families (each against the rest); within the winning family one machine for every pair of
languages votes. A document is scored by adding up the weights of all its trigrams. Every
language that a document is labelled with is learned; each machine is fitted in a task of its own.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, held_out, stored
from ordersight.llm.words import groups, letter_splitter
from ordersight.operators.joins import bounded_broadcast

#: hashed trigrams
BUCKETS = 4096
#: documents of each language that the machines are fitted to, about
TRAINING_ROWS = 600
#: documents on each side of a family's machine, about; more are thinned out evenly
SIDE_ROWS = 3000
UNDETERMINED = "und"

#: closely related languages; one that isn't listed is a family of its own
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


class Machines(NamedTuple):
    """Weights by trigram bucket, a column for each machine: first one for each family, then one
    for each pair of languages of a family (positive: the first of the pair)."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def _trigrams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte of the texts, and whether it counts: it must lie in one
    text and hold a letter. Digits and punctuation count as spaces."""
    table = letter_splitter()
    table[48:58] = 0x20
    text = table[raw].astype(np.uint32)
    code = np.zeros(len(text), np.uint32)
    code[: max(len(text) - 2, 0)] = (text[:-2] << np.uint32(16)) + (text[1:-1] << np.uint32(8)) + text[2:]
    counts = code != 0x202020
    for back in (1, 2):
        counts[(offsets[1:] - back)[offsets[1:] >= back]] = False
    return (code * np.uint32(2654435761)) >> np.uint32(20), counts


def _fit_machine(x: np.ndarray, y: np.ndarray, strength: float = 1e-4, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Squared-hinge linear machine by accelerated gradient steps; y is 1 or -1, classes weigh alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = np.float32(1 / (2 * float((weight * (x * x).sum(1)).sum()) + strength))
    for t in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead + step * (2 * ((weight * slack * y) @ x) - np.float32(strength) * ahead)
        w, ahead = after, after + np.float32(t / (t + 3)) * (after - w)
    return w[:-1], float(w[-1])


#: brings the shares of trigrams to a size at which a step of the fit moves them
SCALE = 20.0


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, families: dict[str, list[str]] = FAMILIES) -> Machines:
    """Fit the machines to about ``rows`` documents of each language, chosen by a hash of their id.

    ``docs`` has doc_id, text and lang. The held-out quarter and rows without lang are left out.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull())
    shares = bounded_broadcast(stored(labelled.groupBy("lang").agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))))
    chosen = (labelled.where(F.col("text").rlike(r"\p{L}")).join(shares, "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select(F.col("doc_id").cast("long"), "text", "lang"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in groups(batch, "text"):
                code, fits = _trigrams(raw, offsets)
                rows = [np.bincount(code[a:z][fits[a:z]], minlength=BUCKETS) for a, z in itertools.pairwise(offsets)]
                packed = [(r / max(1, r.sum())).astype(np.float16).tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(packed, pa.binary())], names=["doc_id", "lang", "profile"])

    sample = stored(chosen.mapInArrow(profile, "doc_id long, lang string, profile binary"))
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    family_of = {code: name for name, codes in families.items() for code in codes}
    members = defaultdict(list)
    for code in sorted(sizes):
        members[family_of.get(code, code)].append(code)
    groups_ = list(members.values())
    pairs = [p for g in groups_ for p in itertools.combinations(g, 2)]
    if not groups_:
        return Machines([], [], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    fitted = _fit_in_tasks(sample, sizes, groups_, pairs)
    weights = np.stack([np.frombuffer(r["weights"], np.float32) for r in fitted], 1) * np.float32(SCALE)
    return Machines(groups_, pairs, weights, np.array([r["bias"] for r in fitted]))


def _profiles(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float16).reshape(-1, BUCKETS).astype(np.float32) * SCALE


def _fit_in_tasks(sample: DataFrame, sizes: dict[str, int], families: list[list[str]], pairs: list[tuple[str, str]]) -> list[Row]:
    """machine, weights and bias of the families' machines, then of the pairs' ones.

    A machine's own languages come to its task by a shuffle; what families are told apart from is
    one thinned-out sample of all languages, which every task gets.
    """
    thin = lambda n: min(1.0, SIDE_ROWS / n)
    place = F.pmod(F.xxhash64("lang", "doc_id"), F.lit(1 << 20)) / (1 << 20)
    others = sample.where(place < thin(sum(sizes.values()))).orderBy("doc_id", "lang").toPandas()
    sides = [(m, code, 1, thin(sum(sizes[c] for c in g))) for m, g in enumerate(families) for code in g]
    sides += [(len(families) + m, code, side, 1.0) for m, pair in enumerate(pairs) for code, side in zip(pair, (1, -1), strict=True)]

    def fit(key: tuple[int], own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "lang"])
        packed, y = own["profile"], own["side"].to_numpy()
        if key[0] < len(families):
            rest = others.loc[~others["lang"].isin(families[key[0]]), "profile"]
            packed, y = pd.concat([packed, rest]), np.concatenate([y, np.full(len(rest), -1)])
        weights, bias = _fit_machine(_profiles(packed), y)
        return pd.DataFrame({"machine": [key[0]], "weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    plan = sample.sparkSession.createDataFrame(sides, "machine int, lang string, side int, share double")
    rows = sample.join(F.broadcast(plan), "lang").where(place < F.col("share")).select("machine", "doc_id", "lang", "side", "profile")
    return sorted(rows.groupBy("machine").applyInPandas(fit, "machine int, weights binary, bias double").collect(), key=lambda r: r["machine"])


def _decide(machines: Machines, margin: np.ndarray) -> tuple[str, float]:
    """Language and score of a document from the margins of all machines."""
    sure = lambda m: 1 / (1 + np.exp(-3 * np.clip(m, -20, 20)))
    best = int(np.argmax(margin[: len(machines.families)]))
    score, family = sure(margin[best]), machines.families[best]
    if len(family) == 1:
        return family[0], float(score)
    votes = {code: [0, 0.0] for code in family}
    for (a, b), m in zip(machines.pairs, margin[len(machines.families) :], strict=True):
        if a in votes:
            votes[a if m > 0 else b][0] += 1
            votes[a][1] += m
            votes[b][1] -= m
    code = max(votes, key=lambda c: (*votes[c], c))
    return code, float(score * sure(votes[code][1] / (len(family) - 1)))


def identify_languages(docs: DataFrame, machines: Machines) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    Texts that are null or have no letter, and all texts if no language was learned, get ``und``
    with score 0.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                code, fits = _trigrams(raw, offsets)
                place = np.flatnonzero(fits)
                code, first = code[place], np.searchsorted(place, offsets)
                full = np.flatnonzero(np.diff(first))
                margins = np.tile(machines.bias, (rows.num_rows, 1))
                if len(full):
                    for m in range(len(machines.bias)):
                        total = np.add.reduceat(machines.weights[:, m][code], first[:-1][full], dtype=np.float64)
                        margins[full, m] += total / np.diff(first)[full]
                found = [_decide(machines, m) if ok and machines.families else (UNDETERMINED, 0.0)
                         for ok, m in zip(rows.column(2).to_pylist(), margins, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return documents(docs).select("doc_id", "text", lettered.alias("lettered")).mapInArrow(identify, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, and whether the machines could learn from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(documents(docs, "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
