"""Groups of nearly equal documents by a join over MinHash signature coordinates.

A document is the set of its 5-word shingles. Its signature has 32 coordinates; two sets agree
in each with a chance equal to their similarity. Documents are posted under their
coordinate-value pairs:

- Equal sets are first reduced to one representative.
- Values that one document alone has cannot collide and fill its prefix for free. The rest of
  the prefix takes its rarest shared values; pairs that agree in enough coordinates
  (``least_matches``) meet in it, so the long lists of common values are skipped.
- Documents that meet in a short list form pairs. Agreements are counted over whole signatures,
  pairs with too few go, and the rest is confirmed on full shingle sets.
- Long lists hold large groups of near copies. They are compared in blocks on full sets, and
  only the smallest reachable member of each document leaves a block, never all pairs.

A link of similarity 0.85 agrees in fewer than 16 of 32 coordinates with a chance of 6e-7. At
other similarities the number of coordinates is chosen so that the chance stays below 1e-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.tables import documents, stored, with_ids
from ordersight.llm.words import groups, lower_white_space_splitter, mix, split_words, window_hashes

SHINGLE = 5
COORDINATES = 32
#: chance of losing a link that is just similar enough
MISSED = 1e-6
#: documents of a posting list that are paired directly; longer lists are compared in blocks
SHORT_LIST = 64
#: documents and shingles of a block, about
BLOCK, BLOCK_SHINGLES = 1024, 2 << 20

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def least_matches(percent: int) -> int:
    """Coordinates that documents of this similarity share, but for a chance of ``MISSED``."""
    p, missed = percent / 100, 0.0
    for k in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k)
        if missed > MISSED:
            return max(k, 1)
    return COORDINATES


def _shingle_sets(raw, offsets) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text of fewer words is one shingle."""
    words = split_words(raw, offsets, lower_white_space_splitter())
    hashes, whole = window_hashes(words, SHINGLE)
    for a, z in zip(words.first[:-1], words.first[1:], strict=True):
        if z - a >= SHINGLE:
            yield np.unique(hashes[a:z][whole[a:z]])
        elif z > a:
            few = words.hash[a:z] * mix(np.arange(11, 11 + z - a, dtype=np.uint64))
            yield mix(few.sum(keepdims=True) + np.uint64(z - a))
        else:
            yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    out = np.full(COORDINATES, np.uint64(0xFFFFFFFFFFFFFFFF))
    odd, shift = _SEEDS[:COORDINATES, None] | np.uint64(1), _SEEDS[COORDINATES:, None]
    for i in range(0, len(shingles), 4096):
        np.minimum(out, ((shingles[None, i : i + 4096] ^ shift) * odd).min(axis=1), out=out)
    return mix(out + np.arange(COORDINATES, dtype=np.uint64))  # tells equal values of two coordinates apart


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                sets = list(_shingle_sets(raw, offsets))
                full = [len(s) > 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                     pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                     pa.array([_signature(s).view(np.int64) if ok else None for s, ok in zip(sets, full, strict=True)], pa.list_(pa.int64()))],
                    names=["doc_id", "n", "set_a", "set_b", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n long, set_a long, set_b long, signature array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Full shingle sets (sorted 64-bit hashes, packed) of the given documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([s.tobytes() for s in _shingle_sets(raw, offsets)], pa.binary())],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def prefix_postings(representatives: DataFrame, matches: int) -> DataFrame:
    """Postings (value, docs, shingles, doc_id, n) under the rarest shared values of each signature.

    ``docs`` counts the documents with that value, ``shingles`` the sizes of their sets. A document with many values of its own has
    little or nothing left to post.
    """
    posted = representatives.select("doc_id", "n", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles")).where("docs > 1")
    own = posted.join(shared, "value").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("docs", "value", "shingles"))).alias("shared"))
    room = F.size("shared") - F.lit(matches - 1)  # prefix of COORDINATES - matches + 1, less the unshared values
    return (own.where(room > 0).select("doc_id", "n", F.explode(F.slice("shared", F.lit(1), room)).alias("s"))
            .select("s.value", "s.docs", "s.shingles", "doc_id", "n"))


def candidate_pairs(postings: DataFrame, representatives: DataFrame, matches: int, percent: int) -> DataFrame:
    """Pairs (a < b) that meet in a short list, have like sizes and agree in enough coordinates."""
    lists = (postings.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("doc_id", "n"))).alias("members"))
             .where("size(members) > 1").select("members").distinct())
    pairs = (lists.select("members", F.posexplode("members").alias("i", "x"))
             .select("x", F.explode(F.slice("members", F.col("i") + 2, F.size("members"))).alias("y"))
             .where(F.expr(f"100 * least(x.n, y.n) >= {int(percent)} * greatest(x.n, y.n)"))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    signed = representatives.select("doc_id", "signature")
    agree = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda same: same))
    return (pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b")
            .where(agree >= matches).select("a", "b"))


def _similar(common, size_a, size_b, percent: int):
    return 100 * common >= percent * (size_a + size_b - common)


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                keep.append(bool(_similar(int((x[at] == y).sum()), len(x), len(y), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def block_links(long_lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within long posting lists, as (member, smallest member it reaches in a block pair)."""
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    spread = (long_lists.select("value", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        place = np.cumsum(shared) - 1
        row, column = row[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), 2048):
            a, z = np.searchsorted(column, [start, start + 2048])
            has = np.zeros((len(sets), 2048), np.float32)
            has[row[a:z], column[a:z] - start] = 1
            common += has @ has.T
        linked = np.array([_similar(row.astype(np.int64), size, sizes, percent) for row, size in zip(common, sizes, strict=True)])
        del common
        order = np.argsort(ids)
        label = np.empty(len(ids), np.int64)
        label[order] = np.arange(len(ids))
        while True:  # the smallest member spreads along links
            least = np.array([label[near].min(initial=mine) for near, mine in zip(linked, label, strict=True)])
            if (least == label).all():
                break
            label = least
        root = ids[order][label]
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    return spread.join(sets, "doc_id").groupBy("value", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of anything
    but ASCII white space, with A-Z lower-cased. Documents are linked if their sets of distinct
    5-word shingles share at least ``percent`` percent of their union; a text of fewer words is
    one shingle. Null and empty texts have no shingle and no link.

    Returns doc_id, n_shingles, component_id (smallest id reachable over links, the document's
    own id if it has none) and kept (whether it is that smallest one).
    """
    docs = documents(docs)
    sketch = stored(sketches(docs))
    # stored, so that the join reads both sides from a shuffle and can split a set with very many copies
    same = stored(sketch.where("n > 0").groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("first")))
    members = sketch.join(same, ["set_a", "set_b", "n"], "left")
    representatives = members.where("doc_id = first").select("doc_id", "n", "signature").dropDuplicates(["doc_id"])

    matches = least_matches(percent)
    postings = stored(prefix_postings(representatives, matches))
    pairs = stored(candidate_pairs(postings.where(F.col("docs") <= SHORT_LIST), representatives, matches, percent))
    long_lists = postings.where(F.col("docs") > SHORT_LIST)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(long_lists.select("doc_id"))
    sets = stored(shingle_sets(with_ids(docs, wanted)).dropDuplicates(["doc_id"]))
    # stored, so that no task runs a second Python worker to contract what the first one links
    links = stored(confirm_pairs(pairs, sets, percent).union(block_links(long_lists, sets, percent)))

    groups_ = connected_components(links).select(F.col("node").alias("first"), "component_id")
    component = F.coalesce("component_id", "first", "doc_id")
    return members.join(groups_, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one document of each that stays."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
