"""Find benchmark passages in training documents with suffix arrays.

Each task reads a shard of documents and sorts the suffixes of their word sequences that can
match at all: those that begin with enough benchmark words. Every benchmark suffix is then
looked up by binary search. Matches that continue each other merge, which gives the longest
verbatim matches with their places in both texts.

The benchmark is read in blocks of bounded size, each of which every task keeps in memory while
it passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents
from ordersight.llm.words import groups, letter_splitter, split_words, text_bytes

#: bytes of benchmark text that tasks search for at once
BENCHMARK_BYTES = 16 << 20

_MATCH = [("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())]
FOUND = "doc_id long, digest long, n_words long, matches array<struct<item_id:string,start:long,item_start:long,length:long>>"


class Items(NamedTuple):
    """A block of benchmark items: the words they use, and every window to look for."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here plus 1
    windows: np.ndarray  # windows x n word numbers, 0 after the end of a short item
    length: np.ndarray
    item: np.ndarray
    start: np.ndarray
    opening: np.ndarray  # hash of the first words of each window
    ids: list[str]


#: words that a window's opening hash covers, their factors, and bits of the hash
OPENING, _FACTORS, _BITS = 3, np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64), 22


def _opening(windows: np.ndarray) -> np.ndarray:
    """Hash of the first words of each row of word numbers."""
    first = windows[:, :OPENING].astype(np.uint64)
    return ((first * _FACTORS[: first.shape[1]]).sum(axis=1, dtype=np.uint64) >> np.uint64(64 - _BITS)).astype(np.uint32)


def read_items(ids: list[str], texts: list[str | None], n: int) -> Items:
    """Windows of n words of each item; an item of fewer words is one window."""
    words = split_words(*text_bytes(pa.array(texts, pa.string())), letter_splitter())
    vocabulary, number = np.unique(words.hash, return_inverse=True)
    size = np.diff(words.first)
    item = np.repeat(np.arange(len(ids)), np.where(size > 0, np.maximum(size - n + 1, 1), 0))
    start = np.arange(len(item)) - np.searchsorted(item, item)
    length = np.minimum(size[item], n)
    padded = np.append(number + 1, np.zeros(n, np.int64))
    windows = padded[(words.first[item] + start)[:, None] + np.arange(n)]
    windows[np.arange(n) >= length[:, None]] = 0
    return Items(vocabulary, windows.astype(np.uint32), length, item, start, _opening(windows), ids)


def _sortable(windows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(windows.astype(">u4")).view(f"S{4 * windows.shape[1]}").ravel()


def search(items: Items, word_hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a shard's words at which benchmark windows begin, and which windows they are."""
    n = items.windows.shape[1]
    none = np.zeros(0, np.int64)
    if not len(items.item) or not len(word_hashes):
        return none, none
    place = np.minimum(np.searchsorted(items.vocabulary, word_hashes), len(items.vocabulary) - 1)
    number = np.where(items.vocabulary[place] == word_hashes, place + 1, 0)
    # how many benchmark words follow from each place on, within the document
    stops = np.union1d(np.flatnonzero(number == 0), first[1:])
    run = stops[np.searchsorted(stops, np.arange(len(number)), "right")] if len(stops) else none
    run = np.where(number > 0, run - np.arange(len(number)), 0)
    at = np.flatnonzero(run >= items.length.min())
    if not len(at):
        return none, none
    suffixes = np.append(number, np.zeros(n, np.int64))[at[:, None] + np.arange(n)]
    suffixes[np.arange(n) >= run[at][:, None]] = 0
    keys = _sortable(suffixes)
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    # most windows open with words that never follow each other in this shard, and need no search
    seen = np.zeros(1 << _BITS, bool)
    seen[_opening(suffixes)] = True
    asked = np.flatnonzero(seen[items.opening] | (items.length < OPENING))
    windows = items.windows[asked]
    # a window's suffixes lie between it and the same window with its last word raised by one
    above = windows.copy()
    above[np.arange(len(above)), items.length[asked] - 1] += 1
    low, high = np.searchsorted(keys, _sortable(windows)), np.searchsorted(keys, _sortable(above))
    window = np.repeat(asked, high - low)
    return at[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)], window


def _merged(items: Items, at: np.ndarray, window: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest matches (document row, item, start, item_start, length) from window matches."""
    item, start = items.item[window], items.start[window]
    order = np.lexsort((at, at - start, item, owner[at]))
    at, item, start, length = at[order], item[order], start[order], items.length[window][order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(start) != 1) | (np.diff(item) != 0) | (np.diff(owner[at]) != 0)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    return owner[at[begin]], item[begin], at[begin], start[begin], last - begin + length[begin]


def _find(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, digest, n_words and the longest matches of one block of items, for every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                words = split_words(raw, offsets, letter_splitter())
                owner = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
                at, window = search(items, words.hash, words.first)
                row, item, start, item_start, length = _merged(items, at, window, owner) if len(at) else [np.zeros(0, np.int64)] * 5
                found = pa.StructArray.from_arrays(
                    [pa.array([items.ids[i] for i in item], pa.string()), pa.array(start - words.first[row]),
                     pa.array(item_start), pa.array(length.astype(np.int64))], fields=[pa.field(*x) for x in _MATCH])
                matches = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32), found)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.diff(words.first).astype(np.int64)), matches],
                                                 names=["doc_id", "digest", "n_words", "matches"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(find, FOUND)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, block_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Longest verbatim matches of benchmark items in every document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    has at least ``n`` words, or all words of a shorter item. Null and empty texts match nothing;
    items without an id are left out. Repeated rows of a document stay, each with its matches.

    Returns doc_id, n_words and matches (item_id, start and item_start in words, length). The
    benchmark is searched in blocks of about ``block_bytes``.
    """
    docs = documents(docs)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text <> ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    parts = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        parts.append(_find(docs, read_items([r.item_id for r in rows], [r.text for r in rows], n)))
    if len(parts) == 1:
        return parts[0].drop("digest")
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    # every row of a document comes once from each block; rows with the same text have the same matches
    rows = (F.count("*") / blocks).cast("int")
    return (every.groupBy("doc_id", "digest", "n_words").agg(F.flatten(F.collect_set("matches")).alias("matches"), rows.alias("rows"))
            .select("doc_id", "n_words", "matches", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("col"))


def judge_contamination(found: DataFrame) -> DataFrame:
    """Add n_hit (words inside any match), items (their ids, sorted) and contaminated."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    joined = F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")))
    return (found.withColumn("n_hit", joined["n"])
            .withColumn("items", F.array_sort(F.array_distinct("matches.item_id"))).withColumn("contaminated", F.col("n_hit") > 0))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return judge_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
