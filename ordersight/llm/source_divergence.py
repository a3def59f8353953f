"""How the wording of each source of a corpus differs from that of the others in the same language.

A first pass over the texts counts the documents of every term and keeps the frequent ones. Their
hashes are built into minimal perfect hashes, one for each shard of a language's terms, and sent to
all tasks. The second pass looks up every word and counts it in a dense array of slots for its
source, without keeping any term in memory. Shares and divergences are then worked out shard by
shard, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm import perfect_hash
from ordersight.llm.tables import small_batches, stored
from ordersight.llm.words import LONG_GROUP_BYTES, Words, groups, split_words

#: terms of a shard, about
SHARD_TERMS = 1 << 15
#: terms whose perfect hashes are sent to all tasks at once (about 10 bytes each); more take further passes over the texts
PASS_TERMS = 4_000_000
#: slots that a task counts in before it hands on what it has (8 bytes each)
SLOTS = 1 << 24
#: shares are counted in parts of a billion
WHOLE = 1_000_000_000


def letter_splitter() -> np.ndarray:
    """Byte map for words of ASCII letters and any non-ASCII character; A-Z lower-cased."""
    table = np.full(256, 0x20, np.uint8)
    for low, high in ((97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    table[65:91] = np.arange(97, 123)
    return table


LETTERS = letter_splitter()


def _codes(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """A number for each row's text, and the texts by number."""
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()


def _word_texts(raw: np.ndarray, words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    size = words.end[which] - words.start[which]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[which] - (ends - size), size)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(LETTERS[raw[at]])])


def frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """lang, term and its hash, for terms in at least ``min_documents`` documents of the language.

    Documents are counted exactly, by the terms themselves; the hash only serves the second pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text", LONG_GROUP_BYTES):
                words = split_words(raw, offsets, LETTERS)
                lang, names = _codes(rows.column("lang"))
                row = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
                for k, name in enumerate(names):
                    own = np.flatnonzero(lang[row] == k)
                    if not len(own):
                        continue
                    own = own[np.argsort(words.hash[own], kind="stable")]  # rows stay in order within each term
                    term, doc = words.hash[own], row[own]
                    other = np.concatenate([[True], term[1:] != term[:-1]])
                    first = np.flatnonzero(other)
                    other[1:] |= doc[1:] != doc[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(first)), _word_texts(raw, words, own[first]), pa.array(term[first].view(np.int64)),
                         pa.array(np.add.reduceat(other.astype(np.int64), first))], names=["lang", "term", "hash", "docs"])

    counted = texts.select("text", "lang").mapInArrow(count, "lang string, term string, hash long, docs long")
    return (counted.groupBy("lang", "term", "hash").agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_documents).select("lang", "term", "hash"))


def hash_shards(terms: DataFrame, shards: int) -> DataFrame:
    """A row for each shard of a language's terms, with a number: its perfect hash, and the terms by slot.

    A language has a shard even if none of its terms is kept; its row in ``terms`` then has no term.
    """

    def build(terms: pa.Table) -> pa.Table:
        kept = terms.filter(pc.is_valid(terms["term"]))
        keys = kept["hash"].to_numpy().view(np.uint64)
        hashed = perfect_hash.build(keys)
        at = np.empty(len(keys), np.int64)
        at[perfect_hash.find(hashed, keys)] = np.arange(len(keys))
        parts = {"bits": hashed.bits, "levels": hashed.levels, "keys": hashed.keys}
        return pa.table({"lang": terms["lang"][:1], "shard": terms["shard"][:1], **{k: pa.array([v.tobytes()]) for k, v in parts.items()},
                         "terms": pa.array([kept["term"].take(pa.array(at)).to_pylist()], pa.list_(pa.string()))})

    placed = terms.withColumn("shard", F.coalesce(F.pmod("hash", F.lit(shards)), F.lit(0)).cast("int"))
    built = placed.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, bits binary, levels binary, keys binary, terms array<string>")
    return stored(built.withColumn("block", F.monotonically_increasing_id()))


def count_terms(texts: DataFrame, hashed: DataFrame, shards: int) -> DataFrame:
    """source, block, slot and n: how often each source has each term of the shards in ``hashed``.

    ``texts`` has text, lang and source (a number for each source of a language). A slot's counts
    may come in several rows. Their number is bounded by the words of the texts.
    """
    known: dict[str, list] = {}
    for r in hashed.select("lang", "shard", "block", "bits", "levels", "keys").toLocalIterator():
        parts = (np.frombuffer(r.bits, np.uint64), np.frombuffer(r.levels, np.int64), np.frombuffer(r["keys"], np.uint64))
        known.setdefault(r.lang, []).append((r.shard, r.block, parts))
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {lang: [(shard, perfect_hash.from_parts(*parts)) for shard, _, parts in own] for lang, own in sent.value.items()}
        blocks = {lang: np.array([block for _, block, _ in own]) for lang, own in sent.value.items()}
        first = {lang: np.cumsum([0] + [len(h.keys) for _, h in own]) for lang, own in hashes.items()}
        slots, places, used = np.zeros(SLOTS, np.int64), {}, 0

        def place(lang: str, term_hashes: np.ndarray) -> np.ndarray:
            """Where the terms are counted within the slots of a source; -1 for terms that aren't kept."""
            out, shard = np.full(len(term_hashes), -1, np.int64), term_hashes.view(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for (k, hashed), start in zip(hashes[lang], first[lang]):
                own = order[cuts[k] : cuts[k + 1]]
                slot = perfect_hash.find(hashed, term_hashes[own])
                out[own] = np.where(slot < 0, -1, slot + start)
            return out

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), start in places.items():
                own = slots[start : start + first[lang][-1]]
                at = np.flatnonzero(own)
                which = np.searchsorted(first[lang], at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(source, len(at)), pa.array(blocks[lang][which]), pa.array((at - first[lang][which]).astype(np.int32)), pa.array(own[at])],
                    names=["source", "block", "slot", "n"])
                own[:] = 0
            places.clear()

        for batch in batches:
            for rows, raw, offsets in groups(batch, "text", LONG_GROUP_BYTES):
                words = split_words(raw, offsets, LETTERS)
                lang, langs = _codes(rows.column("lang"))
                row = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
                for k, name in enumerate(langs):
                    if name not in hashes:
                        continue
                    own = np.flatnonzero(lang[row] == k)
                    distinct, which = np.unique(words.hash[own], return_inverse=True)
                    at = place(name, distinct)[which]
                    source = rows.column("source").to_numpy()[row[own]][at >= 0]
                    at, order = at[at >= 0], np.argsort(source, kind="stable")
                    for part in np.split(order, np.flatnonzero(np.diff(source[order])) + 1):
                        if not len(part):
                            continue
                        group = (name, int(source[part[0]]))
                        if group not in places:
                            if used + first[name][-1] > len(slots):
                                yield from counted()
                                used = 0
                            places[group], used = used, used + int(first[name][-1])
                        np.add.at(slots, at[part] + places[group], 1)
        yield from counted()

    return texts.select("text", "lang", "source").mapInArrow(count, "source long, block long, slot int, n long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), three digits at a time so that no product overflows."""
    rest, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def _compare(top: int):
    """Divergences within one shard of a language's terms."""

    def compare(counts: pa.Table, shard: pa.Table) -> pa.Table:
        terms = shard["terms"].combine_chunks().flatten()
        of_sources = counts.filter(pc.less(counts["slot"], 0))
        sources, kept = of_sources["name"].combine_chunks(), int(of_sources["kept"][0].as_py())
        total = of_sources["n"].to_numpy()
        found = counts.filter(pc.greater_equal(counts["slot"], 0))
        source = pc.index_in(found["source"], of_sources["source"].combine_chunks()).to_numpy()
        slot, n = found["slot"].to_numpy(), found["n"].to_numpy()
        order = np.argsort(slot, kind="stable")
        source, slot, n = source[order], slot[order], n[order]
        by_text = np.empty(len(terms), np.int64)
        by_text[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
        apart = np.zeros((len(sources), len(sources)), np.int64)
        telling: list[list[np.ndarray]] = [[] for _ in range(len(sources))]
        width = max(1, (1 << 20) // len(sources))
        for start in range(0, len(terms), width):
            size = min(width, len(terms) - start)
            low, high = np.searchsorted(slot, [start, start + size])
            here = np.zeros((len(sources), size), np.int64)
            here[source[low:high], slot[low:high] - start] = n[low:high]
            p = shares(here, (total + kept)[:, None])
            q = shares(here.sum(0), total.sum() + kept)
            for k in range(len(sources)):
                off = p[k] - p
                apart[k] += (off * off // p).sum(1)
                at = np.flatnonzero((here[k] > 0) & (p[k] > q))
                telling[k].append(np.stack([at + start, (p[k][at] - q[at]) ** 2 // q[at]]))
        pairs = np.flatnonzero(~np.eye(len(sources), dtype=bool).ravel())
        best = []
        for found_here in telling:
            at, value = np.concatenate([np.zeros((2, 0), np.int64), *found_here], axis=1)
            first = np.lexsort((by_text[at], -value))[:top]
            best.append((at[first], value[first]))
        owner = np.repeat(np.arange(len(sources)), [len(at) for at, _ in best])
        at, value = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        item = pa.concat_arrays([sources.take(pa.array(pairs % len(sources))), terms.take(pa.array(at))])
        return pa.table({
            "lang": pa.repeat(shard["lang"][0], len(item)),
            "source": sources.take(pa.array(np.concatenate([pairs // len(sources), owner]))),
            "part": pa.concat_arrays([pa.repeat("pair", len(pairs)), pa.repeat("term", len(at))]),
            "item": item, "value": np.concatenate([apart.ravel()[pairs], value])})

    return compare


def source_divergence(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart.

    ``docs`` has text, lang and source; null values count as empty, and repeated rows as documents
    of their own. Terms are runs of letters (ASCII letters in lower case, any other character beyond
    ASCII as it is) in at least ``min_documents`` documents of a language. A term's share p in a source is smoothed
    by one occurrence and counted in parts of a billion, and its divergence from a share q is
    (p - q)**2 / q, rounded down.

    Returns lang, source, part, item, value and rank. In part 'pair' each other source of the language
    has a row with the divergence summed over all terms. Part 'term' has up to ``top`` terms that the
    source uses more than the whole language does. Ranks go from the largest value, then by item. The
    result has a row for each pair of sources of a language, so it suits sources in thousands, not millions.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    sources = stored(texts.select("lang", F.col("source").alias("name")).distinct().withColumn("source", F.xxhash64("lang", "name")))
    terms = stored(frequent_terms(texts, min_documents))
    n_terms = terms.count()
    shards = 1 + n_terms // SHARD_TERMS
    hashed = hash_shards(terms.unionByName(sources.select("lang").distinct(), allowMissingColumns=True), shards)
    texts, step, counts = texts.withColumn("source", F.xxhash64("lang", "source")), max(1, shards * PASS_TERMS // max(1, n_terms)), []
    for start in range(0, shards, step):
        counts.append(count_terms(texts, hashed.where(F.col("shard").between(start, start + step - 1)), shards))
    counts = stored(reduce(DataFrame.unionByName, counts).groupBy("source", "block", "slot").agg(F.sum("n").alias("n")))

    # every shard also gets the total of each source of its language, as slot -1
    totals = (sources.join(counts.groupBy("source").agg(F.sum("n").alias("n")), "source", "left")
              .join(terms.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").join(hashed.select("lang", "block"), "lang")
              .select("source", "block", F.lit(-1).alias("slot"), F.coalesce("n", F.lit(0)).alias("n"), "name", F.coalesce("kept", F.lit(0)).alias("kept")))
    rows = totals.unionByName(counts, allowMissingColumns=True)
    of_block = hashed.select(F.col("block").alias("number"), "lang", "terms").groupBy("number")
    compared = rows.groupBy("block").cogroup(of_block).applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, by language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
