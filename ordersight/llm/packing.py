"""Pack tokenized documents into sequences of a fixed length, leaving as little room as possible.

Groups of some thousand pieces are packed at once: best fit, longest first, then a local search
that empties the emptiest sequences. It moves a piece into a fuller sequence, or exchanges one
or two pieces for a shorter one there, which raises the sum of squared fills each time.
Sequences that stay poorly filled meet those of other groups in another round.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, stored
from ordersight.llm.words import groups, split_words, white_space_splitter

SEQUENCE = 4096
#: token id that ends every document
END = 1
#: pieces packed together
GROUP = 8192
#: sequences filled less than this get another round with those of other groups
WELL_FILLED = 0.98
#: parts of words whose tokens a Python worker remembers
REMEMBERED = 250_000
#: parts of words encoded at once; the tokenizer's answers are bulky
ENCODED = 4096


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def _class_breaks(raw: np.ndarray) -> np.ndarray:
    """Places within words where the tokenizer always starts anew: between ASCII letters, digits and
    other characters. Apostrophes and bars may belong to what follows or precedes and keep it whole."""
    kind = np.zeros(128, np.uint8)
    kind[33:127] = 1
    kind[[*range(65, 91), *range(97, 123)]] = 2
    kind[48:58] = 3
    kind[[39, 124]] = 0
    kind = np.concatenate([kind, np.zeros(128, np.uint8)])[raw]
    return np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1


def tokenize(path: str, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text starts in them.

    ``path`` must name a tokenizer that never joins characters across white space, nor letters,
    digits and punctuation. Each distinct part of a text between those borders is encoded once.
    """
    tokenizer, known = _tokenizer(path)
    words = split_words(raw, offsets, white_space_splitter(), _class_breaks(raw))
    distinct, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
    keys = distinct.tolist()
    new = [i for i, h in enumerate(keys) if h not in known]
    if len(known) + len(new) > REMEMBERED:  # keep what this run of texts uses, frequent words among it
        used = {h: known[h] for h in keys if h in known}
        known.clear()
        known.update(used)
    text = raw.tobytes()
    spelled = [text[a:z].decode() for a, z in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)]
    for k in range(0, len(new), ENCODED):
        encoded = tokenizer.encode_batch_fast(spelled[k : k + ENCODED], add_special_tokens=False)
        for i, e in zip(new[k : k + ENCODED], encoded, strict=True):
            known[keys[i]] = array("I", e.ids).tobytes()
    ids = [known[h] for h in keys]
    flat, size = np.frombuffer(b"".join(ids), np.uint32), np.array([len(x) // 4 for x in ids], np.int64)
    per_word = size[which]
    ends = np.concatenate([[0], np.cumsum(per_word)])
    source = np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[which] - ends[:-1], per_word)
    return flat[source], ends[words.first]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Cut every document's tokens, ended by END, into pieces of at most ``length``.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    values) and, with ``keep_ids``, the ids. Null and empty texts are the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                ids, first = tokenize(tokenizer, raw, offsets)
                out: list[tuple] = []
                for doc, a, z in zip(rows.column(0).to_pylist(), first[:-1], first[1:], strict=True):
                    own = np.append(ids[a:z], np.uint32(END)).astype("<u4")
                    for k in range(0, len(own), length):
                        part = own[k : k + length]
                        out.append((doc, k // length, k, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if keep_ids else None))
                columns = list(zip(*out, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if keep_ids else 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: len(names)], names=names)

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length, longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = used = 0  # free: bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        above = free >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                free ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        bins[i] = b
        if left := room - size:
            by_room[left].append(b)
            free |= 1 << left
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Shift pieces from the emptiest bins into fuller ones, by moves and exchanges.

    Ends when no emptier bin can be reached or as few bins are left as the total needs.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    needed = -(-int(lengths.sum()) // capacity)
    for source in np.argsort(fill, kind="stable"):
        if np.count_nonzero(fill) <= needed:
            break
        while True:
            own = np.flatnonzero(bins == source)
            own = own[np.argsort(-lengths[own], kind="stable")]
            fuller = (fill >= fill[source]) & (fill < capacity)
            fuller[source] = False
            room = np.where(fuller, capacity - fill, -1)
            step = None
            for i in own:  # move
                fits = np.flatnonzero(room >= lengths[i])
                if len(fits):
                    step = [i], None, fits[np.argmin(room[fits])]
                    break
            if step is None:  # exchange one or two pieces for a shorter one
                there = np.flatnonzero(fuller[bins])
                offers = [[i] for i in own] + [[i, j] for k, i in enumerate(own[:16]) for j in own[k + 1 : 16]]
                most = 0
                for offer in offers:
                    gain = lengths[offer].sum() - lengths[there]
                    gain = np.where(gain <= room[bins[there]], gain, 0)
                    if len(there) and gain.max() > most:
                        most, back = gain.max(), there[np.argmax(gain)]
                        step = offer, back, bins[back]
            if step is None:
                break
            out, back, target = step
            shift = lengths[out].sum() - (lengths[back] if back is not None else 0)
            bins[out] = target
            if back is not None:
                bins[back] = source
            fill[source] -= shift
            fill[target] += shift
    return np.unique(bins, return_inverse=True)[1]


def _pack_group(level: int, capacity: int):
    """Packs one group of pieces; sequence ids tell rounds, groups and bins apart."""

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = frame["length"].to_numpy()
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        frame, bins, lengths = frame.iloc[order], bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        return frame.drop(columns="part").assign(
            sequence_id=(level << 56) + (int(key[0]) << 24) + bins, offset=before - before[np.searchsorted(bins, bins)],
            fill=np.bincount(bins, lengths).astype(np.int64)[bins])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any other columns).

    No sequence holds more than ``capacity`` tokens, and pieces follow each other from 0 without
    gaps. A round packs groups of about ``group`` pieces; poorly filled sequences are taken apart
    and packed again with others, until one group is left or a round no longer halves them.
    """
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, fill long"
    done, left, size, level = [], pieces, pieces.count(), 0
    while True:
        parts = max(1, -(-size // group))
        part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
        packed = stored(left.select(*columns, part.alias("part")).groupBy("part").applyInPandas(_pack_group(level, capacity), schema))
        poor = packed.where(F.col("fill") < WELL_FILLED * capacity)
        again = poor.count() if parts > 1 else 0
        if not again or 2 * again > size:
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= WELL_FILLED * capacity))
        left, size, level = poor.select(columns), again, level + 1
    every = done[0]
    for more in done[1:]:
        every = every.union(more)
    return every.drop("fill")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenize and pack all documents: a row for each piece with its sequence and place there.

    ``docs`` has doc_id and text; other columns are ignored. Only documents of more than
    ``capacity`` tokens are cut. The tokenizer is a file, by default in the folder TOKENIZER_DIR.
    """
    return pack_pieces(stored(token_pieces(documents(docs), tokenizer or default_tokenizer(), capacity)), capacity)


def packed_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Token ids of each sequence that ``pack_documents`` laid out: sequence_id and ids."""
    ids = token_pieces(documents(docs), tokenizer or default_tokenizer(), capacity, keep_ids=True).select("doc_id", "piece", "ids")
    return (packed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids")))


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token digest, sequence and place."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
