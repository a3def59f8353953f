"""Remove passages that an earlier document already has.

Every window of ``n`` consecutive words gets a Rabin-Karp hash. Spark brings equal hashes
together and finds the smallest document id of each; windows of later documents are repeats.
Overlapping repeats merge into maximal removal intervals.

Documents are dealt into parts and hash values into buckets, and all windows of a few megabytes
of text that belong to one bucket travel as one packed row. The answer to it is one bit per window,
in the same order, so neither positions nor texts travel with the hashes. A bucket keeps at least
56 bits of the hash: a window is taken for another with a chance of (windows in a bucket) / 2**56.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, shuffle_partitions
from ordersight.llm.words import LONG_GROUP_BYTES, groups, split_words, white_space_splitter, window_hashes

POSTED = "part int, run int, bucket int, docs binary, counts binary, hashes binary"
REPEATED = "part int, run int, bucket int, repeated binary"
CLEANED = "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept string"


def _runs(part: pa.Table) -> Iterator[tuple]:
    """Cut a part's documents into runs of some megabytes, alike whenever the part is read."""
    ordered = part.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    yield from (run for batch in ordered.to_batches() for run in groups(batch, "text", LONG_GROUP_BYTES))


def _bucketed(raw, offsets, n: int, buckets: int):
    """Windows of a run of texts ordered by bucket, then document, then position."""
    words = split_words(raw, offsets, white_space_splitter())
    hashes, whole = window_hashes(words, n)
    at = np.flatnonzero(whole)
    hashes = hashes[at]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return words, at[order], hashes[order], bucket[order]


def post_windows(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """The packed window hashes of all documents (doc_id, text, part), a row for each run and bucket."""

    def post(part: pa.Table) -> pa.Table:
        out = []
        number = part.column("part")[0].as_py()
        for run, (rows, raw, offsets) in enumerate(_runs(part)):
            ids = rows.column(0).to_numpy()
            words, at, hashes, bucket = _bucketed(raw, offsets, n, buckets)
            owner = np.searchsorted(words.first, at, "right") - 1
            cut = np.flatnonzero(np.diff(bucket, prepend=-1))
            for a, z in zip(cut, [*cut[1:], len(at)], strict=True):
                change = np.flatnonzero(np.diff(owner[a:z], prepend=-1))
                counts = np.diff(change, append=z - a).astype(np.int32)
                low = hashes[a:z].view(np.uint8).reshape(-1, 8)[:, :7]
                out.append((number, run, int(bucket[a]), ids[owner[a:z][change]].tobytes(), counts.tobytes(), low.tobytes()))
        kinds = [pa.int32()] * 3 + [pa.binary()] * 3
        names = ["part", "run", "bucket", "docs", "counts", "hashes"]
        return pa.table([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names=names)

    return docs.groupBy("part").applyInArrow(post, POSTED)


def find_repeats(posted: DataFrame) -> DataFrame:
    """Per posted row, one bit per window: does a smaller document id have it too?

    Rows without such a window get no answer.
    """

    def compare(table: pa.Table) -> pa.Table:
        joined = {c: b"".join(table.column(c).to_pylist()) for c in ("docs", "counts", "hashes")}
        owner = np.repeat(np.frombuffer(joined["docs"], np.int64), np.frombuffer(joined["counts"], np.int32))
        wide = np.zeros((len(owner), 8), np.uint8)
        wide[:, :7] = np.frombuffer(joined.pop("hashes"), np.uint8).reshape(-1, 7)
        hashes = wide.view(np.uint64).ravel()
        order = np.argsort(hashes, kind="stable")
        new = np.diff(hashes[order], prepend=np.uint64(0)) != 0
        new[0] = True
        least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
        repeated = np.empty(len(owner), bool)
        repeated[order] = owner[order] > least[np.cumsum(new) - 1]
        end = np.cumsum([len(x.as_buffer()) // 7 for x in table.column("hashes")])
        answers = [repeated[a:z] for a, z in zip([0, *end[:-1]], end, strict=True)]
        some = pa.array([bool(x.any()) for x in answers])
        packed = pa.array([np.packbits(x).tobytes() for x in answers], pa.binary())
        return table.select(["part", "run", "bucket"]).append_column("repeated", packed).filter(some)

    return posted.groupBy("bucket").applyInArrow(compare, REPEATED)


def _cleaned(text: bytes, offsets, words, gone: np.ndarray) -> tuple[list, list]:
    """Removed intervals and remaining words of each text of a run."""
    removed, kept = [], []
    for d, (a, z) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        flag = gone[a:z]
        if flag.any():
            edge = np.flatnonzero(np.diff(flag.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            removed.append([{"start": int(s), "end": int(e)} for s, e in edge])
            stay = np.flatnonzero(~flag) + a
            kept.append(b" ".join([text[s:e] for s, e in zip(words.start[stay], words.end[stay], strict=True)]))
        else:
            removed.append([])
            kept.append(b" ".join(text[offsets[d] : offsets[d + 1]].split()))
    return removed, kept


def remove_repeats(docs: DataFrame, n: int = 13, buckets: int | None = None) -> DataFrame:
    """Texts without the passages that a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in a
    window of ``n`` words whose words also start somewhere in a document with a smaller id; all
    windows are judged on the texts as given. Words are runs of anything but ASCII white space.
    Null, empty and shorter texts lose nothing.

    Returns doc_id, n_words, removed (array of word intervals: start, end exclusive, maximal and
    in order) and kept (the remaining words joined by one space). ``buckets`` is the number of
    parts and of buckets. A part's texts and a bucket's hashes (7 bytes a window) must fit in a
    task. It defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or shuffle_partitions(docs.sparkSession)
    docs = documents(docs).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    repeated = find_repeats(post_windows(docs, n, buckets))

    def clean(part: pa.Table, answers: pa.Table) -> pa.Table:
        marks: dict[int, list] = {}
        for mark in answers.to_pylist():
            marks.setdefault(mark["run"], []).append(mark)
        out = []
        for run, (rows, raw, offsets) in enumerate(_runs(part)):
            words, at, _, bucket = _bucketed(raw, offsets, n, buckets)
            step = np.zeros(len(words.hash) + 1, np.int32)
            for mark in marks.get(run, ()):
                a, z = np.searchsorted(bucket, [mark["bucket"], mark["bucket"] + 1])
                hit = at[a:z][np.unpackbits(np.frombuffer(mark["repeated"], np.uint8), count=z - a).astype(bool)]
                step[hit] += 1
                step[hit + n] -= 1
            removed, kept = _cleaned(raw.tobytes(), offsets, words, np.cumsum(step[:-1]) > 0)
            out.append(pa.table({
                "doc_id": rows.column(0), "n_words": pa.array(np.diff(words.first).astype(np.int64)),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())}))
        return pa.concat_tables(out)

    return docs.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(clean, CLEANED)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of what stays."""
    cleaned = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
