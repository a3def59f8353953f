"""Counts over whole texts that quality rules and the quality classifier read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersight.llm.words import groups, mix, split_words, white_space_splitter, window_hashes

#: what is counted in every text, all as long
COUNTS = [
    "n_words",  # runs of anything but ASCII white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_lines",  # lines with a word
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in 3-word windows found twice or more in the text
    "n_distinct_words",
    "n_upper",  # A-Z
    "n_digits",
    "n_exclamations",  # ! and ?
    "n_bars",  # |
    "n_stops",  # . , ; :
    "n_capitalised",  # words that begin with A-Z
]


def _line_splitter() -> np.ndarray:
    """Byte map that keeps every byte but line feeds; spaces become a byte that UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0x20], table[0x0A] = 0xFF, 0x20
    return table


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters)] = 1
    return table


_BYTES = {
    "n_symbols": _marked(b"#*$%&|<>"),
    "n_upper": _marked(bytes(range(65, 91))),
    "n_digits": _marked(b"0123456789"),
    "n_exclamations": _marked(b"!?"),
    "n_bars": _marked(b"|"),
    "n_stops": _marked(b".,;:"),
}


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[d]:first[d + 1]] for each d; 0 for an empty range."""
    out = np.zeros(len(first) - 1, np.int64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[:-1][some], dtype=np.int64)
    return out


def _keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes told apart by document."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeat_words(words, owner: np.ndarray) -> np.ndarray:
    hashes, whole = window_hashes(words, 3)
    at = np.flatnonzero(whole)
    _, which, times = np.unique(_keys(hashes[at], owner[at]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(words.hash), bool)
    for k in range(3):
        covered[again + k] = True
    return sums(covered, words.first)


def _distinct(hashes: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    _, at = np.unique(_keys(hashes, owner), return_index=True)
    return np.bincount(owner[at], minlength=rows)


def count_text(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS of each text; raw and offsets are those of words.text_bytes."""
    rows = len(offsets) - 1
    words = split_words(raw, offsets, white_space_splitter())
    owner = np.repeat(np.arange(rows), np.diff(words.first))
    blank = np.zeros(256, bool)
    blank[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = True  # white space and continuation bytes
    out = {name: sums(table[raw], offsets) for name, table in _BYTES.items()}
    out["n_words"] = np.diff(words.first)
    out["word_chars"] = sums(~blank[raw], offsets)
    out["n_capitalised"] = sums(_BYTES["n_upper"][raw[words.start]], words.first)
    out["n_repeat_words"] = _repeat_words(words, owner)
    out["n_distinct_words"] = _distinct(words.hash, owner, rows)
    lines = split_words(raw, offsets, _line_splitter())
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_owner = np.repeat(np.arange(rows), np.diff(lines.first))[worded]
    out["n_lines"] = np.bincount(line_owner, minlength=rows)
    out["n_dup_lines"] = out["n_lines"] - _distinct(lines.hash[worded], line_owner, rows)
    return out


def text_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, the columns ``more`` and COUNTS of every whole text; null counts as empty."""
    kept = docs.select("doc_id", "text", *more)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in groups(batch, "text"):
                found = count_text(raw, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *rows.columns[2:], *(pa.array(found[c].astype(np.int64)) for c in COUNTS)],
                    names=["doc_id", *more, *COUNTS])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(count, ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))
