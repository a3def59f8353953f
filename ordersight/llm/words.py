"""Words of whole texts as numpy arrays of 64-bit hashes, for a batch of documents at once.

Texts arrive as Arrow columns; one pass over their bytes finds the words and hashes them, and
polynomial (Rabin-Karp) sums over the word hashes give the hash of every n-word window. No
Python object is made per word. Two different windows share a hash with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: bytes hashed in one go, so that memory stays a small multiple of the text
CHUNK = 1 << 19
#: bytes of text that an operator handles as one group of documents, and as a long one where it sums up
#: or posts what a group has in common; a worker keeps memory of several times this size
GROUP_BYTES, LONG_GROUP_BYTES = 1 << 20, 4 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def white_space_splitter() -> np.ndarray:
    """Byte map that keeps every byte but white space (space, tab to carriage return)."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0x20
    return table


def lower_white_space_splitter() -> np.ndarray:
    """As white_space_splitter, with A-Z lower-cased."""
    table = white_space_splitter()
    table[65:91] += 32
    return table


def letter_splitter() -> np.ndarray:
    """Byte map for words of ASCII letters and digits and any non-ASCII character; A-Z lower-cased."""
    table = np.full(256, 0x20, np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    table[65:91] = np.arange(97, 123)
    return table


class Words(NamedTuple):
    """Words of a group of documents: word i has hash[i]; document d has words first[d]:first[d + 1]."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


@cache
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n."""
    with np.errstate(over="ignore"):
        up = np.full(n, base, np.uint64)
        up[0] = 1
        down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
        down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BYTE_BASE) | np.uint64(1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts in them (one more entry than texts).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(raw: np.ndarray, offsets: np.ndarray, splitter: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Find and hash the words of the texts; offsets are those of text_bytes.

    A word also ends before each of the positions ``breaks``, if there are any.
    """
    text = splitter[raw]
    inside = np.zeros(len(text) + 2, bool)
    np.not_equal(text, 0x20, out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[1:-1][offsets[1:-1] < len(text)]
    if breaks is not None:
        cuts = np.concatenate([cuts, breaks])
    begins[cuts] = inside[1:-1][cuts]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    last = cuts[cuts > 0] - 1
    ends[last] = inside[1:-1][last]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(_hash_spans(text, start, end), first, start, end)


def _hash_spans(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    values = _byte_values()
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK, "right")))
        low, high = start[i], end[j - 1]
        size = 1 << max(19, int(high - low).bit_length())
        up, down = _powers(int(_BYTE_BASE), size)
        coded = values[text[low:high]]
        coded *= up[: high - low]
        coded[text[low:high] == 0x20] = 0
        at = start[i:j] - low
        out[i:j] = np.add.reduceat(coded, at) * down[at]
        i = j
    return mix(out)


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n consecutive words that lie in one document.

    Returns the hashes by position of their first word, and which positions have such a run.
    """
    total = len(words.hash)
    hashes = np.zeros(total, np.uint64)
    for k in range(min(n, total)):
        hashes[: total - k] += words.hash[k:] * np.uint64(pow(int(_WORD_BASE), k, 1 << 64))
    stop = np.repeat(words.first[1:], np.diff(words.first))
    return mix(hashes), np.arange(total) + n <= stop


def groups(batch: pa.RecordBatch, text: str, size: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    raw, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    i, n = 0, batch.num_rows
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield batch.slice(i, j - i), raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
