"""Minimal perfect hashes over sets of 64-bit keys, built and searched with numpy.

Keys are hashed into a bit array twice their number. Those that meet no other key set their bit;
the rest go on to the next, smaller array. A key's slot is the number of bits set before its own,
so n keys fill the slots 0 to n - 1. Any other key also lands somewhere, hence every slot holds
its key, and a search compares it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ordersight.llm.words import mix

_LEVEL_STEP = np.uint64(0xA0761D6478BD642F)


class PerfectHash(NamedTuple):
    """Bits of all levels as 64-bit words, the number of words of each level, bits set before each word, and keys by slot."""

    bits: np.ndarray
    levels: np.ndarray
    before: np.ndarray
    keys: np.ndarray


def _positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix(keys + np.uint64(level + 1) * _LEVEL_STEP) % np.uint64(64 * words)


def _words_before(bits: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])


def build(keys: np.ndarray) -> PerfectHash:
    """A perfect hash of distinct keys (uint64)."""
    bits, levels, rest = [], [], keys
    with np.errstate(over="ignore"):
        while len(rest):
            words = len(rest) // 32 + 1
            at = _positions(rest, len(levels), words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append(words)
            rest = rest[~alone[at]]
    made = from_parts(np.concatenate([np.zeros(0, np.uint64), *bits]), np.array(levels, np.int64), np.zeros(len(keys), np.uint64))
    made.keys[_slots(made, keys)] = keys
    return made


def from_parts(bits: np.ndarray, levels: np.ndarray, keys: np.ndarray) -> PerfectHash:
    """A perfect hash from its stored bits, level sizes and keys."""
    return PerfectHash(bits, levels, _words_before(bits), keys)


def _slots(hashed: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; for keys outside the set any slot or -1."""
    out, todo, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    with np.errstate(over="ignore"):
        for level, words in enumerate(hashed.levels):
            at = _positions(keys[todo], level, int(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64) + first, at & np.uint64(63)
            rest = hashed.bits[word] >> bit
            hit = (rest & np.uint64(1)).astype(bool)
            # bits of the word below this one: all of them less those from it on
            below = np.bitwise_count(hashed.bits[word]).astype(np.int64) - np.bitwise_count(rest)
            out[todo[hit]] = (hashed.before[word] + below)[hit]
            todo, first = todo[~hit], first + int(words)
    return out


def find(hashed: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 if it isn't in the set."""
    slots = _slots(hashed, keys)
    return np.where((slots >= 0) & (hashed.keys[slots] == keys), slots, -1) if len(hashed.keys) else slots
