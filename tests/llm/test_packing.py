"""Packing: token digests against whole encoding, and sequences that hold everything once."""

import os
import zlib

import numpy as np
import pytest

from ordersight.llm.packing import best_fit, default_tokenizer, empty_bins, pack_documents, packed_sequences

ODD = {1: None, 2: "", 3: " \n", 4: "Hello hello <|endoftext|> it's", 5: "é é İ ǅ x y 12345 😀",
       6: "word " * 9000, 7: "x" * 3000, 8: "don't  'S\x1fa\x85b",
       9: "a,'s ab's|'re x'll1 3'd ###ab%%1e\u0301,e\u0301 <|startoftext|>a<|ENDOFTEXT|> 12ab3.4!é?é1ñ ''t"}


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, texts, encode, capacity):
    by_sequence, own = {}, {}
    for r in rows:
        ids = encode(texts[r.doc_id])
        part = ids[r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        own.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in texts.items():
        size = len(encode(text))
        assert sorted(own[doc]) == [(k, k * capacity, min(capacity, size - k * capacity)) for k in range(-(-size // capacity))]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_odd_texts_are_packed_whole(make, encode):
    rows = pack_documents(make(ODD)).collect()
    assert check(rows, ODD, encode, 4096) == -(-sum(len(encode(t)) for t in ODD.values()) // 4096)


def test_documents_fill_their_sequences(documents, encode):
    texts = {r.doc_id: r.text for r in documents.collect()}
    used = check(pack_documents(documents).collect(), texts, encode, 4096)
    assert used <= 1.02 * sum(len(encode(t)) for t in texts.values()) / 4096 + 1


def test_sequences_hold_the_ids(make, encode):
    docs = make(ODD)
    packed = pack_documents(docs, capacity=50)
    ids = {r.sequence_id: r.ids for r in packed_sequences(docs, packed, capacity=50).collect()}
    for r in packed.collect():
        assert ids[r.sequence_id][r.offset:r.offset + r.length] == encode(ODD[r.doc_id])[r.start:r.start + r.length]


def test_several_groups_share_their_rests(make, encode):
    from ordersight.llm.packing import pack_pieces

    pieces = pack_documents(make({i: "a b c " * (i % 40) for i in range(400)})).drop("sequence_id", "offset")
    rows = pack_pieces(pieces, capacity=200, group=50).collect()
    assert len(rows) == 400
    total = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= 1.03 * total / 200 + 1


def test_local_search_empties_bins():
    lengths, start = np.array([40, 60, 20, 80]), np.array([0, 1, 1, 2])
    bins = empty_bins(lengths, start, 100)  # 40 for 20, then 20 moves
    assert sorted(np.bincount(bins, lengths)) == [100, 100]
    random = np.random.default_rng(1).integers(1, 70, 500)
    fitted = best_fit(random, 100)
    searched = empty_bins(random, fitted, 100)
    assert np.bincount(searched, random).max() <= 100 and searched.max() <= fitted.max()


def test_empty_table(documents):
    assert pack_documents(documents.limit(0)).count() == 0
    assert os.path.exists(default_tokenizer())
