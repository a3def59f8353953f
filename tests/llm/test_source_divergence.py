"""Divergence of sources against a plain version in whole numbers of any size."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordersight.llm import perfect_hash, source_divergence as audit


def plain(rows, min_documents=3, top=200):
    """lang, source, part, item, value and rank from (text, lang, source), by counting terms in Python."""
    fold = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        words = [fold(w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    out = []
    for lang, sources in counts.items():
        kept = [w for w, n in docs[lang].items() if n >= min_documents]
        total = {s: sum(c[w] for w in kept) for s, c in sources.items()}
        share = lambda n, whole: 1 + 10**9 * (n + 1) // (whole + len(kept))
        p = {s: {w: share(c[w], total[s]) for w in kept} for s, c in sources.items()}
        q = {w: share(sum(c[w] for c in sources.values()), sum(total.values())) for w in kept}
        for s in sources:
            pairs = [(u, sum((p[s][w] - p[u][w]) ** 2 // p[u][w] for w in kept)) for u in sources if u != s]
            terms = [(w, (p[s][w] - q[w]) ** 2 // q[w]) for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[: top if part == "term" else None]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect())


ODD = [
    ("One two, TWO three-four", "en", "a"), ("two two 22 three\x7f", "en", "b"), ("Two É é éa", "en", "b"), ("two three É", "en", None), ("é É three", "en", "c"),
    (None, "en", "empty"), ("", "fr", "only empty"), (None, None, None), ("x y", None, "a"), ("x", None, "b"), ("X 😀", "", "b"), ("😀 x 😀", None, ""),
    ("un deux", "fr", "a"), ("deux", "fr", "b"), ("alone", "de", "a"), ("w" * 9000 + " two", "en", "a"), ("two three " * 20_000, "en", "long"),
] + [("same row again", "en", "a")] * 3


def test_equals_plain_version(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ODD], "text string, lang string, source string, n int, slot string")
    assert found(audit.source_divergence(docs)) == plain(ODD)
    assert found(audit.source_divergence(docs, min_documents=1, top=2)) == plain(ODD, 1, 2)
    assert audit.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 100, "PASS_TERMS": 900, "SLOTS": 2000}])
def test_whole_table_in_one_or_many_passes(spark, data_dir, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(audit, name, value)
    want = plain([(r.text, r.lang, r.source) for r in documents.collect()])
    assert found(audit.source_audit(spark, f"{data_dir}/sf0.001")) == want and len(want) > 1000


def test_shares_stay_exact():
    counts, total = [0, 5, 10**14, 8 * 10**15], [1, 7, 10**14 + 3, 9 * 10**15]
    assert audit.shares(np.array(counts), np.array(total)).tolist() == [1 + 10**9 * (n + 1) // t for n, t in zip(counts, total)]


@pytest.mark.parametrize("n", [0, 1, 2, 64, 5000])
def test_perfect_hash_fills_its_slots(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n, dtype=np.uint64)) * np.uint64(2)
    hashed = perfect_hash.build(keys)
    assert sorted(perfect_hash.find(hashed, keys)) == list(range(len(keys)))
    assert (perfect_hash.find(hashed, keys + np.uint64(1)) == -1).all()
