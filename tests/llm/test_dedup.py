"""Near-duplicate groups and repeated passages against plain brute-force versions."""

import hashlib
import itertools
import random

import pytest

from ordersight.llm.near_dedup import least_matches, near_duplicate_groups
from ordersight.llm.substring_dedup import remove_repeats, substring_dedup


def shingles(text):
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_groups(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def made_up_texts(seed=3, copies=150):
    """Random words made up for the test: a large group of near copies, chains, exact copies, odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    texts, base = {}, [word() for _ in range(120)]
    for i in range(copies):
        t = list(base)
        for _ in range(r.randint(0, 5)):
            t[r.randrange(len(t))] = word()
        texts[1000 - i] = " ".join(t)
    line = " ".join(word() for _ in range(40))
    for i in range(150):
        texts[2000 + i] = line + "\n" + " ".join(word() for _ in range(r.choice([1, 3, 10, 200])))
    chain = [word() for _ in range(100)]
    for i in range(12):
        chain[i * 8] = word()
        texts[50 - i] = " ".join(chain).upper() if i % 2 else " ".join(chain)
    texts |= {1: None, 2: "", 3: " \n\t", 4: "one two", 5: "One  two", 6: "two one", 7: "é è x", 8: "x " * 9000, 9: "x " * 50}
    return texts


def test_groups_equal_brute_force(make):
    texts = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(make(texts)).collect()}
    assert got == brute_groups(texts)


@pytest.mark.parametrize("percent", [80, 95])
def test_groups_at_other_similarities(make, percent):
    """Sets whose sizes differ by up to a fifth, made up for the test."""
    texts = {100 * k + i: " ".join(f"{k}w{j}" for j in range(104 - i)) for k in range(6) for i in (0, 4 * k, 17)}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(make(texts), percent).collect()}
    assert got == brute_groups(texts, percent)
    assert least_matches(80) < least_matches(85) == 16 < least_matches(95)


def test_groups_of_documents(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents).collect()}
    assert got == brute_groups(texts)


def test_empty_table(make, documents):
    assert near_duplicate_groups(documents.limit(0)).count() == 0
    assert remove_repeats(documents.limit(0)).count() == 0


def brute_kept(texts, n=13):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < i for j in range(n)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_equal_brute_force(spark, make, tmp_path):
    texts = made_up_texts(seed=4, copies=40)
    make(texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup(spark, str(tmp_path)).collect()}
    assert got == brute_kept(texts)


def test_repeats_of_documents(spark, data_dir, documents):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup(spark, f"{data_dir}/sf0.001").collect()}
    assert got == brute_kept({r.doc_id: r.text for r in documents.collect()})


def test_removed_intervals_are_maximal(make):
    passage = " ".join(f"w{i}" for i in range(30))
    got = {r.doc_id: r for r in remove_repeats(make({5: passage, 9: f"a b {passage} c"})).collect()}
    assert got[5].removed == [] and got[5].kept == passage
    assert [(s.start, s.end) for s in got[9].removed] == [(2, 32)] and got[9].kept == "a b c"
