"""Benchmark passages against a brute-force search."""

import hashlib
import random
import re

from ordersight.llm.decontamination import benchmark_decontamination, find_benchmark_passages, judge_contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))


def brute(texts, items, n=10):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in texts.items():
        w, hit, found = words_of(text), set(), set()
        for k in range(len(w)):
            for size in lengths:
                if k + size <= len(w) and (ids := windows.get(tuple(w[k:k + size]))):
                    hit.update(range(k, k + size))
                    found |= ids
        ids = ",".join(sorted(found))
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def table(df):
    return {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.contaminated)
            for r in judge_contamination(df).collect()}


def made_up(seed=5):
    """Texts over a few words made up for the test, so that passages overlap and repeat."""
    r = random.Random(seed)
    vocabulary = ["ab", "cd", "é", "x1", "zz"]
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([3, 6, 9, 10, 14, 30])))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "?!"), (93, items[3][1]), (93, items[3][1])]
    texts = {i: " ".join(r.choices([*vocabulary, "other"], k=r.randint(0, 60))) for i in range(60)}
    texts |= {100: items[5][1].upper().replace(" ", " -- "), 101: None, 102: "", 103: f"other {items[4][1]}{items[4][1]}",
              104: " ".join([items[6][1]] * 300)}
    return texts, items


def test_equals_brute_force(spark, make):
    texts, items = made_up()
    bench = spark.createDataFrame(items, "item_id int, text string")
    assert table(find_benchmark_passages(make(texts), bench)) == brute(texts, items)


def test_blocks_of_the_benchmark_give_the_same(spark, make):
    texts, items = made_up(6)
    bench = spark.createDataFrame(items, "item_id int, text string")
    assert table(find_benchmark_passages(make(texts), bench, block_bytes=300)) == brute(texts, items)


def test_repeated_rows_stay_at_every_block_size(spark):
    """Rows made up for the test: three equal rows, and another text under the same id."""
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text)] * 3 + [(1, "w " * 30), (2, None), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(f"w{i}" for i in range(k, k + 12))) for k in range(15)], "item_id int, text string")
    one, many = (sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in judge_contamination(
        find_benchmark_passages(docs, bench, block_bytes=size)).collect()) for size in (1 << 20, 100))
    assert one == many and [r[:3] for r in one] == [(1, 30, 0), *[(1, 30, 26)] * 3, (2, 0, 0), (2, 0, 0)]


def test_documents(spark, data_dir):
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").collect()
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_decontamination(spark, f"{data_dir}/sf0.001").collect()}
    assert got == brute({r.doc_id: r.text for r in read("documents")}, [(r.item_id, r.text) for r in read("benchmark")])
    assert any(x[-1] for x in got.values())


def test_longest_match_and_empty_tables(spark, make):
    bench = spark.createDataFrame([("q", " ".join(f"w{i}" for i in range(20)))], "item_id string, text string")
    docs = make({1: "a b " + " ".join(f"W{i}," for i in range(3, 18)) + " c"})
    [row] = find_benchmark_passages(docs, bench).collect()
    assert [tuple(m) for m in row.matches] == [("q", 2, 3, 15)]
    assert find_benchmark_passages(docs, bench.limit(0)).collect()[0].matches == []
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
