"""Repeated lines against a plain brute-force version."""

import hashlib

from ordersight.llm.line_dedup import drop_repeated_lines, line_dedup

BLANK = " \t\n\x0b\x0c\r"


def plain(texts, min_documents=3, min_chars=20):
    """What is left of each text, from sets of ids for each line."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    lines, holders = {i: (t or "").split("\n") for i, t in texts.items()}, {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_documents and i != max(holders[key(line)])
    return {i: ("\n".join(x for x in own if not gone(i, x)), len(own), sum(gone(i, x) for x in own)) for i, own in lines.items()}


def left(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


SHARED, ACCENTS = "All rights reserved by nobody", "Écrit à la MAIN par personne"
ODD = {1: None, 2: "", 3: "\n", 4: f"{SHARED}\nown line\n{SHARED.upper()}", 5: f"\t{SHARED} \r\n\n{ACCENTS}", 6: SHARED, 7: f"{SHARED}\nlast\n {SHARED}",
       8: ACCENTS.replace("MAIN", "main"), 9: ACCENTS + "\nx", 10: ACCENTS.lower(), 11: "short line\n" * 4, 12: "short line\nshort line", 13: "short line",
       14: " " + SHARED, 15: "ü" * 19, 16: "ü" * 19 + "\n" + "ü" * 20, 17: "ü" * 20 + "\n" + "ü" * 19, 18: "ü" * 20,
       19: "\n".join(f"line {i} of a very long text" for i in range(30_000)), 20: "\n".join(f"LINE {i} of a very long text" for i in range(0, 30_000, 3)),
       21: "\n".join(f"line {i} of a very long text" for i in range(0, 30_000, 2))}


def test_equals_brute_force(make):
    assert left(drop_repeated_lines(make(ODD))) == plain(ODD)
    assert left(drop_repeated_lines(make(ODD), min_documents=2, min_chars=1)) == plain(ODD, 2, 1)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, SHARED), (1, SHARED), (1, SHARED + "\nother"), (2, SHARED), (None, SHARED), (None, SHARED)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found.collect()) == [(1, SHARED, 0), (1, SHARED, 0), (1, SHARED + "\nother", 0), (2, SHARED, 0)]
    found = drop_repeated_lines(spark.createDataFrame([*rows, (3, SHARED)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found.collect()) == [(1, "", 1), (1, "", 1), (1, "other", 1), (2, "", 1), (3, SHARED, 0)]


def test_columns_with_clashing_names_and_no_rows(spark):
    names = ["copy", "place", "hash", "gone", "lines", "last"]
    rows = spark.createDataFrame([(i, SHARED, *names) for i in range(4)], ["doc_id", "text", *names])
    assert [r.n_dropped for r in drop_repeated_lines(rows).orderBy("doc_id").collect()] == [1, 1, 1, 0]
    assert drop_repeated_lines(rows.limit(0)).count() == 0


def test_whole_table(spark, data_dir, documents):
    want = {i: (n, dropped, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, dropped) in plain({r.doc_id: r.text for r in documents.collect()}).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup(spark, f"{data_dir}/sf0.001").collect()} == want
    assert sum(dropped for _, dropped, _ in want.values()) > 0
