"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from ordersight.llm.personal_data import Scorer, find_personal_data, fit_scorer, personal_data, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d *= 1 + i % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


ODD = {
    1: "write to a.b+c@mail.example.com, or d@e.f+g@h.i@j.k", 2: "é😀 10.0.0.1 and 1.2.3.4.5.6.7.8 and 256.1.1.1 or 007.1.2.3",
    3: "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111", 4: "call +1 (555) 010-9999 or +44 20.7946.0958- now +1 2",
    5: None, 6: "", 7: "9" * 5000, 8: "a" * 60000 + "@b.c", 9: "a.b@" + "x." * 3000 + "y", 10: "1 2 3 4 5 6 7 8 9 0 1 2 8", 11: "x@y +123456789 \n+1" + " " * 3000,
    12: "mail @example.com me@@example.com x@-.-", 13: " ".join(f"u{i}@example.org 10.1.{i}.7" for i in range(200)),
}


def table(df):
    out = {}
    for r in df.collect():
        out[r.doc_id] = [(s.kind, s.start, s.end) for s in r.certain]
    return out


def test_certain_spans_equal_plain_expressions(make):
    assert table(find_personal_data(make(ODD), Scorer([], {}))) == {i: plain_spans(t) for i, t in ODD.items()}


def test_documents(spark, data_dir, documents):
    got = {r.doc_id: r for r in personal_data(spark, f"{data_dir}/sf0.001").collect()}
    for r in documents.collect():
        spans = plain_spans(r.text)
        listed = [f"{k}:{a}:{z}" for k, a, z in spans]
        row = got.pop(r.doc_id)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[0] == k for s in spans) for k in PLAIN)
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
    assert not got


def test_trees_add_cards_with_a_wrong_digit(make):
    card = lambda i: "4" + f"{i:014d}"
    texts = {i: f"please charge my card {card(i * 7919)}{next(c for c in '0123456789' if luhn(card(i * 7919) + c))} today" for i in range(120)}
    texts |= {500 + i: f"there were {1000 + i} 22 333 people" for i in range(60)}
    texts |= {900: "please charge my card 4000000000007911 today" if not luhn("4000000000007911") else "please charge my card 4000000000007912 today"}
    docs = make(texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs, fit_scorer(docs)).collect()}
    assert found[900] == [("card", 22, 38)]
    assert found[3] == [("card", 22, 38)]
    assert all(found[500 + i] == [] for i in range(60))


def test_number_tables_do_not_crowd_out_other_kinds(make):
    texts = {1: "write to a.b@example.org", 2: "the host is 10.0.0.1 today", 3: "my card is 4111 1111 1111 1111", 4: "call +44 20 7946 0958 now"}
    docs = make(texts | {100 + i: "; ".join(f"{200 + i} {1000 + k} 5678" for k in range(50)) for i in range(60)})
    assert set(fit_scorer(docs, 80).threshold) == set(PLAIN)


def test_redaction_and_no_candidates(make):
    docs = make({1: "é a@b.c and 1.2.3.4!", 2: "nothing", 3: None})
    assert fit_scorer(docs.where("doc_id > 1")).trees == []
    found = find_personal_data(docs, Scorer([], {})).select("doc_id", redacted(F.col("text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in found.collect()} == {1: "é <EMAIL> and <IP>!", 2: "nothing", 3: None}
