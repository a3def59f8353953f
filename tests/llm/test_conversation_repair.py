"""Repairs against a search over all edit sequences. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from ordersight.llm import conversation_repair as repair
from ordersight.llm.conversation_repair import parse, repair_conversations, report_conversations


def cheapest(turns):
    """The least (cost, audit) whose roles read s?(ua)+ or nothing, over every way to edit (role letter, fault)."""
    found = {("", 0): (0, "")}  # roles so far, turns used
    best, todo = [], [("", 0)]
    limit = 2 * len(turns) + 3
    while todo:
        state = todo.pop()
        roles, used = state
        cost, audit = found[state]
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit))
        options = [(roles + r, used, 3, "I") for r in "ua"]
        if used < len(turns):
            role, fault = turns[used]
            options.append((roles, used + 1, 4, "D"))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options += [(roles + role, used + 1, more, "K"), *((roles + r, used + 1, 3 + more, "R") for r in "ua")]
        for roles, used, price, edit in options:
            if len(roles) <= limit and re.fullmatch("s?(ua)*u?", roles):
                new = (cost + price, audit + edit)
                if (roles, used) not in found or new < found[roles, used]:
                    found[roles, used] = new
                    todo.append((roles, used))
    return min(best)


def cost_of(turns, steps):
    letters = {"K": 0, "I": 3, "R": 3, "D": 4}
    edits = [e for step in steps for e, _ in step]
    left = iter(turns)
    extra = sum(3 for e in edits if e != "I" and (next(left)[1] == "truncated") and e != "D")
    return sum(letters[e] for e in edits) + extra, "".join(edits)


def test_parser_finds_the_cheapest_edits():
    r = random.Random(5)
    for _ in range(1500):
        turns = [(r.choice("suuaaax "), r.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(r.randint(0, 5))]
        steps = list(parse(turns))
        assert cost_of(turns, steps) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(role for step in steps for edit, role in step if edit != "D"))


def test_parser_decides_as_it_reads(monkeypatch):
    r = random.Random(6)
    turns = [(r.choice("suuaa"), r.choice([None, None, "blank", "truncated"])) for _ in range(5000)]
    whole = list(parse(turns))
    monkeypatch.setattr(repair, "PENDING", 10)
    read = []
    steps = parse(read.append(t) or t for t in turns)
    assert next(steps) == whole[0] and len(read) < 200
    assert [whole[0], *steps] == whole


def plain_report(rows):
    """The report of one conversation from its (turn, role, text), by the search above."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    first = [role[:1] for _, role, _ in rows]
    cost, audit = cheapest([(f or " ", fault) for f, fault in zip(first, faults)])
    numbers = {t for t, _, _ in rows if t is not None}
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            expected = "user" if len([x for x in out if not x.startswith("s")]) % 2 == 0 else "assistant"
            out.append(f"{role if edit == 'K' else expected}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


ODD = {
    1: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 2: [(None, None, None), (None, "user", "a."), (3, "assistant", "b!"), (7, "tool", "c.")],
    3: [(0, "system", "Be brief."), (1, "user", "é?"), (1, "user", "é?"), (2, "user", "and"), (3, "assistant", " \t\n"), (9, "assistant", "Fine. \n")],
    4: [(0, "assistant", "x" * 200_000 + "."), (1, "system", "late."), (2, "", "no role.")], 5: [(2, "user", "a."), (2, "assistant", "b."), (2, "assistant", "a.")],
    None: [(0, "user", "lost."), (1, "assistant", "found.")],
}


def test_report_equals_plain_version(spark):
    rows = [(c, t, r, x, "z", 0) for c, own in ODD.items() for t, r, x in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, step int")
    found = {r.conv_id: tuple(r)[1:] for r in report_conversations(repair_conversations(table)).collect()}
    assert found == {c: plain_report(own) for c, own in ODD.items()}
    assert repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet")
    rows = sorted((tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()), key=lambda r: r[0])
    want = {c: plain_report([r[1:] for r in own]) for c, own in groupby(rows, lambda r: r[0])}
    assert {r.conv_id: tuple(r)[1:] for r in report_conversations(repair_conversations(table)).collect()} == want
