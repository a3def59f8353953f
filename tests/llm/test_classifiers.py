"""Counts against plain ones; classifiers against labels they never saw."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.llm.boosted_trees import fit, predict
from ordersight.llm.language_id import fit_languages, identify_languages, language_id
from ordersight.llm.quality_classifier import quality_scores, score_quality
from ordersight.llm.quality_rules import host_verdicts, judge_documents, quality_rules
from ordersight.llm.toxicity import fit_severity, score_toxicity, toxicity

ODD = {1: None, 2: "", 3: "\n \n\t\n", 4: "a b a b a b a b", 5: "x\nx\n x\nx\r\n|&é #", 6: "é😀 ñ " * 3000, 7: "one two three", 8: "w" * 9000, 9: "a a a a"}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(again), failed


def counts(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}


def test_counts(spark, data_dir, make, documents):
    assert counts(judge_documents(make(ODD)).collect()) == {i: plain_counts(t) for i, t in ODD.items()}
    rows = quality_rules(spark, f"{data_dir}/sf0.001").collect()
    assert counts(rows) == {r.doc_id: plain_counts(r.text) for r in documents.collect()}
    assert not any(r.kept and r.base_failed for r in rows)


def test_rates_of_small_hosts_shrink(spark):
    rows = [("large", i < 5) for i in range(1000)] + [("new", False)] + [(f"h{k}", i < 4) for k in range(20) for i in range(10)]
    found = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert found["large"].trusted and not found["new"].trusted and 0.02 < found["new"].rate < 0.2
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_good_host_excuses_a_lone_failure(spark):
    """Verdicts of hosts and documents against plain Python; texts and hosts are made up for the test."""
    good = " ".join(f"word{i}" for i in range(60)) + "."
    odd, bad = good + " #" * 40, "short"
    texts = {"careful": [good] * 199 + [odd], "usual": [good] * 70 + [odd] * 30, "poor": [good] * 20 + [odd] * 60 + [bad] * 20, None: [good, odd]}
    rows = [(i, t, h) for i, (h, t) in enumerate((h, t) for h, ts in texts.items() for t in ts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    share = {h: (sum(t != good for t in ts), len(ts)) for h, ts in texts.items()}
    usual = (sum(f for f, _ in share.values()) + 1) / (sum(n for _, n in share.values()) + 2)
    rates = [f / n for f, n in share.values()]
    spread = sum((r - sum(rates) / 4) ** 2 for r in rates) / 4
    noise = usual * (1 - usual)
    weight = max(1.0, noise / max(spread - noise * sum(1 / n for _, n in share.values()) / 4, noise / 1001) - 1)
    rate = {h: (f + usual * weight) / (n + weight) for h, (f, n) in share.items()}
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text, host in rows:
        assert found[i].host_rate == pytest.approx(rate[host])
        assert found[i].kept == (text == good or text == odd and rate[host] < usual / 2)
    assert [h for h in texts if rate[h] < usual / 2] == ["careful"] and found[199].kept


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = fit(x[:3000], y[:3000], trees=40)
    assert ((predict(forest, x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert len(predict(forest, x[:0])) == 0


def test_quality_of_held_out_documents(spark, data_dir, make):
    scored = quality_scores(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    held = scored.where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in held) > 0.95 * len(held)
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(make(ODD), nothing).collect()} == {1.0}


def test_language_of_held_out_documents(spark, data_dir, make):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = language_id(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held)
    machines = fit_languages(docs)
    odd = {r.doc_id: r for r in identify_languages(make(ODD | {10: "123 ?!"}), machines).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [1, 2, 3, 10] and all(0 <= r.score <= 1 for r in odd.values())
    none = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(make(ODD), none).collect()} == {"und"}


def test_every_language_is_learned(spark):
    """Seventy languages with words made up for the test; the last ones have the fewest documents."""
    rows = []
    for k in range(70):
        dice = random.Random(k)
        words = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(100 * k + i, " ".join(dice.choices(words, k=60)), f"x{k:02d}") for i in range(20 if k < 60 else 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_toxicity_of_held_out_documents(spark, data_dir, make):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumnRenamed("toxic", "label")
    held = toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    flagged = [r for r in held if r.toxic]
    assert sum(r.label for r in flagged) > 0.95 * len(flagged) and len(flagged) > 0.75 * sum(r.label for r in held)
    assert all(0 <= r.severity <= 2 for r in held)
    nothing = fit_severity(make(ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.severity < 0.01 for r in score_toxicity(make(ODD), nothing).collect())


def test_every_toxic_word_counts(spark):
    """Seven hundred rare words, made up for the test, of which each toxic document has ten."""
    rows = [(i, " ".join(f"bad{i % 70 * 10 + j}" for j in range(10)) + f" some plain text {i % 9}", 1) for i in range(560)]
    rows += [(i, f"some plain text {i % 9} and more", 0) for i in range(1000, 6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample in (10_000, 200):
        model = fit_severity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), sample)
        assert {r.doc_id for r in score_toxicity(docs, model).where("score >= 0.5").collect()} == set(range(560))
