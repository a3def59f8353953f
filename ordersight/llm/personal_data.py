"""Find and redact personal data with DataFrame functions only.

Strict formats find what is certain: e-mail and IP addresses, card numbers that pass their
checksum, international phone numbers. Generous generators propose further spans that only look
alike, such as a card number with a mistyped digit or a phone number without its country code.
Boosted trees learn from the certain spans which format and surroundings such data have; what
would give a span away, the checksum or the strict format itself, is kept from them. As the
other candidates are merely unproven, not wrong, scores are calibrated by what certain spans of
the same kind score, and candidates that score at least half as much are added.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import documents, stored

KINDS = ["email", "ip", "card", "phone"]
#: Strict formats. Possessive parts and look-behinds only save work on long runs of like characters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous formats, which also find much of what the strict ones do.
GENEROUS = {
    "email": r"(?<![^\s<>()\[\]:;,\x22'])[^\s@<>()\[\]:;,\x22']{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>()\[\]:;,\x22']{3,255}",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{2,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
#: what a text must contain to be searched for a kind
HINT = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9A-Fa-f][.:][0-9A-Fa-f]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"[0-9][\x20().-]*[0-9]"}
#: an IP address whose four parts are at most 255
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: characters before and after a span that the trees see
CONTEXT = 24
#: spans that the trees are fitted to, at most; certain and proposed ones of each kind have equal parts of it
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3


class Scorer(NamedTuple):
    """Trees as nested tuples (feature, limit, below, above) or leaf values, with their weights,
    and by kind the score from which a candidate is added."""

    trees: list[tuple[float, object]]
    threshold: dict[str, float]


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the checksum of card numbers."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        d = F.ascii(F.substring(backwards, i, F.lit(1))) - 48
        twice = d * 2
        return F.when(i % 2 == 1, d).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Non-overlapping matches from the left: kind, start and end (code points), value."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)

    def place(done: Column, pair: Column) -> Column:
        start = done["end"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(
            F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("spans")), place)["spans"]
    return F.when(text.rlike(HINT[kind]), placed).otherwise(none)


def certain_spans(text: Column) -> Column:
    """Spans of the strict formats, by kind as listed in KINDS, then start."""

    def checked(kind: str) -> Column:
        return F.filter(_matches(text, kind, STRICT[kind]), lambda s: _valid(kind, s["value"]))

    return F.concat(*map(checked, KINDS))


def proposed_spans(text: Column, certain: Column) -> Column:
    """Further spans that look alike and aren't within a certain one.

    Strict matches that fail their check, such as a card number's checksum, are proposed too.
    """
    card = F.filter(_matches(text, "card", STRICT["card"]), lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(13, 19))
    wide = F.array_distinct(F.concat(card, *(_matches(text, k, GENEROUS[k]) for k in KINDS)))
    return F.filter(wide, lambda s: ~F.exists(certain, lambda c: (c["start"] <= s["start"]) & (c["end"] >= s["end"])))


def span_features(text: Column, span: Column) -> list[Column]:
    """Numbers that describe a span's format and surroundings, for the trees."""
    value, kind = span["value"], span["kind"]
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(CONTEXT)))
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, ""))
    has = lambda where, pattern: where.rlike(pattern)
    features = [
        F.array_position(F.array(*map(F.lit, KINDS)), kind), F.length(value), count("[^0-9]"), count(r"[^\x20.()/-]"), count("[^A-Za-z]"),
        F.ascii(value), has(before, r"[\p{L}0-9]$"), has(after, r"^[\p{L}0-9]"), has(before, r"\p{L}"), has(after, r"\p{L}"),
        has(before, r"[0-9]"), has(after, r"[0-9]"),
        has(before, r"\b(tel|phone|call|fax|mobile|cell|whatsapp)\b"), has(before, r"\b(card|visa|mastercard|amex|credit|debit|payment)\b"),
        has(before, r"\b(e?-?mail|contact|write|reach)\b"), has(before, r"\b(ip|host|server|address|login|client)\b"),
        has(before, r"\b(order|invoice|version|isbn|issn|sku|serial|item|part|doi|page)\b"),
    ]
    return [f.cast("double") for f in features]


def _read_tree(lines: list[str]) -> object:
    """A tree from its printed form, one line a node, consuming the lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _read_tree(lines)
    lines.pop(0)  # Else
    return int(feature), float(limit), below, _read_tree(lines)


def _tree_score(tree: object, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, limit, below, above = tree
    return F.when(features[feature] <= limit, _tree_score(below, features)).otherwise(_tree_score(above, features))


def span_score(trees: list[tuple[float, object]], features: Column) -> Column:
    """Chance that the trees give to a span being certain, from its array of features."""
    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + weight * _tree_score(tree, features)
    return 1 / (1 + F.exp(-2 * total))


def fit_scorer(docs: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Fit the trees to at most ``rows`` spans, chosen by a hash of document and place.

    Certain and proposed spans of each kind are sampled apart, so that many of one kind don't crowd
    out the others. What certain spans usually score is taken over all of them. A kind without certain spans gets nothing added, nor does any kind if all spans are certain.
    """
    text = F.col("text")
    spans = (documents(docs).withColumn("certain", certain_spans(text)).withColumn("proposed", proposed_spans(text, F.col("certain")))
             .where("size(certain) + size(proposed) > 0")
             .select("doc_id", "text", F.explode(F.concat(
                 F.transform("certain", lambda s: F.struct(s.alias("span"), F.lit(1.0).alias("label"))),
                 F.transform("proposed", lambda s: F.struct(s.alias("span"), F.lit(0.0).alias("label"))))).alias("s")))
    every = stored(spans.select("doc_id", F.col("s.span.kind").alias("kind"), F.col("s.span.start").alias("start"), F.col("s.label").alias("label"),
                                F.array(*span_features(text, F.col("s.span"))).cast("array<float>").alias("features")))
    counts = every.groupBy("kind", "label").count().collect()
    if len({r["label"] for r in counts}) < 2:
        return Scorer([], {})
    place, share = F.xxhash64("doc_id", "kind", "start"), F.lit(0.0)
    for r in counts:
        part = min(1.0, rows / (2 * len(KINDS)) / r["count"])
        share = F.when((F.col("kind") == r["kind"]) & (F.col("label") == r["label"]), part).otherwise(share)
    sample = stored(every.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20)).withColumn("features", F.col("features").cast("array<double>"))
                    .orderBy(place, "doc_id", "kind", "start", "label").limit(rows))
    width = len(span_features(text, F.struct(F.lit("").alias("value"), F.lit("").alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"))))
    flat = sample.select("label", *(F.col("features")[i].alias(f"f{i}") for i in range(width)))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(
        VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="features").transform(flat).select("label", "features"))
    trees = [(w, _read_tree(t.toDebugString.strip().split("\n")[1:])) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    usual = every.where("label = 1").groupBy("kind").agg(F.avg(span_score(trees, F.col("features"))).alias("score")).collect()
    return Scorer(trees, {r["kind"]: r["score"] / 2 for r in usual})


def find_personal_data(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add to documents (any columns, with text): certain and spans, arrays of kind, start, end, value.

    ``spans`` holds the certain spans and those that the trees add, by kind, then start. Places
    are code points, end exclusive. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("certain", certain_spans(text))
    if not scorer.trees:
        return found.withColumn("spans", F.col("certain"))
    limit = F.create_map(*(F.lit(x) for k in KINDS for x in (k, scorer.threshold.get(k, 2.0))))
    scored = F.transform(F.col("proposed"), lambda s: F.struct(s.alias("span"), F.array(*span_features(text, s)).alias("features")))
    added = F.transform(F.filter("scored", lambda s: span_score(scorer.trees, s["features"]) >= limit[s["span"]["kind"]]), lambda s: s["span"])
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.transform(F.array_sort(F.transform(F.concat("certain", added), lambda s: F.struct(
        rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s.alias("span")))), lambda s: s["span"])
    return (found.withColumn("proposed", proposed_spans(text, F.col("certain"))).withColumn("scored", scored)
            .withColumn("spans", F.when(F.size("scored") > 0, ordered).otherwise(F.col("certain"))).drop("proposed", "scored"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["end"] + 1, s["start"] - done["end"])
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.when(
            s["start"] >= done["end"], F.concat(done["text"], gap, F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    whole = F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the certain spans, and all spans."""
    docs = documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = find_personal_data(docs, fit_scorer(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
