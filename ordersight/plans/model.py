"""Late-delivery classifier: encoding, exact stratified split, class weights,
random forest, and its evaluation.

Everything runs on the executors: codes come from a window per feature over
distinct values, the split ranks rows by a seeded hash inside hash-prefix
ranges (never one task per class), the forest grows from counts of all rows by block,
and the metrics are aggregates over the scored test rows. Only the class
counts (two rows) and the fitted model reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.forest import Forest, fit_forest
from ordersight.operators.joins import bounded_broadcast
from ordersight.operators.running import running_sums

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ["promised_days", "weight_g", "volume_cm3", "payment_value",
                    "payment_installments", "review_score"]
TEXT_FEATURES = ["category", "customer_state", "seller_state", "payment_type"]
FEATURES = NUMERIC_FEATURES + TEXT_FEATURES
LABEL = "late"
MISSING_TEXT = "None"
MIN_MODEL_ROWS = 50

# Forest settings: 200 trees, depth <= 12, >= 5 rows per leaf, 3 of the 10 features
# per split, Gini impurity, bootstrap samples, seed 42.
FOREST_PARAMS = dict(trees=200, depth=12, least=5, tried=3, seed=42)
# Settings of boosted trees that change speed, not the model: node ids are cached with the rows
# instead of re-derived on each pass. Histogram memory stays at MLlib's default (256 MB per
# task), which stays safe however many tasks share an executor.
TRAINING_SETTINGS = dict(cacheNodeIds=True)

BOOSTED_PARAMS = dict(maxIter=30, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=42)

SPLIT_SEED = 42
TEST_FRACTION = 0.2
_PREFIX_SHIFT = 48  # hash prefix of 16 bits: at most 65,536 ranges per class


def feature_encoding(rows: DataFrame, features=TEXT_FEATURES) -> DataFrame:
    """(feature, value, code): codes 0..k-1 per feature in code-point order of the
    values, NULL read as 'None'. Fitted on all rows given."""
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.coalesce(F.col(f).cast("string"), F.lit(MISSING_TEXT)).alias("value"))
        for f in features])).alias("fv")).select("fv.feature", "fv.value").distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").asc())
    return stacked.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def bins_for(codes: DataFrame) -> int:
    """Histogram bins that keep all codes of a feature apart."""
    return max([32] + [r["count"] for r in codes.groupBy("feature").count().collect()])


def encode(rows: DataFrame, codes: DataFrame, features=TEXT_FEATURES) -> DataFrame:
    """Add ``<feature>_code`` for each text feature. The code table has one row
    per distinct value, so it is broadcast after its size is checked."""
    codes = bounded_broadcast(codes)
    out = rows
    for f in features:
        c = codes.filter(F.col("feature") == f).select(
            F.col("value").alias(f"_{f}_value"), F.col("code").alias(f"{f}_code"))
        out = (out.withColumn(f"_{f}_value", F.coalesce(F.col(f).cast("string"), F.lit(MISSING_TEXT)))
               .join(c, f"_{f}_value", "left").drop(f"_{f}_value"))
    return out


def split_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) shared by largest remainder,
    an equal remainder going to the lower class."""
    n = sum(class_counts.values())
    t = math.ceil(test_fraction * n - 1e-9)
    exact = {c: t * k / n for c, k in class_counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION, key: str = "order_id") -> DataFrame:
    """(key, late, side): an exact, seeded, partition-independent 80/20 split.

    Within a class the test rows are those with the smallest seeded hash of the
    key. Ranks come from a window per (class, 16-bit hash prefix) plus the
    counts of the lower prefixes, so no task ever holds a whole class.
    """
    counts = {r[LABEL]: r["n"] for r in
              rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_fraction)
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = rows.select(key, LABEL, h.alias("_h")).withColumn("_one", F.lit(1))
    ranked = running_sums(hashed,
                          F.shiftright("_h", _PREFIX_SHIFT) + F.col(LABEL) * F.lit(1 << 20),
                          [F.col("_h"), F.col(key)], ["_one"])
    # ranks restart per class: subtract the rows of lower classes
    lower = F.lit(0)
    for c in sorted(counts):
        lower = F.when(F.col(LABEL) > c, lower + F.lit(counts[c])).otherwise(lower)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(LABEL) == c, F.lit(q)).otherwise(quota)
    rank = F.col("_one_cum") - lower
    return ranked.select(key, F.col(LABEL).cast("int").alias(LABEL),
                         F.when(rank <= quota, F.lit("test")).otherwise(F.lit("train")).alias("side"))


def split_summary(split: DataFrame) -> DataFrame:
    """Rows and late percentage of each side."""
    return split.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(F.col(LABEL).cast("double")) * 100).alias("late_pct")).orderBy("side")


def balanced_class_weights(split: DataFrame) -> DataFrame:
    """(late, rows, weight): m / (2 * rows) over the training side."""
    train = split.filter(F.col("side") == "train")
    per = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(F.col(LABEL).cast("int").alias(LABEL), "rows",
                      (total / (F.lit(2.0) * F.col("rows"))).alias("weight")).orderBy(LABEL)


def feature_columns(without: Sequence[str] = ()) -> list[str]:
    """Columns of encoded rows that a model reads, leaving out the features named in ``without``."""
    return [f for f in NUMERIC_FEATURES if f not in without] + [f"{f}_code" for f in TEXT_FEATURES if f not in without]


def assemble(rows: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Add the feature vector, leaving out the features named in ``without``."""
    cols = feature_columns(without)
    prepared = rows.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=cols, outputCol="features").transform(prepared)


#: training rows that one task passes over, once there are enough of them
ROWS_PER_PARTITION = 100_000


@dataclass
class ModelRun:
    codes: DataFrame
    split: DataFrame
    weights: DataFrame
    forest: Forest
    predictions: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Free what training kept in memory, once split and predictions are written."""
        for df in self.cached:
            df.unpersist()


def training_partitions(rows: int) -> int:
    """Partitions for training: by the number of rows alone, so that every cluster grows the same forest."""
    return min(max(rows // ROWS_PER_PARTITION, 16), 20_000)


def training_rows(train_rows: DataFrame, weights: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Weighted rows, spread for the many passes that training makes over them.

    ``max_rows`` bounds what training costs: of each class at most about half of it is taken, by a hash of the order id, and weighted up to stand for all.
    """
    take = weights.select(LABEL, "weight", F.lit(1.0).alias("_share"))
    if max_rows is not None:
        share = F.least(F.lit(1.0), F.lit(max_rows / 2) / F.col("rows"))
        take = weights.select(LABEL, (F.col("weight") / share).alias("weight"), share.alias("_share"))
    weighted = train_rows.join(F.broadcast(take), LABEL)
    if max_rows is not None:
        place = F.pmod(F.xxhash64(F.lit("sample"), "order_id"), F.lit(1 << 30)) / float(1 << 30)
        weighted = weighted.where(place < F.col("_share"))
    rows = weights.agg(F.sum("rows")).first()[0]
    # hash placement and a sort within partitions keep the bootstrap samples, hence the model, repeatable
    return weighted.drop("_share").repartition(training_partitions(min(rows, max_rows or rows)), "order_id").sortWithinPartitions("order_id")


def forest_train(train_rows: DataFrame, weights: DataFrame, max_bins: int, params: dict | None = None,
                 without: Sequence[str] = (), max_rows: int | None = None) -> Forest:
    """Fit the weighted forest. Codes are used as ordered numbers, each in a bin of its own;
    other features are cut into ``max_bins``."""
    if max_rows is not None:
        train_rows = training_rows(train_rows, weights, max_rows)
        weights = train_rows.select(LABEL, "weight").distinct()
    weight = {r[LABEL]: r["weight"] for r in weights.collect()}
    columns = feature_columns(without)
    return fit_forest(train_rows, columns, LABEL, "order_id", bins=max_bins, codes=[c for c in columns if c.endswith("_code")],
                      weights=(weight.get(0, 1.0), weight.get(1, 1.0)), **(params or FOREST_PARAMS))


def boosted_train(train_rows: DataFrame, weights: DataFrame, max_bins: int, without: Sequence[str] = ()) -> GBTClassificationModel:
    """Fit gradient-boosted trees to the same weighted rows."""
    gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight", maxBins=max_bins, **TRAINING_SETTINGS, **BOOSTED_PARAMS)
    return gbt.fit(assemble(training_rows(train_rows, weights), without))


def forest_predict(forest: Forest | GBTClassificationModel, test_rows: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """(order_id, late, p_late, prediction) with prediction = p_late > 0.5."""
    if isinstance(forest, Forest):
        scored, p = test_rows, forest.chance()
    else:
        scored, p = forest.transform(assemble(test_rows, without)), vector_to_array("probability")[1]
    return scored.select("order_id", F.col(LABEL).cast("int").alias(LABEL), p.alias("p_late")).withColumn(
        "prediction", (F.col("p_late") > 0.5).cast("int"))


def train_and_score(rows: DataFrame, seed: int = SPLIT_SEED, params: dict | None = None,
                    min_rows: int = MIN_MODEL_ROWS, max_rows: int | None = None) -> ModelRun:
    """Encode on all rows, split, weight, train on the training side, score the test side.

    ``max_rows`` bounds the rows that the forest is trained on (see ``training_rows``); by default it sees all.
    """
    rows = rows.persist()
    n = rows.count()
    if n < min_rows:
        raise ValueError(f"only {n} model rows; at least {min_rows} are needed")
    codes = feature_encoding(rows).persist()
    max_bins = bins_for(codes)
    encoded = encode(rows, codes)
    split = stratified_split(rows, seed).persist()
    weights = balanced_class_weights(split).persist()
    sided = encoded.join(split.select("order_id", "side"), "order_id")
    train = sided.filter(F.col("side") == "train")
    test = sided.filter(F.col("side") == "test")
    forest = forest_train(train, weights, max_bins, params, max_rows=max_rows)
    return ModelRun(codes, split, weights, forest, forest_predict(forest, test),
                    [rows, codes, split, weights])


# --- evaluation over (late, p_late, prediction)
def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, rows), zero cells included."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = pred.agg(*[F.count_if((F.col(LABEL) == a) & (F.col("prediction") == p)).alias(f"c{a}{p}")
                     for a, p in cells])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
        for a, p in cells])).alias("c")).select("c.actual", "c.predicted", "c.rows")


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted means."""
    cm = pred.agg(*[F.count_if((F.col(LABEL) == a) & (F.col("prediction") == p)).alias(f"c{a}{p}")
                    for a in (0, 1) for p in (0, 1)])
    c = {f"{a}{p}": F.col(f"c{a}{p}").cast("double") for a in (0, 1) for p in (0, 1)}

    def ratio(num, den):
        return F.coalesce(F.try_divide(num, den), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    prec = {k: ratio(c[f"{k}{k}"], c[f"0{k}"] + c[f"1{k}"]) for k in (0, 1)}
    rec = {k: ratio(c[f"{k}{k}"], c[f"{k}0"] + c[f"{k}1"]) for k in (0, 1)}
    sup = {k: c[f"{k}0"] + c[f"{k}1"] for k in (0, 1)}
    total = sup[0] + sup[1]
    acc = ratio(c["00"] + c["11"], total)
    row = cm.select(
        *[prec[k].alias(f"p{k}") for k in (0, 1)], *[rec[k].alias(f"r{k}") for k in (0, 1)],
        *[sup[k].alias(f"s{k}") for k in (0, 1)], acc.alias("acc"), total.alias("n"))
    p0, p1, r0, r1 = (F.col(x) for x in ("p0", "p1", "r0", "r1"))
    s0, s1, n = F.col("s0"), F.col("s1"), F.col("n")
    f0, f1_ = f1(p0, r0), f1(p1, r1)

    def wavg(a, b):
        return ratio(a * s0 + b * s1, n)

    def entry(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    return row.select(F.explode(F.array(
        entry("0", p0, r0, f0, s0), entry("1", p1, r1, f1_, s1),
        entry("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        entry("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), n),
    )).alias("e")).select("e.*")


_SCORE_RANGES = 1024


def _with_score_ranges(per: DataFrame, ranges: int = _SCORE_RANGES) -> tuple[DataFrame, F.Column]:
    """Add a range number to each distinct score, 0 for the highest scores.

    Range edges are approximate quantiles of the distinct scores, so ranges hold
    similar numbers of scores however the scores cluster; a binary search
    (``Bucketizer``) places each score.
    """
    probs = [i / ranges for i in range(1, ranges)]
    edges = sorted(set(per.agg(F.percentile_approx("p_late", probs, 10 * ranges)).first()[0] or []))
    splits = [-float("inf")] + edges + [float("inf")]
    out = Bucketizer(splits=splits, inputCol="p_late", outputCol="_bucket").transform(per)
    return out, (F.lit(len(edges)) - F.col("_bucket")).cast("int")


def _score_table(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score, highest first, with cumulative positive and
    negative counts at or above it (two-level running sums over score ranges)."""
    per = pred.groupBy(*keys, "p_late").agg(F.count_if(F.col(LABEL) == 1).alias("pos"),
                                     F.count_if(F.col(LABEL) == 0).alias("neg"))
    per, rng = _with_score_ranges(per)
    return running_sums(per, rng, [F.col("p_late").desc()], ["pos", "neg"], keys).drop("_bucket")


def roc_auc(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC (ties count half), for each of the ``keys``; NULL when a class is absent."""
    t = _score_table(pred, keys)
    # each score group adds neg * (TP above + pos / 2): the trapezoid under the curve
    agg = t.groupBy(*keys).agg(F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0)).alias("area"),
                F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(*keys, F.try_divide(F.col("area"), F.col("P").cast("double") * F.col("N")).cast("double").alias("auc"))


def roc_curve(pred: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) from (inf, 0, 0) down to (min score, 1, 1), points
    on the straight segment between their neighbours dropped."""
    spark = pred.sparkSession
    t = _score_table(pred)
    tot = pred.agg(F.count_if(F.col(LABEL) == 1).alias("P"),
                   F.count_if(F.col(LABEL) == 0).alias("N")).first()
    start = spark.createDataFrame([(float("inf"), 0, 0, -1)],
                                  "p_late double, pos_cum long, neg_cum long, _range int")
    pts = t.select("p_late", "pos_cum", "neg_cum", "_range").unionByName(start)
    # neighbours: within a score range by window; across ranges via each range's edge points
    w = Window.partitionBy("_range").orderBy(F.col("p_late").desc())
    pts = pts.withColumns({
        "_pfp": F.lag("neg_cum").over(w), "_ptp": F.lag("pos_cum").over(w),
        "_nfp": F.lead("neg_cum").over(w), "_ntp": F.lead("pos_cum").over(w)})
    edges = pts.groupBy("_range").agg(
        F.max_by(F.struct("neg_cum", "pos_cum"), F.col("p_late")).alias("_top"),
        F.min_by(F.struct("neg_cum", "pos_cum"), F.col("p_late")).alias("_bottom"))
    we = Window.orderBy("_range")  # one row per range: small; lower ranges hold higher scores
    edges = edges.select(
        "_range",
        F.lag("_bottom").over(we).alias("_prev_bottom"),
        F.lead("_top").over(we).alias("_next_top"))
    pts = pts.join(F.broadcast(edges), "_range").select(
        "p_late", "neg_cum", "pos_cum",
        F.coalesce("_pfp", "_prev_bottom.neg_cum").alias("pfp"),
        F.coalesce("_ptp", "_prev_bottom.pos_cum").alias("ptp"),
        F.coalesce("_nfp", "_next_top.neg_cum").alias("nfp"),
        F.coalesce("_ntp", "_next_top.pos_cum").alias("ntp"))

    def area(a: F.Column, b: F.Column) -> F.Column:  # exact: products of counts outgrow a long
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    bent = (area(F.col("neg_cum") - F.col("pfp"), F.col("ntp") - F.col("pos_cum"))
            != area(F.col("pos_cum") - F.col("ptp"), F.col("nfp") - F.col("neg_cum")))
    keep = F.col("pfp").isNull() | F.col("nfp").isNull() | bent
    return pts.filter(keep).select(
        F.col("p_late").alias("threshold"),
        F.try_divide(F.col("neg_cum").cast("double"), F.lit(tot["N"])).alias("fpr"),
        F.try_divide(F.col("pos_cum").cast("double"), F.lit(tot["P"])).alias("tpr"),
    ).orderBy(F.col("threshold").desc())


def feature_importance(spark: SparkSession, forest: Forest,
                       features=FEATURES) -> DataFrame:
    """(feature, importance, rank): impurity importances summing to 1, largest first."""
    imp = forest.importances.tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)],
                               "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def late_scores(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 of predicting late, for each of the ``keys``; 0 when undefined."""
    hit, said, true = (F.count_if(c).cast("double") for c in (
        (F.col(LABEL) == 1) & (F.col("prediction") == 1), F.col("prediction") == 1, F.col(LABEL) == 1))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return pred.groupBy(*keys).agg(ratio(hit, said).alias("precision_late"), ratio(hit, true).alias("recall_late"),
                                   ratio(2 * hit, said + true).alias("f1_late"))


def metrics_table(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """(metric, value): test sizes from the split, then the learned scores.

    Each input is a one-row (or five-row) aggregate, so they are combined on the driver.
    """
    rep = {r["label"]: r for r in classification_report(pred).collect()}
    auc = roc_auc(pred).first()["auc"]
    rows = [("test_rows", float(rep["accuracy"]["support"])),
            ("test_late", float(rep["1"]["support"])),
            ("accuracy", rep["accuracy"]["precision"]),
            ("precision_late", rep["1"]["precision"]), ("recall_late", rep["1"]["recall"]),
            ("f1_late", rep["1"]["f1"]), ("roc_auc", auc)]
    return spark.createDataFrame(rows, "metric string, value double")
