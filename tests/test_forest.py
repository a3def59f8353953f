"""Forests grown from counts by block."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.operators import forest as FO


@pytest.fixture(scope="module")
def rows(spark):
    """Made up for the test: class 1 where a is large or the code is 3, some a missing."""
    a, code = F.pmod(F.xxhash64("id"), F.lit(1000)) / 10.0, F.pmod(F.hash("id"), F.lit(5)).cast("int")
    return spark.range(6000).select(F.col("id").cast("string").alias("key"), F.when(F.col("id") % 50 > 0, a).alias("a"), code.alias("code"),
                                    F.rand(1).alias("noise"), ((a > 70) | (code == 3)).cast("int").alias("y")).persist()


def fit(rows, **more):
    return FO.fit_forest(rows, ["a", "code", "noise"], "y", "key", **(dict(trees=12, depth=5, least=5, tried=2, seed=7, codes=["code"]) | more))


def test_forest_learns_and_keeps_its_limits(spark, rows):
    forest = fit(rows)
    right = rows.where("a is not null").select(((forest.chance() > 0.5).cast("int") == F.col("y")).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.97 and forest.importances.sum() == pytest.approx(1) and forest.importances[2] < 0.1
    assert len(forest.shapes()) == 12 and all(1 <= depth <= 5 and nodes % 2 for depth, nodes in forest.shapes())
    table = forest.table(spark)
    assert table.groupBy("tree").count().orderBy("tree").toPandas()["count"].tolist() == [nodes for _, nodes in forest.shapes()]
    assert max(depth for depth, _ in fit(rows, least=2500).shapes()) == 1


def test_forest_depends_on_the_rows_alone(rows, monkeypatch):
    """Neither on how they are partitioned, nor on how many counts are made or sent at a time."""
    rows = rows.where("cast(key as int) < 2500")  # so few that their quantiles are exact
    one = fit(rows)
    monkeypatch.setattr(FO, "SENT", 500)
    monkeypatch.setattr(FO, "MADE", 1000)
    other = fit(rows.repartition(3))
    assert np.array_equal(one.feature, other.feature) and np.array_equal(one.cut, other.cut) and np.allclose(one.share, other.share)


def test_what_is_kept_for_training_does_not_grow_with_the_trees(rows):
    """A row takes a byte for each feature and one for its class, however many trees there are."""
    n, edges = FO._edges(rows, ["a", "code", "noise"], ["code"], 32)
    blocks = FO._blocks(rows, ["a", "code", "noise"], "y", "key", edges, 4)
    assert blocks.agg(F.sum(F.length("x") + F.length("y"))).first()[0] == 4 * n == 24_000


def test_rows_arrive_where_single_steps_lead():
    rng = np.random.default_rng(0)  # a tree and rows made up for the test
    x, feature, cut = rng.integers(0, 30, (3, 500)).astype(np.uint8), rng.integers(0, 3, 127), rng.integers(0, 29, 127)
    rows, node = np.flatnonzero(rng.random(500) < 0.6), np.zeros(500, int)
    for level in range(8):
        assert np.array_equal(FO._descend(x, rows, feature, cut, 2**level - 1), node[rows])
        if level < 7:
            node = 2 * node + 1 + (x[feature[node], np.arange(500)] > cut[node])
