"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import stored


def _contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links: each node points to the smallest it reaches here.

    Links come in blocks, and every block is reduced together with what the earlier ones left,
    so memory follows the nodes of the partition.
    """
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = [(x, find(x)) for x in list(root)]
    yield pd.DataFrame([x for x in nodes if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns node, component_id.

    ``links`` has long columns a and b. Nodes without a link are absent. Each partition first
    contracts its own links; then every node hands its neighbours the smallest one it knows
    (large-star, then small-star) until nothing changes, which takes a number of rounds
    logarithmic in the longest chain. Each round is stored in the shared checkpoint folder.
    """
    edges = stored(links.select("a", "b").where("a <> b").mapInPandas(_contract, "a long, b long").distinct())
    while True:
        # large-star: neighbours above a node move to its smallest neighbour (or itself)
        both = edges.union(edges.select("b", "a"))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = (both.select("a", "b", least.alias("m")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        # small-star: a node and its neighbours below move to the smallest of them
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("m"))
        small = (low.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        after = stored(small)
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component_id", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(roots)
