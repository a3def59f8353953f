"""Random forests of two classes, grown level by level from counts that Spark gathers.

The rows are cut into blocks of small numbers, one for each value, which stay on the executors. For
each level of all trees every block is counted once: rows of each class by node, feature and value.
The counts of a node are summed up by a shuffle, and its best split found there. Only the splits
reach the driver, so the cost grows with the rows and never with the square of anything.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: rows of a block, once there are enough of them; fewer rows are dealt to up to 16 blocks of at least 5,000
BLOCK_ROWS = 400_000
#: counts that are sent as one row, and those made at a time
SENT, MADE = 1 << 18, 1 << 22
#: rows that pass through a tree together: few enough to stay in a core's own cache
PIECE = 1 << 14
#: how often a row is drawn into a tree's sample (Poisson with mean 1), by a random number of 16 bits
DRAWS = np.searchsorted(np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Forest:
    """Trees as complete arrays: node i has children 2i + 1 and 2i + 2.

    A row goes right where the place of its value among ``edges`` of the node's ``feature`` is above ``cut``.
    """

    columns: list[str]
    edges: list[np.ndarray]
    feature: np.ndarray  # trees x inner nodes; -1 where a node isn't split
    cut: np.ndarray
    share: np.ndarray  # trees x nodes: weighted share of class 1
    importances: np.ndarray

    def shapes(self) -> list[tuple[int, int]]:
        """Depth and number of nodes of each tree."""
        return [(int(np.flatnonzero(split)[-1] + 1).bit_length() if split.any() else 0, 1 + 2 * int(split.sum())) for split in self.feature >= 0]

    def chance(self) -> Column:
        """Probability of class 1 for a row that has the forest's columns: the mean over all trees."""
        edges, feature, cut, last = self.edges, self.feature.copy(), self.cut.copy(), self.share.copy()
        for node in range(feature.shape[1]):  # what isn't split passes its share down on both sides
            leaf = feature[:, node] < 0
            last[leaf, 2 * node + 1] = last[leaf, 2 * node + 2] = last[leaf, node]
        feature[feature < 0] = 0
        last = last[:, feature.shape[1]:].astype(np.float64)

        @F.pandas_udf("double")
        def scored(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for values in parts:
                x = _places(values, edges)
                rows, total = np.arange(x.shape[1]), np.zeros(x.shape[1])
                for t in range(len(feature)):
                    total += last[t].take(_descend(x, rows, feature[t], cut[t], feature.shape[1]) - feature.shape[1])
                yield pd.Series(total / len(feature))

        return scored(*(F.col(c).cast("double") for c in self.columns))

    def table(self, spark: SparkSession) -> DataFrame:
        """tree, node, feature, split and share of every node; rows with a value up to ``split`` go to node 2n + 1, others to 2n + 2."""
        made = np.ones(self.share.shape, bool)
        for node in range(1, made.shape[1]):
            made[:, node] = made[:, (node - 1) // 2] & (self.feature[:, (node - 1) // 2] >= 0)
        tree, node = np.nonzero(made)
        inner = node < self.feature.shape[1]
        feature = np.where(inner, self.feature[tree, np.where(inner, node, 0)], -1)
        cut = self.cut[tree, np.where(inner, node, 0)]
        return spark.createDataFrame(pa.table({
            "tree": pa.array(tree, pa.int32()), "node": pa.array(node, pa.int32()),
            "feature": pa.array([self.columns[f] if f >= 0 else None for f in feature], pa.string()),
            "split": pa.array([float(self.edges[f][c]) if f >= 0 else None for f, c in zip(feature, cut, strict=True)], pa.float64()),
            "share": pa.array(self.share[tree, node], pa.float64())}))


def _places(values: Sequence[pd.Series], edges: Sequence[np.ndarray]) -> np.ndarray:
    """For each feature and row, how many edges lie below the value; missing values come last."""
    kind = np.uint8 if max(map(len, edges)) < 256 else np.uint32
    return np.stack([np.searchsorted(e, np.asarray(v, np.float64)) for v, e in zip(values, edges, strict=True)]).astype(kind)


def _turns(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int, node: int = 0) -> np.ndarray:
    """The turns that all rows take from ``node`` on, as bits, the first one highest. It asks every node for every row, which is fast for few levels."""
    right = -(x[feature[node]] > cut[node]).view(np.uint8)  # all bits set, or none
    if levels == 1:
        return right & 1
    near, far = (_turns(x, feature, cut, levels - 1, 2 * node + side) for side in (1, 2))
    return near ^ (right & (near ^ (far | (1 << (levels - 1)))))


def _descend(x: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, until: int) -> np.ndarray:
    """The node of a tree at which each of the ``rows`` arrives, at the first level that begins at node ``until`` or later.

    ``x`` has a line for each feature; ``rows`` are places in it, in ascending order.
    """
    node, level, cut = np.zeros(len(rows), np.intp), 0, cut.astype(x.dtype)
    if until and len(rows):
        levels = min(4, until.bit_length())
        level = 2**levels - 1
        node += _turns(x[:, rows[0]:rows[-1] + 1], feature, cut, levels).take(rows - rows[0], mode="clip")
        node += level
    flat, line = x.ravel(), feature.astype(np.intp) * x.shape[1]
    while level < until:  # no place is out of range: "clip" only spares the check
        at = line.take(node, mode="clip")
        at += rows
        right = flat.take(at, mode="clip") > cut.take(node, mode="clip")
        node *= 2
        node += 1
        node += right
        level = 2 * level + 1
    return node


def _sample(seed: Sequence[int], n: int) -> np.ndarray:
    """How often each of ``n`` rows is drawn."""
    return DRAWS.take(np.random.default_rng(seed).bit_generator.random_raw(-(-n // 4)).astype("<u8", copy=False).view("<u2")[:n], mode="clip")


def _edges(rows: DataFrame, columns: Sequence[str], codes: Sequence[str], bins: int) -> tuple[int, list[np.ndarray]]:
    """The number of rows, and for each feature the values that part it: quantiles, or each one of the codes 0, 1, 2 and so on."""
    shares = [i / bins for i in range(1, bins)]
    n, *found = rows.agg(F.count("*"), *(F.array(F.max(c).cast("double")) if c in codes else F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), shares, 100 * bins)
                                         for c in columns)).first()
    return n, [np.arange(int(v[0] or 0), dtype=np.float64) if c in codes else np.unique(np.array(v or [], np.float64)) for c, v in zip(columns, found, strict=True)]


def _blocks(rows: DataFrame, columns: Sequence[str], label: str, key: str, edges: Sequence[np.ndarray], n: int) -> DataFrame:
    """block, x and y: the rows as small numbers. Placed by key and sorted, so that every cluster draws the same samples."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(_places([b[c].to_numpy(zero_copy_only=False) for c in columns], edges), b[label].to_numpy(zero_copy_only=False)) for b in batches if len(b)]
        if parts:
            x, y = (np.concatenate(p, -1) for p in zip(*parts, strict=True))
            yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "x": pa.array([x.tobytes()], pa.binary()), "y": pa.array([y.astype(np.uint8).tobytes()], pa.binary())})

    return (rows.select(key, F.col(label).cast("int").alias(label), *(F.col(c).cast("double").alias(c) for c in columns))
            .repartition(n, key).sortWithinPartitions(key).drop(key).mapInArrow(pack, "block int, x binary, y binary"))


def fit_forest(rows: DataFrame, columns: Sequence[str], label: str, key: str, trees: int, depth: int, least: int, tried: int,
               seed: int, bins: int = 32, codes: Sequence[str] = (), weights: tuple[float, float] = (1.0, 1.0)) -> Forest:
    """Fit ``trees`` trees of at most ``depth`` levels, each to a bootstrap sample of all rows, by Gini impurity.

    ``least`` is the smallest number of drawn rows in a leaf, ``tried`` how many features, chosen anew for
    each node, may split it, and ``weights`` what a row of class 0 and of class 1 counts. Features are cut
    into ``bins`` by quantiles; those in ``codes`` hold codes from 0, which are all kept apart.
    ``key`` tells rows apart, so that the samples depend on the rows alone.
    """
    n, edges = _edges(rows, columns, codes, bins)
    width, kind = max(map(len, edges)) + 1, np.uint8 if max(map(len, edges)) < 256 else np.uint32
    blocks = _blocks(rows, columns, label, key, edges, max(min(16, 1 + n // 5000), n // BLOCK_ROWS)).persist()
    inner, rng = 2**depth - 1, np.random.default_rng(seed)
    feature, cut = np.full((trees, inner), -1, np.int32), np.zeros((trees, inner), np.int32)
    share, importances = np.full((trees, 2 * inner + 1), 0.5), np.zeros((trees, len(columns)))
    open_, weight, cells = np.ones((trees, 1), bool), np.array(weights, np.float64), tried * width * 2

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """tree, first node and counts of each class by node, tried feature and value, of the nodes that may be split."""
        for block, xs, ys in ((r["block"], r["x"], r["y"]) for b in batches for r in b.to_pylist()):
            y = np.frombuffer(ys, np.uint8)
            x = np.frombuffer(xs, kind).reshape(-1, len(y))
            cell = (x.astype(np.min_scalar_type(2 * width)) * 2 + y).ravel()
            for t in range(trees):
                if not (nodes := int(open_[t].sum())):
                    continue
                drawn, order = _sample([seed, t, block], len(y)), np.where(open_[t], np.cumsum(open_[t]) - 1, -1)
                at = np.flatnonzero(drawn > 0)
                arrived = []
                for rows in (at[i:i + PIECE] for i in range(0, len(at), PIECE)):
                    place = order.take(_descend(x, rows, known[t], cut[t], first) - first)
                    if nodes < open_.shape[1]:
                        live = np.flatnonzero(place >= 0)
                        rows, place = rows.take(live), place.take(live)
                    arrived.append((rows, place))
                lines = np.ascontiguousarray(choice[t].T) * len(y)
                each = max(1, SENT // cells)
                most = each * max(1, MADE // SENT)
                for low in range(0, nodes, most):
                    size, found = min(most, nodes - low), []
                    for rows, place in arrived:
                        if nodes > most:
                            some = np.flatnonzero((place >= low) & (place < low + most))
                            rows, place = rows.take(some), place.take(some) - low
                        begin = place * (2 * width)
                        found.append((drawn.take(rows), *(begin + cell.take(line.take(place + low, mode="clip") + rows, mode="clip") for line in lines)))
                    times, *cells_hit = (np.concatenate(p) for p in zip(*found, strict=True)) if found else [np.zeros(0, np.intp)] * (1 + tried)
                    counts = np.empty((size, tried, width, 2))
                    for j, hit in enumerate(cells_hit):
                        counts[:, j] = np.bincount(hit, times, size * width * 2).reshape(size, width, 2)
                    sent = [counts[i:i + each] for i in range(0, size, each)]
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([t] * len(sent), pa.int32()), "low": pa.array(range(low, low + size, each), pa.int32()),
                        "counts": pa.array([c.astype(np.min_scalar_type(int(c.max()))).tobytes() for c in sent], pa.binary())})

    def best(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """For each node the tried feature, or -1, the cut, the rows of each class on both sides, and what the split gains."""
        t, low = key
        size = min(max(1, SENT // cells), int(open_[t].sum()) - low)
        total = np.zeros(size * cells, np.int64)
        for c in parts["counts"]:
            total += np.frombuffer(c, f"u{len(c) // len(total)}")
        left = total.reshape(size, tried, width, 2).cumsum(2)
        right = left[:, :, -1:] - left
        (a, b), both = (v * weight for v in (left, right)), left[:, :, -1:] * weight
        pure = lambda v: (v**2).sum(-1) / np.maximum(v.sum(-1), 1e-300)
        gain = np.where((left.sum(-1) >= least) & (right.sum(-1) >= least), pure(a) + pure(b) - pure(both), 0).reshape(size, -1)
        where, node = gain.argmax(1), np.arange(size)
        j, c = np.divmod(where, width)
        gained = gain[node, where]
        found = np.column_stack([np.where(gained > 1e-9 * both.sum(-1)[:, 0, 0], j, -1), c, left[node, j, c], right[node, j, c], gained])
        return pd.DataFrame({"tree": [t], "low": [low], "found": [found.astype(np.float64).tobytes()]})

    try:
        for level in range(depth):
            first, known = 2**level - 1, np.maximum(feature, 0)
            choice = [rng.random((int(o.sum()), len(columns))).argsort(1)[:, :tried] for o in open_]
            found = (blocks.mapInArrow(counted, "tree int, low int, counts binary").groupBy("tree", "low")
                     .applyInPandas(best, "tree int, low int, found binary").collect())
            after = np.zeros((trees, 2 ** (level + 1)), bool)
            for t, low, values in found:
                v = np.frombuffer(values).reshape(-1, 7)
                node = np.flatnonzero(open_[t])[low:low + len(v)]
                sides = v[:, 2:6].reshape(-1, 2, 2)
                if level == 0 and sides.sum():
                    share[t, 0] = (sides.sum((0, 1)) * weight)[1] / (sides.sum((0, 1)) * weight).sum()
                split = v[:, 0] >= 0
                node, sides, chosen = node[split], sides[split], choice[t][low:low + len(v)][split, v[split, 0].astype(int)]
                feature[t, first + node], cut[t, first + node] = chosen, v[split, 1]
                np.add.at(importances[t], chosen, v[split, 6])
                for side in (0, 1):
                    child = 2 * node + side
                    share[t, 2 * first + 1 + child] = sides[:, side, 1] * weight[1] / (sides[:, side] * weight).sum(1)
                    after[t, child] = (sides[:, side].sum(1) >= 2 * least) & (sides[:, side] > 0).all(1)
            open_ = after
            if not open_.any():
                break
    finally:
        blocks.unpersist()
    importances /= np.maximum(importances.sum(1, keepdims=True), 1e-300)
    return Forest(list(columns), edges, feature, cut, share, importances.sum(0) / max(importances.sum(), 1e-300))
