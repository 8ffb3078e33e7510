"""Gradient-boosted trees for several classes, grown from sums over all rows.

Features are binned once, and rows that fall into the same bins are counted together.
A Spark job then sums the slopes of all rows for every node that may be split next.  A
tree takes one job per level; while it grows, later rounds' trees start, so that a job
serves one level of several trees and a fit takes little more than one job per round.
Every split and every leaf comes from the latest scores of all rows.  The sums are exact,
so the same rows give the same model however they are spread over a cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.session import checkpoint_root

BINS = 64
#: Added to a leaf's second derivatives, and the least that a leaf must hold of them.
SHRINKAGE, LEAST_WEIGHT = 1.0, 1.0
#: Jobs between checkpoints of the scores.
CHECKPOINT_EVERY = 50
#: Rows scored or summed at a time.
SCORED_ROWS = 8192
#: Slopes count in fractions of this size.  Their sums are then whole numbers, exact in any order.
FRACTIONS = 2.0**12
#: Rows of the landed data per task of a fit, at least.
TASK_ROWS = 100_000


@dataclass
class Trees:
    """Complete binary trees of one depth, six at most: ``[tree, class, node]``.

    Node n has the children 2n+1 (bin up to ``cut``) and 2n+2.  A node that is
    not split sends all rows to the first.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @cached_property
    def reachable(self) -> np.ndarray:
        """Leaves that a feature's bin leaves open, as bits: ``[tree, class, feature, bin]``.

        A node passed to the right closes the leaves below its left child.  Of the
        leaves that all features leave open, the first is the row's.
        """
        trees, classes, nodes = self.feature.shape
        features, cuts = self.feature.reshape(-1, nodes), self.cut.reshape(-1, nodes)
        open_ = np.full((trees * classes, int(features.max()) + 1, BINS), ~np.uint64(0))
        every, bins = np.arange(trees * classes), np.arange(BINS)
        for node in range(nodes):
            level = (node + 1).bit_length() - 1
            below = (nodes + 1) >> level
            left = (((1 << below // 2) - 1) << (node + 1 - (1 << level)) * below) & (2**64 - 1)
            right = bins > cuts[:, node, None]
            open_[every, features[:, node]] &= np.where(right, ~np.uint64(left), ~np.uint64(0))
        return open_.reshape(trees, classes, -1, BINS)

    def add_to(self, scores: np.ndarray, bins: np.ndarray) -> None:
        """Add every tree's values to ``scores[class, row]``; ``bins`` is [row, feature]."""
        columns = bins.T.astype(np.intp, order="C")
        for open_, value in zip(self.reachable, self.value):
            for score, tables, leaves in zip(scores, open_, value):
                score += leaves.take(leaf_of(tables, columns))


def leaf_of(tables: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Each row's leaf in one tree, from its ``reachable`` tables and the rows' bins as [feature, row]."""
    left = tables[0].take(columns[0], mode="clip")
    for table, column in zip(tables[1:], columns[1:]):
        left &= table.take(column, mode="clip")
    return np.bitwise_count((left & -left) - np.uint64(1))


@dataclass
class BoostedTrees:
    """A fitted model: bin edges per feature, the trees of all rounds, and each feature's gain."""

    edges: list[np.ndarray]
    rounds: int
    trees: Trees
    gain: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Class probabilities for rows of features, as [row, class]."""
        out = np.empty((len(features), self.trees.feature.shape[1]))
        for begin in range(0, len(features), SCORED_ROWS):
            part = features[begin : begin + SCORED_ROWS]
            scores = np.zeros((out.shape[1], len(part)))
            self.trees.add_to(scores, binned(part, self.edges))
            out[begin : begin + SCORED_ROWS] = softmax(scores).T
        return out

    def column(self, spark: SparkSession, features: str) -> Column:
        """An array of class probabilities for an array column of features."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("array<double>")
        def probabilities(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=object)
            return pd.Series(list(shared.value.probabilities(np.stack(rows).astype(float))))

        return probabilities(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per tree group, small at any data size."""
        head = [(e.tolist()) for e in self.edges]
        rows = [
            (i, self.rounds, head if i == 0 else None, self.gain.tolist() if i == 0 else None,
             *(bytearray(getattr(self.trees, part)[i].tobytes()) for part in ("feature", "cut", "value")))
            for i in range(len(self.trees.feature))
        ]
        schema = ("number int, rounds int, edges array<array<double>>, gain array<double>, "
                  "feature binary, cut binary, value binary")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["number"])
        nodes = np.frombuffer(rows[0]["feature"], "u1").size
        leaves = np.frombuffer(rows[0]["value"], "f4").size
        classes = leaves - nodes

        def stacked(part: str, kind: str) -> np.ndarray:
            return np.stack([np.frombuffer(r[part], kind).reshape(classes, -1) for r in rows])

        trees = Trees(stacked("feature", "u1"), stacked("cut", "u1"), stacked("value", "f4"))
        return BoostedTrees([np.array(e) for e in rows[0]["edges"]], rows[0]["rounds"], trees, np.array(rows[0]["gain"]))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the first axis."""
    e = np.exp(scores - scores.max(axis=0))
    return e / e.sum(axis=0)


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Each value's bin: the number of edges below it."""
    return np.stack([np.searchsorted(e, features[:, f]) for f, e in enumerate(edges)], axis=1).astype("u1")


@dataclass
class Growing:
    """One round's trees, a tree per class, split down to ``level``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    level: int = 0

    @staticmethod
    def start(classes: int, depth: int) -> Growing:
        inner = (1 << depth) - 1
        return Growing(
            np.zeros((classes, inner), "u1"), np.full((classes, inner), 255, "u1"), np.zeros((classes, inner + 1), "f4")
        )

    @property
    def nodes(self) -> slice:
        """The nodes to be split next, among those of a whole tree."""
        return slice((1 << self.level) - 1, (2 << self.level) - 1)

    def upper(self) -> Trees:
        """The levels that are split already."""
        above = self.nodes.start
        return Trees(self.feature[None, :, :above], self.cut[None, :, :above], self.value[None])

    def split(self, sums: np.ndarray) -> np.ndarray:
        """Split the next level by ``sums[slope or bend, class, feature, node, bin]``; returns each feature's gain.

        The leaves' values are set too; they count once the last level is split.
        """
        left = np.cumsum(sums, axis=4)
        total = left[..., -1:]
        right = total - left
        gain = left[0] ** 2 / (left[1] + SHRINKAGE) + right[0] ** 2 / (right[1] + SHRINKAGE)
        gain -= total[0] ** 2 / (total[1] + SHRINKAGE)
        gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
        classes, features, width = gain.shape[:3]
        by_node = gain.transpose(0, 2, 1, 3).reshape(classes, width, -1)
        best = by_node.argmax(axis=2)
        gained = np.take_along_axis(by_node, best[..., None], axis=2)[..., 0]
        useful = gained > 1e-9
        chosen, edge = np.where(useful, best // BINS, 0), np.where(useful, best % BINS, BINS - 1)
        at = (slice(None), np.arange(classes)[:, None], chosen, np.arange(width), edge)
        sides = np.stack([left[at], right[at]], axis=3).reshape(2, classes, -1)
        self.feature[:, self.nodes], self.cut[:, self.nodes] = chosen, np.where(useful, edge, 255)
        self.value[:, : 2 * width] = -sides[0] / (sides[1] + SHRINKAGE)
        self.level += 1
        return np.bincount(chosen.ravel(), np.where(useful, gained, 0).ravel(), features)


def slope_sums(bins: np.ndarray, counts: np.ndarray, scores: np.ndarray, growing: list[Growing]) -> list[np.ndarray]:
    """For each of the ``growing``, the sums that its next level is split by.

    ``bins`` is [row, feature]; ``counts`` tells how many rows of each class a row stands for.
    """
    classes, features = len(counts), bins.shape[1]
    sums = [np.zeros((2, classes, features, BINS << g.level)) for g in growing]
    tables = [g.upper().reachable[0] if g.level else None for g in growing]
    for begin in range(0, len(bins), SCORED_ROWS):
        rows = slice(begin, begin + SCORED_ROWS)
        columns = bins[rows].T.astype(np.intp, order="C")
        chance, count = softmax(scores[:, rows].astype(float)), counts[:, rows].astype(float)
        every = count.sum(axis=0)
        slope = np.rint((every * chance - count) * FRACTIONS)
        bend = np.rint(every * 2 * chance * (1 - chance) * FRACTIONS)
        # Where a double has room for both sums, they are added up as one number.
        room = 2.0 ** np.ceil(np.log2(bend.sum(axis=1).max() + 2))
        together = np.abs(slope).sum(axis=1).max() * room < 2.0**52
        weights = [slope * room + bend] if together else [slope, bend]
        for total, open_ in zip(sums, tables):
            found = np.empty((len(weights), *total.shape[1:]))
            for c in range(classes):
                node = 0 if open_ is None else leaf_of(open_[c], columns).astype(np.intp) * BINS
                for f, column in enumerate(columns):
                    cell = column + node
                    for part, weight in zip(found, weights):
                        part[c, f] = np.bincount(cell, weight[c], total.shape[3])
            if together:
                slopes = np.floor(found[0] / room)
                total[0] += slopes
                total[1] += found[0] - slopes * room
            else:
                total += found
    # Half the size to send, wherever the sums fit.
    short = all(np.abs(total).max(initial=0) < 2**31 for total in sums)
    return [total.astype("i4" if short else "f8").reshape(2, classes, features, -1, BINS) for total in sums]


def add_trees(trees: Trees, bins: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """New scores, with the trees' values added."""
    scores = scores.copy()
    for begin in range(0, len(bins), SCORED_ROWS):
        trees.add_to(scores[:, begin : begin + SCORED_ROWS], bins[begin : begin + SCORED_ROWS])
    return scores


def boost(
    rows: Rows | SpreadRows, features: int, classes: int, rounds: int, learning_rate: float, depth: int,
) -> tuple[Trees, np.ndarray]:
    """The trees of all rounds and each feature's gain."""
    growing, fitted, gain = [], [], np.zeros(features)
    for step in range(rounds + depth - 1):
        if step < rounds:
            growing.append(Growing.start(classes, depth))
        for tree, sums in zip(growing, rows.sums(growing)):
            gain += tree.split(sums / FRACTIONS)
        if growing[0].level == depth:
            done = growing.pop(0)
            fitted.append(Trees(done.feature[None], done.cut[None], done.value[None] * np.float32(learning_rate)))
            rows.add(fitted[-1])
    return Trees(*(np.concatenate([getattr(t, part) for t in fitted]) for part in ("feature", "cut", "value"))), gain


@dataclass
class Rows:
    """Binned rows of one task, with their scores."""

    bins: np.ndarray
    counts: np.ndarray
    scores: np.ndarray

    def sums(self, growing: list[Growing]) -> list[np.ndarray]:
        return slope_sums(self.bins, self.counts, self.scores, growing)

    def add(self, trees: Trees) -> None:
        self.scores = add_trees(trees, self.bins, self.scores)


class SpreadRows:
    """Binned rows of many tasks.  Every call of ``sums`` is a Spark job, which also stores the latest scores."""

    def __init__(self, state: RDD):
        self.state, self.replaced, self.added = state, [], 0

    def sums(self, growing: list[Growing]) -> list[np.ndarray]:
        found = self.state.map(lambda part: slope_sums(*part, growing)).collect()
        self.release()
        return [np.sum(parts, axis=0, dtype=float) for parts in zip(*found)]

    def add(self, trees: Trees) -> None:
        self.replaced.append(self.state)
        self.state = self.state.map(lambda part: (*part[:2], add_trees(trees, part[0], part[2])))
        self.state.persist(StorageLevel.MEMORY_AND_DISK)
        self.added += 1
        if self.added % CHECKPOINT_EVERY == 0:
            self.state.checkpoint()

    def release(self) -> None:
        """Drop the scores whose successors are stored."""
        while self.replaced:
            self.replaced.pop().unpersist()


def _edges(summaries: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """Bin edges from every part's row count and quantiles (feature by feature)."""
    weights = np.concatenate([np.full(q.shape[1], n / q.shape[1]) for n, q in summaries])
    edges = []
    for values in np.concatenate([q for _, q in summaries], axis=1):
        order = np.argsort(values, kind="stable")
        reached = np.cumsum(weights[order])
        at = np.searchsorted(reached, reached[-1] * np.arange(1, BINS) / BINS)
        edges.append(np.unique(values[order][at]))
    return edges


def _by_part(rows: DataFrame, summary: Callable[[np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Apply ``summary`` to the features and classes of each partition that has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [batch for batch in batches if batch.num_rows]
        if full:
            table = pa.Table.from_batches(full)
            classes = table["class_index"].to_numpy()
            features = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["features"].chunks])
            yield pa.RecordBatch.from_pydict(summary(features.reshape(len(classes), -1), classes))

    return rows.select("features", F.col("class_index").cast("int")).mapInArrow(run, schema)


def _counted_cells(rows: DataFrame, edges: list[np.ndarray], classes: int, tasks: int) -> RDD:
    """Per partition: the distinct rows of bins, their rows of each class, and scores of zero."""

    def cells(features: np.ndarray, labels: np.ndarray) -> dict:
        packed = binned(features, edges).tobytes()
        ends = pa.py_buffer(np.arange(len(labels) + 1, dtype="i4") * len(edges))
        return {"cell": pa.Array.from_buffers(pa.binary(), len(labels), [None, ends, pa.py_buffer(packed)]), "label": labels}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = b"".join(batch["cell"].to_pylist())
                counts = np.stack([batch[f"rows_{c}"].to_numpy() for c in range(classes)]).astype("f4")
                yield pa.RecordBatch.from_pydict({"bins": [bins], "counts": [counts.tobytes()]})

    def joined(blocks: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        blocks = list(blocks)
        if blocks:
            bins = np.frombuffer(b"".join(b["bins"] for b in blocks), "u1").reshape(-1, len(edges))
            counts = np.concatenate([np.frombuffer(b["counts"], "f4").reshape(classes, -1) for b in blocks], axis=1)
            yield bins, counts, np.zeros(counts.shape, "f4")

    counted = _by_part(rows, cells, "cell binary, label int").repartition(tasks, "cell").groupBy("cell").agg(
        *[F.count_if(F.col("label") == c).alias(f"rows_{c}") for c in range(classes)]
    )
    return counted.mapInArrow(gather, "bins binary, counts binary").rdd.mapPartitions(joined)


def fit_boosted_trees(
    dealt: DataFrame, classes: int, rounds: int, learning_rate: float, depth: int,
) -> BoostedTrees:
    """Fit on rows with ``features`` (array of doubles) and ``class_index``.

    Bin edges come from the quantiles of every partition.  The fit itself runs in up
    to a task per core, each holding about 40 bytes for every distinct row of bins.
    """
    spark = dealt.sparkSession
    checkpoint_root(spark)
    dealt = dealt.select("features", "class_index").persist()

    def quantiles(features: np.ndarray, _: np.ndarray) -> dict:
        found = np.quantile(features, np.linspace(0, 1, 8 * BINS), axis=0, method="nearest")
        return {"rows": [len(features)], "packed": [found.T.tobytes()]}

    found = [(r["rows"], np.frombuffer(r["packed"])) for r in _by_part(dealt, quantiles, "rows bigint, packed binary").collect()]
    if not found:
        raise ValueError("no rows to train on")
    edges = _edges([(n, q.reshape(-1, 8 * BINS)) for n, q in found])

    tasks = min(spark.sparkContext.defaultParallelism, -(-sum(n for n, _ in found) // TASK_ROWS))
    state = _counted_cells(dealt, edges, classes, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    state.count()
    dealt.unpersist()
    settings = len(edges), classes, rounds, learning_rate, depth
    if tasks == 1:
        # Too few rows to be worth a job per round.
        trees, gain = state.map(lambda part: boost(Rows(*part), *settings)).first()
        state.unpersist()
    else:
        rows = SpreadRows(state)
        trees, gain = boost(rows, *settings)
        rows.release()
        rows.state.unpersist()
    return BoostedTrees(edges, rounds, trees, gain)
