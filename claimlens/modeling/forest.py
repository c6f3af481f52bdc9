"""Random forest of regression trees, grown from bootstrap totals of the cells of binned features.

Every row is drawn a Poisson number of times for each tree, as often as it
would stand in a bootstrap sample of a large table. One pass over the rows
draws for all trees and adds up rows and labels by cell; a tree is then grown
from its totals alone, so neither time nor memory for the trees depends on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bootstrap_totals(binned: DataFrame, bins: list[str], label: str, shape: list[int], trees: int, seed: int) -> DataFrame:
    """``tree``, ``cell``, and how many drawn ``rows`` with which label ``total`` it holds.

    Draws follow the order of the rows in their partition.
    """
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        rows, totals = np.zeros((2, int(np.prod(shape)), trees))
        for batch in batches:
            if batch.empty:
                continue
            cell = np.ravel_multi_index([batch[c].to_numpy().astype(np.int64) for c in bins], shape)
            drawn = random.poisson(1.0, (len(batch), trees)).astype(np.float64)
            order = np.argsort(cell, kind="stable")
            first = np.flatnonzero(np.diff(cell[order], prepend=-1))
            at, drawn = cell[order][first], drawn[order]
            rows[at] += np.add.reduceat(drawn, first)
            totals[at] += np.add.reduceat(drawn * batch[label].to_numpy(dtype=np.float64)[order, None], first)
        for tree in range(trees):
            at = np.flatnonzero(rows[:, tree])
            yield pd.DataFrame({"tree": tree, "cell": at, "rows": rows[at, tree], "total": totals[at, tree]})

    drawn = binned.select(*bins, label).mapInPandas(draw, "tree int, cell long, rows double, total double")
    return drawn.groupBy("tree", "cell").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def grow(rows: np.ndarray, totals: np.ndarray, max_depth: int) -> list[list[float]]:
    """Leaves of one tree: first and end bin of each feature, then the mean label.

    ``rows`` and ``totals`` have one axis per feature. Each split is the one
    that lowers the squared error most.
    """
    leaves, open_nodes = [], [([(0, n) for n in rows.shape], max_depth)]
    while open_nodes:
        box, depth = open_nodes.pop()
        inside = tuple(slice(*span) for span in box)
        n, total = rows[inside].sum(), totals[inside].sum()
        best, split = 1e-12 * total**2 / n, None
        for axis in range(len(box) if depth else 0):
            others = tuple(k for k in range(len(box)) if k != axis)
            left_n, left = (np.cumsum(x[inside].sum(axis=others))[:-1] for x in (rows, totals))
            valid = (left_n > 0) & (left_n < n)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(valid, left**2 / left_n + (total - left) ** 2 / (n - left_n) - total**2 / n, 0)
            if len(gain) and gain.max() > best:
                best, split = gain.max(), (axis, box[axis][0] + int(gain.argmax()) + 1)
        if split is None:
            leaves.append([float(x) for span in box for x in span] + [float(total / n)])
            continue
        axis, cut = split
        for span in ((cut, box[axis][1]), (box[axis][0], cut)):
            open_nodes.append(([*box[:axis], span, *box[axis + 1 :]], depth - 1))
    return leaves


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Mean of the trees' leaf values for binned features; every tree is kept as its leaves."""

    inputCols = Param(Params._dummy(), "inputCols", "columns with the bin of each feature", TypeConverters.toListString)
    shape = Param(Params._dummy(), "shape", "number of bins of each feature", TypeConverters.toListInt)
    trees = Param(Params._dummy(), "trees", "leaves of each tree: first and end bin of each feature, and the value")

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, shape: list[int] | None = None, trees: list | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def table(self) -> np.ndarray:
        """The forest's prediction for every cell."""
        trees = self.getOrDefault("trees")
        found = np.zeros(self.getOrDefault("shape"))
        for leaves in trees:
            for *box, value in leaves:
                found[tuple(slice(int(a), int(b)) for a, b in zip(box[::2], box[1::2]))] += value
        return found / len(trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table = self.table()

        @F.pandas_udf("double")
        def look_up(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for bins in batches:
                yield pd.Series(table[tuple(b.to_numpy().astype(np.int64) for b in bins)])

        return dataset.withColumn("prediction", look_up(*self.getOrDefault("inputCols")))


def fit_forest(binned: DataFrame, bins: list[str], label: str, shape: list[int], trees: int, max_depth: int, seed: int) -> ForestModel:
    """Grow ``trees`` trees at most ``max_depth`` levels deep; every feature is considered at each split."""
    def grow_tree(group: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, int(np.prod(shape))))
        sums[:, group["cell"]] = group["rows"], group["total"]
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "leaves": [grow(*sums.reshape(2, *shape), max_depth)]})

    totals = bootstrap_totals(binned, bins, label, shape, trees, seed)
    grown = totals.groupBy("tree").applyInPandas(grow_tree, "tree int, leaves array<array<double>>").collect()
    return ForestModel(inputCols=bins, shape=shape, trees=[[list(leaf) for leaf in row.leaves] for row in sorted(grown)])
