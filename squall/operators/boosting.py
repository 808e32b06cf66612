"""Gradient-boosted regression trees for tables of any length, from histograms of binned values.

Rows stay where they are: for each level of a tree, every task adds up how many of its rows fall
into each bin, and by how much the trees so far miss their labels. Only these sums are gathered.
A row has one category, however many there are, so a pass costs the same for ten categories as
for a thousand.
"""

from __future__ import annotations

import gc
import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.workspace import hadoop_path, workspace_root

#: Rows binned and counted at once.
BLOCK_ROWS = 1 << 17
#: Rows that a task goes through in each pass, at most.
TASK_ROWS = 4_000_000
#: Rows from which the cut points between bins are taken; a shorter table is read whole.
CUT_ROWS = 100_000
#: Smaller gains, as a share of what both sides explain, are rounding errors.
LEAST_GAIN = 1e-14

#: Bins of two columns at a time, the first in the lower bits; category codes, 0 for none; what is
#: left of the labels to explain.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Tree:
    """Nodes in lists; a node's right child follows its left one, and a leaf is its own child.

    Rows go right if their bin of ``column`` is above ``cut`` or, where ``column`` is -1, if their
    category is ``code``. ``levels`` names the nodes that split, from the root down.
    """

    column: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    code: list[int] = field(default_factory=list)
    child: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    count: list[float] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    levels: list[list[int]] = field(default_factory=list)

    def add(self, count: float, total: float) -> int:
        """A new leaf over ``count`` rows whose labels sum to ``total``."""
        self.column.append(-1)
        self.cut.append(-1)
        self.code.append(-1)
        self.child.append(len(self.child))
        self.gain.append(-1.0)
        self.count.append(float(count))
        self.value.append(float(total / count))
        return len(self.child) - 1

    def places(self, pairs: np.ndarray, codes: np.ndarray, bits: int) -> np.ndarray:
        """The leaf of each row."""
        kind = np.min_scalar_type(len(self.child))
        child = np.array(self.child, kind)
        at = np.zeros(len(codes), kind)
        for level in self.levels:
            right = np.zeros(len(codes), bool)
            for node in level:
                column, cut = self.column[node], self.cut[node]
                if column < 0:
                    goes = codes == self.code[node]
                elif column % 2:
                    goes = pairs[column // 2] >= (cut + 1) << bits
                else:
                    goes = pairs[column // 2] & (1 << bits) - 1 > cut
                right |= goes & (at == node)
            at = child[at] + right
        return at


def cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """At most ``max_bins - 1`` thresholds that split ``values`` into bins of like size."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < max_bins:
        return middles
    stride = target = counts.sum() / max_bins
    cuts = []
    reached = np.cumsum(counts)
    for i, middle in enumerate(middles):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


def _blocks(table: DataFrame, cuts: list[np.ndarray], categories: Sequence[str], bits: int) -> RDD:
    """``table`` (numeric columns, category, label) as binned blocks."""
    known = pa.array(sorted(categories), pa.string())
    kind = np.min_scalar_type(len(known))

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        *numbers, names, label = pa.Table.from_batches(batches).combine_chunks().columns
        rest = label.to_numpy()
        if np.isnan(rest).any():
            raise ValueError("a training row has no label")
        pairs = np.zeros((-(-len(cuts) // 2), len(rest)), np.uint16)
        for i, (cut, values) in enumerate(zip(cuts, numbers)):
            pairs[i // 2] |= np.searchsorted(cut, values.to_numpy()).astype(np.uint16) << i % 2 * bits
        codes = (pc.fill_null(pc.index_in(names, value_set=known), -1).to_numpy() + 1).astype(kind)
        return pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (pairs, codes, rest)], ["pairs", "codes", "rest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) >= BLOCK_ROWS):
                yield block(held)
                held = []

    def arrays(row) -> Block:
        return (
            np.frombuffer(row.pairs, np.uint16).reshape(-(-len(cuts) // 2), -1),
            np.frombuffer(row.codes, kind),
            np.frombuffer(row.rest, np.float64),
        )

    return table.mapInArrow(run, "pairs binary, codes binary, rest binary").rdd.map(arrays)


def _keep_imports() -> None:
    """Leaves what this process has imported out of later garbage collections.

    A Python worker collects garbage after every task, and training runs thousands of short ones.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _sums(state: RDD, tree: Tree, nodes: list[int], bits: int, n_columns: int, n_codes: int) -> np.ndarray:
    """How many rows of each of ``nodes`` fall into every bin and category, and what their labels sum to.

    Two columns are counted at once, by the pair of their bins, and told apart at the end.
    """
    n, width = len(nodes), 1 << bits

    def run(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        _keep_imports()
        slots = np.full(len(tree.child), -1)
        slots[nodes] = np.arange(n)
        tables = [np.zeros((2, n * width * width)) for _ in range(0, n_columns, 2)]
        named = np.zeros((2, n * (n_codes + 1)))
        empty = True
        for pairs, codes, rest in blocks:
            empty = False
            slot = slots[tree.places(pairs, codes, bits)]
            rows = np.flatnonzero(slot >= 0) if tree.levels else slice(None)
            slot, rest = slot[rows], rest[rows]
            start = slot * (width * width)
            for values, first, table in [*((p, start, t) for p, t in zip(pairs, tables)), (codes, slot * (n_codes + 1), named)]:
                at = first + values[rows]
                table[0] += np.bincount(at, minlength=table.shape[1])
                table[1] += np.bincount(at, rest, table.shape[1])
        if not empty:
            square = [t.reshape(2, n, width, width) for t in tables]
            columns = [t.sum(axis) for t in square for axis in (2, 3)][:n_columns]
            yield np.concatenate([*columns, named.reshape(2, n, -1)], axis=2)

    found = state.mapPartitions(run).collect()
    if not found:
        raise ValueError("no rows to train on")
    return sum(found)


def _best_split(sums: np.ndarray, width: int, n_columns: int) -> tuple[float, int, np.ndarray]:
    """The largest drop in squared error, the place of its split, and count and sum of the right side."""
    bins = sums[:, : n_columns * width].reshape(2, n_columns, width)
    whole = bins[:, 0].sum(1)
    above = whole[:, None, None] - bins.cumsum(2)[:, :, :-1]
    right = np.concatenate([above.reshape(2, -1), sums[:, n_columns * width + 1 :]], axis=1)
    left = whole[:, None] - right
    allowed = (left[0] > 0) & (right[0] > 0)
    explained = (left[1] ** 2 / np.maximum(left[0], 1)) + (right[1] ** 2 / np.maximum(right[0], 1))
    gain = np.where(allowed, explained - whole[1] ** 2 / whole[0], 0.0)
    best = int(gain.argmax())
    return (float(gain[best]) if gain[best] > LEAST_GAIN * explained[best] else 0.0), best, right[:, best]


def _grow(state: RDD, depth: int, bits: int, n_columns: int, n_codes: int) -> Tree:
    """One tree. Of two children only the smaller is counted; the other is what remains of their parent."""
    tree, width = Tree(), 1 << bits
    tree.add(1, 0)
    # Nodes to count, each with its sibling and their parent's sums.
    pairs: list[tuple[int, int | None, np.ndarray | None]] = [(0, None, None)]
    for _ in range(depth):
        counted = _sums(state, tree, [small for small, _, _ in pairs], bits, n_columns, n_codes)
        level = []
        for i, (small, large, parent) in enumerate(pairs):
            level.append((small, counted[:, i]))
            if large is not None:
                level.append((large, parent - counted[:, i]))
        if not tree.levels:
            count, total = counted[:, 0, :width].sum(1)
            tree.count[0], tree.value[0] = float(count), float(total / count)
        pairs, split = [], []
        for node, sums in level:
            gain, at, right = _best_split(sums, width, n_columns)
            if gain <= 0:
                continue
            if at < n_columns * (width - 1):
                tree.column[node], tree.cut[node] = divmod(at, width - 1)
            else:
                tree.code[node] = at - n_columns * (width - 1) + 1
            count = tree.count[node]
            tree.gain[node] = gain / count
            low = tree.child[node] = tree.add(count - right[0], tree.value[node] * count - right[1])
            high = tree.add(*right)
            pairs.append((high, low, sums) if 2 * right[0] < count else (low, high, sums))
            split.append(node)
        if not split:
            break
        tree.levels.append(split)
    return tree


def _explained(tree: Tree, bits: int, step: float | None) -> Callable[[Block], Block]:
    """What the next tree is to predict: twice what the trees so far miss. The first one (no ``step``) counts in full."""
    values = np.array(tree.value)

    def run(block: Block) -> Block:
        pairs, codes, rest = block
        found = values[tree.places(pairs, codes, bits)]
        return pairs, codes, 2 * (rest - found) if step is None else rest - 2 * step * found

    return run


def _as_spark_model(
    spark: SparkSession, gbt: GBTRegressor, trees: list[Tree], cuts: list[np.ndarray], n_codes: int
) -> GBTRegressionModel:
    """The trees as Spark's own model, which saves, loads and predicts like any other.

    A model of one leaf gives the form, the trees replace its nodes.
    """
    folder = f"{workspace_root(spark)}/squall/trees/{uuid.uuid4().hex}"
    zeros = Vectors.sparse(len(cuts) + n_codes, [], [])
    one = spark.createDataFrame([(zeros, 0.0)], [gbt.getFeaturesCol(), gbt.getLabelCol()])
    gbt.copy({gbt.maxIter: 1}).fit(one).save(f"{folder}/form")

    about = json.loads(spark.read.text(f"{folder}/form/metadata").first()[0])
    about["numTrees"] = about["paramMap"]["maxIter"] = len(trees)
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/model/metadata")
    form = spark.read.parquet(f"{folder}/form/treesMetadata")
    text = form.first()[1]
    weights = [(i, text, gbt.getStepSize() if i else 1.0) for i in range(len(trees))]
    spark.createDataFrame(weights, form.schema).write.parquet(f"{folder}/model/treesMetadata")

    def node(tree: Tree, i: int) -> tuple:
        # Squares are never summed, so the impurity of a node is unknown; its gain is not.
        known = (i, tree.value[i], math.nan, [tree.count[i], tree.value[i] * tree.count[i], math.nan], int(tree.count[i]), tree.gain[i])
        if tree.child[i] == i:
            return *known, -1, -1, (-1, [], -1)
        column = tree.column[i]
        split = (column, [float(cuts[column][tree.cut[i]])], -1) if column >= 0 else (len(cuts) + tree.code[i] - 1, [0.5], -1)
        return *known, tree.child[i], tree.child[i] + 1, split

    nodes = [(t, node(tree, i)) for t, tree in enumerate(trees) for i in range(len(tree.child))]
    spark.createDataFrame(nodes, spark.read.parquet(f"{folder}/form/data").schema).write.parquet(f"{folder}/model/data")
    return GBTRegressionModel.load(f"{folder}/model")


def _drop_checkpoint(spark: SparkSession, saved: str | None) -> None:
    if saved:
        path, files = hadoop_path(spark, saved)
        files.delete(path, True)


def fit(
    gbt: GBTRegressor,
    rows: DataFrame,
    columns: Sequence[str],
    category: str | None = None,
    categories: Sequence[str] = (),
) -> GBTRegressionModel:
    """The model that ``gbt`` describes (squared error, all rows and features for every tree).

    Its features are the numeric ``columns``, then an indicator for each of the sorted
    ``categories`` of ``category``. ``rows`` are read once, binned and kept; only what is left of
    their labels changes from tree to tree. It is checkpointed as often as ``gbt`` says.
    """
    spark, bits = rows.sparkSession, (gbt.getMaxBins() - 1).bit_length()
    name = F.col(category).cast("string") if category else F.lit(None).cast("string")
    numbers = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
    table = rows.select(*numbers, name.alias("category"), F.col(gbt.getLabelCol()).cast("double").alias("label"))
    n = table.count()
    share = CUT_ROWS / max(n, 1)
    some = table.select(*(f"c{i}" for i in range(len(columns))))
    some = (some.sample(share, gbt.getSeed()) if share < 1 else some).toArrow()
    cuts = [cut_points(c.to_numpy(), gbt.getMaxBins()) for c in some.columns]

    shape = (gbt.getMaxDepth(), bits, len(columns), len(categories))
    # Every pass waits for its last task, so all cores get as many rows.
    cores = spark.sparkContext.defaultParallelism
    dealt = table.repartition(cores * -(-max(n, 1) // (cores * TASK_ROWS)))
    state = _blocks(dealt, cuts, categories, bits).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees, saved = [_grow(state, *shape)], None
    every = gbt.getCheckpointInterval() if spark.sparkContext.getCheckpointDir() else -1
    while len(trees) < gbt.getMaxIter():
        before, state = state, state.map(_explained(trees[-1], bits, None if len(trees) == 1 else gbt.getStepSize()))
        state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        due = every > 0 and len(trees) % every == 0
        if due:
            state.checkpoint()
        trees.append(_grow(state, *shape))
        before.unpersist()
        if due:
            _drop_checkpoint(spark, saved)
            saved = state.getCheckpointFile()
    state.unpersist()
    _drop_checkpoint(spark, saved)
    return _as_spark_model(spark, gbt, trees, cuts, len(categories))
