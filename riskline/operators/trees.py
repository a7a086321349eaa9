"""Boosted trees with logistic loss, grown from histograms of binned features.

Features are cut into bins once, and each partition keeps its rows as blocks of bin numbers. A level of a tree
costs one pass: every partition adds up the gradients of its rows by node, feature and bin, and the sums
of all partitions decide the splits. Of two sibling nodes only the lighter one is counted; the other
is what remains of their parent. Gradients are rounded so that their sums are exact, so the same rows give
the same trees however they are partitioned or ordered. Rows that fit in one partition need no exchange of
sums, so one task grows all trees from them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

BINS = 32
CANDIDATE_ROWS = 50_000  # rows, chosen by their hash, whose values decide where the bins end
LEAST_ROWS = 400_000  # up to here one task is faster than several that exchange sums
MOST_ROWS = 2_000_000  # of a partition
BLOCK_ROWS = 1 << 17  # reached by all blocks but the last of a partition
JOINT_BINS = BINS * BINS  # most combinations of bins of the features that are counted together
PIECE = 1 << 15  # rows counted at a time, so that they stay in the processor's cache
PENALTY = 1.0  # added to a node's second derivatives: small leaves stay near zero
LEAST_WEIGHT = 1.0  # the least sum of second derivatives in a leaf
REBASED = 25  # rounds after which blocks are derived from those as many rounds before, to keep their lineage short


class Tree(NamedTuple):
    """A complete binary tree: the children of node i are 2i + 1 and 2i + 2. Rows in the bins ``right`` of
    the node's feature go right; a node without such bins sends all rows left."""
    feature: np.ndarray  # per inner node
    right: np.ndarray  # per inner node and bin
    value: np.ndarray  # per leaf


class Settings(NamedTuple):
    nominal: np.ndarray  # whether a feature's bins are categories
    weight: float  # of rows with label 1
    scale: float  # derivatives are rounded to multiples of one part in this many
    depth: int
    step: float


def binned(values: np.ndarray, ends: list[np.ndarray]) -> np.ndarray:
    """Bin numbers per feature and row of ``values`` (rows by features)."""
    return np.stack([np.searchsorted(end, values[:, i]) for i, end in enumerate(ends)]).astype(np.uint8)


def bin_ends(values: np.ndarray) -> np.ndarray:
    """Ends of the bins of a feature: between all its values if they are few, else so that bins are about equally full."""
    found = np.unique(values)
    if len(found) > BINS:
        found = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        return found[:BINS - 1]
    return found[:-1] + (found[1:] - found[:-1]) / 2


def nodes_of_rows(bins: np.ndarray, feature: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    """Which node of a level each row is in, from 0."""
    flat, right, count = bins.ravel(), right.ravel(), bins.shape[1]
    node, starts, at = np.zeros(count, int), feature * count, np.arange(count)
    for _ in range(levels):
        node = 2 * node + 1 + right.take(node * BINS + flat.take(starts.take(node) + at))
    return node - (2 ** levels - 1)


def add_tree(bins: np.ndarray, margin: np.ndarray, tree: Tree) -> None:
    margin += tree.value.take(nodes_of_rows(bins, tree.feature, tree.right, len(tree.value).bit_length() - 1))


def slopes(label: np.ndarray, margin: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of each row's loss, in units of ``1 / scale``."""
    chance = 1 / (1 + np.exp(-margin))
    weights = np.where(label == 1, settings.weight, 1.0) * settings.scale
    return np.rint((chance - label) * weights), np.rint(chance * (1 - chance) * weights)


def best_splits(sums: np.ndarray, nominal: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Per node the feature to split by and the bins that go right, none if no split is a gain."""
    rank = np.where(nominal[:, None], sums[..., 0] / (sums[..., 1] + PENALTY * scale), np.arange(BINS))
    order = np.argsort(rank, axis=-1, kind="stable")  # categories by their mean, all others by size
    left = np.take_along_axis(sums, order[..., None], axis=2).cumsum(axis=2) / scale
    total = left[:, :, -1:]
    rest = total - left
    gain = sum(part[..., 0] ** 2 / (part[..., 1] + PENALTY) for part in (left, rest)) - total[..., 0] ** 2 / (total[..., 1] + PENALTY)
    gain[(left[..., 1] < LEAST_WEIGHT) | (rest[..., 1] < LEAST_WEIGHT)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    feature, cut = np.divmod(best, BINS)
    right = np.zeros((len(gain), BINS), bool)
    for node in np.flatnonzero(flat[np.arange(len(flat)), best] > 1e-9):
        right[node, order[node, feature[node], cut[node] + 1:]] = True
    return feature, right


def grow(count: Callable[..., np.ndarray], settings: Settings) -> Tree:
    """The next tree; ``count`` gives the ``histograms`` of all rows for its last four arguments."""
    feature, right = np.zeros(0, int), np.zeros((0, BINS), bool)
    counted = np.zeros(1, int)
    for level in range(settings.depth):
        lighter = count(feature, right, level, counted)
        if level:
            parents, sums = sums, np.empty((2 * len(sums), *sums.shape[1:]))
            sums[counted], sums[counted ^ 1] = lighter, parents - lighter
        else:
            sums = lighter
        chosen, to_right = best_splits(sums, settings.nominal, settings.scale)
        feature, right = np.concatenate([feature, chosen]), np.concatenate([right, to_right])
        own = sums[np.arange(len(sums)), chosen]
        below = np.stack([(own * ~to_right[..., None]).sum(axis=1), (own * to_right[..., None]).sum(axis=1)], axis=1)
        counted = 2 * np.arange(len(sums)) + (below[:, 1, 1] < below[:, 0, 1])
    leaves = below.reshape(-1, 2) / settings.scale
    return Tree(feature, right, -settings.step * leaves[:, 0] / (leaves[:, 1] + PENALTY))


def bundles(sizes: list[int]) -> list[list[int]]:
    """Features dealt to groups of at most ``JOINT_BINS`` combinations of bins."""
    found: list[list[int]] = []
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = (group for group in found if math.prod(sizes[i] for i in group) * sizes[feature] <= JOINT_BINS)
        group = next(room, None)
        if group is None:
            found.append([feature])
        else:
            group.append(feature)
    return found


class Block:
    """Some rows while trees grow.

    The bins of a group of features are one number per row, so a row is counted once for all of
    them; sums over the other features of the group give each feature's own.
    """

    def __init__(self, bins: np.ndarray, label: np.ndarray, sizes: list[int]) -> None:
        """``bins`` are numbers per feature and row, ``sizes`` how many bins each feature has."""
        self.sizes, self.groups, self.label = sizes, bundles(sizes), label
        self.joint = [np.ravel_multi_index(tuple(bins[group]), [sizes[i] for i in group]).astype(np.uint16) for group in self.groups]
        self.margin = np.zeros(len(label))  # log-odds so far
        self.members: list[np.ndarray] = []  # rows of each node of the level reached in the tree that grows
        self.slopes: tuple[np.ndarray, ...] = ()

    def _descend(self, feature: np.ndarray, right: np.ndarray, level: int) -> None:
        """Deal the rows to the nodes of ``level``, from the level reached."""
        place = {feature: (at, axis) for at, group in enumerate(self.groups) for axis, feature in enumerate(group)}
        self.members = self.members or [np.arange(len(self.label))]
        while len(self.members) < 2 ** level:
            below = []
            for node, rows in enumerate(self.members, len(self.members) - 1):
                at, axis = place[int(feature[node])]
                shape = [self.sizes[i] for i in self.groups[at]]
                own = right[node, :shape[axis]].reshape([-1 if i == axis else 1 for i in range(len(shape))])
                goes = np.broadcast_to(own, shape).ravel().take(self.joint[at].take(rows))
                below += [rows.compress(~goes), rows.compress(goes)]
            self.members = below

    def histograms(self, settings: Settings, feature: np.ndarray, right: np.ndarray, level: int, counted: np.ndarray) -> np.ndarray:
        """First and second derivatives of the loss, in units of ``1 / scale``, by ``counted`` node of the level, feature and bin."""
        if not self.slopes:
            self.slopes = slopes(self.label, self.margin, settings)
        self._descend(feature, right, level)
        sums = [np.zeros((2, len(counted), math.prod(self.sizes[i] for i in group))) for group in self.groups]
        for at, node in enumerate(counted):
            for start in range(0, len(self.members[node]), PIECE):
                rows = self.members[node][start:start + PIECE]
                weights = [slope.take(rows) for slope in self.slopes]
                for joint, total in zip(self.joint, sums):
                    bins = joint.take(rows).astype(np.intp)
                    for kind in (0, 1):
                        total[kind, at] += np.bincount(bins, weights[kind], total.shape[2])
        found = np.zeros((len(counted), len(self.sizes), BINS, 2))
        for group, total in zip(self.groups, sums):
            total = total.reshape(2, len(counted), *(self.sizes[i] for i in group))
            for axis, i in enumerate(group, 2):
                found[:, i, :self.sizes[i]] = total.sum(axis=tuple(a for a in range(2, total.ndim) if a != axis)).transpose(1, 2, 0)
        return found

    def add(self, tree: Tree) -> None:
        """Add a grown tree to the log-odds; the next one starts at its root."""
        self._descend(tree.feature, tree.right, len(tree.value).bit_length() - 1)
        self.margin = self.margin.copy()
        for rows, value in zip(self.members, tree.value):
            self.margin[rows] += value
        self.members, self.slopes = [], ()


def _grown_in_task(blocks: RDD, settings: Settings, rounds: int) -> list[Tree]:
    def run(found: Iterator[Block]) -> Iterator[Tree]:
        own = list(found)
        for _ in range(rounds):
            tree = grow(lambda *known: sum(block.histograms(settings, *known) for block in own), settings)
            for block in own:
                block.add(tree)
            yield tree

    return blocks.mapPartitions(run).collect()


def _grown_together(blocks: RDD, settings: Settings, rounds: int) -> list[Tree]:
    """Each level of a tree is a job over all blocks; each tree makes new blocks with its margins."""
    def count(*known) -> np.ndarray:
        sums = current.mapPartitions(lambda found: [sum(block.histograms(settings, *known) for block in found)])
        return sums.treeReduce(np.add, 1 if parts <= 64 else 2)

    parts = blocks.getNumPartitions()
    base = current = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    before, grown = [], []
    for done in range(1, rounds + 1):
        grown.append(grow(count, settings))
        for old in before:
            old.unpersist()
        if done % REBASED:
            before = [] if current is base else [current]
            current = _with_trees(current, grown[-1:])
        else:
            before = [base, current]
            base = current = _with_trees(base, grown[-REBASED:])
        current.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    for old in (*before, base, current):
        old.unpersist()
    return grown


def _blocks(rows: DataFrame, ends: list[np.ndarray], parts: int) -> RDD:
    """Blocks of ``rows`` (the label, then the features), dealt evenly to ``parts``."""
    sizes = [len(end) + 1 for end in ends]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            if len(label):
                yield pa.RecordBatch.from_arrays([pa.array([label.astype(np.uint8).tobytes()], pa.binary()),
                                                  pa.array([binned(np.stack(values, axis=1), ends).tobytes()], pa.binary())], ["label", "bins"])

    def joined(found: Iterator) -> Iterator[Block]:
        """Small pieces as a few large blocks; an empty one if there are none."""
        labels, bins = [np.zeros(0, np.uint8)], [np.zeros((len(sizes), 0), np.uint8)]
        for row in found:
            labels.append(np.frombuffer(row.label, np.uint8))
            bins.append(np.frombuffer(row.bins, np.uint8).reshape(len(sizes), -1))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield Block(np.concatenate(bins, axis=1), np.concatenate(labels), sizes)
                labels, bins = labels[:1], bins[:1]
        yield Block(np.concatenate(bins, axis=1), np.concatenate(labels), sizes)

    return rows.mapInArrow(cut, "label binary, bins binary").repartition(parts).rdd.mapPartitions(joined)


def _with_trees(blocks: RDD, trees: list[Tree]) -> RDD:
    def add(block: Block) -> Block:
        for tree in trees:
            block.add(tree)
        return block

    return blocks.map(add)


def fit(rows: DataFrame, label: str, features: list[str], categories: dict[str, int], number: int, weight: float,
        depth: int, step: float, rounds: int, identity: list[str], seed: int) -> BoostedTrees:
    """Boosted trees for the 0/1 ``label`` of ``number`` rows, those with 1 weighted by ``weight``.

    ``categories`` are features whose values are numbers of categories, from 0, with how many there are (``BINS`` at
    most); all others are split by size. Rows are chosen by the hash of the columns ``identity`` and ``seed`` for the ends of bins.
    """
    chosen = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(max(1, number // CANDIDATE_ROWS))) == 0
    known = rows.where(chosen).select(*features).toArrow()
    ends = [np.arange(categories[name] - 1) + 0.5 if name in categories else bin_ends(known[name].to_numpy()) for name in features]
    parts = 1 if number <= LEAST_ROWS else max(rows.sparkSession.sparkContext.defaultParallelism, -(-number // MOST_ROWS))
    scale = 2.0 ** min(30, 51 - math.ceil(math.log2(max(number, 1) * max(weight, 1.0))))
    settings = Settings(np.array([name in categories for name in features]), weight, scale, depth, step)
    blocks = _blocks(rows.select(label, *features), ends, parts)
    trees = (_grown_in_task if parts == 1 else _grown_together)(blocks, settings, rounds)
    return BoostedTrees(inputCols=features, trees=json.dumps({
        "ends": [end.tolist() for end in ends], "feature": [tree.feature.tolist() for tree in trees],
        "right": [np.packbits(tree.right, axis=1).tolist() for tree in trees], "value": [tree.value.tolist() for tree in trees]}))


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, that of label 1, to rows with the columns ``inputCols``."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "ends of the bins and the trees, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, trees: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault("inputCols"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = json.loads(self.getOrDefault("trees"))
        ends = [np.array(end, float) for end in known["ends"]]
        trees = [Tree(np.array(feature), np.unpackbits(np.array(right, np.uint8), axis=1).astype(bool), np.array(value))
                 for feature, right, value in zip(known["feature"], known["right"], known["value"])]

        @F.arrow_udf(DoubleType())
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in batches:
                bins = binned(values.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(ends)), ends)
                margin = np.zeros(bins.shape[1])
                for tree in trees:
                    add_tree(bins, margin, tree)
                yield pa.array(1 / (1 + np.exp(-margin)))

        return dataset.withColumn("probability", probability(F.array(*self.getOrDefault("inputCols"))))
