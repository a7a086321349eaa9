"""Approximate nearest neighbours by cosine, from balanced posting lists.

A bounded sample gives the lists' centroids. A vector is filed under its nearest centroid and,
near a boundary, under up to three more. Centroids are found through an in-memory graph, and a
query reads just the lists whose centroid is at most a fixed ratio farther than the nearest; if
they hold few vectors, it reads the next ones too.
Equal vectors are one entry with its smallest ids, and large lists are cut into shards, so no
task grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.shared import read, sample_about
from riskline.session import checkpointed

SAMPLE_ROWS = 20_000  # vectors to place the centroids by, about
LIST_ROWS = 1_000  # vectors to a list, about, while there are fewer than MOST_LISTS
MOST_LISTS = 2_048
FILED_RATIO, MOST_FILED = 1.1, 4  # a vector's further lists: how much farther, and how many in all
SEARCH_RATIO = 1.3  # how much farther than the nearest centroid a list may be that a query reads
LEAST_READ = 1_000  # entries of the lists that a query reads, if there are as many
SHARD_ROWS, QUERY_ROWS = 20_000, 50_000  # most entries and queries that meet in a task, about
GRAPH_LINKS = 12


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = len(column)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.empty((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Centroids:
    """Unit centroids with a graph that links each to its nearest ones."""

    def __init__(self, sample: np.ndarray, number: int, rounds: int = 8):
        sample = _unit(sample)
        order = np.random.default_rng(0).permutation(len(sample))
        self.points = sample[order[:number]].copy()
        for _ in range(rounds):
            nearest = np.concatenate([(part @ self.points.T).argmax(1) for part in np.array_split(sample, len(sample) // 2000 + 1)])
            sums = np.zeros_like(self.points)
            np.add.at(sums, nearest, sample)
            filled = np.linalg.norm(sums, axis=1) > 1e-9
            self.points[filled] = _unit(sums[filled])
        closeness = self.points @ self.points.T
        np.fill_diagonal(closeness, -2)
        self.links = np.argsort(-closeness, axis=1)[:, :GRAPH_LINKS]
        # A ring through all of them keeps the graph connected.
        self.links = np.column_stack([self.links, np.roll(np.arange(len(self.points)), 1)])
        self.entries = np.arange(0, len(self.points), max(1, math.isqrt(len(self.points))))

    def near(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids within ``ratio`` of the nearest; infinite for the others.

        Best-first search, all vectors at once: follow the links of the nearest centroid not
        yet followed, until that is too far.
        """
        distances = np.full((len(vectors), len(self.points)), np.inf)
        distances[:, self.entries] = self._distance(vectors, np.tile(self.entries, (len(vectors), 1)))
        todo = distances.copy()
        while True:
            node, limit = todo.argmin(axis=1), ratio * distances.min(axis=1)
            rows = np.flatnonzero(todo[np.arange(len(todo)), node] <= limit)
            if not len(rows):
                return np.where(distances <= limit[:, None], distances, np.inf)
            linked = self.links[node[rows]]
            todo[rows, node[rows]] = np.inf
            fresh = np.isinf(distances[rows[:, None], linked])
            row, column = np.nonzero(fresh)
            found = self._distance(vectors[rows[row]], linked[row, column][:, None])[:, 0]
            distances[rows[row], linked[row, column]] = todo[rows[row], linked[row, column]] = found

    def enough(self, vectors: np.ndarray, distances: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """``distances`` as ``near`` gives them, with as many further centroids as it takes for lists
        of the given ``sizes`` to hold ``least`` entries."""
        short = np.flatnonzero(np.isfinite(distances) @ sizes < least)
        every = np.sqrt(np.maximum(1e-12, 2 - 2 * vectors[short] @ self.points.T))
        order = np.argsort(every, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        rows, places = np.nonzero(before < least)
        distances[short[rows], order[rows, places]] = every[rows, order[rows, places]]
        return distances

    def _distance(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(1e-12, 2 - 2 * np.einsum("nd,nmd->nm", vectors, self.points[nodes])))


def _filed(rows: DataFrame, centroids: Centroids, ratio: float, most: int | None = None, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Each row of ``node`` and ``vector`` once for every list it belongs to: at most ``most``, and
    if ``sizes`` of the lists are given, enough for ``least`` entries."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)  # at most MOST_LISTS points

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = _unit(_matrix(part.column(1)))
                distances = shared.value.near(vectors, ratio)
                if sizes is not None:
                    distances = shared.value.enough(vectors, distances, sizes, least)
                if most and distances.shape[1] > most:
                    distances[distances > np.partition(distances, most - 1, axis=1)[:, most - 1:most]] = np.inf
                row, number = np.nonzero(np.isfinite(distances))
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(number.astype(np.int32))],
                                                 ["node", "vector", "list"])

    return rows.select("node", "vector").mapInArrow(run, "node long, vector array<double>, list int")


def _nearest_in_list(count: int):
    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(entries):
            wanted, vectors = _matrix(queries["vector"]), _matrix(entries["vector"])
            units, nodes, asking = _unit(vectors), entries["node"].to_numpy(), queries["node"].to_numpy()
            for start in range(0, len(wanted), 512):
                part = wanted[start:start + 512]
                closeness = _unit(part) @ units.T
                best = np.argpartition(-closeness, min(count, len(units)) - 1, axis=1)[:, :count]
                row, column = np.repeat(np.arange(len(part)), best.shape[1]), best.ravel()
                a, b = part[row], vectors[column]
                exact = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
                found.append((asking[start + row], nodes[column], exact))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query", "node", "score"])

    return run


def nearest(vectors: DataFrame, wanted: DataFrame, count: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` rows of ``vectors`` nearest
    to each row of ``wanted``, itself left out; ties go to the smaller id.

    Vectors that are null, zero or hold a null or non-finite component take no part, neither do
    those of another length than most have. Rows that repeat an id and its vector count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where("id is not null and exists(vector, x -> x != 0) and forall(vector, x -> abs(x) < double('inf'))")

    entries = usable(vectors)
    length = entries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    entries = entries.where(F.size("vector") == (length.n if length else 0))
    # Equal vectors: the smallest ids are all that can be among the nearest.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    groups = checkpointed(entries.distinct().withColumn("place", smallest).where(F.col("place") <= count + 1).groupBy("vector").agg(
        F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")))
    asked = checkpointed(usable(wanted).distinct().join(groups.select("vector", "node"), "vector").select("id", "node"))
    number = groups.count()
    if not number:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r.vector for r in sample_about(groups, "node", SAMPLE_ROWS).select("vector").collect()])
    centroids = Centroids(sample, min(MOST_LISTS, len(sample), -(-number // LIST_ROWS)))

    filed = checkpointed(_filed(groups, centroids, FILED_RATIO, MOST_FILED))
    sizes = {r.list: r["count"] for r in filed.groupBy("list").count().collect()}
    queries = groups.join(asked.select("node").distinct(), "node", "left_semi")
    # Entries lie in several lists, so this many hold enough different ones.
    least = max(LEAST_READ, MOST_FILED * (count + 1))
    sought = checkpointed(_filed(queries, centroids, SEARCH_RATIO, sizes=np.array([sizes.get(i, 0) for i in range(len(centroids.points))]), least=least))
    readers = {r.list: r["count"] for r in sought.groupBy("list").count().collect()}

    def parts(rows: dict[int, int], most: int) -> Column:
        """Into how many parts a list is cut, so that none has many more than ``most`` of its ``rows``."""
        return F.element_at(F.array(*(F.lit(-(-rows.get(i, 1) // most)).cast("long") for i in range(len(centroids.points)))), F.col("list") + 1)

    def every(number: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), number - 1))

    shards, blocks = parts(sizes, SHARD_ROWS), parts(readers, QUERY_ROWS)
    entries = filed.withColumn("shard", F.pmod(F.xxhash64("node"), shards)).withColumn("block", every(blocks))
    sought = sought.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("shard", every(shards))
    keys = ["list", "shard", "block"]
    found = sought.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInArrow(
        lambda key, left, right: _nearest_in_list(count + 1)(left, right), "query long, node long, score double")

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    found = found.groupBy("query", "node").agg(F.max("score").alias("score")).withColumn("place", best).where(F.col("place") <= count + 1)
    hits = found.join(groups.select("node", "ids"), "node").select("query", F.explode("ids").alias("vec_id"), "score").withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= count + 1)
    lists = hits.groupBy(F.col("query").alias("node")).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("id")), 1, count)
    return asked.join(lists, "node").select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
