"""A Merkle tree over the rows of a dataset: one root, and for every row a proof that it belongs.

The rows of a group form a tree in the order of their ids, and the roots of all groups form one
more. A tree is cut into superblocks of consecutive nodes. The way up reduces each superblock to
its top node, so every pass leaves one node in 4,096. The way down cogroups the nodes of each superblock with what
their top still needs from outside; each task finishes its part of the tree, joins its proofs
with the outer ones and folds them. No task holds more than two superblocks, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from riskline.operators.order import numbered
from riskline.session import checkpointed

RUN = 16  # consecutive nodes that become one
DEPTH = 3  # levels within a superblock
SUPERBLOCK = RUN**DEPTH

_NODE = "tree long, place long, nodes long, digest string"
_OUTER = "tree long, place long, lefts array<string>, rights array<string>, subroot string"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in UTF-8 bytes, a colon and its text; ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(digest: str, lefts: list[str], rights: list[str]) -> str:
    """The root that follows from a node and, level by level, the siblings on its left and right."""
    for left, right in zip(lefts, rights):
        digest = _digest(left + digest + right)
    return digest


def _levels(digests: list[str], nodes: int) -> list[list[str]]:
    """All levels of a superblock, its own nodes first, in a tree that has ``nodes`` on that level."""
    levels = [digests]
    while len(levels) <= DEPTH if nodes > SUPERBLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _sides(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    lefts, rights = [], []
    for level in levels[:-1]:
        first = place - place % RUN
        lefts.append("".join(level[first:place]))
        rights.append("".join(level[place + 1:first + RUN]))
        place //= RUN
    return lefts, rights


def _superblocks(nodes: pd.DataFrame) -> Iterator[tuple[int, int, pd.DataFrame, list[list[str]]]]:
    """Tree, number, nodes in order and levels of each superblock in a task's group."""
    nodes = nodes.sort_values(["tree", "place"])
    for (tree, block), own in nodes.groupby(["tree", nodes.place // SUPERBLOCK]):
        yield tree, block, own, _levels(own.digest.tolist(), own.nodes.iloc[0])


def _group(first: Column) -> Column:
    """Superblocks that begin close together share a group, so that small trees don't each need their own."""
    return F.floor((F.col("tree") + first) / SUPERBLOCK).alias("superblocks")


def _up(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of all superblocks, from the given ones to one root per tree."""
    def tops(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(tree, block, -(-own.nodes.iloc[0] // SUPERBLOCK), levels[-1][0])
                             for tree, block, own, levels in _superblocks(group)], columns=["tree", "place", "nodes", "digest"])

    found = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        block = F.floor(F.col("place") / SUPERBLOCK) * SUPERBLOCK
        found.append(checkpointed(found[-1].groupBy(_group(block)).applyInPandas(tops, _NODE)))
        most = -(-most // SUPERBLOCK)
    return found


def _joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple]:
    """Each node with its siblings from its own level to the root, and its tree's root."""
    above = {(row.tree, row.place): row for row in outer.itertuples()}
    for tree, block, own, levels in _superblocks(nodes):
        top = above[tree, block]
        rest = list(top.lefts), list(top.rights)
        for node in own.itertuples():
            lefts, rights = _sides(levels, node.place % SUPERBLOCK)
            yield node, lefts + rest[0], rights + rest[1], top.subroot


def _cogrouped(nodes: DataFrame, outer: DataFrame) -> PandasCogroupedOps:
    block = F.floor(F.col("place") / SUPERBLOCK) * SUPERBLOCK
    return nodes.groupBy(_group(block)).cogroup(outer.groupBy(_group(F.col("place") * SUPERBLOCK)))


def _down(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """What the nodes on the lowest of ``levels`` need to reach the root; ``outer`` has it for the highest."""
    def needed(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = [(node.tree, node.place, lefts, rights, subroot) for node, lefts, rights, subroot in _joined(nodes, outer)]
        return pd.DataFrame(rows, columns=["tree", "place", "lefts", "rights", "subroot"])

    for nodes in reversed(levels[:-1]):
        outer = _cogrouped(nodes, outer).applyInPandas(needed, _OUTER)
    return outer


def manifest(rows: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source",
             received: dict[str, Column] | None = None, with_proofs: bool = False) -> DataFrame:
    """Each row's place in the tree, and whether the row as received still leads to its root.

    ``columns`` are hashed, in that order. ``received`` gives expressions for those columns whose
    values come from a copy that is to be checked; the others count as unchanged.

    Returns ``id``, ``leaf``, ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (of all
    siblings on the way up, from left to right), ``folded_root`` (from the received values and the
    siblings) and ``verified``; with ``with_proofs`` also ``lefts`` and ``rights``, the siblings
    level by level, as ``fold`` takes them. They make up over a kilobyte a row.

    Null is a group and an id of its own, before all others. Repeated ids are ordered by their
    digest, so equal rows are leaves side by side. No rows give no rows.
    """
    leaf = record_digest(*(F.col(c) for c in columns))
    other = record_digest(*((received or {}).get(c, F.col(c)) for c in columns))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))  # keeps null first
    leaves = checkpointed(rows.select(group.alias("group"), F.col(id_column).alias("id"), leaf.alias("digest"), other.alias("other")))
    leaves = numbered(leaves, "group", "id", "digest")
    trees = leaves.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("nodes"))
    leaves = checkpointed(leaves.join(trees, "group").select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "nodes", "digest", "id", "other"))
    levels = _up(leaves)

    subroots = checkpointed(numbered(levels[-1].select(F.col("tree").alias("group"), "digest"), "group"))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("at").alias("place"),
                           F.lit(subroots.count()).cast("long").alias("nodes"), "digest")
    upper = _up(tops)
    root = (upper[-1].first() or {"digest": None})["digest"]
    nothing = F.array().cast("array<string>")
    outer = _down(upper, upper[-1].select("tree", "place", nothing.alias("lefts"), nothing.alias("rights"), F.lit("").alias("subroot")))
    outer = outer.drop("tree", "subroot").join(subroots.withColumnRenamed("at", "place"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("digest").alias("subroot"))
    outer = checkpointed(_down(levels[1:], outer))

    names = ["id", "leaf", "subroot", "proof_sha256", "folded_root"] + ["lefts", "rights"] * with_proofs
    kind = leaves.schema["id"].dataType.simpleString()

    def folded(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for node, lefts, rights, subroot in _joined(nodes, outer):
            proof = _digest("".join(left + right for left, right in zip(lefts, rights)))
            rows.append((node.id, node.digest, subroot, proof, fold(node.other, lefts, rights), lefts, rights)[:len(names)])
        return pd.DataFrame(rows, columns=names).astype({"id": nodes.id.dtype})

    schema = f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string" + ", lefts array<string>, rights array<string>" * with_proofs
    found = _cogrouped(leaves, outer).applyInPandas(folded, schema)
    return found.select("id", "leaf", "subroot", F.lit(root).alias("root"), *names[3:], (F.col("folded_root") == root).alias("verified"))
