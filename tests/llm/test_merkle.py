import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskline.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(digests):
    """Root and each leaf's siblings, by the definition."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for own in run:
                for i in members[own]:
                    proofs[i] += [digests[j] for j in run if j != own]
        members = [[i for own in run for i in members[own]] for run in runs]
        digests = [digest(*(digests[j] for j in run)) for run in runs]
    return digests[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: plain_tree([leaf(r) for r in own]) for g, own in groups.items()}
    root, upper = plain_tree([t[0] for t in trees.values()])
    return root, [(r[0], leaf(r), trees[g][0], digest(*proof, *above)) for (g, own), above in zip(groups.items(), upper)
                  for r, proof in zip(own, trees[g][1])]


@pytest.mark.parametrize("sizes", [[1, 2, 16, 17, 40, 300], [1, 16, 4095, 4096, 4097, 8200] + [1] * 4200])
def test_equals_the_definition(spark, sizes):
    names = [None, "", "é", "Z", "a", "a b", "ab", "=x", *(f"s{i}" for i in range(5000))]
    rows = [(i * 3 + len(names[g] or ""), names[g], f"Text {i} É" if i % 7 else None) for g, size in enumerate(sizes) for i in range(size)]
    rows += [rows[-1], rows[-1], (None, "a", "x")]  # repeated rows and a null id
    random.Random(1).shuffle(rows)
    root, expected = plain_manifest(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("own")).repartition(5)
    found = merkle.manifest(docs, COLUMNS, received={"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))},
                            with_proofs=True).collect()
    assert sorted((repr(r.id), *r[1:3], r.proof_sha256) for r in found) == sorted((repr(i), *rest) for i, *rest in expected)
    changed = {leaf(r) for r in rows if r[0] is not None and r[0] % 5 == 0 and r[2]}
    for row in found:
        assert row.root == root == merkle.fold(row.leaf, row.lefts, row.rights)
        assert row.verified == (row.folded_root == root) == (row.leaf not in changed)


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    assert merkle.manifest(docs.limit(0), COLUMNS).count() == 0
    row = merkle.manifest(docs, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, None, "x"))
    assert row.proof_sha256 == digest("") and row.verified
