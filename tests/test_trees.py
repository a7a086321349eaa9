import numpy as np
from pyspark.sql import functions as F

from riskline.operators import trees

FEATURES = ["wide", "coarse", "flag", "kind"]


def _rows(spark, number, parts):
    draw = lambda i, n: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(n)).cast("double")
    rows = spark.range(0, number, 1, parts).select("id", draw(1, 1000).alias("wide"), draw(2, 9).alias("coarse"), draw(3, 2).alias("flag"), draw(4, 5).alias("kind"))
    return rows.withColumn("label", ((F.col("wide") > 600) & (F.col("kind") != 2) | (draw(5, 10) == 0)).cast("double"))


def _ends(rows):
    known = rows.toPandas()
    return [trees.bin_ends(known[name].to_numpy()) for name in FEATURES]


def test_small_pieces_of_a_table_are_counted_as_one_block(spark):
    rows = _rows(spark, 600, 30)
    ends = _ends(rows)
    blocks = trees._blocks(rows.select("label", *FEATURES), ends, 1)
    assert blocks.map(lambda block: len(block.label)).collect() == [600]


def test_sums_by_node_feature_and_bin():
    draw = np.random.default_rng(1)
    sizes = [32, 32, 7, 2, 2]
    bins = np.stack([draw.integers(0, size, 5000) for size in sizes]).astype(np.uint8)
    label = draw.integers(0, 2, 5000).astype(np.uint8)
    settings = trees.Settings(np.zeros(5, bool), 3.0, 2.0**20, 2, 0.1)
    right = np.zeros((1, trees.BINS), bool)
    right[0, [1, 4]] = True
    found = trees.Block(bins, label, sizes).histograms(settings, np.array([2]), right, 1, np.array([1]))
    rows = np.isin(bins[2], [1, 4])
    slopes = trees.slopes(label[rows], np.zeros(rows.sum()), settings)
    for i in range(5):
        for kind in (0, 1):
            assert np.array_equal(found[0, i, :, kind], np.bincount(bins[i][rows], slopes[kind], trees.BINS))


def test_one_task_and_several_grow_the_same_trees(spark):
    rows = _rows(spark, 4000, 6)
    ends = _ends(rows)
    settings = trees.Settings(np.array([False, False, False, True]), 2.0, 2.0**30, 3, 0.3)
    alone = trees._grown_in_task(trees._blocks(rows.select("label", *FEATURES), ends, 1), settings, 3)
    together = trees._grown_together(trees._blocks(rows.select("label", *FEATURES), ends, 3), settings, 3)
    assert len(alone) == len(together) == 3 and alone[0].right.any()
    assert all(np.array_equal(a, b) for one, other in zip(alone, together) for a, b in zip(one, other))
