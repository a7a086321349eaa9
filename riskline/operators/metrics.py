"""Scoring decisions and evaluation metrics over scored tables and request logs."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import nan_to_null
from riskline.session import checkpointed


def classify(df: DataFrame, score: str = "probability", threshold: float = config.RISK_THRESHOLD,
             prediction: str = "prediction", risk: str = "risk_level") -> DataFrame:
    """Add a 0/1 prediction (score >= threshold, inclusive) and a low/high risk level."""
    hit = F.col(score) >= F.lit(threshold)
    return df.withColumns({prediction: hit.cast("int"),
                           risk: F.when(hit, F.lit("high")).when(F.col(score).isNotNull(), F.lit("low"))})


def risk_level(score: Column, threshold: float = config.RISK_THRESHOLD) -> Column:
    return F.when(score >= F.lit(threshold), F.lit("high")).when(score.isNotNull(), F.lit("low"))


def _score_buckets(distinct_scores: DataFrame, score: str, buckets: int) -> list[float]:
    """Order-preserving split points with about equal numbers of distinct scores per bucket."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = distinct_scores.approxQuantile(score, probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None})
    return [float("-inf"), *inner, float("inf")]


def _ranked_scores(df: DataFrame, label: str, score: str, by: list[str], rows_per_bucket: int) -> DataFrame:
    """Each distinct score of a group with its positives and negatives (``_pos``, ``_neg``) and the
    numbers of both below it (``_pos_below``, ``_neg_below``).

    These are two-level running totals: totals per score bucket (as many as the scores need)
    give each bucket's offset, and a window inside each bucket adds the rest, so no
    single task sorts a whole group.
    """
    y = F.col(label)
    distinct = (df.where(y.isNotNull() & F.col(score).isNotNull())
                .groupBy(*by, score)
                .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")))
    distinct = checkpointed(distinct)  # read three times
    splits = _score_buckets(distinct, score, -(-distinct.count() // rows_per_bucket))
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_b").transform(distinct) \
        if len(splits) > 2 else distinct.withColumn("_b", F.lit(0.0))
    totals = bucketed.groupBy(*by, "_b").agg(*(F.sum(c).alias(f"{c}_bucket") for c in ("_pos", "_neg")))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", *(F.coalesce(F.sum(f"{c}_bucket").over(before), F.lit(0)).alias(f"{c}_offset") for c in ("_pos", "_neg")))
    within = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(offsets, [*by, "_b"]).select(*by, score, "_pos", "_neg", *(
        (F.col(f"{c}_offset") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below") for c in ("_pos", "_neg")))


def roc_auc(df: DataFrame, label: str = config.LABEL, score: str = "probability", by: tuple[str, ...] = (),
            rows_per_bucket: int = 100_000) -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive, negative) pairs
    in which the positive scores higher, ties counting half. NULL if a class is absent.
    Returns ``*by, n_rows, positives, auc``.
    """
    by = list(by)
    ranked = _ranked_scores(df.withColumn(score, nan_to_null(F.col(score).cast("double"))), label, score, by, rows_per_bucket)
    credit = F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_rows"), F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"), F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0),
                 F.col("_credit") / (F.col("positives").cast("double") * F.col("_negatives")))
    return agg.select(*by, F.col("n_rows").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


NORMAL_95 = 1.96  # standard errors to either side of a 95 % interval


def auc_difference(df: DataFrame, first: str, second: str, label: str = config.LABEL, rows_per_bucket: int = 100_000) -> DataFrame:
    """How much better the score ``first`` ranks the same rows than ``second``, with a 95 % interval.

    The variance follows from how far the two scores place each positive among the negatives, and
    each negative among the positives, differently. One row: ``n_rows``, ``positives``,
    ``first_auc``, ``second_auc``, ``difference``, ``std_error``, ``lower`` and ``upper``; NULL where
    a class is absent or, for the last three, has a single row. Rows without a label or a score don't count.
    """
    y = F.col(label)
    rows = df.select(label, *(nan_to_null(F.col(c).cast("double")).alias(c) for c in (first, second))).dropna()
    totals = rows.agg(F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")).first()
    positives, negatives = totals["p"], totals["n"]
    for name in (first, second):
        ranked = _ranked_scores(rows, label, name, [], rows_per_bucket)
        above = F.try_divide(F.col("_neg_below") + F.col("_neg") / 2, F.lit(float(negatives)))
        below = F.try_divide(F.lit(positives) - F.col("_pos_below") - F.col("_pos") / 2, F.lit(float(positives)))
        rows = rows.join(ranked.select(name, above.alias(f"_{name}_above"), below.alias(f"_{name}_below")), name)

    def placed(name: str) -> Column:
        return F.when(y == 1, F.col(f"_{name}_above")).when(y == 0, F.col(f"_{name}_below"))

    moved = placed(first) - placed(second)
    found = rows.agg(*(F.avg(F.when(y == 1, placed(name))).alias(f"{side}_auc") for side, name in (("first", first), ("second", second))),
                     F.var_samp(F.when(y == 1, moved)).alias("v"), F.var_samp(F.when(y == 0, moved)).alias("w"))
    error = F.sqrt(F.try_divide("v", F.lit(positives)) + F.try_divide("w", F.lit(negatives)))
    error = F.when(F.lit(min(positives, negatives) > 1), error)
    found = found.withColumns({"difference": F.col("first_auc") - F.col("second_auc"), "std_error": error})
    return found.select(F.lit(positives + negatives).cast("long").alias("n_rows"), F.lit(positives).cast("long").alias("positives"),
                        "first_auc", "second_auc", "difference", "std_error", (F.col("difference") - NORMAL_95 * F.col("std_error")).alias("lower"),
                        (F.col("difference") + NORMAL_95 * F.col("std_error")).alias("upper"))


def confusion_counts(df: DataFrame, label: str = config.LABEL, prediction: str = "prediction",
                     by: tuple[str, ...] = ()) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def _ratio_or_zero(num: str, den: Column) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), den), F.lit(0.0))


def precision_recall(df: DataFrame, label: str = config.LABEL, prediction: str = "prediction",
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Positive-class precision and recall from confusion counts; 0 when undefined."""
    counts = confusion_counts(df, label, prediction, by)
    return counts.withColumns({
        "precision": _ratio_or_zero("tp", F.col("tp") + F.col("fp")),
        "recall": _ratio_or_zero("tp", F.col("tp") + F.col("fn")),
    })


def quality_gate(metrics: DataFrame, auc: str = "auc", min_auc: float = config.MIN_AUC) -> DataFrame:
    """Pass where AUC >= min_auc (inclusive; a NULL AUC fails) and name the status."""
    passed = F.coalesce(F.col(auc) >= F.lit(min_auc), F.lit(False))
    return metrics.withColumns({
        "passed": passed,
        "status": F.when(passed, F.lit(config.PASSED_STATUS)).otherwise(F.lit(config.REJECTED_STATUS)),
    })


def evaluation_report(rows: DataFrame, label: str = config.LABEL, score: str = "probability",
                      threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """One-row nested report of AUC, recall and precision for scored, labelled rows."""
    return metric_report_of(summary_metrics(rows, label, score, threshold))


def summary_metrics(rows: DataFrame, label: str = config.LABEL, score: str = "probability",
                    threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """One row: auc, precision and recall of scored, labelled rows. The two one-row
    results are combined by a union and an aggregate, not a join."""
    auc = roc_auc(rows, label, score).select("auc", F.lit(None).cast("double").alias("precision"),
                                             F.lit(None).cast("double").alias("recall"))
    pr = precision_recall(classify(rows, score, threshold), label).select(
        F.lit(None).cast("double").alias("auc"), "precision", "recall")
    return auc.unionByName(pr).agg(F.max("auc").alias("auc"), F.max("precision").alias("precision"),
                                   F.max("recall").alias("recall"))


def metric_report_of(summary: DataFrame) -> DataFrame:
    return summary.select(
        metric_report(F.col("auc"), F.col("recall"), F.col("precision")).alias("binary_classification_metrics"))


def metric_report(auc: Column, recall: Column, precision: Column) -> Column:
    """Nested evaluation record: metric name -> {value, standard_deviation = 'NaN'}."""
    def rec(v: Column) -> Column:
        return F.struct(v.cast("double").alias("value"), F.lit("NaN").alias("standard_deviation"))
    return F.struct(rec(auc).alias("auc"), rec(recall).alias("recall"), rec(precision).alias("precision"))


def prediction_parity(paired: DataFrame, a: str, b: str, tol: float = config.PARITY_TOLERANCE,
                      match: str = "match") -> DataFrame:
    """Mark rows where both scores exist and differ by less than ``tol`` (strict), and
    count them: returns the marked rows and a one-row summary."""
    marked = paired.withColumn(match, F.coalesce(F.abs(F.col(a) - F.col(b)) < F.lit(tol), F.lit(False)))
    summary = marked.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(match)).alias("n_match"))
    return marked, summary.withColumn("match_rate", F.try_divide(F.col("n_match").cast("double"), F.col("n_rows")))


def latency_summary(log: DataFrame, path_col: str = "scorer", ms_col: str = "latency_ms") -> DataFrame:
    """Requests and mean latency per scoring path of a request log."""
    return log.groupBy(path_col).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(ms_col).alias("mean_latency_ms"))
