"""Cleaning: drop, flag, impute and fill applicant columns; filter history rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline import config
from riskline.functions.numeric import nan_to_null


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the listed columns, matching names case-insensitively; absent names are ignored."""
    wanted = {c.lower() for c in cols}
    return df.select(*[c for c in df.columns if c.lower() not in wanted])


def missing_flag(col: str) -> Column:
    """1 where the value is NULL (or NaN), else 0."""
    return nan_to_null(F.col(col)).isNull().cast("int")


def flag_missing(df: DataFrame, cols: list[str], suffix: str = "_missing") -> DataFrame:
    """Append an integer ``<col>_missing`` per column; computed before any fill."""
    return df.withColumns({f"{c}{suffix}": missing_flag(c) for c in cols})


def approx_medians(df: DataFrame, cols: list[str], rel_error: float = config.MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """Approximate median of each column in one aggregate: an observed value within
    ``rel_error`` in rank. One row per column: column, n_values, median (NULL if none)."""
    if not cols:
        raise ValueError("no columns to summarise")
    accuracy = max(1, int(round(1.0 / rel_error)))
    aggs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.struct(F.lit(c).alias("column"), F.count(v).alias("n_values"),
                             F.percentile_approx(v, 0.5, accuracy).alias("median")))
    row = df.agg(F.array(*aggs).alias("s"))
    return row.select(F.inline("s"))


def median_values(df: DataFrame, cols: list[str], rel_error: float = config.MEDIAN_RELATIVE_ERROR) -> dict[str, float | None]:
    """Medians as a small dict (one scalar per column) for use as fill values: the
    sketch within ``rel_error`` in rank, or the exact lower median when ``rel_error`` is 0."""
    table = exact_lower_medians(df, cols) if rel_error == 0 else approx_medians(df, cols, rel_error)
    return {r["column"]: r["median"] for r in table.collect()}


def exact_lower_medians(df: DataFrame, cols: list[str], buckets: int = 1024,
                        final_rows: int = 50_000) -> DataFrame:
    """Exact lower median (value at rank ceil(n/2)) of each column, without sorting a
    whole column in one task.

    Each pass builds an equal-width histogram of every unresolved column over its current
    value range (one distributed aggregate), keeps the bucket that holds the target rank
    and narrows the range to that bucket's observed min and max. When a column's range
    holds at most ``final_rows`` values (or a single value), the rank is read off with a
    window over just those rows. Only per-bucket counts reach the driver.
    """
    spark = df.sparkSession
    values = {c: F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols}

    def long(columns: list[str]) -> DataFrame:
        """One row per value of these columns."""
        found = df.select(F.explode(F.array(*(values[c] for c in columns))).alias("p"))
        return found.select("p.column", "p.value").where(F.col("value").isNotNull())

    stats = {r["column"]: r for r in long(cols).groupBy("column").agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    # Per column: target rank k, values below the range, range [lo, hi], count in range.
    state = {}
    for c in cols:
        r = stats.get(c)
        if r is None:
            continue
        state[c] = {"n": r["n"], "k": math.ceil(r["n"] / 2), "below": 0, "lo": r["lo"], "hi": r["hi"], "count": r["n"]}
    while True:
        open_cols = [c for c, s in state.items() if s["count"] > final_rows and s["lo"] < s["hi"]]
        if not open_cols:
            break
        ranges = spark.createDataFrame([(c, float(state[c]["lo"]), float(state[c]["hi"])) for c in open_cols],
                                       "column string, lo double, hi double")
        in_range = long(open_cols).join(F.broadcast(ranges), "column").where(F.col("value").between(F.col("lo"), F.col("hi")))
        bucket = F.least(F.lit(buckets - 1), F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * buckets))
        hist = (in_range.groupBy("column", bucket.alias("b"))
                .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
                .collect())
        by_col: dict[str, list] = {}
        for r in hist:
            by_col.setdefault(r["column"], []).append(r)
        for c in open_cols:
            s = state[c]
            acc = s["below"]
            for r in sorted(by_col[c], key=lambda r: r["b"]):
                if acc + r["n"] >= s["k"]:
                    s.update(below=acc, lo=r["lo"], hi=r["hi"], count=r["n"])
                    break
                acc += r["n"]
    rows = [(c, s["n"], s["k"], s["below"], float(s["lo"]), float(s["hi"])) for c, s in state.items()]
    ranges = spark.createDataFrame(rows, "column string, n long, k long, below long, lo double, hi double")
    # A range that narrowed to one value is the answer; only the small ranges are ranked.
    single = ranges.where(F.col("lo") == F.col("hi")).select("column", F.col("lo").alias("value"))
    w = Window.partitionBy("column").orderBy("value")
    unranked = [c for c, s in state.items() if s["lo"] < s["hi"]]
    ranked = (long(unranked or cols).join(F.broadcast(ranges.where(F.col("lo") < F.col("hi"))), "column")
              .where(F.col("value").between(F.col("lo"), F.col("hi")))
              .withColumn("rank", F.col("below") + F.row_number().over(w))
              .where(F.col("rank") == F.col("k"))
              .select("column", "value"))
    picked = single.unionByName(ranked)
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, column string")
    counts = ranges.select("column", F.col("n").alias("n_values"))
    return (names.join(counts, "column", "left").join(picked, "column", "left")
            .select("column", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
                    F.col("value").alias("median"), "i")
            .orderBy("i").drop("i"))


def impute_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill NULL and NaN with a per-column value; a None value leaves the column NULL."""
    exprs = {}
    for c, v in values.items():
        base = nan_to_null(F.col(c))
        exprs[c] = base if v is None else F.coalesce(base, F.lit(float(v)))
    return df.withColumns(exprs)


def impute_median(df: DataFrame, cols: list[str], rel_error: float = config.MEDIAN_RELATIVE_ERROR,
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Fill missing numbers with the column's approximate median, fitted on ``fit_on``
    (default: ``df`` itself)."""
    return impute_values(df, median_values(fit_on if fit_on is not None else df, cols, rel_error))


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill NULLs per column with constants; columns absent from the table are skipped."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def active_credits(bureau: DataFrame, status_col: str = "credit_active", status: str = config.ACTIVE_STATUS) -> DataFrame:
    """History rows of currently active credits; the status is compared exactly."""
    return bureau.where(F.col(status_col) == F.lit(status))
