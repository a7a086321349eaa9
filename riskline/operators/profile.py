"""Column profiling: missingness, medians, label signal, class balance, feature
statistics and rare-level grouping. Every profile reads its columns in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import config
from riskline.functions.numeric import nan_to_null


def _value(df: DataFrame, c: str) -> Column:
    """The column with NaN read as NULL where the type is floating."""
    dtype = df.schema[c].dataType
    return nan_to_null(F.col(c)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.col(c)


def _inline(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One global aggregate returning an array of per-column structs, as rows."""
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def missingness(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: all rows, rows missing a value (NULL, or NaN in a floating column) and
    their share. Empty text is a value."""
    cols = cols or df.columns
    structs = [F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(_value(df, c).isNull()).alias("n_missing")) for c in cols]
    return _inline(df, structs).withColumn("share", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")))


def numeric_signal(df: DataFrame, cols: list[str], label: str = config.LABEL) -> DataFrame:
    """Pearson correlation of each column with the label over rows where both exist.
    NULL with fewer than two pairs or a constant side."""
    y = F.col(label).cast("double")
    structs = []
    for c in cols:
        x = _value(df, c).cast("double")
        xp, yp = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        structs.append(F.struct(
            F.lit(c).alias("column"), F.count(xp).alias("n_pairs"), F.covar_pop(xp, yp).alias("cov"),
            F.stddev_pop(xp).alias("sx"), F.stddev_pop(yp).alias("sy")))
    out = _inline(df, structs)
    corr = F.when((F.col("n_pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("cov") / (F.col("sx") * F.col("sy")))
    return out.select("column", "n_pairs", corr.alias("correlation"))


def category_signal(df: DataFrame, cols: list[str], label: str = config.LABEL) -> DataFrame:
    """Default rate per level (NULL is a level) of each column, and its gap from the
    overall rate. The overall rate comes from the per-level totals of the same column,
    so the data is read once."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                for c in cols])).alias("p")
    grouped = (df.select(pairs, F.col(label).alias("_y"))
               .groupBy(F.col("p.column").alias("column"), F.col("p.level").alias("level"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_y").cast("long").alias("defaults")))
    # One totals row per column (bounded by the schema), broadcast back onto the levels.
    totals = grouped.groupBy("column").agg(
        (F.sum("defaults").cast("double") / F.sum("n_rows")).alias("_overall"))
    rate = F.col("defaults").cast("double") / F.col("n_rows")
    return (grouped.join(F.broadcast(totals), "column")
            .select("column", "level", "n_rows", "defaults", rate.alias("default_rate"),
                    (rate - F.col("_overall")).alias("gap")))


def class_balance(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Positive rate and negatives / positives (the positive-class weight)."""
    y = F.col(label)
    out = df.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"))
    return out.select(
        "n_rows", "positives", "negatives",
        F.try_divide(F.col("positives").cast("double"), F.col("n_rows")).alias("positive_rate"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("pos_weight"))


def feature_profile(df: DataFrame, cols: list[str], positions: dict[str, int] | None = None) -> DataFrame:
    """Per column: position, present and missing counts, mean, population deviation,
    min and max over present values, in one aggregate."""
    positions = positions or {c: i for i, c in enumerate(df.columns)}
    structs = []
    for c in cols:
        v = _value(df, c).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(positions[c]).cast("int").alias("position"),
            F.count(v).alias("n_present"), F.count_if(v.isNull()).alias("n_missing"),
            F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_dev"), F.min(v).alias("min"), F.max(v).alias("max")))
    return _inline(df, structs)


def kept_levels(df: DataFrame, col: str, min_share: float = config.RARE_SHARE) -> DataFrame:
    """Levels holding at least ``min_share`` of all rows (NULL rows count in the total).
    At most ``1 / min_share`` levels qualify, which bounds this table's size."""
    total = df.count()
    counts = df.groupBy(F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("level").isNotNull() & (F.col("n") / F.lit(max(total, 1)) >= F.lit(min_share)))
            .select("level"))


def group_rare(df: DataFrame, col: str, min_share: float = config.RARE_SHARE, other: str = config.OTHER_LEVEL) -> DataFrame:
    """Replace levels under ``min_share`` of rows by ``other``; NULL stays NULL.

    The kept levels are broadcast: there are at most ``1 / min_share`` of them.
    """
    kept = kept_levels(df, col, min_share).withColumn("_kept", F.lit(True))
    joined = df.join(F.broadcast(kept), df[col] == kept["level"], "left")
    value = F.when(F.col(col).isNull(), F.lit(None).cast("string")).when(F.col("_kept"), F.col(col)).otherwise(F.lit(other))
    return joined.select(*[value.alias(c) if c == col else F.col(c) for c in df.columns])
