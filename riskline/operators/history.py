"""Credit-history roll-ups and their attachment to applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import config

_AGG = {"count": F.count, "max": F.max, "avg": F.avg, "sum": F.sum}


def rollup_history(history: DataFrame, key: str = config.KEY, aggs=config.HISTORY_AGGREGATES,
                   active_name: str = config.ACTIVE_COUNT, id_col: str = "sk_id_bureau",
                   status_col: str = "credit_active", status: str = config.ACTIVE_STATUS) -> DataFrame:
    """One row per key: the listed aggregates plus the count of active credits with a
    known id, all in a single aggregate (one scan, one shuffle).

    The group-by combines map-side first, so a key holding a large share of the rows
    costs one partial row per input partition before the shuffle.
    """
    exprs = [_AGG[fn](F.col(col)).alias(name) for name, fn, col in aggs]
    if active_name:
        exprs.append(count_where(F.col(status_col) == F.lit(status), id_col).alias(active_name))
    return history.groupBy(key).agg(*exprs)


def partial_rollup(history: DataFrame, key: str = config.KEY, aggs=config.HISTORY_AGGREGATES, active_name: str = config.ACTIVE_COUNT) -> DataFrame:
    """The roll-up of some history in a form that can be added to that of more: a mean is kept as
    its sum and count (``<name>_sum``, ``<name>_count``)."""
    parts = [(f"{name}_{fn}", fn, col) for name, mean, col in aggs if mean == "avg" for fn in ("sum", "count")]
    return rollup_history(history, key, [a for a in aggs if a[1] != "avg"] + parts, active_name)


def merge_partial_rollups(parts: DataFrame, key: str = config.KEY, aggs=config.HISTORY_AGGREGATES) -> DataFrame:
    """Partial roll-ups with several rows per key as one row per key."""
    largest = {name for name, fn, _ in aggs if fn == "max"}
    return parts.groupBy(key).agg(*((F.max if c in largest else F.sum)(c).alias(c) for c in parts.columns if c != key))


def finish_rollup(partial: DataFrame, key: str = config.KEY, aggs=config.HISTORY_AGGREGATES, active_name: str = config.ACTIVE_COUNT) -> DataFrame:
    """A partial roll-up with one row per key in the form that ``rollup_history`` gives."""
    return partial.select(key, *(F.try_divide(f"{name}_sum", f"{name}_count").alias(name) if fn == "avg" else F.col(name) for name, fn, _ in aggs), active_name)


def count_where(predicate, col: str):
    """Count of non-NULL ``col`` among rows where the predicate holds (0 if none)."""
    return F.count(F.when(predicate, F.col(col)))


def active_credit_count(history: DataFrame, key: str = config.KEY, id_col: str = "sk_id_bureau",
                        status_col: str = "credit_active", status: str = config.ACTIVE_STATUS) -> DataFrame:
    """Per key in the history: active credits with a known id (0 if none)."""
    return history.groupBy(key).agg(
        count_where(F.col(status_col) == F.lit(status), id_col).alias("active_count"))


def merge_rollups(all_rows: DataFrame, subset: DataFrame, key: str = config.KEY, fill: dict | None = None) -> DataFrame:
    """Left-join a roll-up of a subset of rows onto the full roll-up; a key missing from
    the subset gets the fill values (a count of 0)."""
    joined = all_rows.join(subset, key, "left")
    return joined.fillna(fill) if fill else joined


def attach_history(entity: DataFrame, rollup: DataFrame, key: str = config.KEY,
                   flag: str = config.HISTORY_MISSING, marker: str = "bureau_credit_count",
                   fill_cols: list[str] | None = None) -> DataFrame:
    """Left-join the roll-up onto each entity row, flag entities without a roll-up row
    (tested on the joined marker being NULL, so a count of 0 is not 'missing'), then
    zero-fill the roll-up columns.

    The roll-up has one row per key, so the join cannot multiply rows; a hot key on the
    entity side is split by adaptive skew-join handling.
    """
    fill_cols = fill_cols if fill_cols is not None else [c for c in rollup.columns if c != key]
    joined = entity.join(rollup, key, "left").withColumn(flag, F.col(marker).isNull().cast("int"))
    out = joined.fillna(0, subset=fill_cols)
    return out.select(*entity.columns, *fill_cols, flag)
