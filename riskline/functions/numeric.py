"""Numeric and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so a NaN is counted, flagged and filled like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def normalize_nan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all floating) columns, in one projection."""
    targets = set(cols if cols is not None else double_columns(df))
    return df.select(*[nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch (UTC) of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_HOUR))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(utc_hour_index(ts) * F.lit(_MICROS_PER_HOUR))
