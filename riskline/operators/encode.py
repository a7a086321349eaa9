"""Feature roles, one-hot vocabularies and the feature spec.

The spec is fitted once and applied everywhere (training, scoring, monitoring): the
numeric feature columns, each categorical column's vocabulary (levels sorted by code
point, the first dropped, dummies named ``<column>_<level>``), the fill value of every
feature for the model stage, and the resulting feature order. It is small metadata,
kept on the driver and persisted as one JSON document beside the model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline import config
from riskline.functions.numeric import nan_to_null
from riskline.operators.clean import exact_lower_medians

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def feature_roles(schema: T.StructType, key: str = config.KEY, label: str = config.LABEL) -> list[tuple[str, int, str]]:
    """(column, position, role): key, label, categorical (string) or numeric."""
    out = []
    for i, f in enumerate(schema.fields):
        if f.name == key:
            role = "key"
        elif f.name == label:
            role = "label"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        out.append((f.name, i, role))
    return out


def fit_vocabulary(df: DataFrame, cols: list[str], rare_share: float = 0.0) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """Distinct non-NULL levels per column (exact text, sorted by code point), first dropped.

    With ``rare_share``, levels held by a smaller share of the rows become one, ``Other``.
    The second result lists, for the columns where that happened, the levels that are kept.
    """
    if not cols:
        return {}, {}
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in cols]))
                      .alias("p")).select("p.*").where(F.col("level").isNotNull())
    found: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in pairs.groupBy("column", "level").count().collect():
        found[r["column"]][r["level"]] = r["count"]
    least = rare_share * df.count() if rare_share else 0
    kept = {c: sorted(lv for lv, n in levels.items() if n >= least) for c, levels in found.items()
            if any(n < least for n in levels.values())}
    levels = {c: {*kept[c], config.OTHER_LEVEL} if c in kept else set(found[c]) for c in cols}
    return {c: sorted(v, key=lambda s: s.encode("utf-8"))[1:] for c, v in levels.items()}, kept


@dataclass
class FeatureSpec:
    key: str
    label: str
    numeric: list[str]
    categorical: list[str]
    vocabulary: dict[str, list[str]]
    fill_values: dict[str, float] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)  # fill missing external scores
    kept_levels: dict[str, list[str]] = field(default_factory=dict)  # other levels of these columns are merged

    @property
    def dummies(self) -> list[tuple[str, str, str]]:
        """(column, level, dummy name) in encoding order."""
        return [(c, lv, f"{c}_{lv}") for c in self.categorical for lv in self.vocabulary.get(c, [])]

    @property
    def features(self) -> list[str]:
        """Feature names in model input order: numeric columns, then dummies."""
        names = self.numeric + [d for _, _, d in self.dummies]
        if len(set(names)) != len(names):
            raise ValueError("feature names collide after encoding")
        return names

    @property
    def columns(self) -> list[str]:
        """Column names for the encoded features. Equal to ``features`` except where two
        names differ only in case (Spark resolves names case-insensitively); a later
        such name gets a ``~<position>`` suffix."""
        seen: set[str] = set()
        out = []
        for i, name in enumerate(self.features):
            folded = name.lower()
            out.append(name if folded not in seen else f"{name}~{i}")
            seen.add(folded)
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))


def fit_spec(df: DataFrame, key: str = config.KEY, label: str = config.LABEL, medians: dict[str, float | None] | None = None,
             rare_share: float = 0.0, with_fills: bool = True) -> FeatureSpec:
    """Fit roles, vocabularies and per-feature fill values on ``df``.

    Fill values are the exact lower medians of the numeric features (0 for an all-NULL
    feature); dummies never need one. A ``_row_id`` column is not a feature. ``medians`` are the
    cleaning medians used to build ``df``, so that scoring can repeat the cleaning. By default
    they are read off ``df``: filling a column with its median leaves the median as it is.
    ``rare_share`` merges rare levels; without ``with_fills`` no fill values are computed.
    """
    df = df.drop("_row_id")
    roles = feature_roles(df.schema, key, label)
    numeric = [c for c, _, r in roles if r == "numeric"]
    categorical = [c for c, _, r in roles if r == "categorical"]
    vocabulary, kept_levels = fit_vocabulary(df, categorical, rare_share)
    fills: dict[str, float] = {}
    if numeric and with_fills:
        # Exact lower medians: the same values however the rows are partitioned or ordered.
        found = {r["column"]: r["median"] for r in exact_lower_medians(df, numeric).collect()}
        fills = {c: (float(found[c]) if found.get(c) is not None else 0.0) for c in numeric}
    medians = medians or {c: fills[c] for c in config.MEDIAN_IMPUTED if c in fills}
    return FeatureSpec(key, label, numeric, categorical, vocabulary, fills, dict(medians), kept_levels)


def merged_level(column: str, kept: list[str]) -> Column:
    """The level itself if it is kept, else ``Other``; NULL stays NULL."""
    level = F.col(column)
    return F.when(level.isNull() | level.isin(kept), level).otherwise(F.lit(config.OTHER_LEVEL))


def encode_columns(spec: FeatureSpec) -> list[Column]:
    """Encoded features: numeric columns as doubles (NULL kept), then 0/1 dummies.
    A NULL or unseen level gives zeros in all of its column's dummies."""
    names = spec.columns
    cols = [nan_to_null(F.col(c).cast("double")).alias(c) for c in spec.numeric]
    base = len(spec.numeric)
    level = {c: merged_level(c, spec.kept_levels[c]) if c in spec.kept_levels else F.col(c) for c in spec.categorical}
    cols += [level[c].eqNullSafe(F.lit(lv)).cast("int").alias(names[base + j])
             for j, (c, lv, _) in enumerate(spec.dummies)]
    return cols


def one_hot(df: DataFrame, spec: FeatureSpec, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Replace categoricals by dummies in one projection; ``keep`` columns lead."""
    keep = keep if keep is not None else tuple(c for c in (spec.key, spec.label) if c in df.columns)
    return df.select(*[F.col(c) for c in keep], *encode_columns(spec))


def model_columns(spec: FeatureSpec, features: list[str] | None = None) -> list[Column]:
    """Features ready for the model: every missing value replaced by its fill value."""
    names = features or spec.columns
    # One expression text per column: built from parts in Python, hundreds of columns take seconds.
    return [F.expr(f"coalesce(nanvl(cast(`{n}` AS double), NULL), double('{float(spec.fill_values.get(n, 0.0))!r}'))").alias(n) for n in names]


def save_spec(spark: SparkSession, spec: FeatureSpec, path: str, mode: str = "errorifexists") -> str:
    """Persist the spec as one JSON text file (written through Spark, so any shared
    file system works)."""
    spark.createDataFrame([(spec.to_json(),)], "value string").coalesce(1).write.mode(mode).text(path)
    return path


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    return FeatureSpec.from_json(spark.read.text(path).first()["value"])


def spec_table(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """The spec as rows: position, feature, kind, source column, level, fill value."""
    rows = [(i, c, "numeric", c, None, float(spec.fill_values.get(c, 0.0))) for i, c in enumerate(spec.numeric)]
    base = len(spec.numeric)
    rows += [(base + j, d, "dummy", c, lv, 0.0) for j, (c, lv, d) in enumerate(spec.dummies)]
    return spark.createDataFrame(rows, "position int, feature string, kind string, source string, level string, "
                                       "fill_value double")


def vocabulary_table(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    rows = [(c, lv, d, i) for i, (c, lv, d) in enumerate(spec.dummies)]
    return spark.createDataFrame(rows, "column string, level string, dummy string, position int")
