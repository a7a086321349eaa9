"""Class-weighted boosted trees (logistic loss), scoring and persistence.

Training data stays on the executors. The model is saved together with its feature spec so a scoring
job in another session applies exactly the training encoding and fills.

Every feature that the trees look at costs a pass over its values at each level of each tree. So
the dummies of a category, of which a row has one at most, are folded into one categorical feature
that says which one it has.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline import config
from riskline.operators import encode, trees
from riskline.operators.encode import FeatureSpec

# Dummies folded into one feature: with "none of them", as many values as the trees tell apart.
FOLDED = trees.BINS - 1
# Row identity by which rows are chosen to find the bins of features, when present.
ORDER_COLUMN = "_row_id"


def _class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return row["p"], row["n"]


def class_weight(df: DataFrame, label: str = config.LABEL) -> float:
    """Negatives / positives of the given rows (1.0 if there are no positives)."""
    p, n = _class_counts(df, label)
    return float(n) / p if p else 1.0


def _inputs(spec: FeatureSpec, names: list[str]) -> list:
    """Model inputs as positional columns ``_f<i>`` (names may hold dots or spaces)."""
    return [c.alias(f"_f{i}") for i, c in enumerate(encode.model_columns(spec, names))]


def _folded(spec: FeatureSpec, names: list[str]) -> list[list[int]]:
    """Positions in ``names`` of the dummies that become one feature: those of one category, ``FOLDED`` at most."""
    category = dict(zip(spec.columns[len(spec.numeric):], (c for c, _, _ in spec.dummies)))
    owned: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        if name in category:
            owned.setdefault(category[name], []).append(i)
    return [positions[i:i + FOLDED] for positions in owned.values() for i in range(0, len(positions), FOLDED)]


def _folding(groups: list[list[int]]) -> SQLTransformer:
    """Adds a column ``_g<i>`` for each group: the place of the dummy that is set, from 1, or 0."""
    columns = [f"CASE {' '.join(f'WHEN _f{at} > 0.5 THEN {place}D' for place, at in enumerate(group, 1))} ELSE 0D END AS _g{i}"
               for i, group in enumerate(groups)]
    return SQLTransformer(statement=f"SELECT {', '.join(['*', *columns])} FROM __THIS__")


def train(df: DataFrame, spec: FeatureSpec, features: list[str] | None = None,
          max_depth: int = config.GBT_MAX_DEPTH, step: float = config.GBT_STEP_SIZE, rounds: int = config.GBT_ROUNDS,
          pos_weight: float | None = None, seed: int = config.GBT_SEED, encoding: FeatureSpec | None = None) -> PipelineModel:
    """Fit boosted trees with logistic loss on encoded rows; positive rows are weighted
    by ``pos_weight`` (default: negatives / positives of these rows). No validation set
    and no early stop. The input should be encoded with ``spec`` (missing values are
    filled from the spec here). ``encoding`` is the spec that knows which features are dummies of
    one category, if ``spec`` doesn't."""
    names = features or spec.columns
    positives, negatives = _class_counts(df, spec.label)
    weight = pos_weight if pos_weight is not None else (float(negatives) / positives if positives else 1.0)
    groups = _folded(encoding or spec, names)
    folding = _folding(groups)
    alone = [f"_f{i}" for i in sorted(set(range(len(names))).difference(*groups))]
    together = {f"_g{i}": len(group) + 1 for i, group in enumerate(groups)}
    order = [ORDER_COLUMN] if ORDER_COLUMN in df.columns else []
    rows = folding.transform(df.where(F.col(spec.label).isin(0, 1)).select(F.col(spec.label).cast("double").alias("_label"), *_inputs(spec, names), *order))
    fitted = trees.fit(rows, "_label", [*alone, *together], together, positives + negatives, weight, max_depth, step, rounds,
                       order or [*alone, *together], seed)
    return PipelineModel([folding, fitted])


def score(df: DataFrame, model: PipelineModel, spec: FeatureSpec, features: list[str] | None = None,
          output: str = "probability_of_default", keep: tuple[str, ...] = (), with_inputs: bool = False) -> DataFrame:
    """Add the positive-class probability; ``keep`` columns are carried through, and
    ``with_inputs`` adds the filled input vector as ``inputs`` (array<double>)."""
    names = features or spec.columns
    # Kept columns travel under private names so they cannot clash with the model's outputs.
    kept = [F.col(f"`{c}`").alias(f"_keep{i}") for i, c in enumerate(keep)]
    ready = df.select(*kept, *_inputs(spec, names))
    scored = model.transform(ready)
    extra = [F.array(*[F.col(f"_f{i}") for i in range(len(names))]).alias("inputs")] if with_inputs else []
    return scored.select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], *extra,
                         F.col("probability").alias(output))


def save_model(spark: SparkSession, model: PipelineModel, spec: FeatureSpec, path: str,
               features: list[str] | None = None, overwrite: bool = False) -> str:
    """Save the fitted pipeline and its spec (and the input feature list) together.
    An existing model at ``path`` is an error unless ``overwrite`` is set."""
    writer = model.write().overwrite() if overwrite else model.write()
    writer.save(f"{path}/model")
    mode = "overwrite" if overwrite else "errorifexists"
    encode.save_spec(spark, spec, f"{path}/spec", mode)
    names = features or spec.columns
    spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string") \
        .coalesce(1).write.mode(mode).json(f"{path}/inputs")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    spec = encode.load_spec(spark, f"{path}/spec")
    names = [r["feature"] for r in spark.read.json(f"{path}/inputs").orderBy("position").collect()]
    return model, spec, names


# The part of a saved model that is written last.
COMPLETE = "inputs/_SUCCESS"
