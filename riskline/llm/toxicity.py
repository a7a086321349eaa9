"""Toxic passages and a document score, by maximum-scoring segments of token log-odds.

``fit`` learns from labelled texts how much words and word beginnings speak for or against
toxic text: their log-odds under a Dirichlet prior. ``score`` runs over each whole text once and
finds every maximal segment of positive total. A segment's total minus the logarithm of the
text's length is the evidence of a text, short or long. What share of the labelled texts with
such evidence is toxic makes it a score from 0 to 1, so wrong labels and words that clean texts
use, too, weaken the evidence but don't void it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.shared import read, sample_about
from riskline.session import checkpointed

THRESHOLD = 0.7  # documents with this score or more are toxic
TRAINING_ROWS = 50_000  # labelled documents to learn from, about
PRIOR_TOKENS = 100  # weight of the Dirichlet prior, in tokens
MIN_SHARE, MIN_DOCUMENTS = 0.005, 3  # of toxic texts that a feature must occur in
MIN_EVIDENCE = 30.0  # its least log-likelihood ratio
CALIBRATION_ROWS = 5_000  # labelled documents that scores are calibrated on, about
CLEAN_SHARE = 0.95  # of clean texts in which the running total must not rise on average
MOST_EVIDENCE = 10.0  # either way; more makes no difference to a score
BEGINNINGS = range(4, 9)  # characters of the word beginnings that are features
MEMO_ENTRIES = 300_000

_words = re.compile(r"\w+").findall


def features(word: str) -> list[str]:
    """The word itself and its beginnings, the latter marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))]


@dataclass
class Model:
    """Log-odds of the features that tell toxic from clean text, and of any other token.

    ``offset`` and ``slope`` turn a text's evidence into the log-odds that it is toxic.
    """

    weights: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    offset: float = 0.0
    slope: float = 1.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.offset - self.slope * max(-MOST_EVIDENCE, min(MOST_EVIDENCE, evidence))))


class _Weights(dict):
    """Log-odds by word; the strongest of a word's features counts."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        known = [self.model.weights[f] for f in features(word) if f in self.model.weights]
        self[word] = weight = max(known, key=abs, default=self.model.other)
        return weight


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first position, end and total, in linear time.

    Each new positive token starts a segment; it merges with earlier ones for as long as the
    whole has a higher total than its parts.
    """
    totals = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[int, int]] = []  # totals[start] and totals[end] are the running sums around a segment
    below: list[int] = []  # for each segment, the nearest earlier one that starts at a lower running sum
    for position in np.flatnonzero(weights > 0).tolist():
        start, end = position, position + 1
        while True:
            j = len(found) - 1
            while j >= 0 and totals[found[j][0]] >= totals[start]:
                j = below[j]
            if j < 0 or totals[found[j][1]] >= totals[end]:
                break
            start = found[j][0]
            del found[j:], below[j:]
        found.append((start, end))
        below.append(j)
    return [(start, end, float(totals[end] - totals[start])) for start, end in found]


def evidence(totals: Iterable[float], tokens: int) -> float:
    """The evidence of a text's segments.

    With log-odds as scores, a clean text of n tokens has at most about n * exp(-s) segments of
    total s or more, so only what is beyond ln(n) is evidence. It adds up.
    """
    beyond = [total - math.log(tokens) for total in totals]
    return sum(x for x in beyond if x > 0) or max(beyond, default=-math.inf)


def _signature(words: list[str]) -> int:
    """Smallest shingle hash: mostly the same for near copies, so that these count once."""
    shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return min(xxhash.xxh64_intdigest(" ".join(s)) for s in shingles) >> 1


def _with_signature(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signature(_words((text.as_py() or "").lower())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], ["text", "label", "signature"])

    return texts.mapInArrow(run, "text string, label int, signature long")


def _counts(texts: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Per label and feature: the texts and tokens that have it. The feature null counts all."""
    only = texts.sparkSession.sparkContext.broadcast(set(wanted)) if wanted is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        counts: tuple[Counter, Counter] = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            keys = list(counts[0])
            out = pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([counts[0][k] for k in keys], pa.int64()), pa.array([counts[1][k] for k in keys], pa.int64())],
                ["label", "feature", "texts", "tokens"])
            counts[0].clear(), counts[1].clear()
            return out

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = Counter(_words((text.as_py() or "").lower()))
                own: Counter = Counter()
                for word, times in words.items():
                    if word not in known:
                        if len(known) >= MEMO_ENTRIES:
                            known.clear()
                        known[word] = [f for f in features(word) if only is None or f in only.value]
                    for feature in known[word]:
                        own[label, feature] += times
                own[label, None] = words.total()
                counts[0].update(own.keys())
                counts[1].update(own)
                if len(counts[0]) >= MEMO_ENTRIES:
                    yield rows()
        yield rows()

    return texts.select("text", "label").mapInArrow(run, "label int, feature string, texts long, tokens long").groupBy(
        "label", "feature").agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens"))


def _evidence(a: float, b: float, all_a: float, all_b: float) -> float:
    """Log-likelihood ratio of a share a / all_a that differs from b / all_b."""
    share = (a + b) / (all_a + all_b)
    cells = ((a, share * all_a), (b, share * all_b), (all_a - a, (1 - share) * all_a), (all_b - b, (1 - share) * all_b))
    return 2 * sum(seen * math.log(seen / due) for seen, due in cells if seen > 0)


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn from texts with label 1 (toxic) or 0; rows with another or no label are left out.

    Near copies count about once. Candidates must occur in a fixed share of the toxic texts,
    so there are at most as many as a toxic text has features on average, over that share.
    Without toxic or without clean texts, the model knows no feature and scores everything 0.
    """
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = checkpointed(_with_signature(rows.where("label in (0, 1)")).groupBy("signature", "label").agg(
        F.min("text").alias("text")))
    number = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(number) < 2:
        return Model()
    least = max(MIN_DOCUMENTS, MIN_SHARE * number[1])
    toxic = _counts(rows.where("label = 1")).where(F.col("feature").isNull() | (F.col("texts") >= least)).collect()
    of_toxic = {r.feature: r for r in toxic}
    of_clean = {r.feature: r for r in _counts(rows.where("label = 0"), [f for f in of_toxic if f]).collect()}
    tokens = of_toxic.pop(None).tokens, of_clean.pop(None).tokens
    model, words = Model(), [0, 0]
    for feature, row in of_toxic.items():
        texts, times = (of_clean[feature].texts, of_clean[feature].tokens) if feature in of_clean else (0, 0)
        if _evidence(row.texts, texts, number[1], number[0]) < MIN_EVIDENCE:
            continue
        prior = PRIOR_TOKENS * (row.tokens + times) / sum(tokens)
        logits = [math.log((n + prior) / (total + PRIOR_TOKENS - n - prior)) for n, total in ((row.tokens, tokens[0]), (times, tokens[1]))]
        model.weights[feature] = logits[0] - logits[1]
        if not feature.endswith("*"):
            words = [words[0] + row.tokens, words[1] + times]
    if tokens[0] > words[0] and tokens[1] > words[1]:
        model.other = min(-0.001, math.log((1 - words[0] / tokens[0]) / (1 - words[1] / tokens[1])))
    return _calibrated(model, sample_about(rows, "signature", CALIBRATION_ROWS)) if model.weights else model


def _measured(texts: DataFrame, model: Model) -> np.ndarray:
    """Label, mean weight of a token and evidence of every text that has words."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(shared.value)
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                scores = np.array([weights[word] for word in _words((text.as_py() or "").lower())])
                if len(scores):
                    rows.append((label, scores.mean(), evidence((total for *_, total in segments(scores)), len(scores))))
            yield pa.RecordBatch.from_arrays([pa.array([float(r[i]) for r in rows], pa.float64()) for i in range(3)],
                                             ["label", "mean", "evidence"])

    found = texts.select("text", "label").mapInArrow(run, "label double, mean double, evidence double").collect()
    return np.array(found, float).reshape(-1, 3)


def _calibrated(model: Model, texts: DataFrame) -> Model:
    """``model`` with scores that fit the labels of ``texts``.

    Words of one topic or language come together. If toxic texts favour it slightly, a clean text
    on it would add up slight evidence from every word. So all weights are lowered until the
    total falls in nearly all clean texts.
    """
    found = _measured(texts, model)
    clean = found[found[:, 0] == 0, 1]
    rise = float(np.quantile(clean, CLEAN_SHARE)) - model.other if len(clean) else 0.0
    if rise > -model.other:
        model = Model({feature: weight - rise for feature, weight in model.weights.items()}, model.other - rise)
        found = _measured(texts, model)
    model.offset, model.slope = _logistic(np.clip(found[:, 2], -MOST_EVIDENCE, MOST_EVIDENCE), found[:, 0])
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression, by Newton's method. A normal prior around 0 and 1,
    the values for exact log-odds, decides where there are few texts."""
    rows, prior = np.column_stack([np.ones_like(x), x]), np.array([0.0, 1.0])

    def loss(at: np.ndarray) -> float:
        z = rows @ at
        return float(np.sum(np.logaddexp(0, z) - y * z) + np.sum((at - prior) ** 2) / 2)

    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ found))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + np.eye(2), rows.T @ (p - y) + found - prior)
        while np.abs(step).max() > 1e-9 and loss(found - step) > loss(found):
            step /= 2
        found = found - step
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), max(0.0, float(found[1]))


def assess(text: str | None, weights: _Weights) -> tuple[float, list[dict]]:
    """Score and toxic passages (character offsets and evidence) of one text."""
    text, model = text or "", weights.model
    lowered = text.lower()
    scores = np.array([weights[word] for word in _words(lowered)])
    found = segments(scores)
    if not found:
        return 0.0, []
    score = model.probability(evidence((total for *_, total in found), len(scores)))
    passages = [s for s in found if model.probability(s[2] - math.log(len(scores))) > 0.5]
    if not passages and score > 0.5:  # only together are they enough
        passages = found
    if not passages:
        return score, []
    spans = [m.span() for m in re.finditer(r"\w+", lowered if len(lowered) == len(text) else text)]
    last = len(spans) - 1
    return score, [{"start": spans[min(first, last)][0], "end": spans[min(end - 1, last)][1], "evidence": total}
                   for first, end, total in passages]


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` (start, end, evidence) of every row's whole text.

    Null texts and texts without words score 0. Rows stay as they are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(shared.value)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        for batch in batches:
            found = [assess(text.as_py(), weights) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], kind)], ["doc_id", "score", "passages"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, "
                                "passages array<struct<start: int, end: int, evidence: double>>")


def keep_clean(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = _Weights(shared.value)
        for batch in batches:
            yield pa.array([assess(text.as_py(), weights)[0] < threshold for text in batch], pa.bool_())

    return docs.where(is_clean(F.col(text_column).cast("string")))


def held_out(id_column: str = "doc_id") -> F.Column:
    """Documents that are never learned from, one in three by a checksum of their id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from about ``rows`` labelled documents that are not held out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    chosen = sample_about(usable, "doc_id", rows).select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return fit(texts, "text", "label")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, passages and verdict of every document, learned from its labelled part."""
    docs = read(spark, data_dir, "documents")
    scored = score(docs, fit_on_labels(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
