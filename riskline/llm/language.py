"""Language proportions of documents, by mixture inference over character n-grams.

Each word's likelihood in a language is the product of its character trigrams'. A document
is a mixture: expectation-maximisation estimates what share of its words each language wrote.
Languages then leave the mixture, weakest first, for as long as the likelihood penalised by
the number of languages (Bayesian information criterion) does not fall.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.shared import read

UNDETERMINED = "und"
TRAINING_ROWS = 5_000  # documents of each language to learn from, about
MODEL_TRIGRAMS = 50_000  # of each language, its most frequent ones, that form the model
SMOOTHING = 0.5  # added to every trigram count
LEAST_SHARE = 0.3  # of its words that a document's main language must explain to be kept
MEMO_ENTRIES = 300_000

_words = re.compile(r"[^\W\d_]+").findall


def trigrams(word: str) -> list[str]:
    word = f" {word} "
    return [word[i:i + 3] for i in range(len(word) - 2)]


@dataclass
class Model:
    """Languages, each trigram's row of log-likelihoods, and the row of an unknown trigram."""

    languages: list[str]
    rows: dict[str, np.ndarray]
    unknown: np.ndarray


class _Likelihoods(dict):
    """Row numbers by word, into ``table``: likelihoods in each language, the best one being 1."""

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.table = model, np.empty((MEMO_ENTRIES, len(model.languages)))
        self.place = {gram: i for i, gram in enumerate(model.rows, 1)}  # 0 is the unknown trigram
        self.by_language = np.stack([model.unknown, *model.rows.values()], axis=1)

    def learn(self, words: list[str]) -> None:
        """Add words that have no row yet, all at once."""
        grams = [trigrams(word) for word in words]
        places = np.array([self.place.get(gram, 0) for some in grams for gram in some])
        owners = np.repeat(np.arange(len(words)), [len(some) for some in grams])
        rows = np.stack([np.bincount(owners, likelihood[places]) for likelihood in self.by_language], axis=1)
        first = len(self)
        self.table[first:first + len(words)] = np.exp(np.maximum(rows - rows.max(axis=1, keepdims=True), -50.0))
        self.update(zip(words, range(first, first + len(words))))

    def of(self, words: list[str]) -> np.ndarray:
        parts = []
        for start in range(0, len(words), MEMO_ENTRIES // 2):
            if len(self) > MEMO_ENTRIES // 2:
                self.clear()
            part = words[start:start + MEMO_ENTRIES // 2]
            if new := [word for word in set(part) if word not in self]:
                self.learn(new)
            parts.append(self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))])
        return np.concatenate(parts)


def _mixture(likelihoods: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood."""
    for _ in range(50):
        total = likelihoods @ shares
        updated = shares * ((1 / total) @ likelihoods) / len(likelihoods)
        change, shares = np.abs(updated - shares).max(), updated
        if change < 1e-3:
            break
    return shares, float(np.log(likelihoods @ shares).sum())


def proportions(likelihoods: np.ndarray) -> np.ndarray:
    """Shares of all languages in one document; those that left its mixture have 0."""
    count = likelihoods.shape[1]
    active, penalty = np.arange(count), 0.5 * np.log(len(likelihoods))
    shares, fit = _mixture(likelihoods, np.full(count, 1 / count))
    while len(active) > 1:
        rest = np.delete(np.arange(len(active)), shares.argmin())
        start = shares[rest] + 1e-9
        fewer, less = _mixture(likelihoods[:, active[rest]], start / start.sum())
        if less < fit - penalty:
            break
        active, shares, fit = active[rest], fewer, less
    out = np.zeros(count)
    out[active] = shares / shares.sum()
    return out


def fit(texts: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """Learn trigram likelihoods from texts with a known language; other rows are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()

        def rows() -> pa.RecordBatch:
            grams: Counter = Counter()
            for (language, word), times in words.items():
                for gram in trigrams(word):
                    grams[language, gram] += times
            words.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in grams], pa.string()), pa.array([k[1] for k in grams], pa.string()),
                 pa.array(list(grams.values()), pa.int64())], ["language", "gram", "times"])

        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                words.update((language, word) for word in _words(text.as_py().lower()))
                if len(words) > MEMO_ENTRIES:
                    yield rows()
        yield rows()

    known = texts.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language"))
    counts = known.dropna().mapInArrow(run, "language string, gram string, times long").groupBy(
        "language", "gram").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("language").orderBy(F.desc("times"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= MODEL_TRIGRAMS).collect()
    languages = sorted({row.language for row in top})
    column = {language: i for i, language in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    for row in top:
        table.setdefault(row.gram, np.full(len(languages), SMOOTHING))[column[row.language]] += row.times
    totals = sum(table.values(), np.full(len(languages), SMOOTHING))
    return Model(languages, {gram: np.log(row / totals) for gram, row in table.items()}, np.log(SMOOTHING / totals))


def assess(text: str | None, known: _Likelihoods) -> list[tuple[str, float]]:
    """Languages of one text with their shares, largest first; none without a letter."""
    words = _words((text or "").lower())
    if not known.model.languages or not any(c.isalpha() for word in words for c in word):
        return []
    shares = proportions(known.of(words))
    order = np.argsort(-shares, kind="stable")
    return [(known.model.languages[i], float(shares[i])) for i in order if shares[i] > 0]


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``languages`` (language, share; largest share first) of every whole text.

    A null text, or one without a letter, has no languages. Rows stay as they are; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Likelihoods(shared.value)
        kind = pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))
        for batch in batches:
            found = [[{"language": name, "share": share} for name, share in assess(text.as_py(), known)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "languages"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "languages array<struct<language: string, share: double>>")


def keep_identified(docs: DataFrame, model: Model, text_column: str = "text", least_share: float = LEAST_SHARE,
                    wanted: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` written mainly in one known language, unchanged.

    Texts without a letter go, and those whose main language explains less than
    ``least_share`` of the words or is not among ``wanted`` (default: any).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def is_kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Likelihoods(shared.value)
        for batch in batches:
            best = [next(iter(assess(text.as_py(), known)), (None, -1.0)) for text in batch]
            yield pa.array([share >= least_share and (wanted is None or name in wanted) for name, share in best], pa.bool_())

    return docs.where(is_kept(F.col(text_column).cast("string")))


def held_out(id_column: str = "doc_id") -> F.Column:
    """Documents that are never learned from, one in four by a checksum of their id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def fit_on_documents(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from documents of known language that are not held out: all of a rare language, and
    about ``rows`` of any other, chosen by a hash of their ids."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return fit(known.join(F.broadcast(shares), "lang").where(place < F.col("share")))  # one row per language


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document with its share, and the whole mixture."""
    docs = read(spark, data_dir, "documents")
    main = F.try_element_at("languages", F.lit(1))
    return identify(docs, fit_on_documents(docs)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.coalesce(main["language"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
