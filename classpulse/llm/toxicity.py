"""Toxicity scores from a convolutional text classifier trained in numpy.

Words and their first letters, which inflected forms share, are looked up by
hash in an embedding table, convolved by filters of several widths, max-pooled over the whole text and weighed by a logistic layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.labelled import averaged, class_sizes, labelled_documents, shards
from classpulse.llm.text_hashing import LETTERS, distinct, stems, words
from classpulse.session import stored

WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
#: Lengths in bytes of the beginnings of words that have embeddings, too.
STEMS = (4, 5, 6)
#: Training documents in which a word must occur to have an embedding; all others count as 0.
LEAST = 3
#: Smoothed log-odds, a third of them, from which a word is worth an embedding.
TELLING = 0.5
#: Rows of parameters besides embeddings: filters, output weights and the bias.
OTHERS = sum(WIDTHS) * FILTERS + len(WIDTHS) * FILTERS // SIZE + 1
#: Thresholds to choose from.
CUTS = np.linspace(0.25, 0.75, 501)


def features(text: str | None) -> np.ndarray:
    """A row of hashes for each word: the word and its beginnings."""
    h, start, end = words(text, LETTERS)
    return np.stack([h, *(stems(text, start, end, n) for n in STEMS)], axis=1)


@dataclass
class ToxicityModel:
    """Hashes of known words, their embeddings, filters, output weights and a threshold for each language."""

    vocabulary: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def tokens(self, text: str | None) -> np.ndarray:
        """Rows of the embedding table for each word and its beginnings; 0 for unknown ones.

        Words farther than a filter's width from all known ones are left out, as no filter responds to them.
        """
        h = features(text)
        if not len(self.vocabulary):
            return np.zeros((0, h.shape[1]), dtype=np.int64)
        if self._likely is None:
            self._likely = np.zeros(1 << 20, dtype=bool)
            self._likely[self.vocabulary >> np.uint64(44)] = True
        row, column = np.nonzero(self._likely[h >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, h[row, column])
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == h[row, column]
        row, column, at = row[known], column[known], at[known]
        near = distinct(row[:, None] + np.arange(1 - max(WIDTHS), max(WIDTHS)))
        near = near[(near >= 0) & (near < len(h))]
        out = np.zeros((len(near), h.shape[1]), dtype=np.int64)
        out[np.searchsorted(near, row), column] = at + 1
        return out

    def pooled(self, tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response, at least 0, and where it lies."""
        top, where = [], []
        for width, filters in zip(WIDTHS, self.tables()):
            n = len(tokens) + width - 1
            out = np.zeros((n, FILTERS), dtype=np.float32)
            for k in range(width):
                place = out[width - 1 - k : width - 1 - k + len(tokens)]
                for column in tokens.T:
                    place += filters[k][column]
            at = out.argmax(axis=0) if n else np.zeros(FILTERS, dtype=np.int64)
            top.append(out[at, np.arange(FILTERS)] if n else np.zeros(FILTERS))
            where.append(at)
        return np.maximum(np.concatenate(top), 0), where

    def tables(self) -> list[np.ndarray]:
        """Every word's response to every place of every filter, so that a convolution is a sum of lookups."""
        if self._tables is None:
            self._tables = [np.stack([self.embedding @ f[k] for k in range(len(f))]).astype(np.float32) for f in self.filters]
        return self._tables

    _tables: list[np.ndarray] | None = None
    _likely: np.ndarray | None = None

    def score_of(self, tokens: np.ndarray) -> float:
        z = float(self.pooled(tokens)[0] @ self.weights + self.bias)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score(self, text: str | None) -> float:
        return self.score_of(self.tokens(text))


def fit(bags: list[np.ndarray], labels: list[int], vocabulary: np.ndarray, state: np.ndarray | None = None, rate: float = 0.05) -> ToxicityModel:
    """Train on documents' rows of the embedding table: one pass of gradient descent on the log loss.

    ``state`` has all parameters in rows of ``SIZE`` and is changed in place.
    Without it nothing is toxic to the model.
    """
    vocabulary = np.asarray(vocabulary, dtype=np.uint64)
    if state is None:
        state = np.zeros((len(vocabulary) + 1 + OTHERS, SIZE))
        state[-1, 0] = -30
    y = np.array(labels, dtype=float)
    for batch in np.array_split(np.random.default_rng(11).permutation(len(y)), max(1, len(y) // 16)):
        if len(batch):
            _learn(state, [bags[i] for i in batch], y[batch], rate)
    return model_of(vocabulary, state)


def model_of(vocabulary: np.ndarray, state: np.ndarray) -> ToxicityModel:
    """The model whose parameters are the rows of ``state``: embeddings, filters by place, output weights and the bias."""
    embedding, others = state[:-OTHERS], state[-OTHERS:]
    places = others[: sum(WIDTHS) * FILTERS].reshape(sum(WIDTHS), FILTERS, SIZE).transpose(0, 2, 1)
    weights = others[sum(WIDTHS) * FILTERS : -1].ravel()[: len(WIDTHS) * FILTERS]
    return ToxicityModel(vocabulary, embedding, np.split(places, np.cumsum(WIDTHS)[:-1]), weights, float(others[-1, 0]))


def first_state(odds: np.ndarray) -> np.ndarray:
    """Parameters to begin with: a word's first embedding value is its log-odds, the others are random."""
    rng = np.random.default_rng(11)
    state = np.zeros((len(odds) + 1 + OTHERS, SIZE))
    state[1 : len(odds) + 1] = rng.normal(0, 0.05, (len(odds), SIZE))
    state[1 : len(odds) + 1, 0] = odds
    model = model_of(np.zeros(0, dtype=np.uint64), state)
    for f in model.filters:
        f[:] = rng.normal(0, 0.1, f.shape)
        f[0, 0] += 0.5
    model.weights[:] = 0.2
    state[-1, 0] = -2
    return state


def _learn(state: np.ndarray, bags: list[np.ndarray], y: np.ndarray, step: float) -> None:
    """One step down the gradient, summed over the documents, which lie in a row with gaps as wide as filters reach."""
    gap, model = max(WIDTHS) - 1, model_of(np.zeros(0, dtype=np.uint64), state)
    size = np.array([len(b) for b in bags]) + gap
    first = np.cumsum(size) - size
    tokens = np.zeros((size.sum() + 2 * gap, bags[0].shape[1]), dtype=np.int64)
    for b, at in zip(bags, first):
        tokens[at + gap : at + gap + len(b)] = b
    x = model.embedding[tokens].sum(axis=1)
    error_at, top = [], []
    for filters in model.filters:
        out = sum(x[k : k + size.sum()] @ f for k, f in enumerate(filters))
        most = np.maximum.reduceat(out, first)
        place = np.where(out == np.repeat(most, size, axis=0), np.arange(len(out))[:, None], len(out))
        error_at.append(np.minimum.reduceat(place, first))
        top.append(np.maximum(most, 0))
    pooled = np.concatenate(top, axis=1)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30))) - y
    back = np.clip(error[:, None] * model.weights * (pooled > 0), -1, 1) * step
    model.weights -= step * error @ pooled
    state[-1, 0] -= step * error.sum()
    change = np.zeros_like(x)
    for g, (filters, at) in enumerate(zip(model.filters, error_at)):
        own = back[:, g * FILTERS : (g + 1) * FILTERS]
        for k, f in enumerate(filters):
            np.add.at(change, at + k, own[:, :, None] * f.T)
            f -= np.einsum("df,dfs->sf", own, x[at + k])
    row, column = np.nonzero(tokens)
    np.subtract.at(model.embedding, tokens[row, column], change[row])


def threshold(errors: np.ndarray) -> float:
    """The cut with the fewest errors and nearest to 0.5, from the errors at each of ``CUTS``."""
    best = CUTS[errors == errors.min()]
    return float(best[np.argmin(np.abs(best - 0.5))])


def telling_words(texts: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and of their beginnings, that tell toxic from clean texts, with their weakened log-odds.

    ``texts`` has ``text, label``. Every text counts; the driver gets only words worth an embedding.
    """

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [distinct(features(t)) for t in part.column("text").to_pylist()]
                label = np.repeat(np.array(part.column("label").to_pylist(), dtype=float), [len(s) for s in sets])
                found, which = np.unique(np.concatenate(sets), return_inverse=True)
                n = [np.bincount(which, w, len(found)).astype(np.int64) for w in (1 - label, label)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, n)], ["word", "clean", "toxic"])

    counts = texts.select(F.col("text").cast("string"), "label").mapInArrow(count, "word long, clean long, toxic long")
    n = F.col("clean") + F.col("toxic")
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    known = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(n >= LEAST)
    found = known.select("word", (odds * n / (n + 10) / 3).alias("odds")).where(F.abs("odds") >= TELLING).toPandas()
    words_, odds_ = found["word"].to_numpy(dtype=np.int64).view(np.uint64), found["odds"].to_numpy(dtype=float)
    order = np.argsort(words_)
    return words_[order], odds_[order]


def _bags(docs: pa.StructArray) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=np.int32).reshape(-1, 1 + len(STEMS)) for b in docs.field("bag").to_pylist()]


def thresholds(rows: DataFrame, model: ToxicityModel, least: int = 10) -> dict[str, float]:
    """For each language with at least ``least`` toxic and any clean documents in shards, the best cut."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            for docs in batch.column("docs"):
                score = [shared.value.score_of(b) for b in _bags(docs.values)]
                below = np.searchsorted(CUTS, score, side="right")
                yield pa.RecordBatch.from_arrays([docs.values.field("lang"), docs.values.field("label"), pa.array(below)], ["lang", "label", "below"])

    judged = rows.mapInArrow(judge, "lang string, label int, below long").where("lang IS NOT NULL")
    # A text is called toxic by the first ``below`` cuts.
    table = judged.groupBy("lang", "below").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas()
    out = {}
    for lang, part in table.groupby("lang"):
        toxic, n = (np.bincount(part["below"], part[c], len(CUTS) + 1) for c in ("toxic", "n"))
        if least <= toxic.sum() < n.sum():
            missed, wrong = np.cumsum(toxic)[:-1], (n - toxic)[::-1].cumsum()[::-1][1:]
            out[lang] = threshold(missed + wrong)
    return out


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, epochs: int = 4) -> ToxicityModel:
    """Train on every document whose row in ``labels`` (``doc_id, toxic``) meets ``learn``.

    A fifth of them calibrates the thresholds, the others give words, embeddings
    and weights: shards of them are learned from in tasks and averaged after
    each pass. Without both classes every score is the share of toxic texts.
    """
    labelled = labelled_documents(docs, labels, "toxic", learn)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    clean, toxic = class_sizes(labelled.where(~held))
    if not clean or not toxic:
        model = fit([], [], [])
        model.bias = 30.0 if toxic else -30.0
        return model
    vocabulary, odds = telling_words(labelled.where(~held), clean, toxic)
    state = first_state(odds)
    shared = docs.sparkSession.sparkContext.broadcast(model_of(vocabulary, state))

    @F.arrow_udf("binary")
    def bag(text: pa.Array) -> pa.Array:
        return pa.array((shared.value.tokens(t.as_py()).astype(np.int32).tobytes() for t in text), pa.binary())

    known = bag(F.col("text").cast("string"))
    bags = stored(labelled.select("doc_id", "label", "lang", held.alias("held"), known.alias("bag")), "known_words")
    used = shards(bags.where("NOT held"), clean + toxic, "shards")
    for epoch in range(epochs):

        def one_pass(own: np.ndarray, docs: pa.StructArray, rate: float = 0.05 / (1 + epoch)) -> None:
            fit(_bags(docs), docs.field("label").to_pylist(), vocabulary, own, rate)

        state = averaged(used, state, one_pass)
    model = model_of(vocabulary, state)
    model.thresholds = thresholds(shards(bags.where("held"), (clean + toxic) // 4 + 1, "held_shards"), model)
    return model


def toxicity_of(docs: DataFrame, model: ToxicityModel) -> Column:
    """A column for rows with ``text`` and maybe ``lang``: the struct ``score, threshold, toxic``.

    Texts stay in Arrow memory; a worker holds one at a time as a string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, threshold double, toxic boolean")
    def judge(text: pa.Array, lang: pa.Array) -> pa.Array:
        cut = np.array([shared.value.thresholds.get(x.as_py(), 0.5) for x in lang], dtype=float)
        score = np.array([shared.value.score(x.as_py()) for x in text], dtype=float)
        return pa.StructArray.from_arrays([pa.array(score), pa.array(cut), pa.array(score >= cut)], ["score", "threshold", "toxic"])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return judge(F.col("text").cast("string"), lang)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts of ``doc_id, text``: ``doc_id, score, threshold, toxic``.

    ``score`` (0 to 1) depends on the text alone. ``toxic`` compares it with the
    ``threshold`` of the document's ``lang``, 0.5 where none is known. NULL and
    empty texts get the score of a text without known words. Each row gives one row; other columns are ignored.
    """
    return docs.select("doc_id", toxicity_of(docs, model).alias("t")).select("doc_id", "t.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    return docs.select(F.struct("*").alias("doc"), toxicity_of(docs, model).alias("t")).where("NOT t.toxic").select("doc.*")
