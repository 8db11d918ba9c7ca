"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, gated attention
weighs the passages, and the weighted mean is scored. Only documents have
labels; which passages matter is learned with everything else, in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.labelled import averaged, class_sizes, labelled_documents, shards, summed
from classpulse.llm.text_hashing import NOT_SPACE, mix, words

#: Words of a passage; the last one of a document may be shorter.
PASSAGE = 64
HIDDEN = 16

#: Kinds of bytes that are counted: other, capital, small letter, digit, beyond ASCII, sentence mark, symbol, line break, space.
_KIND = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", bytes(range(128, 256)), b".,;:?'\"-()", b"#$%&*|!@^~<>{}[]=+_\\/", b"\n", b" \t\r"), 1):
    _KIND[list(_chars)] = _k
KINDS = 9
FEATURES = KINDS + 5


def passages(text: str | None) -> np.ndarray:
    """A row of features for each passage: shares of kinds of bytes, length and repetition of words."""
    h, start, end = words(text, NOT_SPACE)
    if not len(h):
        return np.zeros((1, FEATURES))
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    first = np.arange(0, len(h), PASSAGE)
    n = np.diff(first, append=len(h))
    bound = np.append(start[first], len(data))
    of = np.repeat(np.arange(len(first)), np.diff(bound))
    kinds = np.bincount(of * KINDS + _KIND[data[bound[0] :]], minlength=len(first) * KINDS).reshape(-1, KINDS)
    share = kinds / np.diff(bound)[:, None]

    def fresh(x: np.ndarray) -> np.ndarray:
        """Share of each passage's entries that the document did not have before."""
        new = np.zeros(len(h))
        new[np.unique(x, return_index=True)[1]] = 1
        return np.add.reduceat(new, first) / n

    same = np.append(h[1:] == h[:-1], False)
    pairs = mix(h * np.uint64(3) + np.append(h[1:], np.uint64(0)))
    length = np.add.reduceat(end - start, first) / n
    extra = [np.minimum(length, 30) / 10, fresh(h), fresh(pairs), np.add.reduceat(same, first) / n, np.minimum(n, PASSAGE) / PASSAGE]
    return np.concatenate([share, np.stack(extra, axis=1)], axis=1)


#: Names and shapes of the model's parameters.
SHAPES = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "z": (HIDDEN,), "c": (1,)}


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parameters in one vector of all of them."""
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {k: part.reshape(s) for (k, s), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


class QualityModel:
    """Encoder, gated attention and output weights, with the training data's feature scale.

    Output weights start at 0, so every score of an untrained model is 0.5.
    """

    def __init__(self):
        rng = np.random.default_rng(5)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {k: np.zeros(s) if k in "bcz" else rng.normal(0, 0.3, s) for k, s in SHAPES.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray):
        """Scores of documents whose passages are the rows of ``x`` from each of ``first`` on, and what leads to them."""
        p, size = self.p, np.diff(first, append=len(x))
        code = np.tanh(x @ p["W"] + p["b"])
        value, gate = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-code @ p["U"]))
        a = (value * gate) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), size))
        a /= np.repeat(np.add.reduceat(a, first), size)
        bag = np.add.reduceat(a[:, None] * code, first)
        return code, value, gate, a, bag, 1 / (1 + np.exp(-np.clip(bag @ p["z"] + p["c"][0], -30, 30)))

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5)

    def score(self, text: str | None) -> float:
        return float(self._forward(self.scaled(passages(text)), np.zeros(1, dtype=np.int64))[-1][0])

    def gradient(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss of documents laid out as for ``_forward``."""
        p, size = self.p, np.diff(first, append=len(x))
        code, value, gate, a, bag, score = self._forward(x, first)
        d = (score - y) / len(y)
        d_bag = np.repeat(d[:, None] * p["z"], size, axis=0)
        d_a = (code * d_bag).sum(axis=1)
        d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, first), size))
        d_gated = np.outer(d_e, p["w"])
        d_value, d_gate = d_gated * gate * (1 - value**2), d_gated * value * gate * (1 - gate)
        d_code = a[:, None] * d_bag + d_value @ p["V"].T + d_gate @ p["U"].T
        d_in = d_code * (1 - code**2)
        return {
            "W": x.T @ d_in, "b": d_in.sum(axis=0), "V": code.T @ d_value, "U": code.T @ d_gate,
            "w": (value * gate).T @ d_e, "z": d @ bag, "c": np.array([d.sum()]),
        }


def fit(bags: list[np.ndarray], labels: list[int], model: QualityModel | None = None, state: np.ndarray | None = None, epoch: int = 0, rate: float = 0.01) -> QualityModel:
    """Train ``model``, or a new one, on documents' scaled passages: one pass with Adam.

    The columns of ``state`` are all parameters, the running means of their
    gradients and those of the squares. It is changed in place.
    """
    model = model or QualityModel()
    if not len(labels):
        return model
    y, rng = np.array(labels, dtype=float), np.random.default_rng(epoch)
    batches = np.array_split(rng.permutation(len(y)), max(1, len(y) // 16))
    for step, batch in enumerate(batches, 1 + epoch * len(batches)):
        model.p = named(state[:, 0])
        size = [len(bags[i]) for i in batch]
        found = model.gradient(np.concatenate([bags[i] for i in batch]), np.cumsum([0, *size[:-1]]), y[batch])
        g = np.concatenate([found[name].ravel() for name in SHAPES])
        state[:, 1] = 0.9 * state[:, 1] + 0.1 * g
        state[:, 2] = 0.99 * state[:, 2] + 0.01 * g * g
        state[:, 0] -= rate / (1 + epoch / 4) * (state[:, 1] / (1 - 0.9**step)) / (np.sqrt(np.maximum(state[:, 2], 0) / (1 - 0.99**step)) + 1e-8)
    model.p = named(state[:, 0].copy())
    return model


def _bags(docs: pa.StructArray) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=np.float32).reshape(-1, FEATURES).astype(float) for b in docs.field("bag").to_pylist()]


def _moments(docs: pa.StructArray) -> np.ndarray:
    """Number, sum and sum of squares of each feature."""
    x = np.concatenate(_bags(docs))
    return np.stack([np.full(FEATURES, float(len(x))), x.sum(axis=0), (x * x).sum(axis=0)], axis=1)


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column, epochs: int = 12) -> QualityModel:
    """Train on every document whose row in ``labels`` (``doc_id, quality``) meets ``learn``.

    Shards of documents are learned from in tasks and averaged after each pass.
    Without both classes every score is that of the class there is, 0.5 without any.
    """
    labelled = labelled_documents(docs, labels, "quality", learn)
    poor, good = class_sizes(labelled)
    model = fit([], [])
    if not poor or not good:
        model.p["c"][0] = 30 * (good > 0) - 30 * (poor > 0)
        return model

    @F.arrow_udf("binary")
    def bag(text: pa.Array) -> pa.Array:
        return pa.array((passages(t.as_py()).astype(np.float32).tobytes() for t in text), pa.binary())

    rows = shards(labelled.select("doc_id", "label", bag(F.col("text").cast("string")).alias("bag")), poor + good, "passages")
    n, total, squares = summed(rows, _moments, (FEATURES, 3))[0].T
    model.mean = total / n
    model.scale = np.sqrt(np.maximum(squares / n - model.mean**2, 0)) + 1e-3
    state = np.zeros((sum(v.size for v in model.p.values()), 3))
    state[:, 0] = np.concatenate([v.ravel() for v in model.p.values()])
    for epoch in range(epochs):

        def one_pass(own: np.ndarray, docs: pa.StructArray, epoch: int = epoch) -> None:
            fit([model.scaled(x) for x in _bags(docs)], docs.field("label").to_pylist(), model, own, epoch)

        state = averaged(rows, state, one_pass)
    model.p = named(state[:, 0])
    return model


def quality_of(docs: DataFrame, model: QualityModel) -> Column:
    """A column for rows with ``text``: its quality from 0 to 1. A worker holds one text at a time as a string."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(text: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(x.as_py()) for x in text), pa.float64())

    return judge(F.col("text").cast("string"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts of ``doc_id, text``: ``doc_id, score``, 0 to 1 and higher for better texts.

    The score depends on the text alone. NULL, empty and blank texts are one
    passage without words. Each row gives one row; other columns are ignored.
    """
    return docs.select("doc_id", quality_of(docs, model).alias("score"))


def drop_poor(docs: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    return docs.select(F.struct("*").alias("doc"), quality_of(docs, model).alias("score")).where(F.col("score") >= least).select("doc.*")
