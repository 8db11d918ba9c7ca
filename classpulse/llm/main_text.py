"""Main text of web pages by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.labelled_pages import labelled_pages
from classpulse.llm.page_blocks import Block, blocks


def features(block: Block) -> list[str]:
    """What the field sees of a block: the elements around it and the shape of its text."""
    n, text = len(block.text), block.text
    out = [*block.around, *("in " + x for x in block.near), "text", f"length {min(7, n.bit_length() - 2)}"]
    if block.linked * 2 > n:
        out.append("linked")
    if text[-1] in ".!?:\"'»”":
        out.append("ends")
    if "©" in text or "copyright" in text.lower():
        out.append("copyright")
    return out


class BlockField:
    """Weights of a field with the labels 0 (other text) and 1 (article text)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        get, ((s00, s01), (s10, s11)) = self.weights.get, self.steps.tolist()
        zero = one = 0.0
        back = []
        for block in page:
            gain = sum(get(f, 0.0) for f in features(block))
            back.append((s10 + one > s00 + zero, s11 + one > s01 + zero))
            zero, one = max(s00 + zero, s10 + one), max(s01 + zero, s11 + one) + gain
        label, out = int(one > zero), []
        for step in reversed(back):
            out.append(label)
            label = int(step[label])
        return out[::-1]


def train_field(pages: list[tuple[str, list[int]]], epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> BlockField:
    """Fit the field to pages of ``html, label of each block`` by stochastic gradient on the likelihood."""
    names: dict[str, int] = {}
    data = []
    for html, labels in pages:
        rows = [[names.setdefault(f, len(names)) for f in features(b)] for b in blocks(html)]
        if len(rows) != len(labels):
            raise ValueError("a page needs a label for each of its text blocks")
        if rows:
            data.append((rows, np.array(labels)))
    w, steps, rng = np.zeros(len(names)), np.zeros((2, 2)), np.random.default_rng(3)
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for i in rng.permutation(len(data)):
            rows, y = data[i]
            gain = np.array([w[r].sum() for r in rows])
            ahead, behind = np.zeros((len(rows), 2)), np.zeros((len(rows), 2))
            last = np.zeros(2)
            for t in range(len(rows)):
                last = np.logaddexp(last[0] + steps[0], last[1] + steps[1]) + (0, gain[t]) if t else np.logaddexp(steps[0], -1e9) + (0, gain[0])
                ahead[t] = last
            for t in range(len(rows) - 2, -1, -1):
                reach = behind[t + 1] + (0, gain[t + 1])
                behind[t] = np.logaddexp(steps[:, 0] + reach[0], steps[:, 1] + reach[1])
            total = np.logaddexp(*last)
            p = np.exp(ahead[:, 1] + behind[:, 1] - total)
            for r, error in zip(rows, y - p):
                w[r] += step * error
            moves = np.zeros((2, 2))
            np.add.at(moves, (np.append(0, y[:-1]), y), 1)
            moves[0] -= np.exp(steps[0] + (0, gain[0]) + behind[0] - total)
            for t in range(1, len(rows)):
                moves -= np.exp(ahead[t - 1][:, None] + steps + (0, gain[t]) + behind[t] - total)
            steps += step * 0.1 * moves
            w *= 1 - step * decay
    return BlockField({f: float(w[k]) for f, k in names.items()}, steps)


def main_text(field: BlockField, html: str | None) -> str:
    page = blocks(html)
    return " ".join(b.text for b, kept in zip(page, field.decode(page)) if kept)


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """The article text of ``page_id, url, html``: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded, white
    space within a block is one space, and blocks are joined by one space in
    page order. NULL and empty pages, and pages without article text, give an
    empty text. Each row gives one row; other columns are ignored.

    ``field`` defaults to one trained on the library's labelled pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train_field(labelled_pages()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(shared.value, x) for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(x) for x in texts]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInPandas(run, "page_id long, url string, text string, n_chars long")
