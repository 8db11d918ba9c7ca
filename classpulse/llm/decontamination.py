"""Removal of benchmark passages from documents with a generalised suffix automaton.

The automaton accepts every run of words of every test item. A document's words
are streamed through it while the longest match that ends at each word is
tracked; stretches whose word pairs no item has cannot match and are skipped.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared_files import opened
from classpulse.llm.text_hashing import LETTERS, mix, words
from classpulse.session import job_output_dir

WINDOW = 13
#: Text of test items that one automaton holds; more items are dealt to several automata.
AUTOMATON_BYTES = 4_000_000
#: Characters of documents that are searched with one automaton before the next.
TOGETHER = 4_000_000


class SuffixAutomaton:
    """All runs of words of a bounded set of items, and the items that have each window."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        kept = [(i, h.tolist()) for i, h in items if len(h)]
        for _, item in kept:
            self._add(item)
        self.owners: dict[tuple[int, int], set] = {}
        for i, item in kept:
            size = min(window, len(item))
            for state, matched in self.walk(item):
                if matched >= size:
                    self.owners.setdefault((self._shortest(state, size), size), set()).add(i)
        # The sizes of the windows that end in a state, from its own and those of its suffixes.
        self.ends: dict[int, list[tuple[int, int]]] = {}
        for state, size in self.owners:
            self.ends.setdefault(state, []).append((size, state))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.ends.get(self.link[state])
            if above:
                self.ends[state] = self.ends.get(state, []) + above
        self.words = np.unique(np.concatenate([np.array(x, dtype=np.uint64) for _, x in kept] or [np.zeros(0, np.uint64)]))
        self.pairs = np.unique(np.concatenate([_pairs(np.array(x, dtype=np.uint64)) for _, x in kept] or [np.zeros(0, np.uint64)]))
        self.shortest = min((min(window, len(x)) for _, x in kept), default=window)

    def _add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            old = self.next[last].get(word)
            if old is not None:
                last = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
                continue
            new = self._state(self.length[last] + 1, {})
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at < 0:
                self.link[new] = 0
            else:
                old = self.next[at][word]
                self.link[new] = old if self.length[old] == self.length[at] + 1 else self._split(at, word, old)
            last = new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        new = self._state(self.length[at] + 1, dict(self.next[old]))
        self.link[new], self.link[old] = self.link[old], new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _shortest(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, run: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest match that ends there."""
        state = matched = 0
        for word in run:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            to = self.next[state].get(word)
            state, matched = (to, matched + 1) if to is not None else (0, 0)
            yield state, matched

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items that have those windows."""
        hit, found = np.zeros(len(hashes) + 1, dtype=np.int64), set()
        if not len(self.words) or not len(hashes):
            return hit[:-1] > 0, found
        known = _in(hashes, self.words)
        joined = known[:-1] & known[1:]
        at = np.flatnonzero(joined)
        joined[at] = _in(_pairs_at(hashes, at), self.pairs)
        edge = np.flatnonzero(np.diff(joined.astype(np.int8), prepend=0, append=0))
        start, end = edge[::2], edge[1::2] + 1
        if self.shortest == 1:
            single = np.flatnonzero(known & ~np.append(joined, False) & ~np.insert(joined, 0, False))
            start, end = np.append(start, single), np.append(end, single + 1)
        for a, b in zip(start.tolist(), end.tolist()):
            if b - a < self.shortest:
                continue
            for i, (state, matched) in enumerate(self.walk(hashes[a:b].tolist()), a + 1):
                if matched >= self.shortest:
                    for size, owner in self.ends.get(state, ()):
                        if size <= matched:
                            hit[i - size] += 1
                            hit[i] -= 1
                            found |= self.owners[owner, size]
        return np.cumsum(hit[:-1]) > 0, found


def _pairs(h: np.ndarray) -> np.ndarray:
    return mix(h[:-1] * np.uint64(3) + h[1:])


def _pairs_at(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(h[at] * np.uint64(3) + h[at + 1])


def _in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return table[at] == values


def _cut(text: str, hit: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> str:
    """``text`` without the runs of more than ``longest`` hit words."""
    data, out, at = text.encode("utf-8", "replace"), [], 0
    edge = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    for a, b in zip(edge[::2], edge[1::2]):
        if b - a > longest:
            out.append(data[at : start[a]])
            at = end[b - 1]
    return b"".join([*out, data[at:]]).decode("utf-8", "replace")


def store_automata(benchmark: DataFrame, window: int = WINDOW) -> list[str]:
    """Build automata of all items in tasks, each of about ``AUTOMATON_BYTES`` of text; returns their files."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = job_output_dir(benchmark.sparkSession, "automata")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        with opened(path, "w") as file:
            file.write(pickle.dumps(SuffixAutomaton([(i, words(t, LETTERS)[0]) for i, t in zip(rows["item_id"], rows["text"])], window)))
        return pd.DataFrame({"path": [path]})

    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + size // AUTOMATON_BYTES))
    return [r.path for r in items.groupBy(share).applyInPandas(build, "path string").collect()]


@lru_cache(maxsize=1)
def _automaton(path: str) -> SuffixAutomaton:
    """The automaton in a file; a worker holds one at a time."""
    with opened(path) as file:
        return pickle.loads(file.read())


def _search(texts: list[str | None], automata: list[str]) -> list[tuple]:
    """For each text the start and end of its words, which of them are hit, and the items found."""
    read = [words(text, LETTERS) for text in texts]
    out = [(start, end, np.zeros(len(h), dtype=bool), set()) for h, start, end in read]
    for path in automata:
        automaton = _automaton(path)
        for (h, _, _), (_, _, hit, found) in zip(read, out):
            more, owners = automaton.hits(h)
            hit |= more
            found |= owners
    return out


def _together(texts: pd.Series) -> Iterator[list[str | None]]:
    """Texts in groups of up to ``TOGETHER`` characters, or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held


def contamination_of(benchmark: DataFrame, window: int = WINDOW, longest: int = 0, coverage: int = 5, clean: bool = True) -> Column:
    """A column for rows with ``text``: the struct that ``decontaminate`` returns.

    ``clean_text`` is NULL where no word is hit, so whole texts don't travel back, and always without ``clean``.
    """
    automata = store_automata(benchmark, window)

    @F.pandas_udf("n_words long, n_hit long, items array<string>, contaminated boolean, clean_text string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _together(texts):
            judged = _search(group, automata)
            cut = {k: group[k] for k, (_, _, hit, _) in enumerate(judged) if clean and hit.any()}
            left = {k: judged[k] for k in cut}
            while left:
                again = {k: _cut(cut[k], hit, start, end, longest) for k, (start, end, hit, _) in left.items()}
                again = {k: text for k, text in again.items() if text != cut[k]}
                cut |= again
                # What stood on both sides of a passage may be one itself.
                searched = zip(again, _search(list(again.values()), automata))
                left = {k: found for k, found in searched if found[2].any()}
            for k, (_, _, hit, found) in enumerate(judged):
                n = int(hit.sum())
                rows.append((len(hit), n, sorted(found), n > 0 and 100 * n >= coverage * len(hit), cut.get(k)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "contaminated", "clean_text"])

    # Otherwise a filter on the result would have the texts judged twice.
    return judge.asNondeterministic()(F.col("text").cast("string"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """Find and remove benchmark passages: ``doc_id, n_words, n_hit, items, contaminated, clean_text``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    in ASCII lower case. A window is ``window`` consecutive words of an item of
    ``item_id, text``; a shorter item is one window. A document word inside any
    occurrence of a window is hit. ``items`` lists the ids of the items whose
    windows occur, sorted as strings. A document is ``contaminated`` when at
    least ``coverage`` percent of its words are hit. ``clean_text`` is the text
    without runs of more than ``longest`` hit words; it holds none either.

    NULL texts have no words and stay NULL; items without words or without an
    id match nothing; an empty benchmark leaves every document clean. Each row
    of ``docs`` gives one row, repeated ids included; other columns are ignored.
    Items are dealt to automata of about ``AUTOMATON_BYTES`` of text, which tasks
    build, store and hold one at a time; ``limits`` are those of
    ``contamination_of``.
    """
    judged = docs.select("doc_id", F.col("text").cast("string").alias("text"), contamination_of(benchmark, **limits).alias("c"))
    clean = F.when(F.col("c.n_hit") > 0, F.col("c.clean_text")).otherwise(F.col("text")) if limits.get("clean", True) else F.lit(None).cast("string")
    return judged.select("doc_id", "c.n_words", "c.n_hit", "c.items", "c.contaminated", clean.alias("clean_text"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows, and without the benchmark passages of all others.

    All columns stay; ``text`` is cut, and a column ``n_chars`` follows it where
    it was. Other rows stay as they are, also those with a NULL or empty text;
    repeated rows stay repeated.
    """
    judged = docs.select(F.struct("*").alias("doc"), contamination_of(benchmark).alias("c")).where("NOT c.contaminated")
    new = {"text": F.col("c.clean_text"), "n_chars": F.char_length("c.clean_text")}

    def column(field) -> Column:
        old = F.col("doc")[field.name]
        cut = F.when(F.col("c.n_hit") > 0, new[field.name].cast(field.dataType)).otherwise(old) if field.name in new else old
        return cut.alias(field.name)

    return judged.select(*map(column, docs.schema))
