"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are indexed in blocks of similar length. A block's signature is a
matrix of bits with a column for each document; a term sets a few rows of its
document's column, and again for each of ``LEVELS`` that its count reaches.
Read by rows, the signature tells which documents can hold a term and how often
at most, so a weighted sum of rows gives upper bounds of all scores of a block.
Only documents whose bound reaches the best scores found so far are scored from
their exact counts, which lie beside the signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.text_hashing import LETTERS, mix, words
from classpulse.session import stored

#: Counts at which a term sets further bits.
LEVELS = (1, 2, 3, 5, 9)
#: Rows of the signature for each entry of the fullest document, and bits that an entry sets.
WIDTH, HASHES = 12, 3
#: Documents and words of a block; a longer document is a block of its own.
BLOCK_DOCS, BLOCK_WORDS = 1024, 350_000
#: Terms of the items that are bounded together, and that one pass over the index looks for.
GROUP_TERMS, PASS_TERMS = 8192, 500_000
#: Rows of a batch that the index hands to Spark.
FIELDS = {
    "docs": pa.int64(), "terms": pa.int64(), "ids": pa.binary(), "lengths": pa.binary(), "vocabulary": pa.binary(),
    "frequencies": pa.binary(), "sizes": pa.binary(), "places": pa.binary(), "counts": pa.binary(), "signature": pa.binary(),
}


def _rows(terms: np.ndarray, level: int, width: int) -> Iterator[np.ndarray]:
    """The signature's rows that belong to each term at a level."""
    for turn in range(HASHES):
        yield (mix(terms + np.uint64(HASHES * level + turn)) % np.uint64(width)).astype(np.int64)


def _block(docs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """One row of the index from ids and word hashes."""
    lengths = np.array([len(h) for _, h in docs])
    vocabulary, place = np.unique(np.concatenate([h for _, h in docs]), return_inverse=True)
    entry, count = np.unique(np.repeat(np.arange(len(docs)), lengths) * len(vocabulary) + place, return_counts=True)
    doc, place = np.divmod(entry, len(vocabulary))
    reached = [count >= level for level in LEVELS]
    width = WIDTH * int(np.bincount(doc, weights=sum(r.astype(int) for r in reached)).max())
    bits = np.zeros((width, len(docs)), dtype=bool)
    for level, r in enumerate(reached):
        for row in _rows(vocabulary[place[r]], level, width):
            bits[row, doc[r]] = True
    values = [
        len(docs), int(lengths.sum()), np.array([i for i, _ in docs], dtype=np.int64).tobytes(), lengths.astype(np.int64).tobytes(),
        vocabulary.tobytes(), np.bincount(place).astype(np.int32).tobytes(), np.bincount(doc).astype(np.int32).tobytes(),
        place.astype(np.int32).tobytes(), count.astype(np.int32).tobytes(), np.packbits(bits, axis=1).tobytes(),
    ]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, FIELDS.values())], list(FIELDS))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[int, np.ndarray]]] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            h = words(text.as_py(), LETTERS)[0]
            if not len(h):
                continue
            # Lengths within a factor of two share a block.
            same = held.setdefault(len(h).bit_length(), [])
            same.append((doc_id, h))
            if len(same) == BLOCK_DOCS or len(same) * len(h) >= BLOCK_WORDS:
                yield _block(held.pop(len(h).bit_length()))
    for same in held.values():
        yield _block(same)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored search index of ``doc_id, text``, one row for each block of documents.

    Documents without terms and rows without ``doc_id`` aren't in it.
    """
    kinds = ", ".join(f"{name} {'long' if kind == pa.int64() else 'binary'}" for name, kind in FIELDS.items())
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(_blocks, kinds), "search_index")


def _terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique(words(text, LETTERS)[0]).view(np.int64))


def _holding(asked: np.ndarray):
    """How many documents of each block hold the terms ``asked``, by their places there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked), dtype=np.int64)
        for batch in batches:
            for vocabulary, frequencies in zip(batch.column("vocabulary"), batch.column("frequencies")):
                at, known = _find(np.frombuffer(vocabulary.as_py(), np.uint64), asked)
                total[known] += np.frombuffer(frequencies.as_py(), np.int32)[at[known]]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    return run


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted table that isn't empty, and whether they are there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class Block:
    """A row of the index, ready to be searched."""

    def __init__(self, row: dict, docs: int, terms: int):
        def read(name, kind):
            return np.frombuffer(row[name], kind)

        self.ids, self.vocabulary, self.count = read("ids", np.int64), read("vocabulary", np.uint64), read("counts", np.int32)
        self.signature = read("signature", np.uint8).reshape(-1, -(-len(self.ids) // 8))
        self.entry = np.repeat(np.arange(len(self.ids)), read("sizes", np.int32)) * len(self.vocabulary) + read("places", np.int32)
        self.norm = 20 * (50 + 50 * read("lengths", np.int64) * docs // terms)
        # What a term adds at most, for each unit of its weight, when its count reaches a level.
        most = [1e9 * (c - 1) / (1000 * (c - 1) + self.norm) for c in LEVELS[1:]] + [np.full(len(self.ids), 1e6)]
        self.steps = np.diff(np.array([np.zeros(len(self.ids)), *most]), axis=0).astype(np.float32)

    def shares(self, terms: np.ndarray) -> np.ndarray:
        """Upper bounds of what each term adds to each document's score, for each unit of its weight."""
        out = np.zeros((len(terms), len(self.ids)), dtype=np.float32)
        for level, step in enumerate(self.steps):
            rows = [self.signature[r] for r in _rows(terms, level, len(self.signature))]
            out += np.unpackbits(np.bitwise_and.reduce(rows), axis=1, count=len(self.ids)) * step
        return out


class Asked:
    """A group of items, and the best documents found for each so far."""

    def __init__(self, items: list[tuple[object, np.ndarray]], weight_of: dict[int, int], top: int):
        self.names, self.top = [i for i, _ in items], top
        self.terms, self.place = np.unique(np.concatenate([t for _, t in items]), return_inverse=True)
        self.item = np.repeat(np.arange(len(items)), [len(t) for _, t in items])
        self.weight = np.array([weight_of.get(t, 0) for t in self.terms.tolist()], dtype=np.int64)
        self.best = np.zeros((3, 0), dtype=np.int64)  # item, score, document
        self.least = np.ones(len(items), dtype=np.int64)

    def search(self, block: Block) -> None:
        at, known = _find(block.vocabulary, self.terms)
        use = known[self.place]
        if not use.any():
            return
        place, item = self.place[use], self.item[use]
        items, start = np.unique(item, return_index=True)
        size = np.diff(np.append(start, len(item)))
        share = np.zeros((len(self.terms), len(block.ids)), dtype=np.float32)
        share[known] = block.shares(self.terms[known]) * self.weight[known, None]
        bound = np.array([share[place[a : a + n]].sum(axis=0) for a, n in zip(start, size)]) * 1.0001

        def score(row: np.ndarray, doc: np.ndarray) -> None:
            ends = np.cumsum(size[row])
            term = place[np.arange(ends[-1]) + np.repeat(start[row] - ends + size[row], size[row])]
            doc_of = np.repeat(doc, size[row])
            entry, held = _find(block.entry, doc_of * len(block.vocabulary) + at[term])
            n = np.where(held, block.count[entry], 0).astype(np.int64)
            parts = self.weight[term] * (1_000_000_000 * n // (1000 * n + block.norm[doc_of]))
            self._keep(items[row], np.add.reduceat(parts, ends - size[row]), block.ids[doc])

        # The most promising documents first; what they score excludes most others.
        first = np.zeros(bound.shape, dtype=bool)
        if bound.shape[1] > self.top:
            np.put_along_axis(first, np.argpartition(-bound, self.top, axis=1)[:, : self.top], True, axis=1)
        for turn in (first, ~first):
            row, doc = np.nonzero(turn & (bound >= self.least[items, None]))
            for a in range(0, len(row), 20_000):
                score(row[a : a + 20_000], doc[a : a + 20_000])

    def _keep(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        new = np.stack([item, score, doc])[:, score >= self.least[item]]
        both = np.concatenate([self.best, new], axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.best = both[:, rank < self.top]
        last = both[:, rank == self.top - 1]
        self.least[last[0]] = last[1]


def _search(groups: list[Asked], docs: int, terms: int, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0], docs, terms)
                for group in groups:
                    group.search(block)
        for group in groups:
            item, score, doc = group.best
            names = pa.array([group.names[i] for i in item.tolist()], kind)
            yield pa.RecordBatch.from_arrays([names, pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return run


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``doc_id, text`` for each of ``item_id, text``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    in ASCII lower case. A term that ``f`` of ``N`` documents hold weighs
    ``w = floor(1000 * ln((2N + 2) / (2f + 1)))``. A document in which it occurs
    ``c`` times gains ``w * (10^9 * c div (1000 * c + 20 * m))``, ``m`` being 50
    plus 50 times the document's number of terms by the mean number. Only scores
    above 0 are listed, equal ones by ascending ``doc_id``.

    Texts that are NULL or hold no terms are found by nothing and don't count;
    neither do rows without ``doc_id``. Repeated rows are documents of their own.
    Items without terms or ``item_id`` find nothing; rows that share an
    ``item_id`` are one item. Other columns are ignored.

    Tasks keep the best documents of each item, so what is shuffled doesn't
    grow with the number of matches. Items are searched for in passes over the
    index, each with at most about ``PASS_TERMS`` terms.
    """
    spark = docs.sparkSession
    name = items.schema["item_id"].dataType
    index = build_index(docs)
    terms_of = F.pandas_udf(_terms, "array<long>")
    asked = stored(
        items.where("item_id IS NOT NULL AND text IS NOT NULL")
        .select("item_id", F.explode(terms_of(F.col("text").cast("string"))).alias("term")).distinct(),
        "search_terms",
    )
    total = index.agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).first()
    found = spark.createDataFrame([], f"item_id {name.simpleString()}, doc_id long, score long")
    kind = found.toArrow().schema.field("item_id").type
    passes = -(-asked.count() // PASS_TERMS) if total.docs else 0
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).groupBy("item_id").agg(F.collect_list("term").alias("terms"))
        rows = [(r.item_id, np.array(r.terms, dtype=np.int64).view(np.uint64)) for r in part.collect()]
        if not rows:
            continue
        terms = np.unique(np.concatenate([t for _, t in rows]))
        held = index.select("vocabulary", "frequencies").mapInArrow(_holding(terms), "term long, docs long")
        weight_of = {
            int(terms[r.term]): math.floor(1000 * math.log((2 * total.docs + 2) / (2 * r.docs + 1)))
            for r in held.groupBy("term").agg(F.sum("docs").alias("docs")).collect()
        }
        groups, size = [[]], 0
        for row in rows:
            if groups[-1] and size + len(row[1]) > GROUP_TERMS:
                groups.append([])
                size = 0
            groups[-1].append(row)
            size += len(row[1])
        run = _search([Asked(g, weight_of, top) for g in groups], total.docs, total.terms, kind)
        found = found.unionByName(stored(index.mapInArrow(run, found.schema), "search_hits"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
