"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.tokenizing import encoder, tokenizer_file
from classpulse.session import stored


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        last = np.array([end_id], dtype="<u4").tobytes()
        encode = encoder(path).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    n = len(cut) // 4
                    rows.append((part, int(seen[n]), doc_id, piece, at // 4, n, cut))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=["part", "turn", "doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return run


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of ``doc_id, text`` with ``end_id`` behind each document, cut to at most ``capacity`` ids.

    Returns ``part, turn, doc_id, piece, start, length, ids``: ``ids`` are
    little-endian unsigned 32-bit integers; ``part`` and ``turn`` number the
    pieces of one length, as ``pack`` needs them. Stored once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(
        texts.mapInPandas(
            _pieces(tokenizer_file(tokenizer), capacity, end_id),
            "part int, turn long, doc_id long, piece int, start long, length long, ids binary",
        ),
        "pieces",
    )


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Pack ``counts[length]`` pieces of each length; rows of ``length, first turn, first sequence, offset``.

    Pieces of one length are interchangeable, so the sorted pieces and gaps are
    swept as runs: the longest pieces first look up the smallest gap that holds
    them, fill the sequences of that gap in order, and leave smaller gaps for
    the next sweep; what finds no gap opens new sequences. The result is that of
    best fit decreasing piece by piece. A row stands for as many pieces and
    sequences as there are until the next first turn of its length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed: list[tuple[int, int, int, int]] = []
    opened = 0

    def leave(gap: int, first: int, end: int) -> None:
        if gap and end > first:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, end))

    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        left, turn = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, end = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                end = opened = opened + -(-left // (capacity // length))
            fits = gap // length
            full = min(end - first, left // fits)
            for k in range(fits if full else 0):
                placed.append((length, turn, first, capacity - gap + k * length))
                turn += full
            leave(gap - fits * length, first, first + full)
            left -= full * fits
            if full < end - first:
                for k in range(left):
                    placed.append((length, turn, first + full, capacity - gap + k * length))
                    turn += 1
                if left:
                    leave(gap - left * length, first + full, first + full + 1)
                leave(gap, first + full + bool(left), end)
                left = 0
    return np.array(placed, dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every row of ``token_pieces`` in a sequence: adds ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` ids and have no gaps before their end.
    Only the number of pieces of each length, at most ``capacity`` numbers,
    reaches the driver, whatever the size of the corpus.
    """
    runs = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "runs")
    counts = {r.length: r.n for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, turn: pd.Series) -> pd.DataFrame:
        rows = shared.value
        key = rows[:, 0] * 2**48 + rows[:, 1]
        at = np.searchsorted(key, length.to_numpy() * 2**48 + turn.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": rows[at, 2] + turn.to_numpy() - rows[at, 1], "offset": rows[at, 3]})

    placed = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("turn") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "turn")], "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, a row for each piece.

    NULL and empty texts are one piece that holds only the end id. Documents
    longer than ``capacity`` are cut; no other is. Rows without ``doc_id`` and
    repeated rows are packed like any other; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
