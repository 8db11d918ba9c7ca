"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are sorted by the grid cells of their leading principal
coordinates and cut into blocks of neighbours. Intervals of that sequence are
joined recursively: pairs of intervals whose boxes are farther apart than the
distance that the similarity allows are skipped with all they contain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.sampling import hashed_sample
from classpulse.operators.components import connected_components
from classpulse.session import stored

#: Vectors of a block.
BLOCK = 1024
#: Parts into which an interval is cut at each step of the recursion.
FAN = 16
#: Leading principal coordinates that order the vectors and bound the boxes.
AXES = 8
#: Vectors from which the principal axes are found; any axes give right results.
AXIS_SAMPLE = 4096


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The unit vectors of a batch in which all have ``size`` components."""
    x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.filter(pa.array(sizes == size))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes of the commonest vector length, from ``AXIS_SAMPLE`` vectors."""
    rows = hashed_sample(vectors, AXIS_SAMPLE, "rep").select("vector").collect()
    if not rows:
        return np.zeros((1, 0))
    sizes = [len(r.vector) for r in rows]
    size = max(set(sizes), key=sizes.count)
    x = np.array([r.vector for r in rows if len(r.vector) == size])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:AXES].T


def _cells(axes: np.ndarray, width: float):
    """Add each vector's grid cells as bytes that sort like the cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_size(batch):
                cells = np.zeros((part.num_rows, 1), dtype=">u2")
                if size == len(axes):
                    cells = (np.floor(_vectors(part, size) @ axes / width) + 32768).astype(">u2")
                yield part.append_column("cell", pa.array([c.tobytes() for c in cells], pa.binary()))

    return run


def _blocks(axes: np.ndarray):
    """Cut sorted vectors into blocks of one label and length, with the box that bounds them."""
    names = ["part", "seq", "label", "size", "ids", "weights", "vectors", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seq, held = TaskContext.get().partitionId(), 0, None

        def block(rows: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal seq
            size = rows.column("size")[0].as_py()
            x = _vectors(rows, size)
            at = x @ axes if size == len(axes) else np.zeros((1, AXES))
            at = np.pad(at, ((0, 0), (0, AXES - at.shape[1])))
            seq += 1
            values = [
                part, seq - 1, rows.column("label")[0].as_py(), size, rows.column("rep").to_numpy().tobytes(),
                rows.column("weight").to_numpy().tobytes(), x.tobytes(), at.min(axis=0).tolist(), at.max(axis=0).tolist(),
            ]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3, *[pa.list_(pa.float64())] * 2]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch if held is None else pa.concat_batches([held, batch])
            key = np.stack([batch.column("label").to_numpy(), batch.column("size").to_numpy()])
            ends = [*(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            at, held = 0, None
            for end in ends:
                while end - at >= BLOCK or at < end < batch.num_rows:
                    yield block(batch.slice(at, min(BLOCK, end - at)))
                    at = min(end, at + BLOCK)
            if at < batch.num_rows:
                held = batch.slice(at)
        if held is not None:
            yield block(held)

    return run


def _near(reach: float) -> str:
    """SQL: the boxes ``a`` and ``b`` share labels and are at most ``reach`` apart."""
    gap = "greatest(0D, a.low[i] - b.high[i], b.low[i] - a.high[i])"
    square = f"aggregate(sequence(0, {AXES - 1}), 0D, (s, i) -> s + {gap} * {gap})"
    return f"a.first <= b.last AND b.first <= a.last AND {square} <= {reach * reach + 1e-9}"


def _joined(pairs: DataFrame, boxes: DataFrame, reach: float) -> DataFrame:
    """Those pairs ``i, j`` whose boxes can hold linked vectors."""
    return (
        pairs.join(boxes.alias("a"), F.col("i") == F.col("a.at")).join(boxes.alias("b"), F.col("j") == F.col("b.at"))
        .where(_near(reach)).select("i", "j")
    )


def near_blocks(blocks: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs ``i <= j`` of block numbers that are not provably distant, by recursion from long intervals."""
    level = blocks.select(
        "at", F.struct("label", "size").alias("first"), F.struct("label", "size").alias("last"), "low", "high"
    )
    levels = [level]
    while count > FAN:
        count = -(-count // FAN)
        level = stored(
            level.groupBy(F.expr(f"at div {FAN}").alias("at")).agg(
                F.min("first").alias("first"), F.max("last").alias("last"),
                F.array(*[F.min(F.col("low")[k]) for k in range(AXES)]).alias("low"),
                F.array(*[F.max(F.col("high")[k]) for k in range(AXES)]).alias("high"),
            ),
            "intervals",
        )
        levels.append(level)
    pairs = _joined(level.select(F.col("at").alias("i"), F.explode(F.sequence("at", F.lit(count - 1).cast("long"))).alias("j")), level, reach)
    for level in reversed(levels[:-1]):
        inner = pairs.select(F.explode(F.expr(f"sequence(i * {FAN}, i * {FAN} + {FAN - 1})")).alias("i"), "j").select(
            "i", F.explode(F.expr(f"sequence(j * {FAN}, j * {FAN} + {FAN - 1})")).alias("j")
        )
        pairs = _joined(inner.where("i <= j"), level, reach)
    return pairs


def _links(similarity: float):
    """Per vector of a pair of blocks: links found there, and the smallest id that they lead to there."""

    def run(rows):
        for r in rows:
            x, y = (np.frombuffer(v, np.float64).reshape(-1, r.size) for v in (r.x, r.y))
            ids, others = np.frombuffer(r.x_ids, np.int64), np.frombuffer(r.y_ids, np.int64)
            linked = x @ y.T >= similarity
            if r.i == r.j:
                np.fill_diagonal(linked, False)
            else:
                counts = np.frombuffer(r.x_weights, np.int64) @ linked
                yield from _roots(linked.T, others, ids, counts)
            yield from _roots(linked, ids, others, linked @ np.frombuffer(r.y_weights, np.int64))

    return run


def _roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray, counts: np.ndarray):
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return
    columns = np.flatnonzero(linked.any(axis=0))
    linked, far = linked[np.ix_(rows, columns)], np.iinfo(np.int64).max
    root, other = ids[rows], others[columns]
    while True:
        other = np.minimum(other, np.where(linked, root[:, None], far).min(axis=0))
        new = np.minimum(root, np.where(linked, other, far).min(axis=1))
        if (new == root).all():
            break
        root = new
    yield from zip(ids[rows].tolist(), counts[rows].tolist(), root.tolist())


def embedding_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link near-duplicate vectors of ``vec_id, embedding, label``: ``vec_id, n_links, component_id, kept``.

    Vectors of one label and length are linked when their cosine, in double
    precision, is at least ``similarity``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest ``vec_id`` that links lead
    to, and the vector with that id is ``kept``. Vectors that are NULL, empty or
    zero or hold a NULL or non-finite component, and rows without a label, are
    linked with nothing. A row without ``vec_id`` also is, has no component and
    is kept. Repeated rows count as separate vectors. Other columns are ignored.

    Equal vectors are searched for once, with their number as weight.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).withColumn(
        "usable",
        F.expr(
            "vec_id IS NOT NULL AND label IS NOT NULL AND coalesce(exists(vector, x -> x <> 0), false)"
            " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        ),
    )
    keyed = rows.withColumn("k1", F.when(F.col("usable"), F.xxhash64("vector"))).withColumn("k2", F.when(F.col("usable"), F.xxhash64(F.lit(1), "vector")))
    classes = stored(
        keyed.where("usable").groupBy("label", "k1", "k2")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    axes = principal_axes(classes)
    reach = math.sqrt(2 - 2 * similarity)
    fields = "label long, rep long, weight long, vector array<double>, size int"
    celled = classes.select("label", "rep", "weight", "vector", "size").mapInArrow(_cells(axes, reach), f"{fields}, cell binary")
    order = ["label", "size", "cell", "rep"]
    cut = stored(
        celled.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _blocks(axes),
            "part int, seq long, label long, size int, ids binary, weights binary, vectors binary, low array<double>, high array<double>",
        ),
        "blocks",
    )
    # A row for each part is all that meets here.
    parts = sorted((r.part, r.n) for r in cut.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    count = sum(n for _, n in parts)
    if not count:
        return _result(keyed, classes.select("label", "k1", "k2", F.lit(0).cast("long").alias("links"), F.col("rep").alias("root")))
    starts = embeddings.sparkSession.createDataFrame(
        [(p, end - n) for (p, n), end in zip(parts, accumulate(n for _, n in parts))], "part int, start long"
    )
    blocks = stored(cut.join(F.broadcast(starts), "part").withColumn("at", F.col("start") + F.col("seq")), "numbered")
    data = blocks.select("at", "ids", "weights", "vectors", "size")
    pairs = stored(near_blocks(blocks, count, reach), "block_pairs")
    met = (
        pairs.join(data.toDF("i", "x_ids", "x_weights", "x", "size"), "i")
        .join(data.drop("size").toDF("j", "y_ids", "y_weights", "y"), "j")
    )
    found = stored(met.rdd.mapPartitions(_links(similarity)).toDF("rep long, links long, root long"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("rep").alias("src"), F.col("root").alias("dst")))
    near = classes.join(links, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "label", "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
        F.coalesce("component", "rep").alias("root"),
    )
    return _result(keyed, near)


def _result(keyed: DataFrame, near: DataFrame) -> DataFrame:
    return keyed.select("vec_id", "label", "k1", "k2").join(near, ["label", "k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
