"""Training on every labelled document: tasks learn from shards of them, and what they learned is averaged."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.session import stored

#: Documents of a shard, about: so many are learned from in a row before models are averaged.
SHARD = 4096
#: Places to which ids are hashed to find labels without a join.
PLACES = 1 << 26
#: Bytes of a bitmap that Spark builds.
PART = 4096
#: Marks of documents besides labels 0 and 1: without one, and not known without a join.
NO_LABEL, OPEN = 2, 3


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """Every document with a label of 0 or 1: ``doc_id, text, lang, label``.

    ``labels`` has ``doc_id`` and the column ``label``; only its rows that meet
    ``learn`` are used. Most texts get their label where they are read. Only
    those that ``_with_labels`` leaves open are moved to a join.
    """
    known = labels.where(learn & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text", lang.alias("lang"))
    found = _with_labels(texts, known)
    return found.where("label IN (0, 1)").unionByName(found.where(F.col("label") == OPEN).drop("label").join(known, "doc_id"))


def _with_labels(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` with ``label``: 0, 1, ``NO_LABEL``, or ``OPEN`` where only a join can tell.

    Ids are hashed to ``PLACES`` places, and a bitmap for each label and for
    none marks the places taken. A place that is marked once tells the label of
    all its ids; those with several marks, or with several labels for one id,
    are open. The bitmaps take a few megabytes at most for any number of ids, so
    they are sent to the texts; Spark reads them without Python workers.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    part, bit = F.floor(place / (8 * PART)).alias("part"), (place % (8 * PART)).alias("bit")
    each = known.groupBy("doc_id").agg(F.min("label").alias("label"), F.count(F.lit(1)).alias("n"))
    marks = F.when(F.col("n") == 1, F.array("label")).when(F.col("n") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(NO_LABEL)))
    marked = texts.select("doc_id").join(each, "doc_id", "left").select(part, bit, F.explode(marks).alias("mark")).repartition("part")
    kinds = range(NO_LABEL + 1)
    bitmaps = stored(marked.groupBy("part").agg(*[F.expr(f"bitmap_construct_agg(bit) FILTER (WHERE mark = {m})").alias(f"marks{m}") for m in kinds]), "label_places")
    taken = [f"getbit(int(conv(hex(substring(marks{m}, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8))" for m in kinds]
    label = F.expr(f"CASE WHEN {' + '.join(taken)} = 1 THEN {' + '.join(f'{m} * {t}' for m, t in enumerate(taken))} ELSE {OPEN} END")
    return texts.select("*", part, bit).join(F.broadcast(bitmaps), "part").select(*texts.columns, label.cast("int").alias("label"))


def class_sizes(labelled: DataFrame) -> list[int]:
    """How many documents have label 0 and label 1."""
    found = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    return [found.get(0, 0), found.get(1, 0)]


def shards(bags: DataFrame, total: int, name: str) -> DataFrame:
    """``total`` rows of ``doc_id``, ``bag`` and more, stored as rows of about ``SHARD`` structs: ``docs``.

    Shards and the order in them depend on ids and contents alone.
    """
    n = math.ceil(total / SHARD)
    place = F.xxhash64("doc_id", "bag")
    doc = F.struct(place.alias("place"), *[c for c in bags.columns if c != "doc_id"])
    dealt = bags.select(F.pmod(place, F.lit(n)).alias("shard"), doc.alias("doc")).repartition(n, "shard")
    return stored(dealt.groupBy("shard").agg(F.array_sort(F.collect_list("doc")).alias("docs")).select("docs"), name)


def summed(rows: DataFrame, work: Callable[[pa.StructArray], np.ndarray], shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the matrices that ``work`` makes of the shards, and for each row the number of shards where it isn't 0.

    Rows are added in Spark, so the driver gets one matrix for any number of
    shards. Sums are rounded to single precision, as their last digits depend on
    the order of adding.
    """
    names = [f"v{i}" for i in range(shape[1])]

    def each(batches):
        for batch in batches:
            for docs in batch.column("docs"):
                made = work(docs.values)
                at = np.flatnonzero(made.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(np.ascontiguousarray(c)) for c in made[at].T)], ["row", *names])

    parts = rows.mapInArrow(each, ", ".join(["row long", *(f"{v} double" for v in names)]))
    total = parts.groupBy("row").agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in names]).toPandas()
    sums, n = np.zeros(shape), np.zeros(shape[0])
    sums[total["row"]], n[total["row"]] = total[names].to_numpy().astype(np.float32), total["n"]
    return sums, n


def averaged(rows: DataFrame, state: np.ndarray, learn: Callable[[np.ndarray, pa.StructArray], None]) -> np.ndarray:
    """``state`` after each shard changed a copy of it by ``learn``: every row is the mean over the shards that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast(state)

    def change(docs: pa.StructArray) -> np.ndarray:
        new = shared.value.copy()
        learn(new, docs)
        return new - shared.value

    sums, n = summed(rows, change, state.shape)
    return state + sums / np.maximum(n, 1)[:, None]
