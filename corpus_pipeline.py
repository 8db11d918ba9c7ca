"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import decontamination, near_duplicates, packing, quality, toxicity
from classpulse.llm.jobs import table
from classpulse.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on all labels, doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, table(spark, source_dir, "labels"), F.lit(True)))


def without_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, doesn't reject."""
    return quality.drop_poor(docs, quality.train_quality(docs, table(spark, source_dir, "labels"), F.lit(True)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text, with those passages cut."""
    return decontamination.remove_benchmark(docs, table(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 2,048 token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
