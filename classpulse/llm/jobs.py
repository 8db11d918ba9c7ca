"""Corpus jobs: each reads tables from a folder and returns a digest of an operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import (
    decontamination,
    embedding_duplicates,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    ranked_search,
    token_store,
    toxicity,
    web_archive,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 by which documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), shingle_words=4, percent=80)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and digests of the items found and of the text without them."""
    judged = decontamination.decontaminate(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return embedding_duplicates.embedding_duplicates(table(spark, source_dir, "embeddings"), 0.98)


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence that each document is, and those that it names in a line."""
    return license_scan.scan_licenses(table(spark, source_dir, "documents"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = table(spark, source_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, source_dir, "labels"), fold(5) != 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold", "toxic"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in sequences of 2,048 token ids."""
    return packing.pack_documents(table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to web archives and read back in chunks, of which the last has the payload's size and digest."""
    files = web_archive.write_archives(table(spark, source_dir, "pages"))
    return web_archive.read_archives(spark, files).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", (F.col("chunk_no") + 1).alias("n_chunks")
    )


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of documents written to compact files and read back."""
    files = token_store.write_tokens(table(spark, source_dir, "documents"))
    return token_store.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(table(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs = table(spark, source_dir, "documents")
    model = quality.train_quality(docs, table(spark, source_dir, "labels"), fold(4) != 2)
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked_search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data each document holds, where it lies, and a digest of the text without it."""
    found = personal_data.find_personal_data(table(spark, source_dir, "documents"))
    base = _of_kinds(*personal_data.BASE_KINDS)
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )
