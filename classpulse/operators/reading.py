"""Article recommendations from what readers of the same articles also read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import stored

#: Articles of one reader that are paired with each other in one group.
SHELF = 200


def distinct_reads(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Each ``user_id, article_id`` of the clicks once, for articles listed in ``articles``."""
    reads = clicks.where("user_id IS NOT NULL AND article_id IS NOT NULL").select("user_id", "article_id").distinct()
    return reads.join(articles.select("article_id").distinct(), "article_id", "left_semi").select("user_id", "article_id")


def article_readers(reads: DataFrame) -> DataFrame:
    """How many have read each article, and which of them has read the most articles: ``article_id, readers, keenest``."""
    read = reads.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return reads.join(read, "user_id", "left").groupBy("article_id").agg(F.count(F.lit(1)).alias("readers"), F.max_by("user_id", "n").alias("keenest"))


def shared_readers(reads: DataFrame, readers: DataFrame) -> DataFrame:
    """How many readers each two articles share: ``a, b, a_readers, b_readers, both``, where ``a`` has fewer readers.

    Two articles with several common readers also share one who isn't ``a``'s
    ``keenest`` reader. So nobody's articles are paired for the ``a`` of which
    they are the keenest reader; that reader is looked up once for each pair
    that others made. Someone who has read very much thus makes few pairs that
    nobody else has. Where ``keenest`` is NULL, all readers make pairs.

    A reader's articles are dealt to shelves of about ``SHELF``, and each two
    shelves meet in a group of their own. So the pairs of someone who has read
    very much are spread over many tasks, and no group exceeds two shelves.
    """
    known = reads.join(readers, "article_id").withColumn("pairs", ~F.col("user_id").eqNullSafe(F.col("keenest")))
    shelves = known.groupBy("user_id").agg(
        F.greatest(F.ceil(F.count_if("pairs") / SHELF), F.lit(1)).cast("int").alias("a_shelves"),
        F.ceil(F.count(F.lit(1)) / SHELF).cast("int").alias("b_shelves"),
    )
    dealt = known.join(shelves.where("b_shelves > 1"), "user_id", "left").fillna(1, ["a_shelves", "b_shelves"])
    left = dealt.where("pairs").select(
        "user_id", F.col("article_id").alias("a"), F.col("readers").alias("a_readers"), "keenest",
        F.expr("pmod(xxhash64(article_id), a_shelves)").alias("i"), F.explode(F.expr("sequence(0L, b_shelves - 1L)")).alias("j"),
    )
    right = dealt.select(
        "user_id", F.col("article_id").alias("b"), F.col("readers").alias("b_readers"),
        F.explode(F.expr("sequence(0L, a_shelves - 1L)")).alias("i"), F.expr("pmod(xxhash64(article_id), b_shelves)").alias("j"),
    )
    pairs = left.join(right, ["user_id", "i", "j"]).where("a_readers < b_readers OR a_readers = b_readers AND a < b")
    others = pairs.groupBy("a", "b", "a_readers", "b_readers", "keenest").agg(F.count(F.lit(1)).alias("others"))
    keen = reads.select(F.col("user_id").alias("keenest"), F.col("article_id").alias("b"), F.lit(1).alias("keen"))
    return others.join(keen, ["keenest", "b"], "left").select("a", "b", "a_readers", "b_readers", (F.col("others") + F.coalesce("keen", F.lit(0))).alias("both"))


def similar_articles(reads: DataFrame, neighbours: int = 20, least_shared: int = 2) -> DataFrame:
    """The ``neighbours`` most similar articles of each article: ``article_id, near`` (structs of ``similarity, article_id``).

    The similarity of two articles is the number of parents who read both,
    divided by those who read at least one. Articles that share fewer than
    ``least_shared`` readers aren't neighbours; ties go to the smaller id.
    """
    readers = stored(article_readers(reads), "article_readers")
    if least_shared < 2:  # a pair that only the keenest reader has counts, too
        readers = readers.withColumn("keenest", F.lit(None).cast(readers.schema["keenest"].dataType))
    scored = shared_readers(reads, readers).where(F.col("both") >= least_shared).select(
        "a", "b", (F.col("both") / (F.col("a_readers") + F.col("b_readers") - F.col("both"))).alias("similarity")
    )
    # Both directions come from one row, so the pairs are counted once.
    ends = F.explode(F.array(F.struct(F.col("a").alias("article_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("article_id"), F.col("a").alias("other"))))
    best = Window.partitionBy("article_id").orderBy(F.desc("similarity"), "other")
    ranked = scored.select("similarity", ends.alias("e")).select("e.*", "similarity").withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= neighbours).groupBy("article_id").agg(
        F.collect_list(F.struct("similarity", F.col("other").alias("article_id"))).alias("near")
    )


def recommend_articles(reads: DataFrame, top: int = 10, neighbours: int = 20, least_shared: int = 2) -> DataFrame:
    """Unread articles for each reader: ``user_id, rank, article_id, score``.

    ``reads`` has each ``user_id, article_id`` once. Candidates are the
    neighbours of the articles that a parent has read; ``score`` is the greatest
    similarity by which one was found. The ``top`` of them are kept, ties by
    article id. A popular article meets its neighbours as one row, so the
    join's reading side can be split; scores are combined before they are shuffled.
    """
    reads = stored(reads, "reads")
    near = stored(similar_articles(reads, neighbours, least_shared), "similar_articles")
    found = (
        reads.join(near, "article_id").select("user_id", F.explode("near").alias("n"))
        .groupBy("user_id", F.col("n.article_id").alias("article_id")).agg(F.max("n.similarity").alias("score"))
        .join(reads, ["user_id", "article_id"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "article_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("user_id", "rank", "article_id", "score")
