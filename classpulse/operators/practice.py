"""Practice plans: words that train a student's weakest phonemes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import stored


def choices(phonemes: Column, most: int) -> Column:
    """All ways to choose 1 to ``most`` of the distinct ``phonemes``, each as a sorted array."""
    none = F.array(F.array().cast("array<string>"))
    longer = lambda found, p: F.concat(found, F.transform(F.filter(found, lambda c: F.size(c) < most), lambda c: F.concat(c, F.array(p))))
    return F.filter(F.aggregate(F.array_sort(F.array_distinct(phonemes)), none, longer), lambda c: F.size(c) > 0)


def ranked_words(sets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The best words for each set of weak phonemes: ``weak, place, word, covered``.

    ``sets`` has distinct sorted ``weak`` arrays and how many words each ``needs``; it
    is read several times. Words that cover more of the set come first, then those
    of fewer phonemes, then by the alphabet.

    Words are listed once for each choice of phonemes that they contain, not once
    for each set. A set's first words are among the first of the lists of its own
    choices: whatever precedes a word in the list of all that it covers precedes
    it in the set's ranking, too. So work grows with the lexicon and the words
    needed, not with their product; it does grow steeply with the size of sets,
    which should have a handful of phonemes.
    """
    most = sets.agg(F.max(F.size("weak"))).first()[0] or 0
    wanted = sets.select("weak", "needs", F.explode(choices(F.col("weak"), most)).alias("choice"))
    lengths = wanted.groupBy("choice").agg(F.max("needs").alias("length"))
    listed = lexicon.select("word", F.size("phonemes").alias("sounds"), F.explode(choices(F.col("phonemes"), most)).alias("choice"))
    # Counts by size tell how many phonemes the last word of each list can have, so only few words are sorted.
    sizes = listed.join(F.broadcast(lengths), "choice").groupBy("choice", "length", "sounds").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("choice").orderBy("sounds")) - F.col("n")
    ends = sizes.withColumn("before", before).where("before < length").groupBy("choice", "length").agg(F.max("sounds").alias("longest"))
    order = Window.partitionBy("choice").orderBy("sounds", "word")
    short = listed.join(F.broadcast(ends), "choice").where("sounds <= longest")
    lists = short.withColumn("at", F.row_number().over(order)).where("at <= length").select("choice", "word", "sounds", "at")
    covered = (
        wanted.join(lists, "choice").where("at <= needs")
        .groupBy("weak", "needs", "word", "sounds").agg(F.max(F.size("choice")).alias("covered"))
    )
    best = Window.partitionBy("weak").orderBy(F.desc("covered"), "sounds", "word")
    return covered.withColumn("place", F.row_number().over(best)).where("place <= needs").select("weak", "place", "word", "covered")


def practice_plan(weakest: DataFrame, lexicon: DataFrame, practised: DataFrame, n: int = 10) -> DataFrame:
    """For each student the ``n`` best words not practised yet: ``userid, rank, word, covered``.

    ``weakest`` has a row for each student's weak phoneme (``userid, phonetic``),
    ``lexicon`` distinct words with their phoneme sets, ``practised`` any ``userid,
    text``. A text counts as practised if it equals the word exactly.

    Students with the same weak phonemes share one ranked list. A student meets
    as many of its first words as ``n`` and those practised, row by row, so
    neither a long list nor a busy student is ever held as one value.
    """
    done = stored(
        practised.select("userid", F.col("text").alias("word")).join(lexicon.select("word"), "word", "left_semi").distinct(),
        "practised_words",
    )
    students = stored(
        weakest.groupBy("userid").agg(F.array_sort(F.collect_set("phonetic")).alias("weak"))
        .join(done.groupBy("userid").agg(F.count(F.lit(1)).alias("done")), "userid", "left")
        .select("userid", "weak", (F.coalesce("done", F.lit(0)) + n).cast("int").alias("needs")),
        "weak_phonemes",
    )
    words = ranked_words(students.groupBy("weak").agg(F.max("needs").alias("needs")), lexicon)
    met = students.select("userid", "weak", F.explode(F.sequence(F.lit(1), "needs")).alias("place")).join(words, ["weak", "place"])
    first = Window.partitionBy("userid").orderBy("place")
    return (
        met.join(done, ["userid", "word"], "left_anti")
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
        .select("userid", "rank", "word", "covered")
    )
