"""Spelling variants of a corpus: words one edit apart, by asymmetric q-chunks.

A word contributes its two halves, each with its place. Another word one edit
away keeps one of them whole, shifted by at most one place, and contributes its
grams of that size. Words that meet are compared exactly. Where very many words
share a half, the other half is cut again until few enough are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.session import stored

#: Words that may meet at one chunk before the rest of them is cut again.
CROWD = 500
#: Letters of the Latin alphabets of Western Europe.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs_of_letters(text: Column) -> Column:
    """All maximal runs of letters in a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def frequent_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The distinct values of column ``word`` that are long and frequent enough, with their number ``n``."""
    long = words.where(F.char_length("word") >= least_letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the key that a word shares with those equal to it outside the gap ``a..b``.

    ``size`` is the length of the word that was cut; in a word shorter by one,
    what follows the gap starts one place earlier.
    """
    rest = "substring(word, b + 1 - size + length(word))"
    return rows.withColumn("key", F.expr(f"xxhash64(size, a, b, substring(word, 1, a), {rest})"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` that one inserted, deleted or replaced character turns into each other.

    Returns ``word, n, other, other_n`` with every pair in both orders.
    """
    sides = F.explode(F.expr(
        "array(struct(length(word) AS size, true AS cut), struct(length(word) AS size, false AS cut), struct(length(word) + 1 AS size, false AS cut))"
    ))
    rows = words.select("word", "n", sides.alias("s")).select("word", "n", "s.*", F.lit(0).alias("a"), F.col("s.size").alias("b"))
    pairs = words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    while True:
        # The gap is halved: one of its halves is the chunk that joins, the other is left as the gap.
        halves = F.explode(F.expr("array(struct(a, (a + b) div 2 AS b), struct((a + b) div 2 AS a, b))")).alias("g")
        rows = stored(_keyed(rows.select("word", "n", "size", "cut", halves).select("word", "n", "size", "cut", "g.*")), "chunks")
        crowded = rows.where("b - a > 1").groupBy("key").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") > CROWD).select("key")
        crowded = stored(crowded, "crowded_chunks")
        few = rows.join(crowded, "key", "left_anti")
        x = few.where("cut").select("key", "word", "n")
        y = few.where("NOT cut").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
        # Words of one length meet in both roles; one order is enough.
        apart = "(length(other) < length(word) OR other < word) AND levenshtein(word, other, 1) = 1"
        pairs = pairs.unionByName(stored(x.join(y, "key").where(apart).drop("key"), "near_words"))
        if crowded.isEmpty():
            break
        rows = rows.join(crowded, "key", "left_semi").drop("key")
    once = pairs.distinct()
    return once.unionByName(once.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: ``word, root``. Each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group the distinct words of ``word, n``: ``word, form, root, n, n_near, form_n``.

    Words are near if one inserted, deleted or replaced character turns one into
    the other; ``n_near`` counts a word's near words. ``form`` is the near word
    of largest ``n`` (of equal ones the smallest), ``form_n`` its ``n``; both are
    NULL unless that is at least ``times`` the word's own ``n``. ``root`` is the
    end of the chain of forms, or the word itself. Rows without ``word`` or
    ``n`` are left out; words must not repeat, as ``frequent_words`` ensures.
    Other columns are ignored. ``times`` must exceed 1, so that chains end.
    """
    if times <= 1:
        raise ValueError("times must exceed 1")
    known = stored(words.where("word IS NOT NULL AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = near_pairs(known)
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = stored(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "near_counts")
    judged = known.join(near, "word", "left").withColumn("is_form", F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False)))
    judged = stored(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("best.word")).alias("form"),
            F.when(F.col("is_form"), -F.col("best.n")).alias("form_n"),
        ),
        "judged_words",
    )
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n"
    )
