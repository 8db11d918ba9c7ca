"""Word pairs that differ in a single sound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.constants import ARTICLE_IPA, ARTICLE_TOKEN
from classpulse.functions.text_rules import ascii_letters_lower
from classpulse.operators.lexicon import ipa_symbols
from classpulse.session import stored


def spoken_words(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The distinct words of ``texts`` that the dictionary knows, with each pronunciation: ``word, ipa``.

    A word is the ASCII letters between two spaces, in lower case. ``a`` is a schwa.
    """
    parts = texts.select(F.explode(F.split("text", " ")).alias("part"))
    words = parts.select(ascii_letters_lower(F.col("part")).alias("word")).where("word <> ''").distinct()
    spoken = dictionary.where((F.col("variant") == 0) & (F.col("word") != ARTICLE_TOKEN)).select("word", ipa_symbols(F.col("phones")).alias("ipa"))
    article = words.where(F.col("word") == ARTICLE_TOKEN).select("word", F.array(F.lit(ARTICLE_IPA)).alias("ipa"))
    return words.join(spoken, "word").unionByName(article).distinct()


def minimal_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``word, ipa`` with equally many sounds and one different: ``word_a, word_b, position, phoneme_a, phoneme_b``.

    Each pronunciation is filed under its sounds with one of them left open, once
    for every position. Two words share such a key exactly if they differ there
    at most, so a word meets only its partners and its homophones.
    """
    opened = F.expr("concat_ws(' ', transform(ipa, (sound, i) -> if(i = position, '_', sound)))")
    keys = stored(
        words.select("word", "ipa", F.posexplode("ipa").alias("position", "phoneme")).select("word", "position", "phoneme", opened.alias("frame")),
        "sound_frames",
    )
    a, b = (keys.select("frame", "position", F.col("word").alias(f"word_{x}"), F.col("phoneme").alias(f"phoneme_{x}")) for x in "ab")
    return (
        a.join(b, ["frame", "position"]).where("word_a < word_b AND phoneme_a <> phoneme_b")
        .select("word_a", "word_b", "position", "phoneme_a", "phoneme_b").distinct()
    )
