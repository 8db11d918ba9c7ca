"""Pronouncing dictionary, phrase transcription and the phrase-to-phoneme lexicon.

Transcription is a join: phrases are split into tokens, tokens are looked up
in the dictionary table by exact headword, phones are mapped to IPA through a
literal map, and the tokens are regrouped per phrase in their original order.
No row-at-a-time Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.constants import ARPABET_TO_IPA, ARTICLE_IPA, ARTICLE_TOKEN
from classpulse.functions.text_rules import ascii_letters_lower, lower_ascii, strip_spaces
from classpulse.session import stored


def load_pronouncing_dictionary(lines: DataFrame, col: str = "line") -> DataFrame:
    """Parse dictionary text lines into ``word, variant, phones``.

    Comment lines (``;;;``) and blank lines are skipped. The headword is
    lowercased (A-Z) and loses a trailing ``(n)``, which becomes ``variant``
    (0 without it). Phones lose their stress digits and keep their order.
    """
    line = F.col(col)
    entries = lines.where(line.isNotNull() & ~line.startswith(";;;") & ~line.rlike(r"^\s*$"))
    parts = F.split(line, r"[ \t]+", 2)
    head = F.try_element_at(parts, F.lit(1))
    rest = F.try_element_at(parts, F.lit(2))
    variant = F.regexp_extract(head, r"\((\d+)\)$", 1).try_cast("int")
    phones = F.filter(
        F.transform(F.split(F.coalesce(rest, F.lit("")), r"[ \t]+"),
                    lambda p: F.regexp_replace(p, "[0-9]", "")),
        lambda p: p != F.lit(""),
    )
    return entries.select(
        lower_ascii(F.regexp_replace(head, r"\(\d+\)$", "")).alias("word"),
        F.coalesce(variant, F.lit(0)).alias("variant"),
        phones.alias("phones"),
    )


def _split_tokens(phrases: DataFrame, col: str) -> DataFrame:
    """``text, pos, token, marked``: the phrase without double quotes, split on single spaces.

    ``token`` keeps a part's ASCII letters; ``marked`` also keeps its
    apostrophes and hyphens (``we'll``, ``t-shirt``), both lowercased.
    """
    parts = F.split(F.regexp_replace(F.col(col), '"', ""), " ")
    return phrases.select(
        F.col(col).alias("text"), F.posexplode(parts).alias("pos", "part")
    ).select(
        "text", "pos",
        ascii_letters_lower(F.col("part")).alias("token"),
        lower_ascii(F.regexp_replace(F.col("part"), r"[^A-Za-z'-]", "")).alias("marked"),
    )


def _with_marks(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """Use the marked spelling of a token where the dictionary knows it."""
    known = entries.select(F.col("word").alias("marked")).distinct().withColumn("_known", F.lit(True))
    return tokens.join(known, "marked", "left").withColumn(
        "token", F.when(F.col("_known"), F.col("marked")).otherwise(F.col("token"))
    ).drop("_known")


def lookup_pronunciations(
    phrases: DataFrame,
    dictionary: DataFrame,
    col: str = "text",
    all_variants: bool = False,
    keep_marks: bool = False,
) -> DataFrame:
    """Every token of every phrase with its dictionary pronunciations.

    ``text, pos, token, variant, phones``; a token without an entry gives one
    row with NULL ``variant`` and ``phones``. Only variant 0 is used unless
    ``all_variants``. Tokens are letters only (``we'll`` reads as ``well``)
    unless ``keep_marks``, which first tries the spelling with apostrophes and
    hyphens.
    """
    tokens = _split_tokens(phrases, col)
    if keep_marks:
        tokens = _with_marks(tokens, dictionary)
    tokens = tokens.where(F.col("token") != "")
    entries = dictionary if all_variants else dictionary.where(F.col("variant") == 0)
    entries = entries.select(F.col("word").alias("token"), "variant", "phones")
    return tokens.join(entries, "token", "left").select("text", "pos", "token", "variant", "phones")


def ipa_symbols(phones: Column) -> Column:
    """Map ARPAbet phones one at a time to IPA; unknown phones are dropped."""
    pairs = [F.lit(x) for kv in ARPABET_TO_IPA.items() for x in kv]
    table = F.create_map(*pairs)
    mapped = F.transform(F.coalesce(phones, F.array().cast("array<string>")),
                         lambda p: F.try_element_at(table, p))
    return F.filter(mapped, lambda s: s.isNotNull())


def transcribe_ipa(
    phrases: DataFrame, dictionary: DataFrame, col: str = "text", keep_marks: bool = False
) -> DataFrame:
    """Each distinct phrase's ordered IPA sequence: ``text, ipa`` (repeats kept).

    The token ``a`` is a schwa; any other token uses its variant-0 phones;
    unknown tokens contribute nothing, so a phrase of unknown words has an
    empty sequence. A NULL phrase gives no row. ``keep_marks`` is as in
    :func:`lookup_pronunciations`.
    """
    tokens = _split_tokens(phrases.select(col).distinct(), col)
    if keep_marks:
        tokens = _with_marks(tokens, dictionary.where(F.col("variant") == 0))
    key = F.when(
        (F.col("token") != "") & (F.col("token") != F.lit(ARTICLE_TOKEN)), F.col("token")
    )
    entries = dictionary.where(F.col("variant") == 0).select(
        F.col("word").alias("dict_word"), "phones"
    )
    looked = tokens.join(entries, key == F.col("dict_word"), "left")
    syms = (
        F.when(F.col("token") == F.lit(ARTICLE_TOKEN), F.array(F.lit(ARTICLE_IPA)))
        .otherwise(ipa_symbols(F.col("phones")))
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("pos"), syms.alias("syms"))))
    return looked.groupBy("text").agg(
        F.flatten(F.transform(ordered, lambda x: x["syms"])).alias("ipa")
    )


def phrase_word(text: Column) -> Column:
    """The lexicon key of a phrase: double quotes removed, edge spaces trimmed."""
    return strip_spaces(F.regexp_replace(text, '"', ""))


def build_phoneme_lexicon(
    phrases: DataFrame, dictionary: DataFrame, col: str = "text", keep_marks: bool = False
) -> DataFrame:
    """``word, phonemes``: each phrase's distinct IPA symbols, sorted by code point.

    A phrase whose tokens are all unknown keeps an empty array. Phrases that
    share a key (they differ only in quotes or edge spaces) give one row.
    """
    ipa = transcribe_ipa(phrases, dictionary, col, keep_marks=keep_marks)
    keyed = ipa.select(
        phrase_word(F.col("text")).alias("word"),
        F.array_sort(F.array_distinct("ipa")).alias("phonemes"),
    )
    return keyed.groupBy("word").agg(F.min("phonemes").alias("phonemes"))


def unknown_word_report(lookups: DataFrame) -> DataFrame:
    """Tokens missing from the dictionary with the number of distinct phrases using them."""
    return (
        lookups.where(F.col("phones").isNull())
        .groupBy("token")
        .agg(F.countDistinct("text").alias("phrases"))
    )


def annotate_phonetics(df: DataFrame, col: str, dictionary: DataFrame) -> DataFrame:
    """Add ``ipa`` to any table, transcribing each distinct value of ``col`` once.

    The distinct phrases are transcribed and joined back, so a frequent
    phrase is transcribed once however many rows carry it. NULL text gets
    NULL ``ipa``. The transcriptions are stored first: both sides of the join
    then are plain shuffles, so adaptive execution can split a hot phrase.
    """
    ipa = stored(transcribe_ipa(df, dictionary, col).withColumnRenamed("text", "_phrase"), "transcriptions")
    return df.join(ipa, df[col] == ipa["_phrase"], "left").drop("_phrase")
