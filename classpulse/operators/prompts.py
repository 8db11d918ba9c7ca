"""Cleaning oral prompt texts into the phrases the phoneme lexicon is built from.

All rules are row-local Column expressions (no shuffle); only the singleton
step groups by phrase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.constants import PROMPT_BLOCKLIST
from classpulse.functions.text_rules import (
    WORD_CHAR,
    collapse_space_pairs,
    lower_ascii,
    strip_spaces,
)


def clean_prompts(
    phrases: DataFrame, col: str = "text", blocklist: Sequence[str] = PROMPT_BLOCKLIST
) -> DataFrame:
    """Apply the twelve ordered rewrite and drop rules; one row per surviving input phrase.

    1 drop lines with a digit; 2 lowercase A-Z; 3 delete ``. , ? ! : … =``;
    4 drop a line that is one word character twice; 5 drop a word character,
    a whitespace character and the same character; 6 strip edge spaces;
    7 collapse space pairs; 8 drop lines ending in a space and a letter;
    9 drop lines starting with a letter b-z and a space; 10 drop lines with a
    one-character interior word; 11 collapse space pairs again; 12 drop lines
    containing a blocklisted text.
    """
    t = F.col(col)
    df = phrases.select(t.alias("text")).where(F.col("text").isNotNull())
    t = F.col("text")
    df = df.where(~t.rlike("[0-9]"))                                                # 1
    df = df.select(lower_ascii(t).alias("text"))                                     # 2
    df = df.select(F.regexp_replace(t, "[.,?!:…=]", "").alias("text"))               # 3
    df = df.where(~t.rlike(rf"^({WORD_CHAR})\1\z"))                                  # 4
    df = df.where(~t.rlike(rf"^({WORD_CHAR})\s\1\z"))                                # 5
    df = df.select(strip_spaces(t).alias("text"))                                    # 6
    df = df.select(collapse_space_pairs(t).alias("text"))                            # 7
    df = df.where(~t.rlike(r" [a-z]\z"))                                             # 8
    df = df.where(~t.rlike("^[b-z] "))                                               # 9
    df = df.where(~t.rlike(rf" {WORD_CHAR} "))                                       # 10
    df = df.select(collapse_space_pairs(t).alias("text"))                            # 11
    for word in blocklist:                                                           # 12
        df = df.where(~t.contains(word))
    return df


def non_word_prompts(phrases: DataFrame, col: str = "text") -> DataFrame:
    """Lightly cleaned prompts with no two adjacent letters: an audit of junk prompts."""
    t = F.col("text")
    df = phrases.select(F.col(col).alias("text")).where(t.isNotNull())
    df = df.select(lower_ascii(t).alias("text"))
    df = df.select(F.regexp_replace(t, "[.,!?…]", "").alias("text"))
    df = df.where(~t.rlike("[0-9]"))
    df = df.select(F.regexp_replace(t, r"^[ \t]+", "").alias("text"))
    return df.where(~t.rlike("[a-z]{2}"))


def singleton_phrases(cleaned: DataFrame, col: str = "text") -> DataFrame:
    """Phrases that occur exactly once; a repeated phrase is removed entirely."""
    return (
        cleaned.groupBy(F.col(col).alias("text"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 1)
        .select("text")
    )


def lexicon_candidates(singletons: DataFrame, col: str = "text") -> DataFrame:
    """Lowercased phrases of at least two characters without a full stop."""
    t = lower_ascii(F.col(col))
    return singletons.select(t.alias("text")).where(
        (F.length("text") >= 2) & ~F.col("text").contains(".")
    )


def prompt_key(text) -> F.Column:
    """The cleaning rules' rewrites (no drops) applied to one text, for matching raw prompts.

    Lowercases A-Z, deletes ``. , ? ! : … =`` and double quotes, strips edge
    spaces and collapses runs of spaces, so ``"Red  ring."`` matches the
    lexicon word ``red ring``.
    """
    t = F.regexp_replace(lower_ascii(text), '[.,?!:…="]', "")
    return F.regexp_replace(strip_spaces(t), " {2,}", " ")
