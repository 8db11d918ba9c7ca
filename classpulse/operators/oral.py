"""Spoken-English practice: prompts, scored attempts, utterances and the phoneme report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.constants import (
    NORMAL_SCORING_MODE,
    ORAL_DETAIL_PRACTICE_IDS,
    ORAL_METRIC_KEYS,
    ORAL_QUESTION_TYPE_LISTS,
    ORAL_SCORE_PRACTICE_IDS,
)
from classpulse.functions.json_fields import UTTERANCE, first_prompt_text, is_json, number
from classpulse.functions.payload import payload_number, payload_text
from classpulse.operators.prompts import prompt_key
from classpulse.sources.tables import current_rows, scan_date_window

METRICS = tuple(out for _, out in ORAL_METRIC_KEYS)

ORAL_SCORE_COLUMNS = (
    "userid", "practiceid", "categoryid", "questiondocid",
    "integrity", "pronunciation", "fluency", "macscore", "audio", "text", "dt",
)


def oral_questions(
    question_bank: DataFrame, type_lists: Sequence[str] = ORAL_QUESTION_TYPE_LISTS
) -> DataFrame:
    """Current oral prompts: ``doc_id, practice_type_ids, text``, distinct.

    The prompt is the first option's text of the first sub-content of the
    question document; documents that are not JSON or have no option give no
    row. Text is kept exactly as stored.
    """
    q = current_rows(question_bank).where(F.col("practice_type_ids").isin(list(type_lists)))
    return (
        q.select("doc_id", "practice_type_ids", first_prompt_text(F.col("content")).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )


def parse_oral_metrics(results: DataFrame) -> DataFrame:
    """Add ``integrity, pronunciation, fluency, macscore`` (doubles) and ``audio`` from the payload."""
    cols = [payload_number("oraldetails", key).alias(out) for key, out in ORAL_METRIC_KEYS]
    return results.select("*", *cols, payload_text("oraldetails", "audio").alias("audio"))


def is_valid_attempt(
    practice_ids: Sequence[int] = ORAL_SCORE_PRACTICE_IDS, floor: float = 1.0
):
    """Validity of a parsed attempt: an oral practice type, ``Normal`` mode, all four metrics above ``floor``."""
    cond = F.col("practiceid").isin(list(practice_ids)) & (
        F.col("voicescoringmode") == F.lit(NORMAL_SCORING_MODE)
    )
    for m in METRICS:
        cond = cond & (F.col(m) > F.lit(floor))
    return F.coalesce(cond, F.lit(False))


def valid_oral_attempts(
    results: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    practice_ids: Sequence[int] = ORAL_SCORE_PRACTICE_IDS,
    floor: float = 1.0,
) -> DataFrame:
    """Parsed attempts of the days ``start..end`` that count: oral practice, ``Normal`` mode, metrics above ``floor``.

    The day range, practice list and mode are plain column predicates, so
    they reach the Parquet scan before any payload is parsed.
    """
    days = scan_date_window(results, "dt", start, end).where(
        F.col("practiceid").isin(list(practice_ids))
        & (F.col("voicescoringmode") == F.lit(NORMAL_SCORING_MODE))
    )
    return parse_oral_metrics(days).where(is_valid_attempt(practice_ids, floor))


def oral_scores(
    results: DataFrame,
    questions: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    practice_ids: Sequence[int] = ORAL_SCORE_PRACTICE_IDS,
) -> DataFrame:
    """Valid attempts of the days ``start..end`` with their prompt text, one row per matching prompt.

    Each row keeps its own day in ``dt``. Attempts whose question has no
    current prompt are dropped; a question listed twice gives two rows, and
    repeated attempts stay repeated. The prompt table is small lookup data,
    so adaptive execution broadcasts it once its real size is known.
    """
    valid = valid_oral_attempts(results, start, end, practice_ids)
    prompts = questions.select(F.col("doc_id").alias("questiondocid"), "text")
    return valid.join(prompts, "questiondocid", "inner").select(*ORAL_SCORE_COLUMNS)


def unparsable():
    """True for a parsed attempt whose payload is missing or lacks one of the four metrics."""
    bad = F.col("oraldetails").isNull()
    for m in METRICS:
        bad = bad | F.col(m).isNull()
    return bad


def quarantine_oral_results(results: DataFrame) -> DataFrame:
    """Every attempt once, parsed, with ``quarantined`` set when the payload cannot yield the four metrics."""
    return parse_oral_metrics(results).select(
        "userid", "practiceid", "questiondocid", "oraldetails", *METRICS, unparsable().alias("quarantined")
    )


def payload_quality(results: DataFrame) -> DataFrame:
    """Per day and scoring mode: attempts and those whose payload cannot yield the four metrics.

    ``dt, voicescoringmode, attempts, unparsable, unparsable_share``; a monitor
    for the scoring service, over all days in one aggregation.
    """
    return parse_oral_metrics(results).groupBy("dt", "voicescoringmode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(unparsable()).alias("unparsable"),
    ).withColumn("unparsable_share", F.col("unparsable") / F.col("attempts"))


def explode_attempt_details(
    details: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    practice_ids: Sequence[int] = ORAL_DETAIL_PRACTICE_IDS,
) -> DataFrame:
    """One row per spoken utterance: ``userid, content, score, url``.

    The detail text is parsed as a JSON array, so separators and text that
    looks like ``},{`` cannot split or merge utterances. A score is kept when
    it is a JSON number or a string holding one. An element that is no object
    gives a row without content, score and URL.
    """
    rows = scan_date_window(details, "dt", start, end).where(
        F.col("practiceid").isin(list(practice_ids))
    )
    array = F.when(is_json(F.col("detail")) & F.json_array_length("detail").isNotNull(), F.col("detail"))
    # Entry by entry, so that one that isn't an object costs no other.
    entries = rows.select("userid", F.explode(F.from_json(array, "array<string>")).alias("entry"))
    parsed = entries.select("userid", F.from_json(F.when(F.col("entry").startswith("{"), F.col("entry")), UTTERANCE).alias("u"))
    return parsed.select(
        "userid",
        F.col("u.content").alias("content"),
        number(F.col("u.score")).alias("score"),
        F.col("u.voiceUrl").alias("url"),
    )


def low_score_attempts(utterances: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Utterances scored below ``threshold``; unscored ones are excluded."""
    return utterances.where(F.col("score") < F.lit(float(threshold)))


def distinct_phrases(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """The vocabulary of a text column: one row per distinct value (NULL is one value)."""
    return df.select(F.col(col).alias(alias or col)).distinct()


def worst_attempts(scores: DataFrame) -> DataFrame:
    """Each student's lowest-pronunciation attempt at each prompt: ``userid, content, url, score``.

    Ties go to the smallest audio URL, a missing URL last. This is a grouped
    minimum over a struct, so each task reduces its rows before the shuffle
    and a student with a huge share of attempts is not sent whole to one task.
    """
    best = F.min(
        F.struct(
            F.col("pronunciation").alias("score"),
            F.col("audio").isNull().alias("no_audio"),
            F.col("audio").alias("url"),
        )
    )
    return (
        scores.groupBy("userid", "text")
        .agg(best.alias("w"))
        .select(
            "userid",
            F.col("text").alias("content"),
            F.col("w.url").alias("url"),
            F.col("w.score").alias("score"),
        )
    )


def student_portfolio(worst: DataFrame, lexicon: DataFrame, normalize: bool = False) -> DataFrame:
    """Worst attempts whose prompt is a lexicon word, with the word's phonemes.

    ``userid, content, score, url, phonemes``. Matching is exact (case,
    spaces, punctuation), so prompts with capitals or sentence punctuation
    find no word; ``normalize`` matches on the prompt's cleaned form instead.
    The lexicon is small lookup data, broadcast once its size is known.
    """
    words = lexicon.select(F.col("word").alias("_key"), "phonemes")
    key = prompt_key(F.col("content")) if normalize else F.col("content")
    return worst.join(words, key == F.col("_key"), "inner").select(
        "userid", "content", "score", "url", "phonemes"
    )


def explode_phonemes(portfolio: DataFrame) -> DataFrame:
    """One row per attempt and phoneme ``p``; a word with an empty phoneme set gives no rows."""
    return portfolio.select("userid", "content", "url", "score", F.explode("phonemes").alias("p"))


def phoneme_portfolio(worst: DataFrame, lexicon: DataFrame, normalize: bool = False) -> DataFrame:
    """Worst attempts matched to lexicon words, one row per phoneme ``p`` of the word."""
    return explode_phonemes(student_portfolio(worst, lexicon, normalize))


def phoneme_score_summary(phoneme_rows: DataFrame) -> DataFrame:
    """Per student and phoneme: ``userid, p, score_mean, score_min`` over the portfolio rows."""
    return phoneme_rows.groupBy("userid", "p").agg(
        F.avg("score").alias("score_mean"), F.min("score").alias("score_min")
    )


def weakest_phoneme_examples(portfolio: DataFrame) -> DataFrame:
    """Per student and phoneme, mean and minimum score and every recording at the minimum.

    The statistics of :func:`phoneme_score_summary` are computed as windows
    over ``(userid, p)`` so the rows need not be joined back; a group holds
    at most one row per lexicon word, so its size is bounded by the lexicon.
    All recordings at the minimum are kept.
    """
    w = Window.partitionBy("userid", "p")
    stats = portfolio.select(
        "*",
        F.avg("score").over(w).alias("score_mean"),
        F.min("score").over(w).alias("score_min"),
    )
    return stats.where(F.col("score") == F.col("score_min")).select(
        "userid", F.col("p").alias("phonetic"), "score_mean", "score_min", "content", "url"
    )


def prompt_difficulty(scores: DataFrame) -> DataFrame:
    """Per prompt text: attempts, distinct students, mean and minimum pronunciation."""
    return scores.groupBy("text").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("userid").alias("students"),
        F.avg("pronunciation").alias("mean_pronunciation"),
        F.min("pronunciation").alias("min_pronunciation"),
    )


def lexicon_match_audit(worst: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per worst-attempt prompt: how many students it has and whether the lexicon knows it."""
    words = lexicon.select(F.col("word").alias("content"), F.lit(True).alias("known")).distinct()
    per_prompt = worst.groupBy("content").agg(F.countDistinct("userid").alias("students"))
    return per_prompt.join(words, "content", "left").select(
        "content", "students", F.coalesce(F.col("known"), F.lit(False)).alias("in_lexicon")
    )


def practice_attempt_volume(
    results: DataFrame, practice_ids: Sequence[int] = ORAL_SCORE_PRACTICE_IDS
) -> DataFrame:
    """Per day and practice type: attempts, distinct users and valid attempts."""
    parsed = parse_oral_metrics(results)
    return parsed.groupBy("dt", "practiceid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("userid").alias("users"),
        F.count_if(is_valid_attempt(practice_ids)).alias("valid"),
    )


def week_start(c) -> F.Column:
    """The Monday on or before a date."""
    return F.trunc(c, "week")


def student_oral_progress(scores: DataFrame) -> DataFrame:
    """Per student and week: attempts, distinct prompts, mean pronunciation and fluency."""
    return scores.groupBy("userid", week_start(F.col("dt")).alias("week")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("text").alias("prompts"),
        F.avg("pronunciation").alias("mean_pronunciation"),
        F.avg("fluency").alias("mean_fluency"),
    )
