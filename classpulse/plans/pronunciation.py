"""Pronunciation jobs: oral prompts, oral scores, the phoneme lexicon and the phoneme report.

Every job takes the folder of raw feeds (``source_dir``) and, when it writes,
an output folder (``out``); without one it writes below the cluster's shared
folder (``spark.checkpoint.dir``). Jobs that write return the rows as read
back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.constants import (
    DEFAULT_AS_OF,
    DETAIL_END,
    DETAIL_START,
    LOW_SCORE_THRESHOLD,
    PRONUNCIATION_WINDOW_DAYS,
)
from classpulse.operators import insights, lexicon, minimal_pairs, oral, practice, prompts, ratings
from classpulse.session import ensure_checkpoint_dir, job_output_dir, stored
from classpulse.sources import files
from classpulse.sources.daily_table import read_days, replace_day, replace_days
from classpulse.sources.tables import as_date, read_table


# ---------------------------------------------------------------- shared inputs

def questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current oral prompts of the question bank (without a day)."""
    return oral.oral_questions(read_table(spark, source_dir, "question_bank"))


def dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pronouncing dictionary parsed from its raw lines: ``word, variant, phones``."""
    return lexicon.load_pronouncing_dictionary(read_table(spark, source_dir, "pron_dict"))


def prompt_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct prompt texts of the current oral questions."""
    return questions(spark, source_dir).select("text").distinct()


def candidates(spark: SparkSession, source_dir: str, keep_repeated: bool = False) -> DataFrame:
    """Lexicon phrases: cleaned prompts that occur once (or, with ``keep_repeated``, every distinct one)."""
    cleaned = prompts.clean_prompts(prompt_texts(spark, source_dir))
    kept = cleaned.distinct() if keep_repeated else prompts.singleton_phrases(cleaned)
    return prompts.lexicon_candidates(kept)


def phoneme_lexicon(
    spark: SparkSession, source_dir: str, keep_repeated: bool = False, keep_marks: bool = False
) -> DataFrame:
    """The phrase-to-phoneme lexicon built from the current oral prompts and the dictionary."""
    return lexicon.build_phoneme_lexicon(
        candidates(spark, source_dir, keep_repeated), dictionary(spark, source_dir), keep_marks=keep_marks
    )


def scores(spark: SparkSession, source_dir: str, start, end) -> DataFrame:
    """Oral score rows of the days ``start..end`` computed from the raw attempts."""
    return oral.oral_scores(
        read_table(spark, source_dir, "oral_results"), questions(spark, source_dir), start, end
    )


def pronunciation_window(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of ``D-60 < d < D``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=PRONUNCIATION_WINDOW_DAYS - 1), d - dt.timedelta(days=1)


def window_scores(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Oral score rows of the pronunciation window ``D-60 < d < D``."""
    return scores(spark, source_dir, *pronunciation_window(as_of))


def worst(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Each student's worst attempt per prompt over the pronunciation window."""
    return oral.worst_attempts(window_scores(spark, source_dir, as_of))


def portfolio(spark: SparkSession, source_dir: str, as_of, normalize: bool = False) -> DataFrame:
    """Worst attempts matched to lexicon words, one row per phoneme of the word."""
    return oral.phoneme_portfolio(
        worst(spark, source_dir, as_of), phoneme_lexicon(spark, source_dir), normalize=normalize
    )


def report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, normalize: bool = False) -> DataFrame:
    """The phoneme report of day ``as_of`` without writing it."""
    rows = oral.weakest_phoneme_examples(portfolio(spark, source_dir, as_of, normalize))
    return rows.withColumn("dt", F.lit(as_date(as_of)))


def phoneme_means(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Per student and phoneme of the report, mean and minimum score: ``userid, phonetic, score_mean, score_min``."""
    return oral.phoneme_score_summary(portfolio(spark, source_dir, as_of)).withColumnRenamed("p", "phonetic")


def utterances(spark: SparkSession, source_dir: str, start=DETAIL_START, end=DETAIL_END) -> DataFrame:
    """Utterances of the oral exercises of ``start..end``."""
    return oral.explode_attempt_details(read_table(spark, source_dir, "result_details"), start, end)


# ---------------------------------------------------------------- daily jobs

def oral_question_daily(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Write day ``as_of`` of the oral question table; return that day."""
    out = out or job_output_dir(spark, "oral_question")
    d = as_date(as_of)
    replace_day(questions(spark, source_dir).withColumn("dt", F.lit(d)), out, d)
    return read_days(spark, out, schemas.ORAL_QUESTION, d, d)


def oral_score_daily(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Parse day ``as_of``'s raw attempts, keep valid ones with their prompt, write that day."""
    out = out or job_output_dir(spark, "oral_score")
    d = as_date(as_of)
    replace_day(scores(spark, source_dir, d, d), out, d)
    return read_days(spark, out, schemas.ORAL_SCORE, d, d)


def oral_score_backfill(
    spark: SparkSession,
    source_dir: str,
    start=dt.date(2016, 6, 1),
    end=dt.date(2016, 12, 31),
    out: str | None = None,
    progress_dir: str | None = None,
    chunk_days: int = 92,
) -> DataFrame:
    """Rebuild days ``start..end`` of the oral score table, a chunk of days (a quarter by default) per job.

    Each day is replaced whole, so a rerun or a restart gives the same table;
    with ``progress_dir`` a restart skips finished chunks.
    """
    out = out or job_output_dir(spark, "oral_score")
    replace_days(
        spark, lambda s, e: scores(spark, source_dir, s, e), out, start, end,
        chunk_days=chunk_days, progress_dir=progress_dir,
    )
    return read_days(spark, out, schemas.ORAL_SCORE, start, end)


def phonetic_report_daily(
    spark: SparkSession,
    source_dir: str,
    as_of=DEFAULT_AS_OF,
    out: str | None = None,
    scores_root: str | None = None,
    normalize: bool = False,
    lexicon_path: str | None = None,
) -> DataFrame:
    """Flagship: per student and phoneme, mean and worst score over ``D-60 < d < D`` and the recordings at the worst.

    Scores come from the raw attempts of the window, or from a stored oral
    score table when ``scores_root`` is given; the lexicon is built from
    the question bank and dictionary, or read from a lexicon file written by
    :func:`phoneme_lexicon_build` when ``lexicon_path`` is given. Prompts
    match lexicon words exactly unless ``normalize``. The result replaces day
    D of the report table.
    """
    out = out or job_output_dir(spark, "phonetic_report")
    d = as_date(as_of)
    if scores_root or lexicon_path:
        window = (
            read_days(spark, scores_root, schemas.ORAL_SCORE, *pronunciation_window(d)) if scores_root
            else window_scores(spark, source_dir, d)
        )
        lex = files.read_lexicon_json(spark, lexicon_path) if lexicon_path else phoneme_lexicon(spark, source_dir)
        rows = oral.weakest_phoneme_examples(
            oral.phoneme_portfolio(oral.worst_attempts(window), lex, normalize=normalize)
        ).withColumn("dt", F.lit(d))
    else:
        rows = report(spark, source_dir, d, normalize)
    replace_day(rows, out, d)
    return read_days(spark, out, schemas.PHONETIC_REPORT, d, d)


def practice_plan_daily(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None, n: int = 10, k: int = 3
) -> DataFrame:
    """Write day ``as_of``'s practice plan: per student, ``n`` new words that train the ``k`` weakest phonemes.

    Words that equal a prompt of the student's scored attempts in the
    pronunciation window are left out. The result replaces day D of the plan table.
    """
    out = out or job_output_dir(spark, "practice_plan")
    d = as_date(as_of)
    attempts = stored(window_scores(spark, source_dir, d).select("userid", "text", "pronunciation", "audio"), "window_scores")
    words = stored(phoneme_lexicon(spark, source_dir), "lexicon")
    means = oral.phoneme_score_summary(oral.phoneme_portfolio(oral.worst_attempts(attempts), words)).withColumnRenamed("p", "phonetic")
    plan = practice.practice_plan(insights.weakest_phonemes_topk(means, k), words, attempts, n)
    replace_day(plan.withColumn("dt", F.lit(d)), out, d)
    return read_days(spark, out, schemas.PRACTICE_PLAN, d, d)


def phoneme_lexicon_build(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Build the phrase-to-phoneme lexicon, write it as JSON lines and return it as read back."""
    out = out or job_output_dir(spark, "phoneme_lexicon")
    files.write_lexicon_json(phoneme_lexicon(spark, source_dir), out)
    return files.read_lexicon_json(spark, out)


def spoken_phrase_export(
    spark: SparkSession, source_dir: str, start=DETAIL_START, end=DETAIL_END, out: str | None = None
) -> DataFrame:
    """Write the distinct spoken phrases of ``start..end`` as one headerless CSV file."""
    out = out or job_output_dir(spark, "spoken_phrases")
    phrases = oral.distinct_phrases(utterances(spark, source_dir, start, end), "content")
    files.write_phrase_list(phrases, out, fmt="csv", single_file=True)
    return files.read_phrase_list(spark, out, fmt="csv", col="content")


def phonetic_annotation_job(
    spark: SparkSession, source_dir: str, start=DETAIL_START, end=DETAIL_END
) -> DataFrame:
    """Every utterance of ``start..end`` with the IPA transcription of its text."""
    return lexicon.annotate_phonetics(
        utterances(spark, source_dir, start, end), "content", dictionary(spark, source_dir)
    )


def oral_results_quarantine(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Split day ``as_of``'s attempts into parsed and quarantined rows.

    Quarantined rows, with their raw payload, are written apart under
    ``<out>/quarantine``; the clean ones under ``<out>/clean``. The return
    value is both, read back, with the ``quarantined`` flag.
    """
    out = out or job_output_dir(spark, "oral_results_quarantine")
    d = as_date(as_of)
    day_rows = read_table(spark, source_dir, "oral_results").where(F.col("dt") == F.lit(d))
    flagged = oral.quarantine_oral_results(day_rows)
    flagged.write.mode("errorifexists").partitionBy("quarantined").parquet(out)
    return spark.read.schema(schemas.ORAL_QUARANTINE).parquet(out)


# ---------------------------------------------------------------- reports (no writes)

def clean_prompt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current oral prompt texts after the twelve ordered cleaning rules."""
    return prompts.clean_prompts(prompt_texts(spark, source_dir))


def non_word_prompt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of junk prompts: lightly cleaned prompt lines without two adjacent letters."""
    return prompts.non_word_prompts(prompt_texts(spark, source_dir))


def singleton_prompt_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned prompt phrases that occur exactly once."""
    return prompts.singleton_phrases(clean_prompt_lines(spark, source_dir))


def lexicon_candidate_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases admitted to the lexicon: lowercased singletons of two or more characters without a full stop."""
    return candidates(spark, source_dir)


def utterance_rows(spark: SparkSession, source_dir: str, start=DETAIL_START, end=DETAIL_END) -> DataFrame:
    """One row per spoken utterance of the oral exercises of ``start..end``."""
    return utterances(spark, source_dir, start, end)


def low_score_utterances(
    spark: SparkSession, source_dir: str, start=DETAIL_START, end=DETAIL_END,
    threshold: float = LOW_SCORE_THRESHOLD,
) -> DataFrame:
    """Utterances of ``start..end`` scored below ``threshold``."""
    return oral.low_score_attempts(utterances(spark, source_dir, start, end), threshold)


def dictionary_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pronouncing-dictionary entries: headword, variant number and phones."""
    return dictionary(spark, source_dir)


def lexicon_lookups(spark: SparkSession, source_dir: str, all_variants: bool = False) -> DataFrame:
    """Every token of every lexicon phrase with its dictionary pronunciation (NULL when unknown)."""
    return lexicon.lookup_pronunciations(
        candidates(spark, source_dir), dictionary(spark, source_dir), all_variants=all_variants
    )


def lexicon_transcriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lexicon phrase's ordered IPA symbols."""
    return lexicon.transcribe_ipa(candidates(spark, source_dir), dictionary(spark, source_dir))


def unknown_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon tokens missing from the dictionary, with how many phrases use them."""
    return lexicon.unknown_word_report(lexicon_lookups(spark, source_dir))


def prompt_difficulty(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per prompt over the pronunciation window: attempts, students, mean and minimum pronunciation."""
    return oral.prompt_difficulty(window_scores(spark, source_dir, as_of))


def lexicon_match_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Worst-attempt prompts with their students and whether the lexicon knows them."""
    return oral.lexicon_match_audit(worst(spark, source_dir, as_of), phoneme_lexicon(spark, source_dir))


def practice_attempt_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and practice type: attempts, distinct users and valid attempts."""
    return oral.practice_attempt_volume(read_table(spark, source_dir, "oral_results"))


def student_oral_progress(
    spark: SparkSession, source_dir: str, start=dt.date(2016, 6, 1), end=dt.date(2016, 12, 31)
) -> DataFrame:
    """Per student and week: attempts, distinct prompts, mean pronunciation and fluency."""
    return oral.student_oral_progress(scores(spark, source_dir, start, end))


def approx_phoneme_score_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per phoneme: row count and approximate median and 90th percentile of worst-attempt scores."""
    return insights.phoneme_score_quantiles(portfolio(spark, source_dir, as_of))


def phoneme_difficulty(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per phoneme of the report: students, mean of mean scores, mean of minimum scores."""
    return insights.phoneme_difficulty(phoneme_means(spark, source_dir, as_of))


def student_weakest_phonemes_topk(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """Each student's ``k`` lowest-mean phonemes of the report."""
    return insights.weakest_phonemes_topk(phoneme_means(spark, source_dir, as_of), k)


def student_phoneme_clusters(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 4, seed: int = 7
) -> DataFrame:
    """Pronunciation profiles: k-means clusters of students by per-phoneme mean score."""
    ensure_checkpoint_dir(spark)
    return insights.phoneme_profile_clusters(
        stored(phoneme_means(spark, source_dir, as_of), "phoneme_means"), k=k, seed=seed
    )


def word_minimal_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prompt words that differ in one sound, for exercises that tell two phonemes apart."""
    return minimal_pairs.minimal_pairs(minimal_pairs.spoken_words(prompt_texts(spark, source_dir), dictionary(spark, source_dir)))


def oral_skill_ratings(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students' pronunciation and prompts' ease on one scale, each corrected for the other, over the pronunciation window."""
    return ratings.skill_ratings(window_scores(spark, source_dir, as_of))
