"""The daily flows, each for one run date, over a warehouse folder of day tables.

A flow reads only the new day of raw data and builds its windows from the day
tables that earlier runs wrote, so the daily cost does not grow with the
window length. Every step replaces whole days, so a flow can be rerun for the
same date, or run for past dates to backfill, without duplicating rows.

Warehouse layout (one folder per table, ``dt=YYYY-MM-DD`` below it)::

    oral_question/  oral_score/  phonetic_report/  lexicon/<as_of>/
    parent_log/  parent_profile/  parent_feature/  student_feature/
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from classpulse import schemas
from classpulse.constants import DEFAULT_AS_OF, FEATURE_WINDOW_DAYS
from classpulse.plans import parents as parent_jobs
from classpulse.plans import pronunciation as pron_jobs
from classpulse.plans import students as student_jobs
from classpulse.sources.daily_table import is_complete, path_exists, read_days
from classpulse.sources.tables import as_date


def pronunciation_day(spark: SparkSession, source_dir: str, warehouse: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Prompts and scores of day D-1, the lexicon, and the phoneme report of day D.

    The report's window ``D-60 < d < D`` is read from the stored oral score
    table; days of the window that no run has scored yet are scored first
    (one job for the whole gap).
    """
    d = as_date(as_of)
    w = warehouse.rstrip("/")
    pron_jobs.oral_question_daily(spark, source_dir, d, out=f"{w}/oral_question")
    start, end = pron_jobs.pronunciation_window(d)
    missing = [
        day for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1))
        if not is_complete(spark, f"{w}/oral_score/dt={day.isoformat()}")
    ]
    if missing:
        pron_jobs.oral_score_backfill(
            spark, source_dir, min(missing), max(missing), out=f"{w}/oral_score",
            chunk_days=(max(missing) - min(missing)).days + 1,
        )
    pron_jobs.oral_score_daily(spark, source_dir, end, out=f"{w}/oral_score")
    lexicon_path, attempt = f"{w}/lexicon/{d.isoformat()}", 1
    while path_exists(spark, lexicon_path) and not is_complete(spark, lexicon_path):
        # An interrupted run left this folder; exports never replace one.
        attempt += 1
        lexicon_path = f"{w}/lexicon/{d.isoformat()}-{attempt}"
    if not path_exists(spark, lexicon_path):
        pron_jobs.phoneme_lexicon_build(spark, source_dir, out=lexicon_path)
    pron_jobs.phonetic_report_daily(
        spark, source_dir, d, out=f"{w}/phonetic_report",
        scores_root=f"{w}/oral_score", lexicon_path=lexicon_path,
    )
    return {
        "oral_question": f"{w}/oral_question", "oral_score": f"{w}/oral_score",
        "lexicon": lexicon_path, "phonetic_report": f"{w}/phonetic_report",
    }


def parent_day(spark: SparkSession, source_dir: str, warehouse: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Parent log counts and profile of day D, and the wide parent feature table of day D.

    The 181-day log block sums the stored daily log counts; days of the
    window missing from the store are counted first.
    """
    d = as_date(as_of)
    w = warehouse.rstrip("/")
    log_root = f"{w}/parent_log"
    start = d - dt.timedelta(days=FEATURE_WINDOW_DAYS)
    missing = [
        day for day in (start + dt.timedelta(days=i) for i in range(FEATURE_WINDOW_DAYS))
        if not is_complete(spark, f"{log_root}/dt={day.isoformat()}")
    ]
    if missing:
        parent_jobs.parent_log_backfill(
            spark, source_dir, min(missing), max(missing), out=log_root,
            chunk_days=(max(missing) - min(missing)).days + 1,
        )
    parent_jobs.parent_log_daily(spark, source_dir, d, out=log_root)
    parent_jobs.parent_profile_daily(spark, source_dir, d, out=f"{w}/parent_profile")
    parent_jobs.parent_feature_daily(spark, source_dir, d, out=f"{w}/parent_feature", log_root=log_root)
    return {"parent_log": log_root, "parent_profile": f"{w}/parent_profile", "parent_feature": f"{w}/parent_feature"}


def student_day(spark: SparkSession, source_dir: str, warehouse: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """The wide student feature table of day D."""
    w = warehouse.rstrip("/")
    student_jobs.student_feature_daily(spark, source_dir, as_of, out=f"{w}/student_feature")
    return {"student_feature": f"{w}/student_feature"}


def run_day(spark: SparkSession, source_dir: str, warehouse: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """All three flows for one run date; returns the table folders written."""
    written = {}
    written.update(pronunciation_day(spark, source_dir, warehouse, as_of))
    written.update(parent_day(spark, source_dir, warehouse, as_of))
    written.update(student_day(spark, source_dir, warehouse, as_of))
    return written


def read_report(spark: SparkSession, warehouse: str, as_of=DEFAULT_AS_OF):
    """Day D of the stored phoneme report."""
    d = as_date(as_of)
    return read_days(spark, f"{warehouse.rstrip('/')}/phonetic_report", schemas.PHONETIC_REPORT, d, d)
