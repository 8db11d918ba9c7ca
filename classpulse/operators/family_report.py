"""Weekly learning report for parents."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.constants import CURRENT_VERSION
from classpulse.operators.parents import current_links, registered_parents
from classpulse.sources.tables import as_date, current_rows, midnight, scan_date_window


def family_report(
    accounts: DataFrame, links: DataFrame, scores: DataFrame, phonemes: DataFrame, homework: DataFrame, logs: DataFrame, as_of
) -> DataFrame:
    """A row for each current link of a registered parent, with the child's week up to ``as_of``.

    ``scores`` are scored oral attempts of at least two weeks, ``phonemes`` the
    rows of the phoneme report of ``as_of``. Columns: ``parent_id, student_id,
    attempts, pronunciation, previous_pronunciation, homework, homework_score,
    app_days, weak_phoneme, example, url``. A child without rows has counts of 0
    and NULL elsewhere; repeated rows count each time in ``attempts`` and means.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=6)
    week = F.col("dt") >= F.lit(start)
    spoken = scan_date_window(scores, "dt", start - dt.timedelta(days=7), end).groupBy(F.col("userid").alias("student_id")).agg(
        F.count_if(week).alias("attempts"),
        F.avg(F.when(week, F.col("pronunciation"))).alias("pronunciation"),
        F.avg(F.when(~week, F.col("pronunciation"))).alias("previous_pronunciation"),
    )
    finished = current_rows(homework, "dp", CURRENT_VERSION).where(
        (F.col("finished_at") >= midnight(start)) & (F.col("finished_at") < midnight(end + dt.timedelta(days=1)))
    )
    done = finished.groupBy(F.col("studentid").alias("student_id")).agg(
        F.countDistinct("homework_id").alias("homework"), F.avg("avgscore").alias("homework_score")
    )
    used = scan_date_window(logs, "dt", start, end).groupBy(F.col("userid").alias("student_id")).agg(F.countDistinct("dt").alias("app_days"))
    # The first row by mean score, phoneme and text is the weakest phoneme's first example.
    weakest = phonemes.groupBy(F.col("userid").alias("student_id")).agg(F.min(F.struct("score_mean", "phonetic", "content", "url")).alias("w")).select(
        "student_id", F.col("w.phonetic").alias("weak_phoneme"), F.col("w.content").alias("example"), "w.url"
    )
    families = current_links(links).join(registered_parents(accounts, end), "parent_id")
    report = reduce(lambda left, block: left.join(block, "student_id", "left"), [spoken, done, used, weakest], families)
    return report.na.fill(0, ["attempts", "homework", "app_days"]).select(
        "parent_id", "student_id", "attempts", "pronunciation", "previous_pronunciation", "homework", "homework_score",
        "app_days", "weak_phoneme", "example", "url",
    )
