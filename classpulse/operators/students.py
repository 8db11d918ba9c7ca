"""Student features: population, app use, homework, practice and game behaviour."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.constants import (
    EXAM_SINCE,
    FEATURE_WINDOW_DAYS,
    GAME_ACTION_KEYWORDS,
    GAME_APP_KEY,
    HOMEWORK_SUBJECTS,
    PARENT_APP_KEYS,
    STUDENT_APP_KEYS,
)
from classpulse.functions.json_fields import json_whole_number
from classpulse.sources.tables import as_date, current_rows, midnight, scan_date_window, trailing_window


def student_population(accounts: DataFrame, as_of) -> DataFrame:
    """Current students whose first homework happened before day ``as_of`` began: ``student_id``."""
    return (
        current_rows(accounts)
        .where((F.col("user_type") == 1) & (F.col("first_hw_time") <= midnight(as_of)))
        .select(F.col("id").alias("student_id"))
        .distinct()
    )


def app_categories(app_log: DataFrame, as_of, apps: Sequence[str] = STUDENT_APP_KEYS) -> DataFrame:
    """Day ``as_of``'s rows per student in each listed app, and the number of distinct apps used.

    Rows are first counted per ``(user, app)``; the second aggregation pivots
    the listed apps (0 when absent) and counts all apps, listed or not.
    """
    rows = app_log.where(
        (F.col("dt") == F.lit(as_date(as_of)))
        & F.col("userid").isNotNull()
        & ~F.col("appkey").isin(list(PARENT_APP_KEYS))
    )
    per_app = rows.groupBy("userid", "appkey").agg(F.count(F.lit(1)).alias("n"))
    return per_app.groupBy(F.col("userid").alias("user_id")).agg(
        *[F.sum(F.when(F.col("appkey") == a, F.col("n")).otherwise(0)).cast("bigint").alias(a) for a in apps],
        F.count(F.lit(1)).alias("category_sum"),
    )


def homework_scores(homework: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Per student, mean score and row count per subject over current homework created in the window.

    The window compares creation times with midnight of ``as_of - days`` and
    of ``as_of``. Means ignore NULL scores; counts include them.
    """
    end = as_date(as_of)
    rows = current_rows(homework).where(
        (F.col("homeworkcreateat") >= midnight(end - dt.timedelta(days=days)))
        & (F.col("homeworkcreateat") <= midnight(end))
    )
    subj = F.col("subjectid")
    return rows.groupBy("studentid").agg(
        *[F.avg(F.when(subj == sid, F.col("avgscore"))).alias(f"{name}_hw_score") for sid, name in HOMEWORK_SUBJECTS],
        *[F.count_if(subj == sid).alias(f"{name}_hw_finish_num") for sid, name in HOMEWORK_SUBJECTS],
    )


def homework_days(homework: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Per student, distinct finishing days and distinct finished homework per subject in the window.

    Distinct counts are taken per ``(student, subject)`` and then pivoted with
    0 for missing subjects.
    """
    done = homework.where(F.col("finished_at").isNotNull()).withColumn(
        "day", F.to_date("finished_at")
    )
    rows = trailing_window(done, "day", as_of, days)
    per_subject = rows.groupBy("studentid", "subjectid").agg(
        F.countDistinct("day").alias("d"), F.countDistinct("homework_id").alias("h")
    )
    order = [(102, "math"), (101, "chinese"), (103, "english")]
    subj = F.col("subjectid")
    return per_subject.groupBy(F.col("studentid").alias("student_id")).agg(
        *[F.sum(F.when(subj == sid, F.col("d")).otherwise(0)).cast("bigint").alias(f"{n}_hw_day") for sid, n in order],
        *[F.sum(F.when(subj == sid, F.col("h")).otherwise(0)).cast("bigint").alias(f"{n}_hw_num") for sid, n in order],
    )


def game_days(app_log: DataFrame, as_of, app: str = GAME_APP_KEY, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Distinct days in the window with a log row from one game app: ``userid, usa_act_day``."""
    rows = trailing_window(app_log, "dt", as_of, days).where(
        (F.col("appkey") == app) & F.col("userid").isNotNull()
    )
    return rows.groupBy("userid").agg(F.countDistinct("dt").alias("usa_act_day"))


def game_wealth(accounts: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct current gold and ticket balances per student: ``user_id, gold_num, ticket_num``.

    A student with two different current balances has two rows, which
    multiplies rows of a wide table; ``unique`` keeps one row per student
    with the largest balances.
    """
    rows = current_rows(accounts).where(F.col("user_type") == 1)
    balances = rows.select(
        F.col("id").alias("user_id"),
        json_whole_number(F.col("wealth"), "$.gold").alias("gold_num"),
        json_whole_number(F.col("wealth"), "$.ticket").alias("ticket_num"),
    )
    if unique:
        return balances.groupBy("user_id").agg(
            F.max("gold_num").alias("gold_num"), F.max("ticket_num").alias("ticket_num")
        )
    return balances.distinct()


def exam_accuracy(exam_day: DataFrame, as_of, since=EXAM_SINCE) -> DataFrame:
    """Exam practice from ``since`` to ``as_of``: rows, questions, right answers and accuracy.

    ``afenti_exam_act_day`` counts rows, not distinct days; accuracy is NULL
    when there are no questions.
    """
    rows = scan_date_window(exam_day, "dt", since, as_of).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("afenti_exam_act_day"),
        F.sum("result_num").cast("bigint").alias("afenti_exam_hw_num"),
        F.sum("right_num").cast("bigint").alias("afenti_exam_right_num"),
        F.try_divide(F.sum("right_num").cast("double"), F.sum("result_num")).alias("afenti_exam_correctness"),
    )


def math_practice(math_day: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Math practice rows and questions in the window."""
    rows = trailing_window(math_day, "dt", as_of, days).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("afenti_math_act_day"),
        F.sum("result_num").cast("bigint").alias("afenti_math_hw_num"),
    )


def game_actions(history: DataFrame, as_of, keywords=GAME_ACTION_KEYWORDS, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Current game-ledger rows in the window whose comment contains each keyword (a row may match several)."""
    rows = trailing_window(
        current_rows(history).withColumn("day", F.to_date("created_at")), "day", as_of, days
    )
    return rows.groupBy("player_id").agg(
        *[F.count_if(F.col("comment").contains(k)).alias(name) for name, k in keywords]
    )
