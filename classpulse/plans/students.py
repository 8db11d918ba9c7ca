"""Student feature jobs: population, feature blocks and the wide student table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.constants import DEFAULT_AS_OF
from classpulse.operators import insights, parents, streaks, students
from classpulse.session import job_output_dir
from classpulse.sources.daily_table import read_days, replace_day
from classpulse.sources.tables import as_date, read_table


def student_population(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Students eligible for day ``as_of``: first homework before the day began."""
    return students.student_population(read_table(spark, source_dir, "accounts"), as_of)


def student_app_categories(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student, day ``as_of``'s rows in each of 14 learning apps and the number of apps used."""
    return students.app_categories(read_table(spark, source_dir, "app_log"), as_of)


def student_homework_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student and subject, mean homework score and count over 181 days."""
    return students.homework_scores(read_table(spark, source_dir, "homework"), as_of)


def student_homework_days(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student and subject, distinct finishing days and finished homework over 181 days."""
    return students.homework_days(read_table(spark, source_dir, "homework"), as_of)


def student_game_days(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student, distinct days with an UsaAdventure log row over 181 days."""
    return students.game_days(read_table(spark, source_dir, "app_log"), as_of)


def student_game_wealth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current game gold and ticket balances per student."""
    return students.game_wealth(read_table(spark, source_dir, "accounts"))


def _feed(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return read_table(spark, source_dir, "student_feed").where(F.col("kind") == kind)


def student_exam_accuracy(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student, exam practice since 2016-05-30: rows, questions, right answers and accuracy."""
    return students.exam_accuracy(_feed(spark, source_dir, "exam"), as_of)


def student_math_practice(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per student, math practice over 181 days: rows and questions."""
    return students.math_practice(_feed(spark, source_dir, "math"), as_of)


def student_game_actions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per player, current game-ledger rows over 181 days that name the arena, levels or the avatar."""
    return students.game_actions(_feed(spark, source_dir, "ledger").withColumnRenamed("user_id", "player_id"), as_of)


def homework_subject_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly homework volume, students and mean score per subject."""
    return insights.homework_subject_trend(read_table(spark, source_dir, "homework"))


def student_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide student table: population left-joined to eight feature blocks, keys dropped."""
    blocks = [
        (student_app_categories(spark, source_dir, as_of), "user_id"),
        (student_homework_scores(spark, source_dir, as_of).withColumnRenamed("studentid", "hw_student_id"), "hw_student_id"),
        (student_homework_days(spark, source_dir, as_of).withColumnRenamed("student_id", "done_student_id"), "done_student_id"),
        (student_exam_accuracy(spark, source_dir, as_of).withColumnRenamed("user_id", "exam_user_id"), "exam_user_id"),
        (student_math_practice(spark, source_dir, as_of).withColumnRenamed("user_id", "math_user_id"), "math_user_id"),
        (student_game_days(spark, source_dir, as_of), "userid"),
        (student_game_wealth(spark, source_dir).withColumnRenamed("user_id", "wealth_user_id"), "wealth_user_id"),
        (student_game_actions(spark, source_dir, as_of), "player_id"),
    ]
    return parents.assemble_wide(student_population(spark, source_dir, as_of), "student_id", blocks)


def student_feature_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write day ``as_of`` of the wide student feature table."""
    out = out or job_output_dir(spark, "student_feature")
    d = as_date(as_of)
    wide = student_features(spark, source_dir, d).withColumn("dt", F.lit(d))
    replace_day(wide, out, d)
    return read_days(spark, out, wide.schema, d, d)


def student_practice_streaks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each student's current and longest run of days with oral practice, homework, exams or math practice."""
    feed = read_table(spark, source_dir, "student_feed").where(F.col("kind").isin("exam", "math") & (F.col("result_num") > 0))
    rows = [
        (read_table(spark, source_dir, "oral_results"), "userid", F.col("dt")),
        (read_table(spark, source_dir, "result_details"), "userid", F.col("dt")),
        (read_table(spark, source_dir, "homework"), "studentid", F.to_date("finished_at")),
        (feed, "user_id", F.col("dt")),
    ]
    days = [df.select(F.col(who).alias("student_id"), day.alias("day")) for df, who, day in rows]
    return streaks.practice_streaks(reduce(DataFrame.unionByName, days), as_of)
