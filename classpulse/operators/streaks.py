"""Practice streaks: runs of consecutive days with practice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.sources.tables import as_date


def practice_streaks(practice: DataFrame, as_of) -> DataFrame:
    """Current and longest streak of each student: ``student_id, practice_days, current_streak, longest_streak, longest_start``.

    ``practice`` has any number of rows ``student_id, day``; rows after ``as_of``
    and rows without a student or day are left out. The current streak ends on
    ``as_of`` and is 0 if that is no practice day. Of equally long streaks the
    earliest counts as the longest.

    A student's rows are reduced to distinct days first, so the ordered groups
    are no longer than the calendar, however busy an account is.
    """
    end = F.lit(as_date(as_of))
    days = practice.where(F.col("student_id").isNotNull() & (F.col("day") <= end)).select("student_id", "day").distinct()
    # Consecutive days less their place in the order give one and the same date.
    place = F.row_number().over(Window.partitionBy("student_id").orderBy("day"))
    streaks = (
        days.withColumn("run", F.date_sub("day", place)).groupBy("student_id", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("first"), F.max("day").alias("last"))
    )
    longest = F.min(F.struct((-F.col("length")).alias("less"), F.col("first")))
    return streaks.groupBy("student_id").agg(
        F.sum("length").alias("practice_days"),
        F.max(F.when(F.col("last") == end, F.col("length")).otherwise(0)).alias("current_streak"),
        F.max("length").alias("longest_streak"),
        longest["first"].alias("longest_start"),
    )
