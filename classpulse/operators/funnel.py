"""Sales-lead funnel of the live-class product: registrations and hand-overs to sales.

All counts are exact distinct students. Each report is a two-level
aggregation (per student, then per day or overall), so every level combines
rows map-side and no join or product is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.constants import (
    DISTRIBUTION_KIND,
    DISTRIBUTION_STATUS,
    FUNNEL_SINCE,
    REGISTRATION_KIND,
    REGISTRATION_STATUS,
)
from classpulse.sources.tables import midnight


def is_registration() -> Column:
    return (F.col("log_kind") == REGISTRATION_KIND) & (F.col("status") == REGISTRATION_STATUS)


def is_distribution() -> Column:
    return (F.col("log_kind") == DISTRIBUTION_KIND) & (F.col("status") == DISTRIBUTION_STATUS)


def funnel_rows(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    """Registration and hand-over rows created after midnight of ``since``, flagged."""
    rows = lead_log.where((F.col("create_datetime") > midnight(since)) & (is_registration() | is_distribution()))
    return rows.select(
        "student_id",
        "create_datetime",
        F.to_date("create_datetime").alias("create_date"),
        F.coalesce(is_registration(), F.lit(False)).alias("reg"),
        F.coalesce(is_distribution(), F.lit(False)).alias("dist"),
    )


def daily_stage_counts(lead_log: DataFrame, stage: Column, since=FUNNEL_SINCE) -> DataFrame:
    """Distinct students per calendar day of ``create_datetime`` among rows matching ``stage``."""
    rows = lead_log.where((F.col("create_datetime") > midnight(since)) & stage)
    return rows.groupBy(F.to_date("create_datetime").alias("create_date")).agg(
        F.countDistinct("student_id").alias("students")
    )


def daily_registrations(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    return daily_stage_counts(lead_log, is_registration(), since)


def daily_distributions(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    return daily_stage_counts(lead_log, is_distribution(), since)


def funnel_conversion(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    """One row: ``distributed`` (hand-over students, or 0 when nobody registered) and
    ``registered_and_distributed`` (students at both stages)."""
    per_student = funnel_rows(lead_log, since).groupBy("student_id").agg(
        F.max("reg").alias("reg"), F.max("dist").alias("dist")
    )
    totals = per_student.agg(
        F.count_if(F.col("dist")).alias("dist_students"),
        F.count_if(F.col("reg") & F.col("dist")).alias("registered_and_distributed"),
        F.count_if(F.col("reg")).alias("reg_students"),
    )
    return totals.select(
        F.when(F.col("reg_students") > 0, F.col("dist_students")).otherwise(F.lit(0)).cast("bigint").alias("distributed"),
        F.col("registered_and_distributed").cast("bigint"),
    )


def daily_funnel(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    """Per calendar day present at either stage: registered and distributed students, 0 where absent."""
    per_day_student = funnel_rows(lead_log, since).groupBy("create_date", "student_id").agg(
        F.max("reg").alias("reg"), F.max("dist").alias("dist")
    )
    return per_day_student.groupBy("create_date").agg(
        F.count_if(F.col("reg")).alias("registered"), F.count_if(F.col("dist")).alias("distributed")
    )


def registration_cohorts(lead_log: DataFrame, since=FUNNEL_SINCE) -> DataFrame:
    """Per first-registration day: students registered, and those handed over at or after that moment."""
    per_student = funnel_rows(lead_log, since).groupBy("student_id").agg(
        F.min(F.when(F.col("reg"), F.col("create_datetime"))).alias("first_reg"),
        F.max(F.when(F.col("dist"), F.col("create_datetime"))).alias("last_dist"),
    ).where(F.col("first_reg").isNotNull())
    return per_student.groupBy(F.to_date("first_reg").alias("create_date")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("last_dist") >= F.col("first_reg")).alias("converted"),
    )
