"""Continuous jobs: oral scoring, parent-app log counts and daily registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.constants import FUNNEL_SINCE, PARENT_OP_GROUPS
from classpulse.operators import funnel, oral, parents
from classpulse.schemas import INPUT_SCHEMAS
from classpulse.session import job_output_dir
from classpulse.sources.daily_table import read_days
from classpulse.sources.tables import midnight, read_table
from classpulse.streaming.rollup import read_feed_stream, run_day_rollup


def oral_score_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Score oral attempts as they arrive and append them to the oral score table by day.

    Scoring is stateless: each row is parsed, checked and joined to the
    static prompt table, keeping its own ``dt``, so late rows land in their
    own day. The Parquet file sink commits each micro-batch exactly once
    through its log, and the query restarts from ``<out>/_checkpoint``.
    Returns the table as committed when the run ends.
    """
    out = out or job_output_dir(spark, "oral_score_stream")
    table, ck = f"{out}/table", f"{out}/_checkpoint"
    attempts = read_feed_stream(spark, source_dir, "oral_results", INPUT_SCHEMAS["oral_results"], max_files)
    prompts = oral.oral_questions(read_table(spark, source_dir, "question_bank"))
    parsed = oral.parse_oral_metrics(attempts).where(oral.is_valid_attempt())
    scored = parsed.join(
        prompts.select(F.col("doc_id").alias("questiondocid"), "text"), "questiondocid", "inner"
    ).select(*oral.ORAL_SCORE_COLUMNS)
    w = scored.writeStream.format("parquet").partitionBy("dt").option("checkpointLocation", ck)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start(table)
    if available_now:
        q.awaitTermination()
    return spark.read.schema(schemas.ORAL_SCORE).parquet(table)


def parent_log_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the per-day parent-app operation counts current from the streaming client log.

    A late row updates the day given by its ``dt``; see
    :mod:`classpulse.streaming.rollup` for how restarts stay exact.
    """
    out = out or job_output_dir(spark, "parent_log_stream")
    logs = read_feed_stream(spark, source_dir, "app_log", INPUT_SCHEMAS["app_log"], max_files)
    names = [n for n, _ in PARENT_OP_GROUPS]
    q = run_day_rollup(
        logs,
        partial=lambda b: parents.parent_log_counts(b),
        merge=lambda s: s.groupBy("userid", "dt").agg(*[F.sum(n).cast("bigint").alias(n) for n in names]),
        final=lambda s: s,
        day_col="dt",
        table_root=f"{out}/table",
        state_root=f"{out}/state",
        checkpoint=f"{out}/_checkpoint",
        available_now=available_now,
    )
    if available_now:
        q.awaitTermination()
    return read_days(spark, f"{out}/table", schemas.PARENT_LOG)


def registration_stream(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    since=FUNNEL_SINCE,
    available_now: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Keep daily registration counts current from the streaming lead log.

    The state kept per day is its distinct registered students, so a
    student's repeats arriving in different batches still count once.
    """
    out = out or job_output_dir(spark, "registration_stream")
    leads = read_feed_stream(spark, source_dir, "lead_log", INPUT_SCHEMAS["lead_log"], max_files)

    def partial(b: DataFrame) -> DataFrame:
        regs = b.where((F.col("create_datetime") > midnight(since)) & funnel.is_registration())
        return regs.select(F.to_date("create_datetime").alias("create_date"), "student_id").distinct()

    q = run_day_rollup(
        leads,
        partial=partial,
        merge=lambda s: s.distinct(),
        final=lambda s: s.groupBy("create_date").agg(F.count("student_id").alias("students")),
        day_col="create_date",
        table_root=f"{out}/table",
        state_root=f"{out}/state",
        checkpoint=f"{out}/_checkpoint",
        available_now=available_now,
    )
    if available_now:
        q.awaitTermination()
    return read_days(spark, f"{out}/table", schemas.DAILY_COUNT, partition_col="create_date").select(
        "create_date", "students"
    )
