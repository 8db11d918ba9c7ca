"""Data-quality monitors over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import insights, oral, references
from classpulse.sources.tables import read_table


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per load day and lateness for the client log and the sales-lead log."""
    logs = insights.late_arrivals(read_table(spark, source_dir, "app_log"), "app_log", "event_time")
    leads = insights.late_arrivals(read_table(spark, source_dir, "lead_log"), "lead_log", "create_datetime")
    return logs.unionByName(leads)


def payload_quality_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and scoring mode: oral attempts and the share whose payload cannot be parsed."""
    return oral.payload_quality(read_table(spark, source_dir, "oral_results"))


def broken_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed column that names a person, question, article or phone: the rows whose value is unknown or missing."""
    feeds = {name: read_table(spark, source_dir, name) for name in references.REFERENCES}
    known = references.known_values(*(read_table(spark, source_dir, name) for name in ("accounts", "question_bank", "app_catalog")))
    return references.broken_references(feeds, known)
