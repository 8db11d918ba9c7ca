"""Sales-lead funnel jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse import schemas
from classpulse.constants import FUNNEL_SINCE
from classpulse.operators import funnel
from classpulse.session import job_output_dir
from classpulse.sources.tables import read_table


def _leads(spark, src):
    return read_table(spark, src, "lead_log")


def daily_registrations(spark: SparkSession, source_dir: str, since=FUNNEL_SINCE) -> DataFrame:
    """Students registered for the live-class product per calendar day."""
    return funnel.daily_registrations(_leads(spark, source_dir), since)


def daily_distributions(spark: SparkSession, source_dir: str, since=FUNNEL_SINCE) -> DataFrame:
    """Students handed over to sales per calendar day."""
    return funnel.daily_distributions(_leads(spark, source_dir), since)


def funnel_conversion(spark: SparkSession, source_dir: str, since=FUNNEL_SINCE) -> DataFrame:
    """Overall counts of students at the hand-over stage, as first counted and keyed by student."""
    return funnel.funnel_conversion(_leads(spark, source_dir), since)


def registration_cohort_conversion(spark: SparkSession, source_dir: str, since=FUNNEL_SINCE) -> DataFrame:
    """Per registration day, students registered and those later handed over."""
    return funnel.registration_cohorts(_leads(spark, source_dir), since)


def lead_funnel_report(spark: SparkSession, source_dir: str, since=FUNNEL_SINCE, out: str | None = None) -> DataFrame:
    """The funnel job: write the daily funnel table and the overall conversion counts.

    ``<out>/daily`` holds one row per day with registered and distributed
    students; ``<out>/overall`` holds the one-row conversion counts. Returns
    the daily table as read back.
    """
    out = out or job_output_dir(spark, "lead_funnel")
    leads = _leads(spark, source_dir)
    funnel.daily_funnel(leads, since).write.mode("errorifexists").parquet(f"{out}/daily")
    funnel.funnel_conversion(leads, since).write.mode("errorifexists").parquet(f"{out}/overall")
    return spark.read.schema(schemas.DAILY_FUNNEL).parquet(f"{out}/daily")
