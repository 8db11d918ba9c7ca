"""Jobs over all accounts, of students and parents alike: usage sessions, family reports and the erasure of deleted people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.constants import DEFAULT_AS_OF
from classpulse.operators import erasure, family_report, oral, sessions
from classpulse.plans import pronunciation
from classpulse.session import job_output_dir, stored
from classpulse.sources.daily_table import read_days, replace_day
from classpulse.sources.tables import as_date, read_table, scan_date_window, table_path


def app_sessions(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Group the client log into usage sessions, written to a new table by the day on which they start."""
    out = out or job_output_dir(spark, "app_sessions")
    found = sessions.usage_sessions(read_table(spark, source_dir, "app_log")).withColumn("dt", F.to_date("session_start"))
    found.hint("rebalance", "dt").write.partitionBy("dt").parquet(out)
    return spark.read.schema(schemas.USAGE_SESSION).parquet(out).select(*schemas.USAGE_SESSION.names)


def family_report_weekly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write day ``as_of`` of the weekly report for parents: each child's speaking, homework and app use.

    Attempts are parsed once, for the week and for the phoneme report. The
    result replaces day D of the report table.
    """
    out = out or job_output_dir(spark, "family_report")
    d = as_date(as_of)
    first, last = pronunciation.pronunciation_window(d)
    scores = stored(pronunciation.scores(spark, source_dir, first, d).select("userid", "text", "pronunciation", "audio", "dt"), "scores")
    worst = oral.worst_attempts(scan_date_window(scores, "dt", first, last))
    phonemes = oral.weakest_phoneme_examples(oral.phoneme_portfolio(worst, pronunciation.phoneme_lexicon(spark, source_dir)))
    accounts, links, homework, logs = (read_table(spark, source_dir, name) for name in ("accounts", "family_links", "homework", "app_log"))
    report = family_report.family_report(accounts, links, scores, phonemes, homework, logs, d)
    replace_day(report.withColumn("dt", F.lit(d)), out, d)
    return read_days(spark, out, schemas.FAMILY_REPORT, d, d)


def account_erasure(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write a copy of every feed without deleted people; return what was removed: ``person_id, table_name, removed_rows``.

    A person is deleted if an account version says so and none is current. The
    copies lie in ``out`` as the feeds do in ``source_dir``, which stays as it
    is, so the job can run on them again and then removes nothing. The report is
    kept in ``out`` too.
    """
    out = out or job_output_dir(spark, "account_erasure")
    people = stored(erasure.erased_people(read_table(spark, source_dir, "accounts")), "erased_people")
    report = None
    for name, columns in erasure.PERSON_COLUMNS.items():
        feed = read_table(spark, source_dir, name)
        erasure.without_people(feed, columns, people).write.parquet(table_path(out, name))
        rows = erasure.rows_naming(feed, columns, people).select("person_id", F.lit(name).alias("table_name"), "removed_rows")
        report = rows if report is None else report.unionByName(rows)
    report.write.parquet(table_path(out, "removed_rows"))
    return spark.read.schema(report.schema).parquet(table_path(out, "removed_rows"))
