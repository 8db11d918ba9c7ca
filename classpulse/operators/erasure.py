"""Erasure of deleted accounts from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns of each feed that name a person.
PERSON_COLUMNS = {
    "accounts": ("id",),
    "oral_results": ("userid",),
    "result_details": ("userid",),
    "family_links": ("parent_id", "student_id"),
    "payments": ("user_id",),
    "parent_activity": ("user_id",),
    "app_log": ("userid",),
    "parent_clicks": ("user_id",),
    "homework": ("studentid",),
    "lead_log": ("student_id",),
    "parent_devices": ("user_id",),
    "article_clicks": ("user_id",),
    "student_feed": ("user_id",),
}


def erased_people(accounts: DataFrame) -> DataFrame:
    """People with a deleted account version and no current one: ``person_id``."""
    versions = accounts.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("person_id")).agg(
        F.max(F.col("dp") == "DELETED").alias("deleted"), F.max(F.coalesce(F.col("dp") == "ACTIVE", F.lit(False))).alias("current")
    )
    return versions.where("deleted AND NOT current").select("person_id")


def without_people(table: DataFrame, columns: tuple[str, ...], people: DataFrame) -> DataFrame:
    """The rows of ``table`` that name none of ``people`` in ``columns``, unchanged; NULL names nobody."""
    for column in columns:
        table = table.join(people, table[column] == people["person_id"], "left_anti")
    return table


def rows_naming(table: DataFrame, columns: tuple[str, ...], people: DataFrame) -> DataFrame:
    """How many rows of ``table`` name each of ``people``: ``person_id, removed_rows``.

    A row that names two people counts for both, one that names a person twice
    counts once. Rows are counted before the join, so nobody's rows meet in one task.
    """
    named = F.explode(F.array_distinct(F.array(*columns))).alias("person_id")
    return table.select(named).groupBy("person_id").agg(F.count(F.lit(1)).alias("removed_rows")).join(people, "person_id", "left_semi")
