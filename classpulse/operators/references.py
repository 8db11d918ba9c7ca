"""References between the feeds that lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of each feed that name something, and what they name.
REFERENCES = {
    "oral_results": {"userid": "person", "questiondocid": "question"},
    "result_details": {"userid": "person"},
    "family_links": {"parent_id": "person", "student_id": "person"},
    "payments": {"user_id": "person"},
    "parent_activity": {"user_id": "person"},
    "app_log": {"userid": "person"},
    "parent_clicks": {"user_id": "person"},
    "homework": {"studentid": "person"},
    "lead_log": {"student_id": "person"},
    "parent_devices": {"user_id": "person", "model": "phone"},
    "article_clicks": {"user_id": "person", "article_id": "article"},
    "student_feed": {"user_id": "person"},
}


def known_values(accounts: DataFrame, questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """All things that feeds can name, of any version: ``target, value``."""
    people = accounts.select(F.lit("person").alias("target"), F.col("id").cast("string").alias("value"))
    asked = questions.select(F.lit("question").alias("target"), F.col("doc_id").alias("value"))
    listed = catalog.where(F.col("kind").isin("article", "phone")).select(F.col("kind").alias("target"), F.col("id").alias("value"))
    return people.unionByName(asked).unionByName(listed).where("value IS NOT NULL").distinct()


def broken_references(feeds: Mapping[str, DataFrame], known: DataFrame, references: Mapping[str, Mapping[str, str]] = REFERENCES) -> DataFrame:
    """Per feed and column: ``table_name, column_name, total_rows, null_rows, broken_rows, broken_values``.

    A row is broken if it has a value that ``known`` (``target, value``) lacks;
    values compare exactly. Every reference has a row, also for an empty feed.

    Each feed is read once and reduced to its distinct values with their number
    of rows before anything is joined, so a value that most rows share is one row.
    """
    def counted(name: str) -> DataFrame:
        named = [
            F.struct(F.lit(column).alias("column_name"), F.lit(target).alias("target"), F.col(column).cast("string").alias("value"))
            for column, target in references[name].items()
        ]
        return (
            feeds[name].select(F.explode(F.array(*named)).alias("r")).groupBy("r.column_name", "r.target", "r.value")
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "column_name", "target", "value", "rows")
        )

    values = reduce(DataFrame.unionByName, [counted(name) for name in references])
    judged = values.join(known.withColumn("found", F.lit(True)), ["target", "value"], "left")
    missing = F.col("value").isNotNull() & F.col("found").isNull()
    sums = judged.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(missing, F.col("rows"))).alias("broken_rows"),
        F.count_if(missing).alias("broken_values"),
    )
    every = known.sparkSession.createDataFrame(
        [(name, column) for name, columns in references.items() for column in columns], "table_name string, column_name string"
    )
    return every.join(sums, ["table_name", "column_name"], "left").na.fill(0).select("table_name", "column_name", "total_rows", "null_rows", "broken_rows", "broken_values")
