"""Households: connected components of the current parent-child link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.components import connected_components
from classpulse.session import stored
from classpulse.sources.tables import current_rows


def link_edges(links: DataFrame) -> DataFrame:
    """The current parent-child links as edges ``src, dst``."""
    return current_rows(links).select(F.col("parent_id").alias("src"), F.col("student_id").alias("dst"))


def household_components(links: DataFrame) -> DataFrame:
    """One row per linked person: ``person_id, household_id`` (smallest member id), ``household_size``."""
    labels = stored(connected_components(link_edges(links)), "households")
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_size")), "household_sizes")
    return labels.join(sizes, "component").select(
        F.col("node").alias("person_id"),
        F.col("component").alias("household_id"),
        F.col("household_size").cast("bigint"),
    )


def household_spend(households: DataFrame, spend: DataFrame) -> DataFrame:
    """Per household: members and the summed spend of its members, each once (0 without spend)."""
    members = households.join(
        spend.withColumnRenamed("user_id", "person_id"), "person_id", "left"
    )
    return members.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("pay_amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("pay_amount"),
    )
