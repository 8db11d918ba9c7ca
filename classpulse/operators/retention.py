"""Weekly retention of cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.constants import CURRENT_VERSION
from classpulse.sources.tables import as_date, current_rows, scan_date_window


def weekly_retention(accounts: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """Share of parents active in each week since their first login: ``cohort_week, week_no, parents, active, retention``.

    A cohort holds the current parent accounts whose earliest first login, up to
    ``as_of``, falls into a week (from Monday). Each has a row for every week up
    to that of ``as_of``, also without activity. A parent is active in a week
    with an active row of WeChat or the app up to ``as_of``.
    """
    end = F.lit(as_date(as_of))
    first = (
        current_rows(accounts, "dp", CURRENT_VERSION).where((F.col("user_type") == 2) & (F.col("min_login_day") <= end))
        .groupBy(F.col("id").alias("user_id")).agg(F.trunc(F.min("min_login_day"), "week").alias("cohort_week"))
    )
    weeks = F.explode(F.sequence(F.lit(0), (F.datediff(F.trunc(end, "week"), "cohort_week") / 7).cast("int"))).alias("week_no")
    grid = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("parents")).select("cohort_week", weeks, "parents")
    active = (
        scan_date_window(activity, "dt", None, as_of).where((F.col("is_active") == 1) & F.col("client_type").isin("wechat", "app"))
        .select("user_id", F.trunc("dt", "week").alias("week")).distinct()
        .join(first, "user_id").where("week >= cohort_week")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(F.count(F.lit(1)).alias("active"))
    )
    return grid.join(active, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "parents", F.coalesce("active", F.lit(0)).cast("bigint").alias("active")
    ).withColumn("retention", F.col("active") / F.col("parents"))
