"""Revenue credited to the channels that a family used before it paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.constants import MIN_PAY_AMOUNT
from classpulse.operators.parents import current_links


def channel_days(activity: DataFrame, article_clicks: DataFrame) -> DataFrame:
    """The days on which each parent used a channel: ``person, channel, day``, each once."""
    used = activity.where((F.col("is_active") == 1) & F.col("client_type").isin("wechat", "app"))
    rows = used.select(F.col("user_id").alias("person"), F.col("client_type").alias("channel"), F.col("dt").alias("day")).unionByName(
        article_clicks.select(F.col("user_id").alias("person"), F.lit("article").alias("channel"), F.col("dt").alias("day"))
    )
    return rows.where("person IS NOT NULL").distinct()


def attribute_payments(payments: DataFrame, links: DataFrame, touches: DataFrame, days: int = 30, min_amount: str = MIN_PAY_AMOUNT) -> DataFrame:
    """Monthly revenue by channel: ``month, channel, orders, amount``.

    An order above ``min_amount`` is credited in equal parts to the distinct
    ``channel, day`` that the payer or a linked parent has in ``touches`` within
    the ``days`` days before it, or to ``none``. Copies of an order count once.

    Orders and touches meet by person and stretch of ``days`` days, two of which
    cover any window: nobody's payments are compared with their whole history.
    """
    orders = payments.where((F.col("pay_amount") > F.lit(min_amount).cast("decimal(18,2)")) & F.col("user_id").isNotNull()).select(
        "order_id", "user_id", F.col("pay_amount").cast("double").alias("pay_amount"), "dt"
    ).distinct()

    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    parents = orders.join(current_links(links), orders["user_id"] == F.col("student_id")).select("order_id", "dt", F.col("parent_id").alias("person"))
    people = orders.select("order_id", "dt", F.col("user_id").alias("person")).unionByName(parents).distinct()
    windows = people.withColumn("stretch", F.explode(F.sequence(stretch(F.date_sub("dt", days)), stretch(F.date_sub("dt", 1)))))
    met = (
        windows.join(touches.withColumn("stretch", stretch(F.col("day"))), ["person", "stretch"])
        .where((F.col("day") >= F.date_sub("dt", days)) & (F.col("day") < F.col("dt")))
        .select("order_id", "channel", "day").distinct()
    )
    credit = (
        met.groupBy("order_id", "channel").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("order_id").agg(F.collect_list(F.struct("channel", "n")).alias("channels"), F.sum("n").alias("all"))
    )
    none = F.array(F.struct(F.lit("none").alias("channel"), F.lit(1).cast("bigint").alias("n")))
    shares = orders.join(credit, "order_id", "left").select(
        F.trunc("dt", "month").alias("month"), "pay_amount", F.coalesce("all", F.lit(1)).alias("all"), F.explode(F.coalesce("channels", none)).alias("c")
    )
    return shares.groupBy("month", "c.channel").agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("pay_amount") * F.col("c.n") / F.col("all")).alias("amount"))
