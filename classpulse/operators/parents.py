"""Parent features: populations, activity, app-log counts, clicks, spend and article reading.

Every block is one row per parent key, built with a single grouped
aggregation over its feed so each task combines its rows before the shuffle;
blocks are then left-joined to a population on one key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.constants import (
    ARTICLE_TOPICS,
    CURRENT_VERSION,
    FEATURE_WINDOW_DAYS,
    MIN_PAY_AMOUNT,
    PARENT_APP_KEYS,
    PARENT_CLICK_COUNTERS,
    PARENT_OP_GROUPS,
)
from classpulse.sources.tables import as_date, current_rows, scan_date_window, trailing_window


def registered_parents(accounts: DataFrame, as_of) -> DataFrame:
    """Current parent accounts whose first login is on or before ``as_of``: ``parent_id``."""
    return (
        current_rows(accounts)
        .where((F.col("user_type") == 2) & (F.col("min_login_day") <= F.lit(as_date(as_of))))
        .select(F.col("id").alias("parent_id"))
        .distinct()
    )


def parent_population(
    activity: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS, strict: bool = False
) -> DataFrame:
    """Monthly-active parents as the feature table's population: ``u_parent_id``.

    By default, as the feature table has always been built: all ``wechat``
    rows of any day, plus ``app`` rows after ``as_of - days`` with no upper
    bound, not deduplicated (a parent repeats once per row). ``strict`` bounds
    both channels to ``(as_of - days, as_of]`` and returns each parent once.
    """
    end = as_date(as_of)
    since = end - dt.timedelta(days=days)
    ct = F.col("client_type")
    if strict:
        rows = activity.where(
            ct.isin("wechat", "app") & (F.col("dt") > F.lit(since)) & (F.col("dt") <= F.lit(end))
        )
        return rows.select(F.col("user_id").alias("u_parent_id")).distinct()
    cond = (ct == "wechat") | ((ct == "app") & (F.col("dt") > F.lit(since)))
    return activity.where(cond).select(F.col("user_id").alias("u_parent_id"))


def channel_activity(activity: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Per parent, active-row counts on ``wechat`` and ``app`` over ``as_of-days..as_of``.

    A channel with no rows gives NULL; one with only inactive rows gives 0.
    One scan and one aggregation serve both channels.
    """
    rows = trailing_window(activity, "dt", as_of, days).where(
        F.col("client_type").isin("wechat", "app")
    )

    def active(channel: str) -> Column:
        on = F.col("client_type") == channel
        return F.sum(F.when(on, F.when(F.col("is_active") == 1, 1).otherwise(0))).cast("bigint")

    return rows.groupBy("user_id").agg(
        active("wechat").alias("wechat_act"), active("app").alias("app_act")
    )


def parent_log_counts(logs: DataFrame, op_groups=PARENT_OP_GROUPS, by: Sequence[str] = ("userid", "dt")) -> DataFrame:
    """Counts of each operation-code group in the Android and iOS parent-app logs.

    Both platforms arrive in one feed, so the union is a filter on ``appkey``.
    A user with only other codes gets zeros; NULL users form one group.
    """
    rows = logs.where(F.col("appkey").isin(list(PARENT_APP_KEYS)))
    aggs = [F.count_if(F.col("op").isin(list(codes))).alias(name) for name, codes in op_groups]
    return rows.groupBy(*by).agg(*aggs)


def parent_log_totals(daily: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS, op_groups=PARENT_OP_GROUPS) -> DataFrame:
    """Sums of stored daily parent-log counts over ``as_of-days..as_of``: ``log_parent_id`` and the groups."""
    rows = trailing_window(daily, "dt", as_of, days)
    return rows.groupBy(F.col("userid").alias("log_parent_id")).agg(
        *[F.sum(name).cast("bigint").alias(name) for name, _ in op_groups]
    )


def click_totals(clicks: DataFrame, as_of, days: int = FEATURE_WINDOW_DAYS) -> DataFrame:
    """Ten click counters summed over the window (NULL as 0): ``click_parent_id, <x>_sum``."""
    rows = trailing_window(clicks, "dt", as_of, days)
    return rows.groupBy(F.col("user_id").alias("click_parent_id")).agg(
        *[F.sum(F.coalesce(F.col(src), F.lit(0))).cast("bigint").alias(dst) for src, dst in PARENT_CLICK_COUNTERS]
    )


def payer_totals(payments: DataFrame, as_of, min_amount: str = MIN_PAY_AMOUNT) -> DataFrame:
    """Lifetime spend per user up to ``as_of`` from orders above ``min_amount``: ``user_id, pay_amount``.

    Re-delivered copies of an order count once. Orders are first reduced per
    ``(user_id, order_id)`` and then per user, so both steps combine map-side
    and a heavy payer is spread over its orders.
    """
    rows = payments.where(
        (F.col("dt") <= F.lit(as_date(as_of)))
        & (F.col("pay_amount") > F.lit(min_amount).cast("decimal(18,2)"))
        & F.col("user_id").isNotNull()
    )
    orders = rows.groupBy("user_id", "order_id").agg(F.max("pay_amount").alias("amount"))
    return orders.groupBy("user_id").agg(F.sum("amount").cast("decimal(28,2)").alias("pay_amount"))


def household_payments(
    totals: DataFrame, links: DataFrame, accounts: DataFrame, per_child: bool = False
) -> DataFrame:
    """Parent spend: linked children's totals plus the parent's own: ``pay_parent_id, pay_amount``.

    Branch 1 takes distinct ``(parent, child spend)`` pairs over current
    links, so two children with equal totals count once (``per_child``
    counts every linked child) and a child's spend goes in full to every
    linked parent; branch 2 is the current parent account's own spend. The
    branches are summed side by side.
    """
    current_links = current_rows(links).select("parent_id", "student_id").distinct()
    linked = current_links.join(
        totals.withColumnRenamed("user_id", "student_id"), "student_id", "inner"
    )
    children = (
        linked.select("parent_id", "pay_amount") if per_child
        else linked.select("parent_id", "pay_amount").distinct()
    )
    parents = (
        current_rows(accounts).where(F.col("user_type") == 2).select(F.col("id").alias("user_id"))
    )
    own = totals.join(parents, "user_id", "left_semi").select(
        F.col("user_id").alias("parent_id"), "pay_amount"
    ).distinct()
    both = children.unionByName(own)
    return both.groupBy(F.col("parent_id").alias("pay_parent_id")).agg(
        F.sum("pay_amount").cast("decimal(28,2)").alias("pay_amount")
    )


def parent_device_brand(devices: DataFrame, brands: DataFrame, as_of) -> DataFrame:
    """Distinct phone brands per user on ``as_of``; an unknown model gives a NULL brand."""
    day = devices.where(F.col("dt") == F.lit(as_date(as_of))).select("user_id", "model")
    return day.join(brands.select("model", "brand"), "model", "left").select("user_id", "brand").distinct()


def parent_profile(parents: DataFrame, activity: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Registered parents with channel activity and phone brand, one row per parent and brand."""
    prof = parents.join(activity.withColumnRenamed("user_id", "parent_id"), "parent_id", "left")
    if brands is None:
        prof = prof.withColumn("brand", F.lit(None).cast("string"))
    else:
        prof = prof.join(brands.withColumnRenamed("user_id", "parent_id"), "parent_id", "left")
    return prof.select("parent_id", "wechat_act", "app_act", "brand").distinct()


def article_tags(news: DataFrame, tags: DataFrame) -> DataFrame:
    """Each current article's tags with current tag names: ``id, title, tag_id, tag_name``.

    The tag list is JSON; ids may be wrapped as ``{"$numberLong": "n"}``. A
    tag without a current name has a NULL ``tag_name``.
    """
    ids = F.from_json(F.col("taglist"), "array<string>")
    exploded = current_rows(news).select("id", "title", F.explode(ids).alias("raw"))
    tag_id = F.coalesce(
        F.get_json_object("raw", "$['$numberLong']").try_cast("bigint"), F.col("raw").try_cast("bigint")
    )
    pairs = exploded.select("id", "title", tag_id.alias("tag_id")).distinct()
    names = current_rows(tags).select(F.col("id").alias("tag_id"), "tag_name").distinct()
    return pairs.join(names, "tag_id", "left").select("id", "title", "tag_id", "tag_name")


ENGAGEMENT = (
    ("help_sum", ("help_num",)),
    ("no_help_sum", ("no_help_num",)),
    ("share_sum", ("share", "transmit_num")),
    ("comment_sum", ("comment_num",)),
    ("more_click_sum", ("more_click",)),
    ("unfold_click_sum", ("unfold_click",)),
    ("praise_sum", ("praise_num",)),
)


def article_features(
    clicks: DataFrame, tagged: DataFrame, as_of, since=dt.date(2016, 9, 1), per_click: bool = False
) -> DataFrame:
    """Twenty-two reading features per parent over ``since..as_of``.

    ``article_sum``, distinct articles per topic, mean duration per topic and
    seven engagement sums. Clicks are left-joined to article tags, so an
    engagement on an article with k tags counts k times (``per_click``
    counts it once, summing engagement before the tag join). Distinct articles
    are counted after reducing to one row per parent, article and topic, which
    avoids Spark's row expansion for several distinct counts.
    """
    rows = scan_date_window(clicks, "dt", since, as_of).join(
        tagged.select(F.col("id").alias("article_id"), "tag_name"), "article_id", "left"
    )
    topic_aggs = []
    for prefix, name in ARTICLE_TOPICS:
        topic_aggs.append(F.max(F.when(F.col("tag_name") == name, 1).otherwise(0)).alias(f"is_{prefix}"))
    if per_click:
        window = scan_date_window(clicks, "dt", since, as_of)
        once = window.groupBy("user_id").agg(*[
            F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c in cols)).cast("bigint").alias(name)
            for name, cols in ENGAGEMENT
        ])
        base = article_features(clicks, tagged, as_of, since).drop(*[n for n, _ in ENGAGEMENT])
        return base.join(once, "user_id", "left")
    eng = [
        F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c in cols)).alias(name) for name, cols in ENGAGEMENT
    ]
    dur = [
        F.sum(F.when(F.col("tag_name") == name, F.col("duration"))).alias(f"d_{prefix}")
        for prefix, name in ARTICLE_TOPICS
    ] + [
        F.count(F.when(F.col("tag_name") == name, F.col("duration"))).alias(f"n_{prefix}")
        for prefix, name in ARTICLE_TOPICS
    ]
    per_article = rows.groupBy("user_id", "article_id").agg(*topic_aggs, *eng, *dur)
    out = per_article.groupBy("user_id").agg(
        F.count(F.col("article_id")).alias("article_sum"),
        *[F.sum(f"is_{p}").cast("bigint").alias(f"{p}_article_sum") for p, _ in ARTICLE_TOPICS],
        *[F.try_divide(F.sum(f"d_{p}"), F.sum(f"n_{p}")).alias(f"{p}_avg_duration") for p, _ in ARTICLE_TOPICS],
        *[F.sum(name).cast("bigint").alias(name) for name, _ in ENGAGEMENT],
    )
    return out


#: Repeated population rows that are restored from one array.
PIECE = 10_000


def assemble_wide(population: DataFrame, key: str, blocks: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join feature blocks to a population on one key, dropping each block's own key.

    An entity missing from a block gets NULLs; present entities keep the
    block's zeros. ``population`` has the key alone. Its repeated rows are
    counted before the joins and restored after them, so an entity with very
    many rows is one row in every join.
    """
    wide = population.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    for block, block_key in blocks:
        wide = wide.join(block, wide[key] == block[block_key], "left").drop(block[block_key])
    pieces = wide.withColumn("_piece", F.explode(F.expr(f"sequence(0, (_rows - 1) div {PIECE})")))
    size = F.least(F.lit(PIECE), F.col("_rows") - F.col("_piece") * PIECE)
    return pieces.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop("_rows", "_piece", "_row")


def current_links(links: DataFrame) -> DataFrame:
    return current_rows(links, "dp", CURRENT_VERSION).select("parent_id", "student_id").distinct()
