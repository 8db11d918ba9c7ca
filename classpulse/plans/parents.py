"""Parent feature jobs: daily log counts, profile, feature blocks and the wide parent table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse import schemas
from classpulse.constants import CURRENT_VERSION, DEFAULT_AS_OF, FEATURE_WINDOW_DAYS, MIN_PAY_AMOUNT
from classpulse.operators import attribution, drift, households, insights, parents, reading, retention
from classpulse.session import ensure_checkpoint_dir, job_output_dir
from classpulse.sources import files
from classpulse.sources.daily_table import read_days, replace_day, replace_days
from classpulse.sources.tables import as_date, current_rows, read_table, scan_date_window, trailing_window


def _t(spark, src, name):
    return read_table(spark, src, name)


def parent_log_rows(spark: SparkSession, source_dir: str, start, end) -> DataFrame:
    """Daily parent-app operation counts of the days ``start..end``: ``userid, flower, artical, walkman, dt``."""
    logs = scan_date_window(_t(spark, source_dir, "app_log"), "dt", start, end)
    return parents.parent_log_counts(logs).select("userid", "flower", "artical", "walkman", "dt")


def parent_log_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Count day ``as_of``'s flower, article and walkman operations per parent and write that day."""
    out = out or job_output_dir(spark, "parent_log")
    d = as_date(as_of)
    replace_day(parent_log_rows(spark, source_dir, d, d), out, d)
    return read_days(spark, out, schemas.PARENT_LOG, d, d)


def parent_log_backfill(
    spark: SparkSession,
    source_dir: str,
    start=dt.date(2016, 5, 1),
    end=dt.date(2016, 12, 31),
    out: str | None = None,
    progress_dir: str | None = None,
    chunk_days: int = 92,
) -> DataFrame:
    """Rebuild days ``start..end`` of the parent log table; restartable, idempotent."""
    out = out or job_output_dir(spark, "parent_log")
    replace_days(
        spark, lambda s, e: parent_log_rows(spark, source_dir, s, e), out, start, end,
        chunk_days=chunk_days, progress_dir=progress_dir,
    )
    return read_days(spark, out, schemas.PARENT_LOG, start, end)


# ---------------------------------------------------------------- the app's catalogue

def _catalog(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return _t(spark, source_dir, "app_catalog").where(F.col("kind") == kind)


def parent_device_brand(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct phone brands per parent on day ``as_of``; an unknown model gives a NULL brand."""
    brands = _catalog(spark, source_dir, "phone").select(F.col("id").alias("model"), F.col("name").alias("brand"))
    return parents.parent_device_brand(_t(spark, source_dir, "parent_devices"), brands, as_of)


def article_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current article's tags with their current names."""
    news = _catalog(spark, source_dir, "article").select("id", F.col("name").alias("title"), "taglist", "dp")
    tags = _catalog(spark, source_dir, "tag").select(
        F.col("id").try_cast("bigint").alias("id"), F.col("name").alias("tag_name"), "dp"
    )
    return parents.article_tags(news, tags)


# ---------------------------------------------------------------- blocks

def article_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twenty-two article-reading features per parent since 2016-09-01."""
    block = parents.article_features(_t(spark, source_dir, "article_clicks"), article_tags(spark, source_dir), as_of)
    return block.withColumnRenamed("user_id", "article_parent_id")


def click_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten parent-app click counters per parent summed over 181 days."""
    return parents.click_totals(_t(spark, source_dir, "parent_clicks"), as_of)


def log_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, daily_root: str | None = None) -> DataFrame:
    """181-day parent-log totals, from a stored daily table when given, else from the raw log."""
    end = as_date(as_of)
    if daily_root:
        return parents.parent_log_totals(read_days(spark, daily_root, schemas.PARENT_LOG), end)
    # From the raw log the window's rows are counted per user in one aggregation.
    logs = scan_date_window(_t(spark, source_dir, "app_log"), "dt", end - dt.timedelta(days=FEATURE_WINDOW_DAYS), end)
    return parents.parent_log_counts(logs, by=("userid",)).withColumnRenamed("userid", "log_parent_id")


def channel_activity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per parent, active rows on WeChat and on the app over 181 days (NULL without rows of a channel)."""
    return parents.channel_activity(_t(spark, source_dir, "parent_activity"), as_of)


def registered(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parents registered by ``as_of``."""
    return parents.registered_parents(_t(spark, source_dir, "accounts"), as_of)


def population(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """The population of the parent feature table."""
    return parents.parent_population(_t(spark, source_dir, "parent_activity"), as_of, strict=strict)


def payer_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime spend per paying user up to ``as_of`` from orders above 0.50."""
    return parents.payer_totals(_t(spark, source_dir, "payments"), as_of)


def activity_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lag_days: int = 1) -> DataFrame:
    """Previous day's channel activity of the parents registered by then."""
    e = as_date(as_of) - dt.timedelta(days=lag_days)
    prof = parents.parent_profile(registered(spark, source_dir, e), channel_activity(spark, source_dir, e))
    return prof.select(
        F.col("parent_id").alias("other_parent_id"),
        F.col("wechat_act").alias("wechat_act_day"),
        F.col("app_act").alias("app_act_day"),
    )


def pay_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, per_child: bool = False) -> DataFrame:
    """Household spend per parent: linked children plus own spend."""
    return parents.household_payments(
        payer_totals(spark, source_dir, as_of), _t(spark, source_dir, "family_links"),
        _t(spark, source_dir, "accounts"), per_child=per_child,
    )


def _export(spark: SparkSession, block: DataFrame, job: str, out: str | None) -> DataFrame:
    """Write a block as a TSV file with a header and return it as read back with its schema."""
    out = out or job_output_dir(spark, job)
    files.write_feature_tsv(block, out)
    return files.read_feature_tsv(spark, out, block.schema)


def parent_click_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The click block exported as TSV and read back."""
    return _export(spark, click_block(spark, source_dir, as_of), "parent_click_block", out)


def parent_log_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The 181-day parent log block exported as TSV and read back."""
    return _export(spark, log_block(spark, source_dir, as_of), "parent_log_block", out)


def parent_activity_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The previous day's channel activity of registered parents, exported as TSV and read back."""
    return _export(spark, activity_snapshot(spark, source_dir, as_of), "parent_activity_snapshot", out)


def parent_pay_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The household spend block exported as TSV and read back."""
    return _export(spark, pay_block(spark, source_dir, as_of), "parent_pay_block", out)


def parent_article_block(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The article-reading block exported as TSV and read back."""
    return _export(spark, article_block(spark, source_dir, as_of), "parent_article_block", out)


def feature_block_tsv_roundtrip(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The channel-activity block written as TSV and read back with its schema."""
    return _export(spark, channel_activity(spark, source_dir, as_of), "channel_activity_block", out)


# ---------------------------------------------------------------- daily tables

def parent_profile_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write day ``as_of``'s parent profile: registered parents, channel activity and phone brand."""
    out = out or job_output_dir(spark, "parent_profile")
    d = as_date(as_of)
    prof = parents.parent_profile(
        registered(spark, source_dir, d), channel_activity(spark, source_dir, d), parent_device_brand(spark, source_dir, d)
    )
    replace_day(prof.withColumn("dt", F.lit(d)), out, d)
    return read_days(spark, out, schemas.PARENT_PROFILE, d, d)


def parent_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, log_root: str | None = None) -> DataFrame:
    """The wide parent table: population left-joined to click, log, activity, pay and article blocks.

    Block keys are dropped, so the columns are ``u_parent_id``, ten click
    sums, three log sums, two activity counts, ``pay_amount`` and 22 reading
    features. With ``log_root`` the log sums come from that stored daily table.
    """
    blocks = [
        (click_block(spark, source_dir, as_of), "click_parent_id"),
        (log_block(spark, source_dir, as_of, daily_root=log_root), "log_parent_id"),
        (activity_snapshot(spark, source_dir, as_of), "other_parent_id"),
        (pay_block(spark, source_dir, as_of), "pay_parent_id"),
        (article_block(spark, source_dir, as_of), "article_parent_id"),
    ]
    return parents.assemble_wide(population(spark, source_dir, as_of), "u_parent_id", blocks)


def parent_feature_daily(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None, log_root: str | None = None
) -> DataFrame:
    """Write day ``as_of`` of the wide parent feature table."""
    out = out or job_output_dir(spark, "parent_feature")
    d = as_date(as_of)
    wide = parent_features(spark, source_dir, d, log_root).withColumn("dt", F.lit(d))
    replace_day(wide, out, d)
    schema = T.StructType(wide.schema.fields)
    return read_days(spark, out, schema, d, d)


def parent_feature_drift(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, base=None, out: str | None = None, log_root: str | None = None
) -> DataFrame:
    """Write day ``as_of``'s drift: each parent feature's missing values, mean and distribution against day ``base``.

    ``base`` is the day before by default. Every parent counts once.
    """
    out = out or job_output_dir(spark, "parent_feature_drift")
    d = as_date(as_of)
    days = [d, as_date(base) if base else d - dt.timedelta(days=1)]
    wide = [parent_features(spark, source_dir, day, log_root).dropDuplicates(["u_parent_id"]) for day in days]
    rows = drift.feature_drift(*wide, [c for c in wide[0].columns if c != "u_parent_id"])
    replace_day(rows.withColumn("dt", F.lit(d)), out, d)
    return read_days(spark, out, schemas.FEATURE_DRIFT, d, d)


# ---------------------------------------------------------------- households and analyses

def article_recommendations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """Current articles that each parent hasn't read but readers of the same articles have, over 181 days."""
    clicks = trailing_window(_t(spark, source_dir, "article_clicks"), "dt", as_of, FEATURE_WINDOW_DAYS)
    articles = current_rows(_catalog(spark, source_dir, "article"), "dp", CURRENT_VERSION).select(F.col("id").alias("article_id"))
    return reading.recommend_articles(reading.distinct_reads(clicks, articles), top)


def parent_retention_weekly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per week of first login, the share of parents active in each later week up to ``as_of``."""
    return retention.weekly_retention(_t(spark, source_dir, "accounts"), _t(spark, source_dir, "parent_activity"), as_of)


def payment_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue by the channels that families used in the 30 days before they paid."""
    touches = attribution.channel_days(_t(spark, source_dir, "parent_activity"), _t(spark, source_dir, "article_clicks"))
    return attribution.attribute_payments(_t(spark, source_dir, "payments"), _t(spark, source_dir, "family_links"), touches)


def household_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households: connected components of the current parent-child links."""
    ensure_checkpoint_dir(spark)
    return households.household_components(_t(spark, source_dir, "family_links"))


def household_spend(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime spend per household, each member once."""
    return households.household_spend(
        household_components(spark, source_dir), payer_totals(spark, source_dir, as_of)
    )


def approx_daily_active_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active parents per day."""
    return insights.approx_daily_active(_t(spark, source_dir, "parent_activity"))


def rolling_active_parents(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Approximate distinct active parents over the 30 days ending on each active day."""
    return insights.rolling_active(_t(spark, source_dir, "parent_activity"), days)


def parent_pay_propensity(spark: SparkSession, source_dir: str, as_of=dt.date(2016, 11, 1), horizon_days: int = 30) -> DataFrame:
    """Chance that a registered parent's household pays in the next ``horizon_days`` days.

    Features are the click, log, channel-activity and household-spend
    blocks at ``as_of`` (missing as 0), log-scaled; the label is a payment
    above 0.50 by the parent or a currently linked student in
    ``(as_of, as_of + horizon_days]``. A logistic regression is fitted on all
    registered parents with Spark ML and scores them.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    d = as_date(as_of)
    base = registered(spark, source_dir, d)
    clicks = click_block(spark, source_dir, d)
    logs = log_block(spark, source_dir, d)
    act = channel_activity(spark, source_dir, d)
    pay = pay_block(spark, source_dir, d)
    wide = parents.assemble_wide(
        base, "parent_id",
        [(clicks, "click_parent_id"), (logs, "log_parent_id"),
         (act.withColumnRenamed("user_id", "act_parent_id"), "act_parent_id"), (pay, "pay_parent_id")],
    )
    feature_cols = [c for c in wide.columns if c != "parent_id"]
    feats = wide.select(
        "parent_id",
        *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in feature_cols],
    )
    future = _t(spark, source_dir, "payments").where(
        (F.col("dt") > F.lit(d)) & (F.col("dt") <= F.lit(d + dt.timedelta(days=horizon_days)))
        & (F.col("pay_amount") > F.lit(MIN_PAY_AMOUNT).cast("decimal(18,2)")) & F.col("user_id").isNotNull()
    ).select("user_id").distinct()
    links = parents.current_links(_t(spark, source_dir, "family_links"))
    via_child = links.join(future.withColumnRenamed("user_id", "student_id"), "student_id", "left_semi").select(
        F.col("parent_id").alias("payer")
    )
    payers = via_child.unionByName(future.select(F.col("user_id").alias("payer"))).distinct()
    labelled = feats.join(payers.withColumnRenamed("payer", "parent_id").withColumn("label", F.lit(1)), "parent_id", "left")
    labelled = labelled.withColumn("label", F.coalesce(F.col("label"), F.lit(0)))
    ensure_checkpoint_dir(spark)
    # Materialise the training rows once in the shared checkpoint folder: the
    # optimiser passes over them many times and scoring reads them again.
    vec = (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(labelled.withColumn("label", F.col("label").cast("double")))
        .checkpoint()
    )
    if vec.isEmpty():
        return spark.createDataFrame([], "parent_id bigint, label int, probability double")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0).fit(vec)
    scored = model.transform(vec)
    return scored.select(
        "parent_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )

