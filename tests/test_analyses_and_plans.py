"""Approximate and model-based analyses against exact computations, and physical-plan checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from classpulse.plans import parents as parent_jobs
from classpulse.plans import pronunciation
from classpulse.plans import students as student_jobs
from classpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def src(data_root):
    return str(data_root / "sf0.01")


def test_approx_daily_active_parents_within_five_percent(spark, src):
    approx = {r.dt: r.active_parents for r in parent_jobs.approx_daily_active_parents(spark, src).collect()}
    acts = read_table(spark, src, "parent_activity").where(F.col("is_active") == 1)
    exact = {r.dt: r.n for r in acts.groupBy("dt").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n, (d, approx[d], n)


def test_phoneme_quantiles_within_rank_bounds(spark, src):
    got = {r.phonetic: r for r in pronunciation.approx_phoneme_score_quantiles(spark, src).collect()}
    scores = {}
    for r in pronunciation.portfolio(spark, src, "2016-12-01").select("p", "score").collect():
        scores.setdefault(r.p, []).append(r.score)
    assert set(got) == set(scores)
    for p, values in scores.items():
        values.sort()
        n = len(values)
        assert got[p].n == n
        for q, value in ((0.5, got[p].p50), (0.9, got[p].p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= value <= values[hi - 1], (p, q, value)


def test_pay_propensity_beats_the_base_rate(spark, src):
    rows = parent_jobs.parent_pay_propensity(spark, src).collect()
    registered = parent_jobs.registered(spark, src, "2016-11-01").count()
    assert len(rows) == registered == len({r.parent_id for r in rows})
    labels = [r.label for r in rows]
    rate = sum(labels) / len(labels)
    assert 0 < rate < 1

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(r.probability, r.label) for r in rows) / len(rows)
    base = sum(loss(rate, y) for y in labels) / len(labels)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert model <= base + 1e-9


def test_phoneme_clusters_cover_every_reported_student(spark, src):
    clusters = pronunciation.student_phoneme_clusters(spark, src, k=4)
    rows = clusters.collect()
    students = {r.userid for r in pronunciation.report(spark, src).select("userid").distinct().collect()}
    assert {r.userid for r in rows} == students and len(rows) == len(students)
    assert all(0 <= r.cluster < 4 and r.distance >= 0 and 1 <= r.phonemes <= 39 for r in rows)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, src: pronunciation.report(s, src),
        lambda s, src: pronunciation.phoneme_lexicon(s, src),
        lambda s, src: pronunciation.phonetic_annotation_job(s, src),
        lambda s, src: parent_jobs.parent_features(s, src),
        lambda s, src: student_jobs.student_features(s, src),
        lambda s, src: pronunciation.practice_attempt_volume(s, src),
    ],
)
def test_plans_stay_in_the_jvm_without_products(spark, src, build):
    text = plan_text(build(spark, src))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_scans_push_filters_and_prune_columns(spark, src):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan_text(pronunciation.report(spark, src))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "oral_results" in line]
    assert len(scan) == 1, text
    for pushed in ("GreaterThanOrEqual(dt,2016-10-03)", "LessThanOrEqual(dt,2016-11-30)", "EqualTo(voicescoringmode,Normal)"):
        assert pushed in scan[0]
    read_schema = scan[0].split("ReadSchema: ")[1]
    assert "categoryid" not in read_schema and "oraldetails" in read_schema
    clicks = plan_text(parent_jobs.click_block(spark, src))
    assert "GreaterThanOrEqual(dt,2016-06-04)" in clicks and "LessThanOrEqual(dt,2016-12-01)" in clicks


@pytest.mark.parametrize(
    "build",
    [
        lambda s, src: pronunciation.report(s, src),
        lambda s, src: pronunciation.phoneme_lexicon(s, src),
        lambda s, src: parent_jobs.parent_features(s, src),
        lambda s, src: student_jobs.student_features(s, src),
    ],
)
def test_results_do_not_depend_on_partitioning(spark, src, build):
    from tests.conftest import normalized

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalized(build(spark, src).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized(build(spark, src).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_day_partitioned_feeds_prune_partitions(spark, data_root, scratch):
    from tests.conftest import normalized

    odd = str(data_root / "odd")
    feeds = f"{scratch}/feeds"
    read_table(spark, odd, "oral_results").write.partitionBy("dt").parquet(f"{feeds}/oral_results.parquet")
    read_table(spark, odd, "question_bank").write.parquet(f"{feeds}/question_bank.parquet")
    df = pronunciation.window_scores(spark, feeds, "2016-12-01")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line and "oral_results" in line]
    assert "PartitionFilters: [isnotnull(dt" in scan[0] and "(dt" in scan[0].split("PartitionFilters: ")[1].split("]")[0]
    assert normalized(df.collect()) == normalized(pronunciation.window_scores(spark, odd, "2016-12-01").collect())


def test_rolling_active_parents_within_five_percent(spark, src):
    approx = {r.dt: r.active_parents for r in parent_jobs.rolling_active_parents(spark, src).collect()}
    acts = read_table(spark, src, "parent_activity").where(F.col("is_active") == 1).select("user_id", "dt")
    days = acts.select("dt").distinct().withColumnRenamed("dt", "end")
    pairs = days.join(acts, (acts.dt <= days.end) & (acts.dt > F.date_sub(days.end, 30)))
    exact = {r.end: r.n for r in pairs.groupBy("end").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n, (d, approx[d], n)


def test_annotation_splits_a_hot_phrase(spark):
    from classpulse.operators import lexicon

    words = spark.createDataFrame([("red", 0, ["R", "EH", "D"])], "word string, variant int, phones array<string>")
    rows = spark.range(60_000, numPartitions=12).selectExpr("id", "if(id % 3 = 0, 'red', concat('red ', id)) AS content", "repeat(uuid(), 3) AS url")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = lexicon.annotate_phonetics(rows, "content", words)
        assert {tuple(r.ipa) for r in out.collect()} == {("r", "ɛ", "d")}
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
