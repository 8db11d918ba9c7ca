"""Sessions, recommendations, practice plans, drift, retention and erasure on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from classpulse.operators import practice, reading, retention, sessions
from classpulse.plans import accounts, parents
from classpulse.sources.tables import read_table, table_path


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2016-10-{text}")


def test_sessions_part_after_more_than_the_gap(spark):
    rows = [
        (1, "a", "open", at("01T10:00:00")), (1, "a", "open", at("01T10:00:00")),  # repeated
        (1, "b", None, at("01T10:30:00")),  # exactly the gap
        (1, "A", "x", at("01T11:00:00.000001")),  # a microsecond more
        (2, "a", "x", at("01T23:45:00")), (2, "a", "x", at("02T00:10:00.500000")), (2, "a", None, at("02T00:10:00.500000")),  # past midnight
        (2, "a", "x", at("02T00:59:00")), (None, "a", "x", at("01T10:00:00")), (3, "a", "x", None),
    ]
    events = spark.createDataFrame(rows, "userid long, appkey string, op string, event_time timestamp_ntz")
    found = sorted(tuple(r) for r in sessions.usage_sessions(events).collect())
    assert found == [
        (1, at("01T10:00:00"), at("01T10:30:00"), 1800.0, 2, 2),
        (1, at("01T11:00:00.000001"), at("01T11:00:00.000001"), 0.0, 1, 1),
        (2, at("01T23:45:00"), at("02T00:10:00.500000"), 1500.5, 3, 1),
        (2, at("02T00:59:00"), at("02T00:59:00"), 0.0, 1, 1),
    ]
    assert sessions.usage_sessions(events.limit(0)).count() == 0


def test_sessions_are_stored_by_the_day_they_start(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    rows = accounts.app_sessions(spark, src, out=f"{scratch}/sessions")
    days = spark.read.parquet(f"{scratch}/sessions")
    assert days.where("dt <> to_date(session_start)").isEmpty() and days.count() == rows.count()


@pytest.mark.parametrize(("shelf", "least"), [(200, 2), (3, 2), (3, 1), (3, 3)])
def test_recommendations_equal_comparing_all_articles(spark, monkeypatch, shelf, least):
    monkeypatch.setattr(reading, "SHELF", shelf)
    rng = random.Random(2)
    read = {u: set(rng.sample(range(30), rng.choice([1, 2, 4, 9]))) for u in range(40)} | {99: set(range(28))}  # one has read nearly all
    rows = [(u, f"{a:02d}") for u, articles in read.items() for a in articles]
    got = reading.recommend_articles(spark.createDataFrame(rows, "user_id long, article_id string"), top=5, neighbours=4, least_shared=least)

    readers = {f"{a:02d}": {u for u in read if a in read[u]} for a in range(30)}
    near: dict[str, list] = {a: [] for a in readers}
    for a, b in combinations(readers, 2):
        both = len(readers[a] & readers[b])
        if both >= least:
            for x, y in ((a, b), (b, a)):
                near[x].append((-both / len(readers[a] | readers[b]), y))
    expected = []
    for u, articles in read.items():
        mine, best = {f"{a:02d}" for a in articles}, {}
        for a in mine:
            for s, b in sorted(near[a])[:4]:
                if b not in mine:
                    best[b] = min(s, best.get(b, 0))
        expected += [(u, rank, b, -s) for rank, (s, b) in enumerate(sorted((s, b) for b, s in best.items())[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_a_heavy_reader_pairs_no_articles_that_nobody_else_shares(spark):
    rows = [(1, f"{a:03d}") for a in range(300)] + [(u, f"{a:03d}") for u in (2, 3) for a in (u, 7, 8)]
    reads = spark.createDataFrame(rows, "user_id long, article_id string")
    found = reading.shared_readers(reads, reading.article_readers(reads).localCheckpoint()).collect()
    assert {(*sorted((r.a, r.b)), r.both) for r in found} == {
        ("002", "007", 2), ("002", "008", 2), ("003", "007", 2), ("003", "008", 2), ("007", "008", 3),
    }


def test_recommendations_ignore_repeated_and_incomplete_clicks(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a")]
    odd = [*rows, *rows, (3, "a"), (None, "a"), (None, "b"), (None, None), (3, None), (3, "gone")]
    clicks = spark.createDataFrame(odd, "user_id long, article_id string")
    articles = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "article_id string")
    found = reading.recommend_articles(reading.distinct_reads(clicks, articles))
    assert [tuple(r) for r in found.collect()] == [(3, 1, "b", 2 / 3)]
    assert reading.recommend_articles(reading.distinct_reads(clicks.limit(0), articles)).isEmpty()


def test_practice_plans_skip_practised_words(spark):
    lexicon = spark.createDataFrame([("ab", ["a", "b"]), ("abc", ["a", "b", "c"]), ("a", ["a"]), ("aa", ["a"]), ("d", ["d"])], "word string, phonemes array<string>")
    weakest = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "d"), (4, "q")], "userid long, phonetic string")
    practised = spark.createDataFrame([(2, "ab"), (2, "ab"), (2, "a"), (2, "Abc"), (3, "d"), (1, None)], "userid long, text string")
    plan = practice.practice_plan(weakest, lexicon, practised, n=3).collect()
    assert sorted(tuple(r) for r in plan) == [(1, 1, "ab", 2), (1, 2, "abc", 2), (1, 3, "a", 1), (2, 1, "abc", 2), (2, 2, "aa", 1)]


def test_practice_plans_match_brute_force_without_holding_lists(spark):
    rng = random.Random(3)
    words = {f"w{k:03d}": sorted(rng.sample("abcdefgh", rng.randint(0, 6))) for k in range(300)}
    weak = {u: set(rng.sample("abcdefgh", rng.randint(1, 3))) for u in range(40)}
    done = {u: set(rng.sample(sorted(words), 280 if u == 7 else rng.choice([0, 1, 30]))) for u in weak}
    plan = practice.practice_plan(
        spark.createDataFrame([(u, p) for u, ps in weak.items() for p in ps], "userid long, phonetic string"),
        spark.createDataFrame(list(words.items()), "word string, phonemes array<string>"),
        spark.createDataFrame([(u, w) for u, ws in done.items() for w in ws], "userid long, text string"), n=5,
    )
    expected = []
    for u, ps in weak.items():
        found = sorted((-len(ps & set(own)), len(own), w) for w, own in words.items() if ps & set(own) and w not in done[u])
        expected += [(u, rank, w, -covered) for rank, (covered, _, w) in enumerate(found[:5], 1)]
    assert sorted(tuple(r) for r in plan.collect()) == sorted(expected)
    # Lists of words or of practised texts in one row would grow with the lexicon.
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in steps and "array_contains" not in steps


def test_a_day_has_not_drifted_from_itself(spark, data_root):
    rows = parents.parent_feature_drift(spark, str(data_root / "sf0.001"), "2016-12-01", base="2016-12-01").collect()
    assert len(rows) == 38 and all(r.distance == (None if r.mean is None else 0) and r.mean == r.base_mean for r in rows)
    later = parents.parent_feature_drift(spark, str(data_root / "sf0.001"), "2016-12-01").collect()
    assert len(later) == 38 and any(r.distance > 0 for r in later if r.distance is not None)


def test_cohorts_count_from_the_earliest_login_and_keep_quiet_weeks(spark):
    day = dt.date.fromisoformat
    people = spark.createDataFrame(
        [(1, 2, day("2016-11-16"), "ACTIVE"), (1, 2, day("2016-11-07"), "ACTIVE"), (2, 2, day("2016-11-13"), "ACTIVE"), (3, 2, day("2016-12-02"), "ACTIVE"),
         (4, 1, day("2016-11-07"), "ACTIVE"), (5, 2, day("2016-11-07"), "EXPIRED")],
        "id long, user_type int, min_login_day date, dp string",
    )
    activity = spark.createDataFrame(
        [(1, "app", 1, day("2016-11-06")), (1, "app", 1, day("2016-11-13")), (1, "wechat", 1, day("2016-11-12")), (2, "App", 1, day("2016-11-14")),
         (2, "wechat", 1, day("2016-11-28")), (1, "app", 0, day("2016-11-21")), (1, "app", 1, day("2016-12-02"))],
        "user_id long, client_type string, is_active int, dt date",
    )
    rows = sorted(tuple(r) for r in retention.weekly_retention(people, activity, "2016-12-01").collect())
    assert rows == [(day("2016-11-07"), week, 2, active, active / 2) for week, active in enumerate([1, 0, 0, 1])]


def test_erasure_leaves_nothing_to_erase(spark, data_root, scratch):
    src = str(data_root / "odd")
    out = f"{scratch}/copies"
    removed = accounts.account_erasure(spark, src, out)
    people = {r.person_id for r in removed.collect()}
    assert people == {r.person_id for r in removed.where("table_name = 'accounts'").collect()}
    assert accounts.account_erasure(spark, out).count() == 0
    for name, column in (("app_log", "userid"), ("payments", "user_id")):
        before, after = read_table(spark, src, name), spark.read.parquet(table_path(out, name))
        kept = before.where(F.col(column).isNull() | ~F.col(column).isin(list(people)))
        assert after.exceptAll(kept).isEmpty() and kept.exceptAll(after).isEmpty()
