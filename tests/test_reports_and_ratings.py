"""Streaks, broken references, payment attribution, minimal pairs, ratings and family reports on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from classpulse.operators.attribution import attribute_payments, channel_days
from classpulse.operators.minimal_pairs import minimal_pairs, spoken_words
from classpulse.operators.ratings import skill_ratings
from classpulse.operators.references import broken_references
from classpulse.operators.streaks import practice_streaks
from classpulse.plans import accounts


def day(n: int) -> dt.date:
    return dt.date(2016, 3, 1) + dt.timedelta(days=n - 1)


def test_streaks_end_at_gaps_and_the_earliest_longest_counts(spark):
    practised = {1: [1, 2, 2, 4, 5, 9, 10], 2: [8, 9], 3: [11], 4: [-1, 0, 1, 10]}  # the last month ends on day 0
    rows = [(s, day(n)) for s, days in practised.items() for n in days] + [(None, day(3)), (1, None)]
    found = practice_streaks(spark.createDataFrame(rows, "student_id long, day date"), day(10))
    assert sorted(map(tuple, found.collect())) == [
        (1, 6, 2, 2, day(1)), (2, 2, 0, 2, day(8)), (4, 4, 1, 3, day(-1)),
    ]


def test_references_are_compared_exactly_and_empty_feeds_are_listed(spark):
    feeds = {
        "visits": spark.createDataFrame([(1, "x"), (7, "X"), (7, "x "), (None, None), (7, "x")], "who long, place string"),
        "empty": spark.createDataFrame([], "who long"),
    }
    known = spark.createDataFrame([("person", "1"), ("place", "x"), ("place", "7")], "target string, value string")
    found = broken_references(feeds, known, {"visits": {"who": "person", "place": "place"}, "empty": {"who": "person"}})
    assert sorted(map(tuple, found.collect())) == [("empty", "who", 0, 0, 0, 0), ("visits", "place", 5, 1, 2, 2), ("visits", "who", 5, 1, 3, 1)]


def test_orders_are_split_over_the_days_of_the_window(spark):
    payments = spark.createDataFrame(
        [("a", 1, "9.00", day(40)), ("a", 1, "9.00", day(40)), ("b", 2, "5.00", day(40)), ("c", 1, "0.50", day(40)), ("d", None, "7.00", day(40)), ("e", 1, "4.00", day(80))],
        "order_id string, user_id long, pay_amount string, dt date",
    ).selectExpr("order_id", "user_id", "CAST(pay_amount AS DECIMAL(18, 2)) AS pay_amount", "dt")
    links = spark.createDataFrame([(5, 1, "ACTIVE"), (5, 1, "ACTIVE"), (6, 1, "2015-01-01")], "parent_id long, student_id long, dp string")
    activity = spark.createDataFrame(
        [
            (5, "wechat", 1, day(10)), (1, "wechat", 1, day(10)), (5, "app", 1, day(39)),  # first and last day of the window; two people, one touch
            (5, "app", 1, day(9)), (5, "app", 1, day(40)), (5, "app", 0, day(20)), (5, "App", 1, day(21)), (6, "app", 1, day(22)),
        ],
        "user_id long, client_type string, is_active int, dt date",
    )
    clicks = spark.createDataFrame([(1, day(30)), (1, day(30)), (None, day(31))], "user_id long, dt date")
    found = attribute_payments(payments, links, channel_days(activity, clicks))
    april, may = dt.date(2016, 4, 1), dt.date(2016, 5, 1)
    assert sorted(map(tuple, found.collect())) == [
        (april, "app", 1, 3.0), (april, "article", 1, 3.0), (april, "none", 1, 5.0), (april, "wechat", 1, 3.0), (may, "none", 1, 4.0),
    ]


def test_minimal_pairs_differ_in_one_sound(spark):
    phones = {"bat": "B AE T", "bet": "B EH T", "bad": "B AE D", "bed": "B EH D", "batt": "B AE T", "at": "AE T", "i": "AY", "a": "EY"}
    dictionary = spark.createDataFrame(
        [(w, 0, p.split()) for w, p in phones.items()] + [("bat", 1, ["B", "EH", "D"])], "word string, variant int, phones array<string>"
    )
    texts = spark.createDataFrame([("Bat b-et bad",), ("batt bed  AT I",), ("a bat, unheard 12",), (None,)], "text string")
    found = minimal_pairs(spoken_words(texts, dictionary))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "i", 0, "ə", "aɪ"), ("bad", "bat", 2, "d", "t"), ("bad", "batt", 2, "d", "t"), ("bad", "bed", 1, "æ", "ɛ"),
        ("bat", "bet", 1, "æ", "ɛ"), ("batt", "bet", 1, "æ", "ɛ"), ("bed", "bet", 2, "d", "t"),
    ]


@pytest.mark.parametrize("busy", [0, 400])
def test_ratings_are_the_exact_minimum(spark, busy):
    rng = random.Random(4)
    rows = [(u, f"t{rng.randrange(1 + u, 14)}", 30.0 + 4 * u + rng.random() * 20) for u in range(12) for _ in range(rng.choice([1, 3, 30]))]
    rows += [(99, f"t{i % 3}", 90.0) for i in range(busy)]  # one account with most rows
    users, texts = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), 1 + len(users) + len(texts)))
    for i, (u, t, _) in enumerate(rows):
        design[i, [0, 1 + users.index(u), 1 + len(users) + texts.index(t)]] = 1
    penalty = np.diag([0.0] + [5.0] * (design.shape[1] - 1))
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r[2] for r in rows]))
    names = [("student", str(u)) for u in users] + [("prompt", t) for t in texts]
    got = {(r.kind, r.id): r for r in skill_ratings(spark.createDataFrame(rows, "userid long, text string, pronunciation double")).collect()}
    assert set(got) == set(names)
    for name, effect, column in zip(names, exact[1:], design.T[1:]):
        assert got[name].rating == pytest.approx(exact[0] + effect, rel=1e-4)
        assert got[name].attempts == column.sum()


def test_no_scores_give_no_ratings(spark):
    assert skill_ratings(spark.createDataFrame([], "userid long, text string, pronunciation double")).isEmpty()


def test_family_report_replaces_its_day(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    first = accounts.family_report_weekly(spark, src, "2016-11-30", out=scratch + "/report").collect()
    accounts.family_report_weekly(spark, src, "2016-12-01", out=scratch + "/report")
    again = accounts.family_report_weekly(spark, src, "2016-11-30", out=scratch + "/report").collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert {r.dt.isoformat() for r in spark.read.parquet(scratch + "/report").select("dt").distinct().collect()} == {"2016-11-30", "2016-12-01"}
