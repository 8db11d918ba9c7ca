"""Hand-computed cases of the parent, student, funnel and household operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from classpulse.operators import funnel, households, parents, students

D = dt.date(2016, 12, 1)


def days_before(n: int) -> dt.date:
    return D - dt.timedelta(days=n)


def test_click_window_is_closed_at_both_ends(spark):
    cols = "user_id long, mess_tab_click long, grow_tab_click long, study_tab_click long, edu_tab_click long, chat_click long, edu_artical_click long, select_artical_click long, sys_mess_click long, growth_task_click long, develop_click long, dt date"
    rows = [(1, 1, None, None, None, None, None, None, None, None, None, d)
            for d in (days_before(181), days_before(180), D, D + dt.timedelta(days=1))]
    rows.append((2, None, None, None, None, None, None, None, None, None, None, D))
    got = {r.click_parent_id: r for r in parents.click_totals(spark.createDataFrame(rows, cols), D).collect()}
    assert got[1].mess_tab_sum == 2 and got[1].develop_sum == 0
    assert got[2].mess_tab_sum == 0


def test_channel_activity_null_versus_zero(spark):
    rows = [(1, "app", 0, D), (2, "wechat", 1, D), (2, "wechat", 1, D), (2, "wechat", None, D), (3, "web", 1, D)]
    df = spark.createDataFrame(rows, "user_id long, client_type string, is_active int, dt date")
    got = {r.user_id: (r.wechat_act, r.app_act) for r in parents.channel_activity(df, D).collect()}
    assert got == {1: (None, 0), 2: (2, None)}


def test_population_keeps_precedence_quirk(spark):
    old = days_before(400)
    rows = [(1, "wechat", old), (2, "app", old), (3, "app", D + dt.timedelta(days=5)), (1, "wechat", D)]
    df = spark.createDataFrame(rows, "user_id long, client_type string, dt date")
    assert sorted(r.u_parent_id for r in parents.parent_population(df, D).collect()) == [1, 1, 3]


def test_household_payments_count_equal_child_totals_once(spark):
    pay = spark.createDataFrame(
        [("o1", 11, Decimal("10.00"), D), ("o2", 12, Decimal("10.00"), D), ("o3", 10, Decimal("10.00"), D),
         ("o3", 10, Decimal("10.00"), D), ("o4", 10, Decimal("0.50"), D)],
        "order_id string, user_id long, pay_amount decimal(18,2), dt date",
    )
    totals = parents.payer_totals(pay, D)
    assert {r.user_id: r.pay_amount for r in totals.collect()} == {
        10: Decimal("10.00"), 11: Decimal("10.00"), 12: Decimal("10.00")}
    links = spark.createDataFrame([(10, 11, "ACTIVE"), (10, 12, "ACTIVE"), (10, 12, "EXPIRED")],
                                  "parent_id long, student_id long, dp string")
    accounts = spark.createDataFrame([(10, 2, "ACTIVE")], "id long, user_type int, dp string")
    got = parents.household_payments(totals, links, accounts).collect()
    assert [(r.pay_parent_id, r.pay_amount) for r in got] == [(10, Decimal("20.00"))]


def test_parent_log_counts_groups_and_null_user(spark):
    rows = [(1, "parent_ios", "math_done_flower", D), (1, "parent_android", "o_cMuQDIW0", D),
            (1, "parent_android", "O_cMuQDIW0", D), (None, "parent_ios", "o_evLqCAFq", D),
            (2, "parent_ios", "other", D), (3, "UsaAdventure", "math_done_flower", D)]
    df = spark.createDataFrame(rows, "userid long, appkey string, op string, dt date")
    got = {r.userid: (r.flower, r.artical, r.walkman) for r in parents.parent_log_counts(df).collect()}
    assert got == {1: (1, 1, 0), None: (0, 0, 1), 2: (0, 0, 0)}


def test_student_population_excludes_first_homework_during_day(spark):
    rows = [(1, 1, dt.datetime(2016, 12, 1, 8, 0), "ACTIVE"), (2, 1, dt.datetime(2016, 12, 1, 0, 0), "ACTIVE"),
            (3, 2, dt.datetime(2016, 1, 1), "ACTIVE"), (4, 1, dt.datetime(2016, 1, 1), "EXPIRED")]
    df = spark.createDataFrame(rows, "id long, user_type int, first_hw_time timestamp_ntz, dp string")
    assert [r.student_id for r in students.student_population(df, D).collect()] == [2]


def test_homework_scores_count_null_scores(spark):
    rows = [(1, 102, None, dt.datetime(2016, 11, 30, 9), "ACTIVE")]
    df = spark.createDataFrame(rows, "studentid long, subjectid int, avgscore double, homeworkcreateat timestamp_ntz, dp string")
    (r,) = students.homework_scores(df, D).collect()
    assert (r.math_hw_finish_num, r.chinese_hw_finish_num, r.math_hw_score) == (1, 0, None)


def test_game_wealth_forms(spark):
    rows = [(1, 1, '{"gold":{"$numberLong":"120"},"ticket":3}', "ACTIVE"),
            (2, 1, '{"gold":"","ticket":null}', "ACTIVE"),
            (3, 1, '{"gold":"12"}', "ACTIVE"), (4, 1, "junk", "ACTIVE"), (5, 1, '{"gold":1.5}', "ACTIVE")]
    df = spark.createDataFrame(rows, "id long, user_type int, wealth string, dp string")
    got = {r.user_id: (r.gold_num, r.ticket_num) for r in students.game_wealth(df).collect()}
    assert got == {1: (120, 3), 2: (None, None), 3: (12, None), 4: (None, None), 5: (None, None)}


def test_exam_math_and_game_action_blocks(spark):
    exam = spark.createDataFrame([(1, 0, 0, D), (1, 0, 0, D), (2, 10, 7, D), (None, 5, 5, D)],
                                 "user_id long, result_num long, right_num long, dt date")
    got = {r.user_id: r for r in students.exam_accuracy(exam, D).collect()}
    assert got[1].afenti_exam_act_day == 2 and got[1].afenti_exam_correctness is None
    assert got[2].afenti_exam_correctness == 0.7 and set(got) == {1, 2}
    math = spark.createDataFrame([(1, 4, D), (1, 6, days_before(181))], "user_id long, result_num long, dt date")
    (m,) = students.math_practice(math, D).collect()
    assert (m.afenti_math_act_day, m.afenti_math_hw_num) == (1, 4)
    # Ledger comments made up for the test: arena, levels and arena+avatar entries.
    ledger = spark.createDataFrame(
        [(1, "竞技奖励", dt.datetime(2016, 11, 1, 10), "ACTIVE"), (1, "闯关 形象", dt.datetime(2016, 11, 2), "ACTIVE"),
         (1, "竞技", dt.datetime(2016, 11, 2), "EXPIRED")],
        "player_id long, comment string, created_at timestamp_ntz, dp string")
    (g,) = students.game_actions(ledger, D).collect()
    assert (g.combat_num, g.pass_num, g.form_num) == (1, 1, 1)


def test_device_brand_and_article_blocks(spark):
    devices = spark.createDataFrame([(1, "m1", D), (1, "m2", D), (2, "zz", D), (3, "m1", days_before(1))],
                                    "user_id long, model string, dt date")
    brands = spark.createDataFrame([("m1", "BrandA"), ("m2", "BrandB")], "model string, brand string")
    got = sorted((r.user_id, r.brand) for r in parents.parent_device_brand(devices, brands, D).collect())
    assert got == [(1, "BrandA"), (1, "BrandB"), (2, None)]

    news = spark.createDataFrame([("a1", "t1", '[{"$numberLong":"1"},{"$numberLong":"2"}]', "ACTIVE"),
                                  ("a2", "t2", "[3]", "ACTIVE"), ("a3", "t3", '[{"$numberLong":"1"}]', "EXPIRED")],
                                 "id string, title string, taglist string, dp string")
    tags = spark.createDataFrame([(1, "数学", "ACTIVE"), (2, "语文", "ACTIVE")], "id long, tag_name string, dp string")
    tagged = parents.article_tags(news, tags)
    assert sorted((r.id, r.tag_id, r.tag_name) for r in tagged.collect()) == [
        ("a1", 1, "数学"), ("a1", 2, "语文"), ("a2", 3, None)]
    cols = ("user_id long, article_id string, duration double, help_num long, no_help_num long, share long, "
            "transmit_num long, comment_num long, more_click long, unfold_click long, praise_num long, dt date")
    clicks = spark.createDataFrame([(9, "a1", 30.0, 1, 0, 1, 1, 0, 0, 0, 0, D), (9, "a2", 10.0, 0, 0, 0, 0, 0, 0, 0, 0, D)], cols)
    (f,) = parents.article_features(clicks, tagged, D).collect()
    assert f.article_sum == 2 and f.math_article_sum == 1 and f.che_article_sum == 1 and f.eng_article_sum == 0
    assert f.math_avg_duration == 30.0 and f.eng_avg_duration is None
    # One click on an article with two tags counts twice in the engagement sums.
    assert f.help_sum == 2 and f.share_sum == 4


def test_funnel_counts(spark):
    t = dt.datetime(2016, 10, 1, 12)
    rows = [(1, "status", 1, t), (2, "status", 1, t), (2, "distribute", 2, t), (3, "distribute", 2, t),
            (4, "status", 1, dt.datetime(2016, 9, 1, 0, 0))]
    df = spark.createDataFrame(rows, "student_id long, log_kind string, status int, create_datetime timestamp_ntz")
    (r,) = funnel.funnel_conversion(df).collect()
    assert (r.distributed, r.registered_and_distributed) == (2, 1)
    no_reg = df.where("log_kind = 'distribute'")
    (r,) = funnel.funnel_conversion(no_reg).collect()
    assert (r.distributed, r.registered_and_distributed) == (0, 0)
    daily = {r.create_date: r.students for r in funnel.daily_registrations(df).collect()}
    assert daily == {dt.date(2016, 10, 1): 2}


def test_cohort_conversion_needs_hand_over_after_registration(spark):
    rows = [(1, "status", 1, dt.datetime(2016, 10, 1, 12)), (1, "distribute", 2, dt.datetime(2016, 10, 1, 11)),
            (2, "status", 1, dt.datetime(2016, 10, 1, 9)), (2, "status", 1, dt.datetime(2016, 10, 3)),
            (2, "distribute", 2, dt.datetime(2016, 10, 2))]
    df = spark.createDataFrame(rows, "student_id long, log_kind string, status int, create_datetime timestamp_ntz")
    got = [(r.create_date, r.registered, r.converted) for r in funnel.registration_cohorts(df).collect()]
    assert got == [(dt.date(2016, 10, 1), 2, 1)]


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in comps.values() for x in members}


def test_households_match_union_find(spark):
    # A long chain (needs several rounds), a star, repeats and expired links.
    pairs = [(i, i + 1) for i in range(100, 130)] + [(200, s) for s in range(300, 320)] + [(201, 300), (5, 6), (5, 6)]
    rows = [(a, b, "ACTIVE") for a, b in pairs] + [(6, 100, "EXPIRED")]
    links = spark.createDataFrame(rows, "parent_id long, student_id long, dp string")
    got = {r.person_id: (r.household_id, r.household_size) for r in households.household_components(links).collect()}
    assert got == union_find(pairs)


def test_households_of_the_odd_tables_match_union_find(spark, data_root):
    links = spark.read.parquet(str(data_root / "odd" / "family_links.parquet"))
    pairs = [(r.parent_id, r.student_id) for r in links.where("dp = 'ACTIVE'").collect()]
    got = {r.person_id: (r.household_id, r.household_size) for r in households.household_components(links).collect()}
    assert got == union_find(pairs)


def test_options_strict_population_per_child_and_unique_wealth(spark):
    old = days_before(400)
    rows = [(1, "wechat", old), (1, "wechat", D), (1, "app", D), (2, "app", days_before(10)), (3, "app", D + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "user_id long, client_type string, dt date")
    assert sorted(r.u_parent_id for r in parents.parent_population(df, D, strict=True).collect()) == [1, 2]

    totals = spark.createDataFrame([(11, Decimal("10.00")), (12, Decimal("10.00")), (10, Decimal("10.00"))],
                                   "user_id long, pay_amount decimal(28,2)")
    links = spark.createDataFrame([(10, 11, "ACTIVE"), (10, 12, "ACTIVE")], "parent_id long, student_id long, dp string")
    accounts = spark.createDataFrame([(10, 2, "ACTIVE")], "id long, user_type int, dp string")
    (r,) = parents.household_payments(totals, links, accounts, per_child=True).collect()
    assert r.pay_amount == Decimal("30.00")

    wealth = spark.createDataFrame([(1, 1, '{"gold":5,"ticket":1}', "ACTIVE"), (1, 1, '{"gold":7}', "ACTIVE")],
                                   "id long, user_type int, wealth string, dp string")
    assert students.game_wealth(wealth).count() == 2
    assert [(r.gold_num, r.ticket_num) for r in students.game_wealth(wealth, unique=True).collect()] == [(7, 1)]


def test_article_engagement_per_click(spark):
    news = spark.createDataFrame([("a1", "t1", "[1,2]", "ACTIVE")], "id string, title string, taglist string, dp string")
    tags = spark.createDataFrame([(1, "数学", "ACTIVE"), (2, "语文", "ACTIVE")], "id long, tag_name string, dp string")
    cols = ("user_id long, article_id string, duration double, help_num long, no_help_num long, share long, "
            "transmit_num long, comment_num long, more_click long, unfold_click long, praise_num long, dt date")
    clicks = spark.createDataFrame([(9, "a1", 30.0, 1, 0, 0, 0, 0, 0, 0, 0, D)], cols)
    tagged = parents.article_tags(news, tags)
    (joined,) = parents.article_features(clicks, tagged, D).collect()
    (once,) = parents.article_features(clicks, tagged, D, per_click=True).collect()
    assert (joined.article_sum, joined.help_sum) == (1, 2)
    assert (once.article_sum, once.help_sum, once.math_article_sum) == (1, 1, 1)
