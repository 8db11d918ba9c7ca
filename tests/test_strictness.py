"""Interrupted writes, long chains of links and invalid JSON; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from classpulse.functions.json_fields import first_prompt_text, json_whole_number
from classpulse.functions.payload import payload_number
from classpulse.operators.components import connected_components
from classpulse.operators.oral import explode_attempt_details
from classpulse.plans import daily
from classpulse.plans.pronunciation import report


def test_a_long_chain_is_one_component(spark):
    n = 3000
    edges = spark.range(n).select((F.col("id") * 7919 % (n + 1)).alias("src"), ((F.col("id") + 1) * 7919 % (n + 1)).alias("dst"))
    more = spark.createDataFrame([(9000, 9000), (9001, 9002), (9002, 9001), (None, 5)], "src long, dst long")
    found = connected_components(edges.unionByName(more))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, n + 1), (9000, 1), (9001, 2)}
    assert connected_components(more.limit(0)).count() == 0


def test_unfinished_folders_are_built_again(spark, data_root, scratch):
    day, source = dt.date(2016, 12, 1), f"{data_root}/sf0.001"
    for left in (f"lexicon/{day}", "oral_score/dt=2016-11-20"):
        spark.createDataFrame([], "content string, phonetic string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/{left}")
    daily.pronunciation_day(spark, source, scratch, day)
    stored = daily.read_report(spark, scratch, day)
    assert stored.count() == report(spark, source, day).count() > 0


def test_only_valid_json_is_read(spark):
    details = [
        '[{"content":"a","score":71},{"content":"b","score":"12d"},5,{"content":"c","score":"NaN"},{"content":"d","score":"6.5"}]',
        '{"content":"m"}', "[{'content':'m'}]", '[{"content":"m"}] junk', "", None, "[",
    ]
    rows = spark.createDataFrame([(1, d) for d in details], "userid long, detail string").selectExpr("*", "13 AS practiceid", "date'2016-10-01' AS dt")
    got = explode_attempt_details(rows, "2016-10-01", "2016-10-01", practice_ids=[13]).collect()
    assert [(r.content, r.score) for r in got] == [("a", 71.0), ("b", None), (None, None), ("c", None), ("d", 6.5)]
    # Every element of an array gives a row, whatever it is.
    mixed = spark.createDataFrame([(1, 13, '[{"content":"a"}, null, 5, "x", {}]')], "userid long, practiceid int, detail string").selectExpr("*", "date'2016-10-01' AS dt")
    got = explode_attempt_details(mixed, "2016-10-01", "2016-10-01", practice_ids=[13]).collect()
    assert [tuple(r) for r in got] == [(1, "a", None, None)] + 4 * [(1, None, None, None)]
    prompt = '{"sub_contents":[{"oral_dict":{"options":[{"text":"hi"}]}}]}'
    texts = spark.createDataFrame([(prompt,), (prompt + " x",), (prompt.replace('"', "'"),)], "t string")
    assert [r[0] for r in texts.select(first_prompt_text(F.col("t"))).collect()] == ["hi", None, None]
    wealth = spark.createDataFrame([('{"gold":5}',), ('{"gold":5} junk',), ("{'gold':5}",)], "t string")
    assert [r[0] for r in wealth.select(json_whole_number(F.col("t"), "$.gold")).collect()] == [5, None, None]
    payload = spark.createDataFrame([("{fluency=71d}",), ("{fluency=NaN}",), ("{fluency=-7.5e1}",)], "p string")
    assert [r[0] for r in payload.select(payload_number("p", "fluency")).collect()] == [None, None, -75.0]
