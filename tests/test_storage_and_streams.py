"""Day tables, exchange files and streams: idempotent reruns, restarts and lossless round trips."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.operators import funnel, oral, parents
from classpulse.plans import pronunciation
from classpulse.sources import files
from classpulse.sources.daily_table import read_days, replace_day, replace_days
from classpulse.sources.tables import read_table
from classpulse.streaming import jobs
from tests.conftest import normalized

D1, D2, D3 = dt.date(2016, 12, 1), dt.date(2016, 12, 2), dt.date(2016, 12, 3)


def rows_of(spark, pairs):
    return spark.createDataFrame(pairs, "k long, dt date")


def test_replace_day_is_idempotent_and_empty_clears(spark, scratch):
    root = f"{scratch}/t"
    schema = "k long, dt date"
    replace_day(rows_of(spark, [(1, D1), (2, D1)]), root, D1)
    replace_day(rows_of(spark, [(3, D2)]), root, D2)
    replace_day(rows_of(spark, [(1, D1), (2, D1)]), root, D1)
    got = sorted((r.k, r.dt) for r in spark.read.schema(schema).parquet(root).collect())
    assert got == [(1, D1), (2, D1), (3, D2)]
    replace_day(spark.createDataFrame([], schema), root, D1)
    got = sorted((r.k, r.dt) for r in spark.read.schema(schema).parquet(root).collect())
    assert got == [(3, D2)]


def test_a_day_stays_readable_when_its_replacement_stops(spark, scratch):
    root = f"{scratch}/t"
    replace_day(rows_of(spark, [(1, D1), (2, D1)]), root, D1)
    # Made to fail in its last row, when others are written already.
    broken = spark.range(1000, numPartitions=4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("k"), F.lit(D1).alias("dt"))
    with pytest.raises(Exception, match="stopped"):
        replace_day(broken, root, D1)
    assert sorted(r.k for r in read_days(spark, root, broken.schema, D1, D1).collect()) == [1, 2]


def test_replace_days_restarts_and_clears_emptied_days(spark, scratch):
    root, progress = f"{scratch}/t", f"{scratch}/progress"
    schema = spark.createDataFrame([], "k long, dt date").schema
    data = {D1: [(1, D1)], D2: [(2, D2)], D3: [(3, D3)]}

    def build(rows):
        def make(s, e):
            return spark.createDataFrame([r for d, rs in rows.items() if s <= d <= e for r in rs], schema)
        return make

    replace_days(spark, build(data), root, D1, D3, chunk_days=1)
    # Day 2 now has no rows; a run that stops after its first chunk is restarted.
    changed = {D1: [(10, D1)], D2: [], D3: [(30, D3)]}
    calls = []

    def failing(s, e):
        calls.append(s)
        if s == D2:
            raise RuntimeError("stopped")
        return build(changed)(s, e)

    with pytest.raises(RuntimeError):
        replace_days(spark, failing, root, D1, D3, chunk_days=1, progress_dir=progress)
    assert calls == [D1, D2]
    resumed = []

    def recording(s, e):
        resumed.append(s)
        return build(changed)(s, e)

    replace_days(spark, recording, root, D1, D3, chunk_days=1, progress_dir=progress)
    # The finished first day is skipped on restart.
    assert resumed == [D2, D3]
    got = sorted((r.k, r.dt) for r in read_days(spark, root, schema).collect())
    assert got == [(10, D1), (30, D3)]
    # A rerun without progress gives the same table.
    replace_days(spark, build(changed), root, D1, D3, chunk_days=2)
    assert sorted((r.k, r.dt) for r in read_days(spark, root, schema).collect()) == got


def test_feature_tsv_round_trip_keeps_types_and_nulls(spark, scratch):
    block = spark.createDataFrame([(1, None, 0), (2, 3, None), (None, 0, 0)],
                                  "user_id long, wechat_act long, app_act long")
    files.write_feature_tsv(block, f"{scratch}/b")
    back = files.read_feature_tsv(spark, f"{scratch}/b", block.schema)
    assert back.schema == block.schema
    assert normalized(back.collect()) == normalized(block.collect())
    first = sorted(p for p in os.listdir(f"{scratch}/b") if p.endswith(".csv"))[0]
    assert open(f"{scratch}/b/{first}").readline().rstrip("\n") == "user_id\twechat_act\tapp_act"


def test_lexicon_json_round_trip(spark, scratch):
    lex = spark.createDataFrame([("red", ["d", "r", "ɛ"]), ("gizmo", []), ('say "hi"', ["h"])], schemas.LEXICON)
    files.write_lexicon_json(lex, f"{scratch}/lex")
    back = files.read_lexicon_json(spark, f"{scratch}/lex")
    assert normalized(back.collect()) == normalized(lex.collect())


def test_phrase_list_keeps_edge_spaces_and_null(spark, scratch):
    texts = [" a ", "", None, 'x,"y"', "two\nlines", "\\N", "\\\\N", "\\n", "a\\N"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    files.write_phrase_list(df, f"{scratch}/p", fmt="csv", single_file=True)
    assert len([p for p in os.listdir(f"{scratch}/p") if p.endswith(".csv")]) == 1
    back = files.read_phrase_list(spark, f"{scratch}/p", fmt="csv", col="content")
    assert sorted(map(repr, (r.content for r in back.collect()))) == sorted(map(repr, texts))


def split_feed(data_root, scratch, name, parts, shuffled=False):
    """Copy a feed into ``parts`` files (ordered by load day, or shuffled) and return their paths."""
    table = pq.read_table(str(data_root / "odd" / f"{name}.parquet"))
    if shuffled:
        order = list(range(table.num_rows))
        random.Random(5).shuffle(order)
        table = table.take(order)
    else:
        table = table.sort_by([("dt", "ascending")])
    folder = f"{scratch}/incoming/{name}"
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return folder, paths


def stage(scratch, name, paths, upto):
    """Make the first ``upto`` files visible to the stream under ``<scratch>/feeds/<name>.parquet``."""
    folder = f"{scratch}/feeds/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)
    return f"{scratch}/feeds"


def test_registration_stream_restart_is_exact(spark, data_root, scratch):
    _, paths = split_feed(data_root, scratch, "lead_log", 6)
    out = f"{scratch}/out"
    feeds = stage(scratch, "lead_log", paths, 3)
    jobs.registration_stream(spark, feeds, out=out, max_files=1)
    feeds = stage(scratch, "lead_log", paths, 6)
    got = jobs.registration_stream(spark, feeds, out=out, max_files=2)
    again = jobs.registration_stream(spark, feeds, out=out)
    expected = funnel.daily_registrations(read_table(spark, str(data_root / "odd"), "lead_log"))
    assert normalized(got.collect()) == normalized(expected.select("create_date", "students").collect())
    assert normalized(again.collect()) == normalized(got.collect())


def test_parent_log_stream_restart_is_exact(spark, data_root, scratch):
    _, paths = split_feed(data_root, scratch, "app_log", 4)
    out = f"{scratch}/out"
    feeds = stage(scratch, "app_log", paths, 2)
    jobs.parent_log_stream(spark, feeds, out=out, max_files=1)
    feeds = stage(scratch, "app_log", paths, 4)
    got = jobs.parent_log_stream(spark, feeds, out=out, max_files=1)
    logs = read_table(spark, str(data_root / "odd"), "app_log")
    expected = parents.parent_log_counts(logs).select("userid", "flower", "artical", "walkman", "dt")
    assert normalized(got.collect()) == normalized(expected.collect())


def test_oral_score_stream_restart_is_exact(spark, data_root, scratch):
    _, paths = split_feed(data_root, scratch, "oral_results", 3)
    shutil.copyfile(str(data_root / "odd" / "question_bank.parquet"), f"{scratch}/question_bank.parquet")
    out = f"{scratch}/out"
    feeds = stage(scratch, "oral_results", paths, 1)
    os.link(f"{scratch}/question_bank.parquet", f"{feeds}/question_bank.parquet")
    jobs.oral_score_stream(spark, feeds, out=out)
    feeds = stage(scratch, "oral_results", paths, 3)
    got = jobs.oral_score_stream(spark, feeds, out=out, max_files=1)
    src = str(data_root / "odd")
    expected = oral.oral_scores(read_table(spark, src, "oral_results"), pronunciation.questions(spark, src),
                                dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_report_from_stored_scores_equals_report_from_raw(spark, data_root, scratch):
    src = str(data_root / "sf0.01")
    scores_root = f"{scratch}/scores"
    pronunciation.oral_score_backfill(spark, src, "2016-10-01", "2016-11-30", out=scores_root, chunk_days=20)
    lexicon_path = f"{scratch}/lexicon"
    pronunciation.phoneme_lexicon_build(spark, src, out=lexicon_path)
    stored = pronunciation.phonetic_report_daily(
        spark, src, out=f"{scratch}/a", scores_root=scores_root, lexicon_path=lexicon_path
    )
    raw = pronunciation.phonetic_report_daily(spark, src, out=f"{scratch}/b")
    assert normalized(stored.collect()) == normalized(raw.collect())
    assert raw.where(F.col("score_min") > F.col("score_mean")).count() == 0


def test_log_block_from_stored_days_equals_direct_count(spark, data_root, scratch):
    from classpulse.plans import parents as parent_jobs

    src = str(data_root / "odd")
    daily = f"{scratch}/parent_log"
    parent_jobs.parent_log_backfill(spark, src, "2016-06-01", "2016-12-01", out=daily, chunk_days=60)
    stored = parent_jobs.log_block(spark, src, "2016-12-01", daily_root=daily)
    direct = parent_jobs.log_block(spark, src, "2016-12-01")
    assert normalized(stored.collect()) == normalized(direct.collect())


def test_unwritten_table_reads_as_empty(spark, scratch):
    df = read_days(spark, f"{scratch}/never", schemas.PARENT_LOG)
    assert df.count() == 0 and df.schema == schemas.PARENT_LOG


def test_daily_flows_match_the_direct_jobs(spark, data_root, scratch):
    from classpulse.plans import daily
    from classpulse.plans import parents as parent_jobs

    src = str(data_root / "sf0.01")
    wh = f"{scratch}/warehouse"
    written = daily.run_day(spark, src, wh, "2016-12-01")
    daily.run_day(spark, src, wh, "2016-12-01")
    assert set(written) >= {"phonetic_report", "parent_feature", "student_feature"}
    report = daily.read_report(spark, wh, "2016-12-01")
    direct = pronunciation.phonetic_report_daily(spark, src, "2016-12-01", out=f"{scratch}/direct")
    assert normalized(report.collect()) == normalized(direct.collect())
    wide = spark.read.parquet(f"{wh}/parent_feature").drop("dt")
    assert normalized(wide.collect()) == normalized(parent_jobs.parent_features(spark, src, "2016-12-01").collect())
    # The next day reuses the stored days and adds one.
    daily.pronunciation_day(spark, src, wh, "2016-12-02")
    nxt = daily.read_report(spark, wh, "2016-12-02")
    assert normalized(nxt.collect()) == normalized(pronunciation.report(spark, src, "2016-12-02").collect())


def test_streams_add_late_rows_to_their_own_day(spark, data_root, scratch):
    # Files hold rows of all days in random order, so every batch brings rows
    # for days that earlier batches already counted.
    _, paths = split_feed(data_root, scratch, "app_log", 5, shuffled=True)
    feeds = stage(scratch, "app_log", paths, 5)
    got = jobs.parent_log_stream(spark, feeds, out=f"{scratch}/out", max_files=1)
    logs = read_table(spark, str(data_root / "odd"), "app_log")
    expected = parents.parent_log_counts(logs).select("userid", "flower", "artical", "walkman", "dt")
    assert normalized(got.collect()) == normalized(expected.collect())

    _, paths = split_feed(data_root, scratch, "lead_log", 5, shuffled=True)
    feeds = stage(scratch, "lead_log", paths, 5)
    regs = jobs.registration_stream(spark, feeds, out=f"{scratch}/regs", max_files=1)
    expected = funnel.daily_registrations(read_table(spark, str(data_root / "odd"), "lead_log"))
    assert normalized(regs.collect()) == normalized(expected.select("create_date", "students").collect())


def test_a_day_keeps_few_states_however_many_batches_touch_it(spark, scratch):
    from classpulse.streaming.rollup import day_rollup_batch

    run = day_rollup_batch(
        partial=lambda b: b, merge=lambda s: s.distinct(), final=lambda s: s.groupBy("dt").agg(F.count("k").alias("n")),
        day_col="dt", table_root=f"{scratch}/table", state_root=f"{scratch}/state",
    )
    for k in range(6):
        run(rows_of(spark, [(k, D1), (0, D1)] + [(k, D2)] * (k == 2)), k)
    assert sorted(os.listdir(f"{scratch}/state/dt={D1}")) == ["batch=4", "batch=5"]
    run(rows_of(spark, [(5, D1), (0, D1)]), 5)  # replayed
    got = {r.dt: r.n for r in spark.read.schema("n long, dt date").parquet(f"{scratch}/table").collect()}
    assert got == {D1: 6, D2: 1}
