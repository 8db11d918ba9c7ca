"""The command line runs one job and the daily flows."""

import json

from classpulse.__main__ import main


def test_cli_runs_a_job(spark, data_root, capsys):
    main(["job", "daily_registrations", "--source", str(data_root / "sf0.001")])
    assert "create_date" in capsys.readouterr().out


def test_cli_runs_the_daily_flows(spark, data_root, scratch, capsys):
    main(["daily", "--source", str(data_root / "sf0.001"), "--warehouse", f"{scratch}/wh", "--as-of", "2016-12-01"])
    written = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert spark.read.parquet(written["phonetic_report"]).count() > 0


def test_cli_writes_a_job_to_the_given_folder(spark, data_root, scratch, capsys):
    out = f"{scratch}/log"
    main(["job", "parent_log_daily", "--source", str(data_root / "sf0.001"), "--as-of", "2016-11-28", "--out", out])
    assert spark.read.parquet(out).count() > 0
    assert "userid" in capsys.readouterr().out


def test_cli_rejects_unknown_jobs(spark, data_root):
    import pytest

    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--source", str(data_root / "sf0.001")])
