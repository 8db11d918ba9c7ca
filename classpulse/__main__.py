"""Command line: run the daily flows or one job for a run date.

    spark-submit --py-files classpulse.zip classpulse/__main__.py daily \\
        --source /data/feeds --warehouse /data/warehouse --as-of 2016-12-01
    python -m classpulse job phonetic_report_daily --source /data/feeds --out /data/report

Without ``--as-of`` the daily flows run for yesterday.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from classpulse.plans import accounts, daily, funnel, monitoring, parents, pronunciation, students
from classpulse.streaming import jobs as streams

MODULES = (pronunciation, parents, students, accounts, funnel, monitoring, streams)

#: Names of results whose job function is named differently.
RESULTS = {
    "clean_prompts": "clean_prompt_lines",
    "non_word_prompts": "non_word_prompt_lines",
    "singleton_phrases": "singleton_prompt_phrases",
    "lexicon_candidates": "lexicon_candidate_phrases",
    "load_pronouncing_dictionary": "dictionary_entries",
    "lookup_pronunciations": "lexicon_lookups",
    "transcribe_ipa": "lexicon_transcriptions",
    "build_phoneme_lexicon": "phoneme_lexicon",
    "unknown_word_report": "unknown_words",
    "explode_attempt_details": "utterance_rows",
    "low_score_attempts": "low_score_utterances",
    "registered_parents": "registered",
    "parent_population": "population",
    "parent_channel_activity": "channel_activity",
    "minimal_pairs": "word_minimal_pairs",
}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, RESULTS.get(name, name), None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="classpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="run the pronunciation, parent and student flows for one date")
    d.add_argument("--source", required=True, help="folder holding <feed>.parquet")
    d.add_argument("--warehouse", required=True, help="folder of the day tables")
    d.add_argument("--as-of", default=(dt.date.today() - dt.timedelta(days=1)).isoformat())
    j = sub.add_parser("job", help="run one job function of classpulse.plans or classpulse.streaming")
    j.add_argument("name")
    j.add_argument("--source", required=True)
    j.add_argument("--as-of", default=(dt.date.today() - dt.timedelta(days=1)).isoformat())
    for option in ("--start", "--end", "--since", "--out"):
        j.add_argument(option)
    j.add_argument("--k", type=int)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"classpulse-{args.command}").getOrCreate()
    if args.command == "daily":
        written = daily.run_day(spark, args.source, args.warehouse, dt.date.fromisoformat(args.as_of))
        print(json.dumps(written))
        return
    fn = find_job(args.name)
    params = inspect.signature(fn).parameters
    given = {k: getattr(args, k) for k in ("as_of", "start", "end", "since", "out", "k")}
    kwargs = {k: v for k, v in given.items() if v is not None and k in params}
    df = fn(spark, args.source, **kwargs)
    df.show(20, truncate=False)


if __name__ == "__main__":
    main()
