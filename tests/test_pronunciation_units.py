"""Hand-computed cases of the pronunciation operators on rows built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from classpulse.operators import lexicon, oral, prompts
from classpulse.sources.tables import scan_date_window

# A small hand-written pronouncing dictionary (invented for the tests).
DICT_LINES = [
    ";;; test dictionary",
    "",
    "A  AH0",
    "A(1)  EY1",
    "BAG  B AE1 G",
    "BEHIND  B IH0 HH AY1 N D",
    "BOY  B OY1",
    "CHURCH  CH ER1 CH",
    "COLD  K OW1 L D",
    "FOOT  F UH1 T",
    "GRASSHOPPER  G R AE1 S HH AA2 P ER0",
    "HIGH  HH AY1",
    "LARGE  L AA1 R JH",
    "MUSHROOM  M AH1 SH R UW0 M",
    "NEW  N UW1",
    "NEW(1)  N Y UW1",
    "PLATE  P L EY1 T",
    "PLEASURE  P L EH1 ZH ER0",
    "RED  R EH1 D",
    "RING  R IH1 NG",
    "SMALL  S M AO1 L",
    "SUNGLASSES  S AH1 N G L AE2 S IH0 Z",
    "THANK  TH AE1 NG K",
    "THERE  DH EH1 R",
    "VERY  V EH1 R IY0",
    "WITHOUT \tW IH0 TH AW1 T",
    "YOU  Y UW1",
    "ZOOM  Z UW1 M",
]


def dictionary(spark):
    lines = spark.createDataFrame([(x,) for x in DICT_LINES], "line string")
    return lexicon.load_pronouncing_dictionary(lines)


def phrases(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_dictionary_parsing(spark):
    rows = {(r.word, r.variant): r.phones for r in dictionary(spark).collect()}
    assert rows[("a", 0)] == ["AH"] and rows[("a", 1)] == ["EY"]
    assert rows[("new", 1)] == ["N", "Y", "UW"]
    assert rows[("without", 0)] == ["W", "IH", "TH", "AW", "T"]
    assert len(rows) == len(DICT_LINES) - 2


def test_golden_phoneme_sets(spark):
    golden = {
        "bag": "b æ g", "boy": "b ɔɪ", "church": "ʧ ər", "cold": "k oʊ l d", "foot": "f ʊ t",
        "high": "h aɪ", "large": "l ɑ r ʤ", "mushroom": "m ə ʃ r u", "new": "n u",
        "plate": "p l e t", "pleasure": "p l ɛ ʒ ər", "small": "s m ɔ l",
        "thank you": "θ æ ŋ k j u", "there": "ð ɛ r", "very": "v ɛ r i",
        "without": "w ɪ θ aʊ t", "zoom": "z u m",
    }
    lex = lexicon.build_phoneme_lexicon(phrases(spark, list(golden)), dictionary(spark))
    got = {r.word: r.phonemes for r in lex.collect()}
    for word, expected in golden.items():
        assert set(got[word]) == set(expected.split()), word
        assert got[word] == sorted(got[word])


def test_phones_are_mapped_one_at_a_time(spark):
    texts = ["behind", "grasshopper", "sunglasses", "red = ring", "a bag"]
    got = {r.text: r.ipa for r in lexicon.transcribe_ipa(phrases(spark, texts), dictionary(spark)).collect()}
    assert got["behind"] == "b ɪ h aɪ n d".split()
    assert got["grasshopper"] == "g r æ s h ɑ p ər".split()
    assert got["sunglasses"] == "s ə n g l æ s ɪ z".split()
    assert got["red = ring"] == "r ɛ d r ɪ ŋ".split()
    assert got["a bag"] == "ə b æ g".split()


def test_unknown_words_keep_an_empty_set_and_are_reported(spark):
    texts = ["gizmo", "red gizmo", '"red"', ' red ']
    lex = {r.word: r.phonemes for r in lexicon.build_phoneme_lexicon(phrases(spark, texts), dictionary(spark)).collect()}
    assert lex["gizmo"] == []
    assert lex["red"] == ["d", "r", "ɛ"]
    assert set(lex) == {"gizmo", "red gizmo", "red"}
    looked = lexicon.lookup_pronunciations(phrases(spark, texts), dictionary(spark))
    report = {r.token: r.phrases for r in lexicon.unknown_word_report(looked).collect()}
    assert report == {"gizmo": 2}


def test_lookup_all_variants_and_positions(spark):
    df = lexicon.lookup_pronunciations(phrases(spark, ["new  boy!"]), dictionary(spark), all_variants=True)
    rows = sorted((r.pos, r.token, r.variant) for r in df.collect())
    assert rows == [(0, "new", 0), (0, "new", 1), (2, "boy", 0)]


def test_annotation_keeps_rows_and_nulls(spark):
    utter = spark.createDataFrame(
        [(1, "red", 50.0, "u1"), (2, "red", 40.0, "u2"), (3, None, 10.0, "u3"), (4, "gizmo", 1.0, "u4")],
        "userid long, content string, score double, url string",
    )
    got = {r.userid: r.ipa for r in lexicon.annotate_phonetics(utter, "content", dictionary(spark)).collect()}
    assert got == {1: ["r", "ɛ", "d"], 2: ["r", "ɛ", "d"], 3: None, 4: []}


def test_clean_prompt_rules(spark):
    kept = ["Good morning!", "a bag"]
    dropped = ["Room 101", "Aa", "B b", "size M", "I can swim.", "have a look", "rainbow"]
    got = [r.text for r in prompts.clean_prompts(phrases(spark, kept + dropped)).collect()]
    assert sorted(got) == ["a bag", "good morning"]
    # A line break at the end is text like any other.
    broken = [r.text for r in prompts.clean_prompts(phrases(spark, ["aa\n", "foo b\n", "big dog \n"])).collect()]
    assert sorted(broken) == ["aa\n", "big dog \n", "foo b\n"]
    spaced = [r.text for r in prompts.clean_prompts(phrases(spark, ["  two   spaces  here"])).collect()]
    assert spaced == ["two spaces here"]


def test_non_word_prompts(spark):
    got = [r.text for r in prompts.non_word_prompts(phrases(spark, ["A", "B b", "cat", "7", "\t x y "])).collect()]
    assert sorted(got) == ["a", "b b", "x y "]


def test_singletons_and_candidates(spark):
    single = prompts.singleton_phrases(phrases(spark, ["apple", "apple", "pear", "x"]))
    assert sorted(r.text for r in single.collect()) == ["pear", "x"]
    cands = prompts.lexicon_candidates(single)
    assert [r.text for r in cands.collect()] == ["pear"]


PAYLOAD_SCHEMA = "userid long, practiceid int, categoryid int, questiondocid string, oraldetails string, voicescoringmode string, dt date"


def test_payload_metrics_both_styles(spark):
    # Scoring payloads and recording URLs are made up for the test.
    d = dt.date(2016, 12, 1)
    rows = [
        (1, 13, 1, "q", "[[{audio=http://h/1.mp3, macScore=71, fluency=80, integrity=100, pronunciation=64.5}]]", "Normal", d),
        (2, 13, 1, "q", '[[{"audio":"http://h/2.mp3","macScore":"71","fluency":80,"integrity":100,"pronunciation":1.5,"n":1}]]', "Normal", d),
        (3, 13, 1, "q", "[[{n=1, pronunciation=x, macScore=9, fluency=9, integrity=9}]]", "Normal", d),
        (4, 13, 1, "q", None, "Normal", d),
    ]
    parsed = {r.userid: r for r in oral.parse_oral_metrics(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).collect()}
    assert parsed[1].pronunciation == 64.5 and parsed[1].audio == "http://h/1.mp3"
    assert parsed[2].macscore == 71.0 and parsed[2].audio == "http://h/2.mp3"
    assert parsed[3].pronunciation is None and parsed[3].audio is None
    assert parsed[4].integrity is None


def test_validity_floor(spark):
    d = dt.date(2016, 12, 1)
    body = "[[{{audio=a, macScore=50, fluency=50, integrity=50, pronunciation={}}}]]"
    rows = [(i, 13, 1, "q1", body.format(v), "Normal", d) for i, v in enumerate(["1", "1.5", "x"])]
    rows.append((9, 13, 1, "q1", body.format("70"), "normal", d))
    questions = spark.createDataFrame([("q1", "[114]", "red"), ("q1", "[13,28,43,61,77,89]", "red")],
                                      "doc_id string, practice_type_ids string, text string")
    out = oral.oral_scores(spark.createDataFrame(rows, PAYLOAD_SCHEMA), questions, d, d).collect()
    # Only the 1.5 attempt is valid; its question is listed twice, so it gives two rows.
    assert [r.pronunciation for r in out] == [1.5, 1.5]


def test_attempt_details_are_parsed_as_json(spark):
    # Exercise details made up for the test, including text that looks like an object separator.
    detail = ('[{"content":"a },{ b","score":"55","voiceUrl":"u1"}, {"content":"red","score":70.5,"voiceUrl":"u2"},'
              '{"content":"x","score":"n/a","voiceUrl":"u3"}]')
    rows = [(1, 13, detail, dt.date(2016, 9, 2)), (2, 13, "not json", dt.date(2016, 9, 2)),
            (3, 13, None, dt.date(2016, 9, 2)), (4, 7, detail, dt.date(2016, 9, 2))]
    df = spark.createDataFrame(rows, "userid long, practiceid int, detail string, dt date")
    got = sorted((r.content, r.score) for r in oral.explode_attempt_details(df, "2016-09-01", "2016-09-30").collect())
    assert got == [("a },{ b", 55.0), ("red", 70.5), ("x", None)]


def test_flagship_hand_case(spark):
    rows = [
        (1, "red", 70.0, "a1", "2024-02-10"), (1, "red", 40.0, "a2", "2024-02-29"),
        (1, "ring", 60.0, "a3", "2024-01-02"), (1, "ring", 10.0, "a4", "2024-03-01"),
        (1, "ring", 20.0, "a5", "2024-01-01"), (1, "Red", 5.0, "a6", "2024-02-12"),
        (2, "red", 50.0, "a7", "2024-02-12"), (2, "ring", 50.0, "a8", "2024-02-12"),
    ]
    scores = spark.createDataFrame(rows, "userid long, text string, pronunciation double, audio string, d string").select(
        "userid", "text", "pronunciation", "audio", F.to_date("d").alias("dt")
    )
    window = scan_date_window(scores, "dt", "2024-01-01", "2024-03-01", closed="neither")
    lex = lexicon.build_phoneme_lexicon(phrases(spark, ["red", "ring"]), dictionary(spark))
    report = oral.weakest_phoneme_examples(oral.phoneme_portfolio(oral.worst_attempts(window), lex))
    got = sorted((r.userid, r.phonetic, r.score_mean, r.score_min, r.content, r.url) for r in report.collect())
    expected = sorted([
        (1, "r", 50.0, 40.0, "red", "a2"), (1, "ɛ", 40.0, 40.0, "red", "a2"), (1, "d", 40.0, 40.0, "red", "a2"),
        (1, "ɪ", 60.0, 60.0, "ring", "a3"), (1, "ŋ", 60.0, 60.0, "ring", "a3"),
        (2, "r", 50.0, 50.0, "red", "a7"), (2, "ɛ", 50.0, 50.0, "red", "a7"), (2, "d", 50.0, 50.0, "red", "a7"),
        (2, "r", 50.0, 50.0, "ring", "a8"), (2, "ɪ", 50.0, 50.0, "ring", "a8"), (2, "ŋ", 50.0, 50.0, "ring", "a8"),
    ])
    assert got == expected


def test_worst_attempt_ties_go_to_smallest_audio_null_last(spark):
    rows = [(1, "red", 40.0, None), (1, "red", 40.0, "b"), (1, "red", 40.0, "a"), (2, "red", 30.0, None)]
    df = spark.createDataFrame(rows, "userid long, text string, pronunciation double, audio string")
    got = sorted((r.userid, r.url, r.score) for r in oral.worst_attempts(df).collect())
    assert got == [(1, "a", 40.0), (2, None, 30.0)]


def test_options_keep_marks_and_normalize(spark):
    lines = spark.createDataFrame([(x,) for x in DICT_LINES + ["WE'LL  W IY1 L", "WELL  W EH1 L"]], "line string")
    dic = lexicon.load_pronouncing_dictionary(lines)
    plain = {r.text: r.ipa for r in lexicon.transcribe_ipa(phrases(spark, ["we'll"]), dic).collect()}
    marked = {r.text: r.ipa for r in lexicon.transcribe_ipa(phrases(spark, ["we'll"]), dic, keep_marks=True).collect()}
    assert plain["we'll"] == ["w", "ɛ", "l"] and marked["we'll"] == ["w", "i", "l"]
    looked = lexicon.lookup_pronunciations(phrases(spark, ["we'll red"]), dic, keep_marks=True)
    assert sorted((r.pos, r.token) for r in looked.collect()) == [(0, "we'll"), (1, "red")]

    worst = spark.createDataFrame([(1, "Red.", "u1", 30.0), (1, "red", "u2", 50.0)],
                                  "userid long, content string, url string, score double")
    lex = lexicon.build_phoneme_lexicon(phrases(spark, ["red"]), dic)
    exact = oral.phoneme_portfolio(worst, lex).select("content").distinct().collect()
    loose = oral.phoneme_portfolio(worst, lex, normalize=True).select("content").distinct().collect()
    assert [r.content for r in exact] == ["red"]
    assert sorted(r.content for r in loose) == ["Red.", "red"]


def test_summary_matches_report_statistics(spark):
    rows = [(1, "red", "u1", 40.0, ["d", "r"]), (1, "ring", "u2", 60.0, ["r", "ŋ"]), (2, "gizmo", "u3", 10.0, [])]
    port = spark.createDataFrame(rows, "userid long, content string, url string, score double, phonemes array<string>")
    exploded = oral.explode_phonemes(port)
    summary = {(r.userid, r.p): (r.score_mean, r.score_min) for r in oral.phoneme_score_summary(exploded).collect()}
    assert summary == {(1, "d"): (40.0, 40.0), (1, "r"): (50.0, 40.0), (1, "ŋ"): (60.0, 60.0)}
    report = {(r.userid, r.phonetic): (r.score_mean, r.score_min) for r in oral.weakest_phoneme_examples(exploded).collect()}
    assert report == summary
