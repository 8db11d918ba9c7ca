"""Explicit schemas of the raw feeds and of the tables the jobs write.

Raw feeds are always read with these schemas, never inferred, so a feed that
drifts fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "oral_results": _struct(
        ("userid", _L), ("practiceid", _I), ("categoryid", _I), ("questiondocid", _S),
        ("oraldetails", _S), ("voicescoringmode", _S), ("dt", _DATE),
    ),
    "result_details": _struct(("userid", _L), ("practiceid", _I), ("detail", _S), ("dt", _DATE)),
    "question_bank": _struct(
        ("doc_id", _S), ("practice_type_ids", _S), ("content", _S), ("dp", _S), ("updated_at", _TS),
    ),
    "pron_dict": _struct(("line", _S)),
    "accounts": _struct(
        ("id", _L), ("user_type", _I), ("nickname", _S), ("min_login_day", _DATE),
        ("first_hw_time", _TS), ("wealth", _S), ("updated_at", _TS), ("dp", _S),
    ),
    "family_links": _struct(("parent_id", _L), ("student_id", _L), ("dp", _S)),
    "payments": _struct(
        ("order_id", _S), ("user_id", _L), ("pay_amount", T.DecimalType(18, 2)), ("dt", _DATE),
    ),
    "parent_activity": _struct(
        ("user_id", _L), ("client_type", _S), ("is_active", _I), ("dt", _DATE),
    ),
    "app_log": _struct(
        ("userid", _L), ("appkey", _S), ("op", _S), ("event_time", _TS), ("dt", _DATE),
    ),
    "parent_clicks": _struct(
        ("user_id", _L),
        *[(c, _L) for c in (
            "mess_tab_click", "grow_tab_click", "study_tab_click", "edu_tab_click", "chat_click",
            "edu_artical_click", "select_artical_click", "sys_mess_click", "growth_task_click",
            "develop_click",
        )],
        ("dt", _DATE),
    ),
    "homework": _struct(
        ("studentid", _L), ("subjectid", _I), ("homework_id", _S), ("avgscore", _D),
        ("homeworkcreateat", _TS), ("finished_at", _TS), ("dp", _S),
    ),
    "lead_log": _struct(
        ("student_id", _L), ("log_kind", _S), ("status", _I), ("create_datetime", _TS),
        ("dt", _DATE),
    ),
    "parent_devices": _struct(("user_id", _L), ("model", _S), ("dt", _DATE)),
    "app_catalog": _struct(("kind", _S), ("id", _S), ("name", _S), ("taglist", _S), ("dp", _S)),
    "article_clicks": _struct(
        ("user_id", _L), ("article_id", _S), ("duration", _D),
        *[(c, _L) for c in (
            "help_num", "no_help_num", "share", "transmit_num", "comment_num", "more_click",
            "unfold_click", "praise_num",
        )],
        ("dt", _DATE),
    ),
    "student_feed": _struct(
        ("kind", _S), ("user_id", _L), ("result_num", _L), ("right_num", _L), ("comment", _S),
        ("created_at", _TS), ("dp", _S), ("dt", _DATE),
    ),
}

ORAL_QUESTION = _struct(
    ("doc_id", _S), ("practice_type_ids", _S), ("text", _S), ("dt", _DATE),
)

ORAL_SCORE = _struct(
    ("userid", _L), ("practiceid", _I), ("categoryid", _I), ("questiondocid", _S),
    ("integrity", _D), ("pronunciation", _D), ("fluency", _D), ("macscore", _D),
    ("audio", _S), ("text", _S), ("dt", _DATE),
)

ORAL_QUARANTINE = _struct(
    ("userid", _L), ("practiceid", _I), ("questiondocid", _S), ("oraldetails", _S),
    ("integrity", _D), ("pronunciation", _D), ("fluency", _D), ("macscore", _D),
    ("quarantined", T.BooleanType()),
)

PHONETIC_REPORT = _struct(
    ("userid", _L), ("phonetic", _S), ("score_mean", _D), ("score_min", _D),
    ("content", _S), ("url", _S), ("dt", _DATE),
)

PRACTICE_PLAN = _struct(
    ("userid", _L), ("rank", _I), ("word", _S), ("covered", _I), ("dt", _DATE),
)

PARENT_LOG = _struct(
    ("userid", _L), ("flower", _L), ("artical", _L), ("walkman", _L), ("dt", _DATE),
)

PARENT_PROFILE = _struct(
    ("parent_id", _L), ("wechat_act", _L), ("app_act", _L), ("brand", _S), ("dt", _DATE),
)

FEATURE_DRIFT = _struct(
    ("feature", _S), ("null_share", _D), ("base_null_share", _D), ("mean", _D), ("base_mean", _D),
    ("distance", _D), ("dt", _DATE),
)

FAMILY_REPORT = _struct(
    ("parent_id", _L), ("student_id", _L), ("attempts", _L), ("pronunciation", _D), ("previous_pronunciation", _D),
    ("homework", _L), ("homework_score", _D), ("app_days", _L), ("weak_phoneme", _S), ("example", _S), ("url", _S),
    ("dt", _DATE),
)

USAGE_SESSION = _struct(
    ("userid", _L), ("session_start", _TS), ("session_end", _TS), ("seconds", _D), ("events", _L), ("apps", _L),
)

LEXICON = T.StructType([
    T.StructField("word", _S, True),
    T.StructField("phonemes", T.ArrayType(_S, True), True),
])

LEXICON_FILE = _struct(("word", _S), ("phonetic", _S))

DAILY_FUNNEL = _struct(
    ("create_date", _DATE), ("registered", _L), ("distributed", _L),
)

DAILY_COUNT = _struct(("create_date", _DATE), ("students", _L))
