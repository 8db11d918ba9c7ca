"""Business constants of the learning product's daily jobs.

Every list here is a default; the operators take them as parameters so a
deployment can change them without touching code.
"""

from __future__ import annotations

import datetime as _dt

# Default run date of the daily jobs when none is given (the product's data
# runs through 2016; jobs in production pass yesterday).
DEFAULT_AS_OF = _dt.date(2016, 12, 1)

# Trailing feature window: D-180 <= dt <= D, both ends included (181 days).
FEATURE_WINDOW_DAYS = 180

# Pronunciation window: D-60 < dt < D, both ends excluded (59 days).
PRONUNCIATION_WINDOW_DAYS = 60

# Oral practice types scored by the oral score job.
ORAL_SCORE_PRACTICE_IDS = (13, 28, 43, 61, 77, 89, 114)

# Oral practice types whose exercise details are exploded into utterances.
ORAL_DETAIL_PRACTICE_IDS = (13, 28, 43, 61, 77, 89, 115)

# Practice-type lists (stored as text) that mark a question as an oral prompt.
ORAL_QUESTION_TYPE_LISTS = ("[13,28,43,61,77,89]", "[114]")

# The scoring mode whose attempts count.
NORMAL_SCORING_MODE = "Normal"

# Metric keys of the oral payload, mapped to output column names.
ORAL_METRIC_KEYS = (
    ("integrity", "integrity"),
    ("pronunciation", "pronunciation"),
    ("fluency", "fluency"),
    ("macScore", "macscore"),
)

# Parent-app log: platform app keys and the three operation-code groups.
PARENT_APP_KEYS = ("parent_android", "parent_ios")
PARENT_OP_GROUPS = (
    ("flower", ("math_done_flower", "en_done_flower", "class_chat_new_flower_click")),
    ("artical", ("o_3S1az3Yx", "o_cMuQDIW0")),
    (
        "walkman",
        (
            "o_7Rt7UDIv", "o_f5o8EwRV", "o_p3bJAcfv", "o_XQMBZ7v0", "o_2rLJ1sSA",
            "o_g8tKpVab", "o_9xSoF4fp", "o_8Buic6BH", "o_0nZdJeML", "o_jyVQtQfi",
            "o_evLqCAFq",
        ),
    ),
)

# Parent click counters: (input column, output column). Two inputs keep the
# source's spelling "artical".
PARENT_CLICK_COUNTERS = (
    ("mess_tab_click", "mess_tab_sum"),
    ("grow_tab_click", "grow_tab_sum"),
    ("study_tab_click", "study_tab_sum"),
    ("edu_tab_click", "edu_tab_sum"),
    ("chat_click", "chat_sum"),
    ("edu_artical_click", "edu_article_sum"),
    ("select_artical_click", "select_article_sum"),
    ("sys_mess_click", "sys_mess_sum"),
    ("growth_task_click", "growth_task_sum"),
    ("develop_click", "develop_sum"),
)

# Parent spend counts orders strictly above this amount.
MIN_PAY_AMOUNT = "0.50"

# Article topics: (column prefix, tag name) in output order.
ARTICLE_TOPICS = (
    ("math", "数学"),
    ("che", "语文"),
    ("eng", "英语"),
    ("family", "亲子沟通"),
    ("educ", "教育话题"),
    ("exam", "升学考试"),
    ("intrest", "兴趣培养"),
)
ARTICLE_SINCE = _dt.date(2016, 9, 1)

# Student learning apps counted by the app-category block, in column order.
STUDENT_APP_KEYS = (
    "A17ZYSPG", "AfentiChinese", "AfentiExam", "AfentiMath", "GreatAdventure",
    "PetsWar", "SanguoDmz", "Stem101", "TravelAmerica", "UsaAdventure", "Walker",
    "WalkerElf", "WukongPinyin", "WukongShizi",
)

# Homework subjects: subject id to column prefix.
HOMEWORK_SUBJECTS = ((101, "chinese"), (102, "math"), (103, "english"))

# The game app whose active days are counted.
GAME_APP_KEY = "UsaAdventure"

# Game-ledger comment keywords: output column and keyword (arena, levels, avatar).
GAME_ACTION_KEYWORDS = (("combat_num", "竞技"), ("pass_num", "闯关"), ("form_num", "形象"))

# Exam practice counts from this fixed start day.
EXAM_SINCE = _dt.date(2016, 5, 30)

# Sales-lead funnel: start day and the codes of the two stages.
FUNNEL_SINCE = _dt.date(2016, 9, 1)
REGISTRATION_KIND, REGISTRATION_STATUS = "status", 1
DISTRIBUTION_KIND, DISTRIBUTION_STATUS = "distribute", 2

# Date range of the spoken-phrase export and annotation jobs.
DETAIL_START = _dt.date(2016, 9, 1)
DETAIL_END = _dt.date(2016, 9, 30)

# Poor-utterance threshold.
LOW_SCORE_THRESHOLD = 60.0

# Cleaned prompts containing this text are dropped before the lexicon is built.
PROMPT_BLOCKLIST = ("bow",)

# ARPAbet phone to IPA symbol; stress digits are stripped before lookup.
ARPABET_TO_IPA = {
    "AA": "ɑ", "AE": "æ", "AH": "ə", "AO": "ɔ", "AW": "aʊ", "AY": "aɪ",
    "EH": "ɛ", "ER": "ər", "EY": "e", "IH": "ɪ", "IY": "i", "OW": "oʊ",
    "OY": "ɔɪ", "UH": "ʊ", "UW": "u", "CH": "ʧ", "DH": "ð", "HH": "h",
    "JH": "ʤ", "NG": "ŋ", "SH": "ʃ", "TH": "θ", "ZH": "ʒ", "Y": "j",
    "B": "b", "D": "d", "F": "f", "G": "g", "K": "k", "L": "l", "M": "m",
    "N": "n", "P": "p", "R": "r", "S": "s", "T": "t", "V": "v", "W": "w",
    "Z": "z",
}

# The indefinite article is transcribed as a schwa without a dictionary lookup.
ARTICLE_TOKEN, ARTICLE_IPA = "a", "ə"

# History tables mark the current version of a row with this value.
CURRENT_VERSION = "ACTIVE"
