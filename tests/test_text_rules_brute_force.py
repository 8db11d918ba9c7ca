"""Text rules and payload parsing against straightforward Python versions on generated strings."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

from classpulse.functions.payload import payload_number, payload_text
from classpulse.operators import prompts

ALPHABET = list("abzAZ  \t.,?!:…=1_é中\"'-bow") + ["b b", "a ", " x ", "  "]


def generate(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 10))) for _ in range(n)]


def is_word(c: str) -> bool:
    cat = unicodedata.category(c)
    return cat.startswith("L") or cat == "Nd" or c == "_"


def clean_one(t: str) -> str | None:
    if re.search("[0-9]", t):
        return None
    t = t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    t = "".join(c for c in t if c not in ".,?!:…=")
    if len(t) == 2 and t[0] == t[1] and is_word(t[0]):
        return None
    if len(t) == 3 and t[0] == t[2] and is_word(t[0]) and t[1] in " \t\n\x0b\f\r":
        return None
    t = t.strip(" ")
    t = t.replace("  ", " ")
    if re.search(" [a-z]$", t) or re.match("[b-z] ", t):
        return None
    if any(t[i] == " " and is_word(t[i + 1]) and t[i + 2] == " " for i in range(len(t) - 2)):
        return None
    t = t.replace("  ", " ")
    return None if "bow" in t else t


def non_word_one(t: str) -> str | None:
    t = t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    t = "".join(c for c in t if c not in ".,!?…")
    if re.search("[0-9]", t):
        return None
    t = t.lstrip(" \t")
    return None if re.search("[a-z]{2}", t) else t


def test_clean_prompts_match_python(spark):
    texts = generate(7, 4000)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = Counter(r.text for r in prompts.clean_prompts(df).collect())
    expected = Counter(c for c in map(clean_one, texts) if c is not None)
    assert got == expected


def test_non_word_prompts_match_python(spark):
    texts = generate(11, 4000)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = Counter(r.text for r in prompts.non_word_prompts(df).collect())
    expected = Counter(c for c in map(non_word_one, texts) if c is not None)
    assert got == expected


KEYS = ["integrity", "pronunciation", "fluency", "macScore", "audio", "n", "wordScores", "score"]
VALUES = ["71", "64.5", '"80"', "x", "", "1", " 9 ", '"a b"', "[{word=x, score=3}]", "{}", "http://h/1.mp3"]


def payload(rnd: random.Random) -> str:
    json_style = rnd.random() < 0.5
    parts = []
    for _ in range(rnd.randint(0, 6)):
        k, v = rnd.choice(KEYS), rnd.choice(VALUES)
        parts.append(f'"{k}":{v}' if json_style else f"{k}={v}")
    sep = rnd.choice([",", ", "])
    return "[[{" + sep.join(parts) + "}]]"


def value_one(p: str, key: str) -> str | None:
    m = re.search(r"(?<![A-Za-z0-9_])" + re.escape(key) + r'(?:=|":)([^,}\]]*)', p)
    return None if m is None else m.group(1).replace(" ", "").replace('"', "")


def number_one(p: str, key: str) -> float | None:
    v = value_one(p, key)
    try:
        return float(v) if v not in (None, "") else None
    except ValueError:
        return None


def test_payload_fields_match_python(spark):
    rnd = random.Random(3)
    rows = [payload(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(p,) for p in rows], "p string")
    cols = [payload_number("p", k).alias(k) for k in ("integrity", "pronunciation", "fluency", "macScore")]
    got = df.select("p", *cols, payload_text("p", "audio").alias("audio")).collect()
    for r in got:
        for k in ("integrity", "pronunciation", "fluency", "macScore"):
            assert r[k] == number_one(r.p, k), (r.p, k)
        assert r.audio == value_one(r.p, "audio"), r.p
