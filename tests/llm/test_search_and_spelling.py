"""Ranked search, spelling variants and personal data against brute force."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from classpulse.llm import ranked_search as search
from classpulse.llm import spelling_variants as spelling
from classpulse.llm.personal_data import find_personal_data, personal_spans

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_matches(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        asked = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in asked}
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * len(counts) // total
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:top], 1)]
    return out


@pytest.fixture()
def library(monkeypatch):
    # Small blocks, groups and passes, so that a few rows need many of each.
    monkeypatch.setattr(search, "BLOCK_DOCS", 7)
    monkeypatch.setattr(search, "GROUP_TERMS", 12)
    monkeypatch.setattr(search, "PASS_TERMS", 40)
    rng = random.Random(5)
    known = [f"w{k}" for k in range(60)] + ["é", "ÀB", "x1"]
    docs = [(i, " ".join(rng.choices(known, weights=range(1, 64), k=rng.choice([1, 5, 30, 400])))) for i in range(300)]
    docs += [(300 + k, "W1, w2 w3!") for k in range(40)] + [(900, None), (901, ""), (902, "... -"), (None, "w1"), (5, "w1 w1"), (903, "w9 " * 30_000)]
    items = [(k, " ".join(rng.choices(known, k=8))) for k in range(12)] + [(50, "w1 w2 w3"), (50, "É é w5"), (51, None), (52, "nowhere"), (None, "w1")]
    return docs, items


def test_ranked_search_equals_scoring_every_document(spark, library):
    docs, items = library
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("?")).repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string").withColumn("doc_id", F.lit(1))
    rows = search.ranked_search(table, asked, top=10)
    assert sorted(map(tuple, rows.collect())) == best_matches(docs, items, 10)
    assert search.ranked_search(table.limit(0), asked).count() == search.ranked_search(table, asked.limit(0)).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[k + 1 :] == b[k + (len(a) == len(b)) :]


@pytest.mark.parametrize("crowd", [500, 3])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    rng = random.Random(crowd)
    words = {"a": 9, "b": 3, "ab": 4, "é": 1, "straße": 8, "strasse": 90, "strase": 200, "𝒳𝒴𝒵𝒳": 3, "𝒳𝒴𝒳": 7}
    words |= {"".join(rng.choices("abé", k=rng.randint(3, 7))): rng.choice([3, 3, 6, 7, 14, 40]) for _ in range(250)}
    table = spark.createDataFrame([*words.items(), (None, 4), ("abcabc", None)], "word string, n int").withColumn("form", F.lit(0))
    expected = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        expected[w] = [best if best and words[best] >= 2 * n else None, None, n, len(others)]
    for w, row in expected.items():
        row[1] = w
        while expected[row[1]][0]:
            row[1] = expected[row[1]][0]
    rows = spelling.spelling_variants(table).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near] for r in rows} == expected and len(rows) == len(words)
    assert all(r.form_n == (words[r.form] if r.form else None) for r in rows)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_frequent_words_count_runs_of_letters(spark):
    texts = [("Über-MAßen übermaßen",), ("übermaßen Übermaßen ÜBER1über",), (None,), ("",), ("maßen " * 3,)]
    words = spark.createDataFrame(texts, "text string").select(F.explode(spelling.runs_of_letters(F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling.frequent_words(words, 5, 2).collect()} == {("maßen", 4), ("übermaßen", 2)}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_pattern(text):
    """The spans of the four kinds that have a form of their own, by regular expressions."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, rule, right in rules for m in re.finditer(rule, text) if right(m[0])]


def test_anchors_find_what_the_patterns_find():
    # Made-up fragments that touch, overlap and break off.
    parts = [
        "a", "é", " ", "  ", "@", "@b", ".", "..", "-", "+", "+4", "(0)", "7", "12", "255", "256", "0001", "x.y@mail.example", "@a.b-c.d@", "1.2.3.4",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-45 67", "\n", "+1..........2", "5500000000000004",
    ]
    rng, kept = random.Random(11), 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        expected = by_pattern(text)
        kept += len(expected)
        assert [s for s in personal_spans(text) if s[0] in ("email", "ip", "card", "phone")] == expected, text
    assert kept > 10_000


def test_personal_data_is_masked(spark):
    # Made up for the test; the account number is the usual example with right check digits.
    rows = [
        (1, "Write to a.b@mail.example or +49 30 1234567."), (2, None), (3, ""), (1, "clean 12 text"), (None, "1.2.3.4"),
        (4, "IBAN: DE89 3704 0044 0532 0130 00 AND Account no. 12345678"), (5, "see ftp://me:word@host.example/x now, not http://host.example"),
        (6, "IBAN: DE88 3704 0044 0532 0130 00"), (7, "😀 1.2.3.4"), (8, "9" * 50_000 + "@" * 50_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("spans", F.lit(0))
    found = find_personal_data(docs).collect()
    assert [(r.doc_id, r.clean_text) for r in found] == [
        (1, "Write to [email] or [phone]."), (2, None), (3, ""), (1, "clean 12 text"), (None, "[ip]"),
        (4, "IBAN: [iban] AND Account no. [account]"), (5, "see [login] now, not http://host.example"), *rows[7:8], (7, "😀 [ip]"), rows[9],
    ]
    assert [tuple(s) for s in found[8].spans] == [("ip", 2, 9)]
    assert find_personal_data(docs.limit(0)).count() == 0
