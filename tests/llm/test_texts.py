"""Decontamination, licences, main text and the two classifiers on small tables made for the tests."""

import hashlib
import random
import re
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from classpulse.llm import decontamination, jobs, labelled, quality, toxicity
from classpulse.llm.decontamination import decontaminate, remove_benchmark
from classpulse.llm.labelled import shards
from classpulse.llm.license_scan import NOTICES, known_licenses, scan_licenses
from classpulse.llm.main_text import extract_main_text
from classpulse.llm.page_blocks import blocks
from classpulse.llm.text_hashing import distinct


@pytest.mark.parametrize("values", [[], [7], [[3, 1], [3, 2**64 - 1]], [5, 5, 5], [0, 9, 0]])
def test_distinct_hashes_are_sorted_and_whole(values):
    values = np.array(values, dtype=np.uint64)
    assert distinct(values).tolist() == sorted(set(values.ravel().tolist()))


@pytest.mark.parametrize("automaton_bytes", [4_000_000, 60])
def test_decontamination_matches_brute_force(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(12)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((1, 2, 5, 12, 13, 14, 40, 40))]
    items += [(8, None), (9, " - "), (10, items[6][1]), (None, "w1 w2 w3")]
    texts = [None, "", "...", "W3", *(" ".join(rng.choices(vocabulary + ["é", "zz"] * 3, k=80)) for _ in range(20)), f"zz, {items[6][1].upper()}! zz", items[5][1] + " zz" * 400]
    windows = {}
    for i, t in items:
        w = (t or "").lower().replace("-", " ").split()
        for k in range(max(1, len(w) - 12) if w and i is not None else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate(docs, benchmark).collect()}

    def search(w):
        hit, found = set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        return hit, found

    for i, t in enumerate(texts):
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        hit, found = search(w)
        r = got[i]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
        left = "".join(c if c.isalnum() else " " for c in (r.clean_text or "").lower()).split()
        while hit:
            w = [x for k, x in enumerate(w) if k not in hit]
            hit = search(w)[0]
        assert left == w
    assert remove_benchmark(docs, benchmark).schema == docs.schema
    assert decontaminate(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_contaminated_documents_are_cut(spark, scratch):
    item = " ".join(f"b{k}" for k in range(13))
    spark.createDataFrame([(1, f"Before {item} after."), (2, "Other words.")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r.clean_sha256 for r in jobs.contaminated_documents(spark, scratch).collect()}
    assert got == {i: hashlib.sha256(t).hexdigest() for i, t in ((1, b"Before  after."), (2, b"Other words."))}


def test_licences_are_found_in_any_spelling(spark):
    text = {r.license_id: r.text for r in known_licenses(spark).where("NOT notice").collect()}
    rows = [
        (1, "Copyright (c) 2021 Ann Example. All rights reserved.\n\n" + text["BSD-3-Clause"].upper().replace(",", "")),
        (2, "Some words.\nLICENSED under the Apache Licence, version 2.0\nMore words."),
        (3, text["ISC"] + " And more."),
        (4, None), (5, ""), (6, " \n"),
    ]
    got = {r.doc_id: (r.license_id, r.notice_ids) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("BSD-3-Clause", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: (None, [])}


def test_every_notice_is_found(spark):
    docs = spark.createDataFrame([(i, f"Some words.\n{t}\nMore words.") for i, t in NOTICES.items()], "doc_id string, text string")
    for parts in (1, 3, 20):
        got = scan_licenses(docs, known_licenses(spark).repartition(parts)).collect()
        assert {r.doc_id: r.notice_ids for r in got} == {i: [i] for i in NOTICES}


def test_whole_texts_of_long_licences_are_found(spark):
    ids = ["Apache-2.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    known = known_licenses(spark).where("NOT notice").where(F.col("license_id").isin(ids))
    docs = known.selectExpr("license_id AS doc_id", "concat('Copyright 2021 Ann Example\n', replace(upper(text), '[YYYY]', '2021')) AS text")
    got = scan_licenses(docs).collect()
    assert {r.doc_id for r in got} == set(ids) and all(r.license_id == r.doc_id for r in got)


def test_licences_are_found_in_any_line_length_and_only_unaltered(spark):
    rows = []
    for r in known_licenses(spark).where("NOT notice").collect():
        paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", r.text)]
        rows.append((r.license_id, "\n\n".join(paragraphs)))
        rows.append((r.license_id, "Copyright (c) 2021 Ann Example\n\n" + "\n\n".join(textwrap.fill(p, 60) for p in paragraphs)))
        # Each paragraph of terms in turn would take long; three of them stand for all.
        terms = [k for k, p in enumerate(paragraphs) if len(p.split()) > 12 and not p.startswith("Copyright")]
        for k in {terms[0], terms[len(terms) // 2], terms[-1]}:
            changed = [*paragraphs]
            changed[k] += " Not on Sundays."
            rows.append((None, "\n\n".join(changed)))
    rows.append((None, next(t for i, t in rows if i == "Apache-2.0").replace("(c) You must retain", "(c) You must remove")))
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.license_id for r in scan_licenses(docs).collect()}
    same = {"0BSD": "0BSD"}
    assert [(k, got[k]) for k, (i, _) in enumerate(rows) if got[k] != same.get(i, i)] == []


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    page = (
        '<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A title</h1><p>First &amp; <b>most</b>ly\n plain text here.</p>'
        '<p>Second paragraph, unclosed.<div class="ad">Buy this now.</div><p>Third paragraph of the text.</p></article>'
        '<section class="comments"><p>I like this a lot.</p></section><footer>&copy; Example</footer>'
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div><p"), (None, "u", "<nav>Menu")]
    icon = '<svg class="icon" viewBox="0 0 8 8"/><svg><title/><path d="M0 0"/></svg><h1>'
    rows += [(5, "u", page.replace("</head>", "")), (6, "u", page.replace("</head><body>", "")), (7, "u", page.replace("<h1>", icon))]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A title First & mostly plain text here. Second paragraph, unclosed. Third paragraph of the text."
    whole = dict.fromkeys((1, 5, 6, 7), (text, len(text)))
    assert got == whole | {2: ("", 0), 3: ("", 0), 4: ("", 0), None: ("", 0)}


def test_damaged_pages_take_little_time():
    for part in ("<a ", '<a title=">" ', "<!x", '<a "\'>', '<div class="x">', "</x>", "<li></li>"):
        start = time.perf_counter()
        blocks("<b>" * 10_000 + part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 20
    assert [b.text for b in blocks("<p>a</p>b<!-- c")] == ["a", "b"]


def held_out(data_root, spark, folds, out):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return docs, labels, fold != out, labels.where(fold == out)


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels, learn, test = held_out(data_root, spark, 5, 0)
    model = toxicity.train_toxicity(docs, labels, learn)
    rows = toxicity.score_toxicity(docs, model).join(test.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in rows) >= 0.97 * len(rows)
    assert sum(r.toxic for r in rows if r.label == 0) <= 0.01 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!")], "doc_id long, text string")
    assert {r.toxic for r in toxicity.score_toxicity(odd, model).collect()} == {False}
    assert toxicity.fit([], [], []).score("any") < 0.01


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels, learn, test = held_out(data_root, spark, 4, 2)
    model = quality.train_quality(docs, labels, learn)
    rows = quality.score_quality(docs, model).join(test, "doc_id").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.fit([], []).score("any") == 0.5


def test_classifiers_learn_from_every_labelled_document(spark):
    # Words made up for the test: each marks 20 documents, too few to be told from chance in a part of them.
    word = [f"{k * 7919 % 65536:04x}{k:03d}" for k in range(400)]
    rows = [(i, f"a text with {word[i % 400]} in it" + "!" * (i % 7), i % 2) for i in range(8000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels, F.lit(True))
    assert sum((model.score(t) >= 0.5) == (y == 1) for _, t, y in rows) >= 0.97 * len(rows)
    features = np.concatenate([quality.passages(t) for _, t, _ in rows])
    model = quality.train_quality(docs, labels, F.lit(True), epochs=1)
    assert np.allclose(model.mean, features.mean(axis=0), atol=1e-5) and np.allclose(model.scale, features.std(axis=0) + 1e-3, atol=1e-3)
    size = [len(docs) for (docs,) in spark.createDataFrame([(i, b"") for i in range(9000)], "doc_id long, bag binary").transform(shards, 9000, "test").collect()]
    assert sum(size) == 9000 and len(size) == 3


@pytest.mark.parametrize("places, stay", [(1 << 26, 0.95), (1 << 15, 0.7)])
def test_texts_get_their_labels_where_they_are_read(spark, monkeypatch, places, stay):
    monkeypatch.setattr(labelled, "PLACES", places)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ids = spark.range(0, 6000, 1, 4).select(F.when(F.col("id") % 50 > 0, F.col("id") - (F.col("id") % 7 == 0).cast("int")).alias("doc_id"))
        docs = ids.select("doc_id", F.spark_partition_id().cast("string").alias("text"))
        rows = [(i, (i % 5 == 0) + (i % 11 == 0)) for i in range(6000) if i % 3] + [(i, i % 2) for i in range(0, 6000, 40)] + [(None, 1), (7, None)]
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        found = labelled.labelled_documents(docs, labels, "toxic", F.expr("doc_id % 4 > 0 OR doc_id % 40 = 0")).select("doc_id", "label", (F.col("text") == F.spark_partition_id().cast("string")).alias("stayed")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    known = {}
    for i, y in rows:
        if i is not None and y in (0, 1) and (i % 4 or i % 40 == 0):
            known.setdefault(i, []).append(y)
    assert sorted((r.doc_id, r.label) for r in found) == sorted((i, y) for (i,) in ids.collect() for y in known.get(i, []))
    assert sum(r.stayed for r in found) >= stay * len(found)


def test_labels_are_looked_up_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    found = labelled.labelled_documents(docs, labels, "toxic", F.lit(True))
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.label) for r in found.collect()) == [(1, 1), (2, 0)]


def test_quality_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(1)
    model, x, first, y = quality.QualityModel(), rng.normal(size=(7, quality.FEATURES)), np.array([0, 1, 4]), np.array([0.0, 1.0, 1.0])
    model.p["z"][:] = rng.normal(size=quality.HIDDEN)

    def loss():
        s = model._forward(x, first)[-1]
        return -np.mean(y * np.log(s) + (1 - y) * np.log(1 - s))

    for name, found in model.gradient(x, first, y).items():
        value = model.p[name].reshape(-1)
        value[0] += 1e-5
        above = loss()
        value[0] -= 2e-5
        assert found.ravel()[0] == pytest.approx((above - loss()) / 2e-5, abs=1e-7)
        value[0] += 1e-5
