"""Packing against sequential best fit, and round trips of token files and web archives."""

import base64
import bisect
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classpulse.llm.packing import best_fit, pack_documents
from classpulse.llm.token_store import TokenFile, read_tokens, write_tokens
from classpulse.llm.tokenizing import WordEncoder, tokenizer_file
from classpulse.llm.web_archive import read_archives, write_archives

#: Made up for the tests: rare separators, special tokens, marks behind letters and digits, letters without case rules.
TEXTS = [
    None, "", "  ", "a\x1cb c", "É́e é. x", "<|endoftext|>. a<|endoftext|>B", "it's I'll 12.5, 日本語, ok a b\x85c", "hi!!! :-) .,", "ΟΔΟΣ. ΟΔΟΣ İx",
    "one two three. " * 900, "one two three. " * 900,
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizers_ids(plain):
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(tokenizer_file()).encode(TEXTS)] == [plain(t) for t in TEXTS]


def test_encoder_knows_words_apart_from_the_signs_behind_them(plain, monkeypatch):
    encoder, new = WordEncoder(tokenizer_file()), []
    encode_new = encoder._new
    monkeypatch.setattr(encoder, "_new", lambda words: new.extend(words) or encode_new(words))
    texts = ["Tune!!! tune*** lute", "lute!!! tune lute*** it's' x1,"]
    for text in texts:
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([text])] == [plain(text)]
    assert sorted(new) == ["!!!", "***", "it's'", "lute", "tune", "x1,"]
    # Made up for the test: signs, marks that combine with letters, digits and letters in any order.
    rng, parts = random.Random(3), ["'s", "'re", "ab", *"aZéΣσ'.,!*<>=_-$ \n\t1²½…€ßİǅ中~`^|\u0338\u0301\x00\x1f"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(odd)] == [plain(t) for t in odd]


def test_best_fit_equals_sequential_best_fit():
    rng = random.Random(3)
    for _ in range(100):
        capacity = rng.choice([8, 20, 64])
        counts = {n: rng.randint(0, 30) for n in range(1, capacity + 1) if rng.random() < 0.6}
        gaps, opened = [], 0
        for n in sorted(counts, reverse=True):
            for _ in range(counts[n]):
                at = bisect.bisect_left(gaps, n)
                opened += at == len(gaps)
                bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - n)
        plan, used = best_fit(counts, capacity), {}
        for n in counts:
            rows = sorted(r[1:] for r in plan.tolist() if r[0] == n)
            for turn in range(counts[n]):
                first, sequence, offset = rows[bisect.bisect(rows, [turn, 1 << 60]) - 1]
                used.setdefault(sequence + turn - first, []).append((offset, n))
        assert len(used) == opened
        for places in used.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packing_places_every_id_once(spark, plain):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "x")], "doc_id long, text string").withColumn("length", F.lit("?"))
    rows = pack_documents(docs).collect()
    for i, t in enumerate(TEXTS):
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        n = len(plain(t)) + 1
        assert own == [(k, 2048 * k, min(2048, n - 2048 * k)) for k in range(-(-n // 2048))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, plain, scratch):
    docs = spark.createDataFrame([(7 * i % 11, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    files = write_tokens(docs, out=scratch)
    at = 0
    expected = sorted((7 * i % 11, plain(t) + [2]) for i, t in enumerate(TEXTS))
    for r, (doc_id, ids) in zip(sorted(read_tokens(spark, files).collect(), key=lambda r: r.start), expected, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, len(ids), ids)
        at += len(ids)
    one = TokenFile(files.orderBy("part").first().path)
    assert one.ids(0).tolist() == expected[0][1]
    assert read_tokens(spark, write_tokens(docs.limit(0))).count() == 0


def test_archives_round_trip_in_chunks(spark, scratch):
    html = ["<p>é" * 5000, "", None, "<p>é" * 5000, "a\r\n\r\nWARC/1.1\r\n", "b", "b", "b"]
    rows = [(20 - i, f"http://example.com/{i}\n", h) for i, h in enumerate(html)] + [(None, None, "b")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), out=scratch)
    chunks = read_archives(spark, files, chunk=1000).orderBy("chunk_no").collect()
    for page_id, _, h in rows[:-1]:
        data = (h or "").encode()
        own = [r for r in chunks if r.page_id == page_id]
        first = min(i for i, _, o in rows[:-1] if (o or "") == (h or ""))
        assert [own[-1].payload_bytes, own[-1].payload_digest] == [len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()]
        assert (own[-1].record_type, own[-1].refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert own[-1].last and b"".join(r.data for r in own) == (data if first == page_id else b"")
        assert all(len(r.data) <= 1000 for r in own)
    assert [r.record_type for r in chunks if r.page_id is None] == ["response"]
    assert len(os.listdir(scratch)) == files.count()
