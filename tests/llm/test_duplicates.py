"""Near-duplicate documents and embeddings against brute force over small tables."""

import itertools
import random

import numpy as np
import pyarrow as pa

from classpulse.llm.embedding_duplicates import embedding_duplicates
from classpulse.llm.near_duplicates import _whole_groups, drop_near_duplicates, near_duplicates


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingle_set(text, size):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=n) for n in (3, 60, 200, 200, 900)]
    texts = [None, "", " \t ", "One two", "one  TWO", "one two three"]
    for doc in base:
        for changes in (0, 0, 1, 2, 3, 5, 8, 12):
            copy = list(doc)
            for at in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    sets = {i: shingle_set(t, 4) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    docs = spark.createDataFrame([*rows, (None, "one two", "x")], "doc_id long, text string, kept string")
    got = near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id in (None, r.component_id)) for r in got)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_large_group_of_copies_keeps_one(spark):
    text = " ".join(f"v{k}" for k in range(150))
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('{text}', if(id % 3 = 0, '', concat(' extra', id))) AS text", "id AS source")
    left = drop_near_duplicates(docs).collect()
    assert [(r.doc_id, r.source) for r in left] == [(0, 0)]


def test_pairs_within_a_crowd_of_less_similar_texts_are_found(spark):
    # 600 texts at a similarity of 0.78; in each of 12 pairs a few more common words make it 0.81.
    common = [f"v{k}" for k in range(163)]
    rows = []
    for i in range(600):
        shared = [f"p{i % 12}x{k}" for k in range(3)] if i < 24 else [f"o{i}x{k}" for k in range(3)]
        rows.append((i, " ".join(common + shared + [f"u{i}x{k}" for k in range(19)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()}
    assert got == {i: i % 12 if i < 24 else i for i in range(600)}


def test_pairs_within_a_crowd_of_thousands_are_found(spark):
    # 5,000 texts at a similarity of 0.78, of which 400 have a partner at 0.81.
    common = [f"v{k}" for k in range(163)]
    rows = []
    for i in range(5000):
        shared = [f"p{i % 200}x{k}" for k in range(3)] if i < 400 else [f"o{i}x{k}" for k in range(3)]
        rows.append((i, " ".join(common + shared + [f"u{i}x{k}" for k in range(19)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()}
    assert got == {i: i % 200 if i < 400 else i for i in range(5000)}


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * rng.choice([0, 0.05, 0.15], size=(300, 1))
    labels = [int(v) for v in rng.integers(0, 3, 300)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(x, labels))]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, x[0].tolist(), None)]
    good = {i: (np.array(v), y) for i, v, y in rows if i < 300 or i in (305, 306)}
    unit = {i: v / np.linalg.norm(v) for i, (v, _) in good.items()}
    links = [(a, b) for a, b in itertools.combinations(good, 2) if good[a][1] == good[b][1] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    want = components([r[0] for r in rows], links)
    got = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for i, r in got.items():
        assert (r.n_links, r.component_id, r.kept) == (sum(i in p for p in links), want[i], want[i] == i)
    assert len(got) == len(rows)
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_small_groups_are_read_together_and_whole():
    areas = [1, 1, 2, 2, 2, 2, 2, 3, 3]
    batches = [pa.RecordBatch.from_pydict({"area": areas[a:b], "pair": [0] * (b - a), "at": list(range(a, b))}) for a, b in ((0, 3), (3, 3), (3, 5), (5, 9))]
    read = [[rows["at"].to_pylist()[first:end] for first, end in groups] for rows, groups in _whole_groups(iter(batches))]
    assert read == [[[0, 1]], [[2, 3, 4, 5, 6]], [[7, 8]]]
    together = pa.RecordBatch.from_pydict({"area": areas, "pair": [0] * 9, "at": list(range(9))})
    assert [groups for _, groups in _whole_groups(iter([together]))] == [[(0, 2), (2, 7)], [(0, 2)]]
    assert not list(_whole_groups(iter([])))
