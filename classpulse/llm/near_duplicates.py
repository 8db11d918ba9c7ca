"""Near-duplicate documents by chosen-path similarity search on minwise tokens.

Every document is a set of word shingles. In each of several independent trees
a document follows the path of its minwise tokens: similar sets share a token
with the probability of their Jaccard similarity, so they tend to take the same
branches. A node is branched further only while it is large; the documents of a
small node are all compared. Candidates are confirmed on full shingle sets.

In a dense node most look-alikes would only repeat what a few links tell, so a
document names few of them at first. All documents that share the first tokens
of a tree but are still in several groups are then compared in full, set against
set. However many these are, blocks of them are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.text_hashing import mix, shingles
from classpulse.operators.components import connected_components
from classpulse.session import stored

TREES = 12
#: Minwise tokens that a tree can branch by, one after another.
DEPTH = 8
#: Documents of a node that are compared exhaustively; a larger one is branched.
NODE = 64
#: Candidates may look this much less similar than asked for: 3.4 standard errors of the estimate from 96 tokens.
MARGIN = 0.14
#: Documents with more look-alikes in a node link at first to the node's centre and to their nearest only.
FEW = 4
#: First tokens of a tree that name a neighbourhood. Of the pairs at 0.80, 2 in 10,000 share none in any tree.
SHARED = 3
#: Documents, and shingles of all of them, in a block of a neighbourhood.
BLOCK, BLOCK_SHINGLES = 512, 2_000_000

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (TREES * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minwise(hashes: np.ndarray) -> np.ndarray:
    """For each seed the smallest of the re-hashed shingles, which names a minwise token."""
    low = np.full(len(_SEEDS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(low, (hashes[at : at + 2048] * _SEEDS).min(axis=1), out=low)
    return mix(low)


def _signatures(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingles(text, size)
                if len(s):
                    low = _minwise(s)
                    digest = [int(x) for x in np.array([s.sum(), mix(s ^ np.uint64(len(s))).sum()]).view(np.int64)]
                    rows.append((doc_id, len(s), *digest, low.astype(">u4").tobytes(), (low >> np.uint64(56)).astype("u1").tobytes()))
                else:
                    rows.append((doc_id, 0, None, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "digest2", "tokens", "sketch"]).astype(
                {"doc_id": "Int64", "digest": "Int64", "digest2": "Int64"}
            )

    return run


def _branch(tree: np.ndarray, path: np.ndarray) -> np.ndarray:
    """The node of each row, after branching large nodes; rows are sorted by tree and path."""
    change = np.ones(len(tree), dtype=bool)
    change[1:] = (tree[1:] != tree[:-1]) | (path[1:, 0] != path[:-1, 0])
    for level in range(1, DEPTH + 1):
        node = np.cumsum(change) - 1
        size = np.bincount(node)
        large = (size > NODE)[node]
        if not large.any():
            break
        if level < DEPTH:
            change[1:] |= large[1:] & (path[1:, level] != path[:-1, level])
        else:  # alike on the whole path: their order is random, another one in each tree
            change |= large & ((np.arange(len(tree)) - (np.cumsum(size) - size)[node]) % NODE == 0)
            node = np.cumsum(change) - 1
    return node


def _compare(tree: np.ndarray, path: np.ndarray, doc: np.ndarray, n: np.ndarray, sketch: np.ndarray, percent: int) -> pd.DataFrame:
    """Look-alike pairs among rows that are sorted by tree and path; few for documents with many."""
    node = _branch(tree, path)
    left, right, alike = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)], [np.zeros(0)]
    for step in range(1, NODE):
        i = np.flatnonzero(node[step:] == node[:-step])
        if not len(i):
            break
        j = i + step
        near = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
        i, j = i[near], j[near]
        share = (sketch[i] == sketch[j]).mean(axis=1)
        near = share >= percent / 100 - MARGIN
        left.append(i[near]), right.append(j[near]), alike.append(share[near])
    i, j, share = map(np.concatenate, (left, right, alike))
    # Spread ties, so that documents of a dense group choose different partners in different trees.
    share = share + 1e-4 * ((doc[i] * 31 + doc[j] * 17 + tree[i] * 7) % 97)
    total = np.bincount(i, share, len(doc)) + np.bincount(j, share, len(doc))
    count = np.bincount(i, minlength=len(doc)) + np.bincount(j, minlength=len(doc))
    best = np.zeros(len(doc))
    np.maximum.at(best, i, share)
    np.maximum.at(best, j, share)
    top = np.zeros(node[-1] + 1)
    np.maximum.at(top, node, total)
    centre = total == top[node]
    keep = (count[i] <= FEW) | (count[j] <= FEW) | centre[i] | centre[j] | (share == best[i]) | (share == best[j])
    a, b = doc[i[keep]], doc[j[keep]]
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).query("a != b").drop_duplicates()


def _candidates(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def pairs(rows: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(_compare(*rows, percent), schema=schema, preserve_index=False)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [
                batch.column("tree").to_numpy(),
                np.frombuffer(b"".join(batch.column("path").to_pylist()), ">u4").reshape(-1, DEPTH),
                batch.column("rep").to_numpy(),
                batch.column("n_shingles").to_numpy(),
                np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "u1").reshape(-1, TREES * DEPTH),
            ]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            # The last node may go on in the next batch.
            same = (rows[0] == rows[0][-1]) & (rows[1][:, 0] == rows[1][-1, 0])
            cut = int(np.argmax(same)) if same.sum() < 50_000 else len(same)
            if cut:
                yield pairs([x[:cut] for x in rows])
            held = [x[cut:] for x in rows] if cut < len(same) else None
        if held is not None:
            yield pairs(held)

    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                yield pd.DataFrame({"doc": part["doc_id"], "items": [shingles(t, size).view(np.int64) for t in part["text"]]})

    return run


def candidate_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` of representatives that look alike in some node of some tree."""
    rows = classes.select("rep", "n_shingles", "tokens", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = rows.select(
        "tree", F.expr(f"substring(tokens, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("path"),
        F.xxhash64("tree", "rep").alias("turn"), "rep", "n_shingles", "sketch",
    )
    ordered = rows.repartitionByRange("tree", "path", "turn").sortWithinPartitions("tree", "path", "turn")
    return ordered.mapInArrow(_candidates(percent), "a long, b long").distinct()


def probably_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose ``doc_id`` isn't in ``wanted``, and without a shuffle.

    Hashed ids are looked up in at most 4,096 broadcast bitmaps of 4 KB, 16 MB in
    all for any number of ids. More ids only let more other rows pass.
    """
    bucket, bit = F.expr("xxhash64(doc_id) & 4095"), F.expr("(xxhash64(doc_id) >> 12) & 32767")
    maps = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("bucket", bucket).join(F.broadcast(maps), "bucket")
    return marked.where(byte.bitwiseAND(F.expr("shiftleft(1, cast((xxhash64(doc_id) >> 12) & 7 AS int))")) != 0).select(*texts.columns)


def in_blocks(members: DataFrame) -> DataFrame:
    """``area, a, component, n_shingles`` dealt to blocks, each row once for every ``pair`` of blocks it is compared in.

    ``side`` is 1 or 2, or 3 for a block that is compared with itself. A component
    that fills a block has blocks of its own, which aren't compared with each other.
    """
    load = F.lit(1 / BLOCK) + F.col("n_shingles") / BLOCK_SHINGLES
    parts = members.groupBy("area", "component").agg(F.sum(load).alias("load"))
    parts = stored(parts.select("area", "component", "load", F.when(F.col("load") > 1, F.col("component")).alias("owner")), "parts")
    owners = parts.groupBy("area", "owner").agg(F.ceil(F.sum("load")).alias("blocks"))
    blocks = owners.select("area", "owner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k"))
    blocks = stored(blocks.select("area", "owner", F.xxhash64("owner", "k").alias("block")), "blocks")
    other = blocks.select("area", F.col("owner").alias("owner2"), F.col("block").alias("block2"))
    sides = (
        blocks.join(other, "area").where("block <= block2 AND (owner IS NULL OR owner2 IS NULL OR owner <> owner2)")
        .select("area", F.xxhash64("block", "block2").alias("pair"), F.expr(
            "inline(if(block = block2, array(struct(block, 3 AS side)), array(struct(block, 1 AS side), struct(block2 AS block, 2 AS side))))"
        ))
    )
    homes = parts.alias("p").join(owners.alias("o"), F.expr("p.area = o.area AND p.owner <=> o.owner")).select("p.area", "component", "p.owner", "blocks")
    placed = members.join(homes, ["area", "component"]).withColumn("block", F.expr("xxhash64(owner, pmod(xxhash64(a), blocks))"))
    return placed.join(sides, ["area", "block"]).select("area", "pair", "side", "a", "component", "n_shingles")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Rows sorted by ``area`` and ``pair``, with the first and the end row of each group; a batch's last group waits for the next batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        area, pair = rows["area"].to_numpy(), rows["pair"].to_numpy()
        first = [0, *(np.flatnonzero((area[1:] != area[:-1]) | (pair[1:] != pair[:-1])) + 1).tolist()]
        if len(first) > 1:
            yield rows, list(pairwise(first))
        last = rows.slice(first[-1])
        held = last.take(np.arange(len(last)))  # a copy, so that the batch can go
    if held is not None:
        yield held, [(0, len(held))]


def _unsettled(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of two blocks that look like a document of another component."""
        for rows, groups in _whole_groups(batches):
            sides, components, sizes = (rows[c].to_numpy() for c in ("side", "component", "n_shingles"))
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), "u1").reshape(-1, TREES * DEPTH)
            found = []
            for first, end in groups:
                left, right = (first + np.flatnonzero(sides[first:end] & side) for side in (1, 2))
                n, m = sizes[left][:, None], sizes[right]
                near = components[left][:, None] != components[right]
                near &= 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
                if near.any():
                    alike = np.zeros(near.shape, dtype=np.uint8)
                    for x, y in zip(np.ascontiguousarray(sketches[left].T), np.ascontiguousarray(sketches[right].T)):
                        alike += x[:, None] == y
                    near &= alike >= (percent / 100 - MARGIN) * TREES * DEPTH
                    found.append(np.union1d(left[near.any(axis=1)], right[near.any(axis=0)]))
            if found:
                yield from rows.select(["area", "a", "component", "n_shingles"]).take(np.concatenate(found)).to_batches()

    return run


def _joined(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the components of two blocks, from the exact similarity of their sets."""
        for rows, groups in _whole_groups(batches):
            sides, components = rows["side"].to_numpy(), rows["component"].to_numpy()
            for first, end in groups:
                left, right = (np.flatnonzero(sides[first:end] & side) for side in (1, 2))
                component, items = components[first:end], rows["items"].slice(first, end - first).combine_chunks()
                i, j = _similar(items.flatten().to_numpy(), items.value_lengths().to_numpy(), left, right, percent)
                src, dst = component[left[i]], component[right[j]]
                if (src != dst).any():
                    links = pd.DataFrame({"src": src, "dst": dst}).query("src != dst").drop_duplicates()
                    yield pa.RecordBatch.from_pandas(links, preserve_index=False)

    return run


def _similar(items: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of similar sets; ``items`` holds all sets in a row, ``size`` their sizes."""
    _, inverse, times = np.unique(items, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    shared = times > 1
    column, row = (np.cumsum(shared) - 1)[inverse[shared[inverse]]], row[shared[inverse]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(left), len(right)), dtype=np.float64)
    for at in range(0, int(shared.sum()), 4096):
        some = slice(*np.searchsorted(column, [at, at + 4096]))
        has = np.zeros((len(size), min(4096, int(shared.sum()) - at)), dtype=np.float32)
        has[row[some], column[some] - at] = 1
        common += has[left] @ has[right].T
    return np.nonzero(100 * common >= percent * (size[left][:, None] + size[right] - common))


def by_pair(blocks: DataFrame) -> DataFrame:
    """Rows of blocks with each ``area`` and ``pair`` in one task and in a row, so that a task can read many small groups at once."""
    return blocks.repartition("area", "pair").sortWithinPartitions("area", "pair")


def settle(texts: DataFrame, classes: DataFrame, labels: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``labels`` after comparing in full the neighbourhoods that hold several components."""
    areas = F.array(*[F.xxhash64(F.lit(t), F.substring("tokens", 4 * DEPTH * t + 1, 4 * SHARED)) for t in range(TREES)])
    known = classes.join(labels, classes.rep == labels.node, "left")
    everyone = known.select(F.explode(areas).alias("area"), F.col("rep").alias("a"), F.coalesce("component", "rep").alias("component"), "n_shingles")
    mixed = everyone.groupBy("area").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stored(everyone.join(mixed.select("area"), "area"), "members")
    unsettled = stored(
        by_pair(in_blocks(members).join(classes.select(F.col("rep").alias("a"), "sketch"), "a"))
        .mapInArrow(_unsettled(percent), "area long, a long, component long, n_shingles long").distinct(),
        "unsettled",
    )
    wanted = unsettled.select(F.col("a").alias("doc_id")).distinct()
    sets = probably_wanted(texts, wanted).join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(_sets(shingle_words), "doc long, items array<long>")
    blocks = in_blocks(unsettled)
    links = blocks.join(sets, blocks.a == sets.doc).select("area", "pair", "side", "component", "items")
    merged = connected_components(by_pair(links).mapInArrow(_joined(percent), "src long, dst long"))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    known = labels.unionByName(merged.select(F.col("component").alias("node"), "component")).distinct()
    return known.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents of ``doc_id, text``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (ASCII lower case, split at ASCII white space) have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that
    links lead to; the document with that id is ``kept``. A text of fewer words
    is one shingle. NULL, empty and blank texts have no shingles and are linked
    with nothing, as are rows without ``doc_id`` (their ``component_id`` is NULL
    and they are kept). Repeated rows stay repeated. Other columns are ignored.

    Documents with equal sets form a class, of which only the smallest id is
    searched for, so a large group of copies costs no more than one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        texts.mapInPandas(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, digest long, digest2 long, tokens binary, sketch binary",
        ),
        "signatures",
    )
    classes = stored(
        signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
        .groupBy("digest", "digest2")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")),
        "classes",
    )
    pairs = stored(candidate_pairs(classes, percent), "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    # An inner join: Spark would move a semi join below the bitmaps and shuffle all texts.
    sets = stored(probably_wanted(texts, wanted).join(wanted, "doc_id").mapInPandas(_sets(shingle_words), "doc long, items array<long>"), "sets")
    both = (
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("items").alias("left")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("items").alias("right")), "b")
        .select("a", "b", (F.size("left") + F.size("right")).alias("total"), F.size(F.array_intersect("left", "right")).alias("common"))
    )
    links = both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
    labels = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "labels")
    labels = settle(texts, classes, labels, shingle_words, percent)
    groups = classes.join(labels, classes.rep == labels.node, "left").select(
        "digest", "digest2", F.coalesce("component", "rep").alias("component")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest", "digest2")
        .join(groups, ["digest", "digest2"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``, with all its columns."""
    gone = near_duplicates(docs, **options).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
