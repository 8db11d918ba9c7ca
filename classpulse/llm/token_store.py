"""Token ids of documents in compact files with access to each document.

A file holds, one after another: ``TOKZ1`` and the length of the header (4
bytes); the header in JSON (digest and length of the dictionary); the
zstandard dictionary; a compressed frame for each document, its ids being
little-endian unsigned 16- or 32-bit integers; an index with one entry for each
document (``INDEX``); and the place and length of the index (16 bytes). All
files of a data set share the dictionary, which is trained on a sample.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.sampling import hashed_rows
from classpulse.llm.shared_files import opened
from classpulse.llm.tokenizing import encoder, tokenizer_file
from classpulse.session import job_output_dir, stored

MAGIC = b"TOKZ1"
#: Place and length of a frame, ids in it, bytes of an id, whether there is a document id, and that id.
INDEX = np.dtype([("at", "<i8"), ("size", "<i8"), ("n", "<i8"), ("width", "u1"), ("named", "u1"), ("doc_id", "<i8")])
DICTIONARY_BYTES = 64 * 1024


def _packed(ids: bytes) -> tuple[bytes, int]:
    wide = np.frombuffer(ids, "<u4")
    return (ids, 4) if wide.max(initial=0) > 65535 else (wide.astype("<u2").tobytes(), 2)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, sample: int) -> bytes:
    """A zstandard dictionary from the id arrays of ``sample`` documents; empty if they are too few to train on.

    Texts are encoded where they lie; of a long one only the first
    ``DICTIONARY_BYTES`` of its ids reach the driver.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [_packed(x + struct.pack("<I", end_id))[0][:DICTIONARY_BYTES] for x in encoder(tokenizer).encode(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids})

    rows = hashed_rows(docs, sample, "doc_id").mapInPandas(encoded, "doc_id long, ids binary")
    samples = [bytes(r.ids) for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(256, sum(map(len, samples)) // 10)), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _writer(folder: str, tokenizer: str, end_id: int, dictionary: bytes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.tokens"
        encode, last, index, at = encoder(tokenizer).encode, struct.pack("<I", end_id), [], 0
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out = None
        for batch in batches:
            if out is None:
                out = opened(path, "w")
                header = json.dumps({"dictionary": hashlib.sha256(dictionary).hexdigest(), "bytes": len(dictionary)}).encode()
                head = MAGIC + struct.pack("<I", len(header)) + header + dictionary
                at = out.write(head)
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += last
                data, width = _packed(ids)
                frame = press.compress(data)
                named = not pd.isna(doc_id)
                index.append((at, len(frame), len(ids) // 4, width, named, int(doc_id) if named else 0))
                at += out.write(frame)
        if out is not None:
            table = np.array(index, dtype=INDEX)
            out.write(table.tobytes() + struct.pack("<qq", at, table.nbytes))
            out.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "docs": [len(index)], "tokens": [int(table["n"].sum())]})

    return run


def write_tokens(
    docs: DataFrame, out: str | None = None, tokenizer: str | None = None, end_id: int = 2, sample: int = 2000
) -> DataFrame:
    """Write the ids of ``doc_id, text`` in ascending ``doc_id`` order; returns the list of files.

    The list has ``part, path, docs, tokens``; read the files in the order of
    ``part``. A task that is run again writes another file, and only files in
    the list belong to the data set. Each document ends with ``end_id``; NULL and
    empty texts hold only that. Rows without ``doc_id`` come first; repeated ones
    stay repeated. ``sample`` documents train the shared dictionary.
    """
    path = tokenizer_file(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(texts, path, end_id, sample)
    order = ["doc_id", F.xxhash64("text")]
    files = texts.repartitionByRange("doc_id").sortWithinPartitions(*order).mapInPandas(
        _writer(out or job_output_dir(docs.sparkSession, "tokens"), path, end_id, dictionary),
        "part int, path string, docs long, tokens long",
    )
    return stored(files, "token_files")


class TokenFile:
    """Access to the documents of one file without reading the others."""

    def __init__(self, path: str):
        self.file = opened(path)
        self.file.seek(self.file.size() - 16)
        at, size = struct.unpack("<qq", self.file.read(16))
        self.file.seek(at)
        self.index = np.frombuffer(self.file.read(size), INDEX)
        self.file.seek(0)
        magic, length = self.file.read(5), struct.unpack("<I", self.file.read(4))[0]
        header = json.loads(self.file.read(length))
        dictionary = self.file.read(header["bytes"])
        if magic != MAGIC or hashlib.sha256(dictionary).hexdigest() != header["dictionary"]:
            raise ValueError(f"not a token file, or one with another dictionary: {path}")
        self.unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in index row ``row``."""
        entry = self.index[row]
        self.file.seek(int(entry["at"]))
        data = self.unpress.decompress(self.file.read(int(entry["size"])), max_output_size=int(entry["n"] * entry["width"]))
        return np.frombuffer(data, f"<u{entry['width']}").astype("<u4")


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch["path"], batch["start"]):
            file = TokenFile(path)
            starts = start + np.cumsum(file.index["n"]) - file.index["n"]
            for at in range(0, len(file.index), 500):
                part = file.index[at : at + 500]
                yield pd.DataFrame({
                    "doc_id": pd.Series(part["doc_id"].astype(np.int64)).astype("Int64").where(part["named"] > 0),
                    "start": starts[at : at + 500],
                    "n_tokens": part["n"].astype(np.int64),
                    "ids": [file.ids(at + k).tobytes() for k in range(len(part))],
                })


def read_tokens(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The documents of a list of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. A task reads a file. The driver sees one row for each file.
    """
    listed = sorted((r.part, r.path, r.tokens) for r in files.collect())
    rows = [(path, end - n) for (_, path, n), end in zip(listed, accumulate(n for *_, n in listed))]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), "path string, start long")
    return table.mapInPandas(_reader, "doc_id long, start long, n_tokens long, ids binary")
