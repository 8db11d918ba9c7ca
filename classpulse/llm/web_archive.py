"""Web archives (WARC) of pages, written and read in chunks.

No record is held whole as an archive record: payloads are written and read as
chunks with a running digest, so memory is bounded by the chunk, not by the
largest record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.shared_files import opened
from classpulse.session import job_output_dir, stored

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _clean(value: str | None) -> str:
    return "".join(c if c >= " " else "%%%02X" % ord(c) for c in value or "")


def _writer(folder: str, date: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc"
        out = None
        for batch in batches:
            out = out or opened(path, "w")
            for r in batch.itertuples(index=False):
                revisit = not pd.isna(r.refers_to)
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r.payload_bytes}\r\n\r\n".encode()
                fields = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": _record_id(r.page_id),
                    "WARC-Date": date,
                    "WARC-Target-URI": _clean(r.url),
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(r.sha1)).decode()}",
                    **({"WARC-Refers-To": _record_id(r.refers_to), "WARC-Profile": PROFILE} if revisit else {}),
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": len(http) + (0 if revisit else r.payload_bytes),
                }
                out.write("WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "replace") + b"\r\n" + http)
                text = "" if revisit else r.html or ""
                for at in range(0, len(text), CHUNK):
                    out.write(text[at : at + CHUNK].encode("utf-8", "replace"))
                out.write(b"\r\n\r\n")
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    return run


def write_archives(pages: DataFrame, out: str | None = None, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page of ``page_id, url, html``; returns the list of files, ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest ``page_id`` is a response and the others are revisits that refer
    to it, without a payload of their own. A NULL ``html`` is an empty payload.
    Pages without ``page_id`` are always responses, as are rows that repeat the
    response. ``date`` is written as the time of all records. Only files in the
    list belong to the archive: a task that is run again writes another file.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("sha1", F.sha1(F.encode("html", "UTF-8"))).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    sums = stored(pages.where("page_id IS NOT NULL").where(F.col("payload_bytes") >= least_bytes).select("page_id", "sha1"), "payloads")
    first = stored(
        sums.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last"),
        "repeated",
    )
    again = stored(sums.join(first, "sha1").where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct(), "revisits")
    files = pages.join(again, ["page_id", "sha1"], "left").mapInPandas(
        _writer(out or job_output_dir(pages.sparkSession, "archives"), date), "path string"
    )
    return stored(files, "archive_files")


def _head(file) -> dict[str, str] | None:
    """The header lines up to the next empty line, by lower-case name; None at the end of the file."""
    line, fields = file.readline(), {}
    if not line:
        return None
    while (line := file.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_chunks(path: str, chunk: int = CHUNK) -> Iterator[tuple]:
    """The chunks of a file's records: page, url, type, referred page, chunk number, data, bytes and digest so far, last."""
    file = io.BufferedReader(opened(path), CHUNK)
    while (fields := _head(file)) is not None:
        record = (_page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], _page(fields.get("warc-refers-to")))
        start = file.tell()
        http = _head(file)
        left = int(fields["content-length"]) - (file.tell() - start)
        if fields["warc-type"] == "revisit":
            yield *record, 0, b"", int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), True
        else:
            digest, number, done = hashlib.sha1(), 0, 0
            while left or not number:
                data = file.read(min(chunk, left))
                if len(data) < min(chunk, left):
                    raise EOFError(f"{path} ends within a record")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield *record, number, data, done, base64.b32encode(digest.digest()).decode(), not left
                number += 1
        file.read(4)


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The records of archives as chunks of at most ``chunk`` bytes.

    Returns ``page_id, url, record_type, refers_to, chunk_no, data,
    payload_bytes, payload_digest, last``; size and SHA-1 digest (base 32) are
    those of the payload up to and with the chunk, so the row marked ``last`` has
    those of the full payload. A revisit has one row, without data, with size
    and digest of the payload that it refers to. Without ``payloads``, ``data``
    is NULL and only last rows are returned. A task reads a file.
    """
    columns = ["page_id", "url", "record_type", "refers_to", "chunk_no", "data", "payload_bytes", "payload_digest", "last"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                for row in read_chunks(path, chunk):
                    if payloads or row[-1]:
                        rows.append(row if payloads else (*row[:5], None, *row[6:]))
                        held += 200 + len(row[5]) * payloads
                    if held > 4 * CHUNK:
                        yield frame(rows)
                        rows, held = [], 0
                if rows:
                    yield frame(rows)

    paths = [(r.path,) for r in files.collect()]
    table = spark.createDataFrame(spark.sparkContext.parallelize(paths, max(1, len(paths))), "path string")
    return table.mapInPandas(
        run,
        "page_id long, url string, record_type string, refers_to long, chunk_no int, data binary, payload_bytes long, payload_digest string, last boolean",
    )
