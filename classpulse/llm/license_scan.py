"""Licence detection by lookup of canonical text digests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One-line notices that stand for a licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: The line after which some licences explain how to apply them, which copies often leave out.
LAST_TERM = "END OF TERMS AND CONDITIONS"

#: Headings under which licences that have none in their text usually stand.
HEADINGS = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The 2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The 3-Clause BSD License"),
    "ISC": ("ISC License", "The ISC License"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License", "The zlib License"),
}

#: A line that states whose copyright it is, and its greatest length; clauses may begin with (c) too.
COPYRIGHT = r"(copyright[ \t]*(\(c\)|©|[\[<]?(\d{4}|year|yyyy))|(\(c\)|©)[ \t]*[\[<]?(\d{4}|year|yyyy))"
COPYRIGHT_LENGTH = 160

#: Spellings that licence texts use for one another, and their common form.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "recognise": "recognize",
    "organisation": "organization",
    "https": "http",
}


def unbroken(text: Column) -> Column:
    """``text`` with words that are parted at a hyphen and the end of a line put together."""
    return F.regexp_replace(text, r"-[ \t\r]*\n[ \t]*(?=\p{L})", "-")


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, punctuation, case, extra white space and spelling variants."""
    out = F.regexp_replace(unbroken(text), rf"(?im)^[^\p{{L}}\n(©]*{COPYRIGHT}.{{0,{COPYRIGHT_LENGTH}}}$", " ")
    out = F.regexp_replace(F.lower(out), r"all rights reserved", " ")
    out = F.regexp_replace(out, r"[-'’]", "")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    common = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    variants = "|".join(SPELLINGS)
    respelled = F.array_join(F.transform(F.split(out, " "), lambda w: F.coalesce(common[w], w)), " ")
    return F.when(out.rlike(rf"\b({variants})\b"), respelled).otherwise(out)


def unwrapped(text: Column) -> Column:
    """``text`` with each paragraph on one line, if it states a copyright; only then do line ends matter."""
    joined = F.regexp_replace(unbroken(text), r"(?<=\S)[ \t\r]*\n[ \t]*(?=\S)", " ")
    return F.when(text.rlike(rf"(?i){COPYRIGHT}"), joined).otherwise(text)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; NULL if nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library, whole texts and one-line notices: ``license_id, text, notice``."""
    texts = [(p.stem, p.read_text(), False) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
    texts += [(i, f"{heading}\n\n{t}", False) for i, t, _ in texts for heading in HEADINGS.get(i, ())]
    texts += [(i, t[: t.index(LAST_TERM) + len(LAST_TERM)], False) for i, t, _ in texts if LAST_TERM in t]
    return spark.createDataFrame(texts + [(i, t, True) for i, t in NOTICES.items()], "license_id string, text string, notice boolean")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find licences in documents of ``doc_id, text``: ``doc_id, text_digest, license_id, notice_ids``.

    ``license_id`` names the licence whose canonical text the whole document
    equals, NULL if none does; of equal known texts the smallest id counts. Line
    ends may differ: texts are compared as they are and with each paragraph on
    one line.
    ``notice_ids`` lists, sorted, the licences that a single line of the document
    equals. NULL, empty and blank texts have no digest and no licence. Each row
    gives one row, repeated ones included; other columns are ignored.

    ``known`` (``license_id, text``) defaults to the library's own list. Rows that
    a column ``notice`` marks are one-line notices; without that column, those
    with an id of ``NOTICES`` are. Only
    built-in functions are used, and no row of ``docs`` is shuffled as long as
    ``known`` is below the session's broadcast threshold.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    notice = F.col("notice") if "notice" in known.columns else F.col("license_id").isin(*NOTICES)
    listed = known.select("license_id", digest(F.col("text")).alias("text_digest"), notice.alias("notice")).where("text_digest IS NOT NULL")
    lines = listed.where("notice").groupBy("text_digest").agg(F.min("license_id").alias("license_id"))
    rejoined = known.select("license_id", digest(unwrapped(F.col("text"))).alias("text_digest")).where("text_digest IS NOT NULL")
    listed = listed.select("license_id", "text_digest").unionByName(rejoined).groupBy("text_digest").agg(F.min("license_id").alias("license_id"))
    notices = {r.text_digest: r.license_id for r in lines.collect()}
    by_line = F.create_map(*[F.lit(x) for pair in notices.items() for x in pair]) if notices else F.create_map(F.lit(""), F.lit(""))
    # Only lines that name a licence are made canonical.
    named = F.filter(F.split("text", r"\r?\n"), lambda x: x.rlike(r"(?i)licen[cs]e"))
    found = F.filter(F.transform(named, lambda x: by_line[digest(x)]), lambda x: x.isNotNull())
    paragraphs = F.when(F.col("text").rlike(rf"(?i){COPYRIGHT}"), digest(unwrapped(F.col("text"))))
    return (
        docs.select("doc_id", "text")
        .select("doc_id", digest(F.col("text")).alias("text_digest"), paragraphs.alias("paragraph_digest"), F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>")).alias("notice_ids"))
        .join(listed, "text_digest", "left")
        .join(listed.toDF("paragraph_digest", "paragraph_license"), "paragraph_digest", "left")
        .select("doc_id", "text_digest", F.coalesce("license_id", "paragraph_license").alias("license_id"), "notice_ids")
    )
