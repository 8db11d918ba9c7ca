"""Exchange files: tab-separated feature blocks, phrase lists and the lexicon as JSON lines.

Writers never replace an existing folder: each export goes to a new path.
Day-partitioned tables, which are replaced day by day, live in
``classpulse.sources.daily_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.schemas import LEXICON_FILE

TSV_OPTIONS = {"sep": "\t", "header": "true", "nullValue": "NULL"}

# Keep spaces at the edges of values; Spark's CSV writer trims them by default.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Phrase lists mark a missing phrase as \N, so that it survives a round trip
# (a blank line would be skipped) and stays apart from the empty phrase ("").
# A phrase that reads like the marker gets one more backslash.
PHRASE_NULL = {"nullValue": "\\N"}


def write_feature_tsv(df: DataFrame, path: str) -> None:
    """Export a feature block as tab-separated text with a header row; NULL is written as ``NULL``."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS, **KEEP_SPACES).csv(path)


def read_feature_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a block written by :func:`write_feature_tsv` with its declared schema."""
    return spark.read.schema(schema).options(**TSV_OPTIONS, **KEEP_SPACES).csv(path)


def write_phrase_list(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Export a one-column phrase table as headerless CSV or as plain text lines.

    ``single_file`` funnels the rows through one writer task to produce one
    file; only use it for vocabularies (distinct phrases), whose size is
    bounded by the language, not by the traffic.
    """
    if fmt == "csv":
        phrase = F.col(df.columns[0])
        df = df.select(F.when(phrase.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), phrase)).otherwise(phrase).alias(df.columns[0]))
    out = df.repartition(1) if single_file else df
    w = out.write.mode("errorifexists")
    if fmt == "csv":
        w.options(header="false", **KEEP_SPACES, **PHRASE_NULL).csv(path)
    elif fmt == "text":
        w.text(path)
    else:
        raise ValueError(f"unknown phrase list format {fmt!r}")


def read_phrase_list(spark: SparkSession, path: str, fmt: str = "csv", col: str = "text") -> DataFrame:
    """Load one phrase per line (CSV with quoting, or plain text)."""
    if fmt == "csv":
        schema = T.StructType([T.StructField(col, T.StringType())])
        raw = spark.read.schema(schema).options(header="false", multiLine="true", **KEEP_SPACES, **PHRASE_NULL).csv(path)
        return raw.select(F.regexp_replace(col, r"^\\(\\+N)\z", "$1").alias(col))
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", col)
    raise ValueError(f"unknown phrase list format {fmt!r}")


def write_lexicon_json(lexicon: DataFrame, path: str) -> None:
    """Write ``{"word", "phonetic"}`` lines, the phonemes joined by ``|``."""
    lexicon.select("word", F.array_join("phonemes", "|").alias("phonetic")).write.mode(
        "errorifexists"
    ).json(path)


def read_lexicon_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a lexicon written by :func:`write_lexicon_json` as ``word, phonemes``."""
    raw = spark.read.schema(LEXICON_FILE).json(path)
    phonemes = F.when(F.col("phonetic") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("phonetic"), r"\|")
    )
    return raw.select("word", phonemes.alias("phonemes"))
