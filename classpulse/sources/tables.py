"""Raw feeds: read with explicit schemas and scanned by date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.constants import CURRENT_VERSION
from classpulse.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` below ``source_dir`` (one Parquet file or folder per feed)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` with its declared schema.

    Filters and projections applied later reach the Parquet scan, so callers
    should not select columns eagerly.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(source_dir, name))


def day(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def midnight(value: dt.date | str) -> Column:
    """Midnight of a day as a zone-less timestamp literal, for comparing event times with days."""
    return day(value).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def scan_date_window(
    df: DataFrame,
    col: str,
    start: dt.date | str | None,
    end: dt.date | str | None,
    closed: str = "both",
) -> DataFrame:
    """Keep rows whose date column lies between ``start`` and ``end``.

    ``closed`` is ``both``, ``left``, ``right`` or ``neither``. A bound of
    ``None`` is open. The predicate compares the raw column with literals, so
    Parquet row-group statistics and directory partitions are pruned.
    """
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= day(start)) if closed in ("both", "left") else (c > day(start)))
    if end is not None:
        cond = cond & ((c <= day(end)) if closed in ("both", "right") else (c < day(end)))
    return df.where(cond)


def trailing_window(df: DataFrame, col: str, as_of: dt.date | str, days: int) -> DataFrame:
    """Rows with ``as_of - days <= col <= as_of`` (``days + 1`` calendar days)."""
    end = as_date(as_of)
    return scan_date_window(df, col, end - dt.timedelta(days=days), end, "both")


def current_rows(df: DataFrame, col: str = "dp", current: str = CURRENT_VERSION) -> DataFrame:
    """Current versions from a history ("chain") table."""
    return df.where(F.col(col) == F.lit(current))
