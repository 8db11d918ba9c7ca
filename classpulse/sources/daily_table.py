"""Day-partitioned Parquet tables (``<root>/dt=YYYY-MM-DD/``).

Jobs replace whole days, so a rerun is idempotent and a day whose result is
empty ends up empty: the old rows never survive a rerun. A range of days is
written in chunks, one Spark job per chunk, and an optional progress folder
lets a restarted backfill skip the chunks that already finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.sources.tables import as_date


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def _file_names(spark: SparkSession, path: str) -> frozenset[str] | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    return frozenset(s.getPath().getName() for s in fs.listStatus(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was completed; an interrupted one leaves no ``_SUCCESS`` file."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def day_path(root: str, day: dt.date, partition_col: str = "dt") -> str:
    return f"{root.rstrip('/')}/{partition_col}={day.isoformat()}"


def replace_day(
    df: DataFrame, root: str, day: dt.date | str, partition_col: str = "dt"
) -> None:
    """Replace day ``day`` of the table at ``root`` with the rows of ``df`` for that day.

    Other days are not touched. The new day is written aside and takes the old
    one's place when it is complete, so a run that stops before leaves the old
    day as it was. An empty result still writes the (empty) day, so stale rows
    from an earlier run disappear.
    """
    replace_days(df.sparkSession, lambda start, end: df, root, day, day, partition_col=partition_col)


def iter_chunks(start: dt.date, end: dt.date, chunk_days: int) -> Iterator[tuple[dt.date, dt.date]]:
    cur = start
    while cur <= end:
        stop = min(end, cur + dt.timedelta(days=chunk_days - 1))
        yield cur, stop
        cur = stop + dt.timedelta(days=1)


def replace_days(
    spark: SparkSession,
    build: Callable[[dt.date, dt.date], DataFrame],
    root: str,
    start: dt.date | str,
    end: dt.date | str,
    chunk_days: int = 92,
    progress_dir: str | None = None,
    partition_col: str = "dt",
) -> None:
    """Rebuild every day from ``start`` to ``end`` of the table at ``root``.

    ``build(chunk_start, chunk_end)`` returns the rows of those days, with the
    day in ``partition_col``. Each chunk is one job that overwrites exactly the
    days it produces (dynamic partition overwrite); days of the chunk that
    produce no rows are written empty afterwards, so every day of the range
    exists and none keeps rows from an earlier run. With
    ``progress_dir`` a marker is written after each chunk, and a restarted run
    skips the marked chunks; without it a rerun redoes every chunk, which
    gives the same table.
    """
    s, e = as_date(start), as_date(end)
    for cs, ce in iter_chunks(s, e, chunk_days):
        marker = f"{progress_dir.rstrip('/')}/{cs.isoformat()}_{ce.isoformat()}.done" if progress_dir else None
        if marker and path_exists(spark, marker):
            continue
        days = [cs + dt.timedelta(days=i) for i in range((ce - cs).days + 1)]
        before = {d: _file_names(spark, day_path(root, d, partition_col)) for d in days}
        chunk = build(cs, ce).where(
            (F.col(partition_col) >= F.lit(cs)) & (F.col(partition_col) <= F.lit(ce))
        )
        (
            # Rebalance by day: adaptive execution groups each day's rows into
            # few, well-sized files and splits a day that is too large.
            chunk.hint("rebalance", partition_col).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(root)
        )
        schema = T.StructType([f for f in chunk.schema.fields if f.name != partition_col])
        empty = spark.createDataFrame([], schema)
        for d, files in before.items():
            after = _file_names(spark, day_path(root, d, partition_col))
            if after == files and files is not None and files != {"_SUCCESS"}:
                # No rows this time, but some from an earlier run: the day is written empty.
                empty.write.mode("overwrite").parquet(day_path(root, d, partition_col))
            else:
                _touch(spark, f"{day_path(root, d, partition_col)}/_SUCCESS")
        if marker:
            _touch(spark, marker)


def read_days(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    partition_col: str = "dt",
) -> DataFrame:
    """Read the table at ``root``; a day range prunes partition folders.

    A table that has never been written reads as empty.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if start is not None:
        df = df.where(F.col(partition_col) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(partition_col) <= F.lit(as_date(end)))
    return df
