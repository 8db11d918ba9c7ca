"""Keep day-partitioned rollups exact while rows keep arriving, late ones included.

Each micro-batch is reduced to partial results per day (``partial``). For every
day that it touches they are combined (``merge``) with the day's last state and
written as its new state under ``<state>/<day>=<d>/batch=<id>/``; the day in the
output table is replaced by what ``final`` makes of that. So a day reads one
stored state, however many batches came before.

A batch starts from the state before its own id and overwrites its own, so one
that is replayed after a restart writes the same files and the same days again:
nothing is lost or counted twice. States that this run wrote and that no replay
can need are removed. Spark's own state store is not used, so memory does not
grow with the number of keys ever seen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classpulse.sources.tables import table_path


def read_feed_stream(spark: SparkSession, source_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A feed as a stream of appended Parquet files.

    A feed stored as a folder is watched as it is; a feed stored as a single
    file is picked out of ``source_dir`` by name.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _batches(spark: SparkSession, day_path: str) -> list[int]:
    """Ids of the batches with a stored state below the folder of a day."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(day_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))


def _remove(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def day_rollup_batch(
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    final: Callable[[DataFrame], DataFrame],
    day_col: str,
    table_root: str,
    state_root: str,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a day rollup (see the module docstring)."""

    written: dict[str, list[str]] = defaultdict(list)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = partial(batch).persist()
        try:
            days = [r[0] for r in parts.select(day_col).distinct().collect()]
            if not days:
                return
            folders = [f"{state_root.rstrip('/')}/{day_col}={d.isoformat()}" for d in days]
            before = [(f, [b for b in _batches(spark, f) if b < batch_id]) for f in folders]
            last = [f"{f}/batch={known[-1]}" for f, known in before if known]
            state = parts
            if last:
                old = spark.read.option("basePath", state_root).parquet(*last)
                state = merge(parts.unionByName(old.select(*[F.col(f.name).cast(f.dataType) for f in parts.schema])))
            (
                state.withColumn("batch", F.lit(batch_id))
                .hint("rebalance", day_col)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(day_col, "batch")
                .parquet(state_root)
            )
        finally:
            parts.unpersist()
        new = [f"{f}/batch={batch_id}" for f in folders]
        out = final(spark.read.option("basePath", state_root).parquet(*new).drop("batch"))
        (
            out.hint("rebalance", day_col).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(table_root)
        )
        for folder, path in zip(folders, new):
            # A replay of this batch starts from the state before it; older ones are done with.
            for done in written[folder][:-1]:
                _remove(spark, done)
            written[folder] = [*written[folder][-1:], path]

    return run


def run_day_rollup(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    final: Callable[[DataFrame], DataFrame],
    day_col: str,
    table_root: str,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the rollup. ``available_now`` drains what has arrived and stops; otherwise it
    runs every ``processing_time``. Progress is kept in ``checkpoint``."""
    w = stream.writeStream.foreachBatch(
        day_rollup_batch(partial, merge, final, day_col, table_root, state_root)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()

