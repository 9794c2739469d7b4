"""Starting Structured Streaming queries over file sources and reading their sinks.

Jobs replay a bounded input with ``trigger(availableNow=True)``: the query
processes everything present, then stops, and its checkpoint makes a restart
resume without losing or repeating rows.  A live deployment passes a
``processingTime`` trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, single_file: bool | None = None) -> DataFrame:
    """A file folder (or one file) as an unbounded source with its stored schema.

    A single file is watched as its folder filtered to that file name, since a
    streaming file source lists folders.
    """
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file is None:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(spark._jsc.hadoopConfiguration())
        single_file = not files.getFileStatus(place).isDirectory()
    if single_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _trigger(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append-only file sink; exactly-once through its own metadata log and the checkpoint."""
    writer = (df.writeStream.format(fmt).outputMode("append")
                .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Hands every batch and its id to ``handle``, which must give the same result when a batch is retried."""
    return _trigger(df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), trigger).start()


def start_batch_log(df: DataFrame, change: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Appends ``change(batch)`` of every batch to a Parquet table, one folder per batch id.

    With sums and counts as results, no state is kept between batches and no
    row is too late: ``final_from_log(..., how="sum")`` adds them up.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return start_batches(df, write_batch, checkpoint, trigger)


def start_update_log(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
                     trigger: dict | None = None) -> StreamingQuery:
    """Writes every emitted aggregate row to a Parquet log, one folder per batch id.

    The log is the append-only table a streaming result sink sees: a window can
    appear several times.  ``final_from_log`` reduces it to the current value.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, overwritten on a replay, so a retried batch is idempotent.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(write_batch))
    return _trigger(writer, trigger).start()


def final_from_log(spark: SparkSession, path: str, keys: Sequence[str],
                   values: Sequence[str], how: str = "max") -> DataFrame:
    """Current value per key of an update log: the largest (accumulating) or the sum (deltas)."""
    log = spark.read.parquet(path)
    fn = {"max": F.max, "sum": F.sum}[how]
    return log.groupBy(*keys).agg(*[fn(v).alias(v) for v in values])


def latest_from_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row emitted by the latest batch of an update log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def drain(*queries: StreamingQuery) -> None:
    """Lets live queries work off everything that has arrived, then stops them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
