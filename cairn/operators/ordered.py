"""Values carried from row to row in the order of a key, with hot keys spread over many tasks.

Rows are dealt by ranges of (key, order), not by key, so one key may fill any
number of tasks.  Each task walks its sorted rows once.  What a task cannot
know is the value that was last seen before its own first row; one row per task
tells the next tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.session import share_package, stored


def _carry(value: str):
    """Adds to sorted rows: the last ``value`` before each within its key, the task's number, whether the task's
    first key has had no value yet, and whether the row is the task's last."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, key, known, first_key, held = TaskContext.get().partitionId(), None, None, True, None

        def finished(columns: dict[str, pa.Array], last: bool) -> pa.RecordBatch:
            ends = np.zeros(len(columns["_key"]), bool)
            ends[-1] = last
            return pa.RecordBatch.from_pydict({**columns, "_last": pa.array(ends)})

        for batch in batches:
            if not batch.num_rows:
                continue
            at, keys, values = np.arange(batch.num_rows), batch["_key"].to_numpy(), batch[value]
            key = keys[0] if key is None else key
            run = np.maximum.accumulate(np.where(keys != np.append(key, keys[:-1]), at, -1))
            latest = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), at, -1))
            before = np.append(-1, latest[:-1])
            inside = (before >= 0) & (before >= run)
            earlier = (run < 0) & ~inside
            none = pa.nulls(1, values.type)
            found = pa.concat_arrays([none if known is None else known, values]).take(
                pa.array(np.where(inside, before + 1, 0), mask=~(inside | earlier)))
            if held:
                yield finished(held, False)
            held = {**{n: batch[n] for n in batch.schema.names}, "_found": found,
                    "_task": pa.array(np.full(len(at), task, np.int32)),
                    "_open": pa.array(earlier & first_key & (known is None))}
            if latest[-1] >= 0 and latest[-1] >= run[-1]:
                known = values.slice(latest[-1], 1)
            elif run[-1] >= 0:
                known = None
            first_key &= run[-1] < 0
            key = keys[-1]
        if held:
            yield finished(held, True)

    return walk


def walked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """The rows with what each task found in its own range; see :func:`last_before`."""
    share_package(df.sparkSession)
    # Neighbouring keys are told apart by their hashes.
    key = F.xxhash64(*[F.col(k) for k in keys], *[F.col(k).isNull() for k in keys]) if keys else F.lit(0).cast("long")
    ranged = [*[F.col(k) for k in keys], *order]
    rows = df.withColumn("_key", key).repartitionByRange(*ranged).sortWithinPartitions(*ranged)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    found = df.schema[value].dataType.simpleString()
    return stored(rows.mapInArrow(_carry(value), f"{schema}, _found {found}, _task int, _open boolean, _last boolean"),
                  "walked")


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds as ``name`` the last non-null ``value`` among the earlier rows of the same key; null if there is none.

    ``order`` sorts the rows of a key; null keys form one key.  ``df`` is read
    twice, first to find the ranges, so store it if it is costly to compute.
    """
    rows = walked(df, keys, order, value)
    # Both have at most one row per task.
    given = rows.filter("_last").select("_key", "_task", F.lit(1).alias("_kind"), F.coalesce(value, "_found").alias("_v"))
    asked = (rows.filter("_open").select("_key", "_task").distinct()
                 .select("_key", "_task", F.lit(0).alias("_kind"), F.lit(None).cast(df.schema[value].dataType).alias("_v")))
    past = Window.partitionBy("_key").orderBy("_task", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (asked.unionByName(given).withColumn("_into", F.last("_v", ignorenulls=True).over(past))
                    .filter("_kind = 0").select("_task", "_into"))
    return rows.join(F.broadcast(carried), "_task", "left").select(
        *df.columns, F.coalesce("_found", F.when(F.col("_open"), F.col("_into"))).alias(name))
