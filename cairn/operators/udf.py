"""User-code extension patterns on Spark's own extension points.

Prefer column expressions; when user code is needed, it runs over Arrow
batches (``pandas_udf``, ``mapInPandas``, ``applyInPandas``), never one row
at a time.  A user aggregate is split into a per-partition partial step and
a merge step, so a hot key costs one partial row per partition.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL-bodied function, inlined by the optimizer like any expression."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def map_rows(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """One-to-one user code over a column, vectorised over Arrow batches."""
    return pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row, computed a batch at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Aggregate:
    """A caller's own aggregate in four steps over states of any picklable kind.

    ``add_all`` may take an array of values at once; by default each value goes
    through ``add``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    extract: Callable[[Any], Any]
    add_all: Callable[[Any, np.ndarray], Any] | None = None

    def taken(self, state: Any, values: pa.Array) -> Any:
        if self.add_all:
            return self.add_all(state, values.to_numpy(zero_copy_only=False)) if len(values) else state
        return reduce(self.add, values.to_pylist(), state)


#: States of one group that meet in the last step.
BRANCHES = 64


def combine(df: DataFrame, by: Sequence[str], value: str, aggregate: Aggregate, returns: str = "double",
            name: str = "value") -> DataFrame:
    """One row per group with the caller's ``aggregate`` of its non-null values as ``name``.

    Every task folds its rows into one state per group.  States are merged in
    two levels, first those of each of ``BRANCHES`` sets of tasks, so that a
    group found in all tasks is not merged in one place.  A group whose values
    are all null gets the result of an empty state; null is a group of its own.
    """
    keys = list(by)
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    result_type = to_arrow_type(df.select(F.lit(None).cast(returns)).schema[0].dataType)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            lists = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([(value, "list")])
            groups = zip(*(lists[k].to_pylist() for k in keys))
            for key, values in zip(groups, lists[f"{value}_list"]):
                old = states[key] if key in states else aggregate.create()
                states[key] = aggregate.taken(old, values.values.drop_null())
        if states:
            branch = TaskContext.get().partitionId() % BRANCHES
            columns = [pa.array(c, schema.field(k).type) for k, c in zip(keys, zip(*states))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([branch] * len(states), pa.int32()),
                 pa.array([pickle.dumps(s) for s in states.values()], pa.binary())], names=[*keys, "_branch", "_state"])

    def merged(table: pa.Table) -> Any:
        return reduce(aggregate.merge, map(pickle.loads, table["_state"].to_pylist()))

    def merge(table: pa.Table) -> pa.Table:
        return table.slice(0, 1).drop(["_state"]).append_column("_state", pa.array([pickle.dumps(merged(table))], pa.binary()))

    def finish(table: pa.Table) -> pa.Table:
        result = pa.array([aggregate.extract(merged(table))], result_type)
        return table.slice(0, 1).select(keys).append_column(name, result)

    states = df.select(*keys, value).mapInArrow(fold, f"{key_ddl}, _branch int, _state binary")
    branches = states.groupBy(*keys, "_branch").applyInArrow(merge, f"{key_ddl}, _branch int, _state binary")
    return branches.groupBy(*keys).applyInArrow(finish, f"{key_ddl}, `{name}` {returns}")


def apply_per_group(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """A pandas function per group (each group must fit one task's memory)."""
    return df.groupBy(*by).applyInPandas(fn, schema)
