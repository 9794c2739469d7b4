"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import checkpoint_root, read_table, stored

__all__ = ["NO_SPACE", "SPACE", "checkpointed", "documents", "free_name", "keep_only", "row_numbers", "rows_once",
           "salted_left_join", "share_package", "stored", "text_or_empty", "words"]

#: Words are maximal runs of anything but the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"
NO_SPACE = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver has it, if it isn't installed for them."""
    root, paths = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if root not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [root, paths.get("PYTHONPATH")]))


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


_KEPT: dict[str, Callable[[], object]] = {}


def keep_only(name: str, free: Callable[[], object]) -> None:
    """Says what a Python worker keeps in memory between its tasks, and frees what earlier jobs kept there."""
    for other in [k for k in _KEPT if k != name]:
        _KEPT.pop(other)()
    _KEPT[name] = free


def row_numbers(docs: DataFrame) -> Column:
    """A number for each row of ``docs``, the same whenever its files are read again in this session.

    Rows are numbered by the splits of the files, which by default depend on
    the cores that Spark has at that moment; their least number is held fixed
    from here on, so that executors may come and go.
    """
    spark, splits = docs.sparkSession, "spark.sql.files.minPartitionNum"
    if not spark.conf.get(splits, None):
        spark.conf.set(splits, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, salt: Column, salts: int = 16) -> DataFrame:
    """Left join in which the rows of one key are dealt over ``salts`` tasks.

    ``right`` has one row per key and is repeated for each salt; ``salt`` is a
    non-negative integer that varies within a key of ``left``.
    """
    spread = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (left.withColumn("_salt", (salt % salts).cast("int"))
                .join(spread, [key, "_salt"], "left").drop("_salt"))


def rows_once(numbered: DataFrame, todo: DataFrame, row: str = "_row") -> DataFrame:
    """The rows of ``numbered`` whose number is in ``todo``, without moving long texts if it can be helped.

    Joins with the shorter of two lists, the wanted numbers or all others; the
    planner broadcasts that list if its stored size allows.
    """
    todo = stored(todo.select(row), "wanted")
    wanted, total = todo.count(), numbered.count()
    if 2 * wanted <= total:
        return numbered.join(todo, row, "left_semi")
    others = stored(numbered.select(row).join(todo, row, "left_anti"), "others")
    return numbered.join(others, row, "left_anti")
