"""Catalog tables and file sinks: replace, append, partitioned and clustered layouts.

Every writer returns the table as read back from storage, so callers see
exactly what later jobs will read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import output_path, stored


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", create: bool = True,
                comments: Mapping[str, str] | None = None) -> DataFrame:
    """Replace (``overwrite``) or ``append`` to a catalog table.

    With ``create=False`` a missing table is an error, as with a
    create-never disposition.  Emptying a table is an overwrite with no rows.
    """
    spark = df.sparkSession
    exists = _table_exists(spark, name)
    if not exists and not create:
        raise ValueError(f"table {name} does not exist and create=False")
    if exists and mode == "append":
        df.write.insertInto(name, overwrite=False)
    else:
        df.write.mode(mode).format("parquet").saveAsTable(name)
    for column, text in (comments or {}).items():
        safe = text.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT '{safe}'")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """A logical view: always reflects its inputs, stores nothing."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, name: str, comments: Mapping[str, str] | None = None) -> DataFrame:
    """A refreshed reporting table with column descriptions."""
    return write_table(df, name, mode="overwrite", comments=comments)


def write_files(df: DataFrame, path: str, fmt: str = "text", shards: int | None = None,
                mode: str = "overwrite", **options: str) -> str:
    """Text, CSV or JSON output; ``shards`` fixes the file count when asked for."""
    out = df.repartition(shards) if shards else df
    writer = out.write.mode(mode)
    for key, value in options.items():
        writer = writer.option(key, value)
    if fmt == "text":
        writer.text(path)
    elif fmt == "csv":
        writer.csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return path


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Query result to Parquet, read back with its stored schema."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str, cluster_by: Sequence[str] = (),
                      tiebreak: Sequence[str] = (), mode: str = "overwrite") -> str:
    """One folder per value of ``by``; rows ordered by ``cluster_by`` inside it.

    Rows are range-partitioned on (by, cluster_by..., tiebreak...), so each
    task writes a contiguous slice: few files per folder, disjoint cluster-key
    ranges across files (selective Parquet min/max statistics), and a hot
    cluster key is split over several tasks by the tie-break columns instead
    of landing in one.
    """
    keys = [by, *cluster_by, *tiebreak]
    laid = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    laid.write.mode(mode).partitionBy(by).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, by: str, start, end) -> DataFrame:
    """Read a partitioned table; a closed range on the partition column is required."""
    if start is None or end is None:
        raise ValueError(f"reading {path} requires a range on {by}")
    return spark.read.parquet(path).filter(F.col(by).between(F.lit(start), F.lit(end)))


def merge_new(found: DataFrame, table: str, by: Sequence[str], merge: int, buckets: int = 64) -> DataFrame:
    """Adds to ``table`` the different rows of ``found`` that it lacks, marked with ``merge``; returns those rows.

    The table, made if missing, is stored in buckets of the columns ``by``,
    which must not be null.  Comparing therefore moves only the rows found,
    never the known ones.  Other columns may be null, and null equals null.
    Merging the same rows again adds nothing.
    """
    spark = found.sparkSession
    new = found.distinct()
    if _table_exists(spark, table):
        known = spark.table(table).select(*[F.col(c).alias(f"_known_{c}") for c in found.columns])
        same = F.lit(True)
        for c in found.columns:
            mine, theirs = F.col(c), F.col(f"_known_{c}")
            # Written so that only the bucket columns become join keys.
            same &= (mine == theirs) if c in by else ~F.coalesce(mine != theirs, mine.isNull() != theirs.isNull())
        new = new.join(known, same, "left_anti")
    new = stored(new, "new-rows")
    (new.withColumn("merge", F.lit(merge)).write.format("parquet").bucketBy(buckets, *by).mode("append")
        .saveAsTable(table))
    return new


def fan_out(df: DataFrame, branches: Mapping[str, Callable[[DataFrame], object]]) -> dict[str, object]:
    """Runs several sinks over one read of the input.

    The rows are stored once and each branch reads from there only the columns
    that it needs, in splits of bounded size.
    """
    rows = stored(df, "fan-out")
    return {name: branch(rows) for name, branch in branches.items()}
