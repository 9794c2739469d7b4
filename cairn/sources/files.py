"""File sources: text lines, whole files, delimited ingestion and sharded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (globs and compressed files accepted), with its file path."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole content."""
    return (spark.read.option("wholetext", "true").text(path)
                 .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def ingest_delimited(spark: SparkSession, path: str, fields: Sequence[str], load_dt: str,
                     sep: str = "\t") -> DataFrame:
    """Delimited text with quoted fields to named string columns, tagged with file and load date.

    Quotes around fields and stray CR / LF characters are stripped; the file
    name is the base name of the source file.
    """
    raw = (spark.read.option("sep", sep).option("quote", "\u0000").option("header", "false")
                .csv(path, schema=", ".join(f"_c{i} string" for i in range(len(fields)))))
    clean = [F.regexp_replace(F.regexp_replace(F.col(f"_c{i}"), r"[\r\n]", ""), r'^"|"$', "").alias(name)
             for i, name in enumerate(fields)]
    base = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return raw.select(*clean, base.alias("filename"), F.to_date(F.lit(load_dt)).alias("load_dt"))


def list_shards(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Suffixes of the folders ``<root>/<prefix><suffix>``, listed through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def scan_shards(spark: SparkSession, root: str, prefix: str, suffixes: Sequence[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Union of the tables ``<root>/<prefix><suffix>`` with ``suffix`` as a column.

    Each shard is read as its own branch with a constant ``suffix``, so a
    filter on ``suffix`` is pushed into the union, folds to false on the other
    branches and prunes them: only matching shards are listed and scanned.
    """
    shards = list(suffixes) if suffixes else list_shards(spark, root, prefix)
    if not shards:
        raise ValueError(f"no shards {prefix}* under {root}")
    parts = [spark.read.format(fmt).load(f"{root}/{prefix}{s}").withColumn("suffix", F.lit(s)) for s in shards]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
