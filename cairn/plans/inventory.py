"""Storage inventory: rows, columns and stored bytes per table, ranked by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.session import table_path

PROJECT_TABLES = ["weblog_lines", "taxi_points", "lane_readings", "flight_records", "airports",
                  "weather_obs", "code_files", "ratings", "accommodations", "case_counts",
                  "chain_blocks", "natality"]


def table_inventory_frame(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table: row count, top-level column count and bytes of its files, ranked.

    Row counts and file sizes come from one aggregation per table over the
    file metadata columns, unioned into a single job.
    """
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        files = per_file.groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("s"))
        parts.append(files.agg(F.sum("rows").alias("row_count"), F.sum("s").alias("size_bytes")).select(
            F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.row_number().over(Window.orderBy(F.desc("size_bytes"), F.asc("table_name")))
    return out.withColumn("size_rank", rank.cast("int"))


def table_inventory(spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(PROJECT_TABLES)) -> DataFrame:
    return table_inventory_frame(spark, {n: table_path(data_dir, n) for n in names})
