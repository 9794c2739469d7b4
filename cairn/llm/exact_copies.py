"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text.

Rows are first grouped by the length of their text, then by length and the hash
of its first characters.  Only the texts of groups that still have more than one
row are read again and hashed in full.  What moves between tasks are row
numbers, lengths and hashes, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import documents, free_name, row_numbers, rows_once, salted_left_join, stored, text_or_empty

PREFIX_CHARS = 64


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` another row has too; the rows of one key are dealt over several tasks."""
    several = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    several = several.select(F.struct(*keys).alias("_group"), "_rows")
    found = salted_left_join(rows.withColumn("_group", F.struct(*keys)), several, "_group", F.col("_row"))
    return found.filter(F.col("_rows").isNotNull()).select(*rows.columns)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, and the columns of ``keep``.

    Texts are equal if all their characters are; null counts as empty, so null
    and empty texts form one group.  The row with the largest id stays.  Of
    rows that repeat both id and text, exactly one stays.  ``docs`` should be
    read from files, whose order numbers the rows.
    """
    text = F.col("_text")
    texts = docs.select(row_numbers(docs).alias("_row"), text_or_empty(text_col).alias("_text"))
    sizes = stored(texts.select("_row", F.octet_length(text).alias("_length"),
                                F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_prefix")), "lengths")
    alike = _shared(_shared(sizes, "_length"), "_length", "_prefix")
    hashed = stored(rows_once(texts, alike).select("_row", F.sha2(text, 256).alias("_hash")), "hashes")
    rows = docs.select(F.col(id_col).alias("_id"), *[c.alias(k) for k, c in (keep or {}).items()])
    rows = rows.withColumn("_row", row_numbers(docs)).join(hashed, "_row", "left")
    # A row that no other resembles gets a key of its own, which also spreads such rows over all tasks.
    rows = rows.withColumn("_key", F.coalesce("_hash", F.col("_row").cast("string")))
    groups = (rows.filter(F.col("_hash").isNotNull()).groupBy("_key")
                  .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("_id", "_row")).alias("_best"))
                  .filter("_n > 1"))
    out = salted_left_join(rows, groups, "_key", F.col("_row"))
    alone = F.col("_n").isNull()
    return out.select(F.col("_id").alias(id_col),
                      F.when(alone, F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
                      F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
                      (alone | (F.col("_best._row") == F.col("_row"))).alias("kept"),
                      *(keep or {}))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but one of the rows that share a text; columns unchanged."""
    row = free_name(docs, "_row_number")
    number = row_numbers(docs)
    marked = stored(mark_copies(docs, id_col, text_col, {row: number}).select(row, "kept"), "marked")
    dropped = stored(marked.filter("NOT kept").select(row), "copies")
    return docs.withColumn(row, number).join(dropped, row, "left_anti").drop(row)


def exact_copies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts in the documents table, with the SHA-256 of each text."""
    docs = documents(spark, data_dir)
    return mark_copies(docs, keep={"text_sha256": F.sha2(text_or_empty(), 256)})
