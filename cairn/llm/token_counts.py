"""Token counts with a cache keyed by the digests of the text and of the tokenizer file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import tokens
from cairn.llm.common import documents, row_numbers, rows_once, share_package, stored, text_or_empty
from cairn.session import checkpoint_root

TOKENIZER = "byte_bpe_50k.json"
CACHE = "digest string, tokenizer string, n_tokens long"
LIMIT = 512


def count_tokens(docs: DataFrame, cache: str, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8) and ``n_tokens``; null counts as the empty text.

    ``cache`` is a folder in shared storage, created if missing, with one
    writer at a time.  Only texts that it lacks for this tokenizer are encoded,
    each once however often it occurs, and their counts appended.
    ``tokenizer`` is the path of a file of the tokenizers library.  ``docs``
    should be read from files.
    """
    spark = docs.sparkSession
    share_package(spark)
    spec = spark.sparkContext.broadcast(tokens.read_spec(tokenizer, TOKENIZER))
    name = tokens.digest(spec.value)
    rows = docs.select(row_numbers(docs).alias("_row"), F.col(id_col).alias("_id"),
                       text_or_empty(text_col).alias("_text")).withColumn("digest", F.sha2("_text", 256))
    keys = stored(rows.select("_row", "_id", "digest", F.octet_length("_text").cast("long").alias("n_bytes")), "digests")
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == name)
    missing = keys.groupBy("digest").agg(F.max("_row").alias("_row")).join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokens.encoder(spec.value).ids
        for batch in batches:
            counts = [len(ids(text.as_py())) // 4 for text in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    new = rows_once(rows, missing).select("digest", "_text").mapInArrow(encode, "digest string, n_tokens long")
    new.select("digest", F.lit(name).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == name)
    return keys.join(known, "digest", "left").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")


def token_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every row of the documents table, from a cache of its own."""
    cache = f"{checkpoint_root(spark)}/caches/{uuid.uuid4().hex}"
    return count_tokens(documents(spark, data_dir), cache).withColumn("over_limit", F.col("n_tokens") > LIMIT)
