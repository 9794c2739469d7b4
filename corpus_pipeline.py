"""A training corpus from the documents table: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the documents of the next.  All but the last keep the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.llm import exact_copies, mixing, near_copies, packing, quality_model
from cairn.llm.common import documents, stored
from cairn.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality model rejects."""
    return quality_model.keep_good(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Languages in their target weights.  Every document stays; rarer languages are repeated."""
    return mixing.mixed(docs, mixing.text_form(), weights={"lang": mixing.LANGUAGE_WEIGHTS})


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents table, each stored before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
