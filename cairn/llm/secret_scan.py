"""Secret scanning with a ledger of texts that were scanned before.

Every version of a text is addressed by its SHA-256.  A run scans only those
pairs of a text and a rule version that the ledger lacks, appends what it found
to the ledger, and joins the findings back to every document with that text.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.common import documents, row_numbers, rows_once, salted_left_join, stored, text_or_empty
from cairn.session import checkpoint_root


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap; ``group`` must have ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)

FINDINGS = "blob string, rules string, rank int, kind string, start long, stop long"


def version(rules: tuple[Rule, ...] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All matches in ``_text`` per ``blob``: kind and place in characters (code points), end exclusive.

    Spark returns matches without their places, so a place is the length of
    everything before it: the pieces between matches and the matches themselves.
    """
    found = []
    for rank, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        pieces = F.transform(F.split("_text", rule.pattern, -1), F.length)
        parts = F.arrays_zip(pieces.alias("gap"),
                             F.transform(F.regexp_extract_all("_text", pattern, 0), F.length).alias("size"),
                             F.transform(F.regexp_extract_all("_text", pattern, rule.group), F.length).alias("value"))
        rows = (texts.filter(F.col("_text").rlike(rule.pattern))
                     .select("blob", F.posexplode(parts).alias("at", "p"))
                     .select("blob", "at", "p.gap", "p.size", "p.value").filter("size IS NOT NULL"))
        before = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob").orderBy("at"))
        found.append(rows.withColumn("stop", before).filter(F.col("value") >= rule.least)
                         .select("blob", F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                 (F.col("stop") - F.col("size")).alias("start"), "stop"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def scan(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: id, ``blob`` and ``found``, an array of (start, rank, kind, stop) in that order.

    ``ledger`` is a folder in shared storage; it is created if missing.  Null
    counts as the empty text.  ``docs`` should be read from files.
    """
    spark, rules_version = docs.sparkSession, version(rules)
    rows = docs.select(row_numbers(docs).alias("_row"), F.col(id_col).alias("_id"),
                       text_or_empty(text_col).alias("_text")).withColumn("blob", F.sha2("_text", 256))
    keys = stored(rows.select("_row", "_id", "blob"), "blobs")
    new = keys.groupBy("blob").agg(F.max("_row").alias("_row"))
    scanned, findings = f"{ledger}/scanned", f"{ledger}/findings"
    # Both folders get a first, empty part, so that reading needs no test for their presence.
    spark.createDataFrame([], "blob string, rules string").write.mode("append").parquet(scanned)
    spark.createDataFrame([], FINDINGS).write.mode("append").parquet(findings)
    seen = spark.read.parquet(scanned).filter(F.col("rules") == rules_version)
    new = stored(new.join(seen, "blob", "left_anti"), "unseen")
    hits = find_secrets(rows_once(rows, new).select("blob", "_text"), rules)
    hits.select("blob", F.lit(rules_version).alias("rules"), "rank", "kind", "start", "stop") \
        .write.mode("append").parquet(findings)
    new.select("blob", F.lit(rules_version).alias("rules")).write.mode("append").parquet(scanned)

    # A run that ended between the two writes leaves findings that the next run repeats.
    per_blob = (spark.read.schema(FINDINGS).parquet(findings).filter(F.col("rules") == rules_version).groupBy("blob")
                     .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "stop"))).alias("found")))
    return salted_left_join(keys, per_blob, "blob", F.col("_row")).select(F.col("_id").alias(id_col), "blob", "found")


def secrets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every row of the documents table, from a ledger of its own."""
    ledger = f"{checkpoint_root(spark)}/ledgers/{uuid.uuid4().hex}"
    found = F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>"))

    def count(kind: str):
        return F.size(F.filter("_f", lambda x: x["kind"] == kind)).cast("long")

    def spans(which):
        return F.array_join(F.transform(which, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    base = F.filter("_f", lambda x: x["rank"] < 3)
    return (scan(documents(spark, data_dir), ledger).withColumn("_f", found)
            .select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                    count("hex").alias("n_hex"), F.sha2(spans(base), 256).alias("base_sha256"),
                    spans(F.col("_f")).alias("spans")))
