"""Quality rules: lines that many documents of a host share are removed, documents left nearly empty rejected.

Lines are compared in a normal form (lower case, one space, digits as 0) by
their hash.  A line's frequency is the number of different texts of the host
that hold it, so exact copies of a document do not make its lines frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import SPACE, documents, free_name, row_numbers, salted_left_join, stored, text_or_empty, words

#: A line is boilerplate in more than this many texts of a host, however many the host has.
MIN_TEXTS = 20
#: A document must keep this share of its words.
MIN_LEFT = 0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def _window_hashes(w: Column) -> Column:
    """A hash for each window of five words."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
    return F.when(F.size(w) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    """Length of the union of the windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    later = F.slice(ordered, F.lit(2), F.greatest(F.size(hashes), F.lit(1)))
    twins = F.zip_with(ordered, later, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("sum")),
                       lambda a, s: F.struct(s.alias("last"),
                                             (a["sum"] + F.least(F.lit(WINDOW), s - a["last"])).alias("sum")),
                       lambda a: a["sum"])


def text_statistics(rows: DataFrame) -> DataFrame:
    """Replaces ``_text`` by its word, symbol and repetition counts (null: no words) and ``base_failed``."""
    text = text_or_empty("_text")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (rows.withColumn("_w", words(text)).withColumn("_lines", lines)
               .withColumn("_windows", _window_hashes(F.col("_w"))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.select(
        *[c for c in rows.columns if c != "_text"],
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeated, _covered(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"))
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _lines(docs: DataFrame, text_col: str, host_col: str) -> DataFrame:
    """One row per line with a word: document row, host, place, hash of the normal form, words."""
    # Numbers given in the select that explodes would count lines.
    numbered = docs.select(row_numbers(docs).alias("_row"), text_or_empty(text_col).alias("_text"),
                           F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"))
    rows = numbered.select("_row", "_host", F.xxhash64("_text").alias("_text_hash"),
                           F.posexplode(F.split("_text", "\n", -1)).alias("_at", "_line"))
    normal = F.regexp_replace(F.trim(F.regexp_replace(F.lower("_line"), SPACE, " ")), "[0-9]", "0")
    return (rows.withColumn("_words", F.size(words(F.col("_line")))).filter("_words > 0")
                .select("_row", "_host", "_text_hash", "_at", F.xxhash64(normal).alias("_hash"), "_words"))


def frequent_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                   min_texts: int = MIN_TEXTS) -> DataFrame:
    """Place and length of every line in more than ``min_texts`` texts of its host: ``_row`` (number of the row),
    ``_at``, ``_words``.

    The rows of one line are dealt over several tasks, as a line may be in most texts.
    """
    lines = _lines(docs, text_col, host_col).withColumn("_key", F.struct("_host", "_hash"))
    above = (lines.groupBy("_key").agg(F.count_distinct("_text_hash").alias("_texts"))
                  .filter(F.col("_texts") > min_texts))
    found = salted_left_join(lines.select("_key", "_row", "_at", "_words"), stored(above, "frequent-lines"), "_key",
                             F.col("_row"))
    return found.filter(F.col("_texts").isNotNull()).select("_row", "_at", "_words")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          min_left: float = MIN_LEFT, number: str | None = None, **limits) -> DataFrame:
    """One row per document: id, text statistics, ``removed_lines`` (places from 0) and ``kept``.

    ``kept`` is false if the base rules fail or less than ``min_left`` of the
    words remain after the removal.  Rows with a null host form one host.
    ``docs`` should be read from files, whose order numbers the rows;
    ``number`` names a column for those numbers.
    """
    removed = (frequent_lines(docs, text_col, host_col, **limits).groupBy("_row")
               .agg(F.sum("_words").alias("_gone"), F.collect_list("_at").alias("removed_lines")))
    base = text_statistics(docs.select(row_numbers(docs).alias("_row"),
                                       F.col(id_col).alias("_id"), F.col(text_col).alias("_text")))
    out = base.join(removed, "_row", "left")
    left = F.col("n_words") - F.coalesce("_gone", F.lit(0))
    return out.select(
        *([F.col("_row").alias(number)] if number else []), F.col("_id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        (~F.col("base_failed") & (left >= min_left * F.col("n_words"))).alias("kept"))


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          **limits) -> DataFrame:
    """The kept documents without their frequent lines; columns unchanged."""
    row, gone = free_name(docs, "_row_number"), free_name(docs, "_removed")
    verdicts = judge(docs, id_col, text_col, host_col, number=row, **limits)
    verdicts = stored(verdicts.select(row, F.col("removed_lines").alias(gone), "kept"), "verdicts")
    out = (docs.withColumn(row, row_numbers(docs))
               .join(verdicts.filter("kept").select(row, gone), row))
    rest = F.filter(F.split(F.col(text_col), "\n", -1), lambda x, i: ~F.array_contains(gone, i))
    return out.withColumn(text_col, F.array_join(rest, "\n")).select(*docs.columns)


def line_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every row of the documents table."""
    return judge(documents(spark, data_dir)).drop("removed_lines")
