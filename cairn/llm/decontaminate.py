"""Documents that hold passages of benchmark items, found by winnowing.

A window is ten consecutive words of an item, or all of a shorter item.  Both
sides hash their overlapping runs of five words and keep, for each window, the
least hash in it: its fingerprint.  Equal windows have equal fingerprints, so
every shared window is found among the document windows whose fingerprint some
item has.  Such a hit is extended to its whole window, which is compared by the
hashes of its first and last five words, 128 bits.

Neighbouring windows mostly share a fingerprint and travel as one row, and
documents meet each different item window once, however many items repeat it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import documents, stored, text_or_empty
from cairn.operators.join import estimated_bytes
from cairn.session import read_table

WINDOW = 10
#: Between words: every ASCII character but digits and letters.  Other characters belong to words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A table is broadcast up to this size on disk.
MAX_BROADCAST_BYTES = 32 << 20


def _words(text: Column) -> Column:
    """The words of a text, with only A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _each(values: Column, size: int, fn: Callable[..., Column]) -> Column:
    """``fn`` of every run of ``size`` neighbouring values."""
    runs = F.slice(values, F.lit(1), F.greatest(F.size(values) - (size - 1), F.lit(0)))
    return F.transform(runs, lambda x, i: fn(x, *[F.get(values, i + j) for j in range(1, size)]))


def fingerprints(words: Column, window: int) -> Column:
    """One entry for each run of windows with the same least hash: ``length`` (``window``), ``value`` (that hash),
    ``at`` (the first window's place) and ``hashes`` (of all word runs in these windows)."""
    run = (window + 1) // 2
    rest = window - run

    def select(hashes: Column, least: Column) -> Column:
        changes = F.array_compact(F.transform(
            least, lambda x, i: F.when(~x.eqNullSafe(F.get(least, i - 1)), i)))
        return _let(changes, lambda starts: F.transform(starts, lambda s, i: F.struct(
            F.lit(window).alias("length"), F.get(least, s).alias("value"), s.alias("at"),
            F.slice(hashes, s + 1, F.coalesce(F.get(starts, i + 1), F.size(least)) - s + rest).alias("hashes"))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda single: _let(
        _each(single, run, F.xxhash64), lambda hashes: _let(
            _each(hashes, rest + 1, lambda *h: F.least(*h) if rest else h[0]), lambda least: select(hashes, least))))


def _windows(marked: DataFrame, *keep: str) -> DataFrame:
    """One row per window of the fingerprints: ``length``, ``place``, and ``first`` and ``last``, which identify it."""
    rest = F.col("length") - F.floor((F.col("length") + 1) / 2).cast("int")
    ends = F.transform(F.slice("hashes", F.lit(1), F.size("hashes") - rest), lambda x, i: F.struct(
        (F.col("at") + i).alias("place"), x.alias("first"), F.get("hashes", i + rest).alias("last")))
    return marked.select(*keep, "length", F.inline(ends))


def _small(df: DataFrame) -> DataFrame:
    """``df``, broadcast if its stored size allows."""
    return F.broadcast(df) if estimated_bytes(df) <= MAX_BROADCAST_BYTES else df


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _covered(windows: Column) -> Column:
    """Number of words in at least one of the windows, given as (place, length)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum"))
    return F.aggregate(F.sort_array(windows), start, lambda a, x: F.struct(
        F.greatest(a["end"], x["place"] + x["length"]).alias("end"),
        (a["sum"] + F.greatest(x["place"] + x["length"] - F.greatest(a["end"], x["place"]), F.lit(0))).alias("sum")),
        lambda a: a["sum"])


def shared_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row for each different text that shares a window with an item: ``_digest`` (of the text), ``n_hit``
    (words in shared windows) and ``item_ids`` (as text, sorted; a null id as empty text)."""
    item = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"),
                        _words(text_or_empty(item_text_col)).alias("_words"))
    sizes = F.least(F.size("_words"), F.lit(window))
    lengths = sorted(r[0] for r in item.select(sizes).distinct().collect() if r[0])  # at most ``window`` rows
    none = F.array().cast(f"array<struct<length: int, value: bigint, at: int, hashes: array<bigint>>>")

    def marked(rows: DataFrame, key: str, only: Callable[[int], Column] | None = None) -> DataFrame:
        found = [F.when(only(n), fingerprints(F.col("_words"), n)).otherwise(none) if only else
                 fingerprints(F.col("_words"), n) for n in lengths]
        return rows.select(key, F.inline(F.concat(none, *found)))

    wanted = stored(marked(item, "item", lambda n: sizes == n), "item-fingerprints")
    values = stored(wanted.select("length", "value").distinct(), "fingerprint-values")
    windows = stored(_windows(wanted, "item").drop("place").distinct(), "item-windows")
    text = docs.select(text_or_empty(text_col).alias("_text"))
    text = text.select(_digest(F.col("_text")).alias("_digest"), _words(F.col("_text")).alias("_words"))
    near = marked(text, "_digest").join(_small(values), ["length", "value"], "left_semi")
    same = ["length", "first", "last"]
    hits = stored(_windows(near, "_digest").join(_small(stored(windows.select(*same).distinct(), "windows")), same,
                                                 "left_semi").distinct(), "shared-windows")
    words = hits.groupBy("_digest").agg(_covered(F.collect_set(F.struct("place", "length"))).alias("n_hit"))
    names = (hits.select("_digest", *same).distinct().join(_small(windows), same).select("_digest", "item").distinct()
                 .groupBy("_digest").agg(F.sort_array(F.collect_list("item")).alias("item_ids")))
    return words.join(names, "_digest")


def mark_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **columns) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` (some word is hit).

    Null and empty texts have no words and match nothing, on either side.
    Repeated rows each get their own result; without items nothing is hit.
    ``columns`` are those of :func:`shared_passages`.
    """
    found = stored(shared_passages(docs, items, text_col, **columns), "shared-passages")
    rows = docs.select(F.col(id_col).alias("_id"), _digest(text_or_empty(text_col)).alias("_digest"),
                       F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("n_words"))
    return rows.join(_small(found), "_digest", "left").select(
        F.col("_id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **columns) -> DataFrame:
    """``docs`` without those that share a window with an item; columns unchanged."""
    found = stored(shared_passages(docs, items, text_col, **columns).select("_digest"), "shared-passages")
    return docs.join(_small(found), _digest(text_or_empty(text_col)) == found["_digest"], "left_anti")


def contamination_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every row of the documents table; the items' ids as a digest."""
    found = mark_contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
