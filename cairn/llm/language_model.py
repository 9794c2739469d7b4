"""Scoring texts by prediction by partial matching, beside a smoothed word model.

The byte model is a trie of contexts of up to ``ORDER`` bytes with the counts of
the byte that followed.  A byte that a context has not seen is reached by an
escape, as likely as the context has different successors, to the next shorter
context, in which the bytes that the longer ones know are excluded.  The counts
are learned once from all training texts; a text then costs the sum over its
bytes, so the model gives each string of context and byte one price.

Prices of the most frequent strings and words, at most ``COMMON`` of them, are
sent to every task.  All others are posted with their text and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import documents, row_numbers, share_package, stored, text_or_empty
from cairn.llm.shingles import word_hashes

ORDER = 4
COMMON = 1 << 20
#: Bytes of text that are tallied together, to bound a task's memory.
TALLIED = 2_000_000


def is_held_out(id_col: str) -> Column:
    """A seventh of the documents, by the checksum of the id, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 7 == 2


def string_keys(text: str) -> np.ndarray:
    """For each byte, the byte after its context of four bytes, packed; even numbers.  Texts start after zero bytes."""
    raw = np.frombuffer(bytes(ORDER) + text.encode("utf-8", "replace"), np.uint8)
    n = len(raw) - ORDER
    keys = np.zeros(n, np.int64)
    for i in range(ORDER + 1):
        keys = (keys << 8) | raw[i:i + n]
    return keys << 1


def word_keys(text: str) -> np.ndarray:
    """A hash per lower-cased word; odd numbers."""
    return (word_hashes(text) | np.uint64(1)).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of keys with their sums, from lists that are each sorted."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    if not len(key):
        return key, n
    order = np.argsort(key, kind="stable")  # takes sorted runs as they are
    key, n = key[order], n[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return key[first], np.add.reduceat(n, first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all texts with how often training texts have them."""
    for batch in batches:
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def tally() -> None:
            nonlocal keys, counts
            for learn, found in waiting.items():
                if found:
                    key, n = np.unique(np.concatenate(found), return_counts=True)
                    keys.append(key)
                    counts.append(n * int(learn))
                    found.clear()
            keys, counts = ([x] for x in _merged(keys, counts))

        size = 0
        for text, learn in zip(batch["_text"], batch["_learn"].to_pylist()):
            text = text.as_py()
            waiting[learn] += string_keys(text), word_keys(text)
            size += len(waiting[learn][-2])
            if size > TALLIED:
                tally()
                size = 0
        tally()
        yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(counts[0])], ["key", "n"])


def prices(levels: list[np.ndarray]) -> np.ndarray:
    """Probability of each of 256 bytes in each context, from counts in ever shorter contexts.

    Every level has a row of 256 counts per context.  Rows add up to one.
    """
    left = np.ones(levels[0].shape, bool)
    found = np.zeros(levels[0].shape)
    escape = np.ones(len(left))
    for level in levels:
        seen = np.where(left, level, 0)
        different = (seen > 0).sum(axis=1)
        # No escape once every byte is known.
        different[left.sum(axis=1) == different] = 0
        total = seen.sum(axis=1) + different
        part = np.divide(escape, total, out=np.zeros(len(left)), where=total > 0)
        found += part[:, None] * seen
        escape = np.where(total > 0, part * different, escape)
        left &= seen == 0
    rest = left.sum(axis=1)
    return found + np.where(left, (escape / np.maximum(rest, 1))[:, None], 0)


def _dense(rows: np.ndarray, n_rows: int, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.bincount(rows * 256 + byte, n, n_rows * 256).reshape(n_rows, 256)


def _price_strings(strings: DataFrame) -> DataFrame:
    """Adds ``value``, the log10 probability of the last byte, to strings with their counts ``n``."""
    last = strings.groupBy(F.shiftright("key", 1).bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    one = np.zeros((256, 256))  # at most 65,536 pairs reach the driver
    pair = last["pair"].to_numpy()
    one[pair // 256, pair % 256] = last["n"].to_numpy()
    none = one.sum(axis=0)

    def price(group: pd.DataFrame) -> pd.DataFrame:
        """All strings whose context ends with the same two bytes."""
        code, n = group["key"].to_numpy() >> 1, group["n"].to_numpy()
        byte, context = code & 255, code >> 8
        four, row4 = np.unique(context, return_inverse=True)
        three, row3 = np.unique(four & 0xFFFFFF, return_inverse=True)
        counts3 = _dense(row3[row4], len(three), byte, n)
        counts2 = counts3.sum(axis=0)
        value = np.zeros(len(group))
        order = np.argsort(row4, kind="stable")
        for at in range(0, len(four), 2048):
            size = min(2048, len(four) - at)
            a, b = np.searchsorted(row4[order], [at, at + size])
            mine = order[a:b]
            shorter = [np.broadcast_to(c, (size, 256)) for c in (counts2, one[four[0] & 255], none)]
            found = prices([_dense(row4[mine] - at, size, byte[mine], n[mine]), counts3[row3[at:at + size]], *shorter])
            value[mine] = np.log10(found[row4[mine] - at, byte[mine]])
        return pd.DataFrame({"key": group["key"], "n": group["n"], "value": value})

    return (strings.groupBy(F.shiftright("key", 9).bitwiseAND(0xFFFF).alias("context"))
                   .applyInPandas(price, "key long, n long, value double"))


def _common(table: DataFrame) -> DataFrame:
    """The rows with the highest ``n``, at most ``COMMON``: all above a power of two."""
    power = F.length(F.bin("n"))
    sizes = {r["p"]: r["count"] for r in table.groupBy(power.alias("p")).count().collect()}  # at most 64 rows
    total, least = 0, 64
    for p in sorted(sizes, reverse=True):
        total += sizes[p]
        if total > COMMON:
            break
        least = p
    return table.filter(power >= least)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, token counts, ``base_score`` and ``score``, both log10 probabilities.

    The word model smooths by adding one; each text ends with an end token.
    Null counts as the empty text, whose bytes cost nothing.  ``docs`` should be
    read from files, whose order numbers the rows.
    """
    spark = docs.sparkSession
    share_package(spark)
    rows = docs.select(row_numbers(docs).alias("_row"), F.col(id_col).alias("_id"),
                       (~is_held_out(id_col)).alias("_learn"), text_or_empty(text_col).alias("_text"))
    counts = stored(rows.select("_text", "_learn").mapInArrow(_count, "key long, n long")
                        .groupBy("key").agg(F.sum("n").alias("n")), "counts")
    is_word = F.col("key").bitwiseAND(1) == 1
    words = counts.filter(is_word)
    ends = rows.filter("_learn").count()
    known = words.filter("n > 0").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n")).first()
    tokens, different = (known["n"] or 0) + ends, known["v"] + (ends > 0)
    base = tokens + different + 1
    values = stored(words.withColumn("value", F.log10((F.col("n") + 1) / F.lit(float(base))))
                         .unionByName(_price_strings(counts.filter(~is_word))), "prices")
    common = _common(values).select("key", "n", "value").toArrow().sort_by("key")
    table = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("key", "n", "value")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums per text of what is common, and a row for each other key."""
        keys, times, value = table.value
        names = ["_row", "key", "times", "words", "known", "base", "score"]
        for batch in batches:
            sums, rare = [], []
            for row, text in zip(batch["_row"].to_pylist(), batch["_text"]):
                sums.append([row, 0, 0, 0, 0, 0.0, 0.0])
                text = text.as_py()
                for word, found in enumerate((string_keys(text), word_keys(text))):
                    # In order, so that neighbours are looked up in the same part of the table.
                    unique, n = np.unique(found, return_counts=True)
                    at = np.minimum(np.searchsorted(keys, unique), max(0, len(keys) - 1))
                    hit = keys[at] == unique if len(keys) else np.zeros(len(unique), bool)
                    at, often = at[hit], n[hit]
                    sums[-1][6 - word] = float((value[at] * often).sum())
                    if word:
                        sums[-1][3:5] = len(found), int(often[times[at] > 0].sum())
                    if len(at) < len(unique):
                        rare.append((np.full(len(unique) - len(at), row), unique[~hit], n[~hit]))
            if sums:
                own = [np.array(c) for c in zip(*sums)]
                far = [np.concatenate(c) for c in zip(*rare)] if rare else [np.zeros(0, np.int64)] * 3
                empty = np.zeros(len(far[0]))
                far += [empty.astype(np.int64)] * 2 + [empty] * 2
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(own, far)], names)

    parts = rows.select("_row", "_text").mapInArrow(
        score, "_row long, key long, times long, words long, known long, base double, score double")
    # Rows with sums have the key of no string or word, and are dealt by their number.
    parts = parts.withColumn("_deal", F.when(F.col("times") > 0, F.col("key")).otherwise(-2 * F.col("_row") - 2))
    other = values.select(F.col("key").alias("_deal"), F.col("n").alias("_n"), "value")
    word = F.col("key").bitwiseAND(1) == 1
    price = F.coalesce(F.col("times") * F.col("value"), F.lit(0.0))
    sums = (parts.join(other, "_deal", "left").groupBy("_row").agg(
        F.sum("words").alias("words"),
        F.sum(F.col("known") + F.when(word & (F.col("_n") > 0), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.when(word, price).otherwise(0)).alias("base"),
        F.sum(F.col("score") + F.when(word, 0).otherwise(price)).alias("score")))
    end = float(np.log10((ends + 1) / base))
    return rows.drop("_text").join(sums, "_row").select(
        F.col("_id").alias(id_col), (~F.col("_learn")).alias("held_out"), (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end).alias("base_score"), "score")


def language_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scores for every row of the documents table."""
    return score_texts(documents(spark, data_dir))
