"""Packing documents into training sequences by column generation for the cutting-stock problem.

Documents are cut every ``LENGTH`` tokens.  The histogram of the last pieces'
lengths, rounded up to ``UNIT`` tokens, is all that the plan needs: a linear
program chooses how often to use each pattern of lengths, and a knapsack over
its prices finds the pattern that would improve it most.  Patterns then take
pieces of each length in the order of their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm import tokens
from cairn.llm.common import documents, row_numbers, share_package, stored, text_or_empty

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096
UNIT = 16
#: Stop when no pattern improves the number of sequences by more than this share.
GAP = 1e-4
#: Patterns to try; the plan is complete after any number of them, only less tight.
PATTERNS = 3_000
#: Pieces are ranked in slices of about this many rows.
SLICE_ROWS = 200_000

PIECES = "_id long, _row long, start long, length long, ids_crc32 long, doc_tokens long"


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: the multiset of ``sizes`` within ``room`` whose prices sum highest."""
    by_size = np.zeros(room + 1)
    by_size[sizes] = np.maximum(prices, 0)
    best, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        value = best[c - 1::-1] + by_size[1:c + 1]
        choice[c] = k = int(np.argmax(value)) + 1
        best[c] = value[k - 1]
    pattern, c = np.zeros(room + 1, np.int64), room
    while c > 0 and best[c] > 0:
        if by_size[choice[c]] > 0:
            pattern[choice[c]] += 1
        c -= choice[c]
    return float(best[room]), pattern[sizes]


def _fit_rest(rest: np.ndarray, sizes: np.ndarray, room: int) -> list[np.ndarray]:
    """First fit, largest first, for the few pieces that rounding leaves."""
    bins: list[np.ndarray] = []
    free: list[int] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(rest[i])):
            at = next((k for k, f in enumerate(free) if f >= sizes[i]), None)
            if at is None:
                at = len(bins)
                bins.append(np.zeros(len(sizes), np.int64))
                free.append(room)
            bins[at][i] += 1
            free[at] -= int(sizes[i])
    return bins


def cutting_plan(histogram: Mapping[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size to count, total size within ``room``) and how often to use each; covers ``histogram`` exactly."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes], float)
    # Revised simplex; the first basis fills a sequence with pieces of one size.
    basis = np.diag(room // sizes)
    inverse = np.diag(1.0 / (room // sizes))
    uses = inverse @ demand
    for _ in range(PATTERNS):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, sizes, room)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        ratio = np.full(len(sizes), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        leaves = int(np.argmin(ratio))
        step = ratio[leaves]
        uses -= step * change
        uses[leaves] = step
        basis[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    whole = np.floor(np.maximum(uses, 0) + 1e-6).astype(np.int64)
    # Rounding errors must not use more pieces than there are.
    rest = demand.astype(np.int64) - basis @ whole
    for k in np.flatnonzero(whole):
        while (rest < 0).any() and whole[k] > 0 and (basis[rest < 0, k] > 0).any():
            whole[k] -= 1
            rest += basis[:, k]
    plan = [(basis[:, k], int(whole[k])) for k in np.flatnonzero(whole)]
    plan += [(b, 1) for b in _fit_rest(rest, sizes, room)]
    return [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, n) for p, n in plan]


def cut_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """The pieces of every document: its ids and then ``end_id``, cut every ``length`` ids."""
    share_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(tokens.read_spec(tokenizer, TOKENIZER))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(spec.value).ids
        for batch in batches:
            out = []
            for doc, row, text in zip(*(batch[c].to_pylist() for c in ("_id", "_row", "_text"))):
                ids = encode(text) + end
                n = len(ids) // 4
                out += [(doc, row, at, min(length, n - at), zlib.crc32(ids[4 * at:4 * (at + length)]), n)
                        for at in range(0, n, length)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else
                                             [pa.array([], pa.int64())] * len(names), names)

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), row_numbers(docs).alias("_row"),
                       text_or_empty(text_col).alias("_text"))
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, and its place: sequence_id and offset.

    Every token lies in one piece.  Null texts are empty and consist of
    ``end_id`` alone.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer, id_col, text_col, end_id, length)
                    .withColumn("_size", F.ceil(F.col("length") / UNIT).cast("int")), "pieces")
    room = length // UNIT
    histogram = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}  # at most length / UNIT rows
    slices = 1 + sum(histogram.values()) // SLICE_ROWS
    full = histogram.pop(room, 0)
    places, taken, sequence = [(room, 0, full, 0, 1)], dict.fromkeys(histogram, 0), full
    for pattern, times in cutting_plan(histogram, room):
        for size, each in pattern.items():
            places.append((size, taken[size], taken[size] + each * times, sequence, each))
            taken[size] += each * times
        sequence += times
    places = spark.createDataFrame(places, "_size int, _from long, _to long, _first long, _each int")

    ranked = pieces.withColumn("_slice", F.pmod(F.xxhash64("_row", "start"), F.lit(slices)))
    sums = ranked.groupBy("_size", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_size", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_size", "_slice").orderBy("_row", "start")
    ranked = (ranked.withColumn("_at", F.row_number().over(inside)).join(sums, ["_size", "_slice"])
                    .withColumn("_rank", F.col("_earlier") + F.col("_at") - 1))
    placed = ranked.join(F.broadcast(places), "_size").filter("_rank >= _from AND _rank < _to")
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy("_size", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the documents table, packed into sequences of 4,096 tokens."""
    return pack(documents(spark, data_dir))
