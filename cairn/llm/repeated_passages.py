"""Removal of long passages that occur more than once, by fingerprints of their strings.

A string of ``LENGTH`` bytes that occurs twice has, at the same place in both
occurrences, the least fingerprint of all its strings of ``LEAD`` bytes.  So
only such anchors, about one in a hundred places, are looked at first: their
leading bytes and fingerprints are sorted in range buckets, and neighbours are
compared.  Equal anchors never lie in two buckets.
The strings of full length around a repeated anchor are then compared by
fingerprint to find exactly the bytes that repetitions cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import documents, row_numbers, rows_once, share_package, stored, text_or_empty
from cairn.llm.exact_copies import mark_copies
from cairn.llm.repeats import Prints, anchors

LENGTH = 400
LEAD = 200
#: Bits of the filter of repeated anchors that every task gets, 8 MB whatever the corpus; when it
#: fills up, more strings than necessary are compared.
FILTER_BITS = 1 << 26

_TO_TEST = -1


def _arrow(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names.split())


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key``, those whose neighbour has the same key, and all with a ``stop``."""
    last, seen = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([last, batch]) if last else batch
        key = rows["key"].to_numpy()
        same = key[1:] == key[:-1]
        twin = np.r_[seen, same] | np.r_[same, False] | (rows["stop"].to_numpy() != _TO_TEST)
        last, seen = rows.slice(len(key) - 1), bool(twin[-1])
        yield rows.slice(0, len(key) - 1).filter(pa.array(twin[:-1]))
    if last and seen:
        yield last


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers in a sorted array."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text: eight leading bytes, fingerprint, row."""
    for batch in batches:
        for row, text in zip(batch["_row"].to_pylist(), batch["_text"]):
            raw = text.as_py().encode("utf-8", "replace")
            if len(raw) >= LENGTH:
                prints = Prints(raw).of(LEAD)
                at = np.unique(anchors(prints, LENGTH - LEAD + 1))
                key, first = np.unique(prints[at], return_index=True)
                window = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), 8)
                lead = np.ascontiguousarray(window[at[first]]).view(">u8").ravel().astype(np.uint64) >> np.uint64(1)
                yield _arrow("lead key row stop", lead.view(np.int64), key.view(np.int64), np.full(len(key), row),
                             np.full(len(key), _TO_TEST))


def strings_to_compare(raw: bytes, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and stop of the strings of a text that may occur elsewhere.

    A string that the text itself repeats is known to count: such starts come
    as runs with their last start.  One start of every string stays to be tested.
    """
    empty = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return empty, empty, empty
    text = Prints(raw)
    prints = text.of(LEAD)
    anchor = anchors(prints, LENGTH - LEAD + 1)
    at = np.unique(anchor)
    key = prints[at]
    slot = key % np.uint64(FILTER_BITS)
    hit = (marked[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
    hit |= times[inverse] > 1
    start = np.flatnonzero(hit[np.searchsorted(at, anchor)])
    if not len(start):
        return empty, empty, empty
    found = text.of(LENGTH, start)
    unique, first, inverse, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
    own = start[times[inverse] > 1]
    low, high = _runs(own) if len(own) else (empty, empty)
    return (np.r_[unique.view(np.int64), found[np.searchsorted(start, low)].view(np.int64)],
            np.r_[start[first], low], np.r_[np.full(len(unique), _TO_TEST), high])


def _starts_to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring starts of a row; the input is sorted by row and start."""
    for batch in batches:
        row, start, stop = (batch[c].to_numpy() for c in ("row", "start", "stop"))
        if len(row):
            stop = np.maximum(start, stop)
            single = stop == start
            joined = (row[1:] == row[:-1]) & (np.diff(start) <= 1) & single[1:] & single[:-1]
            new = np.flatnonzero(np.r_[True, ~joined])
            yield _arrow("row start stop", row[new], start[new], np.maximum.reduceat(stop, new))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the bytes that the runs of starts cover."""
    for batch in batches:
        out = []
        for row, text, runs in zip(batch["_row"].to_pylist(), batch["_text"], batch["runs"].to_pylist()):
            raw = text.as_py().encode("utf-8", "replace")
            kept, end, removed, spans = [], 0, 0, 0
            for run in sorted((r["start"], r["stop"] + LENGTH) for r in runs):
                if run[0] > end or not spans:
                    kept.append(raw[end:run[0]])
                    spans += 1
                removed += max(0, run[1] - max(end, run[0]))
                end = max(end, run[1])
            kept.append(raw[end:])
            out.append((row, removed, spans, b"".join(kept)))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
             pa.array(columns[3], pa.binary())], ["_row", "n_removed", "n_spans", "kept"])


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each repeated anchor's remainder, combined per 64 bits before it reaches the driver."""
    slot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    marked = np.zeros(FILTER_BITS // 64, np.uint64)
    marked[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marked


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes if a string of ``LENGTH`` bytes that covers it starts at any
    other place too, in the same text or another.  ``kept`` is null for texts
    that stay whole.  Null counts as empty.  ``docs`` should be read from files.
    """
    spark = docs.sparkSession
    share_package(spark)
    number = row_numbers(docs)
    keys = stored(mark_copies(docs, id_col, text_col, {
        "_row": number, "n_bytes": F.octet_length(text_or_empty(text_col)).cast("long")}), "copies")
    rows = docs.select(number.alias("_row"), text_or_empty(text_col).alias("_text"))
    once = rows_once(rows, keys.filter(F.col("kept") & (F.col("n_bytes") >= LENGTH)))

    suffixes = stored(once.mapInArrow(_suffixes, "lead long, key long, row long, stop long"), "suffixes")
    ordered = suffixes.repartitionByRange("lead", "key").sortWithinPartitions("lead", "key")
    marked = spark.sparkContext.broadcast(_filter(ordered.mapInArrow(repeated, suffixes.schema)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["_row"].to_pylist(), batch["_text"]):
                key, start, stop = strings_to_compare(text.as_py().encode("utf-8", "replace"), marked.value)
                if len(key):
                    yield _arrow("key row start stop", key, np.full(len(key), row), start, stop)

    strings = once.mapInArrow(post, "key long, row long, start long, stop long")
    found = strings.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, strings.schema)
    runs = (found.select("row", "start", "stop").repartition("row").sortWithinPartitions("row", "start")
                 .mapInArrow(_starts_to_runs, "row long, start long, stop long"))
    runs = stored(runs.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "runs")
    cut = (rows_once(rows, runs).join(runs, "_row").select("_row", "_text", "runs")
           .mapInArrow(_cut, "_row long, n_removed long, n_spans long, kept binary"))

    # All of a text that has a copy occurs elsewhere.
    copied = (F.col("group_size") > 1) & (F.col("n_bytes") >= LENGTH)
    return (keys.select("_row", id_col, "n_bytes", "group_size").join(cut, "_row", "left")
                .select("_row", id_col, "n_bytes",
                        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                        F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept")))


def repeats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal takes from every row of the documents table, with the SHA-256 of what it leaves."""
    docs = documents(spark, data_dir)
    whole = docs.select(row_numbers(docs).alias("_row"), F.sha2(text_or_empty(), 256).alias("_whole"))
    return (remove_repeats(docs).withColumn("_part", F.sha2("kept", 256)).drop("kept").join(whole, "_row")
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce("_part", "_whole").alias("kept_sha256")))
