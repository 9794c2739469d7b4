"""Near duplicates: an exact self-join of shingle sets with a Jaccard similarity of at least 0.8.

The join treats sets by size.  A small set posts fixed-size subsets, pairs of
shingles that are neighbours in hash order; a large one posts single shingles
to inverted lists.  The boundary is the size at which the two cost least, from
the lengths of a sample of lists.  Both post the first part of their keys in
hash order, long enough that two similar sets share a known number of them:

* similar sets of at most n shingles have at least 0.8 n in common, and at
  least 0.6 n - 1 neighbouring pairs;
* if at least s of n keys are common, two prefixes of n - s + c keys have c
  keys in common.

Sets that share too few keys with any other are similar to none.  What is left
is gathered in groups by shared keys and compared set by set in blocks, so no
pair of documents ever becomes a row; each block returns a spanning forest.  In
a large group every part first meets one other; only the sets that this leaves
apart from most of the group are then compared with all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.common import (documents, free_name, row_numbers, rows_once, salted_left_join, share_package, stored,
                              text_or_empty)
from cairn.llm.components import connected_components
from cairn.llm.shingles import mix, shingles

#: Similar: 100 * common >= PERCENT * union.
PERCENT = 80
#: Lists whose key is a multiple of this number are measured for the boundary.
SAMPLED_KEYS = 64
#: Shingles to a part of a group, and sets to a part; sets are compared in blocks of at most two parts.
PART_SHINGLES, PART_SETS = 1 << 19, 512
#: Keys that a task holds before it writes them.
POSTED = 1 << 19
SINGLE, PAIR = 0, 1


def _fifth(n: int) -> int:
    return max(1, n // 5)


def keys_needed(n: int) -> int:
    """Keys that a set of ``n`` shares at least with any similar set, which has 0.8 n shingles or more."""
    return _fifth(-(-4 * n // 5))


def posted(found: np.ndarray, kind: int) -> np.ndarray:
    """The keys that the sorted set ``found`` posts; sets under four shingles are similar only to equal ones."""
    n = len(found)
    if n < 4:
        return found[:0]
    if kind == SINGLE:
        return found[:n - -(-4 * n // 5) + _fifth(n)]
    pairs = np.sort(mix(found[:-1] * np.uint64(3) + mix(found[1:])))
    return pairs[:n - 1 - max(0, -(-3 * n // 5) - 1) + _fifth(n)]


def _sampled(keys: np.ndarray) -> list[int]:
    return keys[keys % np.uint64(SAMPLED_KEYS) == 0].view(np.int64).tolist()


def _boundary(sets: DataFrame) -> float:
    """The size up to which sets post pairs: the least rows posted and list entries scanned."""
    keys = sets.select("n", F.explode("sample").alias("k")).select("n", "k.kind", "k.key")
    band = F.floor(F.log("n") / math.log(1.25))
    parts = keys.groupBy("kind", "key", band.alias("band")).agg(F.count(F.lit(1)).alias("c"))
    lists = parts.groupBy("kind", "key").agg(F.sum("c").alias("length"))
    cost = {(r["kind"], r["band"]): r["cost"] for r in parts.join(lists, ["kind", "key"]).groupBy("kind", "band")
            .agg(F.sum(F.col("c") * (1 + F.col("length").cast("double"))).alias("cost")).collect()}
    bands = sorted({b for _, b in cost})

    def total(limit: int) -> float:
        return sum(cost.get((PAIR if b < limit else SINGLE, b), 0) for b in bands)

    return 1.25 ** min([*bands, (bands or [0])[-1] + 1], key=total)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and doc, those whose key has another row, with the first doc of the key."""
    names = ["key", "doc", "leader"]
    key, doc, leader = (np.zeros(0, np.int64) for _ in names)  # the last row so far, not yet given out
    twin = np.zeros(0, bool)
    for batch in batches:
        key = np.concatenate([key, batch["key"].to_numpy()])
        doc = np.concatenate([doc, batch["doc"].to_numpy()])
        if not len(key):
            continue
        first = np.r_[True, key[1:] != key[:-1]]
        starts = np.flatnonzero(first)
        heads = doc[starts]
        if len(leader):
            heads[0] = leader[0]
        leaders = heads[np.cumsum(first) - 1]
        twins = ~first
        twins[:-1] |= ~first[1:]
        if len(twin):
            twins[0] |= twin[0]
        more = twins[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][more]) for x in (key, doc, leaders)], names)
        key, doc, leader, twin = key[-1:], doc[-1:], leaders[-1:], twins[-1:]
    yield pa.RecordBatch.from_arrays([pa.array(x[twin]) for x in (key, doc, leader)], names)


def _shared_keys(postings: DataFrame) -> DataFrame:
    return (postings.repartition("key").sortWithinPartitions("key", "doc")
                    .mapInArrow(_shared, "key long, doc long, leader long"))


def _rare_keys(shared: DataFrame, sizes: DataFrame, needed: Column) -> DataFrame:
    """``shared`` without each set's most frequent keys, one fewer than it shares with any similar set.

    The rarest key that two similar sets share is left in both, whereas the
    keys of a common passage no longer tie unrelated texts together.
    """
    kind = F.col("key").bitwiseAND(1)
    lengths = shared.groupBy("key").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    order = Window.partitionBy("doc", kind).orderBy(F.desc("length"), "key")
    return (shared.join(lengths, "key").join(sizes.select("doc", "n"), "doc")
                  .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") >= needed).select("key", "doc"))


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set that it is linked to, directly or not."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    many = times > 1
    column, owner = (np.cumsum(many) - 1)[column[many[column]]], owner[many[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(many.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    labels = np.arange(len(sets))
    while True:
        new = np.where(linked, labels[None, :], len(sets)).min(axis=1)
        new = np.minimum(new, labels)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.uint64) for s in block["found"]]
    first = similar_sets(sets)
    doc = block["doc"].to_numpy()
    other = first != np.arange(len(doc))
    return pd.DataFrame({"a": doc[other], "b": doc[first[other]]})


def _tied(rare: DataFrame) -> DataFrame:
    """``node`` and ``component``: the sets that share rare keys, directly or over others.

    A first pass links each set with one other only.  Most keys then lie within
    one component, and just the rest are looked at again, so the work grows with
    the postings and not with the pairs of sets in a group.
    """
    links = stored(_shared_keys(rare), "rare-keys")
    one = links.groupBy("doc").agg(F.min("leader").alias("leader"))
    near = connected_components(one.select(F.col("doc").alias("a"), F.col("leader").alias("b")))
    named = (one.select("doc").join(near, F.col("doc") == F.col("node"), "left")
                .select("doc", F.coalesce("component", "doc").alias("near")))
    named = stored(named, "near-groups")
    apart = _shared_keys(links.join(named, "doc").select("key", F.col("near").alias("doc")).distinct())
    joined = connected_components(apart.select(F.col("doc").alias("a"), F.col("leader").alias("b")))
    return named.join(joined, F.col("near") == F.col("node"), "left").select(
        F.col("doc").alias("node"), F.coalesce("component", "near").alias("component"))


def _dealt(groups: DataFrame, part: int) -> DataFrame:
    """``groups`` (doc, component, n) with the number of ``parts`` of each group and a set's ``own`` part."""
    weight = F.sum(F.col("n") / PART_SHINGLES + 1 / part)
    sizes = groups.groupBy("component").agg(F.ceil(weight).cast("int").alias("parts"), weight.alias("weight"))
    return groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("doc"), "parts").cast("int"))


def _first_blocks(dealt: DataFrame) -> DataFrame:
    """``doc`` and ``block``: small groups share blocks; of a large one each part meets the first part."""
    shared = 1 + int(dealt.select("component", "weight").distinct().agg(F.sum("weight")).first()[0] or 0)
    alone = F.array(F.pmod(F.xxhash64("component"), F.lit(shared)).cast("string"))
    own = F.when(F.col("own") > 0, F.array("own")).otherwise(F.sequence(F.lit(1), F.greatest("parts", F.lit(2)) - 1))
    met = F.transform(own, lambda p: F.concat_ws(":", "component", p))
    return dealt.select("doc", F.explode(F.when(F.col("parts") == 1, alone).otherwise(met)).alias("block"))


def _other_blocks(dealt: DataFrame, linked: DataFrame, part: int) -> DataFrame:
    """``doc`` and ``block`` for large groups: sets not yet linked with most of their group meet all of it."""
    large = (dealt.filter("parts > 1").join(linked.select(F.col("node").alias("doc"), F.col("component").alias("_link")),
                                            "doc", "left").withColumn("_link", F.coalesce("_link", "doc")))
    large = stored(large, "large-groups")
    most = (large.groupBy("component", "_link").agg(F.count(F.lit(1)).alias("c"))
                 .groupBy("component").agg(F.max_by("_link", "c").alias("_most")))
    rest = large.join(most, "component").filter("_link <> _most").select("doc", "component", "n")
    rest = stored(_dealt(rest, part).select("doc", "component", F.col("parts").alias("few"), F.col("own").alias("at")), "rest")
    everyone = large.join(rest.select("component", "few").distinct(), "component").select(
        "doc", "component", "own", F.explode(F.sequence(F.lit(0), F.col("few") - 1)).alias("at"))
    again = rest.join(large.select("component", "parts").distinct(), "component").select(
        "doc", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own"), "at")
    return everyone.unionByName(again).select("doc", F.concat_ws(":", "component", "own", "at").alias("block")).distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                number: str | None = None, part: int = PART_SETS) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text of fewer than five words is one shingle; one without words, or null,
    has none and is linked with nothing.  ``docs`` should be read from files,
    whose order numbers the rows; ``number`` names a column for those numbers.
    """
    share_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["_text"]:
                found = shingles(text.as_py())
                sample = [{"kind": kind, "key": k} for kind in (SINGLE, PAIR) for k in _sampled(posted(found, kind))]
                same = int(mix(found + np.uint64(len(found))).sum().view(np.int64)) if len(found) else None
                out.append((len(found), same, sample))
            n, same, sample = zip(*out) if out else ((), (), ())
            kind = pa.list_(pa.struct([("kind", pa.int32()), ("key", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["_id"], pa.array(n, pa.int64()),
                                              pa.array(same, pa.int64()), pa.array(sample, kind)],
                                             ["doc", "_id", "n", "same", "sample"])

    rows = docs.select(row_numbers(docs).alias("doc"), F.col(id_col).cast("long").alias("_id"),
                       text_or_empty(text_col).alias("_text"))
    sets = stored(rows.mapInArrow(
        measure, "doc long, _id long, n long, same long, sample array<struct<kind:int,key:long>>"), "sets")
    limit = _boundary(sets)
    # Equal sets are one from here on.
    classes = stored(sets.filter("n > 0").groupBy("n", "same")
                         .agg(F.min("doc").alias("doc"), F.min("_id").alias("least_id")), "set-classes")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, waiting = [], [], 0

        def written() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners), pa.int64())]
            keys.clear()
            owners.clear()
            return pa.RecordBatch.from_arrays(columns, ["key", "doc"])

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["_text"]):
                found = shingles(text.as_py())
                # A set near the boundary may be similar to one beyond it, and posts both kinds.
                for kind, used in ((SINGLE, len(found) > 0.8 * limit), (PAIR, len(found) <= limit)):
                    if used:
                        keys.append(posted(found, kind) * np.uint64(2) + np.uint64(kind))
                        owners.append(np.full(len(keys[-1]), doc))
                        waiting += len(keys[-1])
                if waiting > POSTED:
                    yield written()
                    waiting = 0
        if keys:
            yield written()

    chosen = rows_once(rows.withColumnRenamed("doc", "_row"), classes.filter("n >= 4").select(F.col("doc").alias("_row")))
    postings = chosen.withColumnRenamed("_row", "doc").mapInArrow(post, "key long, doc long")
    shared = stored(_shared_keys(postings), "shared-keys")
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * 4 / 5) / 5))
    # The lowest bit of a key tells its kind.
    enough = (shared.groupBy("doc", F.col("key").bitwiseAND(1).alias("kind")).agg(F.count(F.lit(1)).alias("c"))
                    .join(classes.select("doc", "n"), "doc").filter(F.col("c") >= needed).select("doc").distinct())
    enough = stored(enough, "candidates")
    groups = _tied(_rare_keys(shared.select("key", "doc").join(enough, "doc", "left_semi"), classes, needed))
    dealt = stored(_dealt(groups.withColumnRenamed("node", "doc").join(classes.select("doc", "n"), "doc"), part), "groups")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART_SETS):
                part = batch.slice(at, PART_SETS)
                found = [shingles(text.as_py()).tobytes() for text in part["_text"]]
                yield pa.RecordBatch.from_arrays([part["_row"], pa.array(found, pa.binary())], ["doc", "found"])

    def compared(blocks: DataFrame) -> DataFrame:
        blocks = stored(blocks, "blocks")
        members = rows_once(rows.withColumnRenamed("doc", "_row"), blocks.select(F.col("doc").alias("_row")).distinct())
        members = members.select("_row", "_text").mapInArrow(full, "doc long, found binary")
        return stored(members.join(blocks, "doc").groupBy("block").applyInPandas(_links_in_block, "a long, b long"), "links")

    links = compared(_first_blocks(dealt))
    linked = connected_components(links)
    if not dealt.filter("parts > 1").isEmpty():
        linked = connected_components(links.unionByName(compared(_other_blocks(dealt, linked, part))))

    joined = classes.join(linked.withColumnRenamed("node", "doc"), "doc")
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = (joined.join(least, "component").select("n", "same", "component_id")
             .unionByName(classes.join(linked, F.col("doc") == F.col("node"), "left_anti")
                                 .select("n", "same", F.col("least_id").alias("component_id"))))
    key = F.concat_ws(":", "n", "same")
    # Sets without shingles get keys of their own, which match nothing.
    left = sets.withColumn("_key", F.when(F.col("n") > 0, key).otherwise(F.concat(F.lit("-"), F.col("doc"))))
    out = salted_left_join(left.drop("sample", "same"), known.select(key.alias("_key"), "component_id"), "_key",
                           F.col("doc"), 8)
    return out.select(*([F.col("doc").alias(number)] if number else []), F.col("_id").alias(id_col),
                      F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; columns unchanged."""
    row = free_name(docs, "_row_number")
    found = stored(near_copies(docs, id_col, text_col, number=row), "components")
    copies = found.filter(F.col("n_shingles") > 0)
    first = copies.groupBy("component_id").agg(F.min(F.struct(id_col, row))[row].alias(row))
    dropped = stored(copies.select(row).join(first, row, "left_anti"), "near-copies")
    return docs.withColumn(row, row_numbers(docs)).join(dropped, row, "left_anti").drop(row)


def near_copies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle counts and components of near duplicates for every row of the documents table."""
    return near_copies(documents(spark, data_dir))
