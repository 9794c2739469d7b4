"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.llm import exact_copies, near_copies, repeated_passages
from cairn.llm.common import row_numbers

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    want = sorted((d, max(g), len(g)) for g in groups.values() for d in g)
    got = exact_copies.mark_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted((max(g), t) for t, g in groups.items())


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _variants():
    """A large group of near copies, some of them linked with a few others only."""
    rng = random.Random(3)
    base = [f"v{i}" for i in range(50)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(50)] = f"x{rng.randrange(40)}"
        rows.append((i + 1, " ".join(words), *"abcdef"))
    return rows


@pytest.mark.parametrize("part", [9, near_copies.PART_SETS])
def test_large_groups_of_near_copies(save, part):
    test_near_copies(save(_variants()), _variants(), part)


def test_near_copies(docs, rows, part=near_copies.PART_SETS):
    sets = [_shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    links = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    got = near_copies.near_copies(docs, part=part).collect()
    assert links > 10
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == \
        sorted((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, group))
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(least.values())


def test_repeated_passages(docs, rows):
    size = repeated_passages.LENGTH
    texts = [(text or "").encode() for _, text, *_ in rows]
    times = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = []
    for (doc, *_), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if times[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((doc, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(docs).collect()
    by_id = {row[0]: text for row, text in zip(rows, texts)}
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(
        by_id[r.doc_id] if r.kept is None else bytes(r.kept)).hexdigest()) for r in got) == sorted(want)


def test_no_rows_and_null_rows(hollow):
    for table, n in zip(hollow, (0, 2)):
        assert exact_copies.mark_copies(table).count() == n
        assert near_copies.near_copies(table).filter(F.col("n_shingles") == 0).count() == n
        assert repeated_passages.remove_repeats(table).filter("n_removed = 0").count() == n


def test_rows_keep_their_numbers_when_cores_change(spark, docs):
    splits = "spark.sql.files.minPartitionNum"
    numbered = docs.select("doc_id", row_numbers(docs).alias("n"))
    assert spark.conf.get(splits) == str(spark.sparkContext.defaultParallelism)
    first = sorted(numbered.collect())
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "31")  # as if more executors had come
    try:
        assert sorted(docs.select("doc_id", row_numbers(docs).alias("n")).collect()) == first
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
