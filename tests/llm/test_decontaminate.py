"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import hashlib
import re

from cairn.llm import decontaminate

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _items(rows):
    long = rows[9][1].split()
    texts = [" ".join(long[5:40]), " ".join(long[5:40]), "; ".join(long[20:30]).upper(), " ".join(long[:9]),
             " ".join(long[:8] + ["else"] + long[9:20]), "one TWO", "Ünder É", "日本語", "x " * 30, "", None, "?!",
             "wholly other words that no document holds in this order at all"]
    return [(i + 7, text, "d") for i, text in enumerate(texts)] + [(None, "one", "d")]


def _want(rows, items):
    windows = []
    for item, text, _ in items:
        words = _words(text)
        size = min(len(words), 10)
        windows += [(tuple(words[i:i + size]), item) for i in range(len(words) - size + 1) if size]
    for doc, text, *_ in rows:
        words, hit, names = _words(text), set(), set()
        places = {}
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                places.setdefault(tuple(words[i:i + size]), []).append(i)
        for window, item in windows:
            for i in places.get(window, []):
                hit.update(range(i, i + len(window)))
                names.add("" if item is None else str(item))
        yield doc, len(words), len(hit), tuple(sorted(names)), bool(hit)


def test_every_shared_window(spark, save, rows):
    odd = [(900, "x " * 50 + "y", *"abcdef"), (901, "Ünder É ünder É", *"abcdef"), (902, "a ONE-two b", *"abcdef")]
    docs, items = save(rows + odd), _items(rows)
    table = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    got = [(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
           for r in decontaminate.mark_contaminated(docs, table).collect()]
    want = sorted(_want(rows + odd, items))
    assert sorted(got) == want and sum(w[-1] for w in want) > 10
    left = decontaminate.drop_contaminated(docs, table)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(w[0] for w in want if not w[-1])


def test_documents_table_equals_a_search(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").selectExpr("item_id", "text", "1").collect()]
    want = sorted((d, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bad)
                  for d, n, hit, names, bad in _want(rows, items))
    assert sorted(map(tuple, decontaminate.contamination_table(spark, tiny).collect())) == want
    assert any(w[-1] for w in want)


def test_no_rows_and_null_rows(spark, hollow, docs):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    for table, n in zip(hollow, (0, 2)):
        assert decontaminate.mark_contaminated(table, items).filter("NOT contaminated AND n_words = 0").count() == n
    assert decontaminate.mark_contaminated(docs, items.limit(0)).filter("contaminated").count() == 0
