"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cairn.llm import spelling


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _want(words, min_length=7, min_count=2, times=10):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), counts.get(form[w])


def _words():
    rng = random.Random(9)
    letters = "abcé"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 12))) for _ in range(60)] + ["a" * 8, "aaaabbbb"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 40, 500])
        for _ in range(8):
            i, kind = rng.randrange(len(stem) + 1), rng.randrange(3)
            changed = stem[:i] + (rng.choice(letters) if kind else "") + stem[i + (kind < 2):]
            words += [changed] * rng.choice([1, 2, 3, 25])
    return words + ["letterbox"] * 400 + ["leterbox"] * 30 + ["letrbox"] * 3 + [None, "", "short"]


@pytest.mark.parametrize("block", [3, spelling.BLOCK])
def test_variants(spark, block):
    words = _words()
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string").repartition(4)
    got = spelling.variants(table, block=block)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = sorted(_want(words), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_index_finds_every_neighbour():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(300)})
    index = spelling.PositionIndex()
    index.add(words[:100])
    index.add(words[100:])
    for word in words:
        assert sorted(index.neighbours(word)) == [w for w in words if _near(w, word) and len(w) >= len(word)]


def test_letter_runs_and_no_words(spark):
    texts = spark.createDataFrame([("Don't STOP, Élan\n",), ("ABC def",), (None,), ("",)], "t string")
    assert [r[0] for r in texts.select(spelling.letter_runs(texts.t)).collect()] == [
        ["don", "t", "stop", "Élan"], ["abc", "def"], [], []]
    assert spelling.variants(spark.createDataFrame([(None,)], "word string")).count() == 0
