"""Token counts and packing by round trip; models by brute force and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn.llm import language_model, packing, quality_model, token_counts
from cairn.llm.tokens import ChunkEncoder
from tests.llm.conftest import article

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


@needs_tokenizers
def test_token_counts_come_from_the_cache(docs, rows, spark, scratch):
    cache = f"{scratch}/cache-{uuid.uuid4().hex}"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    want = sorted((row[0], len((row[1] or "").encode()),
                   len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)) for row in rows)
    for _ in range(2):
        assert sorted(map(tuple, token_counts.count_tokens(docs, cache).collect())) == want
        assert spark.read.parquet(cache).count() == len({row[1] or "" for row in rows})


@needs_tokenizers
def test_letters_that_change_in_lower_case():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)) as file:
        spec = file.read()
    tokenizer, encoder, rng = Tokenizer.from_str(spec), ChunkEncoder(spec), random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice("aİiIıßẞΣσςǅÅK 1.É") for _ in range(rng.randrange(1, 14)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want, text


@needs_tokenizers
def test_case_and_line_ends_need_no_ids_of_their_own():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)) as file:
        spec = file.read()
    tokenizer, encoder, rng = Tokenizer.from_str(spec), ChunkEncoder(spec), random.Random(11)
    encoder.ids("in the end")
    known = set(encoder._known)
    encoder.ids("in The\nEND\n\nthe END")
    assert set(encoder._known) - known <= {""}
    # Some letters compose with these marks only when small, others with all.
    parts = ["J\u030c", "j\u030c", "T\u0308", "E\u0301", "É", "The", "the", "’S", "'S", " ", " ", "\n", "\t", "\x85", "\xa0",
             "\x1c", "\u3000", "\u0301", ".", "42", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want, text


@needs_tokenizers
def test_packing_round_trip(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = {row[0]: np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
           for row in rows}
    got = packing.pack(docs).collect()
    for r in got:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in got) == sum(len(ids[row[0]]) for row in rows)
    places = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= packing.LENGTH


def _least_sequences(wanted: dict[int, int], room: int) -> int:
    """No packing needs fewer: pieces over half the room share with none of their kind, others fill the gaps."""
    def least(small):
        alone = sum(n for s, n in wanted.items() if s > room - small)
        large = [(s, n) for s, n in wanted.items() if room / 2 < s <= room - small]
        rest = sum(s * n for s, n in wanted.items() if small <= s <= room / 2)
        gaps = sum((room - s) * n for s, n in large)
        return alone + sum(n for _, n in large) + max(0, math.ceil((rest - gaps) / room))
    return max(map(least, range(room // 2 + 1)))


def test_cutting_plan_places_every_piece():
    rng = np.random.default_rng(1)
    wanted = {k: int(v) for k, v in enumerate(rng.integers(0, 400, 128)) if k and v}
    plan = packing.cutting_plan(wanted, 128)
    placed = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 128
        placed.update({size: n * times for size, n in pattern.items()})
    assert placed == wanted
    assert sum(times for _, times in plan) <= 1.01 * _least_sequences(wanted, 128)


def test_language_model(docs, rows):
    tokens = [(row[0], [*re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(LOWER)), None],
               zlib.crc32(str(row[0]).encode()) % 7 == 2) for row in rows]
    count = Counter(w for _, words, held_out in tokens if not held_out for w in words)
    total = sum(count.values())
    want = sorted((doc, held_out, len(words), sum(w in count for w in words), total,
                   sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
                  for doc, words, held_out in tokens)
    got = sorted(language_model.score_texts(docs).collect(), key=lambda r: r.doc_id)
    for r, w in zip(got, want, strict=True):
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == w[:5]
        assert r.base_score == pytest.approx(w[5], rel=1e-6)
        assert r.score <= 0
    levels = [np.random.default_rng(2).poisson(m, (3, 256)) for m in (0.02, 0.1, 0.5)]
    assert language_model.prices(levels).sum(axis=1) == pytest.approx(1)


def test_quality_on_held_out_texts(save, spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        words = article(rng, rng.randrange(30, 90)).split()
        text = ". ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9)) if good else \
            " ".join(w.upper() + rng.choice(["!!!", " $$$", " ###"]) for w in words)
        rows.append((i, text, "en", "web", "r", "t", "k", "n"))
        labels.append((i, good))
    docs = save([*rows, (1000, None, None, None, None, None, None, None)])
    labels = spark.createDataFrame([*labels, (1000, None)], "doc_id long, quality int")
    got = quality_model.score_quality(docs, labels).collect()
    assert len(got) == 401 and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 400]
    assert {r.doc_id for r in held_out} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.95 * len(held_out)
    assert quality_model.keep_good(docs, labels).columns == docs.columns


def test_no_rows_and_null_rows(hollow, spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for table, n in zip(hollow, (0, 2)):
        assert quality_model.score_quality(table, labels).count() == n
        assert language_model.score_texts(table).count() == n
        if "TOKENIZER_DIR" in os.environ:
            assert token_counts.count_tokens(table, f"{scratch}/cache-{uuid.uuid4().hex}").count() == n
            assert packing.pack(table).count() == n
