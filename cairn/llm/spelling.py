"""Spelling variants: words one letter apart, found with a bit-sliced position index.

The index keeps, for each position and letter, the set of indexed words that
have that letter there, as the bits of one long integer.  A word is looked up
letter by letter; three sets follow it, each updated by whole-integer
operations for all indexed words at once: words that agree so far, words that
differ in one replaced letter, and words with one letter more, whose later
letters stand one position further on.  Looking up the shorter word of a pair
finds both words' neighbours, so deletions need no set of their own.

One edit leaves the first or the second half of the shorter word as it is.
Words are therefore dealt over tasks by their halves, and only words with an
equal half meet.  A half that very many words share is indexed in blocks, each
of them searched for all words with that half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import share_package, stored

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a neighbour that occurs at least this many times as often.
TIMES = 10
#: Indexed words to a block.
BLOCK = 1 << 14
#: What a word is made of.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The words of a text: longest runs of Latin letters, with only A-Z lower-cased; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), f"[^{LETTERS}]+"), "")


class PositionIndex:
    """Words as bits of integers, one integer for each position and letter and one for each length."""

    def __init__(self) -> None:
        self.words: list[str] = []
        self.letters: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}

    def add(self, words: list[str]) -> None:
        bits: dict[tuple[int, str], list[int]] = {}
        for i, word in enumerate(words, len(self.words)):
            for place in enumerate(word):
                bits.setdefault(place, []).append(i)
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | 1 << i
        self.words += words
        for place, found in bits.items():
            block = bytearray(len(self.words) // 8 + 1)
            for i in found:
                block[i >> 3] |= 1 << (i & 7)
            self.letters[place] = self.letters.get(place, 0) | int.from_bytes(block, "little")

    def neighbours(self, word: str) -> Iterator[str]:
        """Indexed words that differ from ``word`` in one replaced letter or have one letter more."""
        same = (1 << len(self.words)) - 1
        replaced = longer = 0
        get = self.letters.get
        for i, letter in enumerate(word):
            here = get((i, letter), 0)
            longer = (longer | same) & get((i + 1, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
            if not (same or replaced or longer):
                return
        found = (replaced & self.lengths.get(len(word), 0)) | ((longer | same) & self.lengths.get(len(word) + 1, 0))
        while found:
            lowest = found & -found
            yield self.words[lowest.bit_length() - 1]
            found ^= lowest


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring words of each group; rows come sorted by group, those to index first.

    A pair whose halves both agree turns up in two groups and counts in the group of the first half.
    """
    group, index, waiting, found = None, PositionIndex(), [], []

    def written() -> pa.RecordBatch:
        left, right = zip(*found) if found else ((), ())
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())],
                                          names=["word", "near"])

    for batch in batches:
        for *key, word, indexed in zip(*(c.to_pylist() for c in batch.columns)):
            if key != group:
                group, index, waiting = key, PositionIndex(), []
            if indexed:
                waiting.append(word)
            elif waiting != [word]:
                if waiting:
                    index.add(waiting)
                    waiting = []
                half, second = len(word) // 2, key[1]
                for near in index.neighbours(word):
                    if second and near[:half] == word[:half]:
                        continue
                    found.append((word, near))
                    if len(near) > len(word):
                        found.append((near, word))
                if len(found) >= 10_000:
                    yield written()
    yield written()


def neighbours(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word`` and ``near`` for every two of the given different words that are one letter apart, both ways."""
    share_package(words.sparkSession)
    length = F.char_length("word")
    # As the shorter word of a pair, or its equal in length, a word asks; as the longer one it is only found.
    roles = F.array(F.struct(length.alias("size"), F.lit(True).alias("asks")),
                    F.struct((length - 1).alias("size"), F.lit(False).alias("asks")))
    keyed = words.select("word", F.inline(roles))
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.struct(F.lit(False).alias("second"), F.substring("word", F.lit(1), half).alias("half"))
    rest = F.col("size") - half
    last = F.struct(F.lit(True).alias("second"),
                    F.substring(F.col("word"), F.char_length("word") - rest + 1, rest).alias("half"))
    keyed = keyed.select("word", "size", "asks", F.inline(F.array(first, last)))
    key = ["size", "second", "half"]
    large = stored(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
                        .select(*key, F.ceil(F.col("n") / block).cast("int").alias("blocks")), "common-halves")
    dealt = keyed.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    index = F.array(F.struct(own.alias("block"), F.lit(True).alias("indexed")))
    search = F.when(F.col("asks"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        b.alias("block"), F.lit(False).alias("indexed"))))
    rows = dealt.select(*key, "word", F.inline(F.concat(index, F.coalesce(search, F.slice(index, 1, 0)))))
    group = [*key, "block"]
    rows = (rows.repartition(*group).sortWithinPartitions(*group, F.desc("indexed"))
                .select(*group, "word", "indexed"))
    return rows.mapInArrow(_pairs, "word string, near string")


def _roots(forms: DataFrame, times: float) -> DataFrame:
    """``word`` and ``root`` for words with a form: the end of the chain of forms.

    Each form is ``times`` as frequent as the word before it, which bounds the
    chain's length; every step doubles the distance covered.
    """
    longest = math.log(2 ** 63) / math.log(times) + 1
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(longest))):
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")),
                       "roots")
    return found


def variants(words: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
             times: float = TIMES, block: int = BLOCK) -> DataFrame:
    """One row per different word of at least ``min_length`` letters that occurs ``min_count`` times or more.

    ``words`` has one row per occurrence.  ``n`` is a word's count and
    ``n_near`` the number of words one letter apart.  ``form`` is the most
    frequent of these (of equals, the first in code-point order) if it occurs
    ``times`` as often as the word, with its count ``form_n``; else both are
    null.  ``root`` is the last of the forms that follow from the word, or the
    word itself.  Null words and an empty table give no rows.
    """
    if min_length < 2 or times <= 1:
        raise ValueError("min_length must be at least 2 and times above 1")
    counts = (words.select(F.col(word_col).alias("word")).filter(F.char_length("word") >= min_length)
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))
    counts = stored(counts, "words")
    pairs = neighbours(counts.select("word"), block).join(counts.select(F.col("word").alias("near"), "n"), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("n")).alias("_less"), "near")).alias("_best"))
    joined = counts.join(best, "word", "left")
    is_form = -F.col("_best._less") >= times * F.col("n")
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(is_form, F.col("_best.near")).alias("form"),
                                 F.when(is_form, -F.col("_best._less")).alias("form_n")), "neighbours")
    out = found.join(_roots(found.filter(F.col("form").isNotNull()), times), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
