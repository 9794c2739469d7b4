"""Mixing a corpus to target weights by budgets on a tree of domains, languages and sources.

A node passes its token budget to its children by their weights.  A child that
cannot use its share, even when its texts are repeated ``max_epochs`` times,
leaves the rest to its siblings; only what all of them cannot use goes back to
the level above.  Each leaf then takes whole epochs, and of the last epoch the
first tokens in an order that a seed fixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.common import NO_SPACE, documents, row_numbers, stored, text_or_empty, words

#: Rows of a leaf that are put in order together.
SLICE_ROWS = 10_000
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
LEVELS = ("domain", "lang", "source")


def _share(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Splits ``parent_budget`` among siblings by ``weight``, none getting more than its ``room``.

    Siblings are filled in the order in which they run full.  With ``rest`` and
    ``open`` (budget and weight not yet given to smaller siblings), a node gets
    its room if that is below its part of the rest.
    """
    by = Window.partitionBy(*parent, "parent_budget").orderBy(F.col("room") / F.col("weight"), *LEVELS[:len(parent) + 1])
    before = by.rowsBetween(Window.unboundedPreceding, -1)
    after = by.rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("parent_budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    level = nodes.withColumn("_rest", rest).withColumn("_open", F.sum("weight").over(after))
    level = level.withColumn("_full", F.col("room") <= F.col("_rest") * F.col("weight") / F.col("_open"))
    # Once a node is not full, no later one is: all of them share what was left at the first such node.
    first = F.max(F.when(~F.col("_full"), F.col("_rest") / F.col("_open"))).over(
        Window.partitionBy(*parent, "parent_budget"))
    return (level.withColumn("budget", F.when(F.col("_full"), F.col("room")).otherwise(first * F.col("weight")))
                 .drop("_rest", "_open", "_full", "parent_budget"))


def budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float | None,
            max_epochs: int) -> DataFrame:
    """Adds ``budget`` (tokens) to ``leaves``, which has the three levels and ``tokens``.

    ``weights`` gives each level's weights by value.  Values without one, and
    levels without any, weigh as their share of their siblings' tokens.
    ``total`` None: the smallest mix that takes every text at least once.
    """
    layer = leaves.filter("tokens > 0").select(
        *LEVELS, "tokens", (F.col("tokens") * float(max_epochs)).alias("room"),
        F.col("tokens").cast("double").alias("need"))
    layers = {}
    for depth in (3, 2, 1):
        keys, level = LEVELS[:depth], LEVELS[depth - 1]
        siblings = Window.partitionBy(*keys[:-1])
        weight = F.col("tokens") / F.sum("tokens").over(siblings)
        for value, given in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(given))).otherwise(weight)
        layer = layers[depth] = layer.withColumn("weight", weight).filter("weight > 0")
        part = F.col("weight") / F.sum("weight").over(siblings)
        layer = (layer.withColumn("need", F.col("need") / part).groupBy(*keys[:-1])
                      .agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"), F.max("need").alias("need")))
    whole = layer.select(F.least("room", F.lit(float(total)) if total else F.col("need"))).scalar()
    parents = _share(layers[1].withColumn("parent_budget", whole), [])
    for depth in (2, 3):
        above = parents.select(*LEVELS[:depth - 1], F.col("budget").alias("parent_budget"))
        parents = _share(layers[depth].join(above, list(LEVELS[:depth - 1])), LEVELS[:depth - 1])
    return leaves.join(parents.select(*LEVELS, "budget"), list(LEVELS), "left").fillna({"budget": 0.0})


def _levels(domain: Column, lang_col: str, source_col: str) -> list[Column]:
    found = zip(LEVELS, (domain, F.col(lang_col), F.col(source_col)))
    return [F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in found]


def _place(seed: int, row: str) -> tuple[Column, Column]:
    """Where a text stands in the last epoch of its leaf: a slice, and a seeded hash that orders it inside."""
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col(row))
    share = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    return F.least(F.floor(share * F.col("_slices")), F.col("_slices") - 1), place


def _planned(docs: DataFrame, domain: Column, id_col: str, text_col: str, lang_col: str, source_col: str,
             weights: Mapping[str, Mapping[str, float]] | None, total: float | None, max_epochs: int,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``epochs``, and every row with its place and ``last_tokens``."""
    rows = stored(docs.select(
        row_numbers(docs).alias("_row"), F.col(id_col).alias("_id"), *_levels(domain, lang_col, source_col),
        F.size(words(F.col(text_col))).cast("long").alias("n_tokens")), "token-counts")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    leaves = budgets(stored(leaves, "leaves"), weights or {}, total, max_epochs)
    leaves = leaves.select(
        *LEVELS, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))).alias("epochs"),
        F.round(F.col("budget")).cast("long").alias("_budget"), "tokens",
        F.ceil(F.col("rows") / SLICE_ROWS).alias("_slices"))
    leaves = stored(leaves.withColumn("_part", F.greatest(F.lit(0), F.col("_budget") - F.col("epochs") * F.col("tokens")))
                          .drop("_budget", "tokens"), "budgets")
    # Slices are summed first, so that only rows of one slice, not of a leaf, are ordered in one task.
    in_slice, place = _place(seed, "_row")
    placed = rows.join(leaves, list(LEVELS)).withColumn("_place", place).withColumn("_slice", in_slice)
    keys = [*LEVELS, "_slice"]
    sums = placed.groupBy(*keys).agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.partitionBy(*LEVELS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy("_place", "_row").rowsBetween(Window.unboundedPreceding, 0)
    out = (placed.withColumn("_until", F.sum("n_tokens").over(inside)).join(stored(sums, "slices"), keys))
    start = F.col("_earlier") + F.col("_until") - F.col("n_tokens")
    last = F.least(F.col("n_tokens"), F.greatest(F.lit(0), F.col("_part") - start))
    return leaves, out.withColumn("last_tokens", last)


def mix(docs: DataFrame, domain: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        source_col: str = "source", weights: Mapping[str, Mapping[str, float]] | None = None,
        total: float | None = None, max_epochs: int = 4, seed: int = 7, number: str | None = None) -> DataFrame:
    """One row per document: id, the three levels, ``n_tokens`` (words), ``epochs`` and ``last_tokens``.

    ``epochs`` is how often the whole text is taken, ``last_tokens`` how many of
    its first tokens the last, partial epoch takes besides.  Null levels form a
    value of their own, ``''``.  Texts without words are never taken.  ``docs``
    should be read from files, whose order numbers the rows; ``number`` names a
    column for those numbers.
    """
    _, out = _planned(docs, domain, id_col, text_col, lang_col, source_col, weights, total, max_epochs, seed)
    return out.select(*([F.col("_row").alias(number)] if number else []), F.col("_id").alias(id_col), *LEVELS,
                      "n_tokens", F.when(F.col("n_tokens") > 0, F.col("epochs")).otherwise(0).alias("epochs"),
                      "last_tokens")


def text_form(text_col: str = "text") -> Column:
    """The domain of a document in tables without one: its form, by length."""
    size = F.length(F.coalesce(F.col(text_col), F.lit("")))
    return F.when(size < 1_000, "note").when(size < 20_000, "article").otherwise("book")


def mixed(docs: DataFrame, domain: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", weights: Mapping[str, Mapping[str, float]] | None = None,
          total: float | None = None, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns unchanged.

    The text at which a leaf's budget ends is taken whole.  Its place tells for
    every other text of the leaf whether the last epoch takes it, so texts are
    joined with the leaves only and stay where they are.
    """
    leaves, rows = _planned(docs, domain, id_col, text_col, lang_col, source_col, weights, total, max_epochs, seed)
    ends = (rows.filter("last_tokens > 0").groupBy(*LEVELS)
                .agg(F.max(F.struct("_slice", "_place", "_row")).alias("_end")))
    leaves = stored(leaves.join(ends, list(LEVELS), "left").select(
        F.struct(*LEVELS).alias("_leaf"), "epochs", "_slices", "_end"), "last-places")
    # The columns of docs are kept together, so that no other can share their names.
    found = docs.select(F.struct(*docs.columns).alias("_doc"), row_numbers(docs).alias("_row"),
                        F.struct(*_levels(domain, lang_col, source_col)).alias("_leaf"),
                        text_or_empty(text_col).rlike(NO_SPACE).alias("_has_words"))
    in_slice, place = _place(seed, "_row")
    here = F.struct(in_slice.alias("_slice"), place.alias("_place"), F.col("_row"))
    times = F.col("epochs") + F.when(here <= F.col("_end"), 1).otherwise(0)
    out = found.filter("_has_words").join(leaves, "_leaf").withColumn("_times", times.cast("int")).filter("_times > 0")
    return out.select("_doc", F.explode(F.sequence(F.lit(1), "_times"))).select("_doc.*")


def mixing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each row of the documents table enters a mix with set language weights."""
    return mix(documents(spark, data_dir), text_form(), weights={"lang": LANGUAGE_WEIGHTS})
