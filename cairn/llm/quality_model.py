"""Text quality by regularised quadratic discriminant analysis.

Each class, good and bad, is a normal distribution over transformed statistics
of a text.  Its covariance is shrunk towards that of both classes and towards a
multiple of the identity.  The score is the posterior of the good class from
the difference of the two log densities, computed with the Cholesky factors,
which are found once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import documents, free_name, row_numbers, share_package, stored, text_or_empty
from cairn.session import read_table

TO_POOLED = 0.2
TO_IDENTITY = 0.02

_UPPER, _DIGIT = slice(65, 91), slice(48, 58)
_MARKS, _SYMBOLS = list(b"!?"), list(b"#*$%&|<>@^~=_{}[]\\/")
N_STATISTICS = 12


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; every one is finite, also for the empty text."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars, words = len(text), text.split()
    n, different = len(words), len(set(words))
    lines = [x for x in text.split("\n") if x]
    used = counts[counts > 0] / max(1, len(raw))
    pairs = sum(a == b for a, b in zip(words, words[1:]))

    def share(part: float, whole: float) -> float:
        """Log odds of a share, in short texts drawn towards one in fifty."""
        return math.log((part + 1) / (max(part, whole) - part + 49))

    return [
        math.log1p(n),
        math.log1p(chars / max(1, n)),
        share(int(counts[_UPPER].sum()), chars),
        share(int(counts[_DIGIT].sum()), chars),
        share(int(counts[_MARKS].sum()), chars),
        share(int(counts[_SYMBOLS].sum()), chars),
        share(int(counts[46] + counts[44]), chars),
        math.log(different + 1) - 0.8 * math.log(n + 1),
        share(pairs, n),
        share(len(lines) - len(set(lines)), len(lines)),
        # Entropy, corrected for the characters that a short text had no room to show.
        (len(used) - 1) / (2 * len(raw)) - float(used @ np.log(used)) if len(used) else 0.0,
        math.log1p(max(map(len, words), default=0)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of both classes, and the log prior odds."""

    means: np.ndarray
    factors: np.ndarray
    log_det: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for each row of ``x``."""
        log_density = [-0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d
                       for m, f, d in zip(self.means, self.factors, self.log_det)]
        odds = np.clip(log_density[1] - log_density[0] + self.prior, -700, 700)
        return 1 / (1 + np.exp(-odds))


def fit(labelled: DataFrame, label: str, features: str, to_pooled: float = TO_POOLED,
        to_identity: float = TO_IDENTITY) -> Discriminant:
    """Fits on all rows with label 0 or 1, from sums that Spark adds up per class.

    A class without rows gets the distribution of the other, so that only the
    prior decides; without any labels every score is one half.
    """
    x = [F.col(features)[i] for i in range(N_STATISTICS)]
    sums = [F.sum(a).alias(f"s{i}") for i, a in enumerate(x)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(N_STATISTICS) for j in range(i + 1)]
    found = {r[label]: r for r in labelled.filter(F.col(label).isin(0, 1)).groupBy(label)
             .agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()}
    n, s, p = np.zeros(2), np.zeros((2, N_STATISTICS)), np.zeros((2, N_STATISTICS, N_STATISTICS))
    for k, r in found.items():
        n[k], s[k] = r["n"], [r[f"s{i}"] for i in range(N_STATISTICS)]
        for i in range(N_STATISTICS):
            for j in range(i + 1):
                p[k, i, j] = p[k, j, i] = r[f"p{i}_{j}"]
    for k in (0, 1):
        if not n[k]:
            s[k], p[k] = s[1 - k] / max(1, n[1 - k]), p[1 - k] / max(1, n[1 - k])
    weight = np.maximum(n, 1)
    means = s / weight[:, None]
    own = p / weight[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * weight[:, None, None]).sum(axis=0) / weight.sum()
    scale = np.diag(np.maximum(np.diag(pooled), 1e-3))
    factors, log_det = [], []
    for k in (0, 1):
        cov = (1 - to_pooled) * own[k] + to_pooled * pooled
        lower = np.linalg.cholesky((1 - to_identity) * cov + to_identity * scale + 1e-6 * np.eye(N_STATISTICS))
        factors.append(np.linalg.inv(lower))
        log_det.append(2 * np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(log_det), math.log((n[1] + 1) / (n[0] + 1)))


def is_held_out(id_col: str) -> Column:
    """A third of the documents, by the checksum of the id, from which no label is learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  number: str | None = None) -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``labels`` has the id and ``quality`` (0 or 1; null is ignored); repeated
    labels count as often as they occur.  Null counts as the empty text.
    ``number`` names a column for the rows' numbers in the order of their files.
    """
    share_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_id"], pa.array(found, pa.list_(pa.float64()))],
                                             ["_row", "_id", "_x"])

    rows = docs.select(row_numbers(docs).alias("_row"), F.col(id_col).cast("long").alias("_id"),
                       text_or_empty(text_col).alias("_text"))
    measured = stored(rows.mapInArrow(measure, "_row long, _id long, _x array<double>"), "statistics")
    labels = labels.select(F.col(id_col).cast("long").alias("_id"), F.col("quality").cast("int").alias("_label"))
    model = fit(measured.filter(~is_held_out("_id")).join(labels, "_id"), "_label", "_x")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["_x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_id"], pa.array(model.score(x))],
                                             ["_row", "_id", "score"])

    out = measured.mapInArrow(score, "_row long, _id long, score double")
    return out.select(*([F.col("_row").alias(number)] if number else []), F.col("_id").alias(id_col),
                      is_held_out("_id").alias("held_out"), "score",
                      (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The documents that the model predicts to be good; columns unchanged."""
    row = free_name(docs, "_row_number")
    bad = score_quality(docs, labels, number=row, **columns).filter("predicted = 0")
    return (docs.withColumn(row, row_numbers(docs))
                .join(stored(bad.select(row), "rejected"), row, "left_anti").drop(row))


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of the documents table, learned from the labels table."""
    return score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
