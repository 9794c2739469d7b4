"""Event-time window aggregates that run unchanged on batch or streaming frames.

Windows are Spark's half-open, epoch-aligned ``window`` structs; a window
with no rows produces no row.  On a stream, ``with_event_time`` attaches the
watermark that bounds state and decides which late rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, col: str | Column, lateness: str | None = None,
                    name: str = "event_ts") -> DataFrame:
    """Event time as a TIMESTAMP column, with a watermark when ``lateness`` is given."""
    ts = F.col(col) if isinstance(col, str) else col
    out = df.withColumn(name, ts.cast("timestamp"))
    if lateness is not None and df.isStreaming:
        out = out.withWatermark(name, lateness)
    return out


def watermarked(df: DataFrame, col: str, delay: str) -> DataFrame:
    """``withWatermark`` on ``col`` after casting it to TIMESTAMP.

    Files written without a UTC flag load as TIMESTAMP_NTZ, which a watermark
    rejects; the session zone is UTC, so the cast keeps the same instants.
    """
    return df.withColumn(col, F.col(col).cast("timestamp")).withWatermark(col, delay)


def window_col(ts: str, size: str, slide: str | None = None) -> Column:
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def tumbling_count(df: DataFrame, ts: str, size: str = "1 minute", name: str = "n") -> DataFrame:
    """Rows per half-open tumbling window, labelled by start and end."""
    return (df.groupBy(window_col(ts, size).alias("w"))
              .agg(F.count(F.lit(1)).alias(name))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), name))


def sliding_by_key(df: DataFrame, ts: str, keys: Sequence[str], value: str, size: str,
                   slide: str, agg: str = "avg", name: str = "value",
                   count_name: str | None = "n") -> DataFrame:
    """An aggregate of ``value`` per key and sliding window (rows sit in size/slide windows)."""
    fn = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[agg]
    aggs = [fn(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    grouped = df.groupBy(window_col(ts, size, slide).alias("w"), *keys).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *keys, *[a for a in
                          ([name] + ([count_name] if count_name else []))])


def sliding_total(df: DataFrame, ts: str, size: str, slide: str, name: str = "n",
                  value: str | None = None) -> DataFrame:
    """Rows (or a summed value) in every sliding window of ``size`` starting each ``slide``."""
    agg = F.sum(value) if value else F.count(F.lit(1))
    return (df.groupBy(window_col(ts, size, slide).alias("w"))
              .agg(agg.alias(name))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), name))
