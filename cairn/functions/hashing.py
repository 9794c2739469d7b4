"""Repeatable content hashes for splits, buckets and feature crosses.

The bucket of a value is the first 15 hex digits of the MD5 of its text read
as an integer, modulo n.  MD5 is available in every SQL engine, so the same
value falls in the same bucket in Spark and elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(cols: Sequence[str | Column]) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    # A null hashes as the empty text, so rows with a null key still get a bucket.
    if len(parts) == 1:
        return F.coalesce(parts[0].cast("string"), F.lit(""))
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def stable_hash(*cols: str | Column) -> Column:
    """A non-negative 60-bit integer fixed by the text of the columns."""
    return F.conv(F.substring(F.md5(_text(cols)), 1, 15), 16, 10).cast("bigint")


def stable_bucket(n: int, *cols: str | Column) -> Column:
    """Bucket in [0, n) from the content hash of the columns."""
    return (stable_hash(*cols) % F.lit(n)).cast("int")


def hash_split(n_buckets: int, names: Sequence[tuple[str, int]], *cols: str | Column) -> Column:
    """Split name from consecutive bucket ranges, e.g. [('train', 8), ('valid', 1), ('test', 1)]."""
    b = stable_bucket(n_buckets, *cols)
    expr = None
    lo = 0
    for name, width in names:
        cond = (b >= lo) & (b < lo + width)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        lo += width
    return expr


def stable_bucket_sql(n: int, expr: str) -> str:
    """The same bucket as DuckDB SQL over a text expression."""
    return f"(('0x' || substr(md5(coalesce(CAST({expr} AS VARCHAR), '')), 1, 15))::BIGINT % {n})"
