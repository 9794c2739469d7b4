"""Data validation: column statistics, inferred constraints and anomaly checks.

Statistics for all columns come from one wide aggregation turned long with
``stack``, and distinct values are counted column by column.  Value domains are
collected only for text columns already known to have few distinct values, so
no unbounded set is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

PROFILE_COLUMNS = ["column_name", "data_type", "n", "n_null", "n_distinct", "min_value", "max_value", "mean"]


def profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per column: type, rows, nulls, distinct values, min/max as text, mean of numbers.

    With ``weight`` the row and null counts are sums of that column.  Counting
    the distinct values of several columns at once would group copies of whole
    rows, one for each column, so each column's are counted by themselves.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1)
    aggs, distinct, parts = [], {}, []
    for i, field in enumerate(f for f in df.schema.fields if f.name != weight):
        c = F.col(field.name)
        numeric = isinstance(field.dataType, NumericType)
        aggs += [F.sum(w).alias(f"n{i}"), F.sum(F.when(c.isNull(), w).otherwise(0)).alias(f"z{i}"),
                 F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}"),
                 (F.avg(c) if numeric else F.lit(None)).cast("double").alias(f"m{i}")]
        values = df.select(c.alias("v")).filter(F.col("v").isNotNull()).distinct()
        distinct[f"d{i}"] = values.agg(F.count(F.lit(1))).scalar()
        parts.append(f"'{field.name}', '{field.dataType.simpleString()}', n{i}, z{i}, d{i}, lo{i}, hi{i}, m{i}")
    wide = df.agg(*aggs).withColumns(distinct)
    long = wide.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS ({', '.join(PROFILE_COLUMNS)})")
    cast = "double" if weight else "bigint"
    return long.select("column_name", "data_type", F.col("n").cast(cast).alias("n"),
                       F.col("n_null").cast(cast).alias("n_null"), F.col("n_distinct").cast("bigint"),
                       "min_value", "max_value", "mean")


def infer_constraints(df: DataFrame, stats: DataFrame, max_domain: int = 20) -> DataFrame:
    """Types, required columns (no nulls) and value domains of low-cardinality text columns."""
    stats = stats.select("column_name", "data_type", "n_null", "n_distinct")
    rows = stats.collect()
    # From here on the statistics, one row per column, are not computed again.
    stats = df.sparkSession.createDataFrame(rows, stats.schema)
    small_text = [r["column_name"] for r in rows
                  if r["data_type"] == "string" and r["n_distinct"] is not None and r["n_distinct"] <= max_domain]
    domains = None
    for name in small_text:
        d = (df.select(F.col(name).alias("v")).filter(F.col("v").isNotNull()).distinct()
               .agg(F.array_sort(F.collect_list("v")).alias("domain"))
               .select(F.lit(name).alias("column_name"), "domain"))
        domains = d if domains is None else domains.unionByName(d)
    base = stats.select("column_name", "data_type", (F.col("n_null") == 0).alias("required"))
    if domains is None:
        return base.withColumn("domain", F.lit(None).cast("array<string>"))
    return base.join(F.broadcast(domains), "column_name", "left")


def validate(df: DataFrame, constraints: DataFrame, min_domain_mass: float = 1.0,
             environment: Sequence[str] = ()) -> DataFrame:
    """Anomalies per column: missing column, unexpected type, missing values, out-of-domain values.

    Checks for all columns are evaluated in one aggregation over ``df``.
    """
    spark = df.sparkSession
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rules = [r for r in constraints.collect() if r["column_name"] not in set(environment)]
    found: list[tuple[str, str, int]] = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    missing = []
    for i, r in enumerate(rules):
        name = r["column_name"]
        if name not in present:
            missing.append(name)
            continue
        c = F.col(name)
        if present[name] != r["data_type"]:
            aggs.append(F.count(F.lit(1)).alias(f"type{i}"))
        if r["required"]:
            aggs.append(F.count_if(c.isNull()).alias(f"null{i}"))
        if r["domain"] is not None:
            inside = c.isin(list(r["domain"]))
            aggs.append(F.count_if(c.isNotNull() & ~inside).alias(f"out{i}"))
            aggs.append(F.count(c).alias(f"nn{i}"))
    values = df.agg(*aggs).first().asDict()
    # A missing column affects every row.
    found += [(name, "missing_column", values["_rows"]) for name in missing]
    for i, r in enumerate(rules):
        name = r["column_name"]
        if f"type{i}" in values:
            found.append((name, "unexpected_type", values[f"type{i}"]))
        if values.get(f"null{i}"):
            found.append((name, "missing_values", values[f"null{i}"]))
        if f"out{i}" in values and values[f"nn{i}"]:
            mass = 1 - values[f"out{i}"] / values[f"nn{i}"]
            if mass < min_domain_mass:
                found.append((name, "out_of_domain", values[f"out{i}"]))
    return spark.createDataFrame(found, "column_name string, anomaly string, n_affected bigint")
