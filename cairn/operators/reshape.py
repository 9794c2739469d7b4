"""Projections, filters, casts and reshaping as reusable column-level operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            replace: Mapping[str, Column] | None = None, add: Mapping[str, Column] | None = None) -> DataFrame:
    """SELECT list, * EXCEPT (``drop``), * REPLACE (``replace``) and new columns (``add``)."""
    out = df.select(*keep) if keep else df
    out = out.drop(*drop)
    if replace:
        out = out.select(*[replace[c].alias(c) if c in replace else F.col(c) for c in out.columns])
    if add:
        out = out.withColumns(dict(add))
    return out


def keep_valid(df: DataFrame, rules: Mapping[str, tuple]) -> DataFrame:
    """Rows passing every rule: ('between', lo, hi), ('in', values), ('not_null',), or a comparison
    ('>', v), ('>=', v), ('<', v), ('<=', v), ('==', v), ('!=', v).  A null fails every rule."""
    cond = F.lit(True)
    for col, rule in rules.items():
        c = F.col(col)
        op = rule[0]
        if op == "between":
            test = c.between(rule[1], rule[2])
        elif op == "in":
            test = c.isin(list(rule[1]))
        elif op == "not_null":
            test = c.isNotNull()
        else:
            test = {">": c > rule[1], ">=": c >= rule[1], "<": c < rule[1], "<=": c <= rule[1],
                    "==": c == rule[1], "!=": c != rule[1]}[op]
        cond = cond & F.coalesce(test, F.lit(False))
    return df.filter(cond)


def grep(df: DataFrame, col: str, pattern: str, mode: str = "prefix") -> DataFrame:
    """Rows whose ``col`` starts with ``pattern`` (prefix), matches it as LIKE, or as a regex."""
    c = F.col(col)
    test = {"prefix": c.startswith(pattern), "like": c.like(pattern), "regex": c.rlike(pattern)}[mode]
    return df.filter(test)


def distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(cols)) if cols else df.distinct()


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = False) -> DataFrame:
    """Casts columns; a strict cast fails the job on bad values, a safe cast gives null."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def recode(col: Column, cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN cond THEN value ... ELSE default END."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def conform(df: DataFrame, schema: Mapping[str, str], null_tokens: Sequence[str] = ("", "NULL", "null", "N/A"),
            strip_quotes: bool = True) -> DataFrame:
    """Coerces text columns to a target schema: sentinel text becomes null, stray quotes are
    removed, a bare year becomes 1 January of it for dates, other values are safely cast."""
    cols = {}
    for name, target in schema.items():
        c = F.col(name).cast("string")
        if strip_quotes:
            c = F.regexp_replace(c, r'^"+|"+$', "")
        c = F.when(c.isin(list(null_tokens)), F.lit(None)).otherwise(c)
        if target == "date":
            c = F.when(c.rlike(r"^\d{4}$"), F.concat(c, F.lit("-01-01"))).otherwise(c)
            cols[name] = F.try_to_timestamp(c).cast("date")
        else:
            cols[name] = c.try_cast(target)
    return df.withColumns(cols)


def to_long_records(df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column],
                    name: str = "name", value: str = "value") -> DataFrame:
    """One (ids..., name, value) row per attribute; null values are skipped."""
    recs = F.array(*[F.struct(F.lit(n).alias(name), v.cast("string").alias(value)) for n, v in values.items()])
    return df.select(*id_cols, F.inline(recs)).filter(F.col(value).isNotNull())


def augment_masked(df: DataFrame, masks: Mapping[str, Column], key_cols: Sequence[str],
                   key: str = "key") -> DataFrame:
    """Each row as is and once more with ``masks`` applied (coarsened attributes), with a
    SHA-224 key of the listed columns' text."""
    plain = F.struct(*[F.col(c) for c in df.columns])
    masked = F.struct(*[masks[c].cast(df.schema[c].dataType).alias(c) if c in masks else F.col(c)
                        for c in df.columns])
    both = df.select(F.inline(F.array(plain, masked)))
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in key_cols])
    return both.withColumn(key, F.sha2(text, 224))
