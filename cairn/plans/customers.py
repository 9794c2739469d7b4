"""Customer-table data validation and feature preprocessing jobs (``customer``)."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cairn.operators.validate import infer_constraints, profile, validate
from cairn.session import read_table
from cairn.sources import tables


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer")


CUSTOMER_TYPES = [("c_custkey", "bigint"), ("c_name", "string"), ("c_nationkey", "int"),
                  ("c_acctbal", "double"), ("c_mktsegment", "string")]

CUSTOMER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*)::BIGINT AS n,
       (COUNT(*) - COUNT({c}))::BIGINT AS n_null, COUNT(DISTINCT {c})::BIGINT AS n_distinct,
       CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value,
       {"AVG(" + c + ")::DOUBLE" if t != "string" else "NULL::DOUBLE"} AS mean FROM customer"""
    for c, t in CUSTOMER_TYPES)


def customer_profile(spark: SparkSession, data_dir: str, weight: str | None = None) -> DataFrame:
    """Per-column statistics of the customer table."""
    return profile(_customers(spark, data_dir), weight)


CUSTOMER_INFER_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) = COUNT(*) AS required,
       {"CASE WHEN COUNT(DISTINCT " + c + ") <= 20 THEN list_sort(list(DISTINCT " + c + ") FILTER (WHERE " + c + " IS NOT NULL)) END" if t == "string" else "NULL::VARCHAR[]"} AS domain
       FROM customer"""
    for c, t in CUSTOMER_TYPES)


def customer_infer_constraints(spark: SparkSession, data_dir: str,
                               table: str = "customer_constraints") -> DataFrame:
    """Constraints inferred from the profile, saved as an editable table."""
    customers = _customers(spark, data_dir)
    constraints = infer_constraints(customers, profile(customers))
    return tables.write_table(constraints, table, mode="overwrite")


def customer_validate_frames(reference: DataFrame, serving: DataFrame, min_domain_mass: float = 1.0,
                             environment: tuple[str, ...] = ()) -> DataFrame:
    """Constraints inferred on ``reference`` checked against ``serving``."""
    constraints = infer_constraints(reference, profile(reference))
    return validate(serving, constraints, min_domain_mass, environment)


# ------------------------------------------------------- standardize, encode
STANDARDIZE_ENCODE_SQL = """
WITH c AS (SELECT c_custkey, COALESCE(c_acctbal, 0) AS bal, COALESCE(c_mktsegment, '') AS seg FROM customer),
s AS (SELECT AVG(bal) AS mu, stddev_pop(bal) AS sd FROM c),
v AS (SELECT seg, row_number() OVER (ORDER BY COUNT(*) DESC, seg) - 1 AS idx FROM c GROUP BY seg),
n AS (SELECT COUNT(*) AS k FROM v)
SELECT c.c_custkey, CASE WHEN s.sd = 0 THEN 0.0 ELSE (c.bal - s.mu) / s.sd END AS acctbal_z,
       CAST(v.idx AS INTEGER) AS segment_index,
       CAST(list_transform(range(n.k + 1), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS segment_onehot
FROM c JOIN v USING (seg), s, n
"""


def fill_missing(df: DataFrame) -> DataFrame:
    """Numbers become 0 and text ''."""
    nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(0, nums).fillna("", texts)


def standardize_encode(train: DataFrame, df: DataFrame, num: str, cat: str, key: str) -> DataFrame:
    """z-score of ``num`` with training mean and population sd (0 when the sd is 0), and a
    frequency-ordered index of ``cat`` (unseen values get the vocabulary size) with its one-hot."""
    train, df = fill_missing(train), fill_missing(df)
    mu = train.agg(F.avg(num)).scalar()
    sd = train.agg(F.stddev_pop(num)).scalar()
    z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(num) - mu) / sd)
    indexer = StringIndexer(inputCol=cat, outputCol="_idx", stringOrderType="frequencyDesc",
                            handleInvalid="keep").fit(train)
    size = len(indexer.labels)
    coded = indexer.transform(df).withColumn("_idx", F.col("_idx").cast("int"))
    onehot = F.transform(F.sequence(F.lit(0), F.lit(size)),
                         lambda i: F.when(i == F.col("_idx"), 1.0).otherwise(0.0))
    return coded.select(key, z.alias(f"{num}_z"), F.col("_idx").alias("segment_index"),
                      onehot.alias("segment_onehot"))


def customer_standardize_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance z-scores and market-segment index and one-hot, fitted on all customers."""
    customers = _customers(spark, data_dir)
    out = standardize_encode(customers, customers, "c_acctbal", "c_mktsegment", "c_custkey")
    return out.withColumnRenamed("c_acctbal_z", "acctbal_z")
