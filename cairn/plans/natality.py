"""Birth-record jobs (``natality``): model preprocessing, features, sampling, a weight model."""

from __future__ import annotations

import uuid

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.hashing import stable_bucket, stable_bucket_sql
from cairn.operators import ml
from cairn.session import output_path, read_table
from cairn.sources import tables

PLURALITY_NAMES = ["Single(1)", "Twins(2)", "Triplets(3)", "Quadruplets(4)", "Quintuplets(5)"]


def _births(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "natality")


def kept_births(births: DataFrame) -> DataFrame:
    """Rows with positive weight, age, plurality, gestation and month (nulls fail)."""
    ok = F.lit(True)
    for c in ["weight_pounds", "mother_age", "plurality", "gestation_weeks", "month"]:
        ok = ok & F.coalesce(F.col(c) > 0, F.lit(False))
    return births.filter(ok)


def _bool_text(c: Column) -> Column:
    return F.when(c, "True").otherwise("False")


KEPT_SQL = """
kept AS (SELECT * FROM natality WHERE weight_pounds > 0 AND mother_age > 0 AND plurality > 0
         AND gestation_weeks > 0 AND month > 0)
"""

# ---------------------------------------------------------------- preprocess
def preprocess_frame(births: DataFrame) -> DataFrame:
    """Each kept birth twice: with ultrasound (sex, exact plurality) and without
    ('Unknown' sex, single or multiple); CSV text key and a month-hash split."""
    kept = kept_births(births)
    names = F.array(*[F.lit(n) for n in PLURALITY_NAMES])
    known = F.struct(F.col("weight_pounds"), _bool_text(F.col("is_male")).alias("is_male"),
                     F.col("mother_age"), F.element_at(names, F.col("plurality")).alias("plurality"),
                     F.col("gestation_weeks"))
    blind = F.struct(F.col("weight_pounds"), F.lit("Unknown").alias("is_male"), F.col("mother_age"),
                     F.when(F.col("plurality") == 1, "Single(1)").otherwise("Multiple(2+)").alias("plurality"),
                     F.col("gestation_weeks"))
    two = kept.select("year", "month", F.inline(F.array(known, blind)))
    csv = F.concat_ws(",", *[F.col(c).cast("string") for c in
                             ["weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks"]])
    split = F.when(stable_bucket(4, "year", "month") == 0, "eval").otherwise("train")
    return two.select("weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks",
                      F.sha2(csv, 224).alias("key"), split.alias("split"))


def natality_preprocess(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Training rows for the weight model, written as separate train and eval CSV file sets."""
    out = out or output_path(spark, "natality_csv", uuid.uuid4().hex)
    rows = preprocess_frame(_births(spark, data_dir))
    for split in ("train", "eval"):
        tables.write_files(rows.filter(F.col("split") == split).drop("split"), f"{out}/{split}", fmt="csv")
    return rows


# -------------------------------------------------------------- bucket cross
BUCKET_CROSS_SQL = "WITH " + KEPT_SQL + """,
b AS (SELECT weight_pounds, is_male, plurality,
             CAST(LEAST(GREATEST(floor(mother_age) - 14, 0), 31) AS INTEGER) AS age_bucket,
             CAST(LEAST(GREATEST(floor(gestation_weeks) - 16, 0), 31) AS INTEGER) AS gest_bucket FROM kept)
SELECT weight_pounds, age_bucket, gest_bucket,
       concat_ws('_', CASE WHEN is_male THEN 'True' ELSE 'False' END, CAST(plurality AS VARCHAR),
                 CAST(age_bucket AS VARCHAR), CAST(gest_bucket AS VARCHAR)) AS "cross",
       CAST(""" + stable_bucket_sql(1000, """concat_ws('_', CASE WHEN is_male THEN 'True' ELSE 'False' END,
                 CAST(plurality AS VARCHAR), CAST(age_bucket AS VARCHAR), CAST(gest_bucket AS VARCHAR))""") + """ AS INTEGER) AS cross_hash
FROM b
"""


def edge_count(c: Column, edges: list[int]) -> Column:
    """Number of ``edges`` that are <= the value (the bucket of a sorted edge list)."""
    return sum((F.when(c >= e, 1).otherwise(0) for e in edges), F.lit(0)).cast("int")


def feature_cross(cols: list[Column], n_buckets: int | None = None) -> tuple[Column, Column | None]:
    text = F.concat_ws("_", *[c.cast("string") for c in cols])
    return text, (stable_bucket(n_buckets, text) if n_buckets else None)


def natality_bucket_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketized mother age and gestation, crossed with sex and plurality, hashed to 1000."""
    kept = kept_births(_births(spark, data_dir))
    age = edge_count(F.col("mother_age"), list(range(15, 46)))
    gest = edge_count(F.col("gestation_weeks"), list(range(17, 48)))
    b = kept.select("weight_pounds", "is_male", "plurality", age.alias("age_bucket"), gest.alias("gest_bucket"))
    cross, hashed = feature_cross([_bool_text(F.col("is_male")), F.col("plurality"), F.col("age_bucket"),
                                   F.col("gest_bucket")], 1000)
    return b.select("weight_pounds", "age_bucket", "gest_bucket", cross.alias("cross"),
                    hashed.alias("cross_hash"))


# --------------------------------------------------------------------- sample
def natality_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42,
                    split: str | None = None) -> DataFrame:
    """Repeatable Bernoulli sample; with ``split`` it samples inside that preprocessing split.

    Each row is kept independently (equal rows too), by a hash of ``seed`` and
    its place in its file, so the result does not depend on how files are split.
    """
    births = _births(spark, data_dir)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    births = births.filter(F.shiftrightunsigned(place, 11) / float(1 << 53) < fraction)
    if split is not None:
        births = births.filter(F.when(stable_bucket(4, "year", "month") == 0, "eval")
                               .otherwise("train") == split)
    return births


# --------------------------------------------------------------- weight model
def natality_weight_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Random forest (100 trees, depth 5) for birth weight; RMSE and MAE per split."""
    model_path = model_path or output_path(spark, "natality_model", uuid.uuid4().hex)
    rows = preprocess_frame(_births(spark, data_dir)).persist()
    stages = [StringIndexer(inputCols=["is_male", "plurality"], outputCols=["_male", "_plur"],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=["_male", "mother_age", "_plur", "gestation_weeks"],
                              outputCol="features"),
              RandomForestRegressor(featuresCol="features", labelCol="weight_pounds", numTrees=100,
                                    maxDepth=5, seed=7)]
    model = ml.save_and_reload(ml.fit_pipeline(rows.filter(F.col("split") == "train"), stages), model_path)
    parts = [ml.regression_report(model.transform(rows.filter(F.col("split") == s)), s, "weight_pounds")
             for s in ("train", "eval")]
    out = parts[0].unionByName(parts[1])
    result = out.collect()
    rows.unpersist()
    return spark.createDataFrame(result, out.schema)
