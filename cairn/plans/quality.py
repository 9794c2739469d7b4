"""Document quality model: train on labelled documents, evaluate on held-out ones,
and report ROC points and per-slice metrics of the held-out scores."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.hashing import stable_bucket
from cairn.operators import ml
from cairn.session import output_path, read_table

TEXT_FEATURES = 1 << 12


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    joined = docs.join(labels, "doc_id").filter(F.col("label").isNotNull())
    split = F.when(stable_bucket(10, "doc_id") < 8, "train").otherwise("eval")
    return joined.withColumn("split", split).withColumn("text", F.coalesce("text", F.lit("")))


# Character-class shares and length of the text: junk, shouting and markup move them.
TEXT_STATS_SQL = """
SELECT *,
       length(regexp_replace(text, '[^A-Za-z]', '')) / greatest(length(text), 1) AS letter_share,
       length(regexp_replace(text, '[^A-Z]', '')) / greatest(length(text), 1) AS upper_share,
       length(regexp_replace(text, '[^0-9]', '')) / greatest(length(text), 1) AS digit_share,
       length(regexp_replace(text, '[^ ]', '')) / greatest(length(text), 1) AS space_share,
       ln(1 + length(text)) AS log_len
FROM __THIS__
"""
TEXT_STATS = ["letter_share", "upper_share", "digit_share", "space_share", "log_len"]


def text_classifier_stages(features: int = TEXT_FEATURES, with_terms: bool = False):
    """Text statistics (and optionally hashed term counts) -> logistic regression.

    Every stage is part of the saved pipeline, so scoring repeats the same
    preprocessing.
    """
    stages = [SQLTransformer(statement=TEXT_STATS_SQL)]
    inputs = list(TEXT_STATS)
    if with_terms:
        stages += [RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"(?U)[\w']+", gaps=False),
                   HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
                   IDF(inputCol="_tf", outputCol="_idf")]
        inputs.append("_idf")
    stages += [VectorAssembler(inputCols=inputs, outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)]
    return stages


def scored_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Labelled documents of both splits with the probability ``p`` of the saved, reloaded model."""
    model_path = model_path or output_path(spark, "quality_model", uuid.uuid4().hex)
    data = _labelled(spark, data_dir).persist()
    model = ml.save_and_reload(ml.fit_pipeline(data.filter(F.col("split") == "train"),
                                               text_classifier_stages()), model_path)
    scored = ml.positive_probability(model.transform(data))
    return scored.select("doc_id", "lang", "source", "split", "label", "p")


def doc_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, positives, AUC, log loss and accuracy at 0.5 per split."""
    scored = scored_documents(spark, data_dir).persist()
    parts = [ml.classifier_report(scored.filter(F.col("split") == s), s, "label") for s in ("train", "eval")]
    out = parts[0].unionByName(parts[1])
    rows = out.collect()
    scored.unpersist()
    return spark.createDataFrame(rows, out.schema)


def doc_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rates of held-out scores at thresholds 0.00 to 1.00."""
    scored = scored_documents(spark, data_dir).filter(F.col("split") == "eval")
    return ml.roc_points(scored, "label")


def doc_sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics overall, per language and per source."""
    scored = scored_documents(spark, data_dir).filter(F.col("split") == "eval")
    return ml.sliced_metrics(scored, ["lang", "source"], "label")
