"""Trained models clear the quality floors of their jobs; scoring from tables equals the model."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
from pyspark.sql import functions as F
from cairn.plans import  flights, natality, quality, taxi


def _by_split(df):
    return {r["split"]: r for r in df.collect()}


def test_flight_classifier_floor(spark, small):
    out = _by_split(flights.flight_ontime_classifier(spark, small))
    feats = flights.delay_features(spark, small)
    rate = feats.filter("is_train_day").agg(F.avg("ontime")).first()[0]
    base = feats.filter(~F.col("is_train_day")).agg(F.sqrt(F.avg((F.col("ontime") - rate) ** 2))).first()[0]
    assert out["eval"]["auc"] >= 0.8
    assert out["eval"]["rmse"] < base


def test_quality_classifier_floor(spark, small):
    scored = quality.scored_documents(spark, small)
    out = _by_split(quality.doc_quality_classifier(spark, small))
    rate = scored.filter(F.col("split") == "train").agg(F.avg("label")).first()[0]
    y = F.col("label")
    base = scored.filter(F.col("split") == "eval").agg(
        F.avg(-(y * math.log(rate) + (1 - y) * math.log(1 - rate)))).first()[0]
    assert out["eval"]["log_loss"] <= base + 1e-9
    assert out["train"]["n"] + out["eval"]["n"] == scored.count()


def test_roc_points_are_monotone(spark, small):
    pts = sorted(quality.doc_roc_curve(spark, small).collect(), key=lambda r: r["threshold"])
    assert len(pts) == 101
    assert pts[0]["tpr"] == 1.0 and pts[0]["fpr"] == 1.0
    for a, b in zip(pts, pts[1:]):
        assert a["tpr"] >= b["tpr"] and a["fpr"] >= b["fpr"]


def test_sliced_metrics_counts(spark, small):
    rows = quality.doc_sliced_metrics(spark, small).collect()
    total = [r for r in rows if r["slice_name"] == "all"][0]
    for name in ("lang", "source"):
        assert sum(r["n"] for r in rows if r["slice_name"] == name) == total["n"]


def test_fare_model_floor(spark, small):
    out = _by_split(taxi.taxi_fare_model(spark, small))
    feats = taxi.trip_features_frame(taxi.trips_frame(spark.read.parquet(f"{small}/taxi_points.parquet")))
    from cairn.functions.hashing import stable_bucket
    feats = feats.withColumn("_s", stable_bucket(10, "ride_id") < 8)
    mean = feats.filter("_s").agg(F.avg("total_fare")).first()[0]
    base = feats.filter(~F.col("_s")).agg(F.sqrt(F.avg((F.col("total_fare") - mean) ** 2))).first()[0]
    assert out["eval"]["rmse"] < base


def test_weight_model_floor(spark, small):
    out = _by_split(natality.natality_weight_model(spark, small))
    rows = natality.preprocess_frame(spark.read.parquet(f"{small}/natality.parquet"))
    mean = rows.filter(F.col("split") == "train").agg(F.avg("weight_pounds")).first()[0]
    base = rows.filter(F.col("split") == "eval").agg(
        F.sqrt(F.avg((F.col("weight_pounds") - mean) ** 2))).first()[0]
    assert out["eval"]["rmse"] <= 0.9 * base


def test_neural_classifier_weighs_classes_alike(spark, small):
    out = _by_split(flights.flight_neural_classifier(spark, small))
    assert out["eval"]["auc"] >= 0.8
    feats = flights.delay_features(spark, small).filter(~F.col("is_train_day"))
    late = feats.agg(F.avg(1 - F.col("ontime"))).first()[0]
    # Late flights are rarer, but predicted late ones are mostly late.
    assert out["eval"]["frac_correct_late"] > max(0.5, late)
