"""Taxi ride jobs over position messages (``taxi_points``): trips, stream windows with
late data and early firings, trip features and a fare model.

Event time is ``event_ts``; messages arrive in ``publish_ts`` order and some
are redelivered copies.  Stream jobs replay the table through a file source
and keep their results in update logs read back at the end.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.hashing import stable_bucket
from cairn.operators import ml
from cairn.operators.join import asof_join
from cairn.session import output_path, read_table, table_path, use_utc
from cairn.streaming import runner
from cairn.streaming.windows import sliding_total, tumbling_count, watermarked


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "taxi_points")


# ------------------------------------------------------------------- trips
TRIPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM taxi_points),
pu AS (SELECT ride_id, arg_min(event_ts, point_idx) AS pickup_datetime, arg_min(latitude, point_idx) AS pickup_latitude,
              arg_min(longitude, point_idx) AS pickup_longitude, arg_min(passenger_count, point_idx) AS passenger_count
       FROM p WHERE ride_status = 'pickup' GROUP BY ride_id),
dr AS (SELECT ride_id, arg_max(event_ts, point_idx) AS dropoff_datetime, arg_max(latitude, point_idx) AS dropoff_latitude,
              arg_max(longitude, point_idx) AS dropoff_longitude, arg_max(meter_reading, point_idx) AS fare_amount
       FROM p WHERE ride_status = 'dropoff' GROUP BY ride_id),
n AS (SELECT ride_id, COUNT(DISTINCT point_idx) AS n_points FROM p GROUP BY ride_id)
SELECT ride_id, CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, fare_amount, passenger_count,
       n_points::BIGINT AS n_points
FROM pu JOIN dr USING (ride_id) JOIN n USING (ride_id)
"""


def trips_frame(points: DataFrame) -> DataFrame:
    """One row per ride with both a pickup and a dropoff message.

    Per ride the smallest-index pickup and largest-index dropoff are chosen
    with ``min_by`` / ``max_by`` aggregates; exact redelivered copies do not
    change either, and the distinct point count ignores them.
    """
    pickup = F.struct(F.col("event_ts").alias("t"), "latitude", "longitude", "passenger_count")
    drop = F.struct(F.col("event_ts").alias("t"), "latitude", "longitude", "meter_reading")
    is_pu = F.col("ride_status") == "pickup"
    is_do = F.col("ride_status") == "dropoff"
    g = points.groupBy("ride_id").agg(
        F.min_by(F.when(is_pu, pickup), F.when(is_pu, F.col("point_idx"))).alias("pu"),
        F.max_by(F.when(is_do, drop), F.when(is_do, F.col("point_idx"))).alias("do"),
        F.count_distinct("point_idx").alias("n_points"))
    g = g.filter(F.col("pu").isNotNull() & F.col("do").isNotNull())
    return g.select("ride_id", F.col("pu.t").alias("pickup_datetime"), F.col("do.t").alias("dropoff_datetime"),
                    F.col("pu.latitude").alias("pickup_latitude"), F.col("pu.longitude").alias("pickup_longitude"),
                    F.col("do.latitude").alias("dropoff_latitude"), F.col("do.longitude").alias("dropoff_longitude"),
                    F.col("do.meter_reading").alias("fare_amount"), F.col("pu.passenger_count").alias("passenger_count"),
                    "n_points")


def taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips from ride position messages."""
    return trips_frame(_points(spark, data_dir))


# ------------------------------------------------------------ trip features
TRIP_FEATURES_SQL = "WITH t AS (" + TRIPS_SQL + """)
SELECT ride_id, fare_amount AS total_fare,
       CAST((dayofweek(pickup_datetime) + 1) * 24 + hour(pickup_datetime) AS INTEGER) AS dayhour,
       pickup_latitude, pickup_longitude, dropoff_latitude - pickup_latitude AS dlat,
       dropoff_longitude - pickup_longitude AS dlon,
       sqrt((dropoff_latitude - pickup_latitude) ** 2 + (dropoff_longitude - pickup_longitude) ** 2) AS euclidean,
       passenger_count
FROM t
WHERE fare_amount >= 2.5 AND fare_amount < 200 AND passenger_count > 0
  AND pickup_longitude > -78 AND pickup_longitude < -70 AND dropoff_longitude > -78 AND dropoff_longitude < -70
  AND pickup_latitude > 37 AND pickup_latitude < 45 AND dropoff_latitude > 37 AND dropoff_latitude < 45
  AND sqrt((dropoff_latitude - pickup_latitude) ** 2 + (dropoff_longitude - pickup_longitude) ** 2) > 0
"""


def trip_features_frame(trips: DataFrame, *more: Column) -> DataFrame:
    """Validity filter and fare-model features of completed trips, with ``more`` columns if asked for."""
    dlat = F.col("dropoff_latitude") - F.col("pickup_latitude")
    dlon = F.col("dropoff_longitude") - F.col("pickup_longitude")
    euclid = F.sqrt(dlat * dlat + dlon * dlon)

    def inside(c: str, lo: float, hi: float):
        return (F.col(c) > lo) & (F.col(c) < hi)

    ok = ((F.col("fare_amount") >= 2.5) & (F.col("fare_amount") < 200)
          & (F.col("passenger_count") > 0)
          & inside("pickup_longitude", -78, -70) & inside("dropoff_longitude", -78, -70)
          & inside("pickup_latitude", 37, 45) & inside("dropoff_latitude", 37, 45) & (euclid > 0))
    dayhour = F.dayofweek("pickup_datetime") * 24 + F.hour("pickup_datetime")
    return trips.filter(ok).select(
        "ride_id", F.col("fare_amount").alias("total_fare"), dayhour.cast("int").alias("dayhour"),
        "pickup_latitude", "pickup_longitude", dlat.alias("dlat"), dlon.alias("dlon"),
        euclid.alias("euclidean"), "passenger_count", *more)


def taxi_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_features_frame(trips_frame(_points(spark, data_dir)))


# ----------------------------------------------------------------- fare model
def taxi_fare_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fare regression on trip features and duration; saved, reloaded and scored on the
    held-out 20% of rides."""
    model_path = model_path or output_path(spark, "taxi_fare_model", uuid.uuid4().hex)
    duration = F.unix_micros(F.col("dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    feats = trip_features_frame(trips_frame(_points(spark, data_dir)), (duration / 1e6).alias("duration"))
    feats = feats.withColumn("_split", F.when(stable_bucket(10, "ride_id") < 8, "train").otherwise("eval"))
    feats = feats.withColumn("passenger_count", F.col("passenger_count").cast("double")).persist()
    # The day-hour code is a category of up to 168 values; the penalty leaves out those that tell nothing.
    stages = [StringIndexer(inputCol="dayhour", outputCol="_index", handleInvalid="keep"),
              OneHotEncoder(inputCol="_index", outputCol="_dayhour", handleInvalid="keep"),
              VectorAssembler(inputCols=["_dayhour", "pickup_latitude", "pickup_longitude", "dlat", "dlon",
                                         "euclidean", "passenger_count", "duration"], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="total_fare", regParam=0.2, elasticNetParam=1.0)]
    train = feats.filter(F.col("_split") == "train")
    model = ml.save_and_reload(ml.fit_pipeline(train, stages), model_path)
    parts = []
    for split in ("train", "eval"):
        scored = model.transform(feats.filter(F.col("_split") == split))
        parts.append(ml.regression_report(scored, split, "total_fare", log_ratio=True))
    out = parts[0].unionByName(parts[1])
    rows = out.collect()
    feats.unpersist()
    return spark.createDataFrame(rows, out.schema)


# --------------------------------------------------------- last five minutes
LAST_5MIN_SQL = """
WITH w AS (SELECT t.event_ts, to_timestamp(floor(epoch(t.event_ts) / 15) * 15 - k * 15) AS ws
           FROM taxi_points t, range(0, 20) AS r(k))
SELECT CAST(ws AS TIMESTAMP) AS window_start, CAST(ws + INTERVAL 300 SECOND AS TIMESTAMP) AS window_end,
       COUNT(*)::BIGINT AS trips_last_5min FROM w GROUP BY ws
"""


def taxi_trips_last_5min(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Messages per 5-minute window sliding every 15 s, streamed.

    Each batch appends its own counts to the results table; a window's count is
    their sum, so late messages are never lost.
    """
    use_utc(spark)
    stream = runner.read_stream(spark, table_path(data_dir, "taxi_points"))
    return last_5min_stream(stream, run_dir or output_path(spark, "taxi_last_5min", uuid.uuid4().hex), trigger)


def last_5min_stream(stream: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    q = runner.start_batch_log(stream, _last_5min, f"{run_dir}/windows", f"{run_dir}/_chk", trigger)
    runner.await_all(q)
    return runner.final_from_log(stream.sparkSession, f"{run_dir}/windows", ["window_start", "window_end"],
                                 ["trips_last_5min"], how="sum")


def _last_5min(points: DataFrame) -> DataFrame:
    return sliding_total(points, "event_ts", "300 seconds", "15 seconds", name="trips_last_5min")


# ------------------------------------------------------- pickups, lateness
def taxi_pickups_with_lateness(spark: SparkSession, data_dir: str, lateness: str = "60 seconds",
                               window: str = "60 seconds", run_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Pickups per 60 s of event time, accepting rows up to 60 s after their window closes.

    Update mode emits the on-time count and then a corrected total for each
    accepted late row; rows behind the watermark (window end + lateness at or
    before the largest event time seen in earlier batches) are dropped.
    """
    use_utc(spark)
    run_dir = run_dir or output_path(spark, "taxi_pickups", uuid.uuid4().hex)
    stream = runner.read_stream(spark, table_path(data_dir, "taxi_points"),
                                max_files_per_trigger=max_files_per_trigger)
    return pickups_with_lateness_stream(stream, run_dir, lateness, window, trigger)


def pickups_with_lateness_stream(stream: DataFrame, run_dir: str, lateness: str = "60 seconds",
                                 window: str = "60 seconds", trigger: dict | None = None) -> DataFrame:
    spark = stream.sparkSession
    pickups = watermarked(stream.filter(F.col("ride_status") == "pickup"), "event_ts", lateness)
    counts = tumbling_count(pickups, "event_ts", window, name="pickups")
    q = runner.start_update_log(counts, f"{run_dir}/counts", f"{run_dir}/_chk", trigger=trigger)
    runner.await_all(q)
    return runner.final_from_log(spark, f"{run_dir}/counts", ["window_start", "window_end"], ["pickups"])


PICKUPS_SQL = """
SELECT CAST(time_bucket(INTERVAL 60 second, event_ts) AS TIMESTAMP) AS window_start,
       CAST(time_bucket(INTERVAL 60 second, event_ts) + INTERVAL 60 SECOND AS TIMESTAMP) AS window_end,
       COUNT(*)::BIGINT AS pickups
FROM taxi_points WHERE ride_status = 'pickup' GROUP BY 1, 2
"""


# ------------------------------------------------------------ trigger panes
TRIGGER_PANES_SQL = """
SELECT CAST(time_bucket(INTERVAL 60 second, event_ts) AS TIMESTAMP) AS window_start,
       COUNT(*)::BIGINT AS final_accumulating, COUNT(*)::BIGINT AS discarding_sum
FROM taxi_points GROUP BY 1
"""


def taxi_trigger_panes(spark: SparkSession, data_dir: str, every: str = "10 seconds",
                       run_dir: str | None = None) -> DataFrame:
    """Early per-minute counts on a processing-time timer, accumulating and discarding."""
    use_utc(spark)
    stream = runner.read_stream(spark, table_path(data_dir, "taxi_points"))
    return trigger_panes_stream(stream, run_dir or output_path(spark, "taxi_panes", uuid.uuid4().hex), every)


def trigger_panes_stream(stream: DataFrame, run_dir: str, every: str = "10 seconds") -> DataFrame:
    """Fires results each ``every`` of processing time until all that has arrived is counted.

    The accumulating branch emits running totals of the windows that changed
    since the last firing; its state is one row per minute of event time and
    needs no watermark.  The discarding branch emits only what is new.
    """
    spark = stream.sparkSession
    firing = {"processingTime": every}

    def counts(points: DataFrame) -> DataFrame:
        return tumbling_count(points, "event_ts", "60 seconds").select("window_start", "n")

    runner.drain(
        runner.start_update_log(counts(stream), f"{run_dir}/acc", f"{run_dir}/_chk/acc", trigger=firing),
        runner.start_batch_log(stream, counts, f"{run_dir}/disc", f"{run_dir}/_chk/disc", firing))
    final_acc = runner.final_from_log(spark, f"{run_dir}/acc", ["window_start"], ["n"], how="max")
    disc = runner.final_from_log(spark, f"{run_dir}/disc", ["window_start"], ["n"], how="sum")
    return (final_acc.withColumnRenamed("n", "final_accumulating")
                     .join(disc.withColumnRenamed("n", "discarding_sum"), "window_start", "full"))


# -------------------------------------------------------- latest traffic
LATEST_TRAFFIC_SQL = "WITH t AS (" + TRIPS_SQL + "), w AS (" + LAST_5MIN_SQL + """)
SELECT t.ride_id, t.pickup_datetime,
       (SELECT arg_max(w.trips_last_5min, w.window_end) FROM w WHERE w.window_end <= t.pickup_datetime) AS trips_last_5min
FROM t
"""


def taxi_latest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip request with the newest 5-minute traffic count known at its pickup time."""
    points = _points(spark, data_dir)
    trips = trips_frame(points).select("ride_id", "pickup_datetime")
    return asof_join(trips, _last_5min(points), "pickup_datetime", "window_end", "trips_last_5min")
