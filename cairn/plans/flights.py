"""Airline on-time jobs over ``flight_records`` and the fixed ``airports`` table.

``airports`` is a fixed reference table (one row per airport code), so it is
the one side these jobs broadcast; every other join and aggregate is left to
the planner.  The corrected flights (UTC times, airport positions and
offsets) feed the feature, model and event-stream jobs.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.hashing import stable_bucket, stable_bucket_sql
from cairn.functions.timefn import add_day_if_before, local_to_utc, utc_offset_seconds
from cairn.operators import aggregate as agg
from cairn.operators import ml
from cairn.operators.quantile import quantile_boundaries
from cairn.operators.reshape import to_long_records
from cairn.operators.window import top_k_per_group
from cairn.session import output_path, read_table, stored, table_path, use_utc
from cairn.sources import tables
from cairn.streaming import runner

DEP_FIELDS = ["crs_dep_time", "dep_time", "wheels_off"]
ARR_FIELDS = ["wheels_on", "crs_arr_time", "arr_time"]
FLIGHT_COLUMNS = ["fl_date", "carrier", "fl_num", "origin", "dest", "crs_dep_time", "dep_time",
                  "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in", "crs_arr_time",
                  "arr_time", "arr_delay", "cancelled", "diverted", "distance"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "flight_records")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


# ------------------------------------------------------------ times to UTC
FLIGHTS_TO_UTC_SQL = """
WITH f AS (
  SELECT r.*, o.latitude AS dep_airport_lat, o.longitude AS dep_airport_lon, o.tz AS dtz,
         d.latitude AS arr_airport_lat, d.longitude AS arr_airport_lon, d.tz AS atz,
         timezone('UTC', timezone(o.tz, CAST(r.fl_date AS TIMESTAMP))) AS dmid,
         timezone('UTC', timezone(d.tz, CAST(r.fl_date AS TIMESTAMP))) AS amid
  FROM flight_records r JOIN airports o ON r.origin = o.airport JOIN airports d ON r.dest = d.airport),
t AS (
  SELECT *,
    dmid + to_minutes(CAST(TRY_CAST(NULLIF(trim(crs_dep_time), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(crs_dep_time), '') AS INT) % 100 AS BIGINT)) AS c_dep,
    dmid + to_minutes(CAST(TRY_CAST(NULLIF(trim(dep_time), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(dep_time), '') AS INT) % 100 AS BIGINT)) AS a_dep,
    dmid + to_minutes(CAST(TRY_CAST(NULLIF(trim(wheels_off), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(wheels_off), '') AS INT) % 100 AS BIGINT)) AS w_off,
    amid + to_minutes(CAST(TRY_CAST(NULLIF(trim(wheels_on), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(wheels_on), '') AS INT) % 100 AS BIGINT)) AS w_on,
    amid + to_minutes(CAST(TRY_CAST(NULLIF(trim(crs_arr_time), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(crs_arr_time), '') AS INT) % 100 AS BIGINT)) AS c_arr,
    amid + to_minutes(CAST(TRY_CAST(NULLIF(trim(arr_time), '') AS INT) // 100 * 60 + TRY_CAST(NULLIF(trim(arr_time), '') AS INT) % 100 AS BIGINT)) AS a_arr
  FROM f)
SELECT fl_date, carrier, fl_num, origin, dest, c_dep AS crs_dep_time, a_dep AS dep_time, dep_delay, taxi_out,
       CASE WHEN w_off < a_dep THEN w_off + INTERVAL 24 HOUR ELSE w_off END AS wheels_off,
       CASE WHEN w_on < a_dep THEN w_on + INTERVAL 24 HOUR ELSE w_on END AS wheels_on,
       taxi_in,
       CASE WHEN c_arr < a_dep THEN c_arr + INTERVAL 24 HOUR ELSE c_arr END AS crs_arr_time,
       CASE WHEN a_arr < a_dep THEN a_arr + INTERVAL 24 HOUR ELSE a_arr END AS arr_time,
       arr_delay, cancelled, diverted, distance, dep_airport_lat, dep_airport_lon,
       CAST(epoch(CAST(fl_date AS TIMESTAMP)) - epoch(dmid) AS DOUBLE) AS dep_airport_tzoffset,
       arr_airport_lat, arr_airport_lon,
       CAST(epoch(CAST(fl_date AS TIMESTAMP)) - epoch(amid) AS DOUBLE) AS arr_airport_tzoffset
FROM t
"""


def correct_times(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Local hhmm fields to UTC timestamps with airport positions and midnight offsets."""
    ap = F.broadcast(airports.select("airport", "latitude", "longitude", "tz"))
    dep = ap.select(F.col("airport").alias("origin"), F.col("latitude").alias("dep_airport_lat"),
                    F.col("longitude").alias("dep_airport_lon"), F.col("tz").alias("_dtz"))
    arr = ap.select(F.col("airport").alias("dest"), F.col("latitude").alias("arr_airport_lat"),
                    F.col("longitude").alias("arr_airport_lon"), F.col("tz").alias("_atz"))
    f = records.join(dep, "origin").join(arr, "dest")
    day = F.col("fl_date")
    cols: dict[str, Column] = {}
    for c in DEP_FIELDS:
        cols[c] = local_to_utc(day, F.col(c), F.col("_dtz"))
    for c in ARR_FIELDS:
        cols[c] = local_to_utc(day, F.col(c), F.col("_atz"))
    f = f.withColumns(cols)
    f = f.withColumns({c: add_day_if_before(F.col(c), F.col("dep_time"))
                       for c in ["wheels_off", "wheels_on", "crs_arr_time", "arr_time"]})
    f = f.withColumns({"dep_airport_tzoffset": utc_offset_seconds(day, F.col("_dtz")),
                       "arr_airport_tzoffset": utc_offset_seconds(day, F.col("_atz"))})
    return f.select(*FLIGHT_COLUMNS, "dep_airport_lat", "dep_airport_lon", "dep_airport_tzoffset",
                    "arr_airport_lat", "arr_airport_lon", "arr_airport_tzoffset")


def flights_to_utc(spark: SparkSession, data_dir: str, table: str = "flights_utc",
                   events_table: str = "flight_events") -> DataFrame:
    """Corrected flights, written as a table, with the stage events table beside it."""
    corrected = correct_times(_records(spark, data_dir), _airports(spark, data_dir))
    out = tables.write_table(corrected, table, mode="overwrite")
    tables.write_table(expand_events(out), events_table, mode="overwrite")
    return out


# ---------------------------------------------------------------- events
EVENT_COLUMNS = ["event", "event_time", *FLIGHT_COLUMNS]
_HIDDEN = {
    "departed": ["taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "arr_delay"],
    "wheelsoff": ["wheels_on", "taxi_in", "arr_time", "arr_delay"],
    "arrived": [],
}
_STAGE_TIME = {"departed": "dep_time", "wheelsoff": "wheels_off", "arrived": "arr_time"}

FLIGHT_EVENTS_SQL = "WITH u AS (" + FLIGHTS_TO_UTC_SQL + """)
SELECT 'departed' AS event, dep_time AS event_time, fl_date, carrier, fl_num, origin, dest, crs_dep_time,
       dep_time, dep_delay, NULL::DOUBLE AS taxi_out, NULL::TIMESTAMP AS wheels_off, NULL::TIMESTAMP AS wheels_on,
       NULL::DOUBLE AS taxi_in, crs_arr_time, NULL::TIMESTAMP AS arr_time, NULL::DOUBLE AS arr_delay,
       cancelled, diverted, distance FROM u WHERE dep_time IS NOT NULL
UNION ALL
SELECT 'wheelsoff', wheels_off, fl_date, carrier, fl_num, origin, dest, crs_dep_time, dep_time, dep_delay,
       taxi_out, wheels_off, NULL, NULL, crs_arr_time, NULL, NULL, cancelled, diverted, distance
FROM u WHERE wheels_off IS NOT NULL
UNION ALL
SELECT 'arrived', arr_time, fl_date, carrier, fl_num, origin, dest, crs_dep_time, dep_time, dep_delay,
       taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, cancelled, diverted, distance
FROM u WHERE arr_time IS NOT NULL
"""


def expand_events(flights: DataFrame) -> DataFrame:
    """One event per known stage; fields not yet known at a stage are null."""
    structs = []
    for stage, hidden in _HIDDEN.items():
        fields = [F.lit(stage).alias("event"), F.col(_STAGE_TIME[stage]).alias("event_time")]
        for c in FLIGHT_COLUMNS:
            v = F.lit(None).cast(flights.schema[c].dataType) if c in hidden else F.col(c)
            fields.append(v.alias(c))
        structs.append(F.struct(*fields))
    exploded = flights.select(F.inline(F.array(*structs)))
    return exploded.filter(F.col("event_time").isNotNull())


def flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected flight as departed, wheels-off and arrived events."""
    corrected = correct_times(_records(spark, data_dir), _airports(spark, data_dir))
    return expand_events(corrected)


# ------------------------------------------------------------- train days
TRAIN_DAYS_SQL = f"""
SELECT fl_date, {stable_bucket_sql(100, 'fl_date')} < 70 AS is_train_day
FROM (SELECT DISTINCT fl_date FROM flight_records WHERE fl_date IS NOT NULL)
"""


def on_train_day(share: int = 70) -> Column:
    """Whether a flight's date is a training day; the date alone decides, so no flight has to move for it."""
    return F.col("fl_date").isNotNull() & (stable_bucket(100, "fl_date") < share)


def train_days_frame(records: DataFrame, share: int = 70) -> DataFrame:
    days = records.select("fl_date").filter(F.col("fl_date").isNotNull()).distinct()
    return days.withColumn("is_train_day", on_train_day(share))


def flight_train_days(spark: SparkSession, data_dir: str, table: str = "flight_train_days") -> DataFrame:
    """About 70% of dates are training days, by a content hash of the date text."""
    return tables.write_table(train_days_frame(_records(spark, data_dir)), table, mode="overwrite")


# -------------------------------------------------------- delay features
DELAY_FEATURES_SQL = "WITH u AS (" + FLIGHTS_TO_UTC_SQL + "), d AS (" + TRAIN_DAYS_SQL + """),
k AS (SELECT u.*, CAST(hour(dep_time + to_seconds(CAST(dep_airport_tzoffset AS BIGINT))) AS INTEGER) AS local_hour,
             COALESCE(d.is_train_day, FALSE) AS is_train_day
      FROM u LEFT JOIN d USING (fl_date)
      WHERE cancelled IS DISTINCT FROM '1.00' AND diverted IS DISTINCT FROM '1.00'
        AND dep_delay IS NOT NULL AND taxi_out IS NOT NULL AND arr_delay IS NOT NULL),
m AS (SELECT origin, local_hour, AVG(dep_delay + taxi_out) AS avg_dep_delay FROM k WHERE is_train_day
      GROUP BY 1, 2)
SELECT fl_date, carrier, fl_num, origin, dest, local_hour, dep_delay, taxi_out, distance,
       COALESCE(m.avg_dep_delay, 0) AS avg_dep_delay,
       CAST(CASE WHEN arr_delay < 15 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS ontime, is_train_day
FROM k LEFT JOIN m USING (origin, local_hour)
"""


def delay_features_frame(corrected: DataFrame) -> DataFrame:
    usable = corrected.filter(
        ~F.coalesce(F.col("cancelled") == "1.00", F.lit(False))
        & ~F.coalesce(F.col("diverted") == "1.00", F.lit(False))
        & F.col("dep_delay").isNotNull() & F.col("taxi_out").isNotNull() & F.col("arr_delay").isNotNull())
    local = F.col("dep_time") + F.make_dt_interval(secs=F.col("dep_airport_tzoffset"))
    keyed = (usable.withColumn("is_train_day", on_train_day())
                   .withColumn("local_hour", F.hour(local).cast("int")))
    means = (keyed.filter("is_train_day").groupBy("origin", "local_hour")
                  .agg(F.avg(F.col("dep_delay") + F.col("taxi_out")).alias("avg_dep_delay")))
    out = keyed.join(means, ["origin", "local_hour"], "left")
    return out.select("fl_date", "carrier", "fl_num", "origin", "dest", "local_hour", "dep_delay",
                      "taxi_out", "distance",
                      F.coalesce("avg_dep_delay", F.lit(0.0)).alias("avg_dep_delay"),
                      F.when(F.col("arr_delay") < 15, 1.0).otherwise(0.0).alias("ontime"),
                      "is_train_day")


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_features_frame(correct_times(_records(spark, data_dir), _airports(spark, data_dir)))


def flight_delay_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Training rows with the train-day mean departure delay per origin and local hour."""
    out = out or output_path(spark, "flight_features", uuid.uuid4().hex)
    feats = stored(delay_features(spark, data_dir), "delay-features")
    tables.write_files(feats.filter("is_train_day"), f"{out}/train", fmt="csv", header="true")
    tables.write_files(feats.filter(~F.col("is_train_day")), f"{out}/eval", fmt="csv", header="true")
    return feats


# ------------------------------------------------------------ contingency
CONTINGENCY_SQL = """
SELECT COUNT(*) FILTER (WHERE dep_delay < 15 AND arr_delay < 15)::BIGINT AS true_positives,
       COUNT(*) FILTER (WHERE dep_delay < 15 AND arr_delay >= 15)::BIGINT AS false_positives,
       COUNT(*) FILTER (WHERE dep_delay >= 15 AND arr_delay < 15)::BIGINT AS false_negatives,
       COUNT(*) FILTER (WHERE dep_delay >= 15 AND arr_delay >= 15)::BIGINT AS true_negatives
FROM flight_records WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""


def flight_contingency(spark: SparkSession, data_dir: str, cut: float = 15) -> DataFrame:
    """2x2 counts for 'on time if the departure delay is under 15 minutes'."""
    f = _records(spark, data_dir).filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    return agg.contingency(f, F.col("dep_delay") < cut, F.col("arr_delay") < cut)


# ---------------------------------------------------------------- deciles
def flight_delay_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min and max with approximate deciles of distance and departure delay."""
    return quantile_boundaries(_records(spark, data_dir), ["distance", "dep_delay"], n=10)


# ---------------------------------------------------------- bayes thresholds
DIST_EDGES = [368, 575, 838, 1218]
DELAY_EDGES = list(range(11, 20))

BAYES_THRESHOLDS_SQL = "WITH d AS (" + TRAIN_DAYS_SQL + """),
f AS (SELECT r.* FROM flight_records r JOIN d USING (fl_date)
      WHERE d.is_train_day AND distance IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
b AS (SELECT CASE WHEN distance < 368 THEN 368 WHEN distance < 575 THEN 575 WHEN distance < 838 THEN 838
                  WHEN distance < 1218 THEN 1218 ELSE 9999 END AS distbin,
             CASE WHEN dep_delay < 11 THEN 11 WHEN dep_delay < 12 THEN 12 WHEN dep_delay < 13 THEN 13
                  WHEN dep_delay < 14 THEN 14 WHEN dep_delay < 15 THEN 15 WHEN dep_delay < 16 THEN 16
                  WHEN dep_delay < 17 THEN 17 WHEN dep_delay < 18 THEN 18 WHEN dep_delay < 19 THEN 19
                  ELSE 9999 END AS depdelaybin,
             arr_delay < 15 AS ontime FROM f),
g AS (SELECT distbin, depdelaybin, AVG(CASE WHEN ontime THEN 1.0 ELSE 0.0 END) AS share, COUNT(*) AS n
      FROM b GROUP BY 1, 2)
SELECT distbin AS dist, MIN(depdelaybin) AS depdelay FROM g WHERE n > 10 AND share < 0.7 GROUP BY 1
"""


def _bin(col: str, edges: list[int], top: int = 9999) -> Column:
    expr = None
    for e in edges:
        cond = F.col(col) < e
        expr = F.when(cond, F.lit(e)) if expr is None else expr.when(cond, F.lit(e))
    return expr.otherwise(F.lit(top))


def flight_bayes_thresholds(spark: SparkSession, data_dir: str, p: float = 0.7,
                            min_flights: int = 10) -> DataFrame:
    """Per distance bin, the smallest departure-delay bin whose on-time share falls below ``p``."""
    f = _records(spark, data_dir).filter(on_train_day() & F.col("distance").isNotNull()
                                         & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    binned = f.select(_bin("distance", DIST_EDGES).alias("distbin"),
                      _bin("dep_delay", DELAY_EDGES).alias("depdelaybin"),
                      (F.col("arr_delay") < 15).cast("double").alias("ontime"))
    g = binned.groupBy("distbin", "depdelaybin").agg(F.avg("ontime").alias("share"),
                                                     F.count(F.lit(1)).alias("n"))
    kept = g.filter((F.col("n") > min_flights) & (F.col("share") < p))
    return kept.groupBy(F.col("distbin").alias("dist")).agg(F.min("depdelaybin").alias("depdelay"))


# ------------------------------------------------------------ delay moments
DELAY_MOMENTS_SQL = """
SELECT dep_delay, AVG(arr_delay) AS arrival_delay, stddev_samp(arr_delay) AS stddev_arrival_delay,
       COUNT(*)::BIGINT AS numflights, AVG(arr_delay) + 0.52 * stddev_samp(arr_delay) AS arr_delay_p70
FROM flight_records WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dep_delay HAVING COUNT(*) > 370
"""


def flight_delay_moments(spark: SparkSession, data_dir: str, min_count: int = 370) -> DataFrame:
    """Mean and spread of arrival delay per departure delay, with mean + 0.52 sd as a 70th percentile."""
    f = _records(spark, data_dir).filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    m = agg.moments(f, "arr_delay", ["dep_delay"], min_count=min_count)
    return m.select("dep_delay", F.col("mean").alias("arrival_delay"),
                    F.col("stddev").alias("stddev_arrival_delay"), F.col("count").alias("numflights"),
                    (F.col("mean") + 0.52 * F.col("stddev")).alias("arr_delay_p70"))


# --------------------------------------------------- busiest airport delays
BUSIEST_AIRPORT_DELAYS_SQL = """
WITH f AS (SELECT * FROM flight_records WHERE cancelled IS DISTINCT FROM '1.00'),
dep AS (SELECT fl_date, carrier, origin AS airport, COUNT(*) AS d FROM f GROUP BY 1, 2, 3),
arr AS (SELECT fl_date, carrier, dest AS airport, COUNT(*) AS a, AVG(dep_delay) AS mean_dep_delay,
               AVG(arr_delay) AS mean_arr_delay FROM f GROUP BY 1, 2, 3),
t AS (SELECT fl_date, carrier, airport, d + a AS traffic, mean_dep_delay, mean_arr_delay,
             row_number() OVER (PARTITION BY fl_date, carrier ORDER BY d + a DESC, airport) AS rn
      FROM dep JOIN arr USING (fl_date, carrier, airport))
SELECT fl_date, carrier, airport, traffic::BIGINT AS traffic, mean_dep_delay, mean_arr_delay FROM t WHERE rn <= 10
"""


def flight_busiest_airport_delays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day and carrier, mean delays of arrivals at its ``k`` busiest airports."""
    f = _records(spark, data_dir).filter(~F.coalesce(F.col("cancelled") == "1.00", F.lit(False)))
    dep = f.groupBy("fl_date", "carrier", F.col("origin").alias("airport")).agg(
        F.count(F.lit(1)).alias("_d"))
    arr = f.groupBy("fl_date", "carrier", F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("_a"), F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg("arr_delay").alias("mean_arr_delay"))
    both = dep.join(arr, ["fl_date", "carrier", "airport"], "inner").withColumn(
        "traffic", F.col("_d") + F.col("_a"))
    top = top_k_per_group(both, ["fl_date", "carrier"], [F.desc("traffic"), F.asc("airport")], k)
    return top.select("fl_date", "carrier", "airport", "traffic", "mean_dep_delay", "mean_arr_delay")


# --------------------------------------------------------------- slope fit
DELAY_SLOPE_SQL = "WITH d AS (" + TRAIN_DAYS_SQL + """),
f AS (SELECT r.dep_delay, r.arr_delay, CASE WHEN d.is_train_day THEN 'train' ELSE 'eval' END AS split
      FROM flight_records r LEFT JOIN d USING (fl_date)
      WHERE r.dep_delay IS NOT NULL AND r.arr_delay IS NOT NULL),
a AS (SELECT SUM(dep_delay * arr_delay) / SUM(dep_delay * dep_delay) AS alpha FROM f WHERE split = 'train')
SELECT split, ANY_VALUE(alpha) AS alpha, COUNT(*)::BIGINT AS n,
       sqrt(AVG((arr_delay - alpha * dep_delay) * (arr_delay - alpha * dep_delay))) AS rmse
FROM f, a GROUP BY split
"""


def flight_delay_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay as a multiple of departure delay fitted on train days; RMSE per split."""
    f = (_records(spark, data_dir).filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
                                  .withColumn("split", F.when(on_train_day(), "train").otherwise("eval")))
    x, y = F.col("dep_delay"), F.col("arr_delay")
    alpha = f.filter(F.col("split") == "train").agg(F.sum(x * y) / F.sum(x * x)).scalar()
    scored = f.withColumn("alpha", alpha)
    resid = y - F.col("alpha") * x
    return scored.groupBy("split").agg(F.first("alpha").alias("alpha"), F.count(F.lit(1)).alias("n"),
                                       F.sqrt(F.avg(resid * resid)).alias("rmse"))


# ---------------------------------------------------------- daily late share
DAILY_LATE_SHARE_SQL = """
SELECT fl_date, carrier, COUNT(arr_delay)::BIGINT AS n,
       CASE WHEN COUNT(arr_delay) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE arr_delay >= 15) / COUNT(arr_delay) END AS late_share,
       AVG(CASE WHEN taxi_out + taxi_in <> 0 THEN taxi_out / (taxi_out + taxi_in) END) AS mean_taxi_ratio
FROM flight_records GROUP BY 1, 2
"""


def flight_daily_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and carrier, the share of flights arriving 15+ minutes late and the mean taxi ratio."""
    f = _records(spark, data_dir)
    ratio = F.try_divide(F.col("taxi_out"), F.col("taxi_out") + F.col("taxi_in"))
    return f.groupBy("fl_date", "carrier").agg(
        F.count("arr_delay").alias("n"),
        F.try_divide(F.count_if(F.col("arr_delay") >= 15), F.count("arr_delay")).alias("late_share"),
        F.avg(ratio).alias("mean_taxi_ratio"))


# ------------------------------------------------------------- classifier
HIDDEN_LAYERS = [8, 4]
CLASSIFIER_FEATURES = ["dep_delay", "taxi_out", "distance", "avg_dep_delay"]


def _classifier_stages(features: list[str], kind: str = "logistic"):
    imputed = [f"{c}_f" for c in features]
    ready = [Imputer(inputCols=features, outputCols=imputed, strategy="mean"),
             VectorAssembler(inputCols=imputed, outputCol="_raw" if kind == "neural" else "features")]
    if kind == "neural":
        return [*ready, StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
                MultilayerPerceptronClassifier(featuresCol="features", labelCol="ontime", maxIter=100, seed=5,
                                               layers=[len(features), *HIDDEN_LAYERS, 2])]
    return [*ready, LogisticRegression(featuresCol="features", labelCol="ontime", maxIter=50)]


def evaluated_classifier(feats: DataFrame, model_path: str, kind: str = "logistic", threshold: float = 0.7,
                         balanced: bool = False) -> DataFrame:
    """An on-time model of one ``kind``, trained on train days, saved, reloaded and evaluated at ``threshold``.

    ``balanced`` gives late and on-time flights the same total weight in training.
    """
    feats = feats.persist()
    train = feats.filter("is_train_day")
    fitted = ml.balanced_rows(train, "ontime", ["fl_date", "carrier", "fl_num", "origin"]) if balanced else train
    model = ml.save_and_reload(ml.fit_pipeline(fitted, _classifier_stages(CLASSIFIER_FEATURES, kind)), model_path)
    reports = []
    for split, part in [("train", train), ("eval", feats.filter(~F.col("is_train_day")))]:
        scored = ml.positive_probability(model.transform(part))
        reports.append(ml.threshold_report(scored, split, "ontime", threshold=threshold))
    out = reports[0].unionByName(reports[1])
    rows = out.collect()
    feats.unpersist()
    return feats.sparkSession.createDataFrame(rows, out.schema)


def flight_ontime_classifier(spark: SparkSession, data_dir: str, threshold: float = 0.7,
                             model_path: str | None = None) -> DataFrame:
    """Logistic on-time model evaluated per split."""
    return evaluated_classifier(delay_features(spark, data_dir),
                                model_path or output_path(spark, "flight_model", uuid.uuid4().hex), threshold=threshold)


def flight_neural_classifier(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                             model_path: str | None = None) -> DataFrame:
    """A multilayer perceptron for on-time arrival that weighs late and on-time flights alike, evaluated per split."""
    return evaluated_classifier(delay_features(spark, data_dir),
                                model_path or output_path(spark, "flight_network", uuid.uuid4().hex), "neural",
                                threshold, balanced=True)


# ------------------------------------------------------- stream scoring
def departure_means(features: DataFrame) -> DataFrame:
    """The historical mean departure delay per origin and local hour that the features carry."""
    return features.groupBy("origin", "local_hour").agg(F.first("avg_dep_delay").alias("avg_dep_delay"))


def with_departure_means(events: DataFrame, airports: DataFrame, means: DataFrame) -> DataFrame:
    """Adds ``avg_dep_delay`` of the event's origin and local departure hour, null where there is none."""
    zones = F.broadcast(airports.select(F.col("airport").alias("origin"), F.col("tz").alias("_tz")))
    offset = utc_offset_seconds(F.col("fl_date"), F.col("_tz"))
    local = F.col("dep_time") + F.make_dt_interval(secs=offset)
    return (events.join(zones, "origin", "left").withColumn("local_hour", F.hour(local).cast("int"))
                  .join(means, ["origin", "local_hour"], "left").select(*events.columns, "avg_dep_delay"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight events as a stream of the records."""
    use_utc(spark)
    records = runner.read_stream(spark, table_path(data_dir, "flight_records"))
    return expand_events(correct_times(records, _airports(spark, data_dir)))


def flight_stream_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Scores the flight event stream in micro-batches and appends the scores to a table.

    Cancelled or diverted flights score -1, arrived events their true label,
    other events the on-time probability from the fields known at that stage
    (unknown fields are imputed with training means inside the saved model).
    A batch that is retried replaces its own scores.
    """
    run_dir = run_dir or output_path(spark, "flight_stream", uuid.uuid4().hex)
    feats = delay_features(spark, data_dir)
    model = ml.save_and_reload(ml.fit_pipeline(feats.filter("is_train_day"),
                                               _classifier_stages(CLASSIFIER_FEATURES)),
                               f"{run_dir}/model")
    means, airports = stored(departure_means(feats), "departure-means"), _airports(spark, data_dir)

    def score(batch: DataFrame) -> DataFrame:
        scored = ml.positive_probability(model.transform(with_departure_means(batch, airports, means)))
        bad = (F.coalesce(F.col("cancelled") == "1.00", F.lit(False))
               | F.coalesce(F.col("diverted") == "1.00", F.lit(False)))
        label = F.when(F.col("arr_delay") < 15, 1.0).otherwise(0.0)
        ontime = (F.when(bad, F.lit(-1.0)).when(F.col("event") == "arrived", label)
                   .otherwise(F.col("p")))
        return scored.select("event", "event_time", "fl_date", "carrier", "fl_num", "origin", ontime.alias("ontime"))

    runner.await_all(runner.start_batch_log(read_events(spark, data_dir), score, f"{run_dir}/scored",
                                            f"{run_dir}/_chk", trigger))
    return spark.read.parquet(f"{run_dir}/scored").drop("batch_id")


# ----------------------------------------------------------- long records
DELAY_LIMITS = (-10, 10, 20)


def delay_range(minutes: Column) -> Column:
    """The range between two of ``DELAY_LIMITS`` that a delay lies in, lower end included; null stays null."""
    inner = [f"{low} to {high}" for low, high in zip(DELAY_LIMITS, DELAY_LIMITS[1:])]
    names = [f"below {DELAY_LIMITS[0]}", *inner, f"{DELAY_LIMITS[-1]} or more"]
    passed = sum((minutes >= limit).cast("int") for limit in DELAY_LIMITS)
    return F.get(F.array(*map(F.lit, names)), passed)


def flight_long_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight and measure, with delays as ranges; values that are no numbers are left out."""
    number = {c: F.col(c).try_cast("double") for c in ("dep_delay", "arr_delay", "taxi_out", "taxi_in", "distance")}
    readings = {c: delay_range(v) if c.endswith("delay") else v for c, v in number.items()}
    return to_long_records(_records(spark, data_dir), ["fl_date", "carrier", "fl_num", "origin", "dest"], readings,
                           name="measure", value="reading")
