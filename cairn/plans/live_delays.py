"""Live flight events enriched with historical departure delays and recent arrival delays.

Every batch of events adds its delays to a table of partial sums, one row per
airport and time slot.  The mean over any window before an event is a sum of
slots, so neither the events nor their order need to be kept in memory, and an
event that arrives late still counts in every window it belongs to.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import flights
from cairn.session import output_path, read_table, stored
from cairn.streaming import runner

OWN_COLUMNS = ["event", "event_time", "fl_date", "carrier", "fl_num", "origin", "dest", "dep_delay", "arr_delay"]
SUMS = ["arr_total", "arr_n", "dep_total", "dep_n", "num_flights"]

LIVE_DELAYS_SQL = "WITH e AS (" + flights.FLIGHT_EVENTS_SQL + "), f AS (" + flights.DELAY_FEATURES_SQL + """),
h AS (SELECT DISTINCT origin, local_hour, avg_dep_delay FROM f),
x AS (SELECT e.*, time_bucket(INTERVAL 5 minute, event_time) AS upto,
             CAST(hour(dep_time + to_seconds(CAST(epoch(CAST(fl_date AS TIMESTAMP))
                  - epoch(timezone('UTC', timezone(a.tz, CAST(fl_date AS TIMESTAMP)))) AS BIGINT))) AS INTEGER) AS local_hour
      FROM e JOIN airports a ON a.airport = e.origin),
w AS (SELECT k.dest, k.upto, AVG(e.arr_delay) AS recent
      FROM (SELECT DISTINCT dest, upto FROM x) k
      JOIN e ON e.dest = k.dest AND e.event = 'arrived' AND e.event_time >= k.upto - INTERVAL 60 minute AND e.event_time < k.upto
      GROUP BY 1, 2)
SELECT event, event_time, fl_date, carrier, fl_num, x.origin, x.dest, dep_delay, arr_delay,
       COALESCE(avg_dep_delay, 0) AS avg_dep_delay, COALESCE(recent, 0) AS avg_arr_delay
FROM x LEFT JOIN h ON h.origin = x.origin AND h.local_hour = x.local_hour
       LEFT JOIN w ON w.dest = x.dest AND w.upto = x.upto
"""


def slot_sums(events: DataFrame, slot: int) -> DataFrame:
    """Totals and numbers of the arrival delays at, and the departure delays from, each airport and slot of
    ``slot`` seconds."""
    arrived, departed = F.col("event") == "arrived", F.col("event") == "departed"
    airport = F.when(arrived, F.col("dest")).when(departed, F.col("origin"))
    late, left_late = F.when(arrived, F.col("arr_delay")), F.when(departed, F.col("dep_delay"))
    start = F.floor(F.unix_micros("event_time") / (slot * 1_000_000)) * slot
    return (events.filter(arrived | departed).groupBy(airport.alias("airport"), start.alias("slot"))
                  .agg(F.sum(late).alias("arr_total"), F.count(late).alias("arr_n"), F.sum(left_late).alias("dep_total"),
                       F.count(left_late).alias("dep_n"), F.count(F.lit(1)).alias("num_flights")))


def airport_windows(sums: DataFrame, window: int, every: int) -> DataFrame:
    """Mean delays and number of flights per airport over the ``window`` seconds before each multiple of ``every``."""
    first = (F.floor(F.col("slot") / every) + 1) * every
    held = sums.filter(first <= F.col("slot") + window)
    placed = held.select("*", F.explode(F.sequence(first, F.col("slot") + window, F.lit(every).cast("long"))).alias("upto"))
    totals = placed.groupBy("airport", "upto").agg(*[F.sum(c).alias(c) for c in SUMS])
    return totals.select("airport", "upto", F.timestamp_seconds(F.col("upto") - window).alias("window_start"),
                         F.timestamp_seconds("upto").alias("window_end"),
                         F.try_divide("arr_total", "arr_n").alias("mean_arr_delay"),
                         F.try_divide("dep_total", "dep_n").alias("mean_dep_delay"), "num_flights")


def with_recent_delays(events: DataFrame, windows: DataFrame, every: int) -> DataFrame:
    """The events with the recent mean arrival delay at their destination, 0 where there is none."""
    recent = windows.select(F.col("airport").alias("dest"), F.col("upto").alias("_upto"),
                            F.col("mean_arr_delay").alias("_recent"))
    upto = F.floor(F.unix_micros("event_time") / (every * 1_000_000)) * every
    return (events.withColumn("_upto", upto).join(recent, ["dest", "_upto"], "left")
                  .select(*OWN_COLUMNS, "avg_dep_delay", F.coalesce("_recent", F.lit(0.0)).alias("avg_arr_delay")))


def live_delays_stream(events: DataFrame, airports: DataFrame, means: DataFrame, run_dir: str,
                       window_minutes: int = 60, every_minutes: int = 5, trigger: dict | None = None) -> DataFrame:
    """Enriches a stream of flight events; ``means`` holds the historical delays per origin and local hour.

    Each batch appends to three tables below ``run_dir``: ``events``, ``sums``
    and ``live``, the events with the delays known at that moment.  The result
    has the events with all delays that have arrived by now, and the same means
    per airport and window go to ``airports``.
    """
    spark = events.sparkSession
    window, every = window_minutes * 60, every_minutes * 60
    slot = math.gcd(window, every)

    def land(batch: DataFrame, batch_id: int) -> None:
        own = f"batch_id={batch_id}"
        ready = flights.with_departure_means(batch, airports, means).select(
            *OWN_COLUMNS, F.coalesce("avg_dep_delay", F.lit(0.0)).alias("avg_dep_delay"))
        ready.write.mode("overwrite").parquet(f"{run_dir}/events/{own}")
        landed = spark.read.schema(ready.schema).parquet(f"{run_dir}/events/{own}")
        slot_sums(landed, slot).write.mode("overwrite").parquet(f"{run_dir}/sums/{own}")
        span = landed.agg(F.unix_seconds(F.min("event_time")), F.unix_seconds(F.max("event_time"))).first()
        if span[0] is None:
            return
        near = spark.read.parquet(f"{run_dir}/sums").filter(
            F.col("slot").between(span[0] - window - every, span[1]) & (F.col("batch_id") <= batch_id))
        live = with_recent_delays(landed, airport_windows(near, window, every), every)
        live.write.mode("overwrite").parquet(f"{run_dir}/live/{own}")

    runner.await_all(runner.start_batches(events, land, f"{run_dir}/_chk", trigger))
    windows = airport_windows(spark.read.parquet(f"{run_dir}/sums"), window, every)
    windows.write.mode("overwrite").parquet(f"{run_dir}/airports")
    return with_recent_delays(spark.read.parquet(f"{run_dir}/events"), spark.read.parquet(f"{run_dir}/airports"), every)


def flight_live_delays(spark: SparkSession, data_dir: str, window_minutes: int = 60, every_minutes: int = 5,
                       run_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every flight event with the historical mean departure delay of its origin and hour, and the mean
    arrival delay of the last hour at its destination, refreshed every five minutes."""
    events = flights.read_events(spark, data_dir)
    means = stored(flights.departure_means(flights.delay_features(spark, data_dir)), "departure-means")
    return live_delays_stream(events, read_table(spark, data_dir, "airports"), means,
                              run_dir or output_path(spark, "live_delays", uuid.uuid4().hex),
                              window_minutes, every_minutes, trigger)


def airport_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for a dashboard: recent delays of the last hour, refreshed every ten minutes."""
    return flight_live_delays(spark, data_dir, every_minutes=10)
