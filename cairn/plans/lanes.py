"""Traffic-sensor jobs over per-lane speed readings (``lane_readings``).

A sensor is (latitude, longitude, highway, direction, lane); a location is
a sensor without the lane.  Window jobs run on a stream replay of the table
and return the final per-window rows; they are the same as the batch result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import output_path, read_table, table_path, use_utc
from cairn.streaming import runner
from cairn.streaming.windows import sliding_by_key

SENSOR = ["latitude", "longitude", "highway", "direction", "lane"]
LOCATION = ["latitude", "longitude", "highway", "direction"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "lane_readings")


def _minutes(interval_minutes: int) -> tuple[str, str]:
    return f"{interval_minutes} minutes", f"{interval_minutes * 30} seconds"


# ---------------------------------------------------------- average speeds
AVERAGE_SPEEDS_SQL = """
WITH w AS (SELECT r.*, time_bucket(INTERVAL 30 minute, "timestamp") - k * INTERVAL 30 minute AS ws
           FROM lane_readings r, range(0, 2) AS t(k) WHERE speed IS NOT NULL)
SELECT CAST(ws AS TIMESTAMP) AS window_start, CAST(ws + INTERVAL 60 minute AS TIMESTAMP) AS window_end,
       latitude, longitude, highway, direction, lane, AVG(speed) AS avg_speed, COUNT(*)::BIGINT AS num_readings
FROM w GROUP BY ALL
"""


def speed_sums(readings: DataFrame, interval_minutes: int = 60) -> DataFrame:
    """Sum and number of the speeds of each sensor and sliding window."""
    size, slide = _minutes(interval_minutes)
    return sliding_by_key(readings.filter(F.col("speed").isNotNull()), "timestamp", SENSOR, "speed",
                          size, slide, agg="sum", name="total_speed", count_name="num_readings")


def lane_average_speeds(spark: SparkSession, data_dir: str, interval_minutes: int = 60,
                        run_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Mean speed per sensor over windows of ``interval`` sliding by half of it, streamed."""
    use_utc(spark)
    stream = runner.read_stream(spark, table_path(data_dir, "lane_readings"))
    run_dir = run_dir or output_path(spark, "lane_speeds", uuid.uuid4().hex)
    return average_speeds_stream(stream, run_dir, interval_minutes, trigger)


def average_speeds_stream(stream: DataFrame, run_dir: str, interval_minutes: int = 60,
                          trigger: dict | None = None) -> DataFrame:
    """Each batch appends its sums and counts to the results table, and reading divides their totals.

    No state is kept for the sensors, and late readings always count.
    """
    q = runner.start_batch_log(stream, lambda batch: speed_sums(batch, interval_minutes), f"{run_dir}/windows",
                               f"{run_dir}/_chk", trigger)
    runner.await_all(q)
    window = ["window_start", "window_end", *SENSOR]
    totals = runner.final_from_log(stream.sparkSession, f"{run_dir}/windows", window,
                                   ["total_speed", "num_readings"], how="sum")
    return totals.select(*window, (F.col("total_speed") / F.col("num_readings")).alias("avg_speed"), "num_readings")


# ------------------------------------------------------- current conditions
CURRENT_CONDITIONS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp", latitude, longitude, highway, direction, lane, speed,
       concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), highway, direction, CAST(lane AS VARCHAR)) AS sensor_id
FROM lane_readings
"""


def sensor_id(cols=SENSOR):
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def lane_current_conditions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Every reading appended once to an archive, tagged with its sensor id.

    The archive is an append-only file sink with its own commit log, so a
    restart from the checkpoint neither loses nor repeats rows.
    """
    use_utc(spark)
    run_dir = run_dir or output_path(spark, "lane_archive", uuid.uuid4().hex)
    stream = runner.read_stream(spark, table_path(data_dir, "lane_readings"))
    tagged = stream.withColumn("sensor_id", sensor_id())
    q = runner.start_file_sink(tagged, f"{run_dir}/archive", f"{run_dir}/_chk", trigger=trigger)
    runner.await_all(q)
    return spark.read.parquet(f"{run_dir}/archive").select(
        "timestamp", *SENSOR[:4], "lane", "speed", "sensor_id")


# ------------------------------------------------------------ hop speeds SQL
HOP_SPEEDS_SPARK_SQL = """
SELECT window.start AS period_start, highway, direction, lane, latitude,
       AVG(speed) AS avg_speed, COUNT(*) AS n_readings
FROM {view}
GROUP BY window(`timestamp`, '{size}', '{slide}'), highway, direction, lane, latitude
"""

HOP_SPEEDS_SQL = """
WITH w AS (SELECT r.*, time_bucket(INTERVAL 10 second, "timestamp") - k * INTERVAL 10 second AS ws
           FROM lane_readings r, range(0, 2) AS t(k))
SELECT CAST(ws AS TIMESTAMP) AS period_start, highway, direction, lane, latitude,
       AVG(speed) AS avg_speed, COUNT(*)::BIGINT AS n_readings
FROM w GROUP BY ALL
"""


def lane_hop_speeds_sql(spark: SparkSession, data_dir: str, slide: str = "10 seconds",
                        size: str = "20 seconds") -> DataFrame:
    """Hopping-window mean speed written in Spark SQL (the window function takes size before slide)."""
    view = f"lane_readings_{uuid.uuid4().hex[:8]}"
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(HOP_SPEEDS_SPARK_SQL.format(view=view, size=size, slide=slide))


# ----------------------------------------------------------- slowdown alerts
SLOWDOWN_ALERTS_SQL = """
WITH w AS (SELECT r.*, time_bucket(INTERVAL 30 minute, "timestamp") - k * INTERVAL 30 minute AS ws
           FROM lane_readings r, range(0, 2) AS t(k)),
m AS (SELECT ws, latitude, longitude, highway, direction, AVG(speed) AS location_mean FROM w GROUP BY ALL)
SELECT CAST(w.ws AS TIMESTAMP) AS window_start, CAST(w.ws + INTERVAL 60 minute AS TIMESTAMP) AS window_end,
       w.latitude, w.longitude, w.highway, w.direction, w.lane,
       CAST(timezone('UTC', w."timestamp") AS TIMESTAMP) AS "timestamp", w.speed, m.location_mean
FROM w JOIN m USING (ws, latitude, longitude, highway, direction)
WHERE w.speed < 0.5 * m.location_mean
"""


def slowdown_alerts_frame(readings: DataFrame, interval_minutes: int = 60, ratio: float = 0.5) -> DataFrame:
    """Readings below ``ratio`` × their location's mean in the same sliding window.

    Each reading is placed in its windows (size / slide of them) and joined to
    the per-(location, window) means on that key: an equi-join, with no
    reading ever compared to another reading directly.
    """
    size, slide = _minutes(interval_minutes)
    placed = readings.select("*", F.window("timestamp", size, slide).alias("w"))
    means = (placed.groupBy("w", *LOCATION).agg(F.avg("speed").alias("location_mean")))
    joined = placed.join(means, ["w", *LOCATION])
    alerts = joined.filter(F.col("speed") < F.lit(ratio) * F.col("location_mean"))
    return alerts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         *SENSOR, "timestamp", "speed", "location_mean")


def lane_slowdown_alerts(spark: SparkSession, data_dir: str, ratio: float = 0.5,
                         interval_minutes: int = 60) -> DataFrame:
    """Alerts for readings far below their location's mean speed in the same window."""
    return slowdown_alerts_frame(_readings(spark, data_dir), interval_minutes, ratio)


# -------------------------------------------------------------- wide cells
MAX_LONG = 9223372036854775807

LANE_CELLS_SQL = f"""
WITH k AS (SELECT *, highway || '#' || direction || '#' || CAST(lane AS VARCHAR) || '#' ||
                  CAST({MAX_LONG} - epoch_ms("timestamp") AS VARCHAR) AS row_key FROM lane_readings),
c AS (SELECT row_key, 'latitude' AS qualifier, CAST(latitude AS VARCHAR) AS value, "timestamp" FROM k
      UNION ALL SELECT row_key, 'longitude', CAST(longitude AS VARCHAR), "timestamp" FROM k
      UNION ALL SELECT row_key, 'highway', highway, "timestamp" FROM k
      UNION ALL SELECT row_key, 'direction', direction, "timestamp" FROM k
      UNION ALL SELECT row_key, 'lane', CAST(lane AS VARCHAR), "timestamp" FROM k
      UNION ALL SELECT row_key, 'speed', CAST(speed AS VARCHAR), "timestamp" FROM k)
SELECT DISTINCT row_key, 'lane' AS family, qualifier, value, CAST("timestamp" AS TIMESTAMP) AS cell_ts
FROM c WHERE value IS NOT NULL
"""

CELL_FIELDS = ["latitude", "longitude", "highway", "direction", "lane", "speed"]


def to_cells(df: DataFrame, key_cols: list[str], ts: str, family: str, fields: list[str]) -> DataFrame:
    """Wide-column cells: row key ``a#b#c#(2^63-1 - epoch ms)`` so the newest sorts first,
    one cell per non-null field."""
    reverse = F.lit(MAX_LONG) - F.unix_millis(F.col(ts).cast("timestamp"))
    key = F.concat_ws("#", *[F.col(c).cast("string") for c in key_cols], reverse.cast("string"))
    cells = F.array(*[F.struct(F.lit(f).alias("qualifier"), F.col(f).cast("string").alias("value"))
                      for f in fields])
    out = df.select(key.alias("row_key"), F.lit(family).alias("family"), F.col(ts).alias("cell_ts"),
                    F.inline(cells))
    return (out.filter(F.col("value").isNotNull())
               .select("row_key", "family", "qualifier", "value", "cell_ts").distinct())


def lane_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane readings reshaped as wide-column cells."""
    return to_cells(_readings(spark, data_dir), ["highway", "direction", "lane"], "timestamp", "lane",
                    CELL_FIELDS)


CELL_ROLLUP_SQL = "WITH cells AS (" + LANE_CELLS_SQL + """),
r AS (SELECT DISTINCT row_key, cell_ts FROM cells)
SELECT 'hourly#' || CAST(epoch_ms(date_trunc('hour', cell_ts)) AS VARCHAR) AS row_key,
       CAST(minute(cell_ts) AS INTEGER) AS minute_of_hour, COUNT(*)::BIGINT AS readings
FROM r GROUP BY 1, 2
"""


def rollup_cells(cells: DataFrame, prefix: str = "") -> DataFrame:
    """Readings per minute under ``hourly#<hour start ms>`` for row keys starting with ``prefix``."""
    keys = cells.filter(F.col("row_key").startswith(prefix)).select("row_key", "cell_ts").distinct()
    hour = F.date_trunc("hour", F.col("cell_ts"))
    return keys.groupBy(F.concat(F.lit("hourly#"), F.unix_millis(hour).cast("string")).alias("row_key"),
                        F.minute("cell_ts").alias("minute_of_hour")).agg(
        F.count(F.lit(1)).alias("readings"))


def lane_cell_rollup(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Per-minute reading counts of the cells under a row-key prefix (all cells by default)."""
    return rollup_cells(lane_cells(spark, data_dir), prefix)
