"""Weather-station jobs over daily readings in degrees Celsius (``weather_obs``)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cairn.session import output_path, read_table, stored, table_path
from cairn.sources import tables

# The declared record of one station reading.
WEATHER_SCHEMA = StructType([
    StructField("loc_id", StringType()), StructField("lat", DoubleType()),
    StructField("lng", DoubleType()), StructField("date", StringType()),
    StructField("low_temp", DoubleType()), StructField("high_temp", DoubleType()),
    StructField("precip", DoubleType()),
])


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WEATHER_SCHEMA).parquet(table_path(data_dir, "weather_obs"))


def parse_readings(lines: DataFrame, col: str = "value") -> DataFrame:
    """CSV reading lines to typed rows with the declared schema (unparsable fields become null)."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WEATHER_SCHEMA.fields)
    return lines.select(F.from_csv(F.col(col), ddl).alias("r")).select("r.*")


def to_fahrenheit(c):
    return c * 1.8 + 32


# --------------------------------------------------------- station extremes
STATION_EXTREMES_SQL = """
SELECT loc_id, MIN(low_temp * 1.8 + 32) AS record_low, MAX(high_temp * 1.8 + 32) AS record_high,
       SUM(precip) AS total_precip
FROM weather_obs GROUP BY loc_id
"""


def station_extremes(readings: DataFrame) -> DataFrame:
    """Per station: lowest low and highest high in Fahrenheit, and total precipitation."""
    return readings.groupBy("loc_id").agg(
        F.min(to_fahrenheit(F.col("low_temp"))).alias("record_low"),
        F.max(to_fahrenheit(F.col("high_temp"))).alias("record_high"),
        F.sum("precip").alias("total_precip"))


def weather_station_extremes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Station records, also written as one JSON object per station."""
    out = out or output_path(spark, "station_extremes", uuid.uuid4().hex)
    result = station_extremes(_obs(spark, data_dir))
    tables.write_files(result.select(F.to_json(F.struct(*result.columns)).alias("value")), out, fmt="text")
    return result


# -------------------------------------------------------------- typed load
TYPED_LOAD_SQL = """
SELECT trim(loc_id) AS loc_id, lat, lng,
       TRY_CAST(TRY_STRPTIME(regexp_extract("date", '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 1) || '/' ||
                             regexp_extract("date", '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 2) || '/20' ||
                             regexp_extract("date", '^(\\d{1,2})/(\\d{1,2})/(\\d{2})$', 3), '%m/%d/%Y') AS DATE) AS obs_date,
       low_temp, high_temp, precip
FROM weather_obs
"""

DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"


def parse_mdyy(text) -> F.Column:
    """'m/d/yy' text to a date in 2000 + yy; anything else (or an impossible date) gives null."""
    parts = [F.regexp_extract(text, DATE_PATTERN, i) for i in (1, 2, 3)]
    iso = F.concat(F.lit("20"), parts[2], F.lit("-"), parts[0], F.lit("-"), parts[1])
    return F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(iso, F.lit("yyyy-M-d")).cast("date"))


def conform(readings: DataFrame) -> DataFrame:
    return readings.select(F.regexp_replace("loc_id", r"^\s+|\s+$", "").alias("loc_id"), "lat", "lng",
                           parse_mdyy(F.col("date")).alias("obs_date"), "low_temp", "high_temp", "precip")


def weather_typed_load(spark: SparkSession, data_dir: str, table: str = "weather_typed") -> DataFrame:
    """Readings with trimmed station ids and real dates, replacing the typed table."""
    return tables.write_table(conform(_obs(spark, data_dir)), table, mode="overwrite")


# -------------------------------------------------------- nearest stations
NEAREST_STATIONS_SQL = """
WITH s AS (SELECT DISTINCT trim(loc_id) AS loc_id, lat, lng FROM weather_obs),
d AS (SELECT *, degrees(acos(least(greatest(
        sin(radians(lat)) * sin(radians(40.0)) + cos(radians(lat)) * cos(radians(40.0)) * cos(radians(lng - (-100.0))),
        -1.0), 1.0))) * 60 * 1.515 * 1.609344 AS dist_kms FROM s)
SELECT loc_id, lat, lng, dist_kms FROM d ORDER BY dist_kms, loc_id, lat, lng LIMIT 10
"""


def great_circle_km(lat: Column, lng: Column, lat0: Column, lon0: Column) -> Column:
    """Law-of-cosines distance, in the units of the station-search formula."""
    c = (F.sin(F.radians(lat)) * F.sin(F.radians(lat0))
         + F.cos(F.radians(lat)) * F.cos(F.radians(lat0)) * F.cos(F.radians(lng - lon0)))
    c = F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0))
    return F.degrees(F.acos(c)) * 60 * 1.515 * 1.609344


def weather_nearest_stations(spark: SparkSession, data_dir: str, lat0: float = 40.0,
                             lon0: float = -100.0, k: int = 10) -> DataFrame:
    """The ``k`` stations nearest to (lat0, lon0) (a top-k report)."""
    stations = _obs(spark, data_dir).select(F.regexp_replace("loc_id", r"^\s+|\s+$", "").alias("loc_id"), "lat", "lng").distinct()
    d = stations.withColumn("dist_kms", great_circle_km(F.col("lat"), F.col("lng"), F.lit(lat0), F.lit(lon0)))
    return d.orderBy("dist_kms", "loc_id", "lat", "lng").limit(k)


# ---------------------------------------------------------- airport weather
AIRPORT_WEATHER_SQL = "WITH r AS (" + TYPED_LOAD_SQL + """),
s AS (SELECT DISTINCT loc_id, lat, lng FROM r),
d AS (SELECT a.airport, s.*, degrees(acos(least(greatest(
        sin(radians(s.lat)) * sin(radians(a.latitude))
        + cos(radians(s.lat)) * cos(radians(a.latitude)) * cos(radians(s.lng - a.longitude)), -1.0), 1.0)))
        * 60 * 1.515 * 1.609344 AS dist_kms FROM airports a, s),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY airport ORDER BY dist_kms, loc_id, lat, lng) = 1)
SELECT n.airport, r.obs_date, n.loc_id, ANY_VALUE(n.dist_kms) AS dist_kms, MIN(low_temp) AS low_temp,
       MAX(high_temp) AS high_temp, MAX(precip) AS precip
FROM n JOIN r ON r.loc_id = n.loc_id AND r.lat = n.lat AND r.lng = n.lng
WHERE r.obs_date IS NOT NULL GROUP BY 1, 2, 3
"""


def airport_weather(readings: DataFrame, airports: DataFrame) -> DataFrame:
    """Each airport's weather by day, from its nearest station.

    ``airports`` is a fixed reference table, so every task compares its own
    stations with all of them and passes on one station per airport.
    """
    station = ["loc_id", "lat", "lng"]
    days = stored(readings.groupBy(*station, "obs_date").agg(
        F.min("low_temp").alias("low_temp"), F.max("high_temp").alias("high_temp"), F.max("precip").alias("precip")), "days")
    apart = great_circle_km(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude"))
    near = (days.select(*station).distinct().withColumn("_all", F.lit(1))
                .join(F.broadcast(airports.select("airport", "latitude", "longitude", F.lit(1).alias("_all"))), "_all")
                .groupBy("airport").agg(F.min(F.struct(apart.alias("dist_kms"), *station)).alias("_s")))
    return (near.select("airport", "_s.*").join(days.filter(F.col("obs_date").isNotNull()), station)
                .select("airport", "obs_date", "loc_id", "dist_kms", "low_temp", "high_temp", "precip"))


def airport_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily low, high and precipitation for every airport with readings nearby."""
    return airport_weather(conform(_obs(spark, data_dir)), read_table(spark, data_dir, "airports"))
