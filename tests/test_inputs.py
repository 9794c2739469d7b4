"""Results do not depend on how a table is stored."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cairn.plans import flights, natality
from cairn.streaming import runner


def test_sample_is_the_same_for_any_split_size(spark, small):
    def sample(split_bytes):
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            return sorted(map(str, natality.natality_sample(spark, small, fraction=0.1).collect()))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)

    rows = sample("128m")
    assert rows and rows == sample("20k")


def test_stream_reads_a_folder_named_like_a_file(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.range(100).repartition(3).write.parquet(f"{folder}/numbers.parquet")
    name = f"numbers_{uuid.uuid4().hex}"
    query = (runner.read_stream(spark, f"{folder}/numbers.parquet").writeStream.format("memory").queryName(name)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(name).count() == 100


def test_delay_ranges(spark):
    delays = spark.createDataFrame([(-11.0,), (-10.0,), (9.5,), (10.0,), (20.0,), (None,)], "d double")
    assert [r[0] for r in delays.select(flights.delay_range(F.col("d"))).collect()] == [
        "below -10", "-10 to 10", "-10 to 10", "10 to 20", "20 or more", None]


def test_long_records_skip_missing_values(spark, tiny):
    long = flights.flight_long_records(spark, tiny)
    assert long.filter("reading IS NULL").isEmpty()
    assert {r[0] for r in long.select("measure").distinct().collect()} == {
        "dep_delay", "arr_delay", "taxi_out", "taxi_in", "distance"}
