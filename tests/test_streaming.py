"""Stream jobs on scripted replays: one file per micro-batch, in publish order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.plans import flights, live_delays, taxi
from cairn.streaming import runner
from tests.support import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _to_parquet(pdf, path):
    """Parquet with microsecond timestamps, the precision Spark reads."""
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us",
                   allow_truncated_timestamps=True)


def _write_batches(spark, folder, batches, schema):
    """Each batch becomes one Parquet file; modification times follow the batch order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        _to_parquet(spark.createDataFrame(rows, schema).toPandas(), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _pickup(sec, ride):
    ts = T0 + dt.timedelta(seconds=sec)
    return (ride, 0, 40.7, -74.0, ts.isoformat(), 2.5, 0.0, "pickup", 1, ts, ts)


TAXI_SCHEMA = ("ride_id string, point_idx int, latitude double, longitude double, timestamp string, "
               "meter_reading double, meter_increment double, ride_status string, passenger_count int, "
               "event_ts timestamp, publish_ts timestamp")


def test_pickups_late_data(spark):
    """Replay [0,0] [60] [0] [300] [300] [0]: the window at 0 reads 2, then 3; the last row is too late."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    replay = [[0, 0], [60], [0], [300], [300], [0]]
    batches = [[_pickup(s, f"r{i}-{j}") for j, s in enumerate(b)] for i, b in enumerate(replay)]
    # An en-route row beside the first pickups must not count.
    batches[0].append(("x", 1, 40.7, -74.0, T0.isoformat(), 3.0, 0.5, "enroute", 1, T0, T0))
    _write_batches(spark, f"{folder}/in", batches, TAXI_SCHEMA)
    stream = runner.read_stream(spark, f"{folder}/in", max_files_per_trigger=1, single_file=False)
    out = taxi.pickups_with_lateness_stream(stream, f"{folder}/run")
    got = {r["window_start"]: r["pickups"] for r in out.collect()}
    assert got[T0] == 3
    assert got[T0 + dt.timedelta(seconds=60)] == 1
    assert got[T0 + dt.timedelta(seconds=300)] == 2
    log = spark.read.parquet(f"{folder}/run/counts").filter(F.col("window_start") == T0)
    assert sorted(r["pickups"] for r in log.collect()) == [2, 3]


@pytest.fixture(scope="module")
def replay(spark, tiny, tmp_path_factory):
    """A table as a stream of three files, newest rows first, so that later batches are days late."""
    def start(table, time):
        rows = spark.read.parquet(os.path.join(tiny, f"{table}.parquet")).toPandas().sort_values(time, ascending=False)
        folder = str(tmp_path_factory.mktemp(table))
        size = len(rows) // 3 + 1
        for i in range(3):
            path = f"{folder}/part-{i}.parquet"
            _to_parquet(rows.iloc[i * size:(i + 1) * size], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        return runner.read_stream(spark, folder, max_files_per_trigger=1), str(tmp_path_factory.mktemp("run"))
    return start


def test_early_results_fire_on_the_timer(replay, tiny, monkeypatch):
    """Spark fires once at the start and then at full multiples of the interval, so each firing has an interval of its own."""
    stream, run = replay("taxi_points", "event_ts")
    drain, progress = runner.drain, []

    def watched(*queries):
        drain(*queries)
        progress.extend([p for p in q.recentProgress if p.numInputRows] for q in queries)

    monkeypatch.setattr(runner, "drain", watched)
    assert_same_rows(taxi.trigger_panes_stream(stream, run, "3 seconds"), taxi.TRIGGER_PANES_SQL, tiny)
    assert len(progress) == 2
    for firings in progress:
        intervals = [dt.datetime.fromisoformat(p.timestamp).timestamp() // 3 for p in firings]
        assert len(intervals) == 3 and intervals == sorted(set(intervals))


def test_live_delays_do_not_depend_on_arrival_order(spark, replay, tiny):
    records, run = replay("flight_records", "fl_date")
    airports = spark.read.parquet(f"{tiny}/airports.parquet")
    means = flights.departure_means(flights.delay_features(spark, tiny))
    events = flights.expand_events(flights.correct_times(records, airports))
    out = live_delays.live_delays_stream(events, airports, means, run)
    assert_same_rows(out, live_delays.LIVE_DELAYS_SQL, tiny)
    assert spark.read.parquet(f"{run}/live").count() == out.count()
    hubs = spark.read.parquet(f"{run}/airports")
    assert hubs.agg(F.max("num_flights")).first()[0] > 1 and hubs.filter("mean_dep_delay IS NOT NULL").count()


def test_windows_that_are_no_multiple_of_their_step(spark):
    at = [0, 250, 299, 300, 610]
    events = spark.createDataFrame([("arrived", T0 + dt.timedelta(seconds=s), "A", "B", None, float(s)) for s in at],
                                   "event string, event_time timestamp, origin string, dest string, dep_delay double, arr_delay double")
    sums = live_delays.slot_sums(events, 50)
    got = {(r.upto - int(T0.replace(tzinfo=dt.timezone.utc).timestamp())): r.mean_arr_delay
           for r in live_delays.airport_windows(sums, 350, 100).collect()}
    want = {m: [s for s in at if m - 350 <= s < m] for m in range(0, 1100, 100)}
    assert got == {m: sum(v) / len(v) for m, v in want.items() if v}
