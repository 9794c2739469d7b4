"""Generic operators on small rows built here, including nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cairn.operators import join, ordered, reshape, udf
from cairn.sources import tables


def test_project_keep_valid_and_cast(spark):
    df = spark.createDataFrame([(1, "5", 2.0), (2, "x", None), (3, None, 7.5)], "id long, s string, v double")
    out = reshape.project(df, drop=["v"], replace={"s": F.upper("s")}, add={"two": F.col("id") * 2})
    assert out.columns == ["id", "s", "two"]
    kept = reshape.keep_valid(df, {"v": ("between", 1, 5), "id": ("in", [1, 2, 3])})
    assert [r.id for r in kept.collect()] == [1]
    safe = reshape.cast_columns(df, {"s": "int"}, safe=True)
    assert [r.s for r in safe.orderBy("id").collect()] == [5, None, None]


def test_conform_and_recode(spark):
    df = spark.createDataFrame([('"2019"', "NULL"), ("2020-05-01", '"7"'), ("", "8")], "d string, n string")
    out = reshape.conform(df, {"d": "date", "n": "int"}).collect()
    assert out[0].d == dt.date(2019, 1, 1) and out[0].n is None
    assert out[1].d == dt.date(2020, 5, 1) and out[1].n == 7
    assert out[2].d is None and out[2].n == 8
    label = reshape.recode(F.col("n"), [(F.col("n") == "8", "eight")], "other")
    assert [r[0] for r in df.select(label).collect()] == ["other", "other", "eight"]


def test_lookup_defaults_and_matching(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k long, name string")
    out = {r.k: r.name for r in join.lookup(facts, dim, ["k"], {"name": "unknown"}).collect()}
    assert out == {1: "a", 2: "b", 3: "unknown"}
    assert join.keep_matching(facts, dim, ["k"]).count() == 2
    assert [r.k for r in join.drop_matching(facts, dim, ["k"]).collect()] == [3]


def test_asof_and_circle_joins(spark):
    t = dt.datetime(2026, 1, 1)
    reqs = spark.createDataFrame([("r1", t + dt.timedelta(hours=3)), ("r2", t)], "id string, at timestamp")
    feats = spark.createDataFrame([(t + dt.timedelta(minutes=5), 1), (t + dt.timedelta(hours=2), 2)],
                                  "ts timestamp, v long")
    got = {r.id: r.v for r in join.asof_join(reqs, feats, "at", "ts", "v").collect()}
    assert got == {"r1": 2, "r2": None}
    left = spark.createDataFrame([(1, 0, 359.6), (2, 0, 90.0)], "id long, s long, a double")
    right = spark.createDataFrame([(0, 0.2, 7), (0, 359.9, 8), (0, 200.0, 9)], "s long, b double, idx long")
    m = {r.id: r.match_idx for r in join.nearest_on_circle(left, right, ["s"], "a", "b", 1.0, "idx").collect()}
    assert m == {1: 8, 2: None}


def test_values_carried_over_task_ranges(spark):
    """One key holds half of all rows; long stretches have no value at all."""
    rng = random.Random(8)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i, i if rng.random() < 0.004 else None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(5)
    last, want = {}, {}
    for k, t, v in rows:
        want[t] = last.get(k)
        last[k] = v if v is not None else last.get(k)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # else so few rows make one task
    try:
        got = ordered.last_before(df, ["k"], [F.col("t")], "v", "p").collect()
        tasks = ordered.walked(df, ["k"], [F.col("t")], "v").filter("k = 'hot'").select("_task").distinct().count()
    finally:
        spark.conf.set(merge, "true")
    assert {r.t: r.p for r in got} == want and tasks > 3


def test_nearest_angle_equals_all_pairs(spark):
    rng = random.Random(2)
    left = [(i, rng.randrange(3), round(rng.uniform(-20, 380), 1)) for i in range(120)] + [(120, 9, 5.0)]
    right = [(rng.randrange(3), round(rng.uniform(0, 360), 1), i) for i in range(90)]
    for tolerance in (0.7, 7.0, 200.0):
        want = {}
        for i, s, a in left:
            near = [(min(abs(a - b) % 360, 360 - abs(a - b) % 360), -j) for t, b, j in right if t == s]
            near = [(round(d, 6), j) for d, j in near if d <= tolerance]
            want[i] = -min(near)[1] if near else None
        got = join.nearest_on_circle(spark.createDataFrame(left, "id long, s long, a double"),
                                     spark.createDataFrame(right, "s long, b double, idx long"), ["s"], "a", "b",
                                     tolerance, "idx")
        got = {r.id: (r.match_idx, r.angle_diff) for r in got.collect()}
        assert {i for i, (j, _) in got.items() if j is None} == {i for i, j in want.items() if j is None}
        angle = {j: b for _, b, j in right}
        for i, _, a in left:
            if want[i] is not None:  # of two equally near rays, rounding may decide
                best = abs(a - angle[want[i]]) % 360
                assert math.isclose(got[i][1], min(best, 360 - best), abs_tol=1e-6)


def test_boxes_of_any_size_equal_all_pairs(spark):
    rng = random.Random(5)

    def boxes(n, sizes):
        for i in range(n):
            w, s, side = rng.uniform(-30, 30), rng.uniform(-30, 30), rng.choice(sizes)
            yield i, w, w + side * rng.random(), s, s + side
    cells = [*boxes(200, [0.3, 1, 5]), (200, 3.75, 4.25, 3.75, 4.25), (201, 1.0, 1.0, 0.0, 2.0)]
    regions = [*boxes(40, [0.5, 8, 60]), (40, 4.0, 5.0, 4.0, 5.0)]
    columns = ["west", "east", "south", "north"]
    want = {}
    for i, w, e, s, n in cells:
        for j, rw, re, rs, rn in regions:
            x, y = min(e, re) - max(w, rw), min(n, rn) - max(s, rs)
            if x > 0 and y > 0:
                want[i, j] = x * y
    tables = [spark.createDataFrame(rows, f"{p} long, " + ", ".join(f"{p}_{c} double" for c in columns))
              for p, rows in (("c", cells), ("r", regions))]
    got = join.box_overlap(*tables, 1.0, *({c: f"{p}_{c}" for c in columns} for p in "cr")).collect()
    assert len(got) == len(want) and all(math.isclose(r.overlap_area, want[r.c, r.r]) for r in got)


def test_combine_takes_states_and_results_of_any_kind(spark):
    longest = udf.Aggregate(create=set, add=lambda s, x: s | {x}, merge=lambda a, b: a | b,
                            extract=lambda s: sorted(s, key=lambda x: (-len(x), x))[:2])
    df = spark.createDataFrame([(1, "aa", 0), (1, "b", 0), (1, "cc", 0), (2, None, 0)], "k long, v string, n int").repartition(3)
    got = udf.combine(df, ["k", "n"], "v", longest, "array<string>")
    assert sorted(map(tuple, got.collect())) == [(1, 0, ["aa", "cc"]), (2, 0, [])]


def test_sql_function(spark):
    udf.sql_function(spark, "twice", "x INT", "INT", "x * 2")
    assert spark.sql("SELECT twice(21) AS v").first().v == 42


def test_holiday_counts(spark):
    from cairn.plans.cases import with_holidays

    ex = spark.createDataFrame([(dt.date(2026, 12, 20), 1), (dt.date(2026, 12, 30), 2), (dt.date(2026, 6, 1), 3)],
                               "label_date date, k int")
    # Made-up holiday calendar for the test.
    hol = spark.createDataFrame([(dt.date(2026, 12, 25),), (dt.date(2027, 1, 1),)], "holiday date")
    got = {r.k: r.n_holidays for r in with_holidays(ex, "label_date", hol, 7).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_restrict_rows_by_viewer_domain(spark):
    from cairn.operators.security import restrict_rows

    # Made-up addresses and domains for the test.
    df = spark.createDataFrame([(1, ["example.com"]), (2, ["Example.org", "example.net"]), (3, None)],
                               "id long, allowed array<string>")
    assert [r.id for r in restrict_rows(df, "ann@example.org", "allowed").collect()] == [2]
    assert restrict_rows(df, "no-domain", "allowed").count() == 0


def test_long_records_and_masked_copies(spark):
    df = spark.createDataFrame([(1, "M", 2), (2, None, 1)], "id long, sex string, n int")
    long = reshape.to_long_records(df, ["id"], {"sex": F.col("sex"), "n": F.col("n")})
    assert sorted((r.id, r.name, r.value) for r in long.collect()) == [
        (1, "n", "2"), (1, "sex", "M"), (2, "n", "1")]
    aug = reshape.augment_masked(df, {"sex": F.lit("Unknown")}, ["id", "sex"]).collect()
    assert len(aug) == 4 and {r.sex for r in aug} == {"M", None, "Unknown"}
    assert all(len(r.key) == 56 for r in aug)


def test_box_overlap_and_density(spark):
    from cairn.operators.grid import overlap_density

    cells = spark.createDataFrame([(0.0, 1.0, 0.0, 1.0, 10.0), (1.0, 2.0, 0.0, 1.0, 20.0)],
                                  "west double, east double, south double, north double, d double")
    regions = spark.createDataFrame([("r", 0.5, 1.5, 0.0, 0.5)],
                                    "region string, west double, east double, south double, north double")
    got = overlap_density(cells, regions, 1.0, "d", "region").first()
    assert abs(got.population - (0.25 * 10 + 0.25 * 20)) < 1e-12 and got.n_cells == 2


def test_radar_clutter_flags_drop(spark):
    from cairn.operators.grid import radar_clutter

    gates = spark.createDataFrame(
        [(0, 10.0, 1, 40.0, 0.1), (0, 20.0, 1, 40.0, 2.0), (1, 10.4, 1, 10.0, 0.0), (1, 20.2, 1, 30.0, 0.0)],
        "sweep int, azimuth double, gate long, reflectivity double, velocity double")
    flagged = radar_clutter(gates).collect()
    assert [(r.sweep, r.azimuth) for r in flagged] == [(0, 10.0)]


def test_merge_moves_only_new_rows(spark):
    from cairn.sources.tables import merge_new

    ddl = "a string, b string, n long"
    first = [("x", "y", 1), ("x", "y", None), ("x", "y", 1), ("X", "y", 1)]
    second = [("x", "y", None), ("x", "y", 2), ("z", "y", None), ("x", "y", 1), ("z", "y", None)]
    assert merge_new(spark.createDataFrame(first, ddl), "merged_keys", ["a", "b"], 0, 4).count() == 3
    found = spark.createDataFrame(second, ddl)
    assert sorted(map(tuple, merge_new(found, "merged_keys", ["a", "b"], 1, 4).collect()), key=str) == [
        ("x", "y", 2), ("z", "y", None)]
    assert merge_new(found, "merged_keys", ["a", "b"], 2, 4).count() == 0
    assert spark.table("merged_keys").groupBy("merge").count().count() == 2
    # The known rows are read in their buckets: one exchange for the rows found, none for the table.
    known = spark.table("merged_keys").hint("merge")
    plan = found.join(known, ["a", "b"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_patches_come_whole_across_tiles(spark):
    from cairn.operators.grid import grid_patches

    rng = random.Random(4)
    cells = [(t, x, y, 1 + rng.randrange(3)) for t in (1, 2, 4) for x in range(-9, 20) for y in range(-5, 14)
             if rng.random() < 0.12]
    at = {c[:3]: c[3] for c in cells}
    want = {}
    for t in (0, 1, 2, 3, 4):
        for cx in range(-12, 24, 3):
            for cy in range(-12, 24, 3):
                patch = [[float(at.get((t, cx + i, cy + j), 0)) for i in (-2, -1, 0, 1, 2)] for j in (-2, -1, 0, 1, 2)]
                if any(map(any, patch)):
                    want[t, cx, cy] = patch, int(any((t + 1, cx + i, cy + j) in at for i in (-1, 0, 1) for j in (-1, 0, 1)))
    df = spark.createDataFrame([*cells, (1, None, 3, 5), (1, 2, 2, None)], "t int, x int, y int, v int")
    got = grid_patches(df, "t", "x", "y", "v", radius=2, label_radius=1, stride=3, tile=8).collect()
    assert {(r.t, r.centre_x, r.centre_y): (r.patch, r.label) for r in got} == want and len(got) == len(want)


def test_branches_read_stored_rows(spark):
    rows = spark.range(100).select("id", F.uuid().alias("mark"))
    found = tables.fan_out(rows, {"a": lambda df: df, "b": lambda df: df.filter("id < 10")})
    # Each branch reads files that can be split, with the values of one and the same read.
    assert found["a"].inputFiles()
    assert found["b"].join(found["a"], ["id", "mark"]).count() == 10
