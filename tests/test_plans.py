"""Physical plans: filters and column pruning reach the scan, no row-at-a-time Python,
no Cartesian products in the joins."""

from __future__ import annotations

from cairn.operators import validate
from cairn.plans import  flights


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_filter_scans_one_shard(spark, tiny, scratch):
    from pyspark.sql import functions as F

    from cairn.sources.files import scan_shards

    root = f"{scratch}/shards"
    orders = spark.read.parquet(f"{tiny}/orders.parquet")
    for year in (1996, 1997, 1998):
        orders.filter(F.year("o_orderdate") == year).write.mode("overwrite").parquet(f"{root}/orders_{year}")
    one = scan_shards(spark, root, "orders_").filter(F.col("suffix") == "1997")
    plan = plan_text(one)
    assert "orders_1997" in plan and "orders_1996" not in plan and "orders_1998" not in plan
    assert one.count() == orders.filter(F.year("o_orderdate") == 1997).count()


def test_flights_need_no_join_for_their_split(spark, tiny):
    from cairn.plans import flights

    assert "Join" not in plan_text(flights.flight_bayes_thresholds(spark, tiny))


def test_profile_groups_no_copies_of_whole_rows(spark):
    people = spark.createDataFrame([(1, "a", 0.5), (1, None, 0.5), (2, "b", None)], "id long, name string, x double")
    stats = validate.profile(people)
    assert "Expand" not in plan_text(stats)
    assert {r.column_name: r.n_distinct for r in stats.collect()} == {"id": 2, "name": 2, "x": 1}


def test_constraints_compute_the_profile_once(spark):
    people = spark.createDataFrame([(i, None) for i in range(3)], "id long, x double")
    rules = validate.infer_constraints(people, validate.profile(people))
    assert "Aggregate" not in plan_text(rules)
    assert {r.column_name: (r.data_type, r.required) for r in rules.collect()} == {
        "id": ("bigint", True), "x": ("double", False)}
