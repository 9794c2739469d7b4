"""Joins Spark has no single operator for: as-of, nearest-on-a-circle and box overlap.

None compares all pairs: rows are walked in order, or meet in equi-joins on grid tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordered import last_before
from cairn.session import stored


def asof_join(requests: DataFrame, features: DataFrame, req_ts: str, feat_ts: str,
              value: str, by: Sequence[str] = ()) -> DataFrame:
    """Each request with ``value`` of the latest feature row whose time is at or before its own.

    Features without a value are passed over.  With ``by``, only features equal
    in these columns count.  Both sides are walked together in time order, so
    no rows are paired and a busy hour or key is spread over many tasks.
    """
    feats = features.select(*by, F.col(feat_ts).alias("_t"), F.col(value).alias("_v"), F.lit(0).alias("_kind"))
    reqs = requests.withColumns({"_t": F.col(req_ts), "_kind": F.lit(1)})
    both = stored(reqs.unionByName(feats, allowMissingColumns=True), "requests-and-features")
    out = last_before(both, by, [F.col("_t"), F.col("_kind")], "_v", "_latest")
    return out.filter("_kind = 1").select(*requests.columns, F.col("_latest").alias(value))


def circular_distance(a: Column, b: Column, period: float = 360.0) -> Column:
    d = F.abs(a - b) % F.lit(period)
    return F.least(d, F.lit(period) - d)


def nearest_on_circle(left: DataFrame, right: DataFrame, keys: Sequence[str], l_angle: str,
                      r_angle: str, tolerance: float, r_index: str, period: float = 360.0) -> DataFrame:
    """Each left row matched to the right row of its keys with the closest angle within ``tolerance``.

    The closest one is a neighbour in the order of the angles, below or above,
    or the last or first one when the nearest way leads over the zero angle.
    Ties take the larger right index; no match within the tolerance gives nulls.
    """
    rcols = [c for c in right.columns if c not in keys]
    ray = F.struct(*rcols)
    ends = right.groupBy(*keys).agg(
        F.min_by(ray, F.struct(F.pmod(r_angle, F.lit(period)), -F.col(r_index))).alias("_first"),
        F.max_by(ray, F.struct(F.pmod(r_angle, F.lit(period)), F.col(r_index))).alias("_end"))
    rays = right.select(*keys, F.pmod(r_angle, F.lit(period)).alias("_angle"), ray.alias("_ray"),
                        F.col(r_index).alias("_index"), F.lit(0).alias("_kind"))
    asks = left.withColumns({"_angle": F.pmod(l_angle, F.lit(period)), "_kind": F.lit(1)})
    both = stored(asks.unionByName(rays, allowMissingColumns=True), "rays")
    both = last_before(both, keys, [F.asc("_angle"), F.asc("_kind"), F.asc("_index")], "_ray", "_below")
    both = last_before(both, keys, [F.desc("_angle"), F.asc("_kind"), F.asc("_index")], "_ray", "_above")
    found = both.filter("_kind = 1").join(ends, list(keys), "left")

    def near(name: str) -> Column:
        apart = circular_distance(F.col(l_angle), F.col(f"{name}.{r_angle}"), period)
        return F.when(apart <= tolerance, F.struct(apart.alias("d"), (-F.col(f"{name}.{r_index}")).alias("i"),
                                                   F.col(name).alias("ray")))

    best = F.array_min(F.array(*map(near, ("_below", "_above", "_first", "_end"))))
    return found.withColumn("_best", best).select(
        *left.columns, *[F.col(f"_best.ray.{c}").alias(f"match_{c}") for c in rcols],
        F.col("_best.d").alias("angle_diff"))


def box_overlap(cells: DataFrame, regions: DataFrame, cell_deg: float, cell_cols: dict[str, str],
                region_cols: dict[str, str]) -> DataFrame:
    """Pairs of (cell, region) boxes that overlap, each once, with the overlap area in square degrees.

    Boxes are put on grids of tiles ``cell_deg`` wide, twice that, and so on,
    each on the first grid whose tiles are as large as the box, so that it
    touches four tiles at most.  A pair meets on the coarser of its two grids,
    in the tile that holds the lower left corner of the overlap.  Boxes without
    an area overlap nothing; ``*_cols`` name the west/east/south/north columns.
    """
    def sized(boxes: DataFrame, cols: dict[str, str], level: str) -> DataFrame:
        side = F.greatest(F.col(cols["east"]) - F.col(cols["west"]), F.col(cols["north"]) - F.col(cols["south"]))
        real = boxes.filter((F.col(cols["east"]) > F.col(cols["west"])) & (F.col(cols["north"]) > F.col(cols["south"])))
        return real.withColumn(level, F.greatest(F.ceil(F.log2(side / cell_deg)), F.lit(0)).cast("int"))

    def tile(at: Column, level: Column) -> Column:
        return F.floor(at / (cell_deg * F.pow(F.lit(2.0), level))).cast("long")

    def tiled(boxes: DataFrame, cols: dict[str, str], level: str, others: list[int]) -> DataFrame:
        coarser = F.filter(F.array(*map(F.lit, others)).cast("array<int>"), lambda x: x > F.col(level))
        on = boxes.withColumn("_grid", F.explode(F.concat(F.array(level), coarser)))
        for axis, low, high in (("_x", "west", "east"), ("_y", "south", "north")):
            on = on.withColumn(axis, F.explode(F.sequence(tile(F.col(cols[low]), F.col("_grid")),
                                                          tile(F.col(cols[high]), F.col("_grid")))))
        return on

    left, right = sized(cells, cell_cols, "_cell_grid"), sized(regions, region_cols, "_region_grid")
    # One row per grid in use.
    grids = [[r[0] for r in side.select(level).distinct().collect()]
             for side, level in ((left, "_cell_grid"), (right, "_region_grid"))]
    pairs = tiled(left, cell_cols, "_cell_grid", grids[1]).join(
        tiled(right, region_cols, "_region_grid", grids[0]), ["_grid", "_x", "_y"])
    west, south = (F.greatest(cell_cols[c], region_cols[c]) for c in ("west", "south"))
    east, north = (F.least(cell_cols[c], region_cols[c]) for c in ("east", "north"))
    met = ((F.col("_grid") == F.greatest("_cell_grid", "_region_grid")) & (east > west) & (north > south)
           & (F.col("_x") == tile(west, F.col("_grid"))) & (F.col("_y") == tile(south, F.col("_grid"))))
    return (pairs.filter(met).withColumn("overlap_area", (east - west) * (north - south))
                 .drop("_grid", "_x", "_y", "_cell_grid", "_region_grid"))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, from file sizes and column statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], defaults: dict | None = None,
           max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Left join to a dimension; a miss takes ``defaults``.

    The dimension is broadcast only when the optimizer's size estimate is
    below ``max_broadcast_bytes``; otherwise the join is left to the planner
    (a shuffle join, or a broadcast chosen at run time from measured sizes).
    """
    side = F.broadcast(dim) if estimated_bytes(dim) <= max_broadcast_bytes else dim
    out = df.join(side, list(on), "left")
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``keys`` (a semi-join: no key columns are added, no rows repeat)."""
    return df.join(keys.select(*on).distinct(), list(on), "left_semi")


def drop_matching(df: DataFrame, seen: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose key does not appear in ``seen`` (an anti-join)."""
    return df.join(seen.select(*on), list(on), "left_anti")
