"""Raster, radar and path operators on cell tables ``(row, col, values...)``.

Rasters, sweeps and move lists are tables here, not in-memory arrays: runs
are found with window functions per raster row, neighbourhoods are cut
from tiles that share their borders, and nearest
matches by walking both sides in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.operators.join import box_overlap, nearest_on_circle
from cairn.operators.window import prefix_sum
from cairn.session import share_package


# -------------------------------------------------------- vegetation index
def vegetation_index(red: Column, nir: Column) -> Column:
    """v = (nir - red)/(nir + red); floor(0.5 + 100 v) when v > 0, else 0; 255 when the sum is 0."""
    s = nir + red
    v = (nir - red) / s
    scaled = F.when(v > 0, F.floor(F.lit(0.5) + F.lit(100) * v)).otherwise(F.lit(0))
    return F.when(red.isNull() | nir.isNull(), F.lit(None)).when(s == 0, F.lit(255)).otherwise(scaled).cast("int")


# ---------------------------------------------------------------- merge runs
def merge_runs(cells: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Maximal runs of adjacent cells with equal non-null values along each raster row,
    as rectangles [col_start, col_end + 1) × [row, row + 1) with their centres.

    A missing cell or a null value ends a run (gaps-and-islands: a run starts
    where the column jumps or the value changes; a running sum numbers runs).
    """
    w = Window.partitionBy(row).orderBy(col)
    valid = cells.filter(F.col(value).isNotNull())
    prev_col = F.lag(col).over(w)
    prev_val = F.lag(value).over(w)
    starts = valid.withColumn("_start", F.when(
        prev_col.isNull() | (F.col(col) > prev_col + 1) | (F.col(value) != prev_val), 1).otherwise(0))
    numbered = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(row, "_run").agg(F.min(col).alias("col_start"), F.max(col).alias("col_end"),
                                             F.first(value).alias(value))
    west, east = F.col("col_start").cast("double"), (F.col("col_end") + 1).cast("double")
    south, north = F.col(row).cast("double"), (F.col(row) + 1).cast("double")
    return runs.select(row, "col_start", "col_end", value, west.alias("west"), east.alias("east"),
                       south.alias("south"), north.alias("north"), ((west + east) / 2).alias("centre_x"),
                       ((south + north) / 2).alias("centre_y"))


# ------------------------------------------------------------ clearest scenes
def clearest_scenes(index: DataFrame, bbox: tuple[float, float, float, float],
                    group: Sequence[str], cloud: str, scene: str) -> DataFrame:
    """Scenes that meet the (west, south, east, north) box; the least cloudy per group."""
    w, s, e, n = bbox
    meeting = index.filter((F.col("west") < e) & (F.col("east") > w) & (F.col("south") < n) & (F.col("north") > s))
    others = [c for c in index.columns if c not in group]
    best = meeting.groupBy(*group).agg(F.min_by(F.struct(*others), F.struct(cloud, scene)).alias("_b"))
    return best.select(*group, *[F.col(f"_b.{c}").alias(c) for c in others])


# ------------------------------------------------------------ overlap density
def overlap_density(cells: DataFrame, regions: DataFrame, cell_deg: float, density: str,
                    region: str) -> DataFrame:
    """Per region: Σ overlap area × cell density over the cells it overlaps."""
    box = {"west": "west", "east": "east", "south": "south", "north": "north"}
    c = cells.select(*[F.col(v).alias(f"c_{k}") for k, v in box.items()], F.col(density).alias("_dens"))
    r = regions.select(region, *[F.col(v).alias(f"r_{k}") for k, v in box.items()])
    pairs = box_overlap(c, r, cell_deg, {k: f"c_{k}" for k in box}, {k: f"r_{k}" for k in box})
    return pairs.groupBy(region).agg(F.sum(F.col("overlap_area") * F.col("_dens")).alias("population"),
                                     F.count(F.lit(1)).alias("n_cells"))


# --------------------------------------------------------------------- patches
def grid_patches(cells: DataFrame, time: str, x: str, y: str, value: str, radius: int = 2,
                 label_radius: int = 1, stride: int = 4, tile: int = 64) -> DataFrame:
    """Square patches around every ``stride``-th cell where there is activity, each labelled from the next time step.

    ``patch`` holds the rows (along ``y``) of the (2 radius + 1)² cells around
    the centre, 0 where the grid has none; ``label`` is 1 if the next grid is
    active within ``label_radius`` of the same centre.  Repeated cells add up.

    Patches are cut from tiles of ``tile`` x ``tile`` cells.  A cell near a
    border also goes to the tiles beyond it, so that each tile can cut its own
    patches whole, however dense the grid.
    """
    share_package(cells.sparkSession)
    margin = max(radius, label_radius)
    known = cells.filter(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(value) > 0)).select(
        F.col(time).cast("long").alias("t"), F.col(x).cast("long").alias("x"), F.col(y).cast("long").alias("y"),
        F.col(value).cast("double").alias("v"))

    def tiles(at: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(at) - margin) / tile), F.floor((F.col(at) + margin) / tile)))

    placed = known.withColumn("tx", tiles("x")).withColumn("ty", tiles("y"))
    steps = F.array(F.struct("t", F.lit(0).alias("later")), F.struct((F.col("t") - 1).alias("t"), F.lit(1).alias("later")))
    rows = placed.select("tx", "ty", "x", "y", "v", F.inline(steps))

    def cut(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        t, tx, ty = (int(k) for k in key)
        grids = np.zeros((2, tile + 2 * margin, tile + 2 * margin))
        np.add.at(grids, (pdf["later"], pdf["y"] - ty * tile + margin, pdf["x"] - tx * tile + margin), pdf["v"])
        found = []
        for cy in range(-(-ty * tile // stride) * stride, (ty + 1) * tile, stride):
            for cx in range(-(-tx * tile // stride) * stride, (tx + 1) * tile, stride):
                j, i = cy - ty * tile + margin, cx - tx * tile + margin
                patch = grids[0, j - radius:j + radius + 1, i - radius:i + radius + 1]
                if patch.any():
                    later = grids[1, j - label_radius:j + label_radius + 1, i - label_radius:i + label_radius + 1]
                    found.append((t, cx, cy, patch.tolist(), int((patch > 0).sum()), patch.sum(), int(later.any())))
        return pd.DataFrame(found, columns=["t", "centre_x", "centre_y", "patch", "active_cells", "activity", "label"])

    cut_rows = rows.groupBy("t", "tx", "ty").applyInPandas(
        cut, "t long, centre_x long, centre_y long, patch array<array<double>>, active_cells int, activity double, label int")
    return cut_rows.withColumnRenamed("t", time)


# -------------------------------------------------------------- radar clutter
def nearest_next_sweep(gates: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Each ray (sweep, azimuth) matched to the nearest azimuth of the next sweep, on the circle."""
    rays = gates.select("sweep", "azimuth").distinct()
    nxt = rays.select((F.col("sweep") - 1).alias("sweep"), F.col("azimuth").alias("next_azimuth"),
                      F.col("sweep").alias("next_sweep"))
    matched = nearest_on_circle(rays, nxt, ["sweep"], "azimuth", "next_azimuth", tolerance, "next_azimuth")
    return matched.select("sweep", "azimuth", F.col("match_next_sweep").alias("next_sweep"),
                          F.col("match_next_azimuth").alias("next_azimuth"), "angle_diff")


def radar_clutter(gates: DataFrame, min_reflectivity: float = 35, max_speed: float = 0.5,
                  min_drop: float = 20, tolerance: float = 1.0) -> DataFrame:
    """Gates with reflectivity above 35, |velocity| below 0.5 and a drop above 20 to the same
    range gate on the nearest ray of the next sweep."""
    rays = nearest_next_sweep(gates, tolerance)
    g = gates.join(rays, ["sweep", "azimuth"])
    up = gates.select(F.col("sweep").alias("next_sweep"), F.col("azimuth").alias("next_azimuth"), "gate",
                      F.col("reflectivity").alias("next_reflectivity"))
    pair = g.join(up, ["next_sweep", "next_azimuth", "gate"])
    flagged = pair.filter((F.col("reflectivity") > min_reflectivity)
                          & (F.abs(F.col("velocity")) < max_speed)
                          & (F.col("reflectivity") - F.col("next_reflectivity") > min_drop))
    return flagged.select("sweep", "azimuth", "gate", "reflectivity", "velocity", "next_azimuth",
                          "next_reflectivity")


# --------------------------------------------------------------- path crossings
_STEP = {"R": (1, 0), "L": (-1, 0), "U": (0, 1), "D": (0, -1)}


def path_points(moves: DataFrame, order: str, direction: str, length: str) -> DataFrame:
    """Every grid point a move list visits, with the step count at which it is first reached."""
    dx = F.coalesce(*[F.when(F.col(direction) == d, F.lit(v[0])) for d, v in _STEP.items()], F.lit(0))
    dy = F.coalesce(*[F.when(F.col(direction) == d, F.lit(v[1])) for d, v in _STEP.items()], F.lit(0))
    m = moves.select(order, dx.alias("dx"), dy.alias("dy"), F.col(length).cast("long").alias("len"))
    m = m.withColumn("mx", F.col("dx") * F.col("len")).withColumn("my", F.col("dy") * F.col("len"))
    # Start of each move: distributed prefix sums of earlier moves.
    m = prefix_sum(m, order, ["mx", "my", "len"], exclusive=True)
    pts = m.select("*", F.explode(F.sequence(F.lit(1), F.greatest("len", F.lit(1)))).alias("k")).filter(
        F.col("len") > 0)
    return pts.select((F.col("mx_before") + F.col("dx") * F.col("k")).alias("x"),
                      (F.col("my_before") + F.col("dy") * F.col("k")).alias("y"),
                      (F.col("len_before") + F.col("k")).alias("steps")).groupBy("x", "y").agg(
        F.min("steps").alias("steps"))


def path_crossings(a: DataFrame, b: DataFrame, order: str = "seq", direction: str = "direction",
                   length: str = "length") -> DataFrame:
    """Least Manhattan distance and least combined steps over the points both paths visit."""
    pa = path_points(a, order, direction, length).withColumnRenamed("steps", "steps_a")
    pb = path_points(b, order, direction, length).withColumnRenamed("steps", "steps_b")
    both = pa.join(pb, ["x", "y"]).filter((F.col("x") != 0) | (F.col("y") != 0))
    return both.agg(F.count(F.lit(1)).alias("n_crossings"),
                    F.min(F.abs("x") + F.abs("y")).alias("min_manhattan"),
                    F.min(F.col("steps_a") + F.col("steps_b")).alias("min_steps"))
