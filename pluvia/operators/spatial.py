"""Regular grids and linear interpolation on the Delaunay triangulation of city points.

Lifted to the height x^2 + y^2, the Delaunay triangle around a grid point is
the one whose plane no city lies below. So no task needs all cities: each
partition lowers the triangles around the grid points with its own cities,
the lowest one per grid point wins, and rounds repeat until no partition
finds a city below. Cities below a plane lie in a circle, so they are sorted
into tiles and a grid point meets only those in tiles that its circle touches.
The driver keeps one triangle per surface and grid point (a fixed grid), never
the cities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import nan_to_null
from pluvia.session import ensure_checkpoint_dir, ship_package

CITY = "city_name"
GRID_SIZE = 100
BANDS = 20
#: Cities per tile on average, and how many comparisons are done at once.
TILE_CITIES = 4
COMPARED_AT_ONCE = 1 << 20
#: Height of the three outer corners that every search starts from: they lose against any city.
OUTER_HEIGHT = 1e8


def grid_bounds(points: DataFrame) -> DataFrame:
    """Min and max lat and lon of the points, one row (no row when there are none)."""
    b = points.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                   F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"), F.count(F.lit(1)).alias("_n"))
    return b.where(F.col("_n") > 0).drop("_n")


def spatial_grid(points: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """``size`` x ``size`` evenly spaced points over the points' bounding box, edges included."""
    spark = points.sparkSession
    cells = spark.range(size * size).select(
        (F.col("id") / size).cast("int").alias("i"), (F.col("id") % size).cast("int").alias("j"))
    b = grid_bounds(points)
    step = F.lit(float(size - 1))
    return cells.crossJoin(F.broadcast(b)).select(
        "i", "j",
        (F.col("min_lat") + F.col("i") * (F.col("max_lat") - F.col("min_lat")) / step).alias("lat"),
        (F.col("min_lon") + F.col("j") * (F.col("max_lon") - F.col("min_lon")) / step).alias("lon"),
    )


# ------------------------------------------------------------------ interpolation

def _weights(corners: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Barycentric weights of the points ``at`` in triangles ``corners[..., 3, (x, y, ...)]``; -inf if flat."""
    (ax, ay), (bx, by), (cx, cy) = (np.moveaxis(corners[..., k, :2], -1, 0) for k in range(3))
    x, y = at[..., 0], at[..., 1]
    det = (by - cy) * (ax - cx) + (cx - bx) * (ay - cy)
    with np.errstate(divide="ignore", invalid="ignore"):
        a = ((by - cy) * (x - cx) + (cx - bx) * (y - cy)) / det
        b = ((cy - ay) * (x - cx) + (ax - cx) * (y - cy)) / det
    return np.where((det == 0)[..., None], -np.inf, np.stack([a, b, 1 - a - b], axis=-1))


class _Tiles:
    """Cities ``(x, y, height, ...)`` sorted into square tiles, row by row."""

    def __init__(self, points: np.ndarray) -> None:
        self.side = max(1, int((len(points) / TILE_CITIES) ** 0.5))
        self.low = points[:, :2].min(axis=0)
        self.width = float(np.ptp(points[:, :2], axis=0).max()) / self.side or 1.0
        column, row = self.tile(points[:, :2]).T
        order = np.argsort(row * self.side + column, kind="stable")
        self.points = points[order]
        self.start = np.searchsorted((row * self.side + column)[order], np.arange(self.side ** 2 + 1))
        self.compared = 0

    def tile(self, at: np.ndarray) -> np.ndarray:
        """Column and row; the nearest ones for places outside."""
        return np.clip(np.floor((at - self.low) / self.width), 0, self.side - 1).astype(np.int64)

    def lowest(self, plane: np.ndarray, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The city farthest below each plane, up to ``reach`` tiles from the grid point.

        Returns how far it lies below (0 without one), its place in ``points``,
        and whether no city beyond the reach can lie below either.
        """
        centre = plane[:, :2] / 2
        square = np.maximum(plane[:, 2] + (centre ** 2).sum(axis=1), 0.0)
        hair = 1e-14 * np.sqrt(square) + 1e-9
        own, radius = self.tile(at), np.sqrt(square) + hair
        first = np.maximum(own[:, 1] - reach, self.tile(centre - radius[:, None])[:, 1])
        last = np.minimum(own[:, 1] + reach, self.tile(centre + radius[:, None])[:, 1])
        # the circle's chord in every row of tiles, cut to the reach
        rows = np.maximum(last - first + 1, 0)
        which = np.repeat(np.arange(len(at)), rows)
        row = np.arange(len(which)) - np.repeat(np.cumsum(rows) - rows, rows) + first[which]
        bottom = self.low[1] + row * self.width
        away = np.maximum(np.maximum(bottom - centre[which, 1], centre[which, 1] - bottom - self.width), 0.0)
        # places outside count to the outermost tiles, so these reach on without end
        half = np.sqrt(np.maximum(square[which] - away ** 2, 0.0)) + hair[which]
        left, right = (self.tile(np.column_stack([centre[which, 0] + x, bottom]))[:, 0] for x in (-half, half))
        begin = self.start[row * self.side + np.maximum(left, own[which, 0] - reach[which])]
        end = self.start[row * self.side + np.minimum(right, own[which, 0] + reach[which]) + 1]
        sizes = np.maximum(end - begin, 0)
        value, pick = np.zeros(len(at)), np.zeros(len(at), dtype=np.int64)
        done = np.cumsum(sizes)
        self.compared += int(sizes.sum())
        cuts = np.searchsorted(done, np.arange(0, sizes.sum() + COMPARED_AT_ONCE, COMPARED_AT_ONCE), side="right")
        for a, b in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
            n = sizes[a:b]
            if not n.sum():
                continue
            city = np.arange(n.sum()) + np.repeat(begin[a:b] - (np.cumsum(n) - n), n)
            q = np.repeat(which[a:b], n)
            above = self.points[city, 2] - (plane[q, :2] * self.points[city, :2]).sum(axis=1) - plane[q, 2]
            order = np.lexsort((above, q))
            best = order[np.unique(q[order], return_index=True)[1]]
            best = best[above[best] < value[q[best]]]
            value[q[best]], pick[q[best]] = above[best], city[best]
        return value, pick, reach >= self.side


def _exchange(corners: np.ndarray, at: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Lower each triangle around its grid point until no point lies below its plane.

    Vertices are ``(x, y, height, real, measures...)``. Returns which triangles
    changed. Near cities come first: they shrink the circle in which others count.
    """
    changed = np.zeros(len(at), dtype=bool)
    tiles = _Tiles(points)
    active, reach = np.arange(len(at)), np.ones(len(at), dtype=np.int64)
    while len(active):
        tri, q = corners[active], at[active]
        plane = np.linalg.solve(np.dstack([tri[:, :, :2], np.ones(tri.shape[:2])]), tri[:, :, 2:3])[:, :, 0]
        lowest, pick, complete = tiles.lowest(plane, q, reach[active])
        below = lowest < -1e-13 * (1 + np.abs(plane).sum(axis=1))
        farther = active[~below & ~complete]
        reach[farther] *= 4
        active, tri, q, plane, pick, complete = (v[below] for v in (active, tri, q, plane, pick, complete))
        # the new point replaces the corner that leaves the grid point inside
        options = np.repeat(tri[:, None], 3, axis=1)
        for k in range(3):
            options[:, k, k] = tiles.points[pick]
        weights = _weights(options, q[:, None])
        rows, best = np.arange(len(active)), weights.min(axis=2).argmax(axis=1)
        height = (weights[rows, best] * options[rows, best, :, 2]).sum(axis=1)
        lower = height < (plane[:, :2] * q).sum(axis=1) + plane[:, 2]
        stuck = active[~lower & ~complete]
        reach[stuck] *= 4
        active = active[lower]
        corners[active] = options[rows, best][lower]
        changed[active] = True
        active = np.concatenate([active, farther, stuck])
    return changed


def surface_vertices(values: DataFrame, measures: list[str], key: str = "surface") -> DataFrame:
    """Distinct positions per surface with the mean of each measure."""
    placed = values.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return placed.groupBy(F.col(key).cast("string").alias("surface"), "lon", "lat").agg(
        *[F.avg(m).cast("double").alias(m) for m in measures])


def interpolate(values: DataFrame, grid: DataFrame, measures: list[str], key: str = "surface") -> DataFrame:
    """Linear interpolation of each measure at every grid point of every surface.

    ``values`` has ``key, lon, lat`` and the measures; ``grid`` has
    ``i, j, lat, lon`` from ``spatial_grid`` (shared by all surfaces). The
    result has one row per surface and grid point, null outside the hull and
    everywhere if a surface has no three positions off one line.
    """
    spark = values.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    verts = surface_vertices(values, measures, key).checkpoint()
    centres = {r["surface"]: (r["lon"], r["lat"]) for r in
               verts.groupBy("surface").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")).collect()}
    cells = grid.select("i", "j", "lat", "lon").toPandas()
    schema = "surface string, i int, j int, lat double, lon double, " + ", ".join(f"{m} double" for m in measures)
    if not centres or cells.empty:
        return spark.createDataFrame([], schema)
    origin = cells[["lon", "lat"]].to_numpy().min(axis=0)
    span = float(np.ptp(cells[["lon", "lat"]].to_numpy(), axis=0).max()) or 1.0
    at = (cells[["lon", "lat"]].to_numpy() - origin) / span

    def inward(surface: str) -> np.ndarray:
        """Grid points moved by a hair towards the middle: off edges, and inside the hull if on its border."""
        return at + 1e-9 * ((np.array(centres[surface]) - origin) / span - at) + np.array([6e-13, 4e-13])

    outer = np.array([[x, y, OUTER_HEIGHT, 0.0] + [0.0] * len(measures) for x, y in ((-2, -2), (6, -2), (-2, 6))])
    state = {s: np.repeat(outer[None], len(at), axis=0) for s in centres}
    targets = {s: inward(s) for s in centres}

    def improve(batches):
        corners, touched = {}, {}
        for pdf in batches:
            for surface, rows in pdf.groupby("surface"):
                if surface not in corners:
                    corners[surface] = shared.value[0][surface].copy()
                    touched[surface] = np.zeros(len(corners[surface]), dtype=bool)
                xy = (rows[["lon", "lat"]].to_numpy() - origin) / span
                points = np.column_stack([xy, (xy ** 2).sum(axis=1), np.ones(len(xy)), rows[measures].to_numpy(dtype=np.float64)])
                touched[surface] |= _exchange(corners[surface], shared.value[1][surface], points)
        for surface, tri in corners.items():
            cell = np.flatnonzero(touched[surface])
            if not len(cell):
                continue
            tri, q = tri[cell], shared.value[1][surface][cell]
            yield pd.DataFrame({"surface": surface, "cell": cell, "height": (_weights(tri, q) * tri[:, :, 2]).sum(axis=1),
                                "corners": list(tri.reshape(len(cell), -1))})

    while True:
        shared = spark.sparkContext.broadcast((state, targets))
        found = verts.mapInPandas(improve, "surface string, cell long, height double, corners array<double>")
        lowest = found.groupBy("surface", "cell").agg(F.min(F.struct("height", "corners")).alias("t")) \
            .select("surface", "cell", "t.corners").toPandas()
        shared.unpersist()
        if lowest.empty:
            break
        for surface, rows in lowest.groupby("surface"):
            state[surface][rows["cell"].to_numpy()] = np.stack(rows["corners"].to_list()).reshape(len(rows), *outer.shape)

    parts = []
    for surface, tri in state.items():
        result = (_weights(tri, at)[:, :, None] * tri[:, :, 4:]).sum(axis=1)
        result[tri[:, :, 3].min(axis=1) == 0] = np.nan
        parts.append(pd.concat([cells, pd.DataFrame(result, columns=measures)], axis=1).assign(surface=surface))
    full = pd.concat(parts)[["surface", "i", "j", "lat", "lon", *measures]]
    return spark.createDataFrame(full, schema).select("surface", "i", "j", "lat", "lon", *[nan_to_null(F.col(m)).alias(m) for m in measures])


def contour_bands(surface: DataFrame, value_col: str, bands: int = BANDS, keys: list[str] | None = None) -> DataFrame:
    """Equal-width value bands 1..bands over non-null cells; the maximum falls in the top band."""
    keys = keys or ["i", "j"]
    cells = surface.where(F.col(value_col).isNotNull())
    rng = cells.agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    v, lo, hi = F.col(value_col), F.col("_lo"), F.col("_hi")
    band = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor(F.lit(float(bands)) * (v - lo) / (hi - lo)) + 1, F.lit(bands)))
    return cells.crossJoin(F.broadcast(rng)).select(*keys, band.cast("int").alias("band"))
