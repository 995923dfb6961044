"""Grid, triangulation and interpolation: a hand case, a plane, and the empty-circumcircle property."""

from __future__ import annotations

import itertools
import random

import numpy as np
import triangulation

from pluvia.operators import spatial


def test_three_points_case(spark):
    pts = spark.createDataFrame([("s", 0.0, 0.0, 10.0), ("s", 4.0, 0.0, 20.0), ("s", 0.0, 4.0, 30.0)],
                                "surface string, lon double, lat double, v double")
    grid = spark.createDataFrame([(0, 0, 1.0, 1.0), (0, 1, 3.0, 3.0), (1, 0, 0.0, 0.0)], "i int, j int, lat double, lon double")
    out = {(r.i, r.j): r.v for r in spatial.interpolate(pts, grid, ["v"]).collect()}
    assert abs(out[(0, 0)] - 17.5) < 1e-9
    assert out[(0, 1)] is None
    assert abs(out[(1, 0)] - 10.0) < 1e-9


def test_plane_is_reproduced_and_outside_is_null(spark):
    rng = random.Random(5)
    rows = []
    for k in range(40):
        lon, lat = rng.uniform(118, 127), rng.uniform(6, 18)
        rows.append(("s", lon, lat, 3.0 * lon - 2.0 * lat + 7.0))
    pts = spark.createDataFrame(rows, "surface string, lon double, lat double, v double")
    grid = spatial.spatial_grid(pts, size=30)
    out = spatial.interpolate(pts, grid, ["v"]).collect()
    assert len(out) == 900
    inside = [r for r in out if r.v is not None]
    assert len(inside) > 300
    for r in inside:
        assert abs(r.v - (3.0 * r.lon - 2.0 * r.lat + 7.0)) < 1e-6
    corners = {(r.i, r.j): r.v for r in out if (r.i, r.j) in [(0, 0), (0, 29), (29, 0), (29, 29)]}
    assert sum(v is None for v in corners.values()) >= 2


def test_delaunay_has_empty_circumcircles():
    rng = np.random.default_rng(2)
    pts = rng.uniform(0, 10, size=(60, 2))
    tris = triangulation.delaunay(pts)
    assert len(tris) > 0
    for a, b, c in tris:
        cc = triangulation._circumcircle(*pts[a], *pts[b], *pts[c])
        for k in range(len(pts)):
            if k in (a, b, c):
                continue
            assert (pts[k, 0] - cc[0]) ** 2 + (pts[k, 1] - cc[1]) ** 2 >= cc[2] * (1 - 1e-9)
    area = sum(triangulation._tri_area(pts, t) for t in tris)
    assert abs(area - triangulation._hull_area(pts)) < 1e-9


def test_degenerate_inputs_give_no_triangles():
    assert triangulation.delaunay(np.array([[0.0, 0.0], [1.0, 1.0]])) == []
    assert triangulation.delaunay(np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [3.0, 3.0]])) == []


def test_grid_edges_included(spark):
    pts = spark.createDataFrame([(6.0, 118.0), (18.0, 126.0)], "lat double, lon double")
    g = {(r.i, r.j): (r.lat, r.lon) for r in spatial.spatial_grid(pts).collect()}
    assert len(g) == 10000
    assert g[(0, 0)] == (6.0, 118.0)
    assert abs(g[(99, 99)][0] - 18.0) < 1e-12 and abs(g[(99, 99)][1] - 126.0) < 1e-12


def test_contour_bands_cover_range(spark):
    cells = spark.createDataFrame([(0, k, float(k)) for k in range(41)] + [(1, 0, None)], "i int, j int, v double")
    bands = {r.j: r.band for r in spatial.contour_bands(cells, "v").collect()}
    assert bands[0] == 1 and bands[40] == 20 and bands[20] == 11
    assert set(bands.values()) == set(range(1, 21))
    flat = spark.createDataFrame([(0, 0, 5.0), (0, 1, 5.0)], "i int, j int, v double")
    assert {r.band for r in spatial.contour_bands(flat, "v").collect()} == {1}


def test_surface_matches_brute_force_search_over_triangles(spark):
    import duckdb
    from datasets import data_dir

    from pluvia.plans import jobs

    base = data_dir("odd")
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH m AS (SELECT city_name, avg(temperature) AS t FROM '{base}/forecasts.parquet' GROUP BY 1)
        SELECT c.lon, c.lat, avg(m.t) FROM m JOIN '{base}/city_coords.parquet' c USING (city_name)
        GROUP BY c.lon, c.lat ORDER BY 1, 2""").fetchall()
    pts = np.array([r[:2] for r in rows])
    vals = np.array([r[2] for r in rows])
    tris = triangulation.delaunay(pts)
    lon0, lon1, lat0, lat1 = pts[:, 0].min(), pts[:, 0].max(), pts[:, 1].min(), pts[:, 1].max()
    for r in jobs.interpolate_surface(spark, base).collect():
        px, py = lon0 + r.j * (lon1 - lon0) / 99, lat0 + r.i * (lat1 - lat0) / 99
        expected = None
        for a, b, c in tris:
            (ax, ay), (bx, by), (cx, cy) = pts[a], pts[b], pts[c]
            det = (by - cy) * (ax - cx) + (cx - bx) * (ay - cy)
            l1 = ((by - cy) * (px - cx) + (cx - bx) * (py - cy)) / det
            l2 = ((cy - ay) * (px - cx) + (ax - cx) * (py - cy)) / det
            if min(l1, l2, 1 - l1 - l2) >= -1e-9:
                expected = l1 * vals[a] + l2 * vals[b] + (1 - l1 - l2) * vals[c]
                break
        if expected is None:
            assert r.temperature is None
        else:
            assert abs(r.temperature - expected) < 1e-9


def _search(pts, vals, tris, px, py):
    for a, b, c in tris:
        (ax, ay), (bx, by), (cx, cy) = pts[a], pts[b], pts[c]
        det = (by - cy) * (ax - cx) + (cx - bx) * (ay - cy)
        l1 = ((by - cy) * (px - cx) + (cx - bx) * (py - cy)) / det
        l2 = ((cy - ay) * (px - cx) + (ax - cx) * (py - cy)) / det
        if min(l1, l2, 1 - l1 - l2) >= -1e-9:
            return l1 * vals[a] + l2 * vals[b] + (1 - l1 - l2) * vals[c]
    return None


def test_many_cities_over_many_partitions_match_one_triangulation(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal([120, 10], 0.2, (700, 2)), rng.uniform([118, 6], [127, 18], (800, 2))])
    vals = rng.normal(size=len(pts))
    df = spark.createDataFrame([("s", *map(float, p), float(v)) for p, v in zip(pts, vals)],
                               "surface string, lon double, lat double, v double")
    grid = spatial.spatial_grid(df, size=25)
    tris = triangulation.delaunay(pts)
    for r in spatial.interpolate(df, grid, ["v"]).collect():
        expected = _search(pts, vals, tris, r.lon, r.lat)
        assert (r.v is None) == (expected is None)
        assert expected is None or abs(r.v - expected) < 1e-7


def test_no_values_from_cities_on_one_line(spark):
    rows = [("line", float(k), float(k), 1.0) for k in range(5)] + [("two", 0.0, 0.0, 1.0), ("two", 4.0, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "surface string, lon double, lat double, v double")
    out = spatial.interpolate(df, spatial.spatial_grid(df, size=5), ["v"]).collect()
    assert len(out) == 50 and all(r.v is None for r in out)


def test_daily_surfaces_have_each_date_and_grid_point(spark):
    from datasets import data_dir

    from pluvia.plans import jobs

    base = data_dir("sf0.001")
    out = jobs.interpolate_daily(spark, base).toPandas()
    dates = sorted(r[0] for r in spark.read.parquet(f"{base}/forecasts.parquet").select("date").distinct().collect())[:5]
    assert set(out["date"]) <= set(dates) and not out.duplicated(["date", "i", "j"]).any()
    assert (out.groupby("date").size() == 10000).all() and out["temperature"].notna().any()


def test_comparisons_per_grid_point_stay_flat_as_cities_grow(monkeypatch):
    made = []
    real = spatial._Tiles

    def recorded(points):
        made.append(real(points))
        return made[-1]

    monkeypatch.setattr(spatial, "_Tiles", recorded)
    axis = np.linspace(0, 1, 30)
    at = np.array([(x, y) for x in axis for y in axis]) * (1 - 1e-9) + 7e-10
    for n in (1_000, 30_000):
        xy = np.random.default_rng(n).random((n, 2))
        corners = np.repeat(np.array([[[x, y, spatial.OUTER_HEIGHT, 0.0] for x, y in ((-2, -2), (6, -2), (-2, 6))]]), len(at), axis=0)
        assert spatial._exchange(corners, at, np.column_stack([xy, (xy ** 2).sum(axis=1), np.ones(n)])).all()
    few, many = (tiles.compared / len(at) for tiles in made)
    assert many < 2 * few < 2_000
